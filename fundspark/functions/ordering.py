"""Global order statistics without a single-partition window.

Spark's ``row_number().over(Window.orderBy(...))`` with no partition moves
every row into one task. These helpers get the same answers with one range
shuffle instead:

1. ``repartitionByRange`` splits the rows into ordered, balanced slices,
   and each row is tagged with its slice and its position in the slice;
2. the tagged rows are written once to the shared checkpoint folder, so
   the numbering and the slice totals read the very same slices (a range
   exchange that was recomputed could cut different slices);
3. the slice totals (one number per slice, so bounded by the partition
   count, like the range boundaries Spark itself keeps on the driver) become
   offsets that are folded into the plan as a literal array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.functions.joins import join_null_safe
from fundspark.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
SLICE_ROWS = 500_000  # so many rows of a wide table are sorted in memory


def slice_count(df: DataFrame) -> int | None:
    """How many slices of ``SLICE_ROWS`` rows ``df`` fills; None while the session's own number of partitions is enough."""
    slices = -(-df.count() // SLICE_ROWS)
    return slices if slices > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _slice_offsets(tagged: DataFrame, weight: Column) -> Column:
    """A Column giving, for each row's ``_slice``, the total weight of all earlier slices.

    The totals are one number per slice (bounded by the partition count),
    so they are fetched once and the offsets become a literal array.
    """
    totals = {r["_slice"]: r["_t"] for r in tagged.groupBy("_slice").agg(F.sum(weight).alias("_t")).collect()}
    running, offsets = 0, []
    for s in range(int(max(totals, default=-1)) + 1):
        offsets.append(running)
        running += totals.get(s, 0) or 0
    if not offsets:
        return F.lit(0).cast("long")
    return F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_slice").cast("int") + 1)


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = 1..n in partition order. Rows are stored once, with their partition and place in a single column."""
    tagged = reliable_checkpoint(df.withColumn("_gid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_slice", F.shiftright(F.col("_gid"), _LOCAL_BITS))
    offset = _slice_offsets(tagged, F.lit(1).cast("long"))
    local = F.col("_gid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    return tagged.withColumn(name, (offset + local + 1).cast("long")).drop("_gid", "_slice")


def _text_together(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns as one JSON array: many short ones take about half as much in a shuffle."""
    return df.select(*[c for c in df.columns if c not in columns], F.to_json(F.array(*columns)).alias("_text"))


def _text_apart(df: DataFrame, columns: Sequence[str], every: Sequence[str]) -> DataFrame:
    """Undo :func:`_text_together`; ``every`` lists all columns in their order."""
    parsed = df.withColumn("_text", F.from_json("_text", "array<string>"))
    return parsed.select(*[F.col("_text")[columns.index(c)].alias(c) if c in columns else c for c in every])


def global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, slices: int | None = None, drop: Sequence[str] = (), together: Sequence[str] = ()
) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ties in any order), fully distributed.

    ``slices`` (see :func:`slice_count`) keeps each sort of a large table in
    memory. Columns in ``drop`` serve the order only and are left out. Text
    columns in ``together``, none of which ``order`` may use, are shuffled as one.
    """
    moved = _text_together(df, together) if together else df
    ranged = moved.repartitionByRange(*([slices] if slices else []), *order).sortWithinPartitions(*order)
    return _numbered((_text_apart(ranged, together, df.columns) if together else ranged).drop(*drop), name)


def sequential_ids(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = 1..n in the DataFrame's current partition order (load order).

    No shuffle: rows are numbered within their partition (stored once, so
    the numbering and the counts agree) and shifted by the row counts of
    earlier partitions (one small aggregate, broadcast).
    """
    return _numbered(df, name)


def running_total(
    df: DataFrame, order: Sequence[str], weight: str, name: str
) -> DataFrame:
    """Add ``name`` = inclusive running sum of ``weight`` in global ``order``.

    ``order`` must identify rows uniquely (as the grouping keys of a
    histogram do), which makes the local sums deterministic.
    """
    tagged = reliable_checkpoint(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()))
    offset = _slice_offsets(tagged, F.col(weight))
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = tagged.withColumn("_local_run", F.sum(weight).over(within))
    out = local.withColumn(name, offset + F.col("_local_run"))
    return out.drop("_slice", "_local_run")


def grouped_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct (groups, value) with counts and the in-group cumulative count.

    Adds ``_cnt``, ``_cum`` (values <= this one within the group) and ``_n``
    (non-null values in the group). Partial aggregation shrinks hot groups
    before any shuffle.
    """
    # Stored once: the range sampling and the numbering then read the small
    # histogram instead of aggregating the input twice.
    hist = reliable_checkpoint(
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    cum = running_total(hist, [*groups, value], "_cnt", "_gcum")
    starts = cum.groupBy(*groups).agg(
        F.min(F.col("_gcum") - F.col("_cnt")).alias("_gstart"),
        F.sum("_cnt").alias("_n"),
    )
    cum = join_null_safe(cum, starts, list(groups), "inner")
    return cum.withColumn("_cum", F.col("_gcum") - F.col("_gstart")).drop("_gcum", "_gstart")


def _with_group(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Whole-table statistics use one constant group so every path is grouped."""
    if groups:
        return df, list(groups)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def average_rank(
    df: DataFrame, value: str, name: str, groups: Sequence[str] = (), count_name: str | None = None
) -> DataFrame:
    """Add ``name`` = 1-based ascending rank of ``value`` within ``groups``.

    Ties share their mean rank, as ``pandas.Series.rank(method="average")``;
    null values get a null rank. ``count_name`` optionally adds the number of
    non-null values in the group.
    """
    data, keys = _with_group(df, groups)
    hist = grouped_histogram(data, keys, value)
    ranks = hist.select(*keys, value, (F.col("_cum") - (F.col("_cnt") - 1) / 2.0).alias(name))
    out = join_null_safe(data, ranks, [*keys, value], "left")
    if count_name:
        sizes = hist.groupBy(*keys).agg(F.max("_n").alias(count_name))
        out = join_null_safe(out, sizes, keys, "left").withColumn(
            count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("long")
        )
    return out.drop("_all") if not groups else out


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """Linearly interpolated quantiles per group, exact, for groups of any size.

    Returns one row per group with ``n`` and ``q0``, ``q1``, ... for ``probs``
    (position ``p * (n - 1)`` in the sorted values, as NumPy's default).
    The work is a histogram, a distributed running count and a join with
    two target positions per quantile and group; no group is ever gathered
    in one task.
    """
    data, keys = _with_group(df, groups)
    out = quantiles_from_histogram(grouped_histogram(data, keys, value), keys, value, probs)
    return out.drop("_all") if not groups else out


def quantiles_from_histogram(
    hist: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """:func:`exact_quantiles` from a :func:`grouped_histogram` result (one row per group)."""
    keys = list(keys)
    sizes = hist.groupBy(*keys).agg(F.max("_n").alias("n"))
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(pos)
        targets.append(
            F.struct(
                F.lit(i).alias("_q"),
                lo.alias("_lo"),
                F.least(lo + 1, F.col("n") - 1).alias("_hi"),
                (pos - lo).alias("_frac"),
            )
        )
    wanted = sizes.select(*keys, "n", F.explode(F.array(*targets)).alias("_t")).select(
        *keys, "_t.*"
    )
    ends = wanted.select(*keys, "_q", "_frac", F.lit("lo").alias("_end"), F.col("_lo").alias("_idx"))
    ends = ends.unionByName(
        wanted.select(*keys, "_q", "_frac", F.lit("hi").alias("_end"), F.col("_hi").alias("_idx"))
    )
    found = (
        join_null_safe(ends, hist.select(*keys, F.col(value).alias("_v"), "_cnt", "_cum"), keys)
        .where((F.col("_idx") >= F.col("_cum") - F.col("_cnt")) & (F.col("_idx") < F.col("_cum")))
    )
    parts = found.groupBy(*keys, "_q").agg(
        F.max(F.when(F.col("_end") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_end") == "hi", F.col("_v"))).alias("_vhi"),
        F.max("_frac").alias("_frac"),
    )
    parts = parts.withColumn(
        "_qv", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    )
    wide = parts.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_qv"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return join_null_safe(sizes, wide, keys)
