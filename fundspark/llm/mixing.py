"""Mixing text sources to target weights by entropy balancing.

Of all ways to take documents so that every source gives its target number of
words, entropy balancing finds the one closest to taking each document once.
Its dual has one multiplier per source, and a document is taken at the rate
``exp(multiplier * size)``, capped. Documents are first counted by source and
size, so the Newton steps and the rounding run over counts, not documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fundspark.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
# Documents of one source and size are ranked in slots of about this many rows.
SLOT_ROWS = 50_000


def add_sizes(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``doc`` (the columns to keep), ``size`` in words and ``group``, a text that sorts sources by code point and null last."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(">"))
    return docs.select(F.struct(*keep).alias("doc"), group.alias("group"), size.alias("size"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` words to a table of ``group`` and ``source_size``.

    In order the sources weigh 1, 2, 3, 1, 2, 3 and so on and share all words
    by weight. No target exceeds ``MOST_COPIES`` times its source; the excess
    is shared again among the others. The windows see one row per source.
    """
    weighed = sources.withColumn("weight", (F.row_number().over(Window.orderBy("group")) - 1) % 3 + 1)
    # Sources reach their cap in this order, so one pass of running totals finds the level that all others share.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "group")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) - MOST_COPIES * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))) / (
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    )
    levels = weighed.withColumn("place", F.row_number().over(order)).withColumn("level", level)
    below = F.col("level") * F.col("weight") <= MOST_COPIES * F.col("source_size")
    shared = F.min_by("level", F.when(below, F.col("place"))).over(Window.partitionBy())
    target = F.least(MOST_COPIES * F.col("source_size"), shared * F.col("weight"))
    return levels.select("group", "source_size", target.cast("double").alias("target"))


def _rate(multiplier: Column, size: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(multiplier * size, F.lit(2.0))))


def solve_rates(counts: DataFrame, targets: DataFrame, steps: int = 24, written_every: int = 6) -> DataFrame:
    """The dual solution: ``group``, ``target`` and ``multiplier`` of every source that has words.

    ``counts`` has the number of ``docs`` by ``group`` and ``size``. Newton
    steps stay inside a bracket that shrinks with every step.
    """
    sized = counts.where("size > 0")
    known = sized.groupBy("group").agg(F.min("size").alias("least")).join(targets, "group")
    # At this multiplier the smallest document is taken at the source's own ratio, and all others beyond it.
    far = F.log(F.col("target") / F.col("source_size")) / F.col("least")
    state = known.select("group", "target", F.least(far, F.lit(0.0)).alias("low"), F.greatest(far, F.lit(0.0)).alias("high"), F.lit(0.0).alias("at"))
    rate = _rate(F.col("at"), F.col("size"))
    words = F.col("docs") * F.col("size") * rate
    for step in range(1, steps + 1):
        sums = sized.join(state, "group").groupBy("group", "target", "low", "high", "at").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < MOST_COPIES, words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        short = F.col("words") < F.col("target")
        newton = F.col("at") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        moved = sums.select(
            "group", "target", F.when(short, F.col("at")).otherwise(F.col("low")).alias("low"),
            F.when(short, F.col("high")).otherwise(F.col("at")).alias("high"), newton.alias("newton"),
        )
        middle = (F.col("low") + F.col("high")) / 2
        at = F.when(F.col("newton").between(F.col("low"), F.col("high")), F.col("newton")).otherwise(middle)
        state = moved.select("group", "target", "low", "high", at.alias("at"))
        if step % written_every == 0:
            state = reliable_checkpoint(state)
    return state.select("group", "target", F.col("at").alias("multiplier"))


def round_copies(counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Whole ``copies`` to take from each ``group`` and ``size`` together.

    Running totals of the rates are rounded from the largest size down, which
    leaves an error of one document at most. It is then made up with sizes
    that fit into it, again from the largest down.
    """
    exact = counts.join(rates, "group").withColumn("real", F.col("docs") * _rate(F.col("multiplier"), F.col("size")))
    so_far = F.sum("real").over(Window.partitionBy("group").orderBy(F.col("size").desc()))
    whole = F.greatest(F.lit(0), F.least(MOST_COPIES * F.col("docs"), F.round(so_far).cast("long") - F.round(so_far - F.col("real")).cast("long")))
    cells = exact.select("group", "size", "docs", "target", whole.alias("copies"))
    # One entry per distinct size of a source: bounded by the longest document, not by the number of documents.
    entry = F.struct("size", "docs", "copies")
    totals = cells.groupBy("group").agg(
        (F.round(F.first("target")).cast("long") - F.sum(F.col("size") * F.col("copies"))).alias("missing"),
        F.sort_array(F.collect_list(F.when(F.col("size") > 0, entry)), asc=False).alias("cells"),
    )

    def fit(state: Column, cell: Column) -> Column:
        missing = state["missing"]
        room = F.when(missing > 0, MOST_COPIES * cell["docs"] - cell["copies"]).otherwise(cell["copies"])
        change = F.least(F.floor(F.abs(missing) / cell["size"]), room) * F.signum(missing).cast("long")
        step = F.struct(cell["size"].alias("size"), change.alias("change"))
        return F.when(change == 0, state).otherwise(
            F.struct((missing - change * cell["size"]).alias("missing"), F.concat(state["steps"], F.array(step)).alias("steps"))
        )

    start = F.struct(F.col("missing"), F.array().cast("array<struct<size:bigint,change:bigint>>").alias("steps"))
    steps = totals.select("group", F.explode(F.aggregate("cells", start, fit)["steps"]).alias("step")).select("group", "step.*")
    changed = F.col("copies") + F.coalesce("change", F.lit(0))
    return cells.join(steps, ["group", "size"], "left").select("group", "size", "docs", changed.alias("copies"))


def mix_sources(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Choose how often each document is taken.

    Returns ``doc`` (a struct of the columns to ``keep``, ``doc_id`` among them), ``size``,
    ``source_size``, ``target`` of its source and ``copies`` (0 to
    ``MOST_COPIES``). Copies of one source and size are dealt out evenly, in
    the order of a hash of ``doc_id``, so reruns agree. Null and empty texts
    have size 0 and are taken once; a null source is a source of its own;
    every repeated row is chosen on its own. An empty table stays empty.
    """
    rows = add_sizes(docs, keep)
    counts = reliable_checkpoint(rows.groupBy("group", "size").agg(F.count("*").alias("docs")))
    sources = counts.groupBy("group").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = reliable_checkpoint(source_targets(sources))
    cells = round_copies(counts, solve_rates(counts, targets))
    plan = reliable_checkpoint(
        counts.select("group", "size").join(cells, ["group", "size"], "left").join(targets, "group")
        .select("group", "size", "source_size", "target", F.coalesce("docs", F.lit(1)).alias("docs"), F.coalesce("copies", F.lit(1)).alias("copies"))
    )
    slots = F.ceil(F.col("docs") / SLOT_ROWS)
    turn = F.xxhash64("doc.doc_id")
    slot = Window.partitionBy("group", "size", "slot")
    # A slot gets its share of the extra copies; with one slot the share is exact.
    offset = F.when(slots > 1, F.pmod(F.xxhash64("slot", "size"), F.col("docs"))).otherwise(0)
    extra = F.floor((F.count("*").over(slot) * F.pmod("copies", "docs") + offset) / F.col("docs"))
    ranked = F.row_number().over(slot.orderBy("turn", "doc.doc_id"))
    copies = F.floor(F.col("copies") / F.col("docs")) + F.when(ranked <= extra, 1).otherwise(0)
    return (
        rows.join(plan, ["group", "size"]).withColumn("turn", turn).withColumn("slot", F.pmod(F.col("turn"), slots))
        .select("doc", "size", "source_size", "target", copies.cast("int").alias("copies"))
    )


def take_mixture(docs: DataFrame) -> DataFrame:
    """The mixture itself: every row of ``docs`` as often as it is taken, columns as they are."""
    taken = mix_sources(docs, docs.columns).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mixture takes from every document."""
    mixed = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"), ["doc_id"])
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
