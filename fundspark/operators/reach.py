"""How many different investors a fund reaches, from stored summaries that can be merged.

A summary (a HyperLogLog sketch) stands for the investors of one fund on one
day. Merging the summaries of any days counts an investor active on several of
them once, so every question about a range of dates is answered without the
transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**13 registers keep the usual error near 1 %. A day with few investors takes a few bytes each.
REGISTER_BITS = 13


def daily_summaries(tx: DataFrame) -> DataFrame:
    """A summary of the investors of every fund and day; rows without a date are left out."""
    dated = tx.where(F.col("transaction_date").isNotNull() & F.col("investor_id").isNotNull())
    return dated.groupBy("amfi_code", F.col("transaction_date").alias("date")).agg(F.hll_sketch_agg("investor_id", REGISTER_BITS).alias("investors"))


def investors_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Different investors of each fund from ``start`` to ``end``, both included; funds without any have no row."""
    chosen = summaries.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return chosen.groupBy("amfi_code").agg(F.hll_sketch_estimate(F.hll_union_agg("investors")).cast("double").alias("investors"))


def investor_reach(summaries: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Different investors of each fund in the ``spans`` of months up to every month from its first to its last one."""
    months = summaries.groupBy("amfi_code", F.trunc("date", "month").alias("month")).agg(F.hll_union_agg("investors").alias("investors"))
    # A month counts in its own span and in those that end up to span - 1 months later.
    ends = F.array(*[F.struct(F.lit(span).alias("span_months"), F.lit(later).alias("later")) for span in spans for later in range(span)])
    merged = months.select("amfi_code", "month", "investors", F.inline(ends)).groupBy(
        "amfi_code", F.add_months("month", F.col("later")).alias("month"), "span_months"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("investors")).cast("double").alias("investors"))
    every = months.groupBy("amfi_code").agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("month"))
    grid = every.select("amfi_code", F.explode("month").alias("month")).select("*", F.explode(F.array(*map(F.lit, spans))).alias("span_months"))
    return grid.join(merged, ["amfi_code", "month", "span_months"], "left").select(
        "amfi_code", F.date_format("month", "yyyy-MM").alias("month"), "span_months", F.coalesce("investors", F.lit(0.0)).alias("investors"))
