"""Daily prices with the time during which each was the known one.

The first row received for a fund and day decides its price for good. What
changes later are filled days: one takes the latest earlier price known at the
time, and is known itself once any price of its own day or a later one is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.columns import not_nan

SPANS = "amfi_code long, first_day int, last_day int, nav double, known_from long, known_to long"


def known_spans(days: list[int], navs: list[float], arrived: list[int]) -> Iterator[tuple[int, int, float, int, int | None]]:
    """Runs of days with the same history: first and last day, price, and when it was known from and to.

    ``days`` ascend. Between two prices all days have one history; the day of a
    price has its own. Looking back from a day, only a price that arrived before
    all later ones was ever the known one.
    """
    soonest = np.minimum.accumulate(np.array(arrived)[::-1])[::-1].tolist()
    # Prices that arrived before every later one so far, with their arrivals in ascending order.
    standing: list[int] = []
    for k, day in enumerate(days):
        while standing and arrived[standing[-1]] >= arrived[k]:
            standing.pop()
        standing.append(k)
        runs = [(day, day, soonest[k])]
        if k + 1 < len(days) and days[k + 1] > day + 1:
            runs.append((day + 1, days[k + 1] - 1, soonest[k + 1]))
        for first, last, visible in runs:
            periods: list[tuple[float, int, int | None]] = []
            for j in reversed(standing):
                start = max(arrived[j], visible)
                if periods and start >= periods[-1][1]:
                    break
                if periods and periods[-1][0] == navs[j]:
                    periods[-1] = (navs[j], start, periods[-1][2])
                else:
                    periods.append((navs[j], start, periods[-1][1] if periods else None))
            yield from ((first, last, *period) for period in periods)


def _fund_history(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("day")
    spans = list(known_spans(*(rows.column(c).to_pylist() for c in ("day", "nav", "arrived"))))
    columns = [list(c) for c in zip(*spans)]
    code = rows.column("amfi_code")[0].as_py()
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
    return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip([[code] * len(spans), *columns], kinds)], [c.split()[0] for c in SPANS.split(", ")])


def nav_known_history(raw: DataFrame) -> DataFrame:
    """One row per fund, day and period in which its price was the known one; ``known_to`` is null while it still is.

    The rows known at any moment are the cleaned daily prices that the rows
    received by then would give. A task sees the prices of one fund, one a day
    at most.
    """
    first = F.min(F.struct("received_at", not_nan("nav").alias("nav")))
    firsts = raw.where("date IS NOT NULL").groupBy("amfi_code", "date").agg(first.alias("_first")).where(F.col("_first.nav") > 0)
    points = firsts.select("amfi_code", F.unix_date("date").alias("day"), "_first.nav", F.unix_micros("_first.received_at").alias("arrived"))
    spans = points.groupBy("amfi_code").applyInArrow(_fund_history, SPANS)
    return spans.withColumn("day", F.explode(F.sequence("first_day", "last_day"))).select(
        "amfi_code", F.date_from_unix_date("day").alias("date"), "nav",
        F.timestamp_micros("known_from").alias("known_from"), F.timestamp_micros("known_to").alias("known_to"))


def known_at(history: DataFrame, moment: str) -> DataFrame:
    """The daily prices as they were known at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).select("amfi_code", "date", "nav")
