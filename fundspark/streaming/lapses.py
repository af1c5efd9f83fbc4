"""Alerts on regular investors who stop paying, raised while their instalments arrive.

The stream's state holds every investor's SIP days. The watermark is the latest
SIP day seen so far, and a timer on it finds investors whose next instalment
is overdue, even if nothing more arrives from them. Instalments that arrive
late change the days in the middle, so an investor's alerts are always derived
from all of them, and written again as one list when they differ.

Calling Python costs far more than looking at one investor's few days. So
investors share a fixed number of groups, and a call handles a whole group.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundspark.operators.cleaning import standardise_transactions
from fundspark.plans.outputs import output_root
from fundspark.streaming.jobs import landed_stream, read_batches, run_to_end

DAY_MS = 86_400_000
# Spark drops rows that are later than the watermark's delay. Event times are moved ahead
# by the same hundred years, so the watermark is still the latest SIP day itself.
LATEST_ARRIVAL_DAYS = 36_500
ALERTS = "alerts array<struct<last_sip: int, num_sips: long, resumed_on: int>>"
# Groups of investors. Stored state is found by group, so this number stays as it is.
GROUPS = 4096
# A group's investors, pickled: {investor: (instalments by day, alerts last written, day that may bring the next one)}.
STATE = "investors binary"
NOT_RESUMED = -1


def lapses(days: list[int], instalments: list[int], today: int, min_sips: int, max_gap: int) -> tuple[list[tuple[int, int, int]], int | None]:
    """An investor's alerts ``(last day, instalments so far, next day)`` as of ``today``, and the day that may bring the next one.

    ``days`` ascend. A gap that is still open has the next day ``NOT_RESUMED``.
    """
    so_far = accumulate(instalments)
    found = [(day, n, after) for day, n, after in zip(days, so_far, [*days[1:], NOT_RESUMED]) if n >= min_sips]
    closed = [alert for alert in found if alert[2] != NOT_RESUMED and alert[2] - alert[0] > max_gap]
    if not found:
        return closed, None
    due = days[-1] + max_gap + 1
    return (closed + found[-1:], None) if due <= today else (closed, due)


def watch_investors(min_sips: int, max_gap: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State function: take in a group's new SIP days, or a timer, and return the alerts of investors for whom they changed."""

    def watch(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        investors = pickle.loads(state.get[0]) if state.exists else {}
        today = state.getCurrentWatermarkMs() // DAY_MS
        paid: Counter[tuple[str, int]] = Counter()
        for rows in arrived:
            paid.update(zip(rows["investor_id"].tolist(), rows["day"].tolist()))
        awake = {investor for investor, (_, _, due) in investors.items() if due is not None and due <= today}
        for (investor, day), n in paid.items():
            counts = investors.setdefault(investor, ({}, [], None))[0]
            counts[day] = counts.get(day, 0) + n
            awake.add(investor)
        changed = {}
        for investor in awake:
            counts, written, _ = investors[investor]
            days = sorted(counts)
            alerts, due = lapses(days, [counts[day] for day in days], today, min_sips, max_gap)
            investors[investor] = (counts, alerts, due)
            if alerts != written:
                changed[investor] = [{"last_sip": day, "num_sips": n, "resumed_on": None if after == NOT_RESUMED else after} for day, n, after in alerts]
        state.update((pickle.dumps(investors, protocol=5),))
        dues = [due for _, _, due in investors.values() if due is not None]
        if dues:
            # A timer fires once the watermark is past it, so it is set just before the day.
            state.setTimeoutTimestamp(min(dues) * DAY_MS - 1)
        if changed:
            yield pd.DataFrame({"investor_id": list(changed), "alerts": list(changed.values())})

    return watch


def write_alerts(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: store the changed lists of one batch; a replayed batch replaces its own."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return handle


def current_alerts(spark: SparkSession, path: str, max_gap: int) -> DataFrame:
    """The alerts that stand: each investor's latest list."""
    latest = read_batches(spark, path, f"investor_id string, {ALERTS}, batch_id long").groupBy("investor_id").agg(F.max_by("alerts", "batch_id").alias("alerts"))
    last_sip = F.date_from_unix_date("last_sip")
    return latest.select("investor_id", F.inline("alerts")).select(
        "investor_id", last_sip.alias("last_sip"), "num_sips", F.date_add(last_sip, max_gap + 1).alias("alert_on"),
        F.date_from_unix_date("resumed_on").alias("resumed_on"))


def stream_sip_lapse_alerts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, min_sips: int = 6, max_gap: int = 35, files_per_batch: int = 100
) -> DataFrame:
    """Process all landed transactions as a stream; return the alerts that stand after them.

    An investor with at least ``min_sips`` instalments is reported when more
    than ``max_gap`` days pass without another, measured up to the latest SIP
    day of all investors while the gap is open. Alerts that a late instalment
    disproves are withdrawn, others get their right count and day of return.
    """
    root = output_root(spark, source_dir, out_dir)
    path = f"{root}/stream/sip_lapse_alert_lists"
    sips = standardise_transactions(landed_stream(spark, source_dir, "investor_transactions", files_per_batch)).where(
        "transaction_type = 'SIP' AND transaction_date IS NOT NULL AND investor_id IS NOT NULL")
    day = F.unix_date("transaction_date")
    seen = F.timestamp_seconds((day + LATEST_ARRIVAL_DAYS).cast("long") * 86_400)
    group = F.pmod(F.xxhash64("investor_id"), F.lit(GROUPS)).alias("investors")
    dated = sips.select(group, "investor_id", day.alias("day"), seen.alias("seen")).withWatermark("seen", f"{LATEST_ARRIVAL_DAYS} days")
    alerts = dated.groupBy("investors").applyInPandasWithState(
        watch_investors(min_sips, max_gap), f"investor_id string, {ALERTS}", STATE, "update", GroupStateTimeout.EventTimeTimeout)
    run_to_end(alerts, write_alerts(path), f"{root}/stream/_checkpoints/sip_lapse_alert_lists", "update")
    return current_alerts(spark, path, max_gap)


SIP_LAPSE_ALERTS_SQL = """
WITH sips AS (
    SELECT investor_id, transaction_date AS last_sip, count(*) AS n FROM clean_investor_transactions
    WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT investor_id, last_sip, sum(n) OVER w AS num_sips, lead(last_sip) OVER w AS resumed_on, (SELECT max(last_sip) FROM sips) AS latest
    FROM sips WINDOW w AS (PARTITION BY investor_id ORDER BY last_sip)
)
SELECT investor_id, last_sip, CAST(num_sips AS BIGINT) AS num_sips, last_sip + 36 AS alert_on, resumed_on
FROM gaps WHERE num_sips >= 6 AND coalesce(resumed_on, latest) - last_sip > 35"""
