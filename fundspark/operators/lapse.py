"""Chance that a SIP investor stops paying, learned from how earlier investors behaved.

Investors are put in a few classes by how many of their SIPs still run and by
the weeks since their last instalment. The chance of a class is the share of
its investors who stopped at earlier dates. These shares are counts, so the
same rows always give the same scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.joins import attach_row


def investor_snapshots(sips: DataFrame, horizon: int, earlier: int, running: int) -> DataFrame:
    """State of each investor at the cut and at ``earlier`` dates before it, ``horizon`` days apart.

    ``back`` is 0 at the cut, which lies ``horizon`` days before the latest
    instalment. ``stopped`` says that no instalment followed within the
    horizon. One investor's rows shrink to one per fund before they meet.
    """
    dated = attach_row(sips, sips.agg(F.date_sub(F.max("transaction_date"), horizon).alias("_cut")))
    day = F.col("transaction_date")
    cuts = [F.date_sub("_cut", horizon * back) for back in range(earlier + 1)]
    states = []
    for back, cut in enumerate(cuts):
        seen = day <= cut
        states.append(F.struct(
            F.lit(back).alias("back"), F.first(cut).alias("cut"), F.count_if(seen).alias("paid"),
            F.max(F.when(seen, day)).alias("last"), F.min(F.when(~seen, day)).alias("following"),
        ))
    per_fund = dated.groupBy("investor_id", "amfi_code").agg(F.array(*states).alias("_states"))
    return per_fund.select("investor_id", F.inline("_states")).groupBy("investor_id", "back").agg(
        F.first("cut").alias("cut"), F.sum("paid").alias("paid"), F.max("last").alias("last_sip"),
        F.count_if(F.datediff("cut", "last") < running).alias("running"),
        F.coalesce(F.min("following") > F.date_add(F.first("cut"), horizon), F.lit(True)).alias("stopped"),
    )


def sip_lapse_forecast(
    tx: DataFrame, horizon: int = 90, min_sips: int = 6, max_idle: int = 60, earlier: int = 4, running: int = 35
) -> DataFrame:
    """Chance of stopping within ``horizon`` days for every regular investor who still pays.

    ``lapsed`` tells what happened after the cut; scores use only rows up to
    the cut. An investor with fewer than ``min_sips`` instalments or idle for
    more than ``max_idle`` days is left out. A SIP runs while its last
    instalment is less than ``running`` days old. A class with few earlier
    investors leans on the share over all classes, and without any earlier
    investor every score is one half.
    """
    sips = tx.where((F.col("transaction_type") == "SIP") & F.col("transaction_date").isNotNull())
    idle = F.datediff("cut", "last_sip")
    regular = investor_snapshots(sips, horizon, earlier, running).where((F.col("paid") >= min_sips) & (idle <= max_idle))
    classed = regular.withColumns({"_weeks": F.floor(idle / 7), "_running": F.least("running", F.lit(3))})
    past = classed.where(F.col("back") > 0).groupBy("_weeks", "_running").agg(
        F.count(F.lit(1)).alias("_seen"), F.count_if("stopped").alias("_stopped"))
    overall = past.agg(((F.coalesce(F.sum("_stopped"), F.lit(0)) + 1) / (F.coalesce(F.sum("_seen"), F.lit(0)) + 2)).alias("_share"))
    now = attach_row(classed.where(F.col("back") == 0).join(past, ["_weeks", "_running"], "left"), overall)
    seen, stopped = F.coalesce("_seen", F.lit(0)), F.coalesce("_stopped", F.lit(0))
    score = (stopped + 10 * F.col("_share")) / (seen + 10)
    return now.select("investor_id", "last_sip", F.col("stopped").alias("lapsed"), score.alias("lapse_score"))
