"""What investors hold: positions per fund and the money-weighted return of their SIPs.

Transactions meet prices on (fund, day), so even a fund with a large share of
all rows is spread over its days. Everything after that is a sum per investor
and fund.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def latest_prices(nav: DataFrame) -> DataFrame:
    """Each fund's last NAV date and the price on it."""
    return nav.groupBy("amfi_code").agg(F.max("date").alias("latest_date"), F.max_by("nav", "date").alias("latest_nav"))


def investor_positions(tx: DataFrame, nav: DataFrame, latest: DataFrame) -> DataFrame:
    """Units, money paid in and out, and current value per investor and fund.

    ``nav`` holds one price per fund and calendar day. Rows without a date or
    without a price on their day only count as ``unpriced_rows``. A position
    can be negative when purchases are missing from the feed.
    """
    orders = tx.where(F.col("transaction_type").isin("SIP", "Lumpsum", "Redemption")).select(
        "investor_id", "amfi_code", F.col("transaction_date").alias("date"), "amount_inr",
        (F.col("transaction_type") == "Redemption").alias("_sold"),
    )
    priced, amount = F.col("nav").isNotNull(), F.col("amount_inr")

    def total(value: Column, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows & priced, value)), F.lit(0.0))

    pairs = orders.join(nav, ["amfi_code", "date"], "left").groupBy("investor_id", "amfi_code").agg(
        total(amount, ~F.col("_sold")).alias("invested_inr"),
        total(amount, F.col("_sold")).alias("redeemed_inr"),
        (total(amount / F.col("nav"), ~F.col("_sold")) - total(amount / F.col("nav"), F.col("_sold"))).alias("_units"),
        F.count_if(~priced).alias("unpriced_rows"),
    )
    return pairs.join(latest, "amfi_code", "left").select(
        "investor_id", "amfi_code", "invested_inr", "redeemed_inr", F.round("_units", 4).alias("units"), "latest_nav",
        F.round(F.col("_units") * F.col("latest_nav"), 2).alias("value_inr"), "unpriced_rows",
    )


def growth_rates(days: pa.Array, amounts: pa.Array, values: pa.Array) -> pa.Array:
    """For each row the rate r at which sum(amount * (1 + r) ** (days / 365)) equals the value.

    All days and amounts are above 0. With x = log(1 + r), the logarithm of
    the sum is increasing and convex in x, so Newton's method falls steadily
    to the only root from any point above it. The first instalment alone,
    grown to the whole value, gives such a point.
    """
    if not len(days):
        return pa.array([], pa.float64())
    lengths = np.diff(days.offsets.to_numpy())
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    years = days.flatten().to_numpy() / DAYS_PER_YEAR
    paid = np.log(amounts.flatten().to_numpy())
    value = np.log(values.to_numpy())
    longest = np.maximum.reduceat(years, starts)
    first = np.maximum.reduceat(np.where(years == np.repeat(longest, lengths), paid, -np.inf), starts)
    x = (value - first) / longest
    for _ in range(200):
        grown = paid + np.repeat(x, lengths) * years
        top = np.maximum.reduceat(grown, starts)
        parts = np.exp(grown - np.repeat(top, lengths))
        total = np.add.reduceat(parts, starts)
        step = (top + np.log(total) - value) * total / np.add.reduceat(parts * years, starts)
        x = x - step
        if np.all(np.abs(step) <= 1e-14 * np.maximum(1.0, np.abs(x))):
            break
    return pa.array(np.expm1(x))


def sip_annual_returns(tx: DataFrame, nav: DataFrame, latest: DataFrame) -> DataFrame:
    """Money-weighted annual return of each investor's SIP in each fund.

    Instalments without a price on their day are left out. Instalments of one
    day are summed first, so a pair's list is as long as its days at most.
    Money paid on the last day is worth exactly what was paid, whatever the
    rate, so it is left out on both sides of the equation. The return is null
    when the first instalment is less than a year old.
    """
    sips = tx.where(F.col("transaction_type") == "SIP").select(
        "investor_id", "amfi_code", F.col("transaction_date").alias("date"), "amount_inr")
    by_day = sips.join(nav, ["amfi_code", "date"]).groupBy("investor_id", "amfi_code", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount_inr").alias("_paid"), F.first("nav").alias("_nav"))
    aged = by_day.join(latest, "amfi_code").withColumns({
        "_days": F.datediff("latest_date", "date"), "_value": F.col("_paid") / F.col("_nav") * F.col("latest_nav")})
    invested = F.col("_days") > 0
    pairs = aged.groupBy("investor_id", "amfi_code").agg(
        F.sum("_rows").alias("instalments"), F.sum("_paid").alias("invested_inr"), F.sum("_value").alias("value_inr"),
        F.max("_days").alias("_age"), F.sum(F.when(invested, F.col("_value"))).alias("_grown"),
        F.collect_list(F.when(invested, F.struct("_days", "_paid"))).alias("_paid_in"),
    )
    rate = F.arrow_udf(growth_rates, "double")
    figures = ["investor_id", "amfi_code", "instalments", "invested_inr", "value_inr"]
    old = pairs.where(F.col("_age") >= DAYS_PER_YEAR).select(
        *figures, rate(F.col("_paid_in._days"), F.col("_paid_in._paid"), F.col("_grown")).alias("annual_return"))
    young = pairs.where(F.col("_age") < DAYS_PER_YEAR).select(*figures, F.lit(None).cast("double").alias("annual_return"))
    return old.unionByName(young)


INVESTOR_POSITIONS_SQL = """
WITH latest AS (
    SELECT amfi_code, max_by(nav, date) AS latest_nav FROM clean_nav_history GROUP BY amfi_code
), priced AS (
    SELECT t.investor_id, t.amfi_code, t.amount_inr, n.nav, t.transaction_type = 'Redemption' AS sold
    FROM clean_investor_transactions t
    LEFT JOIN clean_nav_history n ON n.amfi_code = t.amfi_code AND n.date = t.transaction_date
    WHERE t.transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
), pairs AS (
    SELECT investor_id, amfi_code,
           coalesce(sum(amount_inr) FILTER (WHERE nav IS NOT NULL AND NOT sold), 0) AS invested_inr,
           coalesce(sum(amount_inr) FILTER (WHERE nav IS NOT NULL AND sold), 0) AS redeemed_inr,
           coalesce(sum(CASE WHEN sold THEN -amount_inr ELSE amount_inr END / nav), 0) AS net_units,
           count(*) FILTER (WHERE nav IS NULL) AS unpriced_rows
    FROM priced GROUP BY investor_id, amfi_code
)
SELECT p.investor_id, p.amfi_code, invested_inr, redeemed_inr, round(net_units, 4) AS units, latest_nav,
       round(net_units * latest_nav, 2) AS value_inr, unpriced_rows
FROM pairs p LEFT JOIN latest l ON l.amfi_code = p.amfi_code"""
