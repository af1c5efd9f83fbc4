"""Where the growth of clients' money in a fund comes from: new money or the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asset_growth_sources(tx: DataFrame, nav: DataFrame) -> DataFrame:
    """Opening and closing value, money in and out, and market gain of every fund and month.

    Months run from the first priced order to the last price, without gaps.
    Orders meet prices on (fund, day) and are added up before they are keyed by
    fund. Amounts are rounded last.
    """
    sold = F.col("transaction_type") == "Redemption"
    orders = tx.where(F.col("transaction_type").isin("SIP", "Lumpsum", "Redemption")).select(
        "amfi_code", F.col("transaction_date").alias("date"), F.when(~sold, F.col("amount_inr")).otherwise(0.0).alias("_in"),
        F.when(sold, F.col("amount_inr")).otherwise(0.0).alias("_out"))
    month = F.trunc("date", "month").alias("_month")
    flows = orders.join(nav, ["amfi_code", "date"]).groupBy("amfi_code", month).agg(
        F.sum("_in").alias("_bought"), F.sum("_out").alias("_redeemed"), F.sum((F.col("_in") - F.col("_out")) / F.col("nav")).alias("_units"))
    prices = nav.groupBy("amfi_code", month).agg(F.max_by("nav", "date").alias("_nav"))
    so_far = Window.partitionBy("amfi_code").orderBy("_month")
    # Prices have no gaps, so every month from the first order on has one.
    held = prices.join(flows, ["amfi_code", "_month"], "left").withColumn("_held", F.sum("_units").over(so_far)).where("_held IS NOT NULL")
    closing = F.col("_held") * F.col("_nav")
    values = held.select("amfi_code", "_month", closing.alias("_closing"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("_bought", "_redeemed")]).withColumn(
        "_opening", F.lag("_closing", 1, 0.0).over(so_far))
    gain = F.col("_closing") - F.col("_opening") - F.col("_bought") + F.col("_redeemed")
    return values.select(
        "amfi_code", F.date_format("_month", "yyyy-MM").alias("month"), F.round("_opening", 2).alias("opening_inr"), F.round("_bought", 2).alias("bought_inr"),
        F.round("_redeemed", 2).alias("redeemed_inr"), F.round(gain, 2).alias("market_gain_inr"), F.round("_closing", 2).alias("closing_inr"))


ASSET_GROWTH_SOURCES_SQL = """
WITH flows AS (
    SELECT t.amfi_code, date_trunc('month', n.date) AS m, sum(CASE WHEN transaction_type = 'Redemption' THEN 0 ELSE amount_inr END) AS bought,
           sum(CASE WHEN transaction_type = 'Redemption' THEN amount_inr ELSE 0 END) AS redeemed,
           sum(CASE WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE amount_inr END / n.nav) AS units
    FROM clean_investor_transactions t JOIN clean_nav_history n ON n.amfi_code = t.amfi_code AND n.date = t.transaction_date
    WHERE transaction_type IN ('SIP', 'Lumpsum', 'Redemption') GROUP BY 1, 2
), prices AS (
    SELECT amfi_code, date_trunc('month', date) AS m, max_by(nav, date) AS nav FROM clean_nav_history GROUP BY 1, 2
), held AS (
    SELECT p.amfi_code, p.m, coalesce(bought, 0) AS bought, coalesce(redeemed, 0) AS redeemed,
           sum(units) OVER (PARTITION BY p.amfi_code ORDER BY p.m) * nav AS closing
    FROM prices p LEFT JOIN flows f ON f.amfi_code = p.amfi_code AND f.m = p.m
), opened AS (
    SELECT *, lag(closing, 1, 0) OVER (PARTITION BY amfi_code ORDER BY m) AS opening FROM held WHERE closing IS NOT NULL
)
SELECT amfi_code, strftime(m, '%Y-%m') AS month, round(opening, 2) AS opening_inr, round(bought, 2) AS bought_inr, round(redeemed, 2) AS redeemed_inr,
       round(closing - opening - bought + redeemed, 2) AS market_gain_inr, round(closing, 2) AS closing_inr
FROM opened"""
