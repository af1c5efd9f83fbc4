"""Matching what investors sell to what they bought, oldest purchases first.

An investor's purchases in a fund fill a line of units, and so do the sales
that they cover. Cutting both lines at every purchase and sale leaves pieces
that belong to one of each, so two windows per investor and fund do the
matching and no purchase is ever paired with every sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.ordering import slice_count

# Units are counted in ten-thousandths, so running totals are exact.
UNIT_PARTS = 10_000
PAIR = ("investor_id", "amfi_code")


def daily_orders(tx: DataFrame, nav: DataFrame, slices: int | None = None) -> DataFrame:
    """Units bought and sold per investor, fund and day with a price, in ten-thousandths.

    Transactions meet prices on (fund, day), so a fund with a large share of
    all rows is spread over its days. ``slices`` is the number of tasks that share them.
    """
    sold = F.col("transaction_type") == "Redemption"
    orders = tx.where(F.col("transaction_type").isin("SIP", "Lumpsum", "Redemption")).select(
        *PAIR, F.col("transaction_date").alias("date"), F.when(~sold, F.col("amount_inr")).alias("_in"), F.when(sold, F.col("amount_inr")).alias("_out"))
    if slices:
        orders = orders.repartition(slices, "amfi_code", "date")

    def units(amount: str):
        return F.coalesce(F.round(F.sum(amount) / F.first("nav"), 4) * UNIT_PARTS, F.lit(0.0))

    return orders.join(nav, ["amfi_code", "date"]).groupBy(*PAIR, "date").agg(
        F.first("nav").alias("nav"), F.round(units("_in")).cast("long").alias("bought"), F.round(units("_out")).cast("long").alias("sold"))


def realised_gains(tx: DataFrame, nav: DataFrame) -> DataFrame:
    """One row per sale and purchase it uses up, with the cost, proceeds and gain of the matched units.

    A day's purchases in a fund are one lot and its redemptions one sale. Lots
    serve sales of their own day and later ones. Units that no earlier lot
    covers form a row without a purchase, cost or gain, and later lots never
    cover them. The more transactions there are, the more tasks share the
    investors, so what one task sorts stays the same.
    """
    slices = slice_count(tx)
    orders = daily_orders(tx, nav, slices)
    if slices:
        orders = orders.repartition(slices, *PAIR)
    so_far = Window.partitionBy(*PAIR).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy(*PAIR).orderBy("date")
    totals = orders.withColumns({"_lots": F.sum("bought").over(so_far), "_sales": F.sum("sold").over(so_far)})
    # Sales beyond all lots so far stay uncovered for good.
    missing = totals.withColumn("_missing", F.max(F.greatest(F.col("_sales") - F.col("_lots"), F.lit(0))).over(so_far))
    days = missing.withColumns({
        "_covered": F.col("_sales") - F.col("_missing"), "_short": F.col("_missing") - F.lag("_missing", 1, 0).over(by_day)})
    on_day = F.struct("date", "nav")
    nothing = F.lit(None).cast("struct<date: date, nav: double>")
    cuts = F.array_compact(F.array(
        F.when(F.col("bought") > 0, F.struct(F.col("_lots").alias("end"), on_day.alias("lot"), nothing.alias("sale"))),
        F.when(F.col("sold") > F.col("_short"), F.struct(F.col("_covered").alias("end"), nothing.alias("lot"), on_day.alias("sale"))),
    ))
    # From the far end, the last lot and sale seen are those that a piece belongs to.
    back = Window.partitionBy(*PAIR).orderBy(F.desc("end"))
    reached = back.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = days.select(*PAIR, F.inline(cuts)).select(
        *PAIR, (F.col("end") - F.lead("end", 1, 0).over(back)).alias("_parts"),
        F.last("lot", ignorenulls=True).over(reached).alias("lot"), F.last("sale", ignorenulls=True).over(reached).alias("sale"))
    uncovered = days.where("_short > 0").select(*PAIR, F.col("_short").alias("_parts"), nothing.alias("lot"), on_day.alias("sale"))
    units = F.col("_parts") / UNIT_PARTS
    return pieces.where("_parts > 0 AND sale IS NOT NULL").unionByName(uncovered).select(
        *PAIR, F.col("sale.date").alias("redeemed_on"), F.col("lot.date").alias("bought_on"), units.alias("units"),
        (units * F.col("lot.nav")).alias("cost_inr"), (units * F.col("sale.nav")).alias("proceeds_inr"),
        (units * F.col("sale.nav") - units * F.col("lot.nav")).alias("gain_inr"),
    )


REALISED_GAINS_SQL = """
WITH days AS (
    SELECT t.investor_id, t.amfi_code, n.date, any_value(n.nav) AS nav,
           CAST(round(coalesce(round(sum(t.amount_inr) FILTER (WHERE transaction_type <> 'Redemption') / any_value(n.nav), 4), 0) * 10000) AS BIGINT) AS bought,
           CAST(round(coalesce(round(sum(t.amount_inr) FILTER (WHERE transaction_type = 'Redemption') / any_value(n.nav), 4), 0) * 10000) AS BIGINT) AS sold
    FROM clean_investor_transactions t JOIN clean_nav_history n ON n.amfi_code = t.amfi_code AND n.date = t.transaction_date
    WHERE t.transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
    GROUP BY t.investor_id, t.amfi_code, n.date
), totals AS (
    SELECT *, sum(bought) OVER so_far AS lots, sum(sold) OVER so_far AS sales
    FROM days WINDOW so_far AS (PARTITION BY investor_id, amfi_code ORDER BY date)
), missing AS (
    SELECT *, max(greatest(sales - lots, 0)) OVER (PARTITION BY investor_id, amfi_code ORDER BY date) AS missing FROM totals
), lines AS (
    SELECT *, sales - missing AS covered, missing - lag(missing, 1, 0) OVER (PARTITION BY investor_id, amfi_code ORDER BY date) AS short FROM missing
), matched AS (
    SELECT s.investor_id, s.amfi_code, s.date AS redeemed_on, l.date AS bought_on, s.nav AS sale_nav, l.nav AS lot_nav,
           least(s.covered, l.lots) - greatest(s.covered - (s.sold - s.short), l.lots - l.bought) AS parts
    FROM lines s JOIN lines l ON l.investor_id = s.investor_id AND l.amfi_code = s.amfi_code
     AND l.lots > s.covered - (s.sold - s.short) AND l.lots - l.bought < s.covered
    WHERE s.sold > s.short AND l.bought > 0
    UNION ALL
    SELECT investor_id, amfi_code, date, NULL, nav, NULL, short FROM lines WHERE short > 0
)
SELECT investor_id, amfi_code, redeemed_on, bought_on, parts / 10000.0 AS units, parts / 10000.0 * lot_nav AS cost_inr,
       parts / 10000.0 * sale_nav AS proceeds_inr, parts / 10000.0 * sale_nav - parts / 10000.0 * lot_nav AS gain_inr
FROM matched"""
