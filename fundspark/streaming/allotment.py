"""Units for orders while orders and prices arrive, in whatever order they come.

Both feeds are read as one stream. Each batch stores its orders and prices,
then prices two kinds of orders: the new ones, and earlier ones on days whose
price has changed. That covers orders that waited for a price, and the filled
days after a late one. An order's newest allotment is the one that counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.operators.cleaning import fill_daily, standardise_transactions, valid_nav
from fundspark.plans.outputs import output_root
from fundspark.streaming.jobs import NAV_ROWS, landed_stream, nav_merge_batch, read_batches, row_ids, run_to_end

ORDER_COLUMNS = ("investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr")
ORDER = "order_id long, investor_id string, amfi_code long, transaction_date date, transaction_type string, amount_inr double"
ORDERS = f"{ORDER}, month string"
ALLOTTED = f"{ORDER}, nav double, units double, batch_id long"
PRICE_COLUMNS = ("amfi_code", "date", "nav", "received_at")


def repriced_days(valid: DataFrame, arrived: DataFrame) -> DataFrame:
    """Days whose filled price may have changed with the ``arrived`` rows; ``valid`` holds all prices that now count.

    A price decides its own day and, by filling, the days up to the next one.
    The newest price also closes the gap before it. So each arrival can change
    the days between the prices on either side of it.
    """
    days = valid.select("amfi_code", "date", F.lit(True).alias("_valid"), F.lit(False).alias("_arrived")).unionByName(
        arrived.select("amfi_code", "date", F.lit(False).alias("_valid"), F.lit(True).alias("_arrived"))
    ).groupBy("amfi_code", "date").agg(F.max("_valid").alias("_valid"), F.max("_arrived").alias("_arrived"))
    fund = Window.partitionBy("amfi_code")
    price_day = F.when(F.col("_valid"), F.col("date"))
    before = F.max(price_day).over(fund.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(price_day).over(fund.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1))
    spans = days.withColumns({"_from": F.coalesce(F.date_add(before, 1), "date"), "_to": F.coalesce(F.date_sub(after, 1), "date")})
    return spans.where("_arrived").select("amfi_code", F.explode(F.sequence("_from", "_to")).alias("transaction_date")).distinct()


def allot_batch(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: store a batch's orders and prices and write every allotment that they change."""
    store_prices = nav_merge_batch(f"{root}/prices")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_prices(batch.where(~F.col("is_order")).select(*PRICE_COLUMNS), batch_id)
        month = F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit("none"))
        orders = batch.where("is_order").select(row_ids(batch_id).alias("order_id"), *ORDER_COLUMNS, month.alias("month"))
        orders.write.mode("overwrite").partitionBy("month").parquet(f"{root}/orders/batch_id={batch_id}")
        stored = spark.read.schema(ORDERS).parquet(f"{root}/orders/batch_id={batch_id}")
        valid = valid_nav(read_batches(spark, f"{root}/prices", NAV_ROWS, batch_id + 1))
        earlier = read_batches(spark, f"{root}/orders", ORDERS, batch_id)
        if earlier is not None:
            arrived = spark.read.schema("amfi_code long, date date").parquet(f"{root}/prices/batch_id={batch_id}")
            days = repriced_days(valid, arrived)
            # Orders are stored by month, so only months with a changed price are read.
            months = [r.month for r in days.select(month.alias("month")).distinct().collect()]
            touched = earlier.where(F.col("month").isin(months)).join(days, ["amfi_code", "transaction_date"], "left_semi")
            stored = stored.unionByName(touched.select(*stored.columns))
        priced = stored.join(fill_daily(valid).withColumnRenamed("date", "transaction_date"), ["amfi_code", "transaction_date"], "left")
        allotted = priced.select("order_id", *ORDER_COLUMNS, "nav", (F.col("amount_inr") / F.col("nav")).alias("units"))
        allotted.write.mode("overwrite").parquet(f"{root}/allotted/batch_id={batch_id}")

    return handle


def stream_unit_allotment(spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_batch: int = 100) -> DataFrame:
    """Process all landed orders and prices as a stream; return every order with its price and units.

    Both are null while an order has no date or its fund no price on that day.
    """
    root = f"{output_root(spark, source_dir, out_dir)}/stream/unit_allotment"
    orders = standardise_transactions(landed_stream(spark, source_dir, "investor_transactions", files_per_batch)).where(
        F.col("transaction_type").isin("SIP", "Lumpsum", "Redemption")).select(*ORDER_COLUMNS, F.lit(True).alias("is_order"))
    prices = landed_stream(spark, source_dir, "nav_history", files_per_batch).select(*PRICE_COLUMNS, F.lit(False).alias("is_order"))
    run_to_end(orders.unionByName(prices, allowMissingColumns=True), allot_batch(root), f"{root}/_checkpoint")
    figures = F.struct(*ORDER_COLUMNS, "nav", "units")
    newest = read_batches(spark, f"{root}/allotted", ALLOTTED).groupBy("order_id").agg(F.max_by(figures, "batch_id").alias("_newest"))
    return newest.select("_newest.*")


UNIT_ALLOTMENT_SQL = """
SELECT t.investor_id, t.amfi_code, t.transaction_date, t.transaction_type, t.amount_inr, n.nav, t.amount_inr / n.nav AS units
FROM clean_investor_transactions t LEFT JOIN clean_nav_history n ON n.amfi_code = t.amfi_code AND n.date = t.transaction_date
WHERE t.transaction_type IN ('SIP', 'Lumpsum', 'Redemption')"""
