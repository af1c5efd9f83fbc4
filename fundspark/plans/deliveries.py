"""Bringing NAV and transaction tables up to date, one dated delivery after the other.

Each delivery adds one folder of rows to either table and touches no earlier
one. It counts as loaded once it stands in the delivery log, which is written
last: after a stop, an unfinished delivery is loaded again under a new folder
and its first attempt is never read. A delivery that the log names already
is skipped, so repeating it changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fundspark.functions.columns import not_nan
from fundspark.operators.cleaning import (
    TRANSACTION_COLUMNS, fill_daily, first_received_nav, keep_positive_amounts, label_transactions,
)
from fundspark.plans.outputs import publish, run_concurrently
from fundspark.session import list_folder

NAV_SCHEMA = "amfi_code long, date date, received_at timestamp, nav double"
# ``nav_months`` are the months of the prices in a load, each in a folder of its own.
LOG_COLUMNS = {
    "delivery": "string", "load": "string", "nav_rows": "long", "nav_added": "long", "nav_months": "array<string>",
    "transaction_rows": "long", "transactions_added": "long", "last_id": "long",
}
LOG_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in LOG_COLUMNS.items())


class DeliveredTables:
    """NAV and transaction tables under ``root`` that grow by deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.loaded: list[Row] = self.log().collect()

    def log(self) -> DataFrame:
        """One row per loaded delivery."""
        path = f"{self.root}/delivery_log"
        if not list_folder(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def _first_rows(self, months: set[str] | None = None) -> DataFrame:
        """Stored NAV rows, of the given months only if any are given.

        They hold the first row of each fund and day, and later found rows that had been received earlier.
        """
        paths = [
            f"{self.root}/nav_first_rows/load={r.load}/month={m}"
            for r in self.loaded for m in r.nav_months if months is None or m in months
        ]
        if not paths:
            return self.spark.createDataFrame([], NAV_SCHEMA)
        return self.spark.read.schema(NAV_SCHEMA).parquet(*paths)

    def nav(self) -> DataFrame:
        """Daily NAV without gaps; a late price also replaces the filled days after it."""
        return fill_daily(first_received_nav(self._first_rows()).where(F.col("nav") > 0))

    def transactions(self) -> DataFrame:
        """Cleaned transactions of all deliveries, each with an id of its own."""
        return self.spark.read.parquet(*[f"{self.root}/transactions/load={r.load}" for r in self.loaded])

    def _add_nav(self, raw: DataFrame, load: str) -> tuple[int, int, list[str]]:
        """Store a delivery's first rows that no earlier load has; return its rows, the valid new days and their months."""
        month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none"))
        first = F.min(F.struct(F.col("received_at").cast("timestamp").alias("received_at"), not_nan("nav").alias("nav")))
        rows = raw.groupBy("amfi_code", "date").agg(first.alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
            "amfi_code", "date", "_first.*", "_rows", month.alias("month"))
        months = [r.month for r in raw.select(month.alias("month")).distinct().collect()]
        if not months:
            return 0, 0, []
        # Only the months that this delivery touches are read again.
        known = self._first_rows(set(months)).groupBy("amfi_code", "date").agg(F.min("received_at").alias("_known"))
        rows = rows.join(known, ["amfi_code", "date"], "left")
        counts = Observation()
        new = F.col("_known").isNull()
        rows.observe(
            counts, F.sum("_rows").alias("rows"), F.count_if(new & (F.col("nav") > 0)).alias("added")
        ).where(new | (F.col("received_at") < F.col("_known"))).select(
            "amfi_code", "date", "received_at", "nav", "month"
        ).write.partitionBy("month").parquet(f"{self.root}/nav_first_rows/load={load}")
        stored = list_folder(self.spark, f"{self.root}/nav_first_rows/load={load}")
        return counts.get["rows"], counts.get["added"], [m for m in months if f"month={m}" in stored]

    def _add_transactions(self, raw: DataFrame, load: str, last_id: int) -> tuple[int, int, int]:
        """Store a delivery's cleaned transactions; return its rows, the rows kept and the last id given."""
        seen, kept = Observation(), Observation()
        numbered = keep_positive_amounts(raw.observe(seen, F.count(F.lit(1)).alias("rows"))).withColumn(
            "transaction_id", F.monotonically_increasing_id() + F.lit(last_id + 1))
        label_transactions(numbered).select(*TRANSACTION_COLUMNS).observe(
            kept, F.count(F.lit(1)).alias("rows"), F.max("transaction_id").alias("last")
        ).write.parquet(f"{self.root}/transactions/load={load}")
        return seen.get["rows"], kept.get["rows"], max(last_id, kept.get["last"] or 0)

    def add(self, delivery: str, nav: DataFrame, transactions: DataFrame) -> None:
        """Merge one delivery of raw rows into both tables, unless it is loaded already."""
        if delivery in {r.delivery for r in self.loaded}:
            return
        load = uuid.uuid4().hex
        last_id = max((r.last_id for r in self.loaded), default=0)
        done = run_concurrently({
            "nav": lambda: self._add_nav(nav, load),
            "transactions": lambda: self._add_transactions(transactions, load, last_id),
        })
        entry = Row(*LOG_COLUMNS)(delivery, load, *done["nav"], *done["transactions"])
        values = [F.lit(v).cast(kind).alias(name) for (name, kind), v in zip(LOG_COLUMNS.items(), entry)]
        self.spark.range(0, 1, numPartitions=1).select(*values).write.mode("append").parquet(f"{self.root}/delivery_log")
        self.loaded.append(entry)


def load_deliveries(spark: SparkSession, deliveries: Iterable[tuple[str, DataFrame, DataFrame]], root: str) -> DataFrame:
    """Load ``(name, raw NAV rows, raw transactions)`` in order; return the counts of every delivery.

    The filled NAV table is then written once as the new version of ``fact_nav``.
    """
    tables = DeliveredTables(spark, root)
    for name, nav, transactions in deliveries:
        tables.add(name, nav, transactions)
    publish(tables.nav(), f"{tables.root}/fact_nav")
    return tables.log().drop("load", "nav_months", "last_id")
