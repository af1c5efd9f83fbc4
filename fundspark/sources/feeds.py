"""Reading the raw feeds and describing them.

Raw feeds are one Parquet or headed CSV file (or folder) per table under a
source folder. CSV is read as text and converted to the declared schema, so a
malformed value becomes null instead of failing the whole load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from fundspark.functions.columns import text_to_double
from fundspark.session import list_folder

# The ten raw feeds the warehouse is loaded from, in load order.
RAW_FEEDS = (
    "fund_master",
    "nav_history",
    "investor_transactions",
    "scheme_performance",
    "portfolio_holdings",
    "benchmark_closes",
    "house_aum",
    "sip_inflows",
    "category_inflows",
    "folio_counts",
)


# Column types of the raw feeds, for files that state none.
FEED_SCHEMAS = {
    "fund_master": "amfi_code long, fund_house string, scheme_name string, category string, sub_category string, plan string, "
    "launch_date string, benchmark string, expense_ratio_pct double, exit_load_pct double, min_sip_amount double, "
    "min_lumpsum_amount double, fund_manager string, risk_category string, sebi_category_code string",
    "nav_history": "amfi_code long, date date, nav double, received_at timestamp",
    "investor_transactions": "investor_id string, transaction_date string, amfi_code long, transaction_type string, amount_inr double, "
    "state string, city string, city_tier string, age_group string, gender string, annual_income_lakh double, payment_mode string, "
    "kyc_status string, received_at timestamp",
    "scheme_performance": "amfi_code long, scheme_name string, fund_house string, category string, plan string, return_1yr_pct string, "
    "return_3yr_pct string, return_5yr_pct string, benchmark_3yr_pct string, alpha double, beta double, sharpe_ratio double, "
    "sortino_ratio double, std_dev_ann_pct double, max_drawdown_pct double, aum_crore double, expense_ratio_pct double, "
    "morningstar_rating int, risk_grade string",
    "portfolio_holdings": "amfi_code long, stock_symbol string, stock_name string, sector string, weight_pct double, "
    "market_value_cr double, current_price_inr double, portfolio_date string",
    "benchmark_closes": "date date, index_name string, close_value double",
    "house_aum": "date string, fund_house string, aum_lakh_crore double, aum_crore double, num_schemes long",
    "sip_inflows": "month string, sip_inflow_crore double, active_sip_accounts_crore double, new_sip_accounts_lakh double, "
    "sip_aum_lakh_crore double, yoy_growth_pct double",
    "category_inflows": "month string, category string, net_inflow_crore double",
    "folio_counts": "month string, total_folios_crore double, equity_folios_crore double, debt_folios_crore double, "
    "hybrid_folios_crore double, others_folios_crore double",
}

# Texts that stand for a missing value in CSV feeds.
NULL_MARKS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table as landed: ``name.parquet``, or ``name.csv`` where only that exists."""
    path, csv_path = table_path(source_dir, name), f"{source_dir.rstrip('/')}/{name}.csv"
    if name in FEED_SCHEMAS and list_folder(spark, path) is None and list_folder(spark, csv_path) is not None:
        return read_csv_feed(spark, csv_path, StructType.fromDDL(FEED_SCHEMAS[name]))
    return spark.read.parquet(path)


def _one_row_a_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the files is a row of its own, so that many tasks can share a file.

    Every quoted field then ends in its line, and no other text holds a quote or a carriage return.
    """
    line = F.col("value")
    unquoted = F.regexp_replace(line, r'(^|,)"[^"]*"(?:"[^"]*")*+(?=,|\r?\z)', "$1")
    blank = line.rlike(r"^[\x00-\x20]+$") & (line != "\r")  # such a line is a row only where rows may span lines
    unclear = unquoted.contains('"') | line.rlike(r"\r(?!\z)") | blank
    return spark.read.option("lineSep", "\n").text(path).where(unclear).isEmpty()


def read_csv_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV feed converted to ``schema`` by column name.

    A field that is empty, a null mark or unreadable as its column's type is
    null; other text stays as it is. Columns missing from the file are null.
    A file with line breaks inside fields is read by one task.
    """
    raw = spark.read.options(**CSV_FORMAT, multiLine=not _one_row_a_line(spark, path)).csv(path)

    def convert(field: StructField) -> Column:
        if field.name not in raw.columns:
            return F.lit(None).cast(field.dataType).alias(field.name)
        text = F.when(~F.col(field.name).isin(*NULL_MARKS), F.col(field.name))
        return (text_to_double(text) if isinstance(field.dataType, DoubleType) else text.try_cast(field.dataType)).alias(field.name)

    return raw.select(*[convert(field) for field in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write the rows of ``df`` to a new folder of headed CSV files; null is an empty field."""
    exact = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema.fields]
    df.select(*exact).write.options(**CSV_FORMAT).csv(path)


def feed_catalog(tables: dict[str, DataFrame], order: Sequence[str] | None = None) -> DataFrame:
    """Row count, width, first five column names and a join-key hint per table.

    The counts of all tables are computed in one Spark job (a union of
    one-row aggregates), not one job per table.
    """
    names = list(order or tables.keys())
    rows = None
    for name in names:
        df = tables[name]
        cols = df.columns
        hint = "amfi_code" if "amfi_code" in cols else "date/month"
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("long"),
            F.lit(len(cols)).cast("long").alias("columns"),
            F.lit(",".join(cols[:5])).alias("first_columns"),
            F.lit(hint).alias("join_hint"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
