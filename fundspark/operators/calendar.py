"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_date_dimension(*date_columns: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest date of the inputs.

    Each input is a one-column DataFrame of dates. Only their overall minimum
    and maximum travel to the final step, so the inputs are reduced by
    partial aggregation; the calendar itself is bounded by the date span.
    """
    spans = None
    for df in date_columns:
        c = df.columns[0]
        one = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"))
        spans = one if spans is None else spans.unionByName(one)
    bounds = spans.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        F.weekday("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        (F.weekday("date") >= 5).cast("int").alias("is_weekend"),
    )


CALENDAR_SQL = """
build_date_dimension AS (
    WITH all_dates AS (
        SELECT date FROM clean_nav_history
        UNION ALL SELECT transaction_date FROM clean_investor_transactions WHERE transaction_date IS NOT NULL
        UNION ALL SELECT date FROM clean_benchmark_closes WHERE date IS NOT NULL
    ), bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM all_dates)
    SELECT CAST(g.generate_series AS DATE) AS date,
           CAST(year(g.generate_series) AS INTEGER) AS year,
           CAST(month(g.generate_series) AS INTEGER) AS month,
           CAST(day(g.generate_series) AS INTEGER) AS day,
           CAST(quarter(g.generate_series) AS INTEGER) AS quarter,
           CAST(isodow(g.generate_series) - 1 AS INTEGER) AS day_of_week,
           dayname(g.generate_series) AS day_name,
           monthname(g.generate_series) AS month_name,
           CASE WHEN isodow(g.generate_series) >= 6 THEN 1 ELSE 0 END AS is_weekend
    FROM bounds, generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g
)"""
