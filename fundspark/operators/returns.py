"""Daily returns and drawdowns of NAV and index series.

All windows are partitioned by the series id. A fund's series is bounded by
its number of calendar days, so the windows scale with the number of funds,
and after the NAV cleaning shuffle (by ``amfi_code``) they need no further
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.columns import safe_ratio


def _series_window(key: str = "amfi_code", date: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(date)


def daily_return_column(key: str = "amfi_code") -> Column:
    """nav / previous row's nav - 1 within each series (null on the first row)."""
    return safe_ratio(F.col("nav"), F.lag("nav").over(_series_window(key))) - 1


def daily_returns(nav: DataFrame, key: str = "amfi_code") -> DataFrame:
    """``daily_return`` = nav / previous row's nav - 1; null on each series' first row."""
    return nav.select(key, "date", "nav", daily_return_column(key).alias("daily_return"))


def benchmark_returns(closes: DataFrame, index: str = "NIFTY100") -> DataFrame:
    """Returns of one index over its own trading days (no filling); first day dropped."""
    series = closes.where((F.col("index_name") == index) & F.col("date").isNotNull())
    prev = F.lag("close_value").over(Window.partitionBy("index_name").orderBy("date"))
    out = series.select(
        "index_name", "date", (safe_ratio(F.col("close_value"), prev) - 1).alias("index_return"),
        prev.isNull().alias("_first"),
    )
    return out.where(~F.col("_first")).drop("_first")


def drawdown_series(nav: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Running peak and ``drawdown`` = nav / running peak - 1 on every row."""
    run = _series_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max("nav").over(run)
    return nav.select(
        key, "date", "nav", peak.alias("running_max"), (F.col("nav") / peak - 1).alias("drawdown")
    )


def drawdown_tagged(nav: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Rows with running peak, drawdown and the series' worst point (``_worst``).

    The worst point is a whole-series window on the fund's own partition,
    so it adds no exchange.
    """
    run = _series_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max("nav").over(run)
    with_dd = nav.withColumns({"running_max": peak}).withColumn("drawdown", F.col("nav") / F.col("running_max") - 1)
    worst = F.min(F.struct("drawdown", "date", "running_max")).over(Window.partitionBy(key))
    return with_dd.withColumn("_worst", worst)


def drawdown_parts() -> tuple[list, list]:
    """Aggregates over :func:`drawdown_tagged` rows and the worst-drawdown columns.

    trough = first date at the deepest drawdown; peak = last date on or
    before it where nav equals the running peak; recovery = first date on or
    after it with nav at least the peak's nav, else ``Unrecovered``.
    """
    trough_date = F.col("_worst.date")
    peak_nav = F.col("_worst.running_max")
    aggs = [
        F.first("_worst.drawdown").alias("_max_dd"),
        F.max(F.when((F.col("date") <= trough_date) & (F.col("nav") == F.col("running_max")), F.col("date"))).alias("_peak"),
        F.first(trough_date).alias("_trough"),
        F.min(F.when((F.col("date") >= trough_date) & (F.col("nav") >= peak_nav), F.col("date"))).alias("_recovery"),
    ]
    fmt = "yyyy-MM-dd"
    finals = [
        F.col("_max_dd").alias("max_drawdown"),
        F.date_format("_peak", fmt).alias("worst_drawdown_peak"),
        F.date_format("_trough", fmt).alias("worst_drawdown_trough"),
        F.coalesce(F.date_format("_recovery", fmt), F.lit("Unrecovered")).alias("worst_drawdown_recovery"),
    ]
    return aggs, finals


def max_drawdown(nav: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Deepest drawdown per fund with its peak, trough and recovery dates (yyyy-MM-dd)."""
    aggs, finals = drawdown_parts()
    return drawdown_tagged(nav, key).groupBy(key).agg(*aggs).select(key, *finals)


DAILY_RETURNS_SQL = """
daily_returns AS (
    SELECT amfi_code, date, nav,
           nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
    FROM clean_nav_history
)"""

BENCHMARK_RETURNS_SQL = """
benchmark_returns AS (
    SELECT index_name, date, index_return FROM (
        SELECT index_name, date,
               close_value / lag(close_value) OVER (ORDER BY date) - 1 AS index_return,
               row_number() OVER (ORDER BY date) AS rn
        FROM clean_benchmark_closes WHERE index_name = 'NIFTY100' AND date IS NOT NULL
    ) WHERE rn > 1
)"""

DRAWDOWN_SERIES_SQL = """
drawdown_series AS (
    SELECT amfi_code, date, nav,
           max(nav) OVER (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max,
           nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
    FROM clean_nav_history
)"""

MAX_DRAWDOWN_SQL = """
max_drawdown AS (
    WITH worst AS (
        SELECT amfi_code, min(drawdown) AS max_drawdown FROM drawdown_series GROUP BY amfi_code
    ), trough AS (
        SELECT d.amfi_code, w.max_drawdown, min(d.date) AS trough_date
        FROM drawdown_series d JOIN worst w ON d.amfi_code = w.amfi_code AND d.drawdown = w.max_drawdown
        GROUP BY d.amfi_code, w.max_drawdown
    ), trough_row AS (
        SELECT t.*, d.running_max AS peak_nav FROM trough t
        JOIN drawdown_series d ON d.amfi_code = t.amfi_code AND d.date = t.trough_date
    )
    SELECT t.amfi_code, t.max_drawdown,
           strftime(max(CASE WHEN d.date <= t.trough_date AND d.nav = d.running_max THEN d.date END), '%Y-%m-%d') AS worst_drawdown_peak,
           strftime(t.trough_date, '%Y-%m-%d') AS worst_drawdown_trough,
           coalesce(strftime(min(CASE WHEN d.date >= t.trough_date AND d.nav >= t.peak_nav THEN d.date END), '%Y-%m-%d'), 'Unrecovered') AS worst_drawdown_recovery
    FROM trough_row t JOIN drawdown_series d ON d.amfi_code = t.amfi_code
    GROUP BY t.amfi_code, t.max_drawdown, t.trough_date, t.peak_nav
)"""
