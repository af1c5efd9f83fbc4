"""How often a fund lost more in a day than its value at risk had allowed for."""

from __future__ import annotations

from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMITS = "amfi_code long, date date, daily_return double, limit double"


def earlier_quantiles(values: list[float], share: float, least: int) -> list[float]:
    """For each value from place ``least`` on, the interpolated quantile of all values before it."""
    seen, found = sorted(values[:least]), []
    for value in values[least:]:
        place = share * (len(seen) - 1)
        low = int(place)
        above = seen[min(low + 1, len(seen) - 1)]
        found.append(seen[low] + (place - low) * (above - seen[low]))
        insort(seen, value)
    return found


def tail_risk_backtest(returns: DataFrame, funds: DataFrame, level: float = 0.95, least: int = 250) -> DataFrame:
    """Test days, breaches and the worst excess of every fund's value at risk.

    The limit of a day is the value at risk of all earlier returns, of which
    there must be ``least``. A task sees one fund's returns, one a day at most.
    """
    share = round(1 - level, 12)

    def limits(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        found = earlier_quantiles(rows.column("daily_return").to_pylist(), share, least)
        return rows.slice(least).append_column("limit", pa.array(found, pa.float64()))

    known = returns.where(F.col("daily_return").isNotNull()).select("amfi_code", "date", "daily_return")
    tested = known.groupBy("amfi_code").applyInArrow(limits, LIMITS)
    broken, excess = F.col("daily_return") < F.col("limit"), F.col("daily_return") - F.col("limit")
    figures = tested.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("test_days"), F.count_if(broken).alias("breaches"), F.avg(broken.cast("int")).alias("breach_share"),
        F.max(F.when(broken, F.col("date"))).alias("last_breach"), F.min(F.when(broken, excess)).alias("worst_excess"))
    return funds.select("amfi_code", "scheme_name").join(figures, "amfi_code")


TAIL_RISK_BACKTEST_SQL = """
WITH r AS (
    SELECT amfi_code, date, daily_return, row_number() OVER w AS n, quantile_cont(daily_return, 0.05) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lim
    FROM daily_returns WHERE daily_return IS NOT NULL WINDOW w AS (PARTITION BY amfi_code ORDER BY date)
)
SELECT f.amfi_code, f.scheme_name, count(*) AS test_days, count(*) FILTER (WHERE daily_return < lim) AS breaches,
       count(*) FILTER (WHERE daily_return < lim) / count(*) AS breach_share, max(date) FILTER (WHERE daily_return < lim) AS last_breach,
       min(daily_return - lim) FILTER (WHERE daily_return < lim) AS worst_excess
FROM r JOIN clean_fund_master f ON f.amfi_code = r.amfi_code WHERE n > 250 GROUP BY f.amfi_code, f.scheme_name"""
