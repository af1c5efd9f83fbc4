"""Portfolio composition of equity funds: sector weights, concentration, allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.operators.risk import top_and_bottom


def equity_holdings(holdings: DataFrame, funds: DataFrame, category: str = "Equity") -> DataFrame:
    """Holdings of funds in ``category``, all snapshot dates, with the scheme name."""
    equity = funds.where(F.col("category") == category).select("amfi_code", "scheme_name")
    return holdings.join(equity, "amfi_code", "inner")


def sector_weights(holdings: DataFrame, funds: DataFrame, category: str = "Equity") -> DataFrame:
    """sum(weight_pct) / 100 per fund and sector; null sectors drop, snapshots add up."""
    h = equity_holdings(holdings, funds, category).where(F.col("sector").isNotNull())
    return h.groupBy("amfi_code", "scheme_name", "sector").agg((F.sum("weight_pct") / 100.0).alias("weight"))


def sector_hhi(weights: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index: sum of squared sector weights per fund."""
    return weights.groupBy("amfi_code", "scheme_name").agg(F.sum(F.col("weight") * F.col("weight")).alias("sector_hhi"))


def concentration_extremes(hhi: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most and ``n`` least concentrated funds by sector HHI."""
    out = top_and_bottom(hhi, "sector_hhi", "amfi_code", n, "concentration_group", "least", "most")
    return out.select("concentration_group", "rank_in_group", "amfi_code", "scheme_name", "sector_hhi")


def sector_allocation(holdings: DataFrame, funds: DataFrame, category: str = "Equity") -> DataFrame:
    """Market value and percentage share per sector (null sector is a group)."""
    per_sector = equity_holdings(holdings, funds, category).groupBy("sector").agg(
        F.sum("market_value_cr").alias("market_value_cr")
    )
    total = per_sector.agg(F.sum("market_value_cr")).scalar()
    return per_sector.select(
        "sector", "market_value_cr", F.try_divide(100.0 * F.col("market_value_cr"), total).alias("share_pct")
    )


SECTOR_WEIGHTS_SQL = """
sector_weights AS (
    SELECT h.amfi_code, f.scheme_name, h.sector, sum(h.weight_pct) / 100.0 AS weight
    FROM clean_portfolio_holdings h JOIN clean_fund_master f ON f.amfi_code = h.amfi_code
    WHERE f.category = 'Equity' AND h.sector IS NOT NULL
    GROUP BY h.amfi_code, f.scheme_name, h.sector
)"""

SECTOR_HHI_SQL = """
sector_hhi AS (
    SELECT amfi_code, scheme_name, sum(weight * weight) AS sector_hhi FROM sector_weights GROUP BY 1, 2
)"""

SECTOR_ALLOCATION_SQL = """
SELECT sector, market_value_cr, 100.0 * market_value_cr / sum(market_value_cr) OVER () AS share_pct FROM (
    SELECT h.sector, sum(h.market_value_cr) AS market_value_cr
    FROM clean_portfolio_holdings h JOIN clean_fund_master f ON f.amfi_code = h.amfi_code
    WHERE f.category = 'Equity' GROUP BY h.sector
)"""

CONCENTRATION_EXTREMES_SQL = """
SELECT * FROM (
    SELECT 'least' AS concentration_group, CAST(row_number() OVER (ORDER BY sector_hhi, amfi_code) AS INTEGER) AS rank_in_group,
           amfi_code, scheme_name, sector_hhi FROM sector_hhi
) WHERE rank_in_group <= 10
UNION ALL
SELECT * FROM (
    SELECT 'most' AS concentration_group, CAST(row_number() OVER (ORDER BY sector_hhi DESC, amfi_code) AS INTEGER) AS rank_in_group,
           amfi_code, scheme_name, sector_hhi FROM sector_hhi
) WHERE rank_in_group <= 10
"""
