"""Which equity funds hold nearly the same stocks.

Every fund can overlap with every other, so the funds are cut into blocks of
bounded size and each task compares two blocks. A task returns only the best
few partners of each fund: pairs of funds are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.operators.portfolio import equity_holdings

BLOCK_FUNDS = 100


def latest_weights(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Weight of each stock in each equity fund's latest portfolio."""
    equity = equity_holdings(holdings, funds).where(F.col("portfolio_date").isNotNull())
    latest = equity.groupBy("amfi_code").agg(F.max("portfolio_date").alias("portfolio_date"))
    return equity.join(latest, ["amfi_code", "portfolio_date"]).groupBy("amfi_code", "stock_symbol").agg(
        F.sum("weight_pct").alias("weight"))


def best_partners(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that compares two blocks and returns the ``k`` best partners of each fund in the first.

    Stocks are added up in name order, so a pair has the same overlap from either side.
    """

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("stock_symbol", kind="stable")
        codes, fund = np.unique(others["amfi_code"].to_numpy(), return_inverse=True)
        weight = others["weight"].to_numpy()
        holders = {stock: np.asarray(rows) for stock, rows in others.reset_index(drop=True).groupby("stock_symbol").indices.items()}
        found = []
        for code, stocks in own.sort_values("stock_symbol", kind="stable").groupby("amfi_code"):
            held = [(holders[s], w) for s, w in zip(stocks["stock_symbol"], stocks["weight"]) if s in holders]
            if not held:
                continue
            rows = np.concatenate([r for r, _ in held])
            shared = np.minimum(weight[rows], np.concatenate([np.full(len(r), w) for r, w in held]))
            overlap = np.bincount(fund[rows], shared, len(codes))
            # Half away from zero on the decimal form: the inner round removes binary noise.
            overlap = np.floor(np.round(overlap * 1e4, 6) + 0.5) / 1e4
            overlap[codes == code] = 0
            best = np.lexsort((codes, -overlap))[:k]
            best = best[overlap[best] > 0]
            counts = np.bincount(fund[rows], minlength=len(codes))
            found.append(pd.DataFrame({
                "amfi_code": code, "other_code": codes[best], "shared_stocks": counts[best], "overlap_pct": overlap[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["amfi_code", "other_code", "shared_stocks", "overlap_pct"])

    return compare


def fund_overlap(holdings: DataFrame, funds: DataFrame, k: int = 5, block_funds: int = BLOCK_FUNDS) -> DataFrame:
    """The ``k`` equity funds whose latest portfolios overlap most with each fund's own.

    The overlap is the sum, over shared stocks, of the smaller weight. Ties go
    to the smaller fund id; funds that share nothing are not listed.
    """
    weights = latest_weights(holdings, funds).where(F.col("stock_symbol").isNotNull() & F.col("weight").isNotNull())
    blocks = funds.where(F.col("category") == "Equity").count() // block_funds + 1
    block, every = F.pmod(F.xxhash64("amfi_code"), F.lit(blocks)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    own = weights.select("*", block.alias("_own"), every.alias("_other"))
    others = weights.toDF(*weights.columns).select("*", block.alias("_other"), every.alias("_own"))
    partners = own.groupBy("_own", "_other").cogroup(others.groupBy("_own", "_other")).applyInPandas(
        best_partners(k), "amfi_code long, other_code long, shared_stocks long, overlap_pct double")
    order = Window.partitionBy("amfi_code").orderBy(F.desc("overlap_pct"), "other_code")
    ranked = partners.withColumn("overlap_rank", F.row_number().over(order)).where(F.col("overlap_rank") <= k)
    names = funds.select("amfi_code", "scheme_name")
    return ranked.join(names, "amfi_code").join(names.toDF("other_code", "other_name"), "other_code").select(
        "amfi_code", "scheme_name", "overlap_rank", "other_code", "other_name", "shared_stocks", "overlap_pct")


FUND_OVERLAP_SQL = """
WITH equity AS (
    SELECT h.*, max(portfolio_date) OVER (PARTITION BY h.amfi_code) AS latest
    FROM clean_portfolio_holdings h JOIN clean_fund_master f ON f.amfi_code = h.amfi_code WHERE f.category = 'Equity'
), weights AS (
    SELECT amfi_code, stock_symbol, sum(weight_pct) AS weight FROM equity WHERE portfolio_date = latest GROUP BY 1, 2
), pairs AS (
    SELECT a.amfi_code, b.amfi_code AS other_code, count(*) AS shared_stocks, round(sum(least(a.weight, b.weight)), 4) AS overlap_pct
    FROM weights a JOIN weights b ON a.stock_symbol = b.stock_symbol AND a.amfi_code <> b.amfi_code GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY overlap_pct DESC, other_code) AS overlap_rank
    FROM pairs WHERE overlap_pct > 0
)
SELECT r.amfi_code, f.scheme_name, CAST(overlap_rank AS INTEGER) AS overlap_rank, other_code, o.scheme_name AS other_name,
       shared_stocks, overlap_pct
FROM ranked r JOIN clean_fund_master f ON f.amfi_code = r.amfi_code JOIN clean_fund_master o ON o.amfi_code = r.other_code
WHERE overlap_rank <= 5"""
