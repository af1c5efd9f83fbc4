"""Jobs for returns, risk, the fund scorecard, investors and portfolios.

Each job takes ``(spark, source_dir)`` and optional parameters and returns a
DataFrame built from :class:`fundspark.plans.tables.FundTables`. The refresh
jobs also write their reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators import (
    growth_sources, holdings_value, investors, known_prices, lapse, lots, mixes, overlap, portfolio, reach, returns, risk, risk_backtest, score_backtest,
    scoring, track_record,
)
from fundspark.plans.outputs import output_root, publish, run_concurrently
from fundspark.plans.tables import FundTables, fund_tables
from fundspark.session import temporary_staging


class FundMetrics:
    """Per-fund measures of one source folder, sharing one NAV cleaning plan."""

    def __init__(self, spark: SparkSession, source_dir: str | FundTables, index: str = "NIFTY100"):
        self.t = fund_tables(spark, source_dir)
        self.index = index

    @property
    def returns(self) -> DataFrame:
        return returns.daily_returns(self.t.nav)

    @property
    def index_returns(self) -> DataFrame:
        return returns.benchmark_returns(self.t.benchmarks, self.index)

    def cagr(self) -> DataFrame:
        return risk.fund_cagr(self.t.nav)

    def sharpe(self, periods: int = 252, risk_free: float = 0.065) -> DataFrame:
        return risk.fund_sharpe_sortino(self.returns, periods, risk_free)

    def alpha_beta(self) -> DataFrame:
        return risk.fund_alpha_beta(self.returns, self.index_returns, self.t.funds)

    def drawdown(self) -> DataFrame:
        return returns.max_drawdown(self.t.nav)

    def var(self, level: float = 0.95) -> DataFrame:
        return risk.fund_var_cvar(self.returns, self.t.funds, level)

    def scorecard(self) -> DataFrame:
        return scoring.fund_scorecard(self.t.funds, risk.fund_metrics(self.t.nav, self.index_returns))


def daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily simple return of every fund on its gap-filled NAV."""
    return FundMetrics(spark, source_dir).returns


def benchmark_returns(spark: SparkSession, source_dir: str, index: str = "NIFTY100") -> DataFrame:
    """Daily return of one index over its own trading days."""
    return returns.benchmark_returns(FundTables(spark, source_dir).benchmarks, index)


def fund_cagr(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-year, three-year and whole-history CAGR per fund."""
    return FundMetrics(spark, source_dir).cagr()


def fund_sharpe_sortino(spark: SparkSession, source_dir: str, periods: int = 252, risk_free: float = 0.065) -> DataFrame:
    """Annualised Sharpe and Sortino ratios per fund."""
    return FundMetrics(spark, source_dir).sharpe(periods, risk_free)


def fund_alpha_beta(spark: SparkSession, source_dir: str, index: str = "NIFTY100") -> DataFrame:
    """Regression alpha and beta of each fund on an index."""
    return FundMetrics(spark, source_dir, index).alpha_beta()


def drawdown_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running peak and drawdown of every fund on each day."""
    return returns.drawdown_series(FundTables(spark, source_dir).nav)


def max_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deepest drawdown per fund with peak, trough and recovery dates."""
    return FundMetrics(spark, source_dir).drawdown()


def fund_risk_metrics(spark: SparkSession, source_dir: str, index: str = "NIFTY100") -> DataFrame:
    """All per-fund growth and risk measures in one table, computed in a single pass.

    CAGR (1, 3 years, whole history), Sharpe, Sortino, alpha, beta, pairs
    and the worst drawdown with its dates, for every fund in the NAV feed,
    with its scheme name when the fund master knows it.
    """
    m = FundMetrics(spark, source_dir, index)
    names = m.t.funds.select("amfi_code", "scheme_name")
    return risk.fund_metrics(m.t.nav, m.index_returns).join(names, "amfi_code", "left")


def rolling_return_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-year returns of every fund over all start days, against the index it names."""
    t = FundTables(spark, source_dir)
    return track_record.rolling_return_record(t.nav, t.funds, t.benchmarks)


def reported_metric_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fund's reported return and risk figures beside those computed from its prices."""
    m = FundMetrics(spark, source_dir)
    return track_record.reported_metric_audit(m.t.performance, m.t.funds, risk.fund_metrics(m.t.nav, m.index_returns))


def fund_scorecard(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None) -> DataFrame:
    """Composite score and overall rank of every fund (written as the scorecard report)."""
    with temporary_staging(spark):
        card = FundMetrics(spark, source_dir).scorecard()
        return publish(card, f"{output_root(spark, source_dir, out_dir)}/reports/fund_scorecard")


def _stored_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard, computed once and read back, for jobs that build on it."""
    return fund_scorecard(spark, source_dir)


def scorecard_leaders(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-ranked funds of the scorecard."""
    return scoring.scorecard_leaders(_stored_scorecard(spark, source_dir), n)


def rebased_growth(spark: SparkSession, source_dir: str, years: int = 3, leaders: int = 5) -> DataFrame:
    """Three-year growth of the leading funds and two indices, rebased to 100."""
    t = FundTables(spark, source_dir)
    top = scoring.leading_ids(_stored_scorecard(spark, source_dir), leaders)
    return scoring.rebased_growth(t.nav, t.benchmarks, top, years=years)


def tracking_error(spark: SparkSession, source_dir: str, index: str = "NIFTY100", years: int = 3, leaders: int = 5) -> DataFrame:
    """Annualised tracking error of the leading funds against an index."""
    t = FundTables(spark, source_dir)
    top = scoring.leading_ids(_stored_scorecard(spark, source_dir), leaders)
    return scoring.tracking_error(t.nav, t.benchmarks, top, index=index, years=years)


def fund_var_cvar(spark: SparkSession, source_dir: str, level: float = 0.95, out_dir: str | None = None) -> DataFrame:
    """Historical VaR and CVaR of each fund's daily returns (written as the tail-risk report)."""
    return publish(FundMetrics(spark, source_dir).var(level), f"{output_root(spark, source_dir, out_dir)}/reports/fund_var_cvar")


def fund_var_cvar_approx(spark: SparkSession, source_dir: str, level: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """VaR and CVaR with a bounded-memory percentile sketch, for very long histories."""
    m = FundMetrics(spark, source_dir)
    return risk.fund_var_cvar_approx(m.returns, m.t.funds, level, accuracy)


def tail_risk_extremes(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The riskiest and safest funds by historical VaR."""
    return risk.tail_risk_extremes(FundMetrics(spark, source_dir).var(), n)


def rolling_sharpe(spark: SparkSession, source_dir: str, window: int = 90, funds: Sequence[int] | None = None) -> DataFrame:
    """Rolling Sharpe ratio over ``window`` daily returns, all funds by default."""
    return risk.rolling_sharpe(FundMetrics(spark, source_dir).returns, window, funds=funds)


def return_correlation(spark: SparkSession, source_dir: str, funds: Sequence[int] | None = None, n: int = 10) -> DataFrame:
    """Pearson correlation of daily returns for every ordered pair of chosen funds."""
    m = FundMetrics(spark, source_dir)
    ids = list(funds) if funds is not None else risk.smallest_ids(m.t.nav_span, n)
    return risk.return_correlation(m.returns, m.t.funds, ids)


def return_density(spark: SparkSession, source_dir: str, funds: Sequence[int] | None = None, grid: int = 200, n: int = 3) -> DataFrame:
    """Kernel density of daily returns of chosen funds on an even grid."""
    m = FundMetrics(spark, source_dir)
    ids = list(funds) if funds is not None else risk.smallest_ids(m.t.nav_observed, n)
    return risk.return_density(m.returns, ids, grid)


def recommend_funds(spark: SparkSession, source_dir: str, appetite: str = "moderate", k: int = 3) -> DataFrame:
    """Top funds by reported Sharpe ratio for a risk appetite (low, moderate or high)."""
    t = FundTables(spark, source_dir)
    return scoring.recommend_funds(t.funds, t.performance, appetite, k)


def fund_analytics_refresh(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None) -> DataFrame:
    """Scorecard plus the alpha/beta and VaR/CVaR reports, all written; returns the scorecard."""
    root = output_root(spark, source_dir, out_dir)
    with temporary_staging(spark):
        m = FundMetrics(spark, fund_tables(spark, source_dir).storing(nav=()))  # cleaned once for all three reports
        done = run_concurrently({
            "alpha_beta": lambda: publish(m.alpha_beta(), f"{root}/reports/fund_alpha_beta"),
            "var": lambda: publish(m.var(), f"{root}/reports/fund_var_cvar"),
            "scorecard": lambda: publish(m.scorecard(), f"{root}/reports/fund_scorecard"),
        })
        return done["scorecard"]


def fund_index_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fund the mix of indices that moved most like it, and how far it strays from that mix."""
    t = FundTables(spark, source_dir)
    return mixes.fund_index_mix(t.nav, t.funds, t.benchmarks)


def lowest_risk_portfolio(spark: SparkSession, source_dir: str, years: int = 3) -> DataFrame:
    """For each risk appetite the mix of its funds whose value swung least over the latest ``years``."""
    t = FundTables(spark, source_dir)
    return mixes.lowest_risk_portfolio(t.nav, t.funds, years)


def tail_risk_backtest(spark: SparkSession, source_dir: str, level: float = 0.95) -> DataFrame:
    """How often each fund's daily loss exceeded the value at risk known the day before."""
    m = FundMetrics(spark, source_dir)
    return risk_backtest.tail_risk_backtest(m.returns, m.t.funds, level)


def scorecard_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the best to worst scored fifths of funds earned in the three months after each month end."""
    m = FundMetrics(spark, source_dir)
    return score_backtest.scorecard_backtest(m.t.nav, m.t.funds, m.index_returns)


def nav_known_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fund's daily NAV with the period during which it was the known value."""
    return known_prices.nav_known_history(FundTables(spark, source_dir).raw("nav_history"))


# --- investors and portfolios -------------------------------------------------------


def investor_cohort_tags(spark: SparkSession, source_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Every cleaned transaction tagged with its investor's first-transaction year.

    ``cleaned`` is the stored table of an earlier cleaning or warehouse load;
    with it, the feed is neither cleaned nor numbered again.
    """
    tx = FundTables(spark, source_dir).transactions_with_ids if cleaned is None else cleaned
    return investors.investor_cohort_tags(tx)


def cohort_summary(spark: SparkSession, source_dir: str | FundTables) -> DataFrame:
    """Per cohort: investors, mean SIP, gross and net invested, favourite fund."""
    t = fund_tables(spark, source_dir)
    return investors.cohort_summary(t.transactions, t.funds)


def investor_retention_curve(spark: SparkSession, source_dir: str, max_months: int = 24) -> DataFrame:
    """Share of each first-year cohort still transacting 0..max_months months after starting."""
    return investors.investor_retention_curve(FundTables(spark, source_dir).transactions, max_months)


def sip_continuity(spark: SparkSession, source_dir: str | FundTables, min_sips: int = 6, max_gap: int = 35) -> DataFrame:
    """Gaps between SIP instalments per regular investor, with an at-risk flag."""
    return investors.sip_continuity(fund_tables(spark, source_dir).transactions, min_sips, max_gap)


def sip_continuity_summary(spark: SparkSession, source_dir: str, min_sips: int = 6, max_gap: int = 35) -> DataFrame:
    """Eligible and at-risk investor counts, share and mean gap."""
    return investors.sip_continuity_summary(sip_continuity(spark, source_dir, min_sips, max_gap))


def at_risk_investors(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` at-risk SIP investors by id."""
    return investors.at_risk_investors(sip_continuity(spark, source_dir), n)


def investor_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, money paid in and out, and current value per investor and fund."""
    t = FundTables(spark, source_dir)
    return holdings_value.investor_positions(t.transactions, t.nav, holdings_value.latest_prices(t.nav_observed))


def realised_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every redemption matched to the purchases it uses up, oldest first, with cost, proceeds and gain."""
    t = FundTables(spark, source_dir)
    return lots.realised_gains(t.transactions, t.nav)


def asset_growth_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growth of clients' money in each fund, split into new money and market gain."""
    t = FundTables(spark, source_dir)
    return growth_sources.asset_growth_sources(t.transactions, t.nav)


def investor_reach(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Different investors of each fund in the 1, 3 and 12 months up to each month.

    The summaries per fund and day are stored and answer any other range of
    dates (:func:`fundspark.operators.reach.investors_between`).
    """
    path = f"{output_root(spark, source_dir, out_dir)}/summaries/daily_investors"
    return reach.investor_reach(publish(reach.daily_summaries(FundTables(spark, source_dir).transactions), path))


def sip_annual_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money-weighted annual return of every investor's SIP in every fund."""
    t = FundTables(spark, source_dir)
    return holdings_value.sip_annual_returns(t.transactions, t.nav, holdings_value.latest_prices(t.nav_observed))


def sip_lapse_forecast(spark: SparkSession, source_dir: str, horizon: int = 90) -> DataFrame:
    """Chance of stopping within ``horizon`` days for every regular SIP investor who still pays."""
    return lapse.sip_lapse_forecast(FundTables(spark, source_dir).transactions, horizon)


def fund_overlap(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` equity funds whose latest portfolios overlap most with each fund's own."""
    t = FundTables(spark, source_dir)
    return overlap.fund_overlap(t.holdings, t.funds, k)


def sector_weights(spark: SparkSession, source_dir: str | FundTables) -> DataFrame:
    """Sector weight of each equity fund as a fraction."""
    t = fund_tables(spark, source_dir)
    return portfolio.sector_weights(t.holdings, t.funds)


def sector_hhi(spark: SparkSession, source_dir: str | FundTables) -> DataFrame:
    """Herfindahl-Hirschman sector concentration per equity fund."""
    return portfolio.sector_hhi(sector_weights(spark, source_dir))


def concentration_extremes(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The most and least sector-concentrated equity funds."""
    return portfolio.concentration_extremes(sector_hhi(spark, source_dir), n)


def sector_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market value and share per sector over equity fund holdings."""
    t = fund_tables(spark, source_dir)
    return portfolio.sector_allocation(t.holdings, t.funds)


def advanced_analytics_refresh(spark: SparkSession, source_dir: str | FundTables, out_dir: str | None = None) -> DataFrame:
    """Tail risk, SIP continuity and concentration reports written; returns the cohort summary."""
    root = output_root(spark, source_dir, out_dir)
    done = run_concurrently({
        "var": lambda: publish(FundMetrics(spark, source_dir).var(), f"{root}/reports/fund_var_cvar"),
        "gaps": lambda: publish(sip_continuity(spark, source_dir), f"{root}/reports/sip_continuity"),
        "hhi": lambda: publish(sector_hhi(spark, source_dir), f"{root}/reports/sector_hhi"),
        "cohorts": lambda: publish(cohort_summary(spark, source_dir), f"{root}/reports/cohort_summary"),
    })
    return done["cohorts"]


def leader_ids(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Ids and names of the top ``n`` scorecard funds."""
    return scoring.leading_ids(_stored_scorecard(spark, source_dir), n).select("amfi_code", "scheme_name")

