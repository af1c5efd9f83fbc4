"""Result statements: what each query returns, stated in DuckDB SQL.

Each statement reads the raw feeds registered as views under their own
names and is assembled from the SQL constants kept beside each operator.
Tests run a query and its statement over the same files and compare.
"""

from __future__ import annotations

from fundspark.operators import (
    calendar, cleaning, dashboard, explore, growth_sources, holdings_value, investors, lots, overlap, portfolio, quality, reports, returns, risk,
    risk_backtest, score_backtest, scoring, track_record,
)
from fundspark.sources import payloads
from fundspark.sqltext import with_parts
from fundspark.streaming import allotment, lapses

# Raw column names and types of the feeds cleaned by stripping and deduplication.
RAW_COLUMNS = {
    "fund_master": [("amfi_code", "bigint"), ("fund_house", "string"), ("scheme_name", "string"), ("category", "string"),
                    ("sub_category", "string"), ("plan", "string"), ("launch_date", "string"), ("benchmark", "string"),
                    ("expense_ratio_pct", "double"), ("exit_load_pct", "double"), ("min_sip_amount", "double"),
                    ("min_lumpsum_amount", "double"), ("fund_manager", "string"), ("risk_category", "string"),
                    ("sebi_category_code", "string")],
    "portfolio_holdings": [("amfi_code", "bigint"), ("stock_symbol", "string"), ("stock_name", "string"), ("sector", "string"),
                           ("weight_pct", "double"), ("market_value_cr", "double"), ("current_price_inr", "double"),
                           ("portfolio_date", "string")],
    "house_aum": [("date", "string"), ("fund_house", "string"), ("aum_lakh_crore", "double"), ("aum_crore", "double"),
                  ("num_schemes", "bigint")],
    "sip_inflows": [("month", "string"), ("sip_inflow_crore", "double"), ("active_sip_accounts_crore", "double"),
                    ("new_sip_accounts_lakh", "double"), ("sip_aum_lakh_crore", "double"), ("yoy_growth_pct", "double")],
    "category_inflows": [("month", "string"), ("category", "string"), ("net_inflow_crore", "double")],
    "folio_counts": [("month", "string"), ("total_folios_crore", "double"), ("equity_folios_crore", "double"),
                     ("debt_folios_crore", "double"), ("hybrid_folios_crore", "double"), ("others_folios_crore", "double")],
    "benchmark_closes": [("date", "date"), ("index_name", "string"), ("close_value", "double")],
}


def result_statements() -> dict[str, str]:
    """Every result statement by query name."""
    c = {t: cleaning.trim_and_dedupe_sql(t, cols) for t, cols in RAW_COLUMNS.items()}
    nav, tx, perf = cleaning.CLEAN_NAV_HISTORY_SQL, cleaning.CLEAN_TRANSACTIONS_SQL, cleaning.CLEAN_PERFORMANCE_SQL
    funds, hold, bench = c["fund_master"], c["portfolio_holdings"], c["benchmark_closes"]
    out = {
        "clean_nav_history": with_parts("SELECT * FROM clean_nav_history", nav),
        "clean_scheme_performance": with_parts("SELECT * FROM clean_scheme_performance", perf),
        "build_date_dimension": with_parts("SELECT * FROM build_date_dimension", nav, tx, bench, calendar.CALENDAR_SQL),
        "daily_returns": with_parts("SELECT * FROM daily_returns", nav, returns.DAILY_RETURNS_SQL),
        "benchmark_returns": with_parts("SELECT * FROM benchmark_returns", bench, returns.BENCHMARK_RETURNS_SQL),
        "drawdown_series": with_parts("SELECT * FROM drawdown_series", nav, returns.DRAWDOWN_SERIES_SQL),
        "max_drawdown": with_parts("SELECT * FROM max_drawdown", nav, returns.DRAWDOWN_SERIES_SQL, returns.MAX_DRAWDOWN_SQL),
        "fund_cagr": with_parts("SELECT * FROM fund_cagr", nav, risk.FUND_CAGR_SQL),
        "fund_sharpe_sortino": with_parts("SELECT * FROM fund_sharpe_sortino", nav, returns.DAILY_RETURNS_SQL, risk.FUND_SHARPE_SORTINO_SQL),
        "fund_alpha_beta": with_parts("SELECT * FROM fund_alpha_beta", nav, funds, bench, returns.DAILY_RETURNS_SQL,
                                      returns.BENCHMARK_RETURNS_SQL, risk.FUND_ALPHA_BETA_SQL),
        "fund_var_cvar": with_parts("SELECT * FROM fund_var_cvar", nav, funds, returns.DAILY_RETURNS_SQL, risk.FUND_VAR_CVAR_SQL),
        "rolling_sharpe": with_parts(risk.ROLLING_SHARPE_SQL, nav, returns.DAILY_RETURNS_SQL),
        "sector_weights": with_parts("SELECT * FROM sector_weights", funds, hold, portfolio.SECTOR_WEIGHTS_SQL),
        "sector_hhi": with_parts("SELECT * FROM sector_hhi", funds, hold, portfolio.SECTOR_WEIGHTS_SQL, portfolio.SECTOR_HHI_SQL),
        "sector_allocation": with_parts(portfolio.SECTOR_ALLOCATION_SQL, funds, hold),
        "sip_below_minimum": quality.SIP_BELOW_MINIMUM_SQL,
        "key_coverage": quality.KEY_COVERAGE_SQL,
        "null_profile": quality.NULL_PROFILE_SQL,
        "top_funds_by_aum": with_parts(reports.TOP_FUNDS_BY_AUM_SQL, perf, funds),
        "monthly_average_nav": with_parts(reports.MONTHLY_AVERAGE_NAV_SQL, nav, funds),
        "sip_yoy_growth": with_parts(reports.SIP_YOY_GROWTH_SQL, c["sip_inflows"]),
        "top_holdings": with_parts(reports.TOP_HOLDINGS_SQL, hold, funds),
        "preferred_payment_mode": with_parts(reports.PREFERRED_PAYMENT_MODE_SQL, tx),
        "nav_trends": with_parts(explore.NAV_TRENDS_SQL, nav, funds),
        "risk_return_profile": with_parts(explore.RISK_RETURN_PROFILE_SQL, perf, funds),
        "year_end_aum": with_parts(explore.YEAR_END_AUM_SQL, c["house_aum"]),
        "category_return_spread": with_parts(explore.box_stats_sql(explore.CATEGORY_RETURN_SPREAD_SOURCE, "category", "return_3yr_pct"), perf, funds),
        "sip_amount_spread": with_parts(explore.box_stats_sql(explore.SIP_AMOUNT_SPREAD_SOURCE, "age_group", "amount_inr"), tx),
        "sip_trend": with_parts(explore.SIP_TREND_SQL, c["sip_inflows"]),
        "category_inflow_matrix": with_parts(explore.CATEGORY_INFLOW_MATRIX_SQL, c["category_inflows"]),
        "folio_trend": with_parts(explore.FOLIO_TREND_SQL, c["folio_counts"]),
        "category_inflows_by_year": with_parts(explore.CATEGORY_INFLOWS_BY_YEAR_SQL, c["category_inflows"]),
        "age_group_share": with_parts(explore.AGE_GROUP_SHARE_SQL, tx),
        "gender_value_share": with_parts(explore.GENDER_VALUE_SHARE_SQL, tx),
        "sip_by_state": with_parts(explore.SIP_BY_STATE_SQL, tx),
        "city_tier_value_share": with_parts(explore.CITY_TIER_VALUE_SHARE_SQL, tx),
        "payment_share_by_year": with_parts(explore.PAYMENT_SHARE_BY_YEAR_SQL, tx),
        "top_states": with_parts(dashboard.TOP_STATES_SQL, tx),
        "gender_summary": with_parts(dashboard.GENDER_SUMMARY_SQL, tx),
        "city_tier_summary": with_parts(dashboard.CITY_TIER_SUMMARY_SQL, tx),
        "payment_mode_summary": with_parts(dashboard.PAYMENT_MODE_SUMMARY_SQL, tx),
        "transaction_type_split": with_parts(dashboard.TRANSACTION_TYPE_SPLIT_SQL, tx),
        "category_inflow_totals": with_parts(dashboard.CATEGORY_INFLOW_TOTALS_SQL, c["category_inflows"]),
        "risk_scatter": with_parts(dashboard.RISK_SCATTER_SQL, perf),
        "fund_performance_table": with_parts(dashboard.FUND_PERFORMANCE_TABLE_SQL, funds, perf),
        "risk_grade_distribution": with_parts(dashboard.RISK_GRADE_DISTRIBUTION_SQL, funds, perf),
        "sip_growth_kpis": with_parts(dashboard.SIP_GROWTH_KPIS_SQL, c["sip_inflows"]),
    }
    for t in RAW_COLUMNS:
        out[f"clean_{t}"] = with_parts(f"SELECT * FROM clean_{t}", c[t])
    scorecard_parts = [nav, funds, bench, returns.DAILY_RETURNS_SQL, returns.BENCHMARK_RETURNS_SQL,
                       returns.DRAWDOWN_SERIES_SQL, returns.MAX_DRAWDOWN_SQL, risk.FUND_CAGR_SQL,
                       risk.FUND_SHARPE_SORTINO_SQL, risk.FUND_ALPHA_BETA_SQL, scoring.FUND_SCORECARD_SQL]
    out["fund_scorecard"] = with_parts("SELECT * FROM fund_scorecard", *scorecard_parts)
    out["scorecard_leaders"] = with_parts("SELECT * FROM fund_scorecard WHERE rank_overall <= 10", *scorecard_parts)
    out["fund_analytics_refresh"] = out["fund_scorecard"]
    out["scorecard_bands"] = with_parts(dashboard.SCORECARD_BANDS_SQL, *scorecard_parts)
    out["scorecard_backtest"] = with_parts(
        score_backtest.SCORECARD_BACKTEST_SQL, nav, funds, bench, returns.DAILY_RETURNS_SQL, returns.BENCHMARK_RETURNS_SQL, returns.DRAWDOWN_SERIES_SQL)
    var_parts = [nav, funds, returns.DAILY_RETURNS_SQL, risk.FUND_VAR_CVAR_SQL]
    out["tail_risk_bands"] = with_parts(dashboard.TAIL_RISK_BANDS_SQL, *var_parts)
    out["tail_risk_extremes"] = with_parts(risk.TAIL_RISK_EXTREMES_SQL, *var_parts)
    out["return_correlation"] = with_parts(risk.RETURN_CORRELATION_SQL, nav, funds, returns.DAILY_RETURNS_SQL)
    out["concentration_extremes"] = with_parts(
        portfolio.CONCENTRATION_EXTREMES_SQL, funds, hold, portfolio.SECTOR_WEIGHTS_SQL, portfolio.SECTOR_HHI_SQL)
    out["investor_cohort_tags"] = with_parts(investors.INVESTOR_COHORT_TAGS_SQL, tx)
    out["cohort_summary"] = with_parts(investors.COHORT_SUMMARY_SQL, tx, funds)
    out["advanced_analytics_refresh"] = out["cohort_summary"]
    out["sip_continuity"] = with_parts("SELECT * FROM sip_continuity", tx, investors.SIP_CONTINUITY_SQL)
    out["sip_continuity_summary"] = with_parts(
        "SELECT count(*) AS eligible_investors, count(*) FILTER (WHERE is_at_risk) AS at_risk_investors, "
        "CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE is_at_risk) / count(*) END AS at_risk_pct, "
        "avg(avg_gap_days) AS mean_avg_gap_days FROM sip_continuity", tx, investors.SIP_CONTINUITY_SQL)
    out["at_risk_investors"] = with_parts(
        "SELECT * FROM sip_continuity WHERE is_at_risk ORDER BY investor_id LIMIT 10", tx, investors.SIP_CONTINUITY_SQL)
    out["headline_kpis"] = with_parts(dashboard.HEADLINE_KPIS_SQL, funds, tx, c["house_aum"], c["folio_counts"], c["sip_inflows"])
    out["fund_facets"] = with_parts(dashboard.FUND_FACETS_SQL, funds, perf)
    out["sampled_index_trend"] = with_parts("SELECT * FROM sampled_index_trend", bench, dashboard.SAMPLED_INDEX_TREND_SQL)
    out["sip_vs_index"] = with_parts(dashboard.SIP_VS_INDEX_SQL, bench, c["sip_inflows"], dashboard.SAMPLED_INDEX_TREND_SQL)
    out["fund_short_names"] = with_parts(dashboard.FUND_SHORT_NAMES_SQL, funds)
    out["recommend_funds"] = with_parts(scoring.RECOMMEND_FUNDS_SQL, funds, perf)
    out["clean_investor_transactions"] = with_parts("SELECT * FROM clean_investor_transactions", tx)
    out["rebased_growth"] = with_parts(scoring.REBASED_GROWTH_SQL, *scorecard_parts, scoring.NAV_WINDOW_SQL)
    out["tracking_error"] = with_parts(scoring.TRACKING_ERROR_SQL, *scorecard_parts, scoring.NAV_WINDOW_SQL)
    out["sampled_nav_trend"] = with_parts(dashboard.SAMPLED_NAV_TREND_SQL, *scorecard_parts)
    out["flatten_nav_payloads"] = with_parts(
        "SELECT amfi_code, fetched_at, scheme_name, date, nav, status FROM flatten_nav_payloads",
        payloads.FLATTEN_NAV_PAYLOADS_SQL)
    out["refresh_nav_from_payloads"] = with_parts(payloads.REFRESH_NAV_FROM_PAYLOADS_SQL, payloads.FLATTEN_NAV_PAYLOADS_SQL)
    out["return_density"] = with_parts(risk.RETURN_DENSITY_SQL, nav, returns.DAILY_RETURNS_SQL)
    out["foreign_key_violations"] = with_parts(
        quality.FOREIGN_KEY_VIOLATIONS_SQL, nav, tx, perf, hold, c["house_aum"], bench, funds, calendar.CALENDAR_SQL)
    out["category_flow_momentum"] = with_parts(explore.CATEGORY_FLOW_MOMENTUM_SQL, c["category_inflows"])
    out["nav_staleness"] = with_parts(quality.NAV_STALENESS_SQL, nav, funds)
    out["investor_retention_curve"] = with_parts(investors.INVESTOR_RETENTION_CURVE_SQL, tx)
    out["investor_positions"] = with_parts(holdings_value.INVESTOR_POSITIONS_SQL, nav, tx)
    out["realised_gains"] = with_parts(lots.REALISED_GAINS_SQL, nav, tx)
    out["stream_sip_lapse_alerts"] = with_parts(lapses.SIP_LAPSE_ALERTS_SQL, tx)
    out["stream_unit_allotment"] = with_parts(allotment.UNIT_ALLOTMENT_SQL, nav, tx)
    out["asset_growth_sources"] = with_parts(growth_sources.ASSET_GROWTH_SOURCES_SQL, nav, tx)
    out["tail_risk_backtest"] = with_parts(risk_backtest.TAIL_RISK_BACKTEST_SQL, nav, funds, returns.DAILY_RETURNS_SQL)
    out["rolling_return_record"] = with_parts(track_record.ROLLING_RETURN_RECORD_SQL, nav, funds, bench)
    out["reported_metric_audit"] = with_parts(track_record.REPORTED_METRIC_AUDIT_SQL, perf, *scorecard_parts[:-1])
    out["fund_overlap"] = with_parts(overlap.FUND_OVERLAP_SQL, funds, hold)
    out["stream_nav_history"] = with_parts(
        "SELECT amfi_code, date, nav FROM (SELECT amfi_code, date, first(nav ORDER BY received_at) AS nav "
        "FROM nav_history GROUP BY 1, 2) WHERE nav > 0 AND NOT isnan(nav)")
    return out
