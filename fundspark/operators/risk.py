"""Per-fund growth and risk measures from daily NAV returns.

Inputs are the outputs of :mod:`fundspark.operators.returns`. Every measure
is a ``groupBy("amfi_code")`` aggregate (or a window on the same key), so all
of them run on the partitioning the NAV cleaning already produced. Index
series come from a fixed-size table (seven indices, one row per trading
day), which is the only thing ever broadcast here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.columns import safe_ratio
from fundspark.functions.joins import attach_row
from fundspark.operators.returns import daily_return_column, drawdown_parts, drawdown_tagged

PERIODS_PER_YEAR = 252
RISK_FREE_RATE = 0.065


def cagr_parts(end, years: Sequence[int] = (1, 3)) -> tuple[list, list]:
    """Aggregates over (date, nav) rows of one fund, and the CAGR columns built from them.

    ``end`` is the latest NAV date over all funds (a Column). A fund's value
    at an anchor is its last NAV on or before it (a backward as-of lookup as
    a conditional ``max_by`` inside the per-fund aggregation).
    """
    aggs = [
        F.max_by(F.when(F.col("date") <= end, F.col("nav")), F.when(F.col("date") <= end, F.col("date"))).alias("_nav_end"),
        F.min_by("nav", "date").alias("_nav_first"),
        F.min("date").alias("_first_date"),
    ]
    finals = []
    for n in years:
        anchor = F.add_months(end, -12 * n)
        aggs.append(
            F.max_by(F.when(F.col("date") <= anchor, F.col("nav")), F.when(F.col("date") <= anchor, F.col("date"))).alias(f"_asof_{n}")
        )
        ratio = safe_ratio(F.col("_nav_end"), F.col(f"_asof_{n}"))
        finals.append((ratio - 1 if n == 1 else F.pow(ratio, 1.0 / n) - 1).alias(f"cagr_{n}yr"))
    days = F.datediff(end, F.col("_first_date"))
    whole = F.pow(safe_ratio(F.col("_nav_end"), F.col("_nav_first")), safe_ratio(F.lit(365.25), days)) - 1
    finals.append(F.when(days != 0, whole).alias("cagr_5yr_max"))
    return aggs, finals


def with_end_date(nav: DataFrame) -> DataFrame:
    """NAV rows with ``_end``, the latest date over all funds (computed once, broadcast)."""
    return attach_row(nav, nav.agg(F.max("date").alias("_end")))


def fund_cagr(nav: DataFrame, years: Sequence[int] = (1, 3)) -> DataFrame:
    """One- and three-year CAGR and whole-history CAGR of each fund.

    ``end`` is the latest date over all funds; anchors are ``end`` minus N
    calendar years (29 February becomes 28 February, as ``add_months``
    does).
    """
    aggs, finals = cagr_parts(F.col("_end"), years)
    aggs.append(F.first("_end").alias("_end"))
    return with_end_date(nav).groupBy("amfi_code").agg(*aggs).select("amfi_code", *finals)


def sharpe_parts(periods: int = PERIODS_PER_YEAR, risk_free: float = RISK_FREE_RATE) -> tuple[list, list]:
    """Aggregates over ``daily_return`` and the Sharpe and Sortino columns built from them."""
    r = F.col("daily_return")
    aggs = [
        F.avg(r).alias("_mean"),
        F.stddev_samp(r).alias("_sd"),
        F.avg(F.when(r < 0, r * r)).alias("_down_sq"),
    ]
    excess = F.col("_mean") * periods - risk_free
    root_p = math.sqrt(periods)
    finals = [
        safe_ratio(excess, F.col("_sd") * root_p).alias("sharpe_ratio"),
        safe_ratio(excess, F.sqrt("_down_sq") * root_p).alias("sortino_ratio"),
    ]
    return aggs, finals


def fund_sharpe_sortino(
    returns: DataFrame, periods: int = PERIODS_PER_YEAR, risk_free: float = RISK_FREE_RATE
) -> DataFrame:
    """Annualised Sharpe and Sortino ratios per fund (sample deviation).

    Sortino's downside deviation is the root of the mean of r*r over the
    negative returns only. Either ratio is null when its denominator is
    null or zero.
    """
    aggs, finals = sharpe_parts(periods, risk_free)
    return returns.groupBy("amfi_code").agg(*aggs).select("amfi_code", *finals)


def alpha_beta_parts(min_obs: int = 30, periods: int = PERIODS_PER_YEAR) -> tuple[list, list]:
    """Regression aggregates of ``daily_return`` on ``index_return`` and the alpha/beta columns."""
    y, x = F.col("daily_return"), F.col("index_return")
    aggs = [
        F.regr_count(y, x).alias("_pairs"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
    ]
    enough = F.col("_pairs") >= min_obs
    finals = [
        F.col("_pairs").cast("long").alias("pairs"),
        F.when(enough, F.col("_intercept") * periods).alias("alpha"),
        F.when(enough, F.col("_slope")).alias("beta"),
    ]
    return aggs, finals


def with_index_returns(returns: DataFrame, index_returns: DataFrame) -> DataFrame:
    """Attach the index's return of the same day (broadcast: one row per trading day).

    A day with two closes has two returns; their mean stands for the day, so
    no fund row is doubled.
    """
    idx = F.broadcast(index_returns.groupBy("date").agg(F.avg("index_return").alias("index_return")))
    return returns.join(idx, "date", "left")


def fund_alpha_beta(
    returns: DataFrame,
    index_returns: DataFrame,
    funds: DataFrame,
    min_obs: int = 30,
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Least-squares beta and annualised intercept (alpha) on an index's returns.

    Index returns are one row per trading day of one index (bounded by the
    calendar), so they are broadcast; a left join keeps funds without any
    overlapping day. Only funds in the fund master are reported.
    """
    aggs, finals = alpha_beta_parts(min_obs, periods)
    out = with_index_returns(returns, index_returns).groupBy("amfi_code").agg(*aggs).select("amfi_code", *finals)
    names = funds.select("amfi_code", "scheme_name")
    return out.join(names, "amfi_code", "inner").select("amfi_code", "scheme_name", "pairs", "alpha", "beta")


def fund_metrics(nav: DataFrame, index_returns: DataFrame) -> DataFrame:
    """Every per-fund measure of the scorecard in one pass over the NAV partitioning.

    Returns, running peak and drawdown come from windows that share one
    ordering per fund; the index returns are broadcast; CAGR, Sharpe,
    Sortino, alpha, beta and the worst drawdown then come from a single
    ``groupBy("amfi_code")``. After the NAV cleaning shuffle there is no
    further exchange of fund rows.
    """
    series = drawdown_tagged(
        nav.select("amfi_code", "date", "nav", daily_return_column().alias("daily_return"))
    )
    paired = with_index_returns(with_end_date(series), index_returns)
    c_aggs, c_fin = cagr_parts(F.col("_end"))
    c_aggs.append(F.first("_end").alias("_end"))
    s_aggs, s_fin = sharpe_parts()
    a_aggs, a_fin = alpha_beta_parts()
    d_aggs, d_fin = drawdown_parts()
    agg = paired.groupBy("amfi_code").agg(*c_aggs, *s_aggs, *a_aggs, *d_aggs)
    return agg.select("amfi_code", *c_fin, *s_fin, *a_fin, *d_fin)


def _tail_mean(returns: DataFrame, var_col) -> DataFrame:
    """Per fund: the given VaR and the mean of returns at or below it."""
    r = F.col("daily_return")
    tagged = returns.where(r.isNotNull()).withColumn("_var", var_col.over(Window.partitionBy("amfi_code")))
    return tagged.groupBy("amfi_code").agg(
        F.first("_var").alias("historical_var_95"),
        F.avg(F.when(r <= F.col("_var"), r)).alias("historical_cvar_95"),
    )


def fund_var_cvar(returns: DataFrame, funds: DataFrame, level: float = 0.95) -> DataFrame:
    """Historical VaR (linearly interpolated percentile) and CVaR of daily returns.

    The exact percentile holds one fund's returns at a time, which is
    bounded by the length of its history.
    """
    stats = _tail_mean(returns, F.percentile(F.col("daily_return"), 1.0 - level))
    return stats.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "inner").select(
        "amfi_code", "scheme_name", "historical_var_95", "historical_cvar_95"
    )


def fund_var_cvar_approx(
    returns: DataFrame, funds: DataFrame, level: float = 0.95, accuracy: int = 10000
) -> DataFrame:
    """As :func:`fund_var_cvar`, with a sketch percentile of rank error <= n / accuracy.

    ``percentile_approx`` returns an actual return of the fund, and CVaR is
    the exact mean of the returns at or below it. Memory per fund is bounded
    by ``accuracy`` instead of by history length.
    """
    stats = _tail_mean(returns, F.percentile_approx(F.col("daily_return"), 1.0 - level, accuracy))
    return stats.join(funds.select("amfi_code", "scheme_name"), "amfi_code", "inner").select(
        "amfi_code", "scheme_name", "historical_var_95", "historical_cvar_95"
    )


def top_and_bottom(
    df: DataFrame, value: str, key: str, n: int, group_col: str, low_label: str, high_label: str
) -> DataFrame:
    """The ``n`` lowest (``low_label``) and ``n`` highest (``high_label``) rows by ``value``.

    Each side is a distributed top-k (``TakeOrderedAndProject``); only the
    2n kept rows are numbered.
    """
    def side(label: str, order) -> DataFrame:
        top = df.where(F.col(value).isNotNull()).orderBy(order, F.col(key).asc()).limit(n)
        w = Window.orderBy(order, F.col(key).asc())
        return top.select(F.lit(label).alias(group_col), F.row_number().over(w).cast("int").alias("rank_in_group"), *df.columns)

    return side(low_label, F.col(value).asc()).unionByName(side(high_label, F.col(value).desc()))


def tail_risk_extremes(var: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` riskiest (lowest VaR) and ``n`` safest (highest VaR) funds."""
    return top_and_bottom(var, "historical_var_95", "amfi_code", n, "tail_group", "riskiest", "safest")


def rolling_sharpe(
    returns: DataFrame, window: int = 90, periods: int = PERIODS_PER_YEAR, funds: Sequence[int] | None = None
) -> DataFrame:
    """mean / sample deviation * sqrt(P) over each row and the ``window - 1`` before it.

    Null unless all ``window`` returns in the frame are present, or when the
    deviation is 0. No risk-free rate.
    """
    data = returns if funds is None else returns.where(F.col("amfi_code").isin(list(funds)))
    frame = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    r = F.col("daily_return")
    full = F.count(r).over(frame) == window
    value = safe_ratio(F.avg(r).over(frame), F.stddev_samp(r).over(frame)) * math.sqrt(periods)
    return data.select("amfi_code", "date", F.when(full, value).alias("rolling_sharpe"))


def smallest_ids(nav: DataFrame, n: int) -> list[int]:
    """The ``n`` smallest fund ids present (a distributed top-k; only n ids reach the driver).

    The kept NAV rows before filling list the same funds as the filled
    series, so callers can pass those and skip the fill.
    """
    rows = nav.select("amfi_code").distinct().orderBy("amfi_code").limit(n).collect()
    return [r[0] for r in rows]


def return_correlation(
    returns: DataFrame, funds: DataFrame, ids: Sequence[int]
) -> DataFrame:
    """Pearson correlation of daily returns for every ordered pair of the chosen funds.

    The chosen funds' returns of a day are lined up in one list, no longer
    than ``ids``. Its pairs are emitted inside the task and summed there
    before the shuffle, which carries one row per pair and task. Each
    unordered pair is computed once and serves both orders, so corr(a, b)
    equals corr(b, a) exactly. A chosen fund without NAV has its rows too,
    with no pairs and no correlation.
    """
    ids = [int(x) for x in dict.fromkeys(ids)]
    r = F.col("daily_return")
    chosen = returns.where(F.col("amfi_code").isin(ids) & r.isNotNull())
    days = chosen.groupBy("date").agg(F.array_sort(F.collect_list(F.struct("amfi_code", r.alias("r")))).alias("_day"))
    pairs = days.select("_day", F.posexplode("_day").alias("_at", "_a")).select(
        "_a", F.explode(F.slice("_day", F.col("_at") + 1, F.size("_day"))).alias("_b")
    )
    a, b = F.col("_a.r"), F.col("_b.r")
    moments = pairs.groupBy(F.col("_a.amfi_code").alias("_low"), F.col("_b.amfi_code").alias("_high")).agg(
        F.count(F.lit(1)).alias("_n"), F.regr_sxy(a, b).alias("_sxy"), F.regr_sxx(a, b).alias("_sxx"), F.regr_syy(a, b).alias("_syy")
    )
    each = returns.sparkSession.createDataFrame([(x,) for x in ids], "fund long")
    # Both sides are the list of chosen funds, so every pair is asked for.
    asked = each.select(F.col("fund").alias("fund_a"), F.explode(F.array(*[F.lit(x).cast("long") for x in ids]).cast("array<bigint>")).alias("fund_b"))
    asked = asked.withColumns({"_low": F.least("fund_a", "fund_b"), "_high": F.greatest("fund_a", "fund_b")})
    # safe_ratio: zero variance on either side gives null, never an error.
    correlation = F.when(F.col("_n") >= 2, safe_ratio(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))))
    out = asked.join(moments, ["_low", "_high"], "left")
    names = funds.select("amfi_code", "scheme_name")
    out = out.join(names.withColumnsRenamed({"amfi_code": "fund_a", "scheme_name": "scheme_name_a"}), "fund_a", "left")
    out = out.join(names.withColumnsRenamed({"amfi_code": "fund_b", "scheme_name": "scheme_name_b"}), "fund_b", "left")
    return out.select(
        "fund_a", "fund_b", "scheme_name_a", "scheme_name_b", F.coalesce("_n", F.lit(0).cast("long")).alias("pairs"), correlation.alias("correlation")
    )


def return_density(returns: DataFrame, ids: Sequence[int], grid: int = 200) -> DataFrame:
    """Gaussian kernel density of each chosen fund's returns on an even grid.

    Bandwidth h = s * n^(-1/5) (Scott's rule); grid from min - 3h to max + 3h.
    Each fund's returns meet its own ``grid`` points through an equi-join on
    the fund id, so the work is grid size times returns per fund.
    """
    r = F.col("daily_return")
    data = returns.where(F.col("amfi_code").isin(list(ids)) & r.isNotNull())
    stats = data.groupBy("amfi_code").agg(
        F.count(r).alias("_n"), F.stddev_samp(r).alias("_s"), F.min(r).alias("_lo"), F.max(r).alias("_hi")
    )
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).where(
        F.col("_h").isNotNull() & (F.col("_h") != 0)
    )
    start = F.col("_lo") - 3 * F.col("_h")
    stop = F.col("_hi") + 3 * F.col("_h")
    step = (stop - start) / (grid - 1)
    points = stats.select(
        "amfi_code", "_h", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point_index"), start.alias("_start"), stop.alias("_stop"), step.alias("_step")
    ).withColumn(
        "x", F.when(F.col("point_index") == grid - 1, F.col("_stop")).otherwise(F.col("_start") + F.col("point_index") * F.col("_step"))
    )
    z = (F.col("x") - F.col("daily_return")) / F.col("_h")
    kernel = F.exp(-(z * z) / 2) / (F.col("_h") * math.sqrt(2 * math.pi))
    joined = points.join(data.select("amfi_code", "daily_return"), "amfi_code", "inner")
    return joined.groupBy("amfi_code", "point_index", "x").agg(F.avg(kernel).alias("density")).select(
        "amfi_code", F.col("point_index").cast("int"), "x", "density"
    )


FUND_CAGR_SQL = """
fund_cagr AS (
    WITH bounds AS (SELECT max(date) AS end_date FROM clean_nav_history),
    anchors AS (
        SELECT end_date,
               CAST(end_date - INTERVAL 1 YEAR AS DATE) AS a1,
               CAST(end_date - INTERVAL 3 YEAR AS DATE) AS a3
        FROM bounds
    ), per_fund AS (
        SELECT n.amfi_code,
               arg_max(n.nav, n.date) AS nav_end,
               arg_min(n.nav, n.date) AS nav_first,
               min(n.date) AS first_date,
               arg_max(n.nav, n.date) FILTER (WHERE n.date <= a.a1) AS asof1,
               arg_max(n.nav, n.date) FILTER (WHERE n.date <= a.a3) AS asof3,
               any_value(a.end_date) AS end_date
        FROM clean_nav_history n, anchors a
        GROUP BY n.amfi_code
    )
    SELECT amfi_code,
           nav_end / asof1 - 1 AS cagr_1yr,
           pow(nav_end / asof3, 1.0 / 3) - 1 AS cagr_3yr,
           CASE WHEN end_date - first_date = 0 THEN NULL
                ELSE pow(nav_end / nav_first, 365.25 / (end_date - first_date)) - 1 END AS cagr_5yr_max
    FROM per_fund
)"""

FUND_SHARPE_SORTINO_SQL = """
fund_sharpe_sortino AS (
    WITH s AS (
        SELECT amfi_code, avg(daily_return) AS m, stddev_samp(daily_return) AS sd,
               avg(CASE WHEN daily_return < 0 THEN daily_return * daily_return END) AS dsq
        FROM daily_returns GROUP BY amfi_code
    )
    SELECT amfi_code,
           CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (m * 252 - 0.065) / (sd * sqrt(252)) END AS sharpe_ratio,
           CASE WHEN dsq IS NULL OR dsq = 0 THEN NULL ELSE (m * 252 - 0.065) / (sqrt(dsq) * sqrt(252)) END AS sortino_ratio
    FROM s
)"""

FUND_ALPHA_BETA_SQL = """
fund_alpha_beta AS (
    WITH paired AS (
        SELECT r.amfi_code, r.daily_return AS y, b.index_return AS x
        FROM daily_returns r LEFT JOIN benchmark_returns b ON r.date = b.date
    ), s AS (
        SELECT amfi_code, regr_count(y, x) AS pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt
        FROM paired GROUP BY amfi_code
    )
    SELECT s.amfi_code, f.scheme_name, CAST(s.pairs AS BIGINT) AS pairs,
           CASE WHEN s.pairs >= 30 AND NOT isnan(s.icpt) THEN s.icpt * 252 END AS alpha,
           CASE WHEN s.pairs >= 30 AND NOT isnan(s.slope) THEN s.slope END AS beta
    FROM s JOIN clean_fund_master f ON f.amfi_code = s.amfi_code
)"""

FUND_VAR_CVAR_SQL = """
fund_var_cvar AS (
    WITH v AS (
        SELECT amfi_code, quantile_cont(daily_return, 0.05) AS var95
        FROM daily_returns WHERE daily_return IS NOT NULL GROUP BY amfi_code
    )
    SELECT v.amfi_code, f.scheme_name, v.var95 AS historical_var_95,
           (SELECT avg(r.daily_return) FROM daily_returns r
             WHERE r.amfi_code = v.amfi_code AND r.daily_return <= v.var95) AS historical_cvar_95
    FROM v JOIN clean_fund_master f ON f.amfi_code = v.amfi_code
)"""

ROLLING_SHARPE_SQL = """
SELECT amfi_code, date,
       CASE WHEN count(daily_return) OVER w = 90 AND stddev_samp(daily_return) OVER w <> 0
            THEN avg(daily_return) OVER w / stddev_samp(daily_return) OVER w * sqrt(252) END AS rolling_sharpe
FROM daily_returns
WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
"""

TAIL_RISK_EXTREMES_SQL = """
SELECT * FROM (
    SELECT 'riskiest' AS tail_group, CAST(row_number() OVER (ORDER BY historical_var_95, amfi_code) AS INTEGER) AS rank_in_group,
           amfi_code, scheme_name, historical_var_95, historical_cvar_95 FROM fund_var_cvar
) WHERE rank_in_group <= 5
UNION ALL
SELECT * FROM (
    SELECT 'safest' AS tail_group, CAST(row_number() OVER (ORDER BY historical_var_95 DESC, amfi_code) AS INTEGER) AS rank_in_group,
           amfi_code, scheme_name, historical_var_95, historical_cvar_95 FROM fund_var_cvar
) WHERE rank_in_group <= 5
"""

RETURN_CORRELATION_SQL = """
WITH ids AS (SELECT DISTINCT amfi_code FROM clean_nav_history ORDER BY amfi_code LIMIT 10),
r AS (SELECT d.* FROM daily_returns d JOIN ids USING (amfi_code) WHERE d.daily_return IS NOT NULL),
pairs AS (SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b FROM ids a, ids b),
stats AS (
    SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b, count(*) AS n,
           regr_sxy(a.daily_return, b.daily_return) AS sxy, regr_sxx(a.daily_return, b.daily_return) AS sxx,
           regr_syy(a.daily_return, b.daily_return) AS syy
    FROM r a JOIN r b ON a.date = b.date GROUP BY 1, 2
)
SELECT p.fund_a, p.fund_b, fa.scheme_name AS scheme_name_a, fb.scheme_name AS scheme_name_b,
       coalesce(s.n, 0) AS pairs,
       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS correlation
FROM pairs p LEFT JOIN stats s ON s.fund_a = p.fund_a AND s.fund_b = p.fund_b
LEFT JOIN clean_fund_master fa ON fa.amfi_code = p.fund_a
LEFT JOIN clean_fund_master fb ON fb.amfi_code = p.fund_b
"""

RETURN_DENSITY_SQL = """
WITH ids AS (SELECT DISTINCT amfi_code FROM clean_nav_history ORDER BY 1 LIMIT 3),
r AS (SELECT d.amfi_code, d.daily_return AS v FROM daily_returns d JOIN ids USING (amfi_code) WHERE d.daily_return IS NOT NULL),
s AS (SELECT amfi_code, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM r GROUP BY 1),
g AS (SELECT s.amfi_code, s.h, i.range AS point_index, s.lo - 3 * s.h AS a, s.hi + 3 * s.h AS b
      FROM s, range(200) i WHERE s.h IS NOT NULL AND s.h <> 0),
x AS (SELECT amfi_code, point_index, h,
             CASE WHEN point_index = 199 THEN b ELSE a + point_index * ((b - a) / 199) END AS x FROM g)
SELECT x.amfi_code, CAST(x.point_index AS INTEGER) AS point_index, x.x,
       avg(exp(-((x.x - r.v) / x.h) * ((x.x - r.v) / x.h) / 2) / (x.h * sqrt(2 * pi()))) AS density
FROM x JOIN r USING (amfi_code) GROUP BY 1, 2, 3
"""
