"""Data-quality checks on raw and cleaned feeds.

Every check is an aggregate (counts, anti-joins on keys) whose result has a
fixed, small number of rows; checks over several tables are unions of
one-row aggregates evaluated in one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.functions.columns import not_nan
from fundspark.functions.joins import attach_row

# (child table, child column, parent table) of the warehouse's eight foreign keys.
PARENT_KEYS = {"funds": "amfi_code", "calendar": "date"}
FOREIGN_KEYS = (
    ("nav", "amfi_code", "funds"),
    ("transactions", "amfi_code", "funds"),
    ("performance", "amfi_code", "funds"),
    ("holdings", "amfi_code", "funds"),
    ("nav", "date", "calendar"),
    ("transactions", "transaction_date", "calendar"),
    ("aum", "date", "calendar"),
    ("index_closes", "date", "calendar"),
)

# Primary keys checked before load: table -> key columns.
PRIMARY_KEYS = {
    "funds": ("amfi_code",),
    "nav": ("amfi_code", "date"),
    "performance": ("amfi_code",),
    "sip_inflows": ("month",),
    "folio_counts": ("month",),
}

# Columns that must not be null: table -> columns.
NOT_NULL = {
    "funds": ("amfi_code", "fund_house", "scheme_name", "category", "sub_category", "plan"),
    "nav": ("date", "nav"),
    "transactions": ("investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr"),
}

# Allowed values: (table, column) -> values. Null passes.
ALLOWED_VALUES = {
    ("transactions", "transaction_type"): ("SIP", "Lumpsum", "Redemption"),
    ("transactions", "kyc_status"): ("Verified", "Pending"),
    ("performance", "anomaly_flag"): (0, 1),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Null count (NaN counts as null), total rows and null share per listed column."""
    parts = []
    for table, column in columns:
        df = tables[table]
        c = F.col(column)
        is_missing = c.isNull()
        if df.schema[column].dataType.simpleString() in ("double", "float"):
            is_missing = is_missing | F.isnan(c)
        one = df.agg(F.count_if(is_missing).alias("null_count"), F.count(F.lit(1)).alias("total_rows"))
        parts.append(one.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("null_count").cast("long"), F.col("total_rows").cast("long"),
            F.try_divide(100.0 * F.col("null_count"), F.col("total_rows")).alias("null_pct"),
        ))
    return _union(parts)


def sip_below_minimum(raw_tx: DataFrame, raw_funds: DataFrame) -> DataFrame:
    """Raw SIP rows (type lower-cased, not stripped) below their fund's minimum SIP."""
    sips = raw_tx.where(F.lower("transaction_type") == "sip").select("amfi_code", not_nan("amount_inr").alias("amount_inr"))
    mins = raw_funds.select("amfi_code", not_nan("min_sip_amount").alias("min_sip_amount"))
    below = sips.join(mins, "amfi_code", "inner").where(F.col("amount_inr") < F.col("min_sip_amount"))
    return below.agg(
        F.count(F.lit(1)).cast("long").alias("below_min_count"), F.min("amount_inr").alias("min_amount")
    )


def key_coverage(raw_funds: DataFrame, raw_nav: DataFrame) -> DataFrame:
    """Distinct fund ids on each side and the ids missing from the other side."""
    master = raw_funds.select("amfi_code").where(F.col("amfi_code").isNotNull()).distinct()
    navs = raw_nav.select("amfi_code").where(F.col("amfi_code").isNotNull()).distinct()
    tagged = master.select("amfi_code", F.lit(1).alias("_m"), F.lit(0).alias("_n")).unionByName(
        navs.select("amfi_code", F.lit(0).alias("_m"), F.lit(1).alias("_n"))
    )
    per_id = tagged.groupBy("amfi_code").agg(F.max("_m").alias("_m"), F.max("_n").alias("_n"))
    return per_id.agg(
        F.sum("_m").cast("long").alias("master_funds"),
        F.sum("_n").cast("long").alias("nav_funds"),
        F.count_if((F.col("_m") == 1) & (F.col("_n") == 0)).cast("long").alias("funds_without_nav"),
        F.count_if((F.col("_m") == 0) & (F.col("_n") == 1)).cast("long").alias("nav_ids_not_in_master"),
    )


def child_key_violations(child: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and distinct orphan values of every foreign key of one child table, read once.

    The child is counted by its keys first, so only distinct keys are joined.
    """
    keys = [(column, parent) for table, column, parent in FOREIGN_KEYS if table == child]
    counted = rows.groupBy(*[column for column, _ in keys]).count()
    for column, parent in keys:
        known = parents[parent].select(F.col(PARENT_KEYS[parent]).alias(column)).distinct().withColumn(f"_has_{column}", F.lit(True))
        counted = counted.join(known, column, "left")
    orphan = {column: F.col(column).isNotNull() & F.col(f"_has_{column}").isNull() for column, _ in keys}
    found = counted.agg(*[
        F.struct(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
            F.coalesce(F.sum(F.when(orphan[column], F.col("count"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_distinct(F.when(orphan[column], F.col(column))).cast("long").alias("orphan_values"),
        ).alias(column)
        for column, parent in keys
    ])
    return found.select(F.explode(F.array(*[column for column, _ in keys])).alias("_key")).select("_key.*")


def foreign_key_violations(children: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and distinct orphan keys for each foreign key (zero rows included).

    ``children`` maps nav, transactions, performance, holdings, aum and
    index_closes to cleaned tables; ``parents`` maps funds (amfi_code) and
    calendar (date).
    """
    return _union([child_key_violations(child, rows, parents) for child, rows in children.items()])


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule): pk, not_null:<column> and check:<column>; zeros kept."""
    parts = []

    def row(table: str, rule: str, agg_df: DataFrame) -> DataFrame:
        return agg_df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("v").cast("long").alias("violations"))

    for table, keys in PRIMARY_KEYS.items():
        dup = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
        parts.append(row(table, "pk", dup.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("v"))))
    # Every not-null and allowed-value rule of a table is one count in a single
    # aggregation, so each table is scanned once for all of its row rules.
    rules: dict[str, list[tuple[str, F.Column]]] = {}
    for table, cols in NOT_NULL.items():
        rules.setdefault(table, []).extend((f"not_null:{c}", F.col(c).isNull()) for c in cols)
    for (table, c), allowed in ALLOWED_VALUES.items():
        rules.setdefault(table, []).append((f"check:{c}", F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))))
    for table, checks in rules.items():
        counts = tables[table].agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, cond) in enumerate(checks)])
        cells = F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(f"_v{i}").cast("long").alias("v")) for i, (rule, _) in enumerate(checks)
        ])
        stacked = counts.select(F.inline(cells))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "rule", F.col("v").alias("violations")))
    return _union(parts)


def _findings(df: DataFrame, check: str, table: F.Column, metrics: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Unpivot the named metric columns of ``df`` into (check, table_name, metric, value, status)."""
    cells = ", ".join(f"'{label}', CAST({col} AS DOUBLE), {str(problem).lower()}" for label, col, problem in metrics)
    long = df.select("*", table.alias("_table")).selectExpr(
        "_table", f"stack({len(metrics)}, {cells}) AS (metric, value, problem)"
    )
    status = F.when(F.col("problem") & (F.coalesce(F.col("value"), F.lit(0.0)) > 0), "warn").otherwise("info")
    return long.select(F.lit(check).alias("check"), F.col("_table").alias("table_name"), "metric", "value", status.alias("status"))


def quality_report(
    catalog: DataFrame, nulls: DataFrame, below_min: DataFrame, coverage: DataFrame
) -> DataFrame:
    """All profile checks as one findings table (check, table_name, metric, value, status).

    ``status`` is ``info`` for descriptive figures and ``warn`` for a
    non-zero count of a problem (SIPs under the minimum, ids missing on one
    side, nulls). Each check's one-row (or one-row-per-table) result is
    unpivoted once, so every check runs once.
    """
    parts = [
        _findings(catalog, "catalog", F.col("table_name"), [("rows", "rows", False), ("columns", "columns", False)]),
        _findings(nulls, "null_profile", F.concat_ws(".", "table_name", "column_name"),
                  [("null_count", "null_count", True), ("null_pct", "null_pct", True)]),
        _findings(below_min, "sip_below_minimum", F.lit("investor_transactions"),
                  [("below_min_count", "below_min_count", True), ("min_amount", "min_amount", False)]),
        _findings(coverage, "key_coverage", F.lit("fund_master/nav_history"),
                  [("master_funds", "master_funds", False), ("nav_funds", "nav_funds", False),
                   ("funds_without_nav", "funds_without_nav", True), ("nav_ids_not_in_master", "nav_ids_not_in_master", True)]),
    ]
    return _union(parts)


SIP_BELOW_MINIMUM_SQL = """
SELECT count(*) AS below_min_count, min(t.amount_inr) AS min_amount
FROM investor_transactions t JOIN fund_master f ON f.amfi_code = t.amfi_code
WHERE lower(t.transaction_type) = 'sip' AND t.amount_inr < f.min_sip_amount
  AND NOT isnan(t.amount_inr) AND NOT isnan(f.min_sip_amount)
"""

KEY_COVERAGE_SQL = """
SELECT (SELECT count(DISTINCT amfi_code) FROM fund_master) AS master_funds,
       (SELECT count(DISTINCT amfi_code) FROM nav_history) AS nav_funds,
       (SELECT count(DISTINCT amfi_code) FROM fund_master
         WHERE amfi_code NOT IN (SELECT amfi_code FROM nav_history WHERE amfi_code IS NOT NULL)) AS funds_without_nav,
       (SELECT count(DISTINCT amfi_code) FROM nav_history
         WHERE amfi_code NOT IN (SELECT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL)) AS nav_ids_not_in_master
"""

NULL_PROFILE_SQL = """
SELECT 'sip_inflows' AS table_name, 'yoy_growth_pct' AS column_name,
       count(*) FILTER (WHERE yoy_growth_pct IS NULL OR isnan(yoy_growth_pct)) AS null_count,
       count(*) AS total_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE yoy_growth_pct IS NULL OR isnan(yoy_growth_pct)) / count(*) END AS null_pct
FROM sip_inflows
"""

# Cleaned child tables and the parents of the eight foreign keys, as named in the statements.
_FK_SOURCES = {
    "nav": "clean_nav_history", "transactions": "clean_investor_transactions",
    "performance": "clean_scheme_performance", "holdings": "clean_portfolio_holdings",
    "aum": "clean_house_aum", "index_closes": "clean_benchmark_closes",
}
_FK_PARENTS = {"funds": ("clean_fund_master", "amfi_code"), "calendar": ("build_date_dimension", "date")}

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_values FROM {_FK_SOURCES[child]} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {_FK_PARENTS[parent][1]} FROM {_FK_PARENTS[parent][0]} "
    f"WHERE {_FK_PARENTS[parent][1]} IS NOT NULL)"
    for child, col, parent in FOREIGN_KEYS
)


# --- NAV freshness -------------------------------------------------------------

# A Monday: weekdays are counted in whole weeks from it.
_MONDAY = "1970-01-05"


def weekdays_before(d) -> F.Column:
    """Number of Monday-to-Friday days from a fixed Monday up to, not including, ``d``."""
    k = F.datediff(d, F.lit(_MONDAY).cast("date"))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def nav_staleness(
    funds: DataFrame, kept_nav: DataFrame, as_of: str | None = None, max_business_days: int = 3
) -> DataFrame:
    """How far each fund's latest valid NAV lags behind an as-of date, in weekdays.

    ``kept_nav`` is the deduplicated, validated NAV before filling (one row
    per fund and day). ``as_of`` defaults to the latest NAV date of any
    fund, so a fund is measured against the freshest feed. Weekdays after
    the fund's last date up to and including ``as_of`` are counted in
    closed form (no day ranges are expanded). A fund with no NAV at all is
    stale; ids with NAV but absent from the master keep null names.
    """
    latest = kept_nav.groupBy("amfi_code").agg(
        F.max("date").alias("last_nav_date"), F.max_by("nav", "date").alias("last_nav")
    )
    if as_of is None:
        edge = kept_nav.agg(F.max("date").alias("as_of_date"))
    else:
        edge = kept_nav.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of_date"))
    names = funds.select("amfi_code", "scheme_name", "fund_house")
    per_fund = names.join(latest, "amfi_code", "full_outer")
    # greatest() skips nulls, so a fund without NAV is kept null explicitly.
    behind = F.when(
        F.col("last_nav_date").isNotNull(),
        F.greatest(
            weekdays_before(F.date_add("as_of_date", 1)) - weekdays_before(F.date_add("last_nav_date", 1)), F.lit(0)
        ),
    ).cast("long")
    out = attach_row(per_fund, edge)
    return out.select(
        "amfi_code", "scheme_name", "fund_house", "last_nav_date", "last_nav", "as_of_date",
        behind.alias("business_days_behind"),
        F.coalesce(behind > max_business_days, F.lit(True)).alias("is_stale"),
    )


# Over the cleaned NAV: its last date per fund is the last kept date. Weekdays
# are counted by listing the days, independently of the closed form above.
NAV_STALENESS_SQL = """
WITH latest AS (
    SELECT amfi_code, max(date) AS last_nav_date, arg_max(nav, date) AS last_nav
    FROM clean_nav_history GROUP BY amfi_code
), edge AS (
    SELECT max(date) AS as_of_date FROM clean_nav_history
), per_fund AS (
    SELECT coalesce(f.amfi_code, l.amfi_code) AS amfi_code, f.scheme_name, f.fund_house, l.last_nav_date, l.last_nav
    FROM clean_fund_master f FULL OUTER JOIN latest l ON f.amfi_code = l.amfi_code
), counted AS (
    SELECT p.*, e.as_of_date,
           CASE WHEN p.last_nav_date IS NULL THEN NULL ELSE (
               SELECT count(*) FROM generate_series(CAST(p.last_nav_date + 1 AS TIMESTAMP), CAST(e.as_of_date AS TIMESTAMP),
                                                     INTERVAL 1 DAY) AS g(d)
               WHERE isodow(g.d) <= 5) END AS business_days_behind
    FROM per_fund p CROSS JOIN edge e
)
SELECT amfi_code, scheme_name, fund_house, last_nav_date, last_nav, as_of_date,
       CAST(business_days_behind AS BIGINT) AS business_days_behind,
       coalesce(business_days_behind > 3, TRUE) AS is_stale
FROM counted
"""
