"""Cleaning of the raw feeds.

Each function takes a raw DataFrame and returns the cleaned one. The rules:

* NAV: the earliest-received row of each (fund, day) wins, then days whose
  winning price is missing or not positive are dropped, then each fund's
  series is filled forward over every calendar day of its own span.
* Transactions: canonical type and KYC labels, parsed dates, positive
  amounts only, and a dense ``transaction_id`` in arrival order.
* Reported performance: returns written as text become numbers, plus a
  return-anomaly flag and an expense-ratio validity flag.
* Every other feed: every text column stripped, identical rows dropped and
  the first date-like column normalised.

The ``*_SQL`` constants state the same rules in DuckDB SQL over the raw
tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundspark.functions.columns import (
    normalise_month,
    not_nan,
    parse_date,
    sentence_case,
    strip_text,
    text_to_double,
)
from fundspark.functions.ordering import global_row_number, slice_count

# Canonical transaction types, keyed by the stripped lower-case raw label.
TRANSACTION_TYPES = {"sip": "SIP", "lumpsum": "Lumpsum", "redemption": "Redemption"}

# Date-like columns, in the order the first one present is normalised.
DATE_COLUMNS = ("date", "portfolio_date", "month", "launch_date")


def sql_strip(c: str) -> str:
    """DuckDB expression: strip white space at both ends, empty text to null."""
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


# --- NAV -------------------------------------------------------------------


def first_received_nav(raw: DataFrame) -> DataFrame:
    """One row per (amfi_code, date): the earliest-received price, valid or not.

    Ties in ``received_at`` go to the smaller price, so the result is
    deterministic. The aggregation is partial on the map side, so any number
    of delivered copies of one fund and day shrink to one row before the
    shuffle on (amfi_code, date).
    """
    return raw.groupBy("amfi_code", "date").agg(
        F.min(F.struct("received_at", not_nan("nav").alias("nav"))).alias("_first")
    ).select("amfi_code", "date", F.col("_first.nav").alias("nav"))


def valid_nav(raw: DataFrame) -> DataFrame:
    """Earliest-received row per fund and day, kept only when its price is positive."""
    return first_received_nav(raw).where(F.col("nav") > 0)


def fill_daily(kept: DataFrame, key: str = "amfi_code", date: str = "date", value: str = "nav") -> DataFrame:
    """Every calendar day between a series' first and last date, value carried forward.

    Each kept row expands to the days up to (not including) the next kept
    date, so no join with a calendar and no second shuffle is needed.
    """
    w = Window.partitionBy(key).orderBy(date)
    until = F.coalesce(F.date_sub(F.lead(date).over(w), 1), F.col(date))
    spans = kept.select(key, date, value, until.alias("_until"))
    return spans.select(
        key, F.explode(F.sequence(F.col(date), F.col("_until"))).alias(date), value
    )


def clean_nav_history(raw: DataFrame) -> DataFrame:
    """Deduplicated, validated, gap-filled daily NAV: (amfi_code, date, nav).

    Plan: the per-day deduplication is pre-aggregated on the map side and
    shuffled on (amfi_code, date), so a fund or day delivered many times
    over never lands whole in one task; only the deduplicated rows (at most
    one per fund and day, so a fund is bounded by its number of days) are
    shuffled by ``amfi_code`` for the ``lead`` window and the fill.
    """
    return fill_daily(valid_nav(raw))


def nav_cleaning_counts(raw: DataFrame) -> DataFrame:
    """Rows dropped as duplicates and as invalid while cleaning NAV (one row)."""
    per_key = raw.groupBy("amfi_code", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct("received_at", not_nan("nav").alias("nav"))).alias("_first"),
    )
    return per_key.agg(
        F.sum("_rows").cast("long").alias("raw_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("duplicate_rows_dropped"),
        F.count_if(F.coalesce(~(F.col("_first.nav") > 0), F.lit(True))).cast("long").alias("invalid_rows_dropped"),
    )


CLEAN_NAV_HISTORY_SQL = """
clean_nav_history AS (
    WITH firsts AS (
        SELECT amfi_code, date, first(nav ORDER BY received_at) AS nav
        FROM nav_history GROUP BY amfi_code, date
    ), kept AS (
        SELECT amfi_code, date, nav FROM firsts WHERE nav > 0 AND NOT isnan(nav)
    ), spans AS (
        SELECT amfi_code, date, nav,
               coalesce(lead(date) OVER (PARTITION BY amfi_code ORDER BY date) - 1, date) AS until
        FROM kept
    )
    SELECT amfi_code, CAST(d.generate_series AS DATE) AS date, nav
    FROM spans, generate_series(CAST(spans.date AS TIMESTAMP), CAST(spans.until AS TIMESTAMP), INTERVAL 1 DAY) AS d
)"""


# --- transactions ------------------------------------------------------------


def canonical_type(c: str = "transaction_type"):
    """SIP / Lumpsum / Redemption after strip and lower-case; else the raw text."""
    labels = F.create_map(*[F.lit(x) for pair in TRANSACTION_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(labels, F.lower(strip_text(c))), F.col(c))


TRANSACTION_COLUMNS = (
    "transaction_id", "investor_id", "transaction_date", "amfi_code", "transaction_type",
    "amount_inr", "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh",
    "payment_mode", "kyc_status",
)


def keep_positive_amounts(raw: DataFrame) -> DataFrame:
    """Transactions whose amount is above 0 (null, NaN, zero and negative drop)."""
    return raw.withColumn("amount_inr", not_nan("amount_inr")).where(F.col("amount_inr") > 0)


def label_transactions(df: DataFrame) -> DataFrame:
    """Canonical type and KYC labels and parsed dates (row-local, no filter)."""
    return df.withColumns(
        {
            "transaction_type": canonical_type("transaction_type"),
            "transaction_date": parse_date("transaction_date", "yyyy-MM-dd"),
            "kyc_status": sentence_case(strip_text("kyc_status")),
        }
    )


def standardise_transactions(raw: DataFrame) -> DataFrame:
    """Row-local cleaning of transactions (no ids): labels, dates, positive amounts."""
    return label_transactions(keep_positive_amounts(raw))


def clean_investor_transactions(raw: DataFrame) -> DataFrame:
    """Cleaned transactions numbered 1..n in arrival (``received_at``) order.

    The numbering is a range shuffle on ``received_at`` plus per-slice
    offsets, never a single-partition window. Ties are broken by the row's
    position in the input, so even a bulk load stamped with one arrival
    time is cut into several slices instead of landing in one task. There
    are more slices the more rows there are, so none is too large to sort in memory. Only
    the amount filter runs before it (it decides which rows get numbers);
    the string cleaning runs after, on the balanced range slices rather
    than on the scan's splits.
    """
    kept = keep_positive_amounts(raw).withColumn("_arrival", F.monotonically_increasing_id())
    order = ["received_at", "_arrival"]
    text = [f.name for f in kept.schema.fields if isinstance(f.dataType, StringType)]
    numbered = global_row_number(kept, order, "transaction_id", slices=slice_count(raw), drop=order, together=text)
    return label_transactions(numbered).select(*TRANSACTION_COLUMNS)


CLEAN_TRANSACTIONS_SQL = """
clean_investor_transactions AS (
    SELECT row_number() OVER (ORDER BY received_at) AS transaction_id,
           investor_id,
           try_strptime(transaction_date, '%Y-%m-%d')::DATE AS transaction_date,
           amfi_code,
           CASE lower({strip_type})
                WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum'
                WHEN 'redemption' THEN 'Redemption' ELSE transaction_type END AS transaction_type,
           amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode,
           upper(substr({strip_kyc}, 1, 1)) || lower(substr({strip_kyc}, 2)) AS kyc_status
    FROM investor_transactions
    WHERE amount_inr > 0 AND NOT isnan(amount_inr)
)""".format(strip_type=sql_strip("transaction_type"), strip_kyc=sql_strip("kyc_status"))


# --- reported performance --------------------------------------------------------

RETURN_COLUMNS = ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct")
PERFORMANCE_COLUMNS = (
    "amfi_code", "scheme_name", "fund_house", "category", "plan", "return_1yr_pct",
    "return_3yr_pct", "return_5yr_pct", "benchmark_3yr_pct", "alpha", "beta", "sharpe_ratio",
    "sortino_ratio", "std_dev_ann_pct", "max_drawdown_pct", "aum_crore", "expense_ratio_pct",
    "morningstar_rating", "risk_grade",
)


def clean_scheme_performance(
    raw: DataFrame, low: float = -50.0, high: float = 100.0,
    expense_low: float = 0.1, expense_high: float = 2.5,
) -> DataFrame:
    """Numeric returns plus ``anomaly_flag`` and ``expense_ratio_valid``; all rows kept."""
    typed = raw.withColumns({c: text_to_double(c) for c in RETURN_COLUMNS})
    fund_returns = RETURN_COLUMNS[:3]
    anomaly = None
    for c in fund_returns:
        bad = F.col(c).isNull() | (F.col(c) > high) | (F.col(c) < low)
        anomaly = bad if anomaly is None else anomaly | bad
    valid_expense = F.coalesce(F.col("expense_ratio_pct").between(expense_low, expense_high), F.lit(False))
    return typed.select(
        *PERFORMANCE_COLUMNS,
        anomaly.cast("int").alias("anomaly_flag"),
        valid_expense.cast("int").alias("expense_ratio_valid"),
    )


def _sql_number(c: str) -> str:
    num = f"TRY_CAST({sql_strip(c)} AS DOUBLE)"
    return f"CASE WHEN isnan({num}) THEN NULL ELSE {num} END AS {c}"


CLEAN_PERFORMANCE_SQL = f"""
clean_scheme_performance AS (
    WITH typed AS (
        SELECT amfi_code, scheme_name, fund_house, category, plan,
               {_sql_number('return_1yr_pct')}, {_sql_number('return_3yr_pct')},
               {_sql_number('return_5yr_pct')}, {_sql_number('benchmark_3yr_pct')},
               alpha, beta, sharpe_ratio, sortino_ratio, std_dev_ann_pct, max_drawdown_pct,
               aum_crore, expense_ratio_pct, morningstar_rating, risk_grade
        FROM scheme_performance
    )
    SELECT *,
           CASE WHEN return_1yr_pct IS NULL OR return_1yr_pct > 100 OR return_1yr_pct < -50
                  OR return_3yr_pct IS NULL OR return_3yr_pct > 100 OR return_3yr_pct < -50
                  OR return_5yr_pct IS NULL OR return_5yr_pct > 100 OR return_5yr_pct < -50
                THEN 1 ELSE 0 END AS anomaly_flag,
           CASE WHEN expense_ratio_pct BETWEEN 0.1 AND 2.5 THEN 1 ELSE 0 END AS expense_ratio_valid
    FROM typed
)"""


# --- the other feeds --------------------------------------------------------------


def strip_all_text(df: DataFrame) -> DataFrame:
    """Strip every string column; empty text becomes null."""
    return df.withColumns(
        {f.name: strip_text(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    )


def normalise_first_date(df: DataFrame) -> DataFrame:
    """Normalise the first present date-like column; unreadable values become null.

    ``month`` columns become yyyy-MM text; other date columns become dates.
    A column that is already a date is left as it is.
    """
    for name in DATE_COLUMNS:
        if name in df.columns:
            dtype = df.schema[name].dataType.simpleString()
            if name == "month":
                return df.withColumn(name, normalise_month(name))
            if dtype == "date":
                return df
            if dtype.startswith("timestamp"):
                return df.withColumn(name, F.to_date(name))
            return df.withColumn(name, parse_date(strip_text(name), "yyyy-MM-dd"))
    return df


def trim_and_dedupe(df: DataFrame) -> DataFrame:
    """Strip text, drop identical rows, then normalise the first date-like column."""
    return normalise_first_date(strip_all_text(df).distinct())


def trim_and_dedupe_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB form of :func:`trim_and_dedupe` for a table with (name, type) columns."""
    def strip(c: str, t: str) -> str:
        return f"{sql_strip(c)} AS {c}" if t == "string" else c

    first = next((c for c, _ in columns if c in DATE_COLUMNS), None)
    for cand in DATE_COLUMNS:
        if any(c == cand for c, _ in columns):
            first = cand
            break
    outer = []
    for c, t in columns:
        if c == first and c == "month":
            outer.append(f"strftime(coalesce(try_strptime({c}, '%Y-%m'), try_strptime({c}, '%Y-%m-%d')), '%Y-%m') AS {c}")
        elif c == first and t == "string":
            outer.append(f"try_strptime({c}, '%Y-%m-%d')::DATE AS {c}")
        else:
            outer.append(c)
    inner = ", ".join(strip(c, t) for c, t in columns)
    return (f"clean_{table} AS (SELECT {', '.join(outer)} FROM "
            f"(SELECT DISTINCT {inner} FROM {table}))")
