"""Landed NAV web-service responses.

Each landed row holds one fetch: the fund id, the fetch time and the JSON
body, whose ``data`` array lists (date, nav) newest first. Parsing is
``from_json`` with a declared schema (JVM-side, no Python per row) and
``posexplode`` of the array, so a large body becomes many rows in the same
task without ever leaving Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

PAYLOAD_SCHEMA = StructType([
    StructField("meta", StructType([
        StructField("fund_house", StringType()),
        StructField("scheme_type", StringType()),
        StructField("scheme_category", StringType()),
        StructField("scheme_code", StringType()),
        StructField("scheme_name", StringType()),
    ])),
    StructField("data", ArrayType(StructType([
        StructField("date", StringType()),
        StructField("nav", StringType()),
    ]))),
    StructField("status", StringType()),
])


def flatten_nav_payloads(payloads: DataFrame, date_format: str = "dd-MM-yyyy") -> DataFrame:
    """One row per listed (date, nav) with status 'ok', or one 'failed' row per bad fetch.

    A body that is not valid JSON, or whose ``data`` array is absent or
    empty, is a failed fetch; its scheme name comes from ``meta`` when the
    JSON could be read, else it is null. NAV text that is not a number (such as
    ``N.A.``) becomes null; an unreadable date becomes null. ``position``
    keeps each element's place in the body (0 = first listed).
    """
    # Read as the only entry of an array, a body with anything after its end is malformed.
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ArrayType(PAYLOAD_SCHEMA), {"mode": "PERMISSIVE"})
    parsed = payloads.select("amfi_code", "fetched_at", alone.alias("_all")).select(
        "amfi_code", "fetched_at", F.when(F.size("_all") == 1, F.get("_all", 0)).alias("_p")
    )
    listed = F.when(F.size("_p.data") > 0, F.col("_p.data"))
    rows = parsed.select(
        "amfi_code", "fetched_at", F.col("_p.meta.scheme_name").alias("scheme_name"), F.posexplode_outer(listed).alias("position", "_e")
    )
    nav = F.col("_e.nav").try_cast("double")
    return rows.select(
        "amfi_code", "fetched_at", "scheme_name", F.try_to_date(F.col("_e.date"), date_format).alias("date"),
        F.when(~F.isnan(nav), nav).alias("nav"),
        F.when(F.col("position").isNull(), "failed").otherwise("ok").alias("status"), "position",
    )


def latest_payload_nav(flat: DataFrame) -> DataFrame:
    """Per fund, the rows of its newest successful fetch; one row per (fund, date).

    Only the newest fetch counts, even for dates it lacks. Within that
    fetch, the first listed row of a repeated date wins. The newest fetch
    time per fund is a partial aggregation (one row per fund), joined back
    on (fund, fetch time), so a fund fetched many times is spread over
    tasks by fetch time instead of being gathered in one.
    """
    ok = flat.where((F.col("status") == "ok") & F.col("date").isNotNull())
    latest = ok.groupBy("amfi_code").agg(F.max("fetched_at").alias("fetched_at"))
    rows = ok.join(latest, ["amfi_code", "fetched_at"], "left_semi")
    first = rows.groupBy("amfi_code", "date").agg(F.min_by(F.struct("nav", "fetched_at"), "position").alias("_r"))
    return first.select("amfi_code", "date", F.col("_r.nav").alias("nav"), F.col("_r.fetched_at").alias("fetched_at"))


# DuckDB statement of the flattening: one row per listed date, or one failed row per fetch.
FLATTEN_NAV_PAYLOADS_SQL = """
flatten_nav_payloads AS (
    WITH parsed AS (
        SELECT amfi_code, fetched_at, TRY_CAST(body AS JSON) AS j FROM nav_payloads
    ), good AS (
        SELECT amfi_code, fetched_at, j FROM parsed
        WHERE j IS NOT NULL AND json_array_length(j -> '$.data') > 0
    )
    SELECT g.amfi_code, g.fetched_at, g.j ->> '$.meta.scheme_name' AS scheme_name,
           CAST(try_strptime(e.value ->> '$.date', '%d-%m-%Y') AS DATE) AS date,
           TRY_CAST(e.value ->> '$.nav' AS DOUBLE) AS nav, 'ok' AS status, CAST(e.key AS INTEGER) AS position
    FROM good g, json_each(g.j -> '$.data') e
    UNION ALL
    SELECT p.amfi_code, p.fetched_at, p.j ->> '$.meta.scheme_name', NULL, NULL, 'failed', NULL
    FROM parsed p
    WHERE p.j IS NULL OR coalesce(json_array_length(p.j -> '$.data'), 0) = 0
)"""

REFRESH_NAV_FROM_PAYLOADS_SQL = """
WITH ok AS (SELECT * FROM flatten_nav_payloads WHERE status = 'ok' AND date IS NOT NULL),
newest AS (SELECT amfi_code, max(fetched_at) AS f FROM ok GROUP BY 1)
SELECT o.amfi_code, o.date, arg_min(o.nav, o.position) AS nav, any_value(o.fetched_at) AS fetched_at
FROM ok o JOIN newest n ON n.amfi_code = o.amfi_code AND n.f = o.fetched_at
GROUP BY o.amfi_code, o.date
"""
