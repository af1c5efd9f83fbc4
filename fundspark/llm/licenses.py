"""Finding license notices in documents.

Word shingles of the documents are looked up in an index of all notices. A
notice is found where enough of its shingles stand in about the right places.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fundspark.llm.shingles import bind, shingle_hashes
from fundspark.session import reliable_checkpoint

# Whole license texts, their standard headers and common notices, by SPDX identifier.
LICENSE_TEXTS = Path(__file__).with_name("license_texts.json")

WORD = r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"
SHINGLE_WORDS = 5


def license_notices(spark: SparkSession) -> DataFrame:
    texts = json.loads(LICENSE_TEXTS.read_text(encoding="utf-8"))
    return spark.createDataFrame([(t["license_id"], t["text"]) for t in texts], "license_id string, text string")


def _hashed(text: str) -> Column:
    words = F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(WORD), F.lit(0))
    return bind(F.coalesce(words, F.array().cast("array<string>")), lambda w: shingle_hashes(w, SHINGLE_WORDS))


def _notice_shingles(templates: DataFrame) -> DataFrame:
    """Every distinct ``shingle`` of every notice, with its first place ``at`` in the notice."""
    known = templates.select("license_id", _hashed("text").alias("notice")).where("size(notice) > 0")
    known = known.select(
        "license_id", F.xxhash64("license_id", "notice").alias("template"), (F.size("notice") + SHINGLE_WORDS - 1).alias("words"),
        F.size(F.array_distinct("notice")).alias("shingles"), F.posexplode("notice").alias("at", "shingle"),
    )
    return known.groupBy("license_id", "template", "words", "shingles", "shingle").agg(F.min("at").alias("at"))


def _strongest(matches: str) -> Column:
    """Matches whose middle lies in no match of more shingles."""

    def hidden(m: Column, o: Column) -> Column:
        middle = m["word"] + m["words"] / 2
        return (o > m) & (o["word"] <= middle) & (middle < o["word"] + o["words"])

    return F.filter(matches, lambda m: ~F.exists(matches, lambda o: hidden(m, o)))


def scan_licenses(docs: DataFrame, templates: DataFrame, containment: float = 0.8) -> DataFrame:
    """License notices in whole documents, one row per notice and place.

    Returns ``doc_id``, ``license_id``, ``word`` (where the notice begins), and
    ``containment`` (share of the notice's five-word shingles found there, at
    least 0.8). ``templates`` has ``license_id`` and ``text``, several rows per
    license if need be, and is a list that fits into memory many times over.
    Where notices lie in each other, as a header in a whole license text, the
    one with the most shingles is reported. Null and empty texts have no
    notices; repeated rows and ids are each reported.
    """
    known = F.broadcast(reliable_checkpoint(_notice_shingles(templates)))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _hashed("text").alias("hashes"))
    shingles = rows.select("doc_id", "row", F.posexplode("hashes").alias("place", "shingle"))
    # Shingles of one copy of a notice agree in where it begins, but for words added or left out
    # before them. Bins half a notice apart and a notice long hold one copy each, changed or not.
    begin = F.col("place") - F.col("at")
    half = F.floor(F.col("words") / 2)
    bin = F.floor(begin / half)
    hits = shingles.join(known, "shingle").select(
        "doc_id", "row", "license_id", "template", "words", "shingles", "at", begin.alias("begin"), F.explode(F.array(bin, bin - 1)).alias("bin")
    )
    found = hits.groupBy("doc_id", "row", "license_id", "template", "words", "shingles", "bin").agg(
        F.size(F.collect_set("at")).alias("matched"), F.greatest(F.round(F.avg("begin")), F.lit(0)).cast("int").alias("word")
    ).withColumn("containment", F.col("matched") / F.col("shingles")).where(F.col("containment") >= containment)
    matches = found.groupBy("doc_id", "row").agg(F.collect_set(F.struct("matched", "containment", "license_id", "word", "words")).alias("matches"))
    return matches.select("doc_id", F.explode(_strongest("matches")).alias("match")).select("doc_id", "match.license_id", "match.word", "match.containment")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"), license_notices(spark))
