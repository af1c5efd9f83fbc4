"""Finding benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of ten consecutive words, and a document
contains a window only if it contains the window's rarest word. So only that
word has to be joined: the windows are keyed by it, documents give their
positions of such words with the words around, and each match is verified
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fundspark.llm.textbytes import LOWER, NOT_ALPHANUMERIC, SpanHash, text_blocks, word_spans
from fundspark.session import reliable_checkpoint

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# One bit for each hash value: 4 MB on every executor whatever the benchmark's size.
FILTER_BITS = 25


def _lower(text: Column) -> Column:
    return F.translate(text.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class WordFilter:
    """A fixed-size bit map of word hashes: passes every word that was added, and few others."""

    def __init__(self, words: DataFrame):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, data, offsets in text_blocks(batch.column(0)):
                    slots = np.unique(_slots(SpanHash(data)(offsets[:-1], offsets[1:])))
                    yield pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])

        slots = words.mapInArrow(run, "slot long").groupBy(F.expr("slot div 64").alias("place"))
        bits = slots.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas()
        table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        table[bits["place"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
        self.bits = words.sparkSession.sparkContext.broadcast(table)

    @staticmethod
    def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        slots = _slots(hashes)
        return (table[slots >> 6] >> (slots & 63)) & 1 == 1


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and ``words`` of every window of consecutive words; a shorter item is one window, a wordless one has none."""
    words = items.select("item_id", F.regexp_extract_all(_lower(F.col("text")), F.lit(WORD), F.lit(0)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1)))
    return words.select("item_id", "all", F.explode(starts).alias("start")).select("item_id", F.slice("all", F.col("start"), window_words).alias("words")).distinct()


def _count_words(docs: DataFrame, wanted: WordFilter) -> DataFrame:
    """How often documents have each word that passes the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                data = LOWER[data]
                starts, ends, _ = word_spans(data, offsets, NOT_ALPHANUMERIC)
                hashes = SpanHash(data)(starts, ends)
                known = WordFilter.passes(wanted.bits.value, hashes)
                _, first, counts = np.unique(hashes[known], return_index=True, return_counts=True)
                text = data.tobytes()
                found = [text[a:b] for a, b in zip(starts[known][first].tolist(), ends[known][first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts)], ["word", "times"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _places(docs: DataFrame, wanted: WordFilter, window_words: int) -> DataFrame:
    """One row per document with its number of words and the places of words that pass the filter.

    A place is the word's position and the words up to one window away on each side.
    """
    kind = docs.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, text_key binary, n_words long, places array<struct<position:long,before:long,near:string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([("position", pa.int64()), ("before", pa.int64()), ("near", pa.string())])
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2)):
                data = LOWER[data]
                starts, ends, owner = word_spans(data, offsets, NOT_ALPHANUMERIC)
                words = np.bincount(owner, minlength=end - first)
                begin = np.cumsum(words) - words
                hit = np.flatnonzero(WordFilter.passes(wanted.bits.value, SpanHash(data)(starts, ends)))
                low = np.maximum(hit - window_words + 1, begin[owner[hit]])
                high = np.minimum(hit + window_words, begin[owner[hit]] + words[owner[hit]])
                text = np.where(NOT_ALPHANUMERIC[data], 0x20, data).astype(np.uint8).tobytes()
                near = [text[a:b].decode() for a, b in zip(starts[low].tolist(), ends[high - 1].tolist())]
                places = pa.StructArray.from_arrays(
                    [pa.array(hit - begin[owner[hit]]), pa.array(hit - low), pa.array(near, pa.string())], fields=list(struct)
                )
                cuts = np.searchsorted(owner[hit], np.arange(end - first + 1)).astype(np.int32)
                rows = batch.slice(first, end - first)
                columns = [rows.column(0), rows.column(1), pa.array(words.astype(np.int64)), pa.ListArray.from_arrays(pa.array(cuts), places)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "places"])

    text = F.col("text").cast("string")
    rows = docs.select("doc_id", F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary"))).alias("text_key"), text.alias("text"))
    return rows.mapInArrow(run, schema)


def find_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark words and items in every document.

    Returns ``doc_id``, ``text_key`` (MD5 of the text), ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``spans`` (start and end word
    of every occurrence, in order) and ``items`` (their ids as text, in order).
    Texts count by content, so repeated rows and null ids each get their row.
    Null and wordless texts have no words; items without words never match.
    """
    windows = reliable_checkpoint(item_windows(items.select(F.col("item_id").cast("string"), "text"), window_words))
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    rarity = _count_words(docs, WordFilter(vocabulary))
    # A window with a word that no document has cannot occur, so the join on the rarity drops it later: it has no places.
    numbered = windows.select("item_id", "words", F.xxhash64("item_id", "words").alias("number"))
    ranked = (
        numbered.select("item_id", "words", "number", F.posexplode("words").alias("offset", "word"))
        .join(rarity, "word", "left")
        .withColumn("turn", F.row_number().over(Window.partitionBy("item_id", "words").orderBy(F.coalesce("times", F.lit(0)), "word", "offset")))
    )
    keyed = reliable_checkpoint(ranked.where("turn = 1").select("item_id", "words", "offset", "word"))
    found = reliable_checkpoint(_places(docs, WordFilter(keyed.select("word").distinct()), window_words))
    around = found.select("text_key", F.explode("places").alias("place")).select("text_key", "place.*").dropDuplicates(["text_key", "position"])
    around = around.withColumn("near", F.regexp_extract_all("near", F.lit("[^ ]+"), F.lit(0)))
    around = around.withColumn("word", F.element_at("near", (F.col("before") + 1).cast("int")))
    fits = (F.col("before") >= F.col("offset")) & (F.size("near") - F.col("before") >= F.size("words") - F.col("offset"))
    same = F.slice("near", F.greatest(F.col("before") - F.col("offset") + 1, F.lit(1)).cast("int"), F.size("words")) == F.col("words")
    start = F.col("position") - F.col("offset")
    hits = around.join(keyed, "word").where(fits & same).select(
        "text_key", "item_id", F.struct(start.alias("start"), (start + F.size("words")).alias("end")).alias("span")
    )
    # Lists per text hold one entry per word position or item at most.
    by_text = hits.groupBy("text_key").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("hit")),
        lambda done, span: F.struct(
            F.greatest(done["upto"], span["end"]).alias("upto"),
            (done["hit"] + F.greatest(span["end"] - F.greatest(done["upto"], span["start"]), F.lit(0))).alias("hit"),
        ),
    )["hit"]
    by_text = by_text.select("text_key", "spans", "items", covered.alias("n_hit"))
    return found.select("doc_id", "text_key", "n_words").join(by_text, "text_key", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "spans",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, columns as they are."""
    hit = reliable_checkpoint(find_items(docs, items).where("n_hit > 0").select("text_key").distinct())
    key = F.unhex(F.md5(F.coalesce(F.col("doc.text").cast("string"), F.lit("")).cast("binary")))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("text_key", key)
    return rows.join(hit, "text_key", "left_anti").select("doc.*")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover."""
    found = find_items(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
