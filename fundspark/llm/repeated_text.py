"""Removing long byte strings that occur more than once in a corpus.

The corpus is indexed by sparse suffix arrays. Of every ``length`` bytes one
suffix is kept, at a place that depends on those bytes alone, so two equal
strings keep equal suffixes. A batch of texts gets a suffix array of its own,
which is merge-scanned against the levels that exist already; two levels of
equal size are merged into one of twice the size, so there are few levels.
Suffixes that begin alike are only candidates: the strings around them are
then compared over their full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fundspark.llm.textbytes import BLOCK_BYTES, SPACE, SpanHash, mix, text_blocks, word_spans
from fundspark.session import reliable_checkpoint

PLACE_BITS = np.uint64((1 << 31) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, in a logarithmic number of passes."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Strings of ``length`` bytes grouped by the suffix that stands for them.

    Returns the hash of each suffix's first bytes, the text, the first and last
    start of a string, and the number of suffixes. The suffix is the one with
    the smallest hash in the string; neighbours that begin alike, as in a word
    repeated over and over, are one run.
    """
    head = max(length // 8, 1)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    hashes = SpanHash(data).windows(head)
    marked = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    least = (_sliding_min(marked, length - head + 1) & PLACE_BITS).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    start = np.flatnonzero(offsets[owner + 1] - np.arange(len(least)) >= length)
    if not len(start):
        return none, none, none, none, none
    place, owner = least[start], owner[start]
    key = hashes[place]
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(new[1:], len(start)) - 1
    moves = np.append(0, np.cumsum(place[1:] != place[:-1]))
    times = moves[last] - moves[new] + 1
    return key[new].view(np.int64), owner[new], start[new] - offsets[owner[new]], start[last] - offsets[owner[new]], times


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """``text_key`` and the runs of every row of ``text_key`` and ``text``."""
    run_type = pa.struct([("suffix", pa.int64()), *((name, pa.int32()) for name in ("low", "high", "times"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                suffix, owner, *places = _runs(data, offsets, length)
                cuts = np.searchsorted(owner, np.arange(end - first + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(suffix), *(pa.array(p.astype(np.int32)) for p in places)], fields=list(run_type))
                keys = batch.column(0).slice(first, end - first)
                yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(pa.array(cuts), runs)], ["text_key", "runs"])

    return texts.mapInArrow(run, "text_key binary, runs array<struct<suffix:long,low:int,high:int,times:int>>")


class SuffixIndex:
    """A family of sorted suffix tables whose sizes are powers of two batches."""

    def __init__(self) -> None:
        self._levels: list[tuple[int, DataFrame]] = []
        self._shared: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Index a batch of ``suffix`` and ``times`` rows and note which beginnings it shares with itself or earlier batches."""
        own = reliable_checkpoint(self._sorted(batch))
        within = own.groupBy("suffix").agg(F.sum("times").alias("times")).where("times > 1").select("suffix")
        across = [own.join(level, "suffix", "left_semi").select("suffix") for _, level in self._levels]
        self._shared.append(reliable_checkpoint(reduce(DataFrame.unionAll, [within, *across]).distinct()))
        self._levels.append((1, own))
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, newer), (_, older) = self._levels.pop(), self._levels.pop()
            self._levels.append((2 * size, reliable_checkpoint(self._sorted(older.unionAll(newer)))))

    @staticmethod
    def _sorted(suffixes: DataFrame) -> DataFrame:
        return suffixes.select("suffix", "times").repartition("suffix").sortWithinPartitions("suffix")

    def shared(self) -> DataFrame:
        """Distinct ``suffix`` values that occur more than once in all batches together."""
        return reduce(DataFrame.unionAll, self._shared).distinct()


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each candidate run, with its suffix, text and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_buffer()
                runs = batch.column(2)[row].values
                suffix, low, high, crowded = (runs.field(k) for k in range(4))
                pieces = [text.slice(a, b + length - a).to_pybytes() for a, b in zip(low.to_pylist(), high.to_pylist())]
                keys = pa.array([batch.column(0)[row].as_py()] * len(runs), pa.binary())
                yield pa.RecordBatch.from_arrays([suffix, crowded, keys, low, pa.array(pieces, pa.binary())], ["suffix", "crowded", "text_key", "low", "bytes"])

    return texts.mapInArrow(_gathered(run), "suffix long, crowded boolean, text_key binary, low int, bytes binary")


def _gathered(run):
    """Join the many small batches of ``run`` into few larger ones."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in run(batches):
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
        if held and size:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    return gather


def _string_hashes(pieces: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece number and place in the piece of every string of ``length`` bytes."""
    _, offsets, data = pieces.buffers()
    offsets = np.frombuffer(offsets, np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    counts = np.diff(offsets) - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(len(piece)) - (np.cumsum(counts) - counts)[piece]
    return SpanHash(data).windows(length)[(offsets[:-1] - offsets[0])[piece] + place], piece, place


def _repeated_in_groups(strings: DataFrame, length: int) -> DataFrame:
    """Spans of strings that occur again under the same suffix; a group of equal suffixes is held in one task."""

    def spans(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashes, piece, place = _string_hashes(rows.column(3), length)
        hashes = mix(hashes + rows.column(0).to_numpy().view(np.uint64)[piece] * np.uint64(0xA24BAED4963EE407))
        order = np.argsort(hashes)
        equal = hashes[order[1:]] == hashes[order[:-1]]
        again = np.zeros(len(hashes), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        found = np.flatnonzero(again)
        cut = np.flatnonzero((np.diff(found) > 1) | (np.diff(piece[found]) > 0)) + 1
        first, last = found[np.append(0, cut)] if len(found) else found, found[np.append(cut, len(found)) - 1] if len(found) else found
        low = rows.column(2).to_numpy()[piece[first]]
        columns = [rows.column(1).take(pa.array(piece[first])), pa.array(low + place[first]), pa.array(low + place[last] + length)]
        return pa.RecordBatch.from_arrays(columns, ["text_key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < BLOCK_BYTES:
                continue
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            suffix = rows.column(0).to_numpy()
            end = int(np.searchsorted(suffix, suffix[-1]))  # the last group may go on
            held = [rows.slice(end)]
            if end:
                yield spans(rows.slice(0, end))
        if held:
            yield spans(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    rows = strings.select("suffix", "text_key", "low", "bytes").repartition("suffix").sortWithinPartitions("suffix")
    return rows.mapInArrow(run, "text_key binary, start long, end long")


def _repeated_in_crowds(strings: DataFrame, length: int) -> DataFrame:
    """The same spans for suffixes that very many texts share: strings are dealt out and counted by their own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes, _, place = _string_hashes(batch.column(3).slice(row, 1), length)
                same = [pa.array([batch.column(k)[row].as_py()] * len(hashes), batch.schema.field(k).type) for k in (0, 1)]
                start = pa.array(place + batch.column(2)[row].as_py())
                yield pa.RecordBatch.from_arrays([*same, pa.array(hashes.view(np.int64)), start], ["suffix", "text_key", "hash", "start"])

    places = strings.select("suffix", "text_key", "low", "bytes").mapInArrow(run, "suffix long, text_key binary, hash long, start long")
    again = places.groupBy("suffix", "hash").count().where("count > 1").select("suffix", "hash")
    return places.join(again, ["suffix", "hash"]).select("text_key", "start", (F.col("start") + length).alias("end"))


def _repeated_words(texts: DataFrame, words: int, length: int) -> DataFrame:
    """Spans of ``words`` words in fewer than ``length`` bytes that occur more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(1)):
                starts, ends, owner = word_spans(data, offsets, SPACE)
                count = max(len(starts) - words + 1, 0)
                low, high, text = starts[:count], ends[words - 1 :], owner[:count]
                short = np.flatnonzero((text == owner[words - 1 :]) & (high - low < length))
                low, high, text = low[short], high[short], text[short]
                columns = [SpanHash(data)(low, high).view(np.int64), low - offsets[text], high - offsets[text]]
                keys = batch.column(0).take(pa.array(text + first))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], ["text_key", "hash", "start", "end"])

    places = reliable_checkpoint(texts.mapInArrow(run, "text_key binary, hash long, start long, end long"))
    # Stored first: the planner then knows the size and broadcasts the hashes only where they are few.
    again = reliable_checkpoint(places.groupBy("hash").count().where("count > 1").select("hash"))
    return places.join(again, "hash", "left_semi").select("text_key", "start", "end")


def _with_key(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row), its text's ``bytes`` and their MD5 as ``text_key``; a null text is empty."""
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("bytes"))
    return rows.withColumn("text_key", F.unhex(F.md5("bytes")))


def repeated_spans(docs: DataFrame, length: int = 400, batches: int = 4, crowd: int = 20_000, words: int | None = None) -> DataFrame:
    """``text_key`` and ordered ``spans`` (start and end byte) of everything in a text that a repeated string covers.

    Equal texts are indexed once: their strings are repeated as a whole.
    ``crowd`` is the number of equal suffixes from which on a group is split.
    With ``words``, strings of so many whole words count too, however short.
    """
    keyed = _with_key(docs).select("text_key", "bytes", F.col("bytes").cast("string").alias("text"))
    texts = keyed.where(F.length("bytes") >= length).select("text_key", "text")
    indexed = reliable_checkpoint(
        _suffixes(texts, length).groupBy("text_key").agg(F.first("runs").alias("runs"), F.count("*").alias("copies"))
    )
    copied = indexed.where("copies > 1").select("text_key", F.lit(0).cast("long").alias("start"), (F.element_at("runs", -1)["high"] + length).cast("long").alias("end"))
    suffixes = indexed.select("text_key", F.inline("runs"))
    index = SuffixIndex()
    for batch in range(batches):
        index.add(suffixes.where(F.pmod(F.hash("text_key"), F.lit(batches)) == batch))
    shared = reliable_checkpoint(suffixes.join(index.shared(), "suffix").select("text_key", "suffix", "low", "high"))
    crowds = reliable_checkpoint(shared.groupBy("suffix").count().where(F.col("count") > crowd).select("suffix", F.lit(True).alias("crowded")))
    wanted = shared.join(crowds, "suffix", "left").groupBy("text_key").agg(
        F.collect_list(F.struct("suffix", "low", "high", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("runs")
    )
    once = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    strings = _strings(once.join(wanted, "text_key").select("text_key", F.col("text").cast("binary").alias("text"), "runs"), length)
    if crowds.isEmpty():
        found = _repeated_in_groups(strings, length)
    else:
        strings = reliable_checkpoint(strings)
        found = _repeated_in_groups(strings.where("not crowded"), length).unionAll(_repeated_in_crowds(strings.where("crowded"), length))
    if words:
        found = found.unionAll(_repeated_words(keyed.select("text_key", "text"), words, length))
    in_text = Window.partitionBy("text_key").orderBy("start", "end")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    joined = found.unionAll(copied).withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
    joined = joined.withColumn("island", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    islands = joined.groupBy("text_key", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return islands.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _kept(text: Column, spans: Column) -> Column:
    """What is left of ``text`` bytes around the removed spans."""

    def piece(k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(spans, k - 1)["end"])
        end = F.when(k == F.size(spans), F.length(text)).otherwise(F.get(spans, k)["start"])
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), "").cast("binary")


def cut_repeats(docs: DataFrame, length: int = 400, batches: int = 4, crowd: int = 20_000, words: int | None = None) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes, or of ``words`` words, that starts anywhere else too.

    Returns ``doc`` (the row of ``docs`` as a struct), its text's ``bytes``,
    the removed ``spans`` and the ``kept`` bytes. Matches lie within one text
    each, overlaps count, and all copies go, the first one too. Null, empty
    and short texts stay as they are; repeated rows are copies of each other.
    """
    spans = reliable_checkpoint(repeated_spans(docs, length, batches, crowd, words))
    rows = _with_key(docs).join(spans, "text_key", "left")
    kept = F.when(F.col("spans").isNull(), F.col("bytes")).otherwise(_kept(F.col("bytes"), F.col("spans")))
    return rows.select("doc", "bytes", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"), kept.alias("kept"))


def without_repeats(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``docs`` with repeated strings cut from ``text`` and ``n_chars`` counted anew.

    A character that a cut would split goes as a whole. Untouched rows are returned as they are.
    """
    cut = F.size("spans") > 0
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    new = {"text": text, "n_chars": F.length(text)}
    columns = [
        F.when(cut, new[c].cast(docs.schema[c].dataType)).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c)
        for c in docs.columns
    ]
    return cut_repeats(docs, length, words=words).select(*columns)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from every document: bytes covered by strings of 400 bytes that occur more than once."""
    removed = F.length("bytes") - F.length("kept")
    return cut_repeats(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")).select(
        "doc.doc_id", F.length("bytes").cast("long").alias("n_bytes"), removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
