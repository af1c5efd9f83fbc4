"""Groups of near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are joined in popcount space. A 64-bit fingerprint is cut into
two-bit segments and mapped to the bit count of every segment; the Manhattan
distance of two such points never exceeds the number of differing bits. The
space is cut into a grid of coordinate groups, and two points within distance
``r`` agree in all but at most ``r`` groups, so a join on the agreeing groups
finds every link. Candidates must then pass the Manhattan bound and an exact
comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fundspark.llm.components import connected_components
from fundspark.llm.textbytes import LOWER, SPACE, text_blocks, word_spans
from fundspark.session import reliable_checkpoint

SHINGLE_SEED = 42
LOW_BITS = 0x5555555555555555


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """SimHash of every text of a block over XXH64 hashes of its word shingles."""
    texts = len(offsets) - 1
    starts, ends, owner = word_spans(data, offsets, SPACE)
    out = np.zeros(texts, np.uint64)
    if not len(starts):
        return out
    # Words joined by single spaces, so that a shingle is one slice.
    keep = ~SPACE[data]
    keep[ends[ends < len(data)]] = True
    shift = np.cumsum(keep) - keep
    joined = LOWER[data]
    joined[SPACE[data]] = 0x20
    joined = joined[keep].tobytes()
    starts, ends = shift[starts], shift[ends - 1] + 1
    words = np.bincount(owner, minlength=texts)
    first = np.cumsum(words) - words
    size = np.minimum(words, shingle_words)
    shingles = np.where(words > 0, words - size + 1, 0)
    begin = np.cumsum(shingles) - shingles
    text_of = np.repeat(np.arange(texts), shingles)
    word = first[text_of] + np.arange(len(text_of)) - begin[text_of]
    spans = zip(starts[word].tolist(), ends[word + size[text_of] - 1].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in spans), np.uint64, len(word))
    full = np.flatnonzero(shingles)
    half = shingles[full].astype(np.uint64)
    lanes = np.uint64(0x0000000100000001)
    for bit in range(32):  # two counters to a word: bits ``bit`` and ``bit + 32``
        counts = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, begin[full])
        low, high = counts & np.uint64(0xFFFFFFFF), counts >> np.uint64(32)
        out[full] |= (low * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit)
        out[full] |= (high * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit + 32)
    return out


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and 64-bit SimHash ``fp`` of every row; texts without words have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_fingerprints(data, offsets, shingle_words) for _, _, data, offsets in text_blocks(batch.column(1))]
            fps = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def _segment_counts(fp: Column) -> Column:
    """Bit counts of the two-bit segments in unary code: the Manhattan distance of
    two points is then the number of bits in which their codes differ."""
    low, high = fp.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _grid_masks(max_bits: int, groups: int) -> list[int]:
    """Masks of every choice of ``groups - max_bits`` coordinate groups, as signed longs."""
    parts = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), groups)]
    masks = [sum(chosen) for chosen in combinations(parts, groups - max_bits)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def _links_in_cell(fps: np.ndarray, codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between the points of one large cell."""
    label, out = np.arange(len(fps)), []
    for i in range(len(fps) - 1):
        near = np.bitwise_count(codes[i + 1 :] ^ codes[i]) <= max_bits
        near = np.flatnonzero(near) + i + 1
        near = near[np.bitwise_count(fps[near] ^ fps[i]) <= max_bits]
        other, at = np.unique(label[near], return_index=True)
        for old, j in zip(other.tolist(), near[at].tolist()):
            if old != label[i]:
                out.append((i, j))
                label[label == old] = label[i]
    return out


def fingerprint_links(fps: DataFrame, max_bits: int = 3, groups: int = 6, cell_points: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``fp`` within ``max_bits`` bits.

    Every pair within the distance is connected by the returned links, though
    a crowded cell returns a spanning forest instead of all its pairs. Cells
    of more than ``cell_points`` points are split into parts, and each pair of
    parts is compared in a task of its own.
    """
    masks = F.array(*[F.lit(m) for m in _grid_masks(max_bits, groups)])
    cells = fps.select("fp", _segment_counts(F.col("fp")).alias("code")).select(
        "fp", "code", F.posexplode(masks).alias("grid", "mask")
    ).select("fp", "code", "grid", F.col("code").bitwiseAND(F.col("mask")).alias("cell"))
    crowded = reliable_checkpoint(
        cells.groupBy("grid", "cell").count().where(F.col("count") > cell_points)
        .select("grid", "cell", F.ceil(F.col("count") / cell_points).cast("int").alias("parts"))
    )
    part = F.pmod(F.hash("fp"), "parts")
    dealt = cells.join(crowded, ["grid", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", part).select(
        "fp", "code", "grid", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part"
    )
    block = F.least("part", "other") * F.lit(1 << 20) + F.greatest("part", "other")
    dealt = dealt.select("grid", "cell", block.cast("long").alias("block"), "fp", "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.hstack([held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            change = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(0)) + 1
            ready = held.shape[1] if batch is None else int(change[-1]) if len(change) else 0
            rows, held = held[:, :ready], held[:, ready:]
            if ready:
                a, b = _links_in_runs(rows, change[change < ready], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    order = ["grid", "cell", "block"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links_in_runs(rows: np.ndarray, cuts: np.ndarray, max_bits: int, small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    fps, codes = rows[3].view(np.uint64), rows[4].view(np.uint64)
    bounds = np.concatenate([[0], cuts, [rows.shape[1]]])
    sizes = np.diff(bounds)
    run_of = np.repeat(np.arange(len(sizes)), sizes)
    lefts, rights = [], []
    few = np.flatnonzero((sizes[run_of] > 1) & (sizes[run_of] <= small))
    for step in range(1, small):
        i = few[few + step < len(fps)]
        i = i[run_of[i] == run_of[i + step]]
        i = i[np.bitwise_count(codes[i] ^ codes[i + step]) <= max_bits]
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        lefts.append(i)
        rights.append(i + step)
    for k in np.flatnonzero(sizes > small):
        span = slice(bounds[k], bounds[k + 1])
        pairs = np.array(_links_in_cell(fps[span], codes[span], max_bits), np.int64).reshape(-1, 2) + bounds[k]
        lefts.append(pairs[:, 0])
        rights.append(pairs[:, 1])
    return rows[3][np.concatenate(lefts)], rows[3][np.concatenate(rights)]


def _with_roots(points: DataFrame, max_bits: int) -> DataFrame:
    """``fp``, ``least`` and the smallest fingerprint ``root`` that links lead to from each distinct ``fp``."""
    roots = connected_components(fingerprint_links(points, max_bits))
    return points.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of every row: ``doc_id``, ``fingerprint``, ``component_id``.

    Texts are lower-cased (A-Z), split at ASCII white space and hashed as word
    shingles; a shorter text is one shingle. Fingerprints within ``max_bits``
    bits link their rows, and ``component_id`` is the smallest id reachable.
    Null, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows and ids each keep their row. A null id is never the smallest
    unless its whole group has none. An empty table gives an empty result.
    """
    rows = reliable_checkpoint(add_fingerprints(docs, shingle_words, id_col, text_col))
    named = _with_roots(rows.groupBy("fp").agg(F.min("id").alias("least")), max_bits)
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id stays.

    Ids only order the rows of a group, nulls last and rows of one id by their
    text; different texts with the same id or none all stay.
    """
    # Stored, so that a row has the same number wherever it is read.
    rows = reliable_checkpoint(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", F.xxhash64("doc.text").alias("hash"), "row")
    fps = reliable_checkpoint(add_fingerprints(rows.select(place.alias("place"), "doc.text"), shingle_words, "place"))
    named = _with_roots(fps.groupBy("fp").agg(F.min("id").alias("least")), max_bits)
    kept = named.groupBy("root").agg(F.min("least").alias("least")).select("least.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
