"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is a logistic regression fitted online with FTRL-proximal: every
coordinate has its own learning rate and the L1 term leaves most weights at
zero, so the model that is sent to the executors stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fundspark.llm.labelled import is_held_out
from fundspark.llm.textbytes import LOWER, NOT_ALPHANUMERIC, SpanHash, mix, text_blocks, word_spans

INTERCEPT = -1
SCORES = "doc_id {id}, held_out boolean, score double, predicted int"


@dataclass(frozen=True)
class Ftrl:
    """Settings of the fit. ``sample_rows`` and ``sample_features`` bound the labelled rows that it reads."""

    sample_rows: int = 16_384
    #: Different features of all rows read, added up (128 MB). A row that no longer fits is passed over.
    sample_features: int = 1 << 25
    passes: int = 12
    #: Features of fewer labelled rows are not learned.
    least_rows: int = 2
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 30.0
    l2: float = 1.0
    #: Toxic rows count this many times, as they are rare.
    toxic_weight: float = 3.0
    #: Log odds of a text when no labelled row was given.
    unlearned: float = -4.0


@dataclass(frozen=True)
class Weights:
    """The few features that count, in ascending order, with their weights."""

    intercept: float
    features: np.ndarray
    values: np.ndarray


def hashed_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and text indexes of words, word pairs and pairs that skip one word.

    Features have 32 bits. A clean text of many thousand words has as many
    chances to share a number with a toxic word, so fewer bits would reject it.
    """
    data = LOWER[data]
    starts, ends, owner = word_spans(data, offsets, NOT_ALPHANUMERIC)
    words = SpanHash(data)(starts, ends)
    grams, owners = [words], [owner]
    for step, salt in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        same = owner[step:] == owner[:-step]
        grams.append(mix(words[:-step][same] * np.uint64(salt) + words[step:][same]))
        owners.append(owner[step:][same])
    return (np.concatenate(grams) >> np.uint64(32)).astype(np.uint32), np.concatenate(owners)


def _places(features: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features are in the sorted array ``known``, and where."""
    if not len(known):
        return np.zeros(len(features), bool), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, features), len(known) - 1)
    found = known[place] == features
    return found, place[found]


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text (the last column) by its different features in ascending order."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
            features, owner = hashed_grams(data, offsets)
            each = np.unique((owner.astype(np.uint64) << np.uint64(32)) | features)
            cuts = np.searchsorted(each, np.arange(end - first + 1, dtype=np.uint64) << np.uint64(32))
            own = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(each.astype(np.uint32).view(np.int32)))
            rest = batch.slice(first, end - first).columns[:-1]
            yield pa.RecordBatch.from_arrays([*rest, own], [*batch.schema.names[:-1], "features"])


def _fit(batches: Iterator[pa.RecordBatch], rule: Ftrl) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[np.ndarray, int]] = []
    left = rule.sample_features
    for batch in batches:
        lists = batch.column(0)
        values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint32)
        cuts = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))[:-1]
        for own, label in zip(np.split(values, cuts), batch.column(1).to_pylist()):
            if len(own) <= left:
                rows.append((own.copy(), label))
                left -= len(own)
    if not rows:
        return
    every = np.concatenate([own for own, _ in rows])
    every.sort()
    # A feature of several rows stands as often in the sorted array; the first of each run is kept.
    apart = rule.least_rows - 1
    known = np.unique(every[apart:][every[apart:] == every[: len(every) - apart]])
    del every
    # The last place is the intercept's.
    rows = [(np.append(_places(own, known)[1], len(known)), label) for own, label in rows]
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * rule.l1 - z
        return np.where(np.abs(z) <= rule.l1, 0.0, shrunk / ((rule.beta + np.sqrt(n)) / rule.alpha + rule.l2))

    for _ in range(rule.passes):
        for own, label in rows:
            w, seen = weights(z[own], n[own]), n[own]
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            slope *= rule.toxic_weight if label else 1
            z[own] += slope - (np.sqrt(seen + slope**2) - np.sqrt(seen)) / rule.alpha * w
            n[own] = seen + slope**2
    w = weights(z, n)
    kept = np.flatnonzero(w[:-1])
    features = np.append(known[kept].astype(np.int64), INTERCEPT)
    yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(np.append(w[kept], w[-1]))], ["feature", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rule: Ftrl = Ftrl()) -> Weights:
    """Weights by feature number, learned from labelled documents outside the held-out fold.

    The fit reads the first ``rule.sample_rows`` labelled rows by a hash of
    the id, as far as ``rule.sample_features`` allows, in one task. Texts become lists of features before they meet there, so its memory
    has a bound however long they are. Null labels, labels without a document
    and repeated labels are passed over.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
        .withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(rule.sample_rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    grams = texts.select("turn", "label", "text").mapInArrow(_distinct_grams, "turn long, label int, features array<int>")
    sample = grams.repartition(1).sortWithinPartitions("turn", "features").select("features", "label")
    learned = sample.mapInArrow(lambda rows: _fit(rows, rule), "feature long, weight double").toPandas()
    words = learned[learned["feature"] != INTERCEPT].sort_values("feature")
    intercept = learned.loc[learned["feature"] == INTERCEPT, "weight"]
    return Weights(
        float(intercept.iloc[0]) if len(intercept) else rule.unlearned,
        words["feature"].to_numpy(np.uint32), words["weight"].to_numpy(np.float64),
    )


def _scores(texts: pa.Array, weights: Weights) -> np.ndarray:
    parts = [np.zeros(0)]
    for first, end, data, offsets in text_blocks(texts):
        features, owner = hashed_grams(data, offsets)
        found, place = _places(features, weights.features)
        # Each feature counts once in a text.
        each = np.unique(owner[found] * len(weights.features) + place)
        text, place = np.divmod(each, max(1, len(weights.features)))
        sums = np.bincount(text, weights.values[place], end - first)
        parts.append(1 / (1 + np.exp(-np.clip(sums + weights.intercept, -35, 35))))
    return np.concatenate(parts)


def score_toxicity(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of at least 0.5) of every row.

    Every row gets its own score, repeated rows and null ids too; a null or
    empty text has the score of the intercept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # at most the features of the sampled rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _scores(batch.column(2), shared.value)
            columns = [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, SCORES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
