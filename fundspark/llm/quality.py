"""Quality scores by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics
of each text. Every partition sums its share of the normal equations, Spark
adds the shares up, and the driver solves one small system. Isotonic
regression on a fold of its own turns the ridge output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fundspark.llm.labelled import fold, is_held_out
from fundspark.llm.textbytes import LOWER, SPACE, SpanHash, mix, text_blocks, word_spans
from fundspark.session import reliable_checkpoint

STATISTICS = (
    "log_bytes", "log_words", "word_length", "longest_word", "upper_share", "digit_share", "symbol_share",
    "stop_share", "distinct_words", "distinct_pairs", "repeated_neighbours", "line_words", "distinct_lines", "lone_symbols",
)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for every text; shares of nothing are 0."""
    texts = len(offsets) - 1
    sizes = np.diff(offsets)
    of_byte = np.repeat(np.arange(texts), sizes)
    starts, ends, owner = word_spans(data, offsets, SPACE)
    words = np.bincount(owner, minlength=texts)

    def share(mask: np.ndarray, whole: np.ndarray, by: np.ndarray) -> np.ndarray:
        return np.bincount(by[mask], minlength=texts) / np.maximum(whole, 1)

    def distinct(keys: np.ndarray, by: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, by))
        keys, by = keys[order], by[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (by[1:] != by[:-1])
        return share(new, np.bincount(by, minlength=texts), by)

    lower = LOWER[data]
    letter = ((lower >= ord("a")) & (lower <= ord("z"))) | (data >= 0x80)
    digit = (data >= ord("0")) & (data <= ord("9"))
    stop = np.isin(data, np.frombuffer(b".,;:!?", np.uint8))
    symbol = ~(letter | digit | stop | SPACE[data])
    hashes = SpanHash(lower)(starts, ends)
    same = owner[1:] == owner[:-1]
    pairs = mix(hashes[:-1] * np.uint64(0xA24BAED4963EE407) + hashes[1:])[same]
    length = ends - starts
    longest = np.zeros(texts)
    np.maximum.at(longest, owner, length)
    line_end = np.zeros(256, bool)
    line_end[ord("\n")] = True
    line_starts, line_ends, line_owner = word_spans(data, offsets, line_end)
    lines = np.bincount(line_owner, minlength=texts)
    bytes_in_words = np.bincount(owner, length, texts)
    columns = [
        np.log1p(sizes), np.log1p(words), bytes_in_words / np.maximum(words, 1), np.log1p(longest),
        share(data != lower, sizes, of_byte), share(digit, sizes, of_byte), share(symbol, sizes, of_byte),
        share(stop, words, of_byte), distinct(hashes, owner), distinct(pairs, owner[1:][same]),
        share(hashes[1:][same] == hashes[:-1][same], words, owner[1:][same]), np.log1p(words / np.maximum(lines, 1)),
        distinct(SpanHash(lower)(line_starts, line_ends), line_owner),
        share((length == 1) & symbol[starts] if len(starts) else np.zeros(0, bool), words, owner),
    ]
    return np.stack(columns, axis=1)


def add_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_statistics(data, offsets) for _, _, data, offsets in text_blocks(batch.column(1))]
            table = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T)], ["doc_id", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"{s} double" for s in STATISTICS)])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, table: np.ndarray) -> np.ndarray:
        cosines = np.cos((table - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([cosines * np.sqrt(2 / len(self.phases)), np.ones((len(table), 1))])

    def raw(self, table: np.ndarray) -> np.ndarray:
        return self.features(table) @ self.weights

    def score(self, table: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(table), self.steps, self.values)


def _table(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(s).to_numpy() for s in STATISTICS], axis=1)


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products: one row of the matrix per feature from every partition, added up by Spark."""
    size = len(model.phases) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(_table(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array([r.tobytes() for r in total])], ["place", "sums"])

    def add(shares: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in shares:
            for place, sums in zip(frame["place"], frame["sums"]):
                totals[place] = totals.get(place, 0) + np.frombuffer(sums)
        yield pd.DataFrame({"place": list(totals), "sums": [t.tobytes() for t in totals.values()]})

    schema = "place long, sums binary"
    sums = rows.mapInArrow(partial, schema).repartition("place").mapInPandas(add, schema).toPandas().sort_values("place")
    total = np.stack([np.frombuffer(s) for s in sums["sums"]]) if len(sums) else np.zeros((size, size + 1))
    return total[:, :-1], total[:, -1]


def _isotonic(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the share of positives never falls with the score."""
    pools: list[list[float]] = []
    for score, positive, count in zip(scores, positives, counts):
        pools.append([score * count, positive, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], (table[:, 1] + 0.5 * 0.1) / (table[:, 2] + 0.1)


def fit_quality(
    statistics: DataFrame, labels: DataFrame, features: int = 256, ridge: float = 1e-2, bins: int = 1000, seed: int = 7
) -> QualityModel:
    """Fit on folds 2 to 4 and calibrate on fold 1; the held-out fold is not read.

    Null labels and labels without a document are passed over; a repeated
    label counts once. Without any labelled row every score is 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label")
    )
    rows = statistics.join(known.where(~is_held_out("doc_id")), "doc_id").withColumn("fold", fold("doc_id"))
    rows = reliable_checkpoint(rows.select("fold", "label", *STATISTICS))
    moments = rows.agg(*[f(s) for s in STATISTICS for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([0.0 if m is None else m for m in moments])
    random = np.random.default_rng(seed)
    directions = random.normal(0, 1 / np.sqrt(len(STATISTICS)), (len(STATISTICS), features))
    model = QualityModel(
        moments[::2], np.maximum(moments[1::2], 1e-6), directions, random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.array([0.0]), np.array([0.5]),
    )
    gram, target = _normal_equations(rows.where("fold > 1"), model)
    count = max(gram[-1, -1], 1.0)
    model.weights = np.linalg.solve(gram + np.diag(np.append(np.full(features, ridge * np.sqrt(count)), 1e-9 * count)), target)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.clip(model.raw(_table(batch)), -1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(scores), batch.column("label")], ["raw", "label"])

    binned = rows.where("fold = 1").mapInArrow(raw, "raw double, label double").groupBy(F.floor(F.col("raw") * bins)).agg(
        F.avg("raw").alias("raw"), F.sum("label").alias("label"), F.count("*").alias("rows")
    ).toPandas().sort_values("raw")
    if len(binned):
        model.steps, model.values = _isotonic(binned["raw"].to_numpy(), binned["label"].to_numpy(), binned["rows"].to_numpy())
    return model


def score_quality(statistics: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.clip(model.score(_table(batch)), 0, 1)
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    rows = statistics.withColumn("held_out", is_held_out("doc_id"))
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels outside the held-out fold."""
    statistics = reliable_checkpoint(add_statistics(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return score_quality(statistics, fit_quality(statistics, spark.read.parquet(f"{source_dir}/labels.parquet")))
