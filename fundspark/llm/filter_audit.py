"""How quality filters overlap: what each one removes, in every order of applying them.

A document's failures are one number with a bit for each filter, so a part of
the corpus comes down to 32 counts. These are enough to know how many
documents any set of filters leaves, and so what any order removes at each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fundspark.llm.textbytes import SPACE, SpanHash, text_blocks, word_spans
from fundspark.session import reliable_checkpoint

# A: few words, B: repeated words, C: capital letters, D: symbols, E: a copy of another text.
FILTERS = "ABCDE"
STATES = 1 << len(FILTERS)
FEWEST_WORDS = 50
LEAST_DISTINCT_PCT = 65
MOST_CAPITALS_PCT = 5

CAPITAL = np.zeros(256, bool)
CAPITAL[ord("A") : ord("Z") + 1] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#$%&*|")] = True
# Every byte but the second and later ones of a character.
CHARACTER = (np.arange(256) & 0xC0) != 0x80

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def text_failures(texts: pa.Array) -> pa.Array:
    """The filters A to D that each text fails, as bits 0 to 3; a null text is empty."""
    found = [np.zeros(0, np.int32)]
    for first, end, data, offsets in text_blocks(texts):
        starts, ends, owner = word_spans(data, offsets, SPACE)
        words = np.bincount(owner, minlength=end - first)
        keys = SpanHash(data)(starts, ends)
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        again = np.flatnonzero((keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1]))
        distinct = words - np.bincount(owner[again], minlength=end - first)

        def count(kind: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])

        fails = [
            words < FEWEST_WORDS,
            100 * distinct < LEAST_DISTINCT_PCT * words,
            100 * count(CAPITAL) > MOST_CAPITALS_PCT * count(CHARACTER),
            count(SYMBOL) > 0,
        ]
        found.append(sum(fail.astype(np.int32) << bit for bit, fail in enumerate(fails)))
    return pa.array(np.concatenate(found), pa.int32())


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (source) and set of failed filters, with those labelled good and toxic.

    A null text is empty and a null source is the empty one. Of equal texts,
    those with the smallest id pass filter E; rows without an id always pass it
    and have no labels. A label counts if any row of the id has it.
    """
    rows = reliable_checkpoint(docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.arrow_udf(text_failures, "int")(F.col("text").cast("string")).alias("failed"),
        F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)).alias("digest"),
    ))
    # Joined on the id too, so a text with many copies is spread over all tasks.
    originals = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    copy = F.when(F.col("original").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    named = rows.where("doc_id IS NOT NULL").join(originals, ["digest", "doc_id"], "left").withColumn(
        "failed", F.col("failed") + copy).join(marks, "doc_id", "left").select("part", "failed", "good", "toxic")
    unnamed = rows.where("doc_id IS NULL").select("part", "failed", F.lit(False).alias("good"), F.lit(False).alias("toxic"))
    return named.unionByName(unnamed).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What each of the 32 sets of filters leaves of ``cells`` (counts by failed filters on the first axis).

    Each step of the walk turns one filter on or off. Only cells whose number
    of active failures leaves or returns to 0 change what is left.
    """
    active, chosen = np.zeros(STATES, int), 0
    left = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = left
    for step in range(1, STATES):
        turned = step & -step
        chosen ^= turned
        failing = (np.arange(STATES) & turned) > 0
        if chosen & turned:
            left = left - cells[failing & (active == 0)].sum(axis=0)
            active[failing] += 1
        else:
            active[failing] -= 1
            left = left + cells[failing & (active == 0)].sum(axis=0)
        states[chosen] = left
    return states


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = np.array(list(permutations(range(len(FILTERS)))))
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    for batch in batches:
        for part, failed, *counts in zip(*(column.to_pylist() for column in batch.columns)):
            cells = np.zeros((STATES, 3), np.int64)
            cells[failed] = np.transpose(counts)
            states = survivors(cells)
            removed = states[before] - states[after]
            failing = np.array([cells[(np.arange(STATES) >> f) & 1 == 1, 0].sum() for f in range(len(FILTERS))])
            shapley = np.bincount(orders.ravel(), removed[..., 0].ravel()).astype(np.int64)
            figures = [
                states[after][..., 0], removed[..., 0], failing[orders] - removed[..., 0], cells[1 << orders, 0],
                removed[..., 1], removed[..., 2], shapley[orders],
            ]
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * orders.size), pa.array(np.repeat(names, len(FILTERS))),
                pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names))), *(pa.array(f.ravel()) for f in figures),
            ], ["part", "filter_order", "step", *COUNTS])


def audit_filters(counts: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, from :func:`failure_counts`.

    ``kept`` documents are left after the step and ``removed`` went in it, with
    ``good_lost`` and ``toxic_lost`` among them. ``redundant`` ones fail its
    filter but were gone before; ``unique_fails`` fail no other filter.
    ``shapley`` adds up what the filter removes over all orders.
    """
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    return cells.select("part", "cells.failed", "cells.documents", "cells.good", "cells.toxic").mapInArrow(_audit, AUDIT)


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interaction of the five filters over all documents, per source."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(failure_counts(docs, labels))
