import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundspark.llm.repeated_text import _runs, cut_repeats, without_repeats
from fundspark.llm.textbytes import text_blocks

SCHEMA = "doc_id long, text string, n_chars long, spans string"


def brute_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                covered[k : k + length] = b"\1" * length
        runs = len([k for k in range(len(t)) if covered[k] and (k == 0 or not covered[k - 1])])
        out.append((bytes(b for b, c in zip(t, covered) if not c), runs))
    return out


@pytest.mark.parametrize("crowd", [2, 20_000])
def test_removes_what_a_search_for_all_strings_finds(spark, crowd):
    random.seed(3)
    word = lambda: "".join(random.choices("abcé", k=4))
    passage = " ".join(word() for _ in range(20))
    texts = [None, "", "short", "again " * 30, "again " * 9, passage, passage, "é" * 70]
    texts += [" ".join(word() for _ in range(12)) + passage[random.randrange(40) :] + " ".join(word() for _ in range(12)) for _ in range(8)]
    docs = spark.createDataFrame([(k, t, 0, "clash") for k, t in enumerate(texts)], SCHEMA)
    got = cut_repeats(docs, length=40, batches=3, crowd=crowd).collect()
    found = {r.doc.doc_id: (bytes(r.kept), len(r.spans)) for r in got}
    assert [found[k] for k in range(len(texts))] == brute_force(texts, 40)


def test_whole_characters_are_kept(spark):
    shared = "é".join("0123456789") * 3
    rows = [(1, "ü" + shared, 60, None), (2, "ä" + shared + "ö", 60, None), (3, "untouched �", 11, None), (4, None, None, "x")]
    kept = without_repeats(spark.createDataFrame(rows, SCHEMA), length=40)
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: ("ü", 1), 2: ("äö", 2), 3: ("untouched �", 11), 4: (None, None)}
    assert kept.schema.simpleString() == spark.createDataFrame(rows, SCHEMA).schema.simpleString()
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_passages_of_many_short_words_are_cut(spark):
    random.seed(8)
    words = lambda n: " ".join("".join(random.choices("abcdefgh", k=2)) for _ in range(n))
    passage, fewer = words(51), words(50)
    rows = [(1, f"one {passage} two", 0, None), (2, f"{passage}\nthree", 0, None), (3, f"four {fewer} five", 0, None), (4, f"six {fewer} seven", 0, None)]
    kept = without_repeats(spark.createDataFrame([*rows, (5, passage[9:], 0, None), (6, None, 0, None)], SCHEMA), length=250, words=51)
    got = {r.doc_id: r.text for r in kept.collect()}
    assert got == {1: "one  two", 2: "\nthree", 3: rows[2][1], 4: rows[3][1], 5: passage[9:], 6: None}


def test_memory_does_not_grow_with_the_texts_of_a_batch():
    rng = np.random.default_rng(5)
    # Made-up texts of random letters, 4 MB together.
    texts = pa.array([bytes(rng.integers(97, 123, 4000, np.uint8)).decode() for _ in range(1000)])
    tracemalloc.start()
    for _, _, data, offsets in text_blocks(texts):
        _runs(data, offsets, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
