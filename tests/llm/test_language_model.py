import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fundspark.llm.language_model import fit_mixture, score_texts

SCHEMA = "doc_id long, text string, slice string, score string"


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def read(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def made_up_texts():
    """Sentences in which each word is followed by one of three others."""
    random.seed(3)
    rows = []
    for k in range(400):
        word, words = random.randrange(200), []
        for _ in range(random.randrange(60)):
            words.append(f"Wört{word}" if word % 2 else f"w{word}")
            word = (word * 7 + random.randrange(3)) % 200
        rows.append((k, " ".join(words), "clash", None))
    return [*rows, (900, None, None, None), (901, "", None, None), (902, "\t \n", None, None), (903, "unseen " * 60_000, None, None),
            (None, "no id", None, None), (None, None, None, None), (5, rows[5][1], None, None), (5, "another text", None, None)]


def test_counts_and_base_scores_equal_plain_counting(spark):
    rows = made_up_texts()
    got = score_texts(spark.createDataFrame(rows, SCHEMA), slice_bytes=4000).collect()
    seen = Counter(token for doc_id, text, *_ in rows if not held_out(doc_id) for token in read(text))
    size = seen.total()
    expected = []
    for doc_id, text, *_ in rows:
        tokens = read(text)
        base = sum(math.log10((seen[t] + 1) / (size + len(seen) + 1)) for t in tokens)
        expected.append((doc_id or -1, held_out(doc_id), len(tokens), sum(seen[t] > 0 for t in tokens), size, round(base, 4)))
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == sorted(expected)
    tested = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in tested) > 0.8 * sum(r.base_score for r in tested)
    assert all(r.score < 0 for r in got)


def test_chances_of_all_next_words_add_up_to_one(spark):
    """Texts of one word: the chances of each known word or the end, and of an unknown word, fill the whole."""
    rows = [(k, f"w{k % 5}", None, None) for k in range(700)]
    known = {f"w{k}" for k in range(5)}
    probe = [(10_000 + k, "unknown", None, None) for k in range(40) if held_out(10_000 + k)][:1] + [(None, "", None, None)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows + probe, SCHEMA)).collect()}
    after_word = {word: 10 ** got[k].score for k, word in ((k, f"w{k}") for k in range(5))}
    assert set(after_word) == known
    assert 0.9 < sum(after_word.values()) <= 1


def test_mixture_maximises_the_likelihood_of_events():
    events = pd.DataFrame({"frequency": [3, 3, 3], "word_bin": [-10_000, 8, 4], "pair_bin": [-10_000, -10_000, 20], "n": [5, 20, 75]})
    shares = np.array([[1, 0, 0], [1, 4, 0], [1, 2, 32]])

    def likelihood(weights):
        return (np.log(shares @ weights) * events["n"]).sum()

    best = fit_mixture(events)[3]
    assert best.sum() == pytest.approx(1)
    grid = [np.array([a, b, 100 - a - b]) / 100 for a in range(1, 99) for b in range(1, 100 - a)]
    assert likelihood(best) >= max(likelihood(w) for w in grid) - 1e-6


def test_no_documents_and_nothing_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    only = next(k for k in range(100) if held_out(k))
    row = score_texts(spark.createDataFrame([(only, "two words", None, None)], SCHEMA)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
