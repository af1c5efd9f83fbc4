import hashlib
import random
from collections import defaultdict

import pytest

from fundspark.llm.merkle import folded_root, proof_hash, row_hash, row_proofs

SCHEMA = "doc_id long, lang string, text string, tree string, pos string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(hashes):
    """Root of a tree and the siblings of every leaf, level by level."""
    siblings, own = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for k, place in enumerate(own):
            run = hashes[place // 2 * 2 : place // 2 * 2 + 2]
            siblings[k] += [h for j, h in enumerate(run) if j != place % 2]
            own[k] = place // 2
        hashes = [sha(*hashes[k : k + 2]) for k in range(0, len(hashes), 2)]
    return hashes[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in groups[g])) for g in names}
    trees = {g: climb([h for *_, h in leaves[g]]) for g in names}
    root, upper = climb([trees[g][0] for g in names])
    return sorted(
        (h, trees[g][0], root, sha(*trees[g][1][k], *upper[n])) for n, g in enumerate(names) for k, (*_, h) in enumerate(leaves[g]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 700, None: 3, "é": 1, "z": 257, "": 2, "Z": 256}])
def test_proofs_equal_a_tree_built_in_one_piece(spark, sizes):
    random.seed(5)
    rows = [(k, lang, random.choice(["text", "", None, "é" * 50_000 if k == 7 else "ü"]), "clash", None) for lang, n in sizes.items() for k in range(n)]
    rows += [rows[0], (None, "en", "no id", None, None), (None, "en", None, None, None)] if len(sizes) > 1 else []
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "lang", row_hash(["doc_id", "lang", "text"]).alias("hash"))
    got = row_proofs(docs, "lang", "doc_id").select(
        "hash", "subroot", "root", proof_hash().alias("proof"), folded_root("hash").alias("folded"), folded_root(row_hash(["hash"])).alias("altered")).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root != r.altered for r in got)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, hash string")
    assert row_proofs(docs, "lang", "doc_id").count() == 0
