import random
import re

import xxhash
from pyspark.sql import functions as F

from fundspark.llm.components import connected_components
from fundspark.llm.simhash_groups import fingerprint_links, near_duplicate_groups, one_of_each_group

SCHEMA = "doc_id long, text string, least string"


def fingerprint(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, near):
    root = list(range(len(values)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(values)):
        for b in range(a):
            if near(values[a], values[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [find(k) for k in range(len(values))]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    vocabulary = [f"w{k}É" for k in range(300)]
    texts = [None, "", " \t", "One", "one two", "ONE  two\nthree", "x" * 50_000]
    for _ in range(12):
        words = random.choices(vocabulary, k=400)
        texts.append(" ".join(words))
        for _ in range(4):
            words[random.randrange(400)] = "changed"
            texts.append(" ".join(words))
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(8, texts[8], "clash")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    fps = [fingerprint(t) for _, t, _ in rows]
    roots = groups_of(fps, lambda a, b: (a ^ b).bit_count() <= 3)
    least = {r: min(rows[k][0] for k in range(len(rows)) if roots[k] == r) for r in roots}
    assert sorted(map(tuple, got)) == sorted((i, f"{f:016x}", least[r]) for (i, _, _), f, r in zip(rows, fps, roots))


def test_crowded_cells_lose_no_link(spark):
    random.seed(9)
    center = random.getrandbits(63)
    points = sorted({center ^ (1 << random.randrange(63)) ^ (1 << random.randrange(63)) for _ in range(150)} | {random.getrandbits(63) for _ in range(50)})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in points], "fp long"), cell_points=20)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = groups_of(points, lambda a, b: (a ^ b).bit_count() <= 3)
    assert [roots.get(p, p) for p in points] == [points[r] for r in expected]


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(k, 0) for k in range(1, 61)}


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g"
    rows = [(2, text, "x"), (1, text, "y"), (1, text, "y"), (3, "other words stand here alone", "z"), (None, "nameless text of its own kind", None)]
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "least"]
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert one_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = ["first text about rivers and hills", "second story of ships at sea", "third note on winter bread", "fourth page with garden plans"]
    rows = [(None, texts[0], "a"), (None, texts[1], "b"), (7, texts[2], "c"), (7, texts[3], "d"), (None, texts[2], "e")]
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(kept, key=str) == sorted(rows[:4], key=str)
