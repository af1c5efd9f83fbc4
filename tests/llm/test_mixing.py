import random

from fundspark.llm.mixing import mix_sources, source_targets, take_mixture

SCHEMA = "doc_id long, text string, source string, size string"


def test_targets_stop_at_three_times_their_source(spark):
    sizes = {"=a": 100, "=b": 10, "=c": 1000, ">": 0}
    got = {r.group: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "group string, source_size long")).collect()}
    weights, capped = {"=a": 1, "=b": 2, "=c": 3, ">": 1}, {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        level = left / sum(w for g, w in weights.items() if g not in capped)
        over = {g: 3.0 * sizes[g] for g in sizes if g not in capped and level * weights[g] > 3 * sizes[g]}
        if not over:
            break
        capped |= over
    expected = {g: capped.get(g, level * weights[g]) for g in sizes}
    assert all(abs(got[g] - expected[g]) < 1e-6 for g in sizes)


def test_each_source_gives_its_target(spark):
    random.seed(1)
    rows = [(k, "word " * random.choice([1, 5, 20, 80]), random.choice(["a", "b", "é", None]), "clash") for k in range(600)]
    rows += [(1000, None, "a", None), (1001, "", None, None), (1, rows[1][1], rows[1][2], "clash")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, docs.columns).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "é", None):
        own = [r for r in got if r.doc.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 1
    assert {r.copies for r in got} <= {0, 1, 2, 3}
    assert take_mixture(docs).count() == sum(r.copies for r in got)
    again = {(r.doc.doc_id, r.copies) for r in mix_sources(docs.repartition(5), ["doc_id"]).collect()}
    assert again == {(r.doc.doc_id, r.copies) for r in got}
    assert take_mixture(docs.limit(0)).count() == 0
