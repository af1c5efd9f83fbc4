import random
import zlib

from fundspark.llm.quality import add_statistics, fit_quality, score_quality
from fundspark.llm.toxicity import Ftrl, drop_toxic, fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, score string"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def corpus(spark, mark):
    """Made-up texts of random words; ``mark`` spoils a quarter of them."""
    random.seed(11)
    rows, labels = [], []
    for k in range(800):
        words = ["".join(random.choices("aeinrst", k=5)) for _ in range(random.randrange(20, 60))]
        bad = k % 4 == 0
        rows.append((k, " ".join(mark(words) if bad else words), "clash"))
        labels.append((k, int(bad), int(not bad)))
    odd = [(9000, None, None), (9001, "", None), (None, "text without an id", None), (3, rows[3][1], None)]
    label_rows = labels + [(3, labels[3][1], labels[3][2]), (5, None, None), (None, 1, 1), (77_777, 1, 0)]
    return spark.createDataFrame(rows + odd, DOCS), spark.createDataFrame(label_rows, "doc_id long, toxic int, quality int"), labels


def test_toxicity_on_held_out_rows(spark):
    docs, labels, truth = corpus(spark, lambda words: [*words[:5], "vilename", *words[5:]])
    weights = fit_toxicity(docs, labels)
    got = score_toxicity(docs, weights).collect()
    assert len(got) == docs.count()
    found = {r.doc_id: r for r in got}
    assert all(found[k].held_out == held_out(k) for k, _, _ in truth)
    tested = [(found[k].predicted, toxic) for k, toxic, _ in truth if held_out(k)]
    assert sum(p == t for p, t in tested) / len(tested) > 0.95
    assert found[9000].predicted == found[9001].predicted == 0
    kept = drop_toxic(docs, weights)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.predicted == 0 for r in got)


def test_toxicity_learns_from_the_texts_that_fit(spark):
    docs, labels, truth = corpus(spark, lambda words: [*words[:5], "vilename", *words[5:]])
    every = fit_toxicity(docs, labels)
    # A made-up text of very many words, far beyond the bound, leaves what is learned from the others unchanged.
    longest = spark.createDataFrame([(77_777, " ".join(f"w{n}" for n in range(200_000)), None)], DOCS)
    bounded = fit_toxicity(docs.union(longest), labels, Ftrl(sample_features=300_000))
    assert not held_out(77_777)
    assert bounded.intercept == every.intercept and (bounded.values == every.values).all()
    assert fit_toxicity(docs, labels, Ftrl(sample_features=0)).intercept == Ftrl().unlearned


def test_quality_on_held_out_rows(spark):
    docs, labels, truth = corpus(spark, lambda words: [w + "$#" for w in words])
    statistics = add_statistics(docs)
    got = score_quality(statistics, fit_quality(statistics, labels)).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.predicted for r in got}
    tested = [(found[k], quality) for k, _, quality in truth if held_out(k)]
    assert sum(p == q for p, q in tested) / len(tested) > 0.95


def test_without_labels(spark):
    docs, labels, _ = corpus(spark, list)
    none = labels.limit(0)
    assert score_toxicity(docs, fit_toxicity(docs, none)).where("predicted = 1").count() == 0
    statistics = add_statistics(docs)
    assert score_quality(statistics, fit_quality(statistics, none)).where("score <> 0.5").count() == 0
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels)).count() == 0
