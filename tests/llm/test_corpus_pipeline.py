import os
import random

import corpus_pipeline
from fundspark.session import reliable_checkpoint


def test_stages_keep_the_columns_of_documents(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    mixed = corpus_pipeline.run(spark, source)
    assert mixed.columns == docs.columns and 0 < mixed.count() < 3 * docs.count()


def test_each_stage_removes_its_own_kind(spark, out_dir):
    """Made-up texts: random words, with one unwanted thing planted in some of them."""
    random.seed(21)
    words = lambda n: ["".join(random.choices("aeiounrst", k=6)) for _ in range(n)]
    texts = {k: words(150) for k in range(600)}
    toxic = set(range(0, 600, 4))
    for k in toxic:
        texts[k][random.randrange(150)] = "vilename"
    item, passage = words(25), words(70)
    texts[1001], texts[1003] = words(80) + item + words(40), words(30) + item[5:20] + words(90)
    texts[1005], texts[1007] = words(60) + passage + words(60), words(90) + passage + words(50)
    texts[1009] = words(4000)
    texts[1011] = [*texts[1009][:2000], "another", *texts[1009][2001:]]
    texts[1013] = texts[1]
    rows = [(k, " ".join(t), "en", "web" if k % 3 else None, len(" ".join(t))) for k, t in texts.items()]
    rows += [(2001, None, None, None, None), (2003, "", "en", "web", 0)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, 1, int(k in toxic)) for k in range(500)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, " ".join(item)), (2, None)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{out_dir}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{out_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, reliable_checkpoint(stage(spark, docs, out_dir))
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    scored, single, cut, clean = kept
    assert set(texts) - set(scored) == toxic
    assert set(scored) - set(single) == {1011, 1013, 2003}
    assert set(cut) == set(single) and {k for k in cut if cut[k] != single[k]} == {1005, 1007}
    assert not any(" ".join(passage[10:20]) in (text or "") for text in cut.values())
    assert set(cut) - set(clean) == {1001, 1003}
    assert {r.doc_id for r in corpus_pipeline.mix_to_targets(spark, docs, out_dir).collect()} <= set(clean)
