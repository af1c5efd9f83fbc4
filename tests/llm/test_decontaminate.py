from fundspark.llm.decontaminate import drop_contaminated, find_items

DOCS = "doc_id long, text string, item_id string, word string"
ITEMS = "item_id long, text string"


def test_windows_are_found_wherever_they_stand(spark):
    long_item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([(10, long_item), (9, "Rare-Pair"), (8, None), (7, "..."), (6, "of the"), (6, "of the")], ITEMS)
    texts = {
        1: "start " + long_item.upper() + " end",
        2: " ".join(long_item.split()[:10]),
        3: " ".join(long_item.split()[:9]),
        4: "a rare, pair of the; OF! the rare pair",
        5: None,
        6: "",
        7: "alphabeta rarepair",
    }
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()] + [(4, texts[4], "x", "y"), (None, texts[2], "x", "y")], DOCS)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_items(docs, items).collect()), key=str)
    expected = [
        (1, 14, 12, ["10"]), (2, 10, 10, ["10"]), (3, 9, 0, []), (4, 9, 8, ["6", "9"]), (4, 9, 8, ["6", "9"]),
        (5, 0, 0, []), (6, 0, 0, []), (7, 2, 0, []), (None, 10, 10, ["10"]),
    ]
    assert got == sorted(expected, key=str)
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 5, 6, 7]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two", None, None)], DOCS)
    assert find_items(docs, spark.createDataFrame([], ITEMS)).first().n_hit == 0
    assert find_items(docs.limit(0), spark.createDataFrame([(1, "one")], ITEMS)).count() == 0
