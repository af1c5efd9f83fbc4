import re
from collections import defaultdict
from itertools import permutations

from fundspark.llm.filter_audit import COUNTS, audit_filters, failure_counts

SCHEMA = "doc_id long, text string, source string, failed string"


def failed_filters(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = set()
    if len(words) < 50:
        out.add("A")
    if 100 * len(set(words)) < 65 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
        out.add("C")
    if re.search(r"[#$%&*|]", text):
        out.add("D")
    if doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, t, *_ in rows):
        out.add("E")
    return out


def brute_force(rows, good, toxic):
    parts = defaultdict(list)
    for doc_id, text, source, _ in rows:
        parts[source or ""].append((doc_id, failed_filters(doc_id, text, rows)))
    shapley = defaultdict(int)
    steps = {}
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(name in fails for _, fails in docs)
                alone = sum(fails == {name} for _, fails in docs)
                shapley[part, name] += len(gone)
                steps[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), alone, sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
    return {(*key, *figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in steps.items()}


def test_audit_equals_applying_the_filters_one_by_one(spark):
    plain = " ".join(f"wört{k}" for k in range(60))
    few, shouting, same, symbols = "one two", plain.upper(), "again " * 80, plain + " 5%"
    texts = [plain, plain, few, shouting, same, symbols, same + "#", few, None, "", "É" * 40, "x" * 200_000, plain + " \x0b", plain]
    rows = [(k, text, ["a", "b", None, ""][k % 4], "clash") for k, text in enumerate(texts)]
    rows += [(None, plain, "a", None), (None, None, "c", None), (3, shouting, "b", "clash"), (3, few, "a", None)]
    labels = [(0, 1, 0), (1, 1, 1), (2, 0, 1), (3, None, 1), (3, 1, None), (13, 1, 0), (None, 1, 1), (99, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(failure_counts(spark.createDataFrame(rows, SCHEMA), marks))
    found = got.select("part", "filter_order", "step", *COUNTS).collect()
    assert len(found) == 4 * 600
    assert {tuple(r) for r in found} == brute_force(rows, {0, 1, 3, 13}, {1, 2, 3})


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_filters(failure_counts(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
