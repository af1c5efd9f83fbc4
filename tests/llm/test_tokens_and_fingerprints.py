import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundspark.llm.licenses import license_notices, scan_licenses
from fundspark.llm.token_counts import count_tokens
from fundspark.llm.winnowing import GRAM_WORDS, PIECE_CHARACTERS, WINDOW, add_fingerprints, fingerprint_text, likeness

PIECES = ["a", "é", "st", " ", "  ", "\n", "\t", "'", "'s", "'re", "'LL", "1", "½", "!", "...", "<|endoftext|>", "<|", "中文", "😀", " ", " ", "\r\n", "\x1c"]


def test_token_counts_equal_the_tokenizer(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    random.seed(4)
    texts = [None, "", "word " * 3000] + ["".join(random.choices(PIECES, k=random.randrange(60))) for _ in range(2000)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, definition).collect()}
    tokenizer = Tokenizer.from_str(definition)
    for k, text in enumerate(texts):
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert got[k] == (len((text or "").encode()), tokens, tokens > 1024)


def test_shared_passages_share_a_fingerprint(spark):
    random.seed(6)
    words = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    passage = words(GRAM_WORDS + WINDOW - 1)
    pairs = [(k, " ".join(words(k) + passage + words(9)), " ".join(words(40) + passage)) for k in range(30)]
    pairs += [(90, None, ""), (91, "one", "one"), (92, "one", "two"), (93, "same " * 200, "same " * 300)]
    rows = add_fingerprints(add_fingerprints(spark.createDataFrame(pairs, "k long, a string, b string"), "a", "x"), "b", "y")
    got = {r.k: r for r in rows.select("k", likeness(F.col("x"), F.col("y")).alias("near"), fingerprint_text(F.col("x")).alias("fp"), F.size("x").alias("kept")).collect()}
    assert all(got[k].near > 0 for k in range(30))
    assert (got[90].near, got[91].near, got[92].near, got[93].near) == (1.0, 1.0, 0.0, 1.0)
    assert got[90].fp == "" and got[91].fp.startswith("0:")
    # Of equal hashes the rightmost is kept: every window of a repeated word keeps its last place.
    assert [int(e.split(":")[0], 16) for e in got[93].fp.split()] == list(range(WINDOW - 1, 200 - GRAM_WORDS + 1))


def test_shared_passages_without_spaces_are_found_at_any_offset(spark):
    random.seed(7)
    scripts = {"Chinese": (0x4E00, 0x9F00), "Thai": (0xE01, 0xE2E), "code": (0x21, 0x7E)}
    signs = lambda script, n: "".join(chr(random.randrange(*scripts[script])) for _ in range(n))
    length = GRAM_WORDS + WINDOW - 1 + PIECE_CHARACTERS - 1
    pairs = []
    for script in scripts:
        passage = signs(script, length)
        pairs += [(script, signs(script, 20 + k) + passage + signs(script, 20), signs(script, 20) + passage + signs(script, 30)) for k in range(16)]
    rows = add_fingerprints(add_fingerprints(spark.createDataFrame(pairs, "script string, a string, b string"), "a", "x"), "b", "y")
    assert all(r.near > 0 for r in rows.select("script", likeness(F.col("x"), F.col("y")).alias("near")).collect())


def test_license_notices_are_found_once(spark):
    filler = " ".join(f"filler{k}" for k in range(37))
    texts = {
        1: f"{filler} Released under the MIT License. {filler}",
        2: f"{filler}\nThis work is licensed under the GNU General Public License, version 3.",
        3: f"licensed under the mit agreement {filler}",
        4: None,
        5: "",
        6: f"Licensed under CC BY-NC 4.0. {filler} Licensed under CC BY-NC 4.0.",
    }
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, span string")
    got = sorted((r.doc_id, r.license_id) for r in scan_licenses(docs, license_notices(spark)).collect())
    assert got == [(1, "MIT"), (2, "GPL-3.0-only"), (6, "CC-BY-NC-4.0"), (6, "CC-BY-NC-4.0")]
    assert scan_licenses(docs.limit(0), license_notices(spark)).count() == 0
    assert scan_licenses(docs, license_notices(spark).limit(0)).count() == 0


def test_closely_repeated_notices_are_each_found(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, f"{notice} " * 4), (None, f"one {notice}"), (None, f"two words {notice}")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_notices(spark)).collect()
    assert sorted((r.doc_id or 0, r.word) for r in got) == [(0, 1), (0, 2), (1, 0), (1, 12), (1, 24), (1, 36)]


def test_whole_license_texts_are_found_though_changed(spark):
    templates = license_notices(spark)
    longest = {}
    for name, text in templates.collect():
        longest[name] = max(longest.get(name, ""), text, key=len)
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only", "GPL-2.0-only", "LGPL-2.1-only", "MPL-2.0", "ISC"]
    rows = []
    for name in names:
        words = longest[name].split()
        for k in range(30, len(words), 90):
            words[k] = "changed"
        rows.append((name, "Copyright of somebody\n" + "\n".join(words)))
    got = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), templates).collect()
    assert sorted((r.doc_id, r.license_id) for r in got) == sorted((name, name) for name in names)
