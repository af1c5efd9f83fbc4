"""Log-probabilities of texts under a word-pair model smoothed by deleted interpolation.

The probability of a word mixes three estimates: an even share for every known
word and an unknown one, the word's share of all tokens, and its share of what
followed the word before it. The mixture depends on how often that word before
was seen, and is learned from documents that the estimates leave out.

The model grows with the corpus, so no task holds it whole. Documents are dealt
to slices. Each slice asks for the counts of the words and pairs that it
holds, once each, and scores its documents when the answers are back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fundspark.llm.textbytes import LOWER, SPACE, SpanHash, mix, text_blocks, word_spans
from fundspark.session import reliable_checkpoint

BEGIN, END = np.uint64(0x6A09E667F3BCC909), np.uint64(0xBB67AE8584CAA73B)
PAIR = np.uint64(0x9E6C63D0676A9A99)
FOLDS, HELD_OUT = 7, 2
#: Slices with a number divisible by this are left out of the estimates while the mixture is learned.
LEFT_OUT = 10
BINS_PER_DOUBLING = 4
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FREQUENCIES = 65
ASKED = "slice int, bucket int, grams array<long>, counts array<int>"
ANSWERS = "slice int, bucket int, totals array<long>, others array<long>, words long, tokens long, other_tokens long"
EVENTS = "frequency int, word_bin int, pair_bin int, n long"
SCORES = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Model:
    """Sizes of the training text and the mixture: a row per frequency class, a column per estimate."""

    words: int
    tokens: int
    mixture: np.ndarray


@dataclass(frozen=True)
class Occurrences:
    """Tokens of one slice of documents, as places in the sorted array ``grams`` of its words and pairs."""

    grams: np.ndarray
    owner: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def read_tokens(texts: pa.Array) -> Occurrences:
    """Words between ASCII white space, A-Z in lower case, and an end token per text; a null text is empty.

    Numbers of single words are odd, those of pairs even.
    """
    words, pairs, owners = [], [], []
    for first, end, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, owner = word_spans(data, offsets, SPACE)
        stops = np.searchsorted(owner, np.arange(end - first), side="right")
        token = np.insert(SpanHash(data)(starts, ends), stops, END)
        before = np.roll(token, 1)
        before[np.append(0, stops[:-1] + np.arange(1, end - first))] = BEGIN
        words.append(token | np.uint64(1))
        pairs.append(mix(before * PAIR + token) & ~np.uint64(1))
        owners.append(np.insert(owner, stops, np.arange(end - first)) + first)
    owner = np.concatenate(owners)
    # Every text has one begin token, which is a word before but no word.
    grams, place = np.unique(np.concatenate([*words, [BEGIN | np.uint64(1)], *pairs]), return_inverse=True)
    word, begin, pair = place[: len(owner)], place[len(owner)], place[len(owner) + 1 :]
    before = np.roll(word, 1)
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = begin
    return Occurrences(grams, owner, word, before, pair)


def _ask(docs: pa.Table, buckets: int) -> pa.Table:
    """The words and pairs of one slice with their counts in its learned documents, dealt to buckets."""
    docs = docs.combine_chunks()
    tokens = read_tokens(docs.column("text").combine_chunks())
    learned = docs.column("learned").to_numpy()[tokens.owner]
    counts = np.bincount(np.concatenate([tokens.word, tokens.pair]), np.tile(learned, 2), len(tokens.grams))
    begin = np.searchsorted(tokens.grams, BEGIN | np.uint64(1))
    counts[begin] = docs.column("learned").to_numpy().sum()
    bucket = ((tokens.grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    held, starts = np.unique(bucket, return_index=True)
    offsets = pa.array(np.append(starts, len(bucket)).astype(np.int32))
    return pa.table({
        "slice": pa.array(np.full(len(held), docs.column("slice")[0].as_py(), np.int32)), "bucket": held,
        "grams": pa.ListArray.from_arrays(offsets, pa.array(tokens.grams.view(np.int64))),
        "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
    })


def _answer(asked: pa.Table) -> pa.Table:
    """Counts over all slices, returned to each slice in the order in which it asked."""
    asked = asked.combine_chunks()
    lists = asked.column("grams").combine_chunks()
    grams, place = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    counts = asked.column("counts").combine_chunks().flatten().to_numpy()
    left_out = asked.column("slice").to_numpy() % LEFT_OUT == 0
    lengths = np.diff(lists.offsets.to_numpy())
    totals = np.bincount(place, counts, len(grams)).astype(np.int64)
    others = np.bincount(place, np.where(np.repeat(left_out, lengths), 0, counts), len(grams)).astype(np.int64)
    single = (grams & np.uint64(1) == 1) & (grams != (BEGIN | np.uint64(1)))

    def lists_of(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values))

    sums = [(totals[single] > 0).sum(), totals[single].sum(), others[single].sum()]
    once = [pa.array([int(total), *[0] * (len(asked) - 1)], pa.int64()) for total in sums]
    return pa.table({
        "slice": asked.column("slice"), "bucket": asked.column("bucket"),
        "totals": lists_of(totals[place], lengths),
        # Only the slices left out need the counts of the others.
        "others": lists_of(others[place[np.repeat(left_out, lengths)]], np.where(left_out, lengths, 0)),
        "words": once[0], "tokens": once[1], "other_tokens": once[2],
    })


def _estimates(tokens: Occurrences, counts: np.ndarray, words: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequency class of the word before, share of the word and share of the pair, of every token.

    Shares are times the even share; class 0 means a word never seen before.
    """
    before = counts[tokens.before]
    frequency = np.where(before > 0, np.frexp(before.astype(float))[1], 0)
    word = counts[tokens.word] * ((words + 1) / max(total, 1))
    pair = counts[tokens.pair] * ((words + 1) / np.maximum(before, 1))
    return frequency, word, pair


def _bin(share: np.ndarray) -> np.ndarray:
    steps = np.round(np.log2(np.maximum(share, 1e-300)) * BINS_PER_DOUBLING)
    return np.where(share > 0, steps, -10_000).astype(np.int32)


def _look_up(docs: pa.Table, answers: pa.Table, column: str) -> tuple[Occurrences, np.ndarray]:
    """Tokens of one slice and the answered count of each of its words and pairs."""
    lists = answers.sort_by("bucket").column(column).combine_chunks()
    return read_tokens(docs.column("text").combine_chunks()), lists.flatten().to_numpy()


def _events(docs: pa.Table, answers: pa.Table, words: int, total: int) -> pa.Table:
    """How often the learned documents of a slice left out met each combination of estimates."""
    tokens, counts = _look_up(docs, answers, "others")
    frequency, word, pair = _estimates(tokens, counts, words, total)
    learned = docs.column("learned").to_numpy()[tokens.owner]
    events, n = np.unique(np.stack([frequency, _bin(word), _bin(pair)])[:, learned], axis=1, return_counts=True)
    return pa.table([*(pa.array(e.astype(np.int32)) for e in events), pa.array(n)], ["frequency", "word_bin", "pair_bin", "n"])


def fit_mixture(events: pd.DataFrame, rounds: int = 200) -> np.ndarray:
    """Weights of the three estimates per frequency class, by expectation maximisation.

    A class without events takes the weights learned from all classes.
    """
    shares = np.stack([np.ones(len(events)), *(
        np.where(events[c] > -10_000, np.exp2(events[c].to_numpy(float) / BINS_PER_DOUBLING), 0) for c in ("word_bin", "pair_bin"))], axis=1)
    n = events["n"].to_numpy(float)

    def learn(group: np.ndarray, groups: int) -> np.ndarray:
        weights = np.full((groups, 3), 1 / 3)
        seen = np.bincount(group, n, groups)
        for _ in range(rounds):
            parts = weights[group] * shares
            parts *= (n / parts.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(group, part, groups) for part in parts.T], axis=1)
            weights = np.where(seen[:, None] > 0, sums / np.maximum(seen, 1)[:, None], weights)
        return weights

    frequency = events["frequency"].to_numpy(int)
    mixture = learn(frequency, FREQUENCIES)
    mixture[np.bincount(frequency, minlength=FREQUENCIES) == 0] = learn(np.zeros(len(events), int), 1)[0]
    # Nothing is known of what follows an unseen word, and no word is impossible.
    mixture[0, 2] = 0
    mixture[:, 0] = np.maximum(mixture[:, 0], 1e-6)
    return mixture / mixture.sum(axis=1, keepdims=True)


def _score(docs: pa.Table, answers: pa.Table, model: Model) -> pa.Table:
    tokens, counts = _look_up(docs, answers, "totals")
    frequency, word, pair = _estimates(tokens, counts, model.words, model.tokens)
    even, of_word, of_pair = model.mixture.T
    chance = (even[frequency] + of_word[frequency] * word + of_pair[frequency] * pair) / (model.words + 1)
    seen = counts[tokens.word]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.owner, values, len(docs))

    return pa.table({
        "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
        "n_tokens": total(np.ones(len(seen))).astype(np.int64), "n_known": total(seen > 0).astype(np.int64),
        "train_tokens": np.full(len(docs), model.tokens),
        "base_score": total(np.log10((seen + 1) / (model.tokens + model.words + 1))), "score": total(np.log10(chance)),
    })


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffled data of each write in the block as soon as the write is done."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def score_texts(docs: DataFrame, slice_bytes: int = 4 << 20) -> DataFrame:
    """Every document's log10 probability, with a model learned from all documents outside the held-out fold.

    ``base_score`` comes from word counts alone, each raised by one. A null text
    is an empty one, whose only token is its end. Rows without an id are
    learned from; repeated rows count as often as they stand.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    texts = docs.select("doc_id", F.coalesce(remainder == HELD_OUT, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(2 * LEFT_OUT, -(-size // slice_bytes))
    # A bucket answers for as many words and pairs as four slices hold.
    buckets = max(2 * LEFT_OUT, slices // 4)
    # Tasks grow in number with the corpus, not in size.
    dealt = texts.withColumns({
        "slice": F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int"), "learned": ~F.col("held_out")}).repartition(buckets, "slice")
    asked = dealt.select("slice", "learned", "text").groupBy("slice").applyInArrow(lambda docs: _ask(docs, buckets), ASKED)
    with _shuffles_dropped(docs.sparkSession):
        answers = reliable_checkpoint(asked.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_answer, ANSWERS))
    words, tokens, others = (n or 0 for n in answers.agg(F.sum("words"), F.sum("tokens"), F.sum("other_tokens")).first())
    left_out = F.col("slice") % LEFT_OUT == 0
    # Classes and bins have a few hundred values each, whatever the size of the corpus.
    events = dealt.where(left_out).select("slice", "learned", "text").groupBy("slice").cogroup(
        answers.where(left_out).select("slice", "bucket", "others").groupBy("slice")
    ).applyInArrow(partial(_events, words=words, total=others), EVENTS).groupBy("frequency", "word_bin", "pair_bin").agg(F.sum("n").alias("n"))
    # Without text to learn from, every text has an even share only.
    mixture = fit_mixture(events.toPandas()) if tokens else np.tile([1.0, 0, 0], (FREQUENCIES, 1))
    model = Model(words, tokens, mixture)
    return dealt.drop("learned").groupBy("slice").cogroup(
        answers.select("slice", "bucket", "totals").repartition(buckets, "slice").groupBy("slice")
    ).applyInArrow(
        partial(_score, model=model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCORES}")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
