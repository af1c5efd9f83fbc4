"""Token counts of byte-level BPE tokenizers through a finite-state transducer.

Such a tokenizer first splits a text into pieces and then merges bytes inside
each piece. The split is compiled to a transducer over character classes. Its
transition that opens a piece emits the token count of the piece it closes.
Texts are read in chunks: every chunk becomes a map from the state before it
to the state after it, the maps compose in a parallel prefix scan, and so the
state at each character is known without reading in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from fundspark.llm.textbytes import SpanHash, text_blocks

CHUNK = 64
KNOWN_PIECES = 400_000

# Symbols: what a character is, and what follows it where the split looks ahead.
LETTER, NUMBER, OTHER, SPACE, JOINING, ALONE, SHORT, LONG, BREAK = range(9)
# States: the kind of piece that is open. CLOSED ends before the next character;
# ONE_MORE and TWO_MORE wait for the letters of a contraction.
CLOSED, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_SPACE, JOINED, ONE_MORE, TWO_MORE = range(8)


def compile_split() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "opens a piece" for every state and symbol."""
    follow, opens = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    follow[:, [LETTER, NUMBER, OTHER, SPACE, JOINING, ALONE, SHORT, LONG, BREAK]] = [
        IN_LETTERS, IN_NUMBER, IN_OTHER, IN_SPACE, JOINED, CLOSED, ONE_MORE, TWO_MORE, CLOSED,
    ]
    for state, symbol in ((IN_LETTERS, LETTER), (IN_NUMBER, NUMBER), (IN_OTHER, OTHER), (IN_SPACE, SPACE)):
        opens[state, symbol] = False
    opens[JOINED, [LETTER, NUMBER, OTHER]] = False
    # An apostrophe inside other signs or after a joined space starts no contraction.
    follow[np.ix_([IN_OTHER, JOINED], [SHORT, LONG])], opens[np.ix_([IN_OTHER, JOINED], [SHORT, LONG])] = IN_OTHER, False
    follow[ONE_MORE, LETTER], opens[ONE_MORE, LETTER] = CLOSED, False
    follow[TWO_MORE, LETTER], opens[TWO_MORE, LETTER] = ONE_MORE, False
    return follow, opens


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point; surrogates never occur in UTF-8."""
    table = np.full(0x110000, OTHER, np.uint8)
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for run in regex.finditer(pattern, text):
            first, last = ord(text[run.start()]), ord(text[run.end() - 1])
            table[first : last + 1] = kind
    return table


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and code point of every character."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[at].astype(np.int32)
    wide = np.flatnonzero(code >= 0x80)
    if len(wide):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32) & 0x3F
        lead, start = code[wide], at[wide]
        one, two, three = (padded[start + k] for k in (1, 2, 3))
        code[wide] = np.select(
            [lead < 0xE0, lead < 0xF0],
            [(lead & 0x1F) << 6 | one, (lead & 0x0F) << 12 | one << 6 | two],
            (lead & 0x07) << 18 | one << 12 | two << 6 | three,
        )
    return at, code


def _symbols(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Symbols with their look-ahead; ``first`` are the places where texts begin."""
    kind = _classes()[code]
    ends = np.zeros(len(code) + 1, bool)
    ends[first] = ends[-1] = True
    after = lambda values, by, none: np.append(values[by:], np.full(min(by, len(values)), none, values.dtype))
    following = after(kind, 1, SPACE)
    following[np.flatnonzero(ends[1:])] = SPACE
    last_space = (kind == SPACE) & (following != SPACE)
    symbols = kind.copy()
    symbols[last_space] = np.where(code[last_space] == 0x20, JOINING, ALONE)
    quote = np.flatnonzero((code == ord("'")) & ~ends[1:])
    padded = np.append(code, [0, 0, 0])
    one, two = padded[quote + 1], np.where(ends[np.minimum(quote + 2, len(code))], 0, padded[quote + 2])
    symbols[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = one * 256 + np.minimum(two, 255)
    symbols[quote[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return symbols


def piece_starts(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of the characters that open a piece."""
    follow, opens = compile_split()
    follow, opens = follow.ravel(), opens.ravel()
    symbols = _symbols(code, first)
    length = len(symbols)
    # A text begins as if its predecessor had ended: its first character reads from CLOSED.
    resets = np.zeros(-(-length // CHUNK) * CHUNK, bool)
    resets[first[first < length]] = True
    table = np.full(len(resets), BREAK, np.uint8)
    table[:length] = symbols
    table, resets = table.reshape(-1, CHUNK).T.copy(), resets.reshape(-1, CHUNK).T.copy()
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], table.shape[1], axis=1)
    for symbol, reset in zip(table, resets):
        maps[:, reset] = CLOSED
        maps = follow[maps * np.uint8(9) + symbol]
    step = 1
    while step < maps.shape[1]:  # compose each map with the one ``step`` chunks before it
        maps = np.concatenate([maps[:, :step], np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.intp), 0)], axis=1)
        step *= 2
    state = np.append(np.uint8(CLOSED), maps[CLOSED, :-1]).astype(np.uint8)
    opened = np.zeros(table.shape, bool)
    for place, (symbol, reset) in enumerate(zip(table, resets)):
        state[reset] = CLOSED
        move = state * np.uint8(9) + symbol
        opened[place] = opens[move]
        state = follow[move]
    return np.flatnonzero(opened.T.ravel()[:length])


class TokenCounter:
    """Counts tokens of many texts at once; remembers the counts of up to ``KNOWN_PIECES`` pieces."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[int, int] = {}

    def _piece_tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys, first, back = np.unique(SpanHash(data)(starts, ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        new = [k for k, key in enumerate(keys) if key not in self._known]
        text = data.tobytes()
        pieces = [text[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        found = {keys[k]: len(e) for k, e in zip(new, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False))}
        counts = np.array([found[k] if k in found else self._known[k] for k in keys], np.int64)
        if len(self._known) + len(found) > KNOWN_PIECES:
            self._known.clear()
        self._known.update(found)
        return counts[back]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of every text of a block; special strings inside a text are one token each."""
        cuts, special = offsets, np.zeros(len(offsets) - 1, np.int64)
        whole = data.tobytes()
        found = [m.span() for s in self._special for m in regex.finditer(regex.escape(s.encode()), whole)]
        owner = [int(np.searchsorted(offsets, a, side="right")) - 1 for a, _ in found]
        found = [(span, k) for span, k in zip(found, owner) if span[1] <= offsets[k + 1]]
        if found:
            np.add.at(special, [k for _, k in found], 1)
            cuts = np.unique(np.concatenate([offsets, *[span for span, _ in found]]))
        if not len(data):
            return special
        at, code = _characters(data)
        places = piece_starts(code, np.searchsorted(at, cuts[:-1] if cuts[-1] == len(data) else cuts))
        starts = at[places]
        ends = np.append(starts[1:], len(data))
        for (a, b), _ in found:
            keep = (starts < a) | (starts >= b)
            starts, ends = starts[keep], ends[keep]
        tokens = self._piece_tokens(data, starts, ends) if len(starts) else np.zeros(0, np.int64)
        owner = np.searchsorted(offsets, starts, side="right") - 1
        return special + np.bincount(owner, tokens, len(offsets) - 1).astype(np.int64)


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    ``definition`` is the JSON text of a byte-level BPE tokenizer that splits
    with the common pattern for contractions, letters, numbers and signs.
    Null and empty texts have no tokens; repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # the vocabulary: a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                tokens = counter.count(data, offsets)
                columns = [batch.column(0).slice(first, end - first), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer`` is a JSON file, by default the byte-level one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), file.read())
