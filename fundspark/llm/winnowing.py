"""Document fingerprints by winnowing.

A text is cut into words and hashed in rolling runs of ``GRAM_WORDS`` words.
Of every ``WINDOW`` neighbouring hashes the smallest is kept, the rightmost of
equal ones, together with its position. Two texts that share a passage of
``GRAM_WORDS + WINDOW - 1`` words always keep a common hash.

Where words are not set apart (Chinese, Japanese or Thai text, minified code),
every character begins a piece of ``PIECE_CHARACTERS`` characters that stands
for a word, so hashes do not depend on where a run of characters began. A
shared passage then needs ``PIECE_CHARACTERS - 1`` characters more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fundspark.llm.shingles import bind, shingle_hashes, window_minima

GRAM_WORDS = 4
WINDOW = 16
PIECE_CHARACTERS = 5
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
# A word has at most 16 characters; longer runs are cut at every character.
WORD = rf"(?<![^\s{UNSPACED}])[^\s{UNSPACED}]{{1,16}}+(?![^\s{UNSPACED}])"
PIECE = rf"(?=({WORD}|\S{{1,{PIECE_CHARACTERS}}}))(?:{WORD}|\S)"
POSITION_BITS = 31


def winnow(text: Column) -> Column:
    """Kept hashes of a text in order: 33 bits of hash above 31 bits that fall with the position."""
    words = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(PIECE), F.lit(1))
    last = (1 << POSITION_BITS) - 1
    top = F.lit(-1 << POSITION_BITS)
    marked = bind(words, lambda w: F.transform(shingle_hashes(w, GRAM_WORDS), lambda h, at: h.bitwiseAND(top).bitwiseOR(F.lit(last).cast("long") - at)))
    return F.array_distinct(bind(marked, lambda m: window_minima(m, WINDOW)))


def fingerprint_text(kept: Column) -> Column:
    """``position:hash`` of every kept hash, both in hexadecimal, separated by spaces."""
    last = F.lit((1 << POSITION_BITS) - 1).cast("long")
    entry = lambda v: F.concat(F.lower(F.hex(last - v.bitwiseAND(last))), F.lit(":"), F.lower(F.hex(F.shiftrightunsigned(v, POSITION_BITS))))
    return F.array_join(F.transform(kept, entry), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes in two fingerprints, whatever their positions; two without hashes are alike."""
    hashes = lambda kept: F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, POSITION_BITS)))
    score = lambda a, b: F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)), F.lit(1.0))
    return bind(hashes(one), lambda a: bind(hashes(other), lambda b: score(a, b)))


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "hashes") -> DataFrame:
    """Add the kept hashes of column ``text`` as array column ``name``; null, empty and blank texts keep none."""
    return docs.withColumn(name, winnow(F.col(text)))
