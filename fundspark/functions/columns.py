"""Column-level helpers built only from Spark's own expressions.

Everything here returns a ``Column``; nothing runs Python per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: tab to carriage return, the four
# information separators, space, next line, no-break space, Ogham space mark, en
# quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Strip white space at both ends; an empty result becomes null.

    ``btrim`` scans characters from each end (no regular expression), which
    is several times cheaper per row than a regex replace.
    """
    stripped = F.btrim(col_of(c), F.lit(WHITE_SPACE))
    return F.nullif(stripped, F.lit(""))


def sentence_case(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case (null stays null)."""
    x = col_of(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/- infinity become null; other values pass through."""
    x = col_of(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def not_nan(c: Column | str) -> Column:
    """NaN becomes null (infinity is kept)."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def text_to_double(c: Column | str) -> Column:
    """Numbers written as text become doubles; junk, empty and NaN become null.

    The pattern rejects the type suffixes of programming languages, as in ``12.5d``.
    """
    text = strip_text(c)
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` already does this for doubles)."""
    return F.round(col_of(c), places)


def parse_date(c: Column | str, *formats: str) -> Column:
    """First format that reads the text wins; unreadable text becomes null."""
    x = col_of(c)
    fmts = formats or ("yyyy-MM-dd",)
    return F.coalesce(*[F.try_to_date(x, f) for f in fmts])


def normalise_month(c: Column | str) -> Column:
    """Month text in yyyy-MM form; a value that cannot be read becomes null."""
    d = parse_date(strip_text(c), "yyyy-MM", "yyyy-MM-dd", "yyyy/MM")
    return F.date_format(d, "yyyy-MM")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(num, den)
