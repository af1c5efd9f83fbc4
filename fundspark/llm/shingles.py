"""Word shingle hashes as Spark array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def shifted(values: Column, by: int) -> Column:
    """The array without its first ``by`` entries."""
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _aligned(values: Column, by: int, join: Callable[[Column, Column], Column]) -> Column:
    """Join every entry with the one ``by`` places on; the last ``by`` entries go."""
    return F.zip_with(F.slice(values, 1, F.greatest(F.size(values) - by, F.lit(0))), shifted(values, by), join)


def shingle_hashes(words: Column, size: int) -> Column:
    """64-bit hash of every ``size`` consecutive words; fewer words make one shingle, none make none."""

    def grow(hashes: Column, have: int) -> Column:
        if have == size:
            return hashes
        step = min(have, size - have)  # overlapping halves when the size is no power of two
        return bind(_aligned(hashes, step, lambda a, b: F.xxhash64(a, b)), lambda h: grow(h, have + step))

    whole = F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(F.concat_ws(" ", words))))
    return F.when(F.size(words) < size, whole).otherwise(bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: grow(h, 1)))


def window_minima(values: Column, width: int) -> Column:
    """Minimum of every ``width`` neighbours (a power of two); a shorter array is one window."""

    def halve(least: Column, have: int) -> Column:
        if have == width:
            return least
        return bind(_aligned(least, have, lambda a, b: F.least(a, b)), lambda m: halve(m, have * 2))

    short = F.when(F.size(values) == 0, values).otherwise(F.array(F.array_min(values)))
    return F.when(F.size(values) < width, short).otherwise(halve(values, 1))
