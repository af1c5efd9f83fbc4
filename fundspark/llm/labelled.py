"""Shared rules for learning from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

FOLDS = 5


def fold(doc_id: Column | str) -> Column:
    """Fold 0 to 4 of a document by the CRC-32 of its id as text; rows without id are in fold 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(1)).cast("int")


def is_held_out(doc_id: Column | str) -> Column:
    """Fold 0 is never learned from."""
    return fold(doc_id) == 0
