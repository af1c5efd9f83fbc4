"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null matches null (SQL ``IS NOT DISTINCT FROM``).

    Grouped reports treat a null key as its own group, so joining such
    results back together must not lose it. Spark still plans this as a
    hash or sort-merge equi-join.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global figure) to every row of ``df``.

    The single row is broadcast and joined on a constant key, so ``df``
    keeps its partitioning and the figure is computed once, however many
    expressions use it.
    """
    return df.withColumn("__one", F.lit(0)).join(
        F.broadcast(one_row.withColumn("__one", F.lit(0))), "__one", "inner"
    ).drop("__one")
