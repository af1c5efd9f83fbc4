"""Mixes with weights of at least 0 that add up to 1: of indices that move like a fund, and of funds that swing least.

Both are the same search. Give every index its distance from the fund's return
on each day, or every fund its distance from its own mean: the wanted mix is
the point nearest to zero among all mixes of these points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.columns import safe_ratio
from fundspark.functions.joins import attach_row
from fundspark.operators.returns import daily_return_column, daily_returns
from fundspark.operators.scoring import RISK_APPETITES
from fundspark.operators.track_record import daily_levels
from fundspark.session import reliable_checkpoint

YEAR = 252
#: Funds that join an appetite's search after each look at all funds.
NEWCOMERS = 50
#: The search ends when no fund can lower the variance by more than this share.
TOLERANCE = 1e-4


def _nearest_balance(products: np.ndarray) -> np.ndarray:
    """Weights, of any sign, of the point nearest to zero whose weights add up to 1."""
    # Adding 1 to every product leaves the answer as it is, and the system regular unless one point is a balance of the others.
    try:
        wanted = np.linalg.solve(products + 1, np.ones(len(products)))
        if np.abs(wanted).max() < 1e6 * abs(wanted.sum()) and np.abs(products @ wanted + wanted.sum() - 1).max() < 1e-9:
            return wanted / wanted.sum()
    except np.linalg.LinAlgError:
        pass
    bordered = np.ones((len(products) + 1, len(products) + 1))
    bordered[0, 0], bordered[1:, 1:] = 0, products
    return np.linalg.lstsq(bordered, np.eye(len(products) + 1)[0], rcond=1e-14)[0][1:]


def nearest_mix(products: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """Weights of the mix nearest to zero, from the dot products of the points (Wolfe's method).

    The mix starts at the nearest point, or at ``start``, the answer for some of
    the points. The point that lowers it most joins, then points leave until
    the nearest mix of those left has no negative weight. Each round ends nearer
    to zero, so no set of points comes twice.
    """
    scale = products.diagonal().max()
    weights = np.zeros(len(products))
    if scale <= 0:
        weights[0] = 1
        return weights
    products = products / scale
    if start is None:
        weights[products.diagonal().argmin()] = 1
    else:
        weights[:] = start
    for _ in range(100 * len(products)):
        slopes = products @ weights
        size, best = weights @ slopes, int(slopes.argmin())
        if weights[best] > 0 or slopes[best] > size - max(1e-9 * size, 1e-15):
            break
        held = np.append(np.flatnonzero(weights), best)
        while True:
            wanted = _nearest_balance(products[np.ix_(held, held)])
            if wanted.min() > 1e-12:
                weights[:] = 0
                weights[held] = wanted / wanted.sum()
                break
            own, low = weights[held], wanted <= 1e-12
            step = np.min(own[low] / np.maximum(own[low] - wanted[low], 1e-300))
            own = own + min(step, 1.0) * (wanted - own)
            own[low & (own <= 1e-12)] = 0
            if own.all():
                own[np.where(low, own, np.inf).argmin()] = 0
            weights[held] = own
            held = held[own > 0]
    return weights / weights.sum()


# --- indices behind a fund -------------------------------------------------------------


def index_returns(closes: DataFrame, until: DataFrame) -> DataFrame:
    """One row per day on which every index has a return: all returns, in order of the index names."""
    before = F.lag("level").over(Window.partitionBy("index_name").orderBy("date"))
    named = closes.where(F.col("index_name").isNotNull())
    returns = daily_levels(named, until).select("index_name", "date", (safe_ratio(F.col("level"), before) - 1).alias("change"))
    days = returns.where(F.col("change").isNotNull()).groupBy("date").agg(F.sort_array(F.collect_list(F.struct("index_name", "change"))).alias("_all"))
    count = named.agg(F.count_distinct("index_name").alias("_indices"))
    return attach_row(days, count).where(F.size("_all") == F.col("_indices")).select("date", "_all.index_name", "_all.change")


def _index_mix(days: pa.Table, least_days: int) -> pa.Table:
    names = days.column("index_name")[0].as_py()
    changes = np.array(days.column("change").combine_chunks().flatten()).reshape(len(days), len(names))
    points = changes - days.column("daily_return").to_numpy()[:, None]
    weights = nearest_mix(points.T @ points)
    gap = np.sqrt(np.mean((points @ weights) ** 2) * YEAR)
    rows = len(names) if len(days) >= least_days else 0
    return pa.table({
        "amfi_code": [days.column("amfi_code")[0].as_py()] * rows, "index_name": names[:rows], "weight": weights[:rows],
        "days": [len(days)] * rows, "tracking_gap": [gap] * rows,
    }, pa.schema([("amfi_code", pa.int64()), ("index_name", pa.string()), ("weight", pa.float64()), ("days", pa.int64()), ("tracking_gap", pa.float64())]))


def fund_index_mix(nav: DataFrame, funds: DataFrame, closes: DataFrame, least_days: int = 30) -> DataFrame:
    """For every fund the mix of indices whose daily return was nearest to its own, and the yearly gap that is left.

    A fund's days are those on which it and every index have a return; with
    fewer than ``least_days`` it is left out. A task sees one fund's days.
    """
    own = daily_returns(nav).where(F.col("daily_return").isNotNull()).join(funds.select("amfi_code").distinct(), "amfi_code", "left_semi")
    days = own.join(index_returns(closes, nav.agg(F.max("date"))), "date").select("amfi_code", "daily_return", "index_name", "change")
    return days.groupBy("amfi_code").applyInArrow(
        lambda rows: _index_mix(rows, least_days), "amfi_code long, index_name string, weight double, days long, tracking_gap double")


# --- the steadiest portfolio --------------------------------------------------------------


def complete_series(nav: DataFrame, funds: DataFrame, years: int) -> DataFrame:
    """Daily returns over the latest ``years`` as one array per fund that has a price on every day of them, with its appetite."""
    end = nav.agg(F.max("date").alias("_end"))
    recent = attach_row(nav, end).withColumn("_start", F.add_months("_end", -12 * years)).where("date >= _start")
    day = F.struct("date", "daily_return")
    series = recent.withColumn("daily_return", daily_return_column()).groupBy("amfi_code").agg(
        F.sort_array(F.collect_list(F.when(F.col("daily_return").isNotNull(), day))).alias("_days"), F.max(F.datediff("_end", "_start")).alias("_length"))
    appetites = F.create_map(*chain.from_iterable((F.lit(c), F.lit(a)) for a, categories in RISK_APPETITES.items() for c in categories))
    named = funds.select("amfi_code", "scheme_name", F.try_element_at(appetites, F.col("risk_category")).alias("appetite"))
    return series.where("size(_days) = _length AND _length > 1").join(named.where("appetite IS NOT NULL"), "amfi_code").select(
        "appetite", "amfi_code", "scheme_name", F.col("_days.daily_return").alias("changes"))


def _centred(changes: pa.Array) -> np.ndarray:
    matrix = changes.flatten().to_numpy().reshape(len(changes), -1)
    return matrix - matrix.mean(axis=1, keepdims=True)


def _promising(batches: Iterator[pa.RecordBatch], mixes: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The funds of each batch that would lower their appetite's variance most; without a mix yet, the steadiest ones."""
    for batch in batches:
        points, appetites = _centred(batch.column("changes")), np.array(batch.column("appetite").to_pylist())
        for appetite in np.unique(appetites):
            rows, mix = np.flatnonzero(appetites == appetite), mixes.get(appetite)
            slope = (points[rows] ** 2).sum(axis=1) if mix is None else points[rows] @ mix - (1 - TOLERANCE) * (mix @ mix)
            rows, slope = (rows, slope) if mix is None else (rows[slope < 0], slope[slope < 0])
            best = np.argsort(slope, kind="stable")[:NEWCOMERS]
            chosen = batch.take(pa.array(rows[best])).select(["appetite", "amfi_code", "changes"])
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(slope[best])], ["appetite", "amfi_code", "changes", "slope"])


def lowest_risk_portfolio(nav: DataFrame, funds: DataFrame, years: int = 3) -> DataFrame:
    """For each risk appetite, weights of its funds that make the portfolio's daily returns vary least.

    No fund is compared with every other. All funds are held against the mix so
    far, the best few join, and the small problem is solved again, until no
    fund would lower the variance. The funds in a mix are never more than the
    days, so what the driver holds is bounded by the span of time.
    """
    spark = nav.sparkSession
    series = reliable_checkpoint(complete_series(nav, funds, years))
    held: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    mixes: dict[str, np.ndarray] = {}
    order = Window.partitionBy("appetite").orderBy("slope", "amfi_code")
    while True:
        found = series.mapInArrow(partial(_promising, mixes=mixes), "appetite string, amfi_code long, changes array<double>, slope double")
        newcomers = found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= NEWCOMERS).select("appetite", "amfi_code", "changes").toPandas()
        improved = False
        for appetite, rows in newcomers.groupby("appetite"):
            codes, points = rows["amfi_code"].to_numpy(), np.stack(rows["changes"].to_list())
            points = points - points.mean(axis=1, keepdims=True)
            start = None
            if appetite in held:
                own, weights, kept = held[appetite]
                start = np.append(weights[weights > 0], np.zeros(len(codes)))
                codes, points = np.append(own[weights > 0], codes), np.vstack([kept[weights > 0], points])
            weights = nearest_mix(points @ points.T, start)
            mix = weights @ points
            if appetite not in mixes or mix @ mix < mixes[appetite] @ mixes[appetite]:
                held[appetite], mixes[appetite], improved = (codes, weights, points), mix, True
        if not improved:
            break
    weights = pd.DataFrame({
        "amfi_code": np.concatenate([codes for codes, *_ in held.values()] or [np.zeros(0, np.int64)]).astype(np.int64),
        "weight": np.concatenate([w for _, w, _ in held.values()] or [np.zeros(0)]),
    })
    spread = [(appetite, float(np.sqrt(mix @ mix / (len(mix) - 1) * YEAR))) for appetite, mix in mixes.items()]
    return series.join(F.broadcast(spark.createDataFrame(weights, "amfi_code long, weight double")), "amfi_code", "left").join(
        F.broadcast(spark.createDataFrame(spread, "appetite string, portfolio_volatility double")), "appetite"
    ).select("appetite", "amfi_code", "scheme_name", F.coalesce("weight", F.lit(0.0)).alias("weight"), "portfolio_volatility")
