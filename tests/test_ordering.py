import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fundspark.functions import ordering
from fundspark.functions.ordering import average_rank, exact_quantiles, global_row_number, sequential_ids


def test_global_row_number_is_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k long")
    out = global_row_number(df, [F.col("k")], "n").toPandas()
    assert sorted(out.n) == list(range(1, 2001))
    ordered = out.sort_values("n")
    assert list(ordered.k) == sorted(ordered.k)


def test_larger_tables_are_numbered_in_more_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100)
    df = spark.range(0, 2000, numPartitions=3).select((F.col("id") * 7 % 2000).alias("k"), F.col("id").alias("v"))
    out = global_row_number(df, ["k"], "n", slices=ordering.slice_count(df), drop=["k"])
    assert out.columns == ["v", "n"]
    assert len(out.inputFiles()) > 15
    assert out.where("n <> v * 7 % 2000 + 1").isEmpty() and out.count() == 2000


def test_text_that_is_shuffled_together_comes_back_unchanged(spark):
    odd = [None, "", " ", "null", '"a", \\ [b]', "line\nbreak\ttab\x00\x01", "naïve 😀", "1.0"]
    rows = [(k, a, -k, b) for k, (a, b) in enumerate((a, b) for a in odd for b in odd)]
    df = spark.createDataFrame(rows, "k int, a string, v int, b string").repartition(5)
    out = global_row_number(df, ["k"], "n", drop=["k"], together=["b", "a"])
    assert out.columns == ["a", "v", "b", "n"]
    assert sorted(map(tuple, out.collect()), key=lambda r: r[3]) == [(a, v, b, k + 1) for k, a, v, b in rows]


def test_sequential_ids_are_dense(spark):
    df = spark.range(0, 1234, numPartitions=7)
    out = sequential_ids(df, "rid").toPandas()
    assert sorted(out.rid) == list(range(1, 1235))


def test_average_rank_matches_pandas_with_ties_and_nulls(spark):
    values = [1.0, 2.0, 2.0, 3.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    out = average_rank(df, "v", "r", count_name="n").toPandas().sort_values("id")
    scores = [None if pd.isna(r) else 100 * r / n for r, n in zip(out.r, out.n)]
    assert scores == [25.0, 62.5, 62.5, 100.0, None]


def test_average_rank_by_group(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), float(rng.randint(0, 9))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    out = average_rank(df, "v", "r", groups=["g"]).toPandas().sort_values("id")
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["g"] = pdf["g"].fillna("<null>")
    expected = pdf.groupby("g")["v"].rank(method="average")
    assert np.allclose(out.r.to_numpy(), expected.to_numpy())


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", None]), round(rng.uniform(-5, 5), 2)) for _ in range(3000)]
    rows += [("z", 4.0)]  # a group with one value
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_quantiles(df, ["g"], "v", [0.05, 0.25, 0.5, 0.75]).toPandas()
    for g in ("x", "y", None, "z"):
        vals = np.array([v for k, v in rows if k == g])
        got = out[out.g.isna()] if g is None else out[out.g == g]
        expected = np.quantile(vals, [0.05, 0.25, 0.5, 0.75])
        assert int(got.n.iloc[0]) == len(vals)
        assert np.allclose(got[["q0", "q1", "q2", "q3"]].to_numpy()[0], expected)
