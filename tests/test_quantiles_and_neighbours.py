"""Distributed quantiles and scaled neighbours against plain Python."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from parkflow.operators import neighbours, quantiles


def test_quantiles_of_groups_of_any_shape(spark):
    draw = random.Random(4)
    groups = {
        "one": [3.5],
        "equal": [2.0] * 500,
        "skewed": [0.0] * 300 + [draw.gauss(1e9, 1) for _ in range(301)],
        "spread": [draw.uniform(-5, 5) for _ in range(1000)],
        "none": [None, None],
    }
    levels = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double").repartition(7)
    found = {r.k: r.quantiles for r in quantiles.exact_quantiles(rows, ["k"], "v", levels).collect()}
    assert set(found) == set(groups) - {"none"}
    for key, values in found.items():
        assert values == pytest.approx(np.quantile(groups[key], levels).tolist(), rel=1e-12)
    whole = quantiles.exact_quantiles(rows, [], "v", [0.5]).first().quantiles
    assert whole == pytest.approx([np.median([v for values in groups.values() for v in values if v is not None])])
    assert quantiles.exact_quantiles(rows.limit(0), ["k"], "v", levels).collect() == []


def brute_mean(query, train, scales, k):
    far = sorted((sum(((a - b) / s) ** 2 for a, b, s in zip(query, point, scales.values())), y) for *point, y in train)
    reach = far[min(k, len(far)) - 1][0]
    near = [y for d, y in far if d <= reach]
    return sum(near) / len(near)


@pytest.mark.parametrize("n_train", [3, 400])
def test_scaled_neighbours_with_ties_and_outliers(spark, n_train):
    draw = random.Random(n_train)

    def row():
        far = 30_000 if draw.random() < 0.05 else 0
        return draw.randint(0, 23), draw.randint(0, 40) + far, draw.randint(0, 9), draw.randint(0, 10)

    train, test = [row() for _ in range(n_train)], [row() for _ in range(60)]
    schema = "hour int, lat long, lon long, y int"
    scales = {"hour": Fraction(23, 4), "lat": Fraction(41, 2), "lon": Fraction(1)}
    found = neighbours.predict_by_neighbours(spark.createDataFrame(test, schema), spark.createDataFrame(train, schema), scales, [1, 5]).collect()
    assert len(found) == len(test)
    for r in found:
        for k in (1, 5):
            assert r[f"pred_{k}"] == pytest.approx(brute_mean(r[:3], train, scales, k))


def test_ranges_between_quartiles(spark):
    rows = spark.createDataFrame([(i, 7) for i in (0, 1, 5, 9, 12, 30)], "a int, b int")
    assert neighbours.quartile_ranges(rows, ["a", "b"]) == {"a": Fraction(37, 4), "b": Fraction(1)}
    assert neighbours.quartile_ranges(rows.where(F.col("a") < 0), ["a"]) == {"a": Fraction(1)}
