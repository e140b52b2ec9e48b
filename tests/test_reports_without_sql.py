"""Checks for the reports that have no single SQL statement: approximations against
exact answers, the tuning summary against its curve, and the model table against
the individually scored models."""

import math
import os

import pytest
from pyspark.sql import functions as F

from parkflow.plans import availability_jobs as A
from parkflow.plans import model_jobs as M


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_distinct_cars_close_to_exact(spark, small):
    cell = "floor(latitude * 1000 + 0.5) * 10000000 + floor(longitude * 1000 + 0.5) * 10"
    seen = A.car_sightings(spark, small).selectExpr(f"cast({cell} as bigint) as grid_key", "to_date(ts + INTERVAL 2 HOURS) as local_day", "car_id")
    exact = {(r.grid_key, r.local_day): r.n for r in seen.groupBy("grid_key", "local_day").agg(F.count_distinct("car_id").alias("n")).collect()}
    approx = {(r.grid_key, r.local_day): r.approx_cars for r in A.approx_distinct_cars_by_cell(spark, small).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[key] - n) <= (1 if n <= 20 else 0.05 * n) for key, n in exact.items())


def test_best_k_is_lowest_of_curve(spark, small):
    curve = M.knn_tuning_curve(spark, small).collect()
    best = M.knn_best_k(spark, small).collect()
    assert len(best) == 1
    lowest = min(curve, key=lambda r: (r.rmse_mean, r.k))
    assert best[0].k == lowest.k
    assert math.isclose(best[0].rmse_mean, lowest.rmse_mean, rel_tol=1e-9)
    for r in curve:
        assert r.rmse_sd >= 0 and r.mae_mean <= r.rmse_mean + 1e-9


def test_model_table_matches_single_models(spark, small):
    table = {r.position: r for r in M.model_comparison(spark, small).collect()}
    assert sorted(table) == list(range(1, 13))
    base = {r.period: r.rmse for r in M.baseline_model(spark, small).collect()}
    hour = {r.period: r.rmse for r in M.hour_model(spark, small).collect()}
    assert math.isclose(table[1].rmse, base["day"], rel_tol=1e-6)
    assert math.isclose(table[2].rmse, hour["day"], rel_tol=1e-6)
    assert all(r.rmse >= 0 for r in table.values())
