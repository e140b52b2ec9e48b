"""Stored splits and models: used again by later runs, and equal to what they replace."""

import datetime as dt
import os

import pytest

from parkflow.plans import model_jobs
from parkflow.session import round_doubles

from helpers import rows_of_spark

# Scores the rows of the view new_rows with the effects of the stored history.
FORECAST_ERRORS_SQL = f"""
WITH {model_jobs._PERIOD_ROWS}, {model_jobs._EFFECTS},
fresh AS (SELECT *, ts + INTERVAL 2 HOUR AS l, floor(latitude * 1000 + 0.5)::BIGINT * 10000000 + floor(longitude * 1000 + 0.5)::BIGINT * 10 AS grid_key
          FROM new_rows WHERE total_cars IS NOT NULL),
forecast AS (SELECT CAST(l AS DATE) AS local_day, total_cars AS y, mu, b_grid, mu + coalesce(b_hour, 0) + coalesce(b_grid, 0) + coalesce(b_weekday, 0) AS p
             FROM fresh f CROSS JOIN (SELECT mu FROM mu WHERE period = 'full')
             LEFT JOIN (SELECT * FROM bh WHERE period = 'full') bh ON bh.hour = hour(l)
             LEFT JOIN (SELECT * FROM bg WHERE period = 'full') bg ON bg.grid_key = f.grid_key
             LEFT JOIN (SELECT * FROM bw WHERE period = 'full') bw ON bw.weekday = dayofweek(l) + 1)
SELECT local_day, count(*) AS rows, count(*) FILTER (WHERE b_grid IS NULL) AS unseen_rows, round(sqrt(avg((y - p) ^ 2)), 6) AS rmse,
       round(sqrt(avg((y - mu) ^ 2)), 6) AS baseline_rmse, round(avg(p - y), 6) AS bias FROM forecast GROUP BY 1"""


def test_a_broken_off_run_goes_on_from_the_stored_split(spark, data_root, tmp_path, monkeypatch):
    source, store = os.path.join(data_root, "sf0.001"), str(tmp_path)
    split = model_jobs.period_splits(spark, source, output=f"{store}/split")
    assert split.columns == model_jobs.SPLIT_COLUMNS
    monkeypatch.setattr(model_jobs, "build_splits", None)
    model = model_jobs.forecast_model(spark, source, store)
    fitted = model_jobs.residual_effects(spark, source, split=f"{store}/split").where("period = 'full' and factor = 'weekday'")
    stored = round_doubles(model["weekday"]).select("weekday", "effect").collect()
    assert {r.level: r.effect for r in fitted.collect()} == {r.weekday: r.effect for r in stored}


def test_jobs_score_a_stored_split_as_their_own(spark, data_root, tmp_path):
    source, split = os.path.join(data_root, "sf0.001"), str(tmp_path / "split")
    model_jobs.period_splits(spark, source, output=split)
    for job in (model_jobs.model_comparison, model_jobs.training_mean, model_jobs.knn_prediction_map):
        assert rows_of_spark(job(spark, source, split=split)) == rows_of_spark(job(spark, source))
