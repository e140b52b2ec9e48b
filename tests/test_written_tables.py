"""Jobs that store a table: what is read back equals what they return, also after a second run."""

import os

import pytest

from parkflow.plans import availability_jobs as A
from parkflow.plans import feed_jobs as FJ
from parkflow.plans import model_jobs as M

from helpers import rows_of_spark

STORED = [
    A.clean_snapshots,
    A.enrich_snapshots,
    A.utilization_series,
    A.daily_grid_inventory,
    A.hourly_frames,
    FJ.parking_sessions,
    M.period_splits,
    M.availability_forecast_grid,
    M.model_comparison,
]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", STORED, ids=lambda job: job.__name__)
def test_stored_table_equals_the_result(spark, small, tmp_path, job):
    path = str(tmp_path / "table")
    for _ in range(2):
        returned = job(spark, small, output=path)
    want = rows_of_spark(returned)
    assert want and rows_of_spark(spark.read.parquet(path).select(*returned.columns)) == want


def test_quarantined_rows(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{source}/parking_snapshots.parquet")
    unplaced, mismatched = str(tmp_path / "unplaced"), str(tmp_path / "mismatched")
    for _ in range(2):
        A.clean_snapshots(spark, source, quarantine=unplaced)
        found = FJ.list_count_mismatch(spark, source, quarantine=mismatched)
    assert spark.read.parquet(unplaced).count() == raw.where("ts is null or latitude is null or longitude is null").count() > 0
    assert rows_of_spark(spark.read.parquet(mismatched).select(*found.columns)) == rows_of_spark(found)
