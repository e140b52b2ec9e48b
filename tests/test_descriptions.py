"""The table overview and the approximate reports against exact answers in plain Python."""

import math
import os
from collections import defaultdict

import pytest

from parkflow.operators import profiling
from parkflow.plans import availability_jobs as A
from parkflow.plans import feed_jobs as FJ


def test_overview_of_a_built_table(spark):
    rows = spark.createDataFrame([(3, "c", None), (1, None, 0.5), (2, "b", None), (None, "z", 9.0)], "row_id long, name string, `odd name` double")
    found = [tuple(r) for r in profiling.overview(rows, "row_id", 2).orderBy("position").collect()]
    assert found == [
        (1, "row_id", "bigint", 4, 3, "1, 2"),
        (2, "name", "string", 4, 3, "NULL, b"),
        (3, "odd name", "double", 4, 2, "0.5, NULL"),
    ]


def test_overview_covers_every_column_of_the_feed(spark, data_root):
    source = os.path.join(data_root, "odd")
    raw = spark.read.parquet(f"{source}/parking_snapshots.parquet")
    found = FJ.snapshot_overview(spark, source).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in found] == raw.dtypes
    assert [r.non_null for r in found] == [raw.where(f"{c} is not null").count() for c in raw.columns]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quartile_estimates_are_close_in_rank(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    values = defaultdict(list)
    for r in A.availability_series(spark, source).where("cars_available is not null").collect():
        values[(r.ts.weekday() + 1) % 7 + 1 if r.ts.hour < 22 else (r.ts.weekday() + 2) % 7 + 1].append(r.cars_available)
    found = {r.weekday: r for r in A.approx_availability_quantiles(spark, source).collect()}
    assert set(found) == set(values)
    for weekday, ordered in ((w, sorted(v)) for w, v in values.items()):
        n = len(ordered)
        assert found[weekday].n == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            places = [i for i, v in enumerate(ordered, start=1) if v == found[weekday][name]]
            assert min(abs(i - math.ceil(p * n)) for i in places) <= 0.01 * n
