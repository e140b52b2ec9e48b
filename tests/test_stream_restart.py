"""The snapshot stream when it starts without usable rows, is stopped and started again, and gets a batch twice."""

import datetime as dt

from parkflow.sources.tables import SNAPSHOT_SCHEMA
from parkflow.streaming import jobs


def arrive(spark, landing, *rows):
    """Write made-up feed rows (row_id, minute, latitude, cars, ids) as one arriving file."""
    at = dt.datetime(2026, 3, 10, 9)
    full = [(i, None if m is None else at + dt.timedelta(minutes=m), lat, 34.78, cars, ids, at + dt.timedelta(days=1, minutes=i)) for i, m, lat, cars, ids in rows]
    spark.createDataFrame(full, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_empty_start_restart_and_replay(spark, tmp_path):
    landing, tables = str(tmp_path / "landing"), jobs.StreamTables(str(tmp_path / "tables"))
    results = (jobs.current_snapshots, jobs.snapshot_availability, jobs.cell_hour_inventory, jobs.car_last_position)
    arrive(spark, landing, (1, None, 32.07, 1, "[1]"), (2, 5, None, 1, "[1]"))
    jobs.run_until_caught_up(spark, landing, tables)
    assert [result(spark, tables).collect() for result in results] == [[], [], [], []]
    assert jobs.null_key_rows(spark, tables).count() == 2

    arrive(spark, landing, (3, 0, 32.07, 2, "[1, 2]"), (4, 30, 32.08, 1, "[1]"))
    jobs.run_until_caught_up(spark, landing, tables)  # started again
    arrive(spark, landing, (5, 30, 32.08, 0, "[]"))  # a correction of the last row
    jobs.run_until_caught_up(spark, landing, tables)
    ended = [sorted(map(tuple, result(spark, tables).collect())) for result in results]
    assert [r[0] for r in ended[0]] == [3, 5]
    assert [r[1] for r in ended[1]] == [2, 0]
    assert [r[2] for r in ended[2]] == [2]
    assert [(r[0], r[2]) for r in ended[3]] == [(1, 32.07), (2, 32.07)]

    for number in (1, 2):  # batches that were handled before come again
        jobs.apply_batch(spark.read.schema(SNAPSHOT_SCHEMA).parquet(landing).where(f"row_id in ({number * 2 + 1}, 4)"), number, tables)
    assert [sorted(map(tuple, result(spark, tables).collect())) for result in results] == ended


def test_whole_rows_are_shuffled_once_per_batch(spark, tmp_path, monkeypatch):
    """New rows and stored ones are merged and written after one shuffle, and car lists are reduced before they are shuffled."""
    landing, tables = str(tmp_path / "landing"), jobs.StreamTables(str(tmp_path / "tables"))
    plans, write = [], jobs._overwrite_partitions

    def noted(df, path, *more):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString() if path == tables.clean else "")
        write(df, path, *more)

    monkeypatch.setattr(jobs, "_overwrite_partitions", noted)
    # A car that is listed at two places at its last time, and at one of them earlier, too.
    arrive(spark, landing, (1, 0, 32.08, 1, "[7]"), (2, 9, 32.08, 1, "[7]"), (3, 9, 32.07, 1, "[7, 0]"))
    for number in (0, 1):
        jobs.apply_batch(spark.read.schema(SNAPSHOT_SCHEMA).parquet(landing), number, tables)
    merges = [plan for plan in plans if plan]
    assert len(merges) == 2
    assert all(plan.count("Repartition") == 1 and "Window" in plan.split("Repartition")[0] for plan in merges)
    assert [(r.latitude, r.locations_at_last) for r in jobs.car_last_position(spark, tables).collect()] == [(32.07, 2)]
    assert sorted(r.inventory for r in jobs.cell_hour_inventory(spark, tables).collect()) == [1, 2]


def test_equal_lists_of_a_place_are_taken_apart_once_an_hour(spark):
    at = dt.datetime(2026, 3, 10, 9)
    # Made-up rows: a place that repeats its list, changes it once, and has the first one again in the next hour.
    lists = [(0, "[1, 2]"), (10, "[1, 2]"), (20, "[2]"), (30, "[1, 2]"), (40, "[2]"), (70, "[1, 2]")]
    rows = [(i, at + dt.timedelta(minutes=m), 32.07, 34.78, 1, ids, at) for i, (m, ids) in enumerate(lists)]
    places = jobs.car_places_of(spark.createDataFrame(rows, SNAPSHOT_SCHEMA).withColumn(jobs.HOUR, jobs.hour_partition()))
    assert "Aggregate" in places._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)[1]
    found = sorted((r[jobs.HOUR], r.car_id, r.last_ts.hour * 60 + r.last_ts.minute - 540) for r in places.collect())
    assert found == [("2026-03-10-09", 1, 30), ("2026-03-10-09", 2, 40), ("2026-03-10-10", 1, 70), ("2026-03-10-10", 2, 70)]


def test_hours_are_written_as_text_once_an_hour(spark, tmp_path, monkeypatch):
    """Rows find their hour's text and its number of files in a table of the hours, also if an hour needs several files."""
    landing, tables = str(tmp_path / "landing"), jobs.StreamTables(str(tmp_path / "tables"))
    plans, write = [], jobs._overwrite_partitions

    def noted(df, path, *more):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString() if path == tables.clean else "")
        write(df, path, *more)

    monkeypatch.setattr(jobs, "_overwrite_partitions", noted)
    monkeypatch.setattr(jobs, "CLEAN_ROWS_PER_FILE", 2)
    arrive(spark, landing, *((i, i % 7 * 20, 32 + i / 100, 1, "[1]") for i in range(20)))
    for number in (0, 1):
        jobs.apply_batch(spark.read.schema(SNAPSHOT_SCHEMA).parquet(landing), number, tables)
    assert not any("date_format" in plan for plan in plans)
    assert sorted(r.row_id for r in jobs.current_snapshots(spark, tables).collect()) == list(range(20))
