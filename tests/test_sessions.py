"""Parking sessions, last positions and what is worked out from them, on rows made up for the tests."""

import datetime as dt

from parkflow.operators import cars, snapshots
from parkflow.plans import feed_jobs, refresh_jobs

START = dt.datetime(2026, 3, 2, 23, 40)


def feed(spark, lists):
    """One location's lists, ten minutes apart, and a second location without cars in the same snapshots."""
    rows = [(2 * i + n, START + dt.timedelta(minutes=10 * i), 32.1, lon, text) for i, text in enumerate(lists) for n, (lon, text) in enumerate([(34.8, text), (34.9, "[]")])]
    return spark.createDataFrame(rows, "row_id long, ts timestamp_ntz, latitude double, longitude double, cars_list string")


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_last_over_midnight_and_end_with_a_snapshot_without_the_car(spark):
    lists = ["[7, 7]", "[7, 9]", "[9, 7]", "[7]", "[x]", "[7]", None]
    found = cars.parking_sessions(feed(spark, lists)).where("longitude = 34.8")
    steps = {(r.car_id, (r.start_ts - START).seconds // 600, (r.end_ts - START).seconds // 600, r.snapshots) for r in found.collect()}
    assert steps == {(7, 0, 3, 4), (9, 1, 2, 2), (7, 5, 5, 1)}


def finds_current_rows(df):
    return plan_of(df).count("row_number() windowspecdefinition(ts#")


def test_sessions_find_the_current_rows_once(spark, odd):
    assert finds_current_rows(feed_jobs.parking_sessions(spark, odd)) == 1


def test_flows_find_the_current_rows_once(spark, odd):
    assert finds_current_rows(feed_jobs.cell_hourly_flow(spark, odd)) == 1


def test_demand_finds_the_current_rows_once(spark, odd):
    assert finds_current_rows(feed_jobs.trip_demand_by_hour(spark, odd)) == 1


def test_rebalancing_finds_the_current_rows_for_trips_and_for_cars(spark, odd):
    assert finds_current_rows(feed_jobs.fleet_rebalancing_need(spark, odd)) == 2


def test_daily_runs_end_at_midnight_and_come_from_changes_of_the_lists(spark):
    found = cars.day_runs(feed(spark, ["[7]", "[7, 9]", "[7]", "[7]", "[x]", "[7]"]), offset_hours=0)
    assert "posexplode" not in plan_of(found)  # no row per sighting
    runs = {(r.car_id, (r.start_ts - START).seconds // 600, (r.end_ts - START).seconds // 600, r.snapshots, r.opens, r.closes) for r in found.collect()}
    assert runs == {(7, 0, 1, 2, True, True), (9, 1, 1, 1, False, True), (7, 2, 3, 2, True, False), (7, 5, 5, 1, False, True)}


def test_equal_lists_of_a_day_are_taken_apart_once(spark):
    rows = feed(spark, ["[7]", "[7, 9]", "[7]", "[0]", "[7, 9]"]).selectExpr("*", "date(ts) AS local_day")
    found = refresh_jobs._cars_seen(rows)
    assert "Aggregate" in plan_of(found).split("Generate", 1)[1]
    assert sorted(r.cars_seen for r in found.collect()) == [2, 2]
