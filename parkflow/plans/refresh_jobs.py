"""The nightly refresh: new deliveries into the stored feed, and the daily fleet report brought up to date.

``refresh_fleet_report`` keeps its tables under one folder:

* ``snapshots``: history and deliveries, one row per (ts, latitude, longitude), partitioned by local day. Rows from
  deliveries replace those of the history;
* ``days`` and ``runs``: what a day tells by itself, its totals and the parking sessions cut at midnight. Only days that
  received rows are worked out again from their snapshots;
* ``report``: one row per local day. A late file can change trips that began long before it, so sessions and trips are
  put together from the runs of all days, which are a small part of the feed, and days whose figures differ are rewritten;
* ``audit``, ``quarantine`` and ``log`` of the feed loader.

Deliveries are logged last. A run that breaks off is repeated by the next one, which ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators import cars as K
from parkflow.operators import snapshots as S
from parkflow.plans.ingest_jobs import PROVENANCE, SNAPSHOT_COLUMNS, load_feed
from parkflow.session import materialize, read_or_none, scratch_path
from parkflow.sources.tables import read_snapshots

SNAPSHOT_SCHEMA = (
    "ts timestamp_ntz, latitude double, longitude double, total_cars int, cars_list string, "
    "received_at timestamp_ntz, file_id long, line_no long, local_day date"
)
DAY_SCHEMA = "snapshots long, mean_available double, cars_seen long, local_day date"
RUN_SCHEMA = (
    "car_id long, latitude double, longitude double, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "snapshots long, opens boolean, closes boolean, local_day date"
)
REPORT_SCHEMA = "snapshots long, mean_available double, cars_seen long, trips long, local_day date"


def _replace_days(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of what the table holds for their local days; other days stay as they are."""
    rows.hint("rebalance", "local_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("local_day").parquet(path)


def _cars_seen(rows: DataFrame) -> DataFrame:
    """The distinct cars per local day. Parked cars repeat their lists, so each text of a day is taken apart once."""
    lists = rows.select("local_day", "cars_list").distinct()
    return S.sightings(lists).where("car_id >= 1").groupBy("local_day").agg(F.count_distinct("car_id").alias("cars_seen"))


def _refresh_days(spark: SparkSession, root: str, changed: DataFrame | None = None) -> None:
    """Work out ``days`` and ``runs`` again for the changed days (all without ``changed``), then the report."""
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{root}/snapshots")
    if changed is not None:
        rows = rows.join(F.broadcast(changed), "local_day", "left_semi")  # days, not rows: reads their partitions only
    per_snapshot = rows.groupBy("local_day", "ts").agg(F.sum("total_cars").alias("cars"))
    totals = per_snapshot.groupBy("local_day").agg(F.count(F.lit(1)).alias("snapshots"), F.avg("cars").alias("mean_available"))
    days = materialize(totals.join(_cars_seen(rows), "local_day", "left").fillna(0, ["cars_seen"]))
    # A row without a car for each day, so that a day that has lost its last car is replaced as well.
    _replace_days(K.day_runs(rows).unionByName(days.select("local_day"), allowMissingColumns=True), f"{root}/runs")
    _replace_days(days, f"{root}/days")
    _refresh_report(spark, root)


def _refresh_report(spark: SparkSession, root: str) -> None:
    days = spark.read.schema(DAY_SCHEMA).parquet(f"{root}/days")
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs").where("car_id is not null")
    trips = K.trips(K.joined_sessions(runs, days)).groupBy(C.local_day("depart_after").alias("local_day")).agg(F.count(F.lit(1)).alias("trips"))
    report = days.join(trips, "local_day", "left").fillna(0, ["trips"]).select("snapshots", "mean_available", "cars_seen", "trips", "local_day")
    stored = read_or_none(spark, f"{root}/report", REPORT_SCHEMA)
    if stored is not None:
        report = report.exceptAll(stored)
    _replace_days(materialize(report), f"{root}/report")


def refresh_fleet_report(spark: SparkSession, source_dir: str, root: str) -> dict[str, int]:
    """Merge the deliveries not loaded yet into the tables under ``root`` and refresh the report; returns the loader's counts.

    The first run starts from the stored history. Its last step is the report, without which it counts as not done.
    """
    if read_or_none(spark, f"{root}/report", REPORT_SCHEMA) is None:
        history = S.current_rows(read_snapshots(spark, source_dir)).select(*SNAPSHOT_COLUMNS)
        # Rows of the history have no delivery, which counts as older than any.
        types = {"received_at": "timestamp_ntz", "file_id": "long", "line_no": "long"}
        history = history.select("*", *(F.lit(None).cast(types[c]).alias(c) for c in PROVENANCE), C.local_day("ts").alias("local_day"))
        _replace_days(history, f"{root}/snapshots")
        _refresh_days(spark, root)
    tables = {name: f"{root}/{name}" for name in ("audit", "quarantine", "log")}
    return load_feed(spark, source_dir, f"{root}/snapshots", then=lambda changed: _refresh_days(spark, root, changed), **tables)


def nightly_feed_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The daily fleet report after a refresh: snapshots, mean cars available, cars seen and trips per local day.

    ``root`` is the folder that keeps the tables between runs; without it the run starts afresh in the shared folder.
    """
    root = root or scratch_path(spark, "fleet-report")
    refresh_fleet_report(spark, source_dir, root)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/report").select("local_day", "snapshots", "mean_available", "cars_seen", "trips")
