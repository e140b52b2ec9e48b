"""Cleaning and enrichment of the raw parking feed.

The feed re-sends rows (identical copies and corrections) and delivers some rows
late, so the same (ts, latitude, longitude) can occur several times. Every
analysis works on the *current* rows: per key, the latest delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import columns as C

SNAPSHOT_KEY = ["ts", "latitude", "longitude"]


def null_key_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be placed in a snapshot (null ts, latitude or longitude): the quarantine."""
    return raw.where(F.col("ts").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull())


def placed_rows(raw: DataFrame) -> DataFrame:
    """Rows with a full key, re-sent copies included. Their snapshot times are those of the current rows, without the work of finding these."""
    return raw.where(F.col("ts").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def current_rows(raw: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per (ts, latitude, longitude): the latest ingested_at, then the highest row_id.

    Rows with a null key are dropped. The window is partitioned by the full snapshot
    key, whose groups hold only a few re-sent copies, so no task receives a hot group;
    filters on ``ts`` and column pruning pass through it to the scan. Rows that are already
    dealt out by columns that follow from the key (``dealt_by``) are not shuffled again.
    """
    order = Window.partitionBy(*dealt_by, *SNAPSHOT_KEY).orderBy(F.col("ingested_at").desc(), F.col("row_id").desc())
    return placed_rows(raw).withColumn("_version", F.row_number().over(order)).where(F.col("_version") == 1).drop("_version")


def with_local_time(df: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """local_ts, hour, minute and weekday (Sunday = 1) of ts."""
    return df.withColumn("local_ts", C.local_time("ts", offset_hours)).withColumns(
        {
            "hour": C.hour_of_day("local_ts"),
            "minute": C.minute_of_hour("local_ts"),
            "weekday": C.weekday_number("local_ts"),
        }
    )


def with_grid(df: DataFrame) -> DataFrame:
    """grid_lat, grid_lon and grid_key of the row's coordinates (0.001 degree cells)."""
    return df.withColumns(C.grid_columns())


def enrich(current: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Local-time and map-grid features for snapshot rows."""
    out = with_grid(with_local_time(current, offset_hours))
    return out.select(
        "row_id",
        "ts",
        "local_ts",
        "hour",
        "minute",
        "weekday",
        "latitude",
        "longitude",
        "grid_lat",
        "grid_lon",
        "grid_key",
        "total_cars",
        "cars_list",
    )


def with_car_ids(df: DataFrame) -> DataFrame:
    """Adds ``cars``: the ids of cars_list in slot order, repeats kept."""
    return df.withColumn("cars", C.car_ids("cars_list"))


def clean(raw: DataFrame) -> DataFrame:
    """Current rows with their stored columns plus the parsed car ids."""
    return with_car_ids(current_rows(raw)).select(
        "row_id", "ts", "latitude", "longitude", "total_cars", "cars_list", "cars", "ingested_at"
    )


def sightings(rows: DataFrame) -> DataFrame:
    """One row per (row, slot) whose token is a car id; the slot is the token's 1-based position.

    ``posexplode`` keeps the work in one pipelined stage: no join back to a table of
    parsed lists is needed.
    """
    exploded = rows.select("*", F.posexplode(C.list_tokens("cars_list")).alias("_pos", "_token"))
    return (
        exploded.where(C.is_id_token(F.col("_token")))
        .withColumn("slot", (F.col("_pos") + 1).cast("int"))
        .withColumn("car_id", F.col("_token").try_cast("bigint"))
        .where(F.col("car_id").isNotNull())
        .drop("_pos", "_token")
    )


def parse_car_lists(raw: DataFrame) -> DataFrame:
    """Each distinct non-null list text with its ids and token counts.

    The distinct runs before parsing, so each text is parsed once per partition
    group; the partial aggregate removes repeats before the shuffle.
    """
    texts = raw.where(F.col("cars_list").isNotNull()).select("cars_list").distinct()
    tokens = C.list_tokens("cars_list")
    return texts.select(
        "cars_list",
        C.car_ids("cars_list").alias("ids"),
        F.size(tokens).cast("int").alias("n_tokens"),
    ).withColumn("n_ids", F.size("ids").cast("int"))


def snapshot_times(current: DataFrame) -> DataFrame:
    """The distinct snapshot times, each numbered by its position in time order (1-based)."""
    times = current.select("ts").distinct()
    return sequence_numbers(times, ["ts"], F.to_date("ts"), "snap_idx")


def sequence_numbers(
    df: DataFrame,
    order_cols: list[str],
    bucket: Column,
    name: str,
    partition_cols: list[str] | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... in ascending ``order_cols`` (within ``partition_cols``).

    A global (or per-key) window would put every row of a partition in one task.
    Instead rows are numbered within buckets, which run in parallel, and each bucket's
    offset is the running count of the buckets before it, computed on the small
    table of bucket sizes. ``bucket`` must be non-decreasing in ``order_cols``, so a
    bucket is a contiguous run of the order; time is bucketed by day, ranks by value.
    Ties in ``order_cols`` must not occur (add a unique column to break them).
    """
    parts = list(partition_cols or [])
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*parts, "_bucket").orderBy(*order_cols))
    )
    sizes = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (
        local.join(offsets, [*parts, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )
