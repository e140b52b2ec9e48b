"""Availability and utilization of the fleet over time and place.

A snapshot is the set of current rows sharing one ``ts``; its availability is the
sum of the cars parked at its locations. Aggregations by snapshot use partial
(map-side) aggregation, so a snapshot with very many locations never reaches a
single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators.snapshots import with_local_time


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row table (a global aggregate) to every row.

    The one-row side is broadcast through an equi-join on a constant key, so the
    large side is not shuffled and no nested-loop join is planned.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )


def availability_series(current: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Cars parked per snapshot, with local hour, minute, weekday and weekday name."""
    per_ts = current.groupBy("ts").agg(F.sum("total_cars").cast("bigint").alias("cars_available"))
    out = with_local_time(per_ts, offset_hours).withColumn("weekday_name", C.weekday_name("weekday"))
    return out.select("ts", "local_ts", "hour", "minute", "weekday", "weekday_name", "cars_available")


def fleet_size(series: DataFrame) -> DataFrame:
    """One row: the largest snapshot availability and the earliest ts that reaches it."""
    known = series.where(F.col("cars_available").isNotNull())
    return known.agg(
        F.max("cars_available").cast("bigint").alias("fleet_size"),
        F.min_by("ts", F.struct((-F.col("cars_available")).alias("a"), F.col("ts").alias("t"))).alias("peak_ts"),
    )


def utilization(series: DataFrame, fleet: DataFrame | None = None) -> DataFrame:
    """Per snapshot: cars available, fleet size and 1 - available / fleet.

    ``fleet`` is a one-row table with ``fleet_size``; by default the largest
    snapshot total. Utilization is null when availability is null or the fleet is 0.
    """
    if fleet is None:
        fleet = fleet_size(series)
    joined = attach_one_row(series, fleet.select("fleet_size"))
    return joined.withColumn(
        "utilization",
        F.lit(1.0) - F.try_divide(F.col("cars_available").cast("double"), F.col("fleet_size").cast("double")),
    ).withColumn(
        "utilization", F.when(F.col("fleet_size") == 0, F.lit(None).cast("double")).otherwise(F.col("utilization"))
    )


def utilization_range(util: DataFrame) -> DataFrame:
    known = util.where(F.col("cars_available").isNotNull())
    return known.agg(
        F.min("utilization").alias("min_utilization"), F.max("utilization").alias("max_utilization")
    )


def availability_by_hour(series: DataFrame) -> DataFrame:
    """Sum of snapshot availabilities per local hour, and the number of snapshots."""
    return series.groupBy("hour").agg(
        F.sum("cars_available").cast("bigint").alias("cars_available"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def daily_summary(util: DataFrame) -> DataFrame:
    """Per local day: snapshots, min / mean / max availability, and peak utilization."""
    return (
        util.withColumn("local_day", F.to_date("local_ts"))
        .groupBy("local_day")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("cars_available").cast("bigint").alias("min_available"),
            F.avg("cars_available").alias("mean_available"),
            F.max("cars_available").cast("bigint").alias("max_available"),
            F.max("utilization").alias("max_utilization"),
        )
    )


def weekday_hour_utilization(util: DataFrame) -> DataFrame:
    known = util.where(F.col("utilization").isNotNull())
    return (
        known.withColumns({"weekday": C.weekday_number("local_ts"), "hour": C.hour_of_day("local_ts")})
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("snapshots"), F.avg("utilization").alias("mean_utilization"))
    )


def approx_weekday_quantiles(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of snapshot availability per weekday, in one pass.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does not grow
    with the number of snapshots of a weekday; the rank error is at most 1/accuracy.
    """
    known = series.where(F.col("cars_available").isNotNull())
    q = F.percentile_approx("cars_available", [0.25, 0.5, 0.75], accuracy)
    return (
        known.groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "weekday",
            "n",
            F.get("_q", 0).cast("bigint").alias("p25"),
            F.get("_q", 1).cast("bigint").alias("p50"),
            F.get("_q", 2).cast("bigint").alias("p75"),
        )
    )


def area_availability(current: DataFrame, areas: DataFrame) -> DataFrame:
    """Cars available per (area, snapshot), zeros included; areas may overlap.

    Rows are first summed per (ts, location) (a no-op on current rows, but it lets
    the area match run on locations), then each distinct location is matched to the
    areas whose box holds it. The area table is a small fixed list and is broadcast;
    the match is a range condition on the broadcast side.
    """
    per_loc = current.groupBy("ts", "latitude", "longitude").agg(F.sum("total_cars").alias("cars"))
    locations = per_loc.select("latitude", "longitude").distinct()
    box = F.broadcast(areas.select("area_id", "lat_min", "lat_max", "lon_min", "lon_max"))
    located = locations.join(
        box,
        F.col("latitude").between(F.col("lat_min"), F.col("lat_max"))
        & F.col("longitude").between(F.col("lon_min"), F.col("lon_max")),
    ).select("latitude", "longitude", "area_id")
    sums = (
        per_loc.join(located, ["latitude", "longitude"])
        .groupBy("area_id", "ts")
        .agg(F.sum("cars").cast("bigint").alias("cars_available"))
    )
    grid = attach_area_ids(current.select("ts").distinct(), areas)
    return (
        grid.join(sums, ["area_id", "ts"], "left")
        .withColumn("cars_available", F.coalesce(F.col("cars_available"), F.lit(0)).cast("bigint"))
        .select("area_id", "ts", "cars_available")
    )


def attach_area_ids(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Every row of ``df`` once per area id (the area table is small and broadcast)."""
    ids = F.broadcast(areas.select("area_id").withColumn("_one", F.lit(1)))
    return df.withColumn("_one", F.lit(1)).join(ids, "_one").drop("_one")


def utilization_known_fleet(series: DataFrame, registry: DataFrame) -> DataFrame:
    """Utilization against the cars registered and in service at each snapshot.

    The number in service at time t is (cars started at or before t) minus (cars
    ended at or before t): two running counts over the registry's change points,
    matched to snapshots by an as-of lookup on the sorted change table. The change
    table has at most two rows per registered car.
    """
    starts = registry.select(F.col("in_service_from").alias("at"), F.lit(1).alias("delta"))
    ends = registry.where(F.col("in_service_to").isNotNull()).select(
        F.col("in_service_to").alias("at"), F.lit(-1).alias("delta")
    )
    changes = starts.unionByName(ends).groupBy("at").agg(F.sum("delta").alias("delta"))
    times = series.select("ts").distinct()
    # A snapshot sees every change at or before its ts; sum the deltas per snapshot
    # with a range join bucketed by day would need the day of every change, so use
    # the running total per change point and pick the last one at or before ts.
    from parkflow.operators.asof import asof_running_total

    in_service = asof_running_total(times, "ts", changes, "at", "delta", "in_service")
    out = series.join(in_service, "ts", "left").withColumn(
        "in_service", F.coalesce(F.col("in_service"), F.lit(0)).cast("bigint")
    )
    return out.withColumn(
        "utilization",
        F.lit(1.0) - F.try_divide(F.col("cars_available").cast("double"), F.col("in_service").cast("double")),
    ).select("ts", "cars_available", "in_service", "utilization")


def snapshot_completeness(current: DataFrame) -> DataFrame:
    """Per snapshot, locations reported and known locations missing from it."""
    reported = current.groupBy("ts").agg(F.count_distinct("latitude", "longitude").alias("reported"))
    known = current.select("latitude", "longitude").distinct().agg(F.count(F.lit(1)).alias("known"))
    return attach_one_row(reported, known).select(
        "ts", "reported", (F.col("known") - F.col("reported")).alias("missing")
    )


def spot_occupancy(current: DataFrame) -> DataFrame:
    """Per location: snapshots, snapshots with cars, their share, and mean cars."""
    return (
        current.groupBy("latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_if(F.col("total_cars") >= 1).alias("occupied"),
            F.avg("total_cars").alias("mean_cars"),
        )
        .withColumn("occupancy", F.col("occupied") / F.col("snapshots"))
        .select("latitude", "longitude", "snapshots", "occupied", "occupancy", "mean_cars")
    )
