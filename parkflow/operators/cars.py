"""Per-car views of the feed: roster, sighting order, conflicts, registry checks, usage,
parking sessions and the trips between them.

All start from sightings (one row per car id in a current row's list). Windows are
partitioned by car and location or by car, whose groups are bounded by the number
of snapshots; global numbering uses day buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators.snapshots import sequence_numbers, sightings, snapshot_times


def roster(seen: DataFrame) -> DataFrame:
    """Every car id of 1 or more with its sighting count and first and last ts."""
    return (
        seen.where(F.col("car_id") >= 1)
        .groupBy("car_id")
        .agg(F.count(F.lit(1)).alias("sightings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def sighting_sequence(seen: DataFrame) -> DataFrame:
    """Each car's sightings numbered in order of ts, row_id and slot."""
    numbered = sequence_numbers(
        seen.select("car_id", "ts", "row_id", "slot", "latitude", "longitude"),
        ["ts", "row_id", "slot"],
        F.to_date("ts"),
        "seq",
        partition_cols=["car_id"],
    )
    return numbered.select("car_id", "seq", "ts", "row_id", "slot", "latitude", "longitude")


def location_conflicts(seen: DataFrame) -> DataFrame:
    """(ts, car) pairs where the car appears at two or more distinct locations."""
    return (
        seen.groupBy("ts", "car_id")
        .agg(F.count_distinct("latitude", "longitude").alias("locations"))
        .where(F.col("locations") >= 2)
    )


def unregistered(seen: DataFrame, registry: DataFrame) -> DataFrame:
    """Cars unknown to the registry, or seen outside their service period.

    Sightings are first counted per (car, ts), which shrinks them before the join
    with the registry.
    """
    per_ts = seen.where(F.col("car_id") >= 1).groupBy("car_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    reg = registry.select(F.col("car_id").alias("_rid"), "in_service_from", "in_service_to").groupBy("_rid").agg(
        F.min("in_service_from").alias("in_service_from"),
        F.max(F.coalesce("in_service_to", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))).alias("_to"),
        F.count(F.lit(1)).alias("_reg"),
    )
    joined = per_ts.join(reg, per_ts["car_id"] == reg["_rid"], "left")
    outside = (F.col("ts") < F.col("in_service_from")) | (F.col("ts") >= F.col("_to"))
    known = F.col("_rid").isNotNull()
    tagged = joined.withColumn(
        "reason", F.when(~known, F.lit("unregistered")).when(outside, F.lit("out_of_service"))
    ).where(F.col("reason").isNotNull())
    return tagged.groupBy("car_id", "reason").agg(
        F.sum("_n").cast("bigint").alias("sightings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def daily_usage(current: DataFrame, seen: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per car and local day, the share of that day's snapshots in which the car was not seen."""
    days = (
        current.select("ts")
        .distinct()
        .groupBy(C.local_day("ts", offset_hours).alias("local_day"))
        .agg(F.count(F.lit(1)).alias("day_snapshots"))
    )
    seen_days = (
        seen.where(F.col("car_id") >= 1)
        .select("car_id", "ts")
        .distinct()
        .groupBy("car_id", C.local_day("ts", offset_hours).alias("local_day"))
        .agg(F.count(F.lit(1)).alias("seen_snapshots"))
    )
    return (
        seen_days.join(F.broadcast(days), "local_day")
        .withColumn("in_use_share", F.lit(1.0) - F.col("seen_snapshots") / F.col("day_snapshots"))
        .select("car_id", "local_day", "seen_snapshots", "day_snapshots", "in_use_share")
    )


def _runs(current: DataFrame, times: DataFrame, day: str, within: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of consecutive snapshots in which a car stands at one location, with their first and last ``snap_idx``.

    Each location's list is compared with its lists in the snapshots before and after, so only the cars that come or
    go are made rows of their own, not every sighting. Lists are compared within a ``day``, whose ends count as coming and
    going, too; runs that meet there are joined, unless they are to stay ``within`` it. ``times`` numbers the snapshots.
    """
    filled = current.where(F.col("cars_list").rlike("[0-9]"))
    lists = filled.select("latitude", "longitude", "ts", F.array_distinct(C.car_ids("cars_list")).alias("cars"))
    lists = lists.join(F.broadcast(times), "ts")  # one row per snapshot
    order = Window.partitionBy("latitude", "longitude", day).orderBy("snap_idx")
    at, none = F.col("snap_idx"), F.array().cast("array<bigint>")
    before = F.when(F.lag("snap_idx").over(order) == at - 1, F.lag("cars").over(order))
    after = F.when(F.lead("snap_idx").over(order) == at + 1, F.lead("cars").over(order))
    kept = ["latitude", "longitude", *within, "ts", "snap_idx"]
    changes = lists.select(*kept, "cars", F.coalesce(before, none).alias("before"), F.coalesce(after, none).alias("after"))

    def marks(other: str, last: bool) -> F.Column:
        return F.transform(F.array_except("cars", other), lambda car: F.struct(car.alias("car_id"), F.lit(last).alias("last")))

    ends = changes.select(*kept, F.inline(F.concat(marks("before", False), marks("after", True))))
    place = ["car_id", "latitude", "longitude", *within]
    run = Window.partitionBy(*place).orderBy("snap_idx", "last")
    opens = ~F.col("last") & ~F.coalesce(F.lag("snap_idx").over(run) == at - 1, F.lit(False))
    runs = ends.withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(run))
    return runs.groupBy(*place, "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.min("snap_idx").alias("_from"), F.max("snap_idx").alias("_to")
    ).drop("_run")


def parking_sessions(current: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Maximal runs of consecutive snapshots in which a car stands at one location.

    Only snapshot order counts: outages do not break runs. ``times`` may be any rows with the same snapshot times that
    are quicker to read, such as :func:`~parkflow.operators.snapshots.placed_rows`.
    """
    numbered = snapshot_times(current if times is None else times).withColumn("_day", F.to_date("ts"))
    snapshots = (F.col("_to") - F.col("_from") + 1).alias("snapshots")
    return _runs(current, numbered, "_day").select("car_id", "latitude", "longitude", "start_ts", "end_ts", snapshots)


def day_runs(current: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Parking sessions cut at midnight: what one local day tells about them, whatever the other days hold.

    ``opens`` and ``closes`` say whether a run begins with the day's first snapshot or ends with its last, so that it may
    belong to a session of the day before or after; :func:`joined_sessions` puts them together.
    """
    in_day = Window.partitionBy("local_day")
    times = current.select("ts").distinct().withColumn("local_day", C.local_day("ts", offset_hours))
    times = times.withColumn("snap_idx", F.row_number().over(in_day.orderBy("ts")))
    runs = _runs(current.drop("local_day"), times, "local_day", ["local_day"])
    last = times.groupBy("local_day").agg(F.max("snap_idx").alias("_last"))
    return runs.join(F.broadcast(last), "local_day").select(
        "car_id",
        "latitude",
        "longitude",
        "local_day",
        "start_ts",
        "end_ts",
        (F.col("_to") - F.col("_from") + 1).cast("bigint").alias("snapshots"),
        (F.col("_from") == 1).alias("opens"),
        (F.col("_to") == F.col("_last")).alias("closes"),
    )


def joined_sessions(runs: DataFrame, days: DataFrame) -> DataFrame:
    """The parking sessions of which ``runs`` are the daily parts; ``days`` lists every local day with snapshots."""
    numbered = days.select("local_day", F.row_number().over(Window.orderBy("local_day")).alias("_day"))  # one row per day
    order = Window.partitionBy("car_id", "latitude", "longitude").orderBy("start_ts")
    goes_on = F.col("opens") & F.lag("closes").over(order) & (F.lag("_day").over(order) == F.col("_day") - 1)
    parts = runs.join(F.broadcast(numbered), "local_day").withColumn("_new", F.when(goes_on, 0).otherwise(1))
    parts = parts.withColumn("_session", F.sum("_new").over(order))
    return parts.groupBy("car_id", "latitude", "longitude", "_session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("snapshots").alias("snapshots")
    ).drop("_session")


def trips(sessions: DataFrame) -> DataFrame:
    """A trip joins each session to the car's next one when the next starts after this one ends."""
    order = Window.partitionBy("car_id").orderBy("start_ts", "latitude", "longitude")
    cells = C.grid_columns()
    nxt = sessions.withColumns(
        {
            "_next_start": F.lead("start_ts").over(order),
            "_next_lat": F.lead("latitude").over(order),
            "_next_lon": F.lead("longitude").over(order),
        }
    )
    dest_key = C.grid_key(C.cell_index("_next_lat"), C.cell_index("_next_lon"))
    return nxt.where(F.col("_next_start") > F.col("end_ts")).select(
        "car_id",
        F.col("end_ts").alias("depart_after"),
        F.col("_next_start").alias("arrive_by"),
        cells["grid_key"].alias("origin_grid_key"),
        dest_key.alias("destination_grid_key"),
    )


def od_matrix(trip_rows: DataFrame) -> DataFrame:
    minutes = F.timestamp_diff("MICROSECOND", F.col("depart_after"), F.col("arrive_by")) / F.lit(6e7)
    return trip_rows.groupBy("origin_grid_key", "destination_grid_key").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(minutes).alias("mean_minutes")
    )


def hour_start(ts_col: F.Column) -> F.Column:
    """A wall-clock timestamp truncated to its hour, independent of the session time zone."""
    return F.make_timestamp_ntz(F.year(ts_col), F.month(ts_col), F.dayofmonth(ts_col), F.hour(ts_col), F.lit(0), F.lit(0))


def cell_hourly_flow(sessions: DataFrame, current: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Arrivals and departures per cell and local clock hour.

    Session starts at the first snapshot of the feed and ends at its last are not
    counted: the car may have been there before or after.
    """
    bounds = current.agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    s = (
        sessions.withColumn("_one", F.lit(1))
        .join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one")
        .withColumn("grid_key", C.grid_columns()["grid_key"])
    )
    arrival = F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("a"), F.lit(0).alias("d"), (F.col("start_ts") != F.col("_first")).alias("seen"))
    departure = F.struct(F.col("end_ts").alias("at"), F.lit(0).alias("a"), F.lit(1).alias("d"), (F.col("end_ts") != F.col("_last")).alias("seen"))
    return (
        s.select("grid_key", F.inline(F.array(arrival, departure)))
        .where("seen")
        .withColumn("hour_start", hour_start(C.local_time("at", offset_hours)))
        .groupBy("grid_key", "hour_start")
        .agg(F.sum("a").cast("bigint").alias("arrivals"), F.sum("d").cast("bigint").alias("departures"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def trip_demand_by_hour(trip_rows: DataFrame, current: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Trips per local weekday and hour of departure, and per day of that weekday."""
    local = C.local_time("depart_after", offset_hours)
    per = trip_rows.groupBy(C.weekday_number(local).alias("weekday"), C.hour_of_day(local).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    days = (
        current.select(C.local_day("ts", offset_hours).alias("d"))
        .distinct()
        .groupBy(F.dayofweek("d").cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return (
        per.join(F.broadcast(days), "weekday", "left")
        .withColumn("trips_per_day", F.col("trips") / F.col("days"))
        .select("weekday", "hour", "trips", "days", "trips_per_day")
    )


def dwell_distribution(sessions: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """How long cars stand, in minutes, per map cell and local hour in which the session starts."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) / F.lit(6e7)
    hour = C.hour_of_day(C.local_time("start_ts", offset_hours))
    stays = sessions.select(C.grid_columns()["grid_key"].alias("grid_key"), hour.alias("hour"), minutes.alias("minutes"))
    stats = stays.groupBy("grid_key", "hour").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("minutes").alias("mean_minutes"),
        F.percentile("minutes", [0.25, 0.5, 0.75, 0.9]).alias("_q"),
        F.max("minutes").alias("max_minutes"),
    )
    names = ["p25_minutes", "median_minutes", "p75_minutes", "p90_minutes"]
    quantiles = [F.get(F.col("_q"), i).alias(name) for i, name in enumerate(names)]
    return stats.select("grid_key", "hour", "sessions", "mean_minutes", *quantiles, "max_minutes")


def rebalancing_need(trip_rows: DataFrame, current: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS, times: DataFrame | None = None) -> DataFrame:
    """Cars expected in a map cell at a local hour, less the trips that start there then on a typical day.

    A snapshot without a row for the cell counts as no cars there. ``times`` is as for :func:`parking_sessions`.
    """
    local = C.local_time("ts", offset_hours)
    hour = C.hour_of_day(local).alias("hour")
    cars = current.groupBy(C.grid_columns()["grid_key"].alias("grid_key"), hour).agg(F.sum(F.coalesce("total_cars", F.lit(0))).alias("cars"))
    times = (current if times is None else times).select("ts").distinct().groupBy(hour).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct(C.local_day("ts", offset_hours)).alias("days")
    )
    departure = C.hour_of_day(C.local_time("depart_after", offset_hours)).alias("hour")
    departures = trip_rows.groupBy(F.col("origin_grid_key").alias("grid_key"), departure).agg(F.count(F.lit(1)).alias("trips"))
    joined = cars.join(F.broadcast(times), "hour").join(departures, ["grid_key", "hour"], "left")
    rates = joined.select(
        "grid_key",
        "hour",
        (F.col("cars") / F.col("snapshots")).alias("expected_cars"),
        (F.coalesce("trips", F.lit(0)) / F.col("days")).alias("trips_per_day"),
    )
    return rates.withColumn("surplus", F.col("expected_cars") - F.col("trips_per_day"))
