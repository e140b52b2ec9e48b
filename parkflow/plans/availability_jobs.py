"""Jobs over the stored feed: cleaning, enrichment, availability, utilization and cell inventory.

Every job takes the folder that holds the tables, reads what it needs, and returns
a DataFrame; jobs that produce a table also accept an ``output`` path to write to.
Doubles are rounded to six places (``decimals``) so reports compare stably.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators import availability as A
from parkflow.operators import grid as G
from parkflow.operators import snapshots as S
from parkflow.plans import sql_parts as Q
from parkflow.session import round_doubles
from parkflow.sources.tables import read_areas, read_registry, read_snapshots

DEFAULT_DAY = _dt.date(2026, 3, 14)


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.current_rows(read_snapshots(spark, source_dir))


def write_by_local_day(df: DataFrame, output: str, ts_col: str = "ts") -> None:
    """Write a table partitioned by local day; a rerun replaces the days it writes.

    Dynamic partition overwrite replaces only the partitions present in ``df``, so
    re-running a day never duplicates it and leaves other days alone.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            df.withColumn("local_day", C.local_day(ts_col))
            .hint("rebalance", "local_day")  # a large day is split over several tasks
            .write.mode("overwrite")
            .partitionBy("local_day")
            .parquet(output)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


# --- cleaning -----------------------------------------------------------------------------


def clean_snapshots(spark: SparkSession, source_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Current rows with parsed car ids; null-key rows go to the quarantine table."""
    raw = read_snapshots(spark, source_dir)
    out = S.clean(raw)
    if quarantine:
        S.null_key_rows(raw).write.mode("overwrite").parquet(quarantine)
    if output:
        write_by_local_day(out, output)
    return out


def enrich_snapshots(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    out = S.enrich(_current(spark, source_dir))
    if output:
        write_by_local_day(out, output)
    return out


def parse_car_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.parse_car_lists(read_snapshots(spark, source_dir))


def car_sightings(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = S.with_grid(S.with_local_time(_current(spark, source_dir)))
    return S.sightings(rows).select(
        "row_id", "slot", "car_id", "ts", "local_ts", "hour", "latitude", "longitude", "grid_key"
    )


CLEAN_SNAPSHOTS_SQL = f"""
WITH {Q.CURRENT_ROWS}
SELECT row_id, ts, latitude, longitude, total_cars, cars_list, {Q.ids()} AS cars, ingested_at
FROM current_rows"""

ENRICH_SNAPSHOTS_SQL = f"""
WITH {Q.CURRENT_ROWS}
SELECT row_id, ts, {Q.LOCAL} AS local_ts, hour({Q.LOCAL})::INT AS hour, minute({Q.LOCAL})::INT AS minute,
       (dayofweek({Q.LOCAL}) + 1)::INT AS weekday, latitude, longitude,
       lat_i / 1000.0 AS grid_lat, lon_i / 1000.0 AS grid_lon, lat_i * 10000000 + lon_i * 10 AS grid_key,
       total_cars, cars_list
FROM (SELECT *, {Q.GRID} FROM current_rows)"""

PARSE_CAR_LISTS_SQL = f"""
SELECT cars_list, {Q.ids()} AS ids, len({Q.tokens()})::INT AS n_tokens, len({Q.ids()})::INT AS n_ids
FROM (SELECT DISTINCT cars_list FROM parking_snapshots WHERE cars_list IS NOT NULL)"""

CAR_SIGHTINGS_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}
SELECT row_id, slot::INT AS slot, car_id, ts, {Q.LOCAL} AS local_ts, hour({Q.LOCAL})::INT AS hour,
       latitude, longitude,
       floor(latitude * 1000 + 0.5)::BIGINT * 10000000 + floor(longitude * 1000 + 0.5)::BIGINT * 10 AS grid_key
FROM sightings"""


# --- availability and utilization ---------------------------------------------------------


def availability_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.availability_series(_current(spark, source_dir))


def availability_one_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    rows = G.day_rows(_current(spark, source_dir), day)
    return A.availability_series(rows).select("ts", "local_ts", "hour", "minute", "cars_available")


def fleet_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.fleet_size(A.availability_series(_current(spark, source_dir)))


def utilization_series(spark: SparkSession, source_dir: str, output: str | None = None, decimals: int | None = 6) -> DataFrame:
    """The availability job end to end: snapshot totals, fleet estimate and utilization."""
    util = A.utilization(A.availability_series(_current(spark, source_dir)))
    out = util.select("ts", "local_ts", "cars_available", "fleet_size", "utilization")
    if output:
        out.write.mode("overwrite").parquet(output)
    return round_doubles(out, decimals)


def utilization_range(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    util = A.utilization(A.availability_series(_current(spark, source_dir)))
    return round_doubles(A.utilization_range(util), decimals)


def availability_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.availability_by_hour(A.availability_series(_current(spark, source_dir)))


def daily_availability_summary(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    util = A.utilization(A.availability_series(_current(spark, source_dir)))
    return round_doubles(A.daily_summary(util), decimals)


def weekday_hour_utilization(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    util = A.utilization(A.availability_series(_current(spark, source_dir)))
    return round_doubles(A.weekday_hour_utilization(util), decimals)


def approx_availability_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_weekday_quantiles(A.availability_series(_current(spark, source_dir)))


def area_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.area_availability(_current(spark, source_dir), read_areas(spark, source_dir))


def utilization_known_fleet(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    series = A.availability_series(_current(spark, source_dir))
    return round_doubles(A.utilization_known_fleet(series, read_registry(spark, source_dir)), decimals)


def snapshot_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.snapshot_completeness(_current(spark, source_dir))


def spot_occupancy(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    return round_doubles(A.spot_occupancy(_current(spark, source_dir)), decimals)


AVAILABILITY_SERIES_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}
SELECT ts, {Q.LOCAL} AS local_ts, hour({Q.LOCAL})::INT AS hour, minute({Q.LOCAL})::INT AS minute,
       (dayofweek({Q.LOCAL}) + 1)::INT AS weekday, dayname({Q.LOCAL}) AS weekday_name, cars_available
FROM series"""

AVAILABILITY_ONE_DAY_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}
SELECT ts, {Q.LOCAL} AS local_ts, hour({Q.LOCAL})::INT AS hour, minute({Q.LOCAL})::INT AS minute, cars_available
FROM series WHERE CAST({Q.LOCAL} AS DATE) = DATE '2026-03-14'"""

FLEET_SIZE_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}
SELECT max(cars_available)::BIGINT AS fleet_size,
       min(ts) FILTER (WHERE cars_available = (SELECT max(cars_available) FROM series)) AS peak_ts
FROM series"""

UTILIZATION_SERIES_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}, {Q.UTILIZATION}
SELECT ts, local_ts, cars_available, fleet_size, round(utilization, 6) AS utilization FROM util"""

UTILIZATION_RANGE_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}, {Q.UTILIZATION}
SELECT round(min(utilization), 6) AS min_utilization, round(max(utilization), 6) AS max_utilization
FROM util WHERE cars_available IS NOT NULL"""

AVAILABILITY_BY_HOUR_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}
SELECT hour({Q.LOCAL})::INT AS hour, sum(cars_available)::BIGINT AS cars_available, count(*) AS snapshots
FROM series GROUP BY 1"""

DAILY_AVAILABILITY_SUMMARY_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}, {Q.UTILIZATION}
SELECT CAST(local_ts AS DATE) AS local_day, count(*) AS snapshots, min(cars_available)::BIGINT AS min_available,
       round(avg(cars_available), 6) AS mean_available, max(cars_available)::BIGINT AS max_available,
       round(max(utilization), 6) AS max_utilization
FROM util GROUP BY 1"""

WEEKDAY_HOUR_UTILIZATION_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}, {Q.UTILIZATION}
SELECT (dayofweek(local_ts) + 1)::INT AS weekday, hour(local_ts)::INT AS hour, count(*) AS snapshots,
       round(avg(utilization), 6) AS mean_utilization
FROM util WHERE utilization IS NOT NULL GROUP BY 1, 2"""

AREA_AVAILABILITY_SQL = f"""
WITH {Q.CURRENT_ROWS}
SELECT a.area_id, t.ts,
       coalesce((SELECT sum(c.total_cars) FROM current_rows c
                 WHERE c.ts = t.ts AND c.latitude BETWEEN a.lat_min AND a.lat_max
                   AND c.longitude BETWEEN a.lon_min AND a.lon_max), 0)::BIGINT AS cars_available
FROM map_areas a, (SELECT DISTINCT ts FROM current_rows) t"""

UTILIZATION_KNOWN_FLEET_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SERIES}
SELECT s.ts, s.cars_available, count(r.car_id) AS in_service,
       round(CASE WHEN count(r.car_id) = 0 THEN NULL ELSE 1 - s.cars_available / count(r.car_id) END, 6) AS utilization
FROM series s LEFT JOIN fleet_registry r
  ON r.in_service_from <= s.ts AND (r.in_service_to IS NULL OR s.ts < r.in_service_to)
GROUP BY s.ts, s.cars_available"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH {Q.CURRENT_ROWS}
SELECT ts, count(DISTINCT (latitude, longitude)) AS reported,
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude FROM current_rows))
         - count(DISTINCT (latitude, longitude)) AS missing
FROM current_rows GROUP BY ts"""

SPOT_OCCUPANCY_SQL = f"""
WITH {Q.CURRENT_ROWS}
SELECT latitude, longitude, count(*) AS snapshots, count(*) FILTER (WHERE total_cars >= 1) AS occupied,
       round(count(*) FILTER (WHERE total_cars >= 1) / count(*), 6) AS occupancy, round(avg(total_cars), 6) AS mean_cars
FROM current_rows GROUP BY 1, 2"""


# --- cell inventory -----------------------------------------------------------------------


def daily_grid_inventory(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, output: str | None = None) -> DataFrame:
    """For one local day, distinct cars per map cell per local hour."""
    out = G.grid_hour_inventory(G.day_rows(_current(spark, source_dir), day)).select(
        "grid_lat", "grid_lon", "grid_key", "hour", "inventory"
    )
    if output:
        out.write.mode("overwrite").parquet(output)
    return out


def grid_totals(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return G.grid_totals(G.day_rows(_current(spark, source_dir), day)).select(
        "grid_key", "grid_lat", "grid_lon", "cars_available"
    )


def grid_ranking(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    totals = G.grid_totals(G.day_rows(_current(spark, source_dir), day))
    return G.grid_ranking(totals).select("grid_key", "cars_available", "rank")


def hourly_frames(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, output: str | None = None) -> DataFrame:
    """One frame per local hour of one day's cell inventory; ``output`` gets one folder per hour."""
    out = G.hourly_frames(G.grid_hour_inventory(G.day_rows(_current(spark, source_dir), day)))
    if output:
        out.repartition("hour").write.mode("overwrite").partitionBy("hour").parquet(output)
    return out


def inventory_in_area(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, area_name: str = "city") -> DataFrame:
    inv = G.grid_hour_inventory(G.day_rows(_current(spark, source_dir), day))
    return G.inventory_in_area(inv, read_areas(spark, source_dir), area_name)


def cell_hour_weekday_profile(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    return round_doubles(G.cell_hour_weekday_profile(_current(spark, source_dir)), decimals)


def approx_distinct_cars_by_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.approx_distinct_cars_by_cell(_current(spark, source_dir))


def grid_rank_size_fit(spark: SparkSession, source_dir: str, day=DEFAULT_DAY, decimals: int | None = 6) -> DataFrame:
    totals = G.grid_totals(G.day_rows(_current(spark, source_dir), day))
    return round_doubles(G.rank_size_fit(G.grid_ranking(totals)), decimals)


_DAY_ROWS = f"""
day_rows AS (
    SELECT *, {Q.GRID}, hour({Q.LOCAL})::INT AS hour FROM current_rows
    WHERE CAST({Q.LOCAL} AS DATE) = DATE '2026-03-14'
)"""

_DAY_SIGHTINGS = f"""
day_sightings AS (
    SELECT lat_i, lon_i, hour, TRY_CAST(token AS BIGINT) AS car_id FROM (
        SELECT *, unnest({Q.tokens()}) AS token FROM day_rows
    ) WHERE regexp_full_match(token, '[0-9]+')
)"""

DAILY_GRID_INVENTORY_SQL = f"""
WITH {Q.CURRENT_ROWS}, {_DAY_ROWS}, {_DAY_SIGHTINGS}
SELECT lat_i / 1000.0 AS grid_lat, lon_i / 1000.0 AS grid_lon, lat_i * 10000000 + lon_i * 10 AS grid_key,
       hour, count(DISTINCT car_id) AS inventory
FROM day_sightings GROUP BY lat_i, lon_i, hour"""

GRID_TOTALS_SQL = f"""
WITH {Q.CURRENT_ROWS}, {_DAY_ROWS}
SELECT lat_i * 10000000 + lon_i * 10 AS grid_key, lat_i / 1000.0 AS grid_lat, lon_i / 1000.0 AS grid_lon,
       coalesce(sum(total_cars), 0)::BIGINT AS cars_available
FROM day_rows GROUP BY lat_i, lon_i"""

GRID_RANKING_SQL = f"""
WITH {Q.CURRENT_ROWS}, {_DAY_ROWS},
totals AS (SELECT lat_i * 10000000 + lon_i * 10 AS grid_key, coalesce(sum(total_cars), 0)::BIGINT AS cars_available
           FROM day_rows GROUP BY lat_i, lon_i)
SELECT grid_key, cars_available, row_number() OVER (ORDER BY cars_available DESC, grid_key)::INT AS rank FROM totals"""

HOURLY_FRAMES_SQL = f"""
WITH {Q.CURRENT_ROWS}, {_DAY_ROWS}, {_DAY_SIGHTINGS},
inv AS (SELECT lat_i, lon_i, hour, count(DISTINCT car_id) AS inventory FROM day_sightings GROUP BY 1, 2, 3)
SELECT dense_rank() OVER (ORDER BY hour)::INT AS frame, hour, lat_i * 10000000 + lon_i * 10 AS grid_key,
       lat_i / 1000.0 AS grid_lat, lon_i / 1000.0 AS grid_lon, inventory
FROM inv"""

INVENTORY_IN_AREA_SQL = f"""
WITH {Q.CURRENT_ROWS}, {_DAY_ROWS}, {_DAY_SIGHTINGS},
inv AS (SELECT lat_i / 1000.0 AS grid_lat, lon_i / 1000.0 AS grid_lon, lat_i * 10000000 + lon_i * 10 AS grid_key,
               hour, count(DISTINCT car_id) AS inventory FROM day_sightings GROUP BY lat_i, lon_i, hour)
SELECT a.area_id, grid_key, grid_lat, grid_lon, hour, inventory
FROM inv JOIN map_areas a
  ON lower(regexp_replace(trim(a.area_name), '\\s+', ' ', 'g')) = 'city'
 AND grid_lat BETWEEN a.lat_min AND a.lat_max AND grid_lon BETWEEN a.lon_min AND a.lon_max"""

CELL_HOUR_WEEKDAY_PROFILE_SQL = f"""
WITH {Q.CURRENT_ROWS}
SELECT lat_i * 10000000 + lon_i * 10 AS grid_key, weekday, hour, count(*) AS rows, round(avg(total_cars), 6) AS mean_cars
FROM (SELECT *, {Q.GRID}, (dayofweek({Q.LOCAL}) + 1)::INT AS weekday, hour({Q.LOCAL})::INT AS hour FROM current_rows)
WHERE total_cars IS NOT NULL GROUP BY 1, 2, 3"""

GRID_RANK_SIZE_FIT_SQL = f"""
WITH {Q.CURRENT_ROWS}, {_DAY_ROWS},
totals AS (SELECT lat_i * 10000000 + lon_i * 10 AS grid_key, coalesce(sum(total_cars), 0)::BIGINT AS cars_available
           FROM day_rows GROUP BY lat_i, lon_i),
ranked AS (SELECT cars_available, row_number() OVER (ORDER BY cars_available DESC, grid_key) AS rank FROM totals),
pts AS (SELECT ln(rank) AS x, ln(cars_available) AS y FROM ranked WHERE cars_available > 0)
SELECT count(*) AS cells, round(regr_slope(y, x), 6) AS slope, round(regr_intercept(y, x), 6) AS intercept,
       round(CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END, 6) AS r_squared
FROM pts"""
