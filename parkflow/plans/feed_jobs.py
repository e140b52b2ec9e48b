"""Jobs describing the stored feed, its faults, and the cars in it (sessions and trips)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkflow.operators import cars as K
from parkflow.operators import profiling as P
from parkflow.operators import quality as QA
from parkflow.operators import snapshots as S
from parkflow.plans import sql_parts as Q
from parkflow.session import round_doubles
from parkflow.sources.tables import read_registry, read_snapshots

SUMMARY_COLUMNS = ["latitude", "longitude", "total_cars", "ts", "ingested_at", "cars_list"]
CARDINALITY_COLUMNS = ["cars_list", "latitude", "longitude", "total_cars"]


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.current_rows(read_snapshots(spark, source_dir))


def _sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_snapshots(spark, source_dir)
    return K.parking_sessions(S.current_rows(raw), S.placed_rows(raw))


def _sightings(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.sightings(_current(spark, source_dir))


# --- table descriptions -------------------------------------------------------------------


def snapshot_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.overview(read_snapshots(spark, source_dir), "row_id", 5)


def column_summary(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    return round_doubles(P.column_summary(read_snapshots(spark, source_dir), SUMMARY_COLUMNS), decimals)


def column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.column_cardinality(read_snapshots(spark, source_dir), CARDINALITY_COLUMNS)


def time_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.time_span(read_snapshots(spark, source_dir))


_EPOCH = "(epoch_us({c}) / 1e6)"

COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{c}' AS column_name, round(min({v}), 6) AS min_value, round(quantile_cont({v}, 0.25), 6) AS q1,
       round(quantile_cont({v}, 0.5), 6) AS median, round(avg({v}), 6) AS mean_value,
       round(quantile_cont({v}, 0.75), 6) AS q3, round(max({v}), 6) AS max_value, count(*) FILTER (WHERE {c} IS NULL) AS nulls
FROM parking_snapshots"""
        for c, v in [
            ("latitude", "latitude"),
            ("longitude", "longitude"),
            ("total_cars", "total_cars::DOUBLE"),
            ("ts", _EPOCH.format(c="ts")),
            ("ingested_at", _EPOCH.format(c="ingested_at")),
        ]
    ]
    + [
        """SELECT 'cars_list', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       count(*) FILTER (WHERE cars_list IS NULL) FROM parking_snapshots"""
    ]
)

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM parking_snapshots"
    for c in CARDINALITY_COLUMNS
)

TIME_SPAN_SQL = """
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS snapshots, count(*) AS rows
FROM parking_snapshots WHERE ts IS NOT NULL"""


# --- quality ------------------------------------------------------------------------------


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.quality_report(read_snapshots(spark, source_dir))


def list_count_mismatch(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    out = QA.list_count_mismatch(_current(spark, source_dir))
    if quarantine:
        out.write.mode("overwrite").parquet(quarantine)
    return out


def duplicate_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return QA.duplicate_snapshot_rows(read_snapshots(spark, source_dir))


def snapshot_gaps(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    return round_doubles(QA.snapshot_gaps(read_snapshots(spark, source_dir)), decimals)


def arrival_delay_profile(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    return round_doubles(QA.arrival_delay_profile(read_snapshots(spark, source_dir)), decimals)


_TOKENS = f"""
tok AS (
    SELECT *, {Q.tokens()} AS t, {Q.ids()} AS i,
           row_number() OVER (PARTITION BY ts, latitude, longitude ORDER BY ingested_at DESC, row_id DESC) AS v
    FROM parking_snapshots
)"""

DATA_QUALITY_REPORT_SQL = f"""
WITH {_TOKENS},
c AS (
    SELECT
        count(*) FILTER (WHERE ts IS NULL) AS null_ts,
        count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_location,
        count(*) FILTER (WHERE total_cars IS NULL) AS null_total,
        count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_location,
        count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
                         AND (latitude NOT BETWEEN 32.03 AND 32.15 OR longitude NOT BETWEEN 34.735 AND 34.85)) AS outside_map,
        count(*) FILTER (WHERE len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]+'))) > 0) AS bad_token,
        count(*) FILTER (WHERE len(list_distinct(i)) < len(i)) AS repeated_id,
        count(*) FILTER (WHERE len(i) > 10) AS long_list,
        count(*) FILTER (WHERE total_cars IS NOT NULL AND total_cars <> len(i)) AS count_mismatch,
        count(*) FILTER (WHERE ingested_at > ts + INTERVAL 1 HOUR) AS late,
        count(*) FILTER (WHERE ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND v > 1) AS superseded
    FROM tok
)
SELECT check_name, failing_rows FROM c UNPIVOT (failing_rows FOR check_name IN (
    null_ts, null_location, null_total, zero_location, outside_map, bad_token, repeated_id, long_list,
    count_mismatch, late, superseded))"""

LIST_COUNT_MISMATCH_SQL = f"""
WITH {Q.CURRENT_ROWS}
SELECT row_id, ts, total_cars, listed, cars_list FROM (
    SELECT *, len({Q.ids()})::INT AS listed FROM current_rows)
WHERE total_cars IS NOT NULL AND total_cars <> listed"""

DUPLICATE_SNAPSHOT_ROWS_SQL = """
SELECT ts, latitude, longitude, count(*) AS rows, count(DISTINCT (total_cars, cars_list)) AS versions,
       arg_max(row_id, (ingested_at, row_id)) AS kept_row_id
FROM parking_snapshots WHERE ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

SNAPSHOT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT ts FROM parking_snapshots WHERE ts IS NOT NULL),
g AS (SELECT ts AS gap_start, lead(ts) OVER (ORDER BY ts) AS gap_end FROM t),
s AS (SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM g WHERE gap_end IS NOT NULL),
m AS (SELECT quantile_cont(gap_seconds, 0.5) AS median_gap FROM s)
SELECT gap_start, gap_end, round(gap_seconds, 6) AS gap_seconds, round(median_gap, 6) AS median_gap
FROM s, m WHERE gap_seconds > 1.5 * median_gap"""

ARRIVAL_DELAY_PROFILE_SQL = """
WITH d AS (SELECT CAST(ts + INTERVAL 2 HOUR AS DATE) AS local_day, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay
           FROM parking_snapshots WHERE ts IS NOT NULL)
SELECT local_day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       round(quantile_cont(delay, 0.99), 6) AS p99_delay, round(max(delay), 6) AS max_delay
FROM d GROUP BY 1"""


# --- cars -----------------------------------------------------------------------------------


def car_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.roster(_sightings(spark, source_dir))


def car_sighting_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.sighting_sequence(_sightings(spark, source_dir))


def car_location_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.location_conflicts(_sightings(spark, source_dir))


def unregistered_cars(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.unregistered(_sightings(spark, source_dir), read_registry(spark, source_dir))


def car_daily_usage(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    current = _current(spark, source_dir)
    return round_doubles(K.daily_usage(current, S.sightings(current)), decimals)


def parking_sessions(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    out = _sessions(spark, source_dir).select(
        "car_id", "latitude", "longitude", "start_ts", "end_ts", "snapshots"
    )
    if output:
        out.write.mode("overwrite").parquet(output)
    return out


def car_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.trips(_sessions(spark, source_dir))


def od_matrix(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    return round_doubles(K.od_matrix(K.trips(_sessions(spark, source_dir))), decimals)


def cell_hourly_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.cell_hourly_flow(_sessions(spark, source_dir), S.placed_rows(read_snapshots(spark, source_dir)))


def trip_demand_by_hour(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    placed = S.placed_rows(read_snapshots(spark, source_dir))
    return round_doubles(K.trip_demand_by_hour(K.trips(_sessions(spark, source_dir)), placed), decimals)


def cell_dwell_distribution(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    """Where and when cars stand idle longest."""
    return round_doubles(K.dwell_distribution(_sessions(spark, source_dir)), decimals)


def fleet_rebalancing_need(spark: SparkSession, source_dir: str, decimals: int | None = 6) -> DataFrame:
    """Where cars are short of demand and where they exceed it, to say where to move them."""
    placed = S.placed_rows(read_snapshots(spark, source_dir))
    need = K.rebalancing_need(K.trips(_sessions(spark, source_dir)), _current(spark, source_dir), times=placed)
    return round_doubles(need, decimals)


CAR_ROSTER_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}
SELECT car_id, count(*) AS sightings, min(ts) AS first_ts, max(ts) AS last_ts
FROM sightings WHERE car_id >= 1 GROUP BY car_id"""

CAR_SIGHTING_SEQUENCE_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY ts, row_id, slot) AS seq, ts, row_id, slot::INT AS slot,
       latitude, longitude
FROM sightings"""

CAR_LOCATION_CONFLICTS_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}
SELECT ts, car_id, count(DISTINCT (latitude, longitude)) AS locations
FROM sightings GROUP BY 1, 2 HAVING count(DISTINCT (latitude, longitude)) >= 2"""

UNREGISTERED_CARS_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS},
s AS (SELECT s.car_id, s.ts, r.car_id AS rid, r.in_service_from, r.in_service_to
      FROM sightings s LEFT JOIN fleet_registry r ON s.car_id = r.car_id WHERE s.car_id >= 1),
q AS (SELECT *, CASE WHEN rid IS NULL THEN 'unregistered'
                     WHEN ts < in_service_from OR (in_service_to IS NOT NULL AND ts >= in_service_to) THEN 'out_of_service'
                END AS reason FROM s)
SELECT car_id, reason, count(*) AS sightings, min(ts) AS first_ts, max(ts) AS last_ts
FROM q WHERE reason IS NOT NULL GROUP BY 1, 2"""

CAR_DAILY_USAGE_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS},
d AS (SELECT CAST(ts + INTERVAL 2 HOUR AS DATE) AS local_day, count(DISTINCT ts) AS day_snapshots FROM current_rows GROUP BY 1),
c AS (SELECT car_id, CAST(ts + INTERVAL 2 HOUR AS DATE) AS local_day, count(DISTINCT ts) AS seen_snapshots
      FROM sightings WHERE car_id >= 1 GROUP BY 1, 2)
SELECT car_id, local_day, seen_snapshots, day_snapshots, round(1 - seen_snapshots / day_snapshots, 6) AS in_use_share
FROM c JOIN d USING (local_day)"""

PARKING_SESSIONS_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}, {Q.SESSIONS}
SELECT * FROM sessions"""

CAR_TRIPS_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}, {Q.SESSIONS}, {Q.TRIPS}
SELECT * FROM trips"""

OD_MATRIX_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}, {Q.SESSIONS}, {Q.TRIPS}
SELECT origin_grid_key, destination_grid_key, count(*) AS trips,
       round(avg((epoch_us(arrive_by) - epoch_us(depart_after)) / 6e7), 6) AS mean_minutes
FROM trips GROUP BY 1, 2"""

CELL_HOURLY_FLOW_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}, {Q.SESSIONS},
b AS (SELECT min(ts) AS f, max(ts) AS l FROM current_rows),
e AS (
    SELECT floor(latitude * 1000 + 0.5)::BIGINT * 10000000 + floor(longitude * 1000 + 0.5)::BIGINT * 10 AS grid_key,
           date_trunc('hour', start_ts + INTERVAL 2 HOUR) AS hour_start, 1 AS a, 0 AS d FROM sessions, b WHERE start_ts <> f
    UNION ALL
    SELECT floor(latitude * 1000 + 0.5)::BIGINT * 10000000 + floor(longitude * 1000 + 0.5)::BIGINT * 10,
           date_trunc('hour', end_ts + INTERVAL 2 HOUR), 0, 1 FROM sessions, b WHERE end_ts <> l
)
SELECT grid_key, hour_start, sum(a)::BIGINT AS arrivals, sum(d)::BIGINT AS departures, (sum(a) - sum(d))::BIGINT AS net
FROM e GROUP BY 1, 2"""

TRIP_DEMAND_BY_HOUR_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}, {Q.SESSIONS}, {Q.TRIPS},
days AS (SELECT (dayofweek(d) + 1)::INT AS weekday, count(*) AS days
         FROM (SELECT DISTINCT CAST(ts + INTERVAL 2 HOUR AS DATE) AS d FROM current_rows) GROUP BY 1),
t AS (SELECT (dayofweek(depart_after + INTERVAL 2 HOUR) + 1)::INT AS weekday, hour(depart_after + INTERVAL 2 HOUR)::INT AS hour,
             count(*) AS trips FROM trips GROUP BY 1, 2)
SELECT weekday, hour, trips, days, round(trips / days, 6) AS trips_per_day FROM t LEFT JOIN days USING (weekday)"""

_CELL = "(floor(latitude * 1000 + 0.5)::BIGINT * 10000000 + floor(longitude * 1000 + 0.5)::BIGINT * 10)"

CELL_DWELL_DISTRIBUTION_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}, {Q.SESSIONS},
stays AS (SELECT {_CELL} AS grid_key, hour(start_ts + INTERVAL 2 HOUR)::INT AS hour,
                 (epoch_us(end_ts) - epoch_us(start_ts)) / 6e7 AS minutes FROM sessions)
SELECT grid_key, hour, count(*) AS sessions, round(avg(minutes), 6) AS mean_minutes,
       round(quantile_cont(minutes, 0.25), 6) AS p25_minutes, round(quantile_cont(minutes, 0.5), 6) AS median_minutes,
       round(quantile_cont(minutes, 0.75), 6) AS p75_minutes, round(quantile_cont(minutes, 0.9), 6) AS p90_minutes,
       round(max(minutes), 6) AS max_minutes
FROM stays GROUP BY 1, 2"""

FLEET_REBALANCING_NEED_SQL = f"""
WITH {Q.CURRENT_ROWS}, {Q.SIGHTINGS}, {Q.SESSIONS}, {Q.TRIPS},
cars AS (SELECT {_CELL} AS grid_key, hour({Q.LOCAL})::INT AS hour, sum(coalesce(total_cars, 0)) AS cars FROM current_rows GROUP BY 1, 2),
times AS (SELECT hour({Q.LOCAL})::INT AS hour, count(DISTINCT ts) AS snapshots, count(DISTINCT CAST({Q.LOCAL} AS DATE)) AS days
          FROM current_rows GROUP BY 1),
departures AS (SELECT origin_grid_key AS grid_key, hour(depart_after + INTERVAL 2 HOUR)::INT AS hour, count(*) AS trips FROM trips GROUP BY 1, 2)
SELECT grid_key, hour, round(cars / snapshots, 6) AS expected_cars, round(coalesce(trips, 0) / days, 6) AS trips_per_day,
       round(cars / snapshots - coalesce(trips, 0) / days, 6) AS surplus
FROM cars JOIN times USING (hour) LEFT JOIN departures USING (grid_key, hour)"""
