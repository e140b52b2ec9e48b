"""Reference SQL (DuckDB dialect) shared by the reports' cross-checks.

Each report module keeps, next to its job, a SQL text that states the same result
over the raw tables; the tests run both and compare. These are the common parts.
"""

CURRENT_ROWS = """
current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ts, latitude, longitude ORDER BY ingested_at DESC, row_id DESC) AS rn
        FROM parking_snapshots
        WHERE ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    ) WHERE rn = 1
)"""

LIST_BODY = r"regexp_replace(regexp_replace(trim({c}), '^([^\[]*)\[', '\1'), '^([^\]]*)\]', '\1')"


def tokens(c: str = "cars_list") -> str:
    body = LIST_BODY.format(c=c)
    return (
        f"CASE WHEN {body} IS NULL OR trim({body}) = '' THEN []::VARCHAR[] "
        f"ELSE list_transform(string_split({body}, ','), lambda t: trim(t)) END"
    )


def ids(c: str = "cars_list") -> str:
    return (
        f"list_transform(list_filter({tokens(c)}, lambda t: regexp_full_match(t, '[0-9]+')), "
        f"lambda t: TRY_CAST(t AS BIGINT))"
    )


LOCAL = "(ts + INTERVAL 2 HOUR)"

GRID = """
    floor(latitude * 1000 + 0.5)::BIGINT AS lat_i,
    floor(longitude * 1000 + 0.5)::BIGINT AS lon_i"""

SIGHTINGS = f"""
sightings AS (
    SELECT row_id, ts, latitude, longitude, total_cars, slot, TRY_CAST(token AS BIGINT) AS car_id
    FROM (
        SELECT *, unnest(tok) AS token, generate_subscripts(tok, 1) AS slot
        FROM (SELECT *, {tokens()} AS tok FROM current_rows)
    )
    WHERE regexp_full_match(token, '[0-9]+')
)"""

SERIES = """
series AS (
    SELECT ts, sum(total_cars)::BIGINT AS cars_available FROM current_rows GROUP BY ts
)"""

UTILIZATION = """
fleet AS (SELECT max(cars_available) AS fleet_size FROM series),
util AS (
    SELECT ts, ts + INTERVAL 2 HOUR AS local_ts, cars_available, fleet_size::BIGINT AS fleet_size,
           CASE WHEN fleet_size = 0 OR cars_available IS NULL THEN NULL
                ELSE 1 - cars_available::DOUBLE / fleet_size END AS utilization
    FROM series, fleet
)"""

SESSIONS = """
snaps AS (SELECT ts, row_number() OVER (ORDER BY ts) AS idx FROM (SELECT DISTINCT ts FROM current_rows)),
pres AS (SELECT DISTINCT car_id, latitude, longitude, ts FROM sightings),
isl AS (SELECT p.*, idx - row_number() OVER (PARTITION BY car_id, latitude, longitude ORDER BY idx) AS island
        FROM pres p JOIN snaps USING (ts)),
sessions AS (SELECT car_id, latitude, longitude, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS snapshots
             FROM isl GROUP BY car_id, latitude, longitude, island)"""

TRIPS = """
nx AS (SELECT *, lead(start_ts) OVER w AS ns, lead(latitude) OVER w AS nlat, lead(longitude) OVER w AS nlon
       FROM sessions WINDOW w AS (PARTITION BY car_id ORDER BY start_ts, latitude, longitude)),
trips AS (SELECT car_id, end_ts AS depart_after, ns AS arrive_by,
                 floor(latitude * 1000 + 0.5)::BIGINT * 10000000 + floor(longitude * 1000 + 0.5)::BIGINT * 10 AS origin_grid_key,
                 floor(nlat * 1000 + 0.5)::BIGINT * 10000000 + floor(nlon * 1000 + 0.5)::BIGINT * 10 AS destination_grid_key
          FROM nx WHERE ns > end_ts)"""
