"""Column expressions shared by every job: local time, map grid and car-id parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on executors next to the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed is in UTC; the service's local time is a fixed UTC+2 with no daylight saving.
LOCAL_OFFSET_HOURS = 2

# Grid cells are 0.001 degrees: coordinates are rounded to three decimals.
GRID_SCALE = 1000

# English weekday names, Sunday first, matching weekday numbers 1 to 7.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# A car id is a token made only of ASCII digits.
ID_TOKEN_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str = "ts", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local wall-clock time: the UTC timestamp shifted by a fixed number of hours."""
    return _col(ts) + F.make_dt_interval(hours=F.lit(int(offset_hours)))


def hour_of_day(local_ts: Column | str = "local_ts") -> Column:
    return F.hour(_col(local_ts)).cast("int")


def minute_of_hour(local_ts: Column | str = "local_ts") -> Column:
    return F.minute(_col(local_ts)).cast("int")


def weekday_number(local_ts: Column | str = "local_ts") -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(local_ts)).cast("int")


def weekday_name(weekday: Column | str = "weekday") -> Column:
    """Full English day name for a weekday number (Sunday = 1)."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, _col(weekday) - 1)


def local_day(ts: Column | str = "ts", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of the local time."""
    return F.to_date(local_time(ts, offset_hours))


def ntz_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, folded to a constant so that Parquet filters receive it."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def local_days_predicate(
    first_day: _dt.date | str,
    last_day: _dt.date | str | None = None,
    ts: Column | str = "ts",
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> Column:
    """Rows whose local date lies in [first_day, last_day], as a half-open range on raw UTC ts.

    Comparing the stored column with constants (instead of ``to_date(ts + offset)``)
    lets the predicate reach the Parquet reader as a pushed filter.
    """
    first = as_date(first_day)
    last = as_date(last_day) if last_day is not None else first
    start = _dt.datetime.combine(first, _dt.time()) - _dt.timedelta(hours=offset_hours)
    end = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time()) - _dt.timedelta(hours=offset_hours)
    c = _col(ts)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def local_instants_predicate(start: _dt.datetime, end: _dt.datetime, ts: Column | str = "ts", offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Rows from one local instant to another, both included, as a range on raw UTC ts that reaches the Parquet reader."""
    shift = _dt.timedelta(hours=offset_hours)
    return _col(ts).between(ntz_literal(start - shift), ntz_literal(end - shift))


def cell_index(coordinate: Column | str, scale: int = GRID_SCALE) -> Column:
    """Index of the grid cell: the coordinate rounded half up to 1/scale degrees.

    ``floor(x * scale + 0.5)`` avoids the differences between engines' decimal rounding.
    """
    return F.floor(_col(coordinate) * F.lit(scale) + F.lit(0.5)).cast("bigint")


def cell_centre(index: Column | str, scale: int = GRID_SCALE) -> Column:
    return (_col(index) / F.lit(float(scale))).cast("double")


def grid_key(lat_index: Column | str, lon_index: Column | str) -> Column:
    """One integer per cell: lat_index * 10,000,000 + lon_index * 10."""
    return (_col(lat_index) * F.lit(10_000_000) + _col(lon_index) * F.lit(10)).cast("bigint")


def key_indexes(key: Column | str = "grid_key") -> tuple[Column, Column]:
    """The latitude and longitude indexes of which :func:`grid_key` made a key."""
    lat = F.floor((_col(key) + F.lit(5_000_000)) / F.lit(10_000_000)).cast("bigint")
    return lat, ((_col(key) - lat * F.lit(10_000_000)) / F.lit(10)).cast("bigint")


def grid_columns(latitude: str = "latitude", longitude: str = "longitude") -> dict[str, Column]:
    """grid_lat, grid_lon and grid_key for a row's coordinates."""
    lat_i = cell_index(latitude)
    lon_i = cell_index(longitude)
    return {
        "grid_lat": cell_centre(lat_i),
        "grid_lon": cell_centre(lon_i),
        "grid_key": grid_key(lat_i, lon_i),
    }


def strip_list_text(cars_list: Column | str = "cars_list") -> Column:
    """Trim the text and remove its first '[' and its first ']'."""
    s = F.trim(_col(cars_list))
    for bracket in (r"\[", r"\]"):
        s = F.array_join(F.split(s, bracket, 2), "")  # much quicker than a pattern for all up to the bracket
    return s


def list_tokens(cars_list: Column | str = "cars_list") -> Column:
    """Trimmed comma-separated tokens of a car list, in slot order; empty for null or blank text."""
    body = strip_list_text(cars_list)
    tokens = F.transform(F.split(body, ","), lambda t: F.trim(t))
    empty = F.array().cast("array<string>")
    return F.when(body.isNull() | (F.trim(body) == F.lit("")), empty).otherwise(tokens)


def is_id_token(token: Column) -> Column:
    return token.rlike(ID_TOKEN_PATTERN)


def car_ids(cars_list: Column | str = "cars_list") -> Column:
    """The ids of a car list in slot order, repeats kept; tokens that are not ids are skipped."""
    ids = F.filter(list_tokens(cars_list), is_id_token)
    return F.filter(F.transform(ids, lambda t: t.try_cast("bigint")), lambda v: v.isNotNull())
