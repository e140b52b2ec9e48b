"""Feed quality: fault counts, quarantines, duplicate reports, outages and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators.quantiles import exact_quantiles
from parkflow.operators.snapshots import SNAPSHOT_KEY, sequence_numbers

# The city map: latitude and longitude bounds in degrees, inclusive.
MAP_BOUNDS = {"lat_min": 32.03, "lat_max": 32.15, "lon_min": 34.735, "lon_max": 34.85}

# Names of the checks of the quality report, in report order.
CHECK_NAMES = [
    "null_ts",
    "null_location",
    "null_total",
    "zero_location",
    "outside_map",
    "bad_token",
    "repeated_id",
    "long_list",
    "count_mismatch",
    "late",
    "superseded",
]


def delay_seconds(ingested_at: str = "ingested_at", ts: str = "ts") -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(ts), F.col(ingested_at)) / F.lit(1e6)


def quality_report(raw: DataFrame, bounds: dict | None = None, max_ids: int = 10, late_seconds: float = 3600.0) -> DataFrame:
    """Rows failing each check, over all stored rows; every check has a row.

    One window (partitioned by the snapshot key) marks superseded rows, and one
    aggregate counts every check.
    """
    b = bounds or MAP_BOUNDS
    keyed = F.col("ts").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("ingested_at").desc(), F.col("row_id").desc())
    tokens = C.list_tokens("cars_list")
    ids = C.car_ids("cars_list")
    df = raw.withColumns(
        {
            "_version": F.when(keyed, F.row_number().over(order)),
            "_ntok": F.size(tokens),
            "_nid": F.size(ids),
            "_nuniq": F.size(F.array_distinct(ids)),
            "_nbad": F.size(F.filter(tokens, lambda t: ~C.is_id_token(t))),
        }
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    zero = (lat == 0) & (lon == 0)
    checks = {
        "null_ts": F.col("ts").isNull(),
        "null_location": lat.isNull() | lon.isNull(),
        "null_total": F.col("total_cars").isNull(),
        "zero_location": zero,
        "outside_map": lat.isNotNull()
        & lon.isNotNull()
        & ~zero
        & (~lat.between(b["lat_min"], b["lat_max"]) | ~lon.between(b["lon_min"], b["lon_max"])),
        "bad_token": F.col("_nbad") > 0,
        "repeated_id": F.col("_nuniq") < F.col("_nid"),
        "long_list": F.col("_nid") > max_ids,
        "count_mismatch": F.col("total_cars").isNotNull() & (F.col("total_cars") != F.col("_nid")),
        "late": delay_seconds() > late_seconds,
        "superseded": F.col("_version") > 1,
    }
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failing_rows")) for n in CHECK_NAMES])
    return wide.select(F.inline(rows))


def list_count_mismatch(current: DataFrame) -> DataFrame:
    """Current rows whose non-null total_cars differs from the number of ids in their list."""
    return (
        current.withColumn("listed", F.size(C.car_ids("cars_list")).cast("int"))
        .where(F.col("total_cars").isNotNull() & (F.col("total_cars") != F.col("listed")))
        .select("row_id", "ts", "total_cars", "listed", "cars_list")
    )


def duplicate_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Snapshot keys held by two or more stored rows, their distinct versions and the kept row."""
    keyed = raw.where(F.col("ts").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        keyed.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("total_cars", "cars_list")).alias("versions"),
            F.max_by("row_id", F.struct("ingested_at", "row_id")).alias("kept_row_id"),
        )
        .where(F.col("rows") >= 2)
    )


def snapshot_gaps(raw: DataFrame, factor: float = 1.5) -> DataFrame:
    """Gaps between consecutive distinct snapshot times longer than ``factor`` times the median gap."""
    times = raw.where(F.col("ts").isNotNull()).select("ts").distinct()
    numbered = sequence_numbers(times, ["ts"], F.to_date("ts"), "_i")
    nxt = numbered.select(F.col("ts").alias("gap_end"), (F.col("_i") - 1).alias("_i"))
    gaps = numbered.join(nxt, "_i").select(
        F.col("ts").alias("gap_start"),
        "gap_end",
        (F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("gap_end")) / F.lit(1e6)).alias("gap_seconds"),
    )
    median = gaps.agg(F.percentile("gap_seconds", 0.5).alias("median_gap"))
    joined = gaps.withColumn("_one", F.lit(1)).join(F.broadcast(median.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return joined.where(F.col("gap_seconds") > F.lit(factor) * F.col("median_gap"))


def arrival_delay_profile(raw: DataFrame, late_seconds: float = 3600.0, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per local day of ts: rows, rows later than ``late_seconds``, 99th percentile and maximum delay."""
    rows = raw.where(F.col("ts").isNotNull()).select(
        C.local_day("ts", offset_hours).alias("local_day"), delay_seconds().alias("delay")
    )
    totals = rows.groupBy("local_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > late_seconds).alias("late_rows"),
        F.max("delay").alias("max_delay"),
    )
    tail = exact_quantiles(rows, ["local_day"], "delay", [0.99]).select("local_day", F.get("quantiles", 0).alias("p99_delay"))
    return totals.join(tail, "local_day", "left").select("local_day", "rows", "late_rows", "p99_delay", "max_delay")
