"""Streaming maintenance of the clean snapshot table and the tables derived from it.

The feed arrives as Parquet files of raw snapshot rows in a landing folder. A
Structured Streaming query reads the folder (the file source records which files
it has taken in its checkpoint) and, per micro-batch, ``foreachBatch``:

1. sets aside rows with a null ts, latitude or longitude (written per batch id,
   so a replayed batch overwrites its own output instead of adding to it);
2. reads the stored rows of the UTC hours that the batch touches (the table is
   partitioned by hour, so all other hours are skipped), deals them out by hour together
   with the new rows, keeps the latest row per (ts, latitude, longitude), and
   rewrites just those hours with dynamic partition overwrite. This is the only
   time that whole rows are shuffled;
3. reads the touched hours back and recomputes for them the per-snapshot availability,
   the distinct cars per cell and local clock hour, and each car's last sighting per
   hour, and rewrites those hours of the derived tables. Equal car lists of an hour and place
   are merged before they are taken apart or shuffled.

Every step is a function of the stored state and the batch that gives the same
result when repeated, so a batch replayed after a failure changes nothing: there
is no double counting, and no row is ever dropped for lateness. A late row only
touches its own hour. Corrections that remove a car simply change the rows of
their hour, so a car's last position can move back in time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parkflow.functions import columns as C
from parkflow.operators import snapshots as S
from parkflow.session import materialize, read_or_none
from parkflow.sources.tables import SNAPSHOT_SCHEMA

STORED_COLUMNS = ["row_id", "ts", "latitude", "longitude", "total_cars", "cars_list", "ingested_at"]
HOUR = "ts_hour"
# Columns of the maintained tables, so that one to which no rows were written yet reads as empty.
CLEAN_SCHEMA = T.StructType([*SNAPSHOT_SCHEMA, T.StructField(HOUR, T.StringType())])
AVAILABILITY_SCHEMA = "ts timestamp_ntz, cars_available bigint"
INVENTORY_SCHEMA = "grid_key bigint, window_start timestamp_ntz, inventory bigint"
CAR_SCHEMA = "car_id bigint, last_ts timestamp_ntz, latitude double, longitude double, locations_at_last bigint"
# Target rows per file of the clean table; an hour is split into as many files (and
# write tasks) as it needs, by a hash of the location.
CLEAN_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class StreamTables:
    """Folders of the tables a snapshot stream maintains, under one root folder."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def clean(self) -> str:
        return self._p("clean_snapshots")

    @property
    def null_keys(self) -> str:
        return self._p("null_key_rows")

    @property
    def availability(self) -> str:
        return self._p("availability")

    @property
    def cell_hour_inventory(self) -> str:
        return self._p("cell_hour_inventory")

    @property
    def car_hour_last(self) -> str:
        return self._p("car_hour_last")

    @property
    def checkpoint(self) -> str:
        return self._p("_checkpoint")


def hour_partition(ts: Column | str = "ts") -> Column:
    """The UTC hour of a snapshot as partition text, such as 2026-03-14-09."""
    return F.date_format((F.col(ts) if isinstance(ts, str) else ts).cast("timestamp"), "yyyy-MM-dd-HH")


def _by_hour(derived: DataFrame) -> DataFrame:
    """A derived table dealt out by hour. The number of tasks is named, as one task would else write the files of all hours if they are small."""
    return derived.repartition(derived.sparkSession.sparkContext.defaultParallelism, HOUR)


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Rewrite the partitions present in ``df``, whose rows are dealt out by partition already."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def _start_of_hour() -> Column:
    """The hour of ``ts`` as a number, which costs far less per row than its partition text."""
    return F.unix_seconds(F.date_trunc("hour", "ts"))


def _rows_per_hour(rows: DataFrame) -> DataFrame:
    """Per hour of new rows its number ``_start``, its partition text and the rows: at most 8,784 a year."""
    counted = rows.groupBy(_start_of_hour().alias("_start")).agg(F.count(F.lit(1)).alias("_rows"))
    return materialize(counted.select("_start", hour_partition(F.timestamp_seconds("_start")).alias(HOUR), "_rows"))


def _current_by_hour(new: DataFrame, stored: DataFrame | None, hours: DataFrame) -> DataFrame:
    """The current rows of the touched hours, dealt out so that each file of an hour is written by one task.

    An hour gets as many files as it needs for ``CLEAN_ROWS_PER_FILE`` rows each. The counts are one row per hour and
    are broadcast, with the partition text. Whole rows are shuffled once, for the merge and the write.
    """
    if stored is not None:
        hours = hours.unionByName(stored.groupBy(HOUR).agg(F.count(F.lit(1)).alias("_rows")), allowMissingColumns=True)
    files = F.ceil(F.sum("_rows") / F.lit(CLEAN_ROWS_PER_FILE)).alias("_files")
    hours = F.broadcast(hours.groupBy(HOUR).agg(F.max("_start").alias("_start"), files))
    rows = new.withColumn("_start", _start_of_hour()).join(hours, "_start").drop("_start")
    if stored is not None:
        rows = rows.unionByName(stored.join(hours.drop("_start"), HOUR))
    numbered = rows.withColumn("_file", F.pmod(F.xxhash64("latitude", "longitude"), F.col("_files"))).drop("_files")
    return S.current_rows(numbered.repartition(HOUR, "_file"), [HOUR, "_file"]).drop("_file")


def availability_of(rows: DataFrame) -> DataFrame:
    """Per snapshot of the given hours: the sum of non-null total_cars."""
    return rows.groupBy(HOUR, "ts").agg(F.sum("total_cars").cast("bigint").alias("cars_available"))


def car_places_of(rows: DataFrame) -> DataFrame:
    """Per (hour, car, location): the car's latest ts there.

    Cars mostly stand still, so a place repeats its list from one snapshot to the next: each text of an hour and place
    is taken apart once, not once per row. An hour is a whole local clock hour, too, as local time is whole hours from UTC.
    """
    lists = rows.groupBy(HOUR, "latitude", "longitude", "cars_list").agg(F.max("ts").alias("ts"))
    return S.sightings(lists).groupBy(HOUR, "car_id", "latitude", "longitude").agg(F.max("ts").alias("last_ts"))


def cell_hour_inventory_of(places: DataFrame) -> DataFrame:
    """Distinct car ids per (cell, local clock hour) of the given hours; cells without ids have no row."""
    seen = S.with_grid(places).withColumn("window_start", F.date_trunc("hour", C.local_time("last_ts")).cast("timestamp_ntz"))
    return seen.groupBy(HOUR, "grid_key", "window_start").agg(F.count_distinct("car_id").alias("inventory"))


def car_hour_last_of(places: DataFrame) -> DataFrame:
    """Per (car, hour): its latest ts in the hour, the smallest location then, and the locations then."""
    per_ts = places.where(F.col("car_id") >= 1).groupBy(HOUR, "car_id", "last_ts").agg(
        F.min(F.struct("latitude", "longitude")).alias("loc"), F.count(F.lit(1)).alias("locations")
    )
    return per_ts.groupBy(HOUR, "car_id").agg(F.max(F.struct("last_ts", "loc", "locations")).alias("_at")).select(
        HOUR,
        "car_id",
        F.col("_at.last_ts").alias("last_ts"),
        F.col("_at.loc.latitude").alias("latitude"),
        F.col("_at.loc.longitude").alias("longitude"),
        F.col("_at.locations").cast("bigint").alias("locations_at_last"),
    )


def _with_hour_markers(derived: DataFrame, hours: DataFrame, key: str) -> DataFrame:
    """Adds one row with a null ``key`` per touched hour.

    Dynamic partition overwrite replaces only the partitions it writes; the marker
    makes sure an hour whose results became empty (a correction removed its last
    car) is still rewritten. Readers skip rows with a null key.
    """
    markers = hours.select(HOUR, *[F.lit(None).cast(f.dataType).alias(f.name) for f in derived.schema.fields if f.name != HOUR])
    return derived.unionByName(markers)


def apply_batch(batch: DataFrame, batch_id: int, tables: StreamTables) -> None:
    """Merge one micro-batch of raw rows into the stored tables (safe to repeat)."""
    spark = batch.sparkSession
    batch = batch.select(*STORED_COLUMNS)
    bad = S.null_key_rows(batch).withColumn("batch_id", F.lit(int(batch_id)))
    _overwrite_partitions(bad, tables.null_keys, "batch_id")

    rows = S.placed_rows(batch)
    hours = _rows_per_hour(rows)
    touched = F.col(HOUR).isin([row[HOUR] for row in hours.collect()])
    stored = read_or_none(spark, tables.clean, CLEAN_SCHEMA)
    if stored is not None:
        stored = stored.where(touched).select(*STORED_COLUMNS, HOUR)
    _overwrite_partitions(_current_by_hour(rows, stored, hours), tables.clean, HOUR)

    merged = spark.read.schema(CLEAN_SCHEMA).parquet(tables.clean).where(touched)
    _overwrite_partitions(_by_hour(availability_of(merged)), tables.availability, HOUR)
    places = materialize(car_places_of(merged))
    for derived, key, path in (
        (cell_hour_inventory_of(places), "grid_key", tables.cell_hour_inventory),
        (car_hour_last_of(places), "car_id", tables.car_hour_last),
    ):
        _overwrite_partitions(_by_hour(_with_hour_markers(derived, hours, key)), path, HOUR)


def start_snapshot_stream(
    spark: SparkSession,
    landing: str,
    tables: StreamTables,
    files_per_trigger: int = 1,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream from a landing folder of raw snapshot Parquet files.

    ``available_now`` processes every file present at start in micro-batches of
    ``files_per_trigger`` files and then stops; otherwise it runs continuously,
    checking for new files every ``processing_time``.
    """
    source = (
        spark.readStream.schema(SNAPSHOT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    writer = source.writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, tables)).option(
        "checkpointLocation", tables.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing: str, tables: StreamTables, files_per_trigger: int = 1) -> None:
    """Process every file now in the landing folder and stop (a scheduled or restarted run)."""
    query = start_snapshot_stream(spark, landing, tables, files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- the maintained results ----------------------------------------------------------------


def current_snapshots(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The clean snapshot table: the current row per (ts, latitude, longitude)."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(tables.clean).select(*STORED_COLUMNS)


def null_key_rows(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return spark.read.schema(T.StructType([*SNAPSHOT_SCHEMA, T.StructField("batch_id", T.LongType())])).parquet(tables.null_keys).select(*STORED_COLUMNS, "batch_id")


def snapshot_availability(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return spark.read.schema(AVAILABILITY_SCHEMA).parquet(tables.availability).select("ts", "cars_available")


def cell_hour_inventory(spark: SparkSession, tables: StreamTables) -> DataFrame:
    rows = spark.read.schema(INVENTORY_SCHEMA).parquet(tables.cell_hour_inventory).where(F.col("grid_key").isNotNull())
    return rows.select("grid_key", "window_start", "inventory")


def car_last_position(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Each car's latest sighting: the per-hour summaries reduced to the latest hour of the car."""
    per_hour = spark.read.schema(CAR_SCHEMA).parquet(tables.car_hour_last).where(F.col("car_id").isNotNull())
    return per_hour.groupBy("car_id").agg(
        F.max_by(F.struct("last_ts", "latitude", "longitude", "locations_at_last"), "last_ts").alias("_l")
    ).select("car_id", "_l.last_ts", "_l.latitude", "_l.longitude", "_l.locations_at_last")
