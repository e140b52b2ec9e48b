"""Stored tables of the feed, read from Parquet under a folder given by the caller, and CSV feed exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.operators.ingest import INTEGER_PATTERN, NULL_TEXTS, TIME_PATTERN

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("total_cars", T.IntegerType()),
        T.StructField("cars_list", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("car_id", T.LongType()),
        T.StructField("plate", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("in_service_from", T.TimestampNTZType()),
        T.StructField("in_service_to", T.TimestampNTZType()),
    ]
)

AREA_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
        T.StructField("lon_min", T.DoubleType()),
        T.StructField("lon_max", T.DoubleType()),
    ]
)

FEED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("compression", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored parking feed: one row per location per snapshot, as delivered."""
    return read_table(spark, source_dir, "parking_snapshots")


def read_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fleet_registry")


def read_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "map_areas")


def read_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feed_files")


# Exports may write small numbers with an exponent, such as 5.0E-4.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FEED_HEADER = ("timestamp", "latitude", "longitude", "total_cars", "carsList")


def read_feed_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Plain CSV feed exports (a file, folder or glob) as typed snapshot columns.

    Columns are matched by the header names timestamp, latitude, longitude,
    total_cars and carsList, in any order, which may differ between files; fields are double-quote quoted. A value
    that does not read as its type, and ``NA`` or an empty field, is null. Rows keep
    no row id or arrival time; zipped deliveries go through the feed loader instead.
    Quoted fields may hold line breaks, so each file is read by one task. Without ``line_breaks``
    Spark splits the files into line ranges, and one large export is read by many tasks.
    """
    files = _files_by_header(spark, path) or {FEED_HEADER: []}
    return reduce(DataFrame.unionByName, (_typed_csv(spark, names, paths, line_breaks) for names, paths in files.items()))


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files that have lines, by the column names in their header, for which only the first line of each is read."""
    found: dict[tuple[str, ...], list[str]] = {}
    files = [row["path"] for row in spark.read.format("binaryFile").load(path).where("length > 0").select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: spark.read.text(file).first(), files))
    for file, header in zip(files, headers):
        names = tuple(name.strip('\ufeff" \t') for name in header[0].split(","))
        missing = set(FEED_HEADER) - set(names)
        if missing:
            raise ValueError(f"the feed header of {file} lacks {sorted(missing)}")
        found.setdefault(names, []).append(file)
    return found


def _typed_csv(spark: SparkSession, names: tuple[str, ...], paths: list[str], line_breaks: bool) -> DataFrame:
    """Files that share a header, as typed snapshot columns."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    reader = spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"').option("nullValue", "NA").option("multiLine", line_breaks)
    raw = reader.csv(paths) if paths else spark.createDataFrame([], schema)
    text = {name: F.trim(F.col(f"`{name}`")) for name in FEED_HEADER}

    def typed(c, pattern, kind):
        return F.when(c.rlike(pattern), c.try_cast(kind))

    ts = text["timestamp"]
    return raw.select(
        F.when(ts.rlike(TIME_PATTERN), F.regexp_replace(ts, " UTC$", "").try_cast("timestamp_ntz")).alias("ts"),
        typed(text["latitude"], NUMBER_PATTERN, "double").alias("latitude"),
        typed(text["longitude"], NUMBER_PATTERN, "double").alias("longitude"),
        typed(text["total_cars"], INTEGER_PATTERN, "int").alias("total_cars"),
        F.when(~F.col("`carsList`").isin(*NULL_TEXTS), F.col("`carsList`")).alias("cars_list"),
    )
