"""Spark session settings and the shared folder for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "parkflow", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh folder is created and
    set as the session's checkpoint folder, so later calls reuse it. On a cluster the
    folder must be shared storage, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder on shared storage (HDFS, S3, ...) for cluster runs")
    local = tempfile.mkdtemp(prefix="parkflow-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job's intermediate data."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result reused by several later steps.

    The result is checkpointed to the shared folder, so a lost executor does not force
    a recomputation from the raw input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_rows(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of a large intermediate result that later steps read several times.

    It is stored in the shared folder as compressed columns, of which each step reads only those that it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session with another value of a setting, for what runs inside the ``with`` block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def round_doubles(df: DataFrame, decimals: int | None = 6) -> DataFrame:
    """Round every double column (also inside arrays) to a fixed number of places, for stable reports."""
    if decimals is None:
        return df
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.round(c, decimals)
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, (T.DoubleType, T.FloatType)):
            c = F.transform(c, lambda v: F.round(v, decimals))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_or_none(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    """A stored Parquet table, or None when nothing has been written there yet.

    A folder to which a run without rows wrote no files is an empty table, for which ``schema`` is needed. Any
    other fault is raised: a table that exists but cannot be read must not pass for an empty one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
