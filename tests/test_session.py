"""The shared checkpoint folder and the per-job scratch paths under it."""

from pyspark.sql import functions as F

from parkflow.session import materialize, scratch_path, shared_dir


def test_shared_folder_is_stable_and_scratch_paths_are_unique(spark):
    first = shared_dir(spark)
    assert shared_dir(spark) == first
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(first.rstrip("/") + "/job-")


def test_materialize_keeps_rows(spark):
    df = spark.range(100).withColumn("half", F.col("id") / 2)
    cut = materialize(df)
    assert sorted(r.id for r in cut.collect()) == list(range(100))
