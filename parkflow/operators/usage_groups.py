"""Kinds of neighbourhood: map cells grouped by the hours at which cars stand there."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.session import materialize


def daily_profiles(need: DataFrame) -> DataFrame:
    """``weight`` and ``profile`` of each cell: the sum of its expected_cars over the 24 hours, and each hour's share in it."""
    hours = [F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("expected_cars"))), F.lit(0.0)) for h in range(24)]
    cells = need.groupBy("grid_key").agg(F.array(*hours).alias("cars"))
    cells = cells.withColumn("weight", F.aggregate("cars", F.lit(0.0), lambda total, v: total + v)).where("weight > 0")
    return cells.select("grid_key", "weight", F.transform("cars", lambda v: v / F.col("weight")).alias("profile"))


def usage_groups(cells: DataFrame, k: int = 4, starts: int = 8) -> DataFrame:
    """``cells`` with ``cell_group``, from 1 to at most ``k``: the best of several k-means runs, cells counted by weight.

    Each run goes on until its centres stand still (to 1e-9), so every cell is in the group whose centre is nearest. With no
    more than ``k`` distinct profiles, each is a group of its own.
    """
    cells = materialize(cells.withColumn("_point", array_to_vector("profile")))
    distinct = cells.select("profile").distinct().limit(k + 1).collect()  # at most k + 1 rows
    if len(distinct) <= k:
        numbers = cells.sparkSession.createDataFrame([(r["profile"], i) for i, r in enumerate(distinct, 1)], "profile array<double>, cell_group int")
        return cells.drop("_point").join(F.broadcast(numbers), "profile").select(*cells.drop("_point").columns, "cell_group")
    search = KMeans(k=k, featuresCol="_point", weightCol="weight", predictionCol="_group", tol=1e-9, maxIter=1000)
    models = [search.copy({search.seed: seed}).fit(cells) for seed in range(starts)]
    # A run can end with fewer groups, if starting points coincide.
    best = min(models, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
    return best.transform(cells).withColumn("cell_group", F.col("_group") + 1).drop("_point", "_group")
