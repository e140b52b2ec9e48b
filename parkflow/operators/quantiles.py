"""Exact quantiles of large groups, of which no task holds all values.

Equal values are counted first. The distinct ones are then dealt out in ranges, and the ranges' counts tell
in which of them an order statistic lies. Only those ranges are ranked, each in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.session import materialize


def order_statistics(counts: DataFrame, groups: list[str], value: str, ranks: DataFrame) -> DataFrame:
    """``ranks`` (the groups and ``rank``, from 0) with the value at that rank of the group's sorted values.

    ``counts`` has one row per group and distinct value, with its number ``n``; ranks beyond a group's size are dropped.
    """
    ranged = counts.repartitionByRange(*groups, value).select(*groups, value, "n", F.spark_partition_id().alias("_range"))
    ranged = materialize(ranged)  # so that a range keeps its rows when a task is repeated
    sizes = ranged.groupBy(*groups, "_range").agg(F.sum("n").alias("_size"))
    through = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("_before", F.sum("_size").over(through) - F.col("_size"))
    asked = ranks.join(sizes, groups).where("rank >= _before and rank < _before + _size").drop("_size")
    wanted = asked.select(*groups, "_range", "_before").distinct()
    ordered = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(F.broadcast(wanted), [*groups, "_range"])  # at most as many rows as there are ranks
    ranked = ranked.withColumn("_through", F.col("_before") + F.sum("n").over(ordered)).drop("_before")
    found = asked.drop("_before").join(ranked, [*groups, "_range"])
    return found.where("rank < _through and rank >= _through - n").select(*groups, "rank", value)


def exact_quantiles(rows: DataFrame, groups: list[str], value: str, levels: list[float]) -> DataFrame:
    """Continuous quantiles of each group's non-null values: the groups and ``quantiles``, an array in the order of ``levels``.

    Between two order statistics the quantile is interpolated linearly. Groups without values have no row.
    """
    keys = groups or ["_all"]
    rows = rows if groups else rows.withColumn("_all", F.lit(1))
    counts = materialize(rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")))
    places = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(float(level)).alias("level")) for i, level in enumerate(levels))))
    place = F.col("level") * (F.col("size") - 1)
    asked = counts.groupBy(*keys).agg(F.sum("n").alias("size")).select("*", places.alias("p")).select(*keys, "size", "p.i", "p.level")
    asked = asked.select(*keys, "i", F.floor(place).alias("low"), (place - F.floor(place)).alias("part"))
    ranks = asked.select(*keys, F.explode(F.array("low", F.col("low") + 1)).alias("rank")).distinct()
    found = materialize(order_statistics(counts, keys, value, ranks))
    low, high = (found.select(*keys, F.col("rank").alias(name), F.col(value).cast("double").alias(f"_{name}")) for name in ("low", "high"))
    both = asked.withColumn("high", F.col("low") + 1).join(low, [*keys, "low"]).join(high, [*keys, "high"], "left")
    quantile = F.col("_low") + F.when(F.col("part") > 0, F.col("part") * (F.col("_high") - F.col("_low"))).otherwise(0.0)
    sorted_levels = F.array_sort(F.collect_list(F.struct("i", quantile.alias("q"))))
    out = both.groupBy(*keys).agg(F.transform(sorted_levels, lambda s: s["q"]).alias("quantiles"))
    return out if groups else out.drop("_all")
