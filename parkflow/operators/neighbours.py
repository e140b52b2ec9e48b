"""Exact k-nearest-neighbour regression on several features, each scaled by its spread.

The squared distance is the sum of (difference / scale)^2. Features are integers and scales are whole quarters
(ranges between quartiles of integers), so all squares have a common denominator, and distances are compared as
exact integers: a feature with scale r/4 weighs L / r^2, where L is the least common multiple of all r^2.

Training rows and queries collapse to distinct points. The feature space is cut into boxes, and each query is compared
with the points of its own box and those around it. It is settled once its k-th neighbour is nearer than what
lies outside these; for the rest the boxes grow, ring by ring. The few queries that stay far from everything
are compared with all distinct points in the end, dealt over many tasks.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor, lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.operators.quantiles import exact_quantiles
from parkflow.session import materialize

# Half the edge of a box in units of the finest feature step; None: everything.
RINGS = (1, 4, 16, None)
SPREAD = 64


def quartile_ranges(rows: DataFrame, features: list[str]) -> dict[str, Fraction]:
    """The range between the continuous quartiles of each integer feature, exactly; 1 where it is 0."""
    cells = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    found = exact_quantiles(rows.select(F.inline(cells)), ["feature"], "value", [0.25, 0.75]).collect()
    ranges = {r["feature"]: Fraction(r["quantiles"][1]) - Fraction(r["quantiles"][0]) for r in found}
    return {f: ranges.get(f) or Fraction(1) for f in features}


def feature_weights(scales: dict[str, Fraction]) -> tuple[dict[str, int], int]:
    """Integer weights of the squared differences, and the common factor L by which squared distances are multiplied."""
    squares = {f: scale**2 for f, scale in scales.items()}
    common = lcm(*(s.numerator for s in squares.values()))
    return {f: common * s.denominator // s.numerator for f, s in squares.items()}, common


def _near(queries: DataFrame, points: DataFrame, weights: dict[str, int], reach: dict[str, int] | None) -> DataFrame:
    """Queries with the points of the boxes around them: q (the query), d2, n and s."""
    if reach is None:
        left = queries.withColumn("_box", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        right = points.withColumn("_box", F.pmod(F.xxhash64(*weights), F.lit(SPREAD)).cast("int"))
    else:
        left, right = queries, points
        box, boxes = [], []
        for f, r in reach.items():
            right = right.withColumn(f"_{f}", F.floor(F.col(f) / F.lit(r + 1)))
            own = F.floor(F.col(f"q.{f}") / F.lit(r + 1))
            left = left.withColumn(f"_{f}", F.explode(F.array(own - 1, own, own + 1)))
            box.append(F.col(f"_{f}"))
            boxes.append(f"_{f}")
        left, right = (side.withColumn("_box", F.struct(*box)).drop(*boxes) for side in (left, right))
    gaps = {f: (F.col(f) - F.col(f"q.{f}")).cast("decimal(18,0)") for f in weights}
    terms = [(gap * gap).cast("decimal(38,0)") * F.lit(str(weights[f])).cast("decimal(38,0)") for f, gap in gaps.items()]
    d2 = sum(terms[1:], terms[0]).cast("decimal(38,0)")
    return left.join(right, "_box").select("q", d2.alias("d2"), "n", "s")


def _settle(near: DataFrame, ks: list[int], limit: int | None) -> DataFrame:
    """For each query and k the mean of its neighbours, and whether all of them lie within the squared distance ``limit``."""
    by_distance = near.groupBy("q", "d2").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    nearer = Window.partitionBy("q").orderBy("d2").rowsBetween(Window.unboundedPreceding, 0)
    running = by_distance.select("q", "d2", F.sum("n").over(nearer).alias("n"), F.sum("s").over(nearer).alias("s"))
    mean = F.struct("d2", (F.col("s") / F.col("n")).alias("p"))
    picks = [F.min(F.when(F.col("n") >= k, mean)).alias(f"_{k}") for k in ks]
    found = running.groupBy("q").agg(*picks, F.max(F.struct("d2", (F.col("s") / F.col("n")).alias("p"))).alias("_all"))
    if limit is None:
        means, settled = [F.coalesce(f"_{k}", "_all")["p"].alias(f"pred_{k}") for k in ks], F.lit(True)
    else:
        means = [F.col(f"_{k}.p").alias(f"pred_{k}") for k in ks]
        settled = F.coalesce(F.col(f"_{max(ks)}.d2") <= F.lit(str(limit)).cast("decimal(38,0)"), F.lit(False))
    return found.select("q", *means, settled.alias("settled"))


def predict_by_neighbours(test: DataFrame, train: DataFrame, scales: dict[str, Fraction], ks: list[int], target: str = "y") -> DataFrame:
    """``test`` with ``pred_<k>``: the mean target of the train rows no farther than the k-th nearest one, ties included.

    ``scales`` names the features, integer columns without nulls. With fewer than k train rows all count; without any
    the prediction is null.
    """
    features = list(scales)
    weights, common = feature_weights(scales)
    points = materialize(train.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(target).cast("double")).alias("s")))
    pending = materialize(test.select(F.struct(*features).alias("q")).distinct())
    # A radius of one step of the finest feature; a feature's reach is how many of its steps fit into the radius.
    step = 1 / max(scales.values())
    done = []
    for ring in RINGS:
        radius = None if ring is None else ring * step
        reach = None if radius is None else {f: floor(radius * scale) for f, scale in scales.items()}
        limit = None if radius is None else floor(radius**2 * common)
        found = materialize(_settle(_near(pending, points, weights, reach), ks, limit))
        done.append(found.where("settled"))
        pending = materialize(pending.join(done[-1], "q", "left_anti"))
        if pending.isEmpty():
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return test.withColumn("q", F.struct(*features)).join(out.drop("settled"), "q", "left").drop("q")
