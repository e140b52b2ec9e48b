"""Exact k-nearest-neighbour regression on (hour, grid_key), as a distributed search.

Distance is sqrt((hour - hour')^2 + (key - key')^2) on unscaled values, so the cell
key dominates. Squared distances are exact decimals (they exceed 64-bit integers).
The neighbours of a query are all training rows at a distance no larger than the
k-th smallest, so rows tied with the k-th all count.

1. Training rows collapse to distinct feature points with a weight ``n`` (rows)
   and a target sum ``s``; queries collapse to distinct points. The work grows
   with the number of distinct (hour, cell) points, not with rows.
2. A query whose own point has at least k rows is answered by it: nothing is closer,
   and no other point is at distance 0. In a long feed these are nearly all.
3. Candidates of any other query are the points whose key lies within a radius R. Both
   sides are bucketed by floor(key / (R + 1)) and joined on adjacent buckets.
4. Per query and distance, weights are summed; the k-th distance is the first whose
   running weight reaches k. If it is at most R, every closer point was a candidate,
   so the answer is exact. Queries not settled are retried with a larger radius;
   the last radius spans all keys of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.session import materialize

FIRST_RADIUS = 30
RADIUS_GROWTH = 16


def feature_points(rows: DataFrame, group_cols: list[str], target: str = "y", weight: str | None = None) -> DataFrame:
    """Training rows summed per (group, hour, grid_key): weight ``n`` and target sum ``s``."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return rows.groupBy(*group_cols, "hour", "grid_key").agg(
        F.sum(w).alias("n"), F.sum(w * F.col(target).cast("double")).alias("s")
    )


def _candidates(queries: DataFrame, points: DataFrame, group_cols: list[str], radius: int) -> DataFrame:
    width = radius + 1
    q = queries.withColumn("_b", F.floor(F.col("q_key") / F.lit(width))).withColumn(
        "_b", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1))
    )
    p = points.withColumn("_b", F.floor(F.col("grid_key") / F.lit(width)))
    dk = F.col("grid_key").cast("decimal(20,0)") - F.col("q_key").cast("decimal(20,0)")
    dh = (F.col("hour") - F.col("q_hour")).cast("decimal(20,0)")
    pairs = q.join(p, [*group_cols, "_b"]).where(F.abs(F.col("grid_key") - F.col("q_key")) <= F.lit(radius))
    return pairs.select(
        *group_cols, "q_hour", "q_key", (dh * dh + dk * dk).cast("decimal(38,0)").alias("d2"), "n", "s"
    )


def _resolve(cands: DataFrame, group_cols: list[str], ks: list[int], radius: int | None) -> DataFrame:
    """Per query: for each k, the prediction if settled within ``radius`` (None: search covers all)."""
    qkey = [*group_cols, "q_hour", "q_key"]
    by_d = cands.groupBy(*qkey, "d2").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    run = Window.partitionBy(*qkey).orderBy("d2").rowsBetween(Window.unboundedPreceding, 0)
    cum = by_d.withColumns({"_cn": F.sum("n").over(run), "_cs": F.sum("s").over(run)})
    aggs = []
    for k in ks:
        reach = F.struct(F.col("d2"), (F.col("_cs") / F.col("_cn")).alias("p"))
        aggs.append(F.min(F.when(F.col("_cn") >= F.lit(float(k)), reach)).alias(f"_k{k}"))
    aggs += [F.sum("n").alias("_tn"), F.sum("s").alias("_ts")]
    per_q = cum.groupBy(*qkey).agg(*aggs)
    r2 = None if radius is None else F.lit(radius).cast("decimal(38,0)") * F.lit(radius).cast("decimal(38,0)")
    cols = []
    settled_all = F.lit(True)
    for k in ks:
        hit = F.col(f"_k{k}")
        if r2 is None:
            pred = F.when(hit.isNotNull(), hit["p"]).otherwise(F.col("_ts") / F.col("_tn"))
            ok = F.lit(True)
        else:
            ok = hit.isNotNull() & (hit["d2"] <= r2)
            pred = F.when(ok, hit["p"])
        cols.append(pred.alias(f"pred_{k}"))
        settled_all = settled_all & ok
    return per_q.select(*qkey, *cols, settled_all.alias("_settled"))


def knn_predict_points(
    queries: DataFrame,
    points: DataFrame,
    group_cols: list[str],
    ks: list[int],
    first_radius: int = FIRST_RADIUS,
    growth: int = RADIUS_GROWTH,
) -> DataFrame:
    """Predictions for distinct query points (group, q_hour, q_key), one column ``pred_<k>`` per k.

    Runs rounds of growing radius; each round's unsettled queries are checkpointed
    so the lineage stays short. The number of rounds is logarithmic in the key span.
    Queries whose group has no training point get null predictions.
    """
    qkey = [*group_cols, "q_hour", "q_key"]
    queries = materialize(queries.select(*qkey).distinct())
    points = materialize(points)  # read in each round
    own = points.groupBy(*group_cols, F.col("hour").alias("q_hour"), F.col("grid_key").alias("q_key")).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    answered = queries.join(own.where(F.col("n") >= max(ks)), qkey)
    answered = materialize(answered.select(*qkey, *((F.col("s") / F.col("n")).alias(f"pred_{k}") for k in ks)))
    pending = materialize(queries.join(answered.select(*qkey), qkey, "left_anti"))
    if pending.isEmpty():
        return answered
    bounds = points.agg(F.min("grid_key").alias("lo"), F.max("grid_key").alias("hi")).first()
    qbounds = pending.agg(F.min("q_key").alias("lo"), F.max("q_key").alias("hi")).first()
    nulls = [F.lit(None).cast("double").alias(f"pred_{k}") for k in ks]
    if bounds["lo"] is None or qbounds["lo"] is None:
        return answered.unionByName(pending.select(*qkey, *nulls))
    full_span = int(max(bounds["hi"], qbounds["hi"]) - min(bounds["lo"], qbounds["lo"])) + 1
    done = [answered]
    radius = min(first_radius, full_span)
    while True:
        final = radius >= full_span
        res = _resolve(_candidates(pending, points, group_cols, radius), group_cols, ks, None if final else radius)
        if final:
            done.append(res.drop("_settled"))
            break
        res = materialize(res)
        settled = res.where("_settled").drop("_settled")
        done.append(settled)
        pending = materialize(pending.join(settled.select(*qkey), qkey, "left_anti"))
        if pending.isEmpty():
            break
        radius = min(radius * growth, full_span)
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    missing = queries.join(out.select(*qkey), qkey, "left_anti").select(*qkey, *nulls)
    return out.unionByName(missing)


def attach_predictions(test: DataFrame, preds: DataFrame, group_cols: list[str], ks: list[int]) -> DataFrame:
    """Joins point predictions back to test rows and unpivots them to (k, prediction)."""
    p = preds.withColumnRenamed("q_hour", "hour").withColumnRenamed("q_key", "grid_key")
    joined = test.join(p, [*group_cols, "hour", "grid_key"], "left")
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"pred_{k}").alias("prediction")) for k in ks]))
    out = joined.select(*test.columns, stacked.alias("_kp"))
    return out.select(*test.columns, F.col("_kp.k").cast("int").alias("k"), F.col("_kp.prediction").alias("prediction"))
