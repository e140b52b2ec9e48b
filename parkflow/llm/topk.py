"""Exact search for the highest inner products, pruned by vector length and by single coordinates.

Vectors are sorted into buckets of similar length. For a query whose k-th best score so far is known, a
bucket's greatest length gives the cosine that a vector there must reach at least:

* over 1: nothing in the bucket can score high enough, and it is skipped;
* high: the unit vector's coordinates must lie in narrow intervals around the query's; the
  largest coordinates of the query are tested;
* low: such intervals exclude little, and only vectors that are too short are left out.

What remains is verified with whole products. First scores come from the longest vectors of all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.workers import ship_package
from parkflow.session import materialize

BUCKET = 4096
QUERIES = 4096
SEEDS = 1024
HIGH_COSINE = 0.6
FOCUS = 3


def scaled_vectors(table: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """id, vector (floor of scale times each component), size and length; unusable vectors left out."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    good = vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.coalesce(good, F.lit(False))).select(F.col(f"`{id_column}`").cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.where("id is not null").select("id", "vector", F.size("vector").alias("size"), F.sqrt(square).alias("length"))


def best_in_bucket(query: np.ndarray, length: float, floor: float, bucket: np.ndarray, lengths: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Places of the vectors that may reach ``floor``; the bucket is sorted by falling length."""
    if floor <= 0 or length == 0:
        return np.arange(len(lengths)) if floor <= 0 else np.zeros(0, np.int64)
    floor *= 1 - 1e-9
    cosine = floor / (length * lengths[0]) if lengths[0] else 2.0
    if cosine > 1:
        return np.zeros(0, np.int64)
    long = int(np.searchsorted(-lengths, -floor / length, "right"))
    if cosine < HIGH_COSINE:
        return np.arange(long)
    unit = query / length
    places = np.arange(long)
    for i in np.argsort(-np.abs(unit))[:FOCUS].tolist():
        # The angle to this axis differs from the query's by the allowed angle at most.
        axis, allowed = np.arccos(np.clip(unit[i], -1, 1)), np.arccos(cosine)
        low, high = np.cos(min(np.pi, axis + allowed)) - 1e-9, np.cos(max(0.0, axis - allowed)) + 1e-9
        own = units[places, i]
        places = places[(own >= low) & (own <= high)]
    return places


def highest_products(table: DataFrame, queries, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every row for which ``queries`` (a condition on the column ``id``) holds, its k highest scores.

    The score is the inner product of the scaled integer vectors; a row is no candidate for itself. Ties go to the
    smaller id. Returns query_id, rank, the candidate's id and score. Rows whose id or vector is null, or
    whose vector holds a null or non-finite component, take no part; vectors meet only those
    with as many components. Of repeated rows each is a query and a candidate of its own.
    """
    ship_package(table.sparkSession)
    vectors = scaled_vectors(table, scale, id_column, vector_column)
    buckets = max(1, -(-vectors.count() // BUCKET))
    placed = vectors.repartitionByRange(buckets, "size", F.desc("length"), "id").withColumn("bucket", F.spark_partition_id())
    rows = materialize(placed.withColumn("row", F.monotonically_increasing_id()))
    seeds = [(r["row"], np.array(r["vector"])) for r in rows.orderBy(F.desc("length"), "row").limit(SEEDS).collect()]
    by_size = {n: [s for s in seeds if len(s[1]) == n] for n in {len(v) for _, v in seeds}}
    seeded = {n: (np.array([r for r, _ in s]), np.stack([v for _, v in s])) for n, s in by_size.items()}

    @F.pandas_udf("double")
    def first_floor(row: pd.Series, vector: pd.Series) -> pd.Series:
        """The k-th best score among the longest vectors, or minus infinity."""
        out = []
        for own, v in zip(row, vector):
            ids, others = seeded.get(len(v), (np.zeros(0), np.zeros((0, len(v)), np.int64)))
            scores = (others @ np.asarray(v))[ids != own]
            out.append(float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf)
        return pd.Series(out, dtype="float64")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values(["length", "id"], ascending=[False, True])
            bucket, lengths = np.stack(right["vector"].to_list()).astype(np.int64), right["length"].to_numpy()
            ids, own = right["id"].to_numpy(), right["row"].to_numpy()
            units = bucket / np.maximum(lengths, 1e-300)[:, None]
            for row, query_id, vector, length, floor in zip(left["row"], left["id"], left["vector"], left["length"], left["floor"]):
                query = np.asarray(vector, np.int64)
                places = best_in_bucket(query, length, floor, bucket, lengths, units)
                places = places[own[places] != row]
                scores = bucket[places] @ query
                best = np.lexsort((ids[places], -scores))[:k]
                best = best[scores[best] >= floor]
                found.append(pd.DataFrame({"row": row, "query_id": query_id, "id": ids[places[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"row": [], "query_id": [], "id": [], "score": []}, dtype="int64")

    asked = materialize(rows.where(queries).withColumn("floor", first_floor("row", "vector")))
    groups = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    ranges = rows.groupBy("bucket", "size").agg(F.max("length").alias("longest"))
    # Queries go only to buckets with vectors that are long enough for them.
    sent = asked.drop("bucket").join(F.broadcast(ranges) if buckets <= 10_000 else ranges, "size").where(F.col("length") * F.col("longest") >= F.col("floor") * (1 - 1e-9))
    sent = sent.toDF(*sent.columns)  # columns of their own, as both sides stem from the same rows
    met = sent.groupBy("bucket", "size", "part").cogroup(rows.withColumn("part", parts).groupBy("bucket", "size", "part"))
    result = met.applyInPandas(search, "row long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return result.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
