"""Reproducible stratified train/test splits of snapshot rows, and period slicing.

The test sample is exact and independent of partitioning: rows are ordered within
their stratum by a seeded md5 of their id. Instead of one window per stratum (at
most four strata, so at most four tasks), rows are counted per (stratum, hash
prefix); running totals over that small table locate the prefix where the test
sample ends, and only the rows of that one prefix are ranked.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.session import keep_rows, materialize

# The three study periods: one local day, one local week, and the whole feed.
DEFAULT_PERIODS = {
    "day": (_dt.date(2026, 3, 14), _dt.date(2026, 3, 14)),
    "week": (_dt.date(2026, 3, 19), _dt.date(2026, 3, 25)),
    "full": None,
}

# Quantile levels whose distinct values cut the target into strata.
STRATA_LEVELS = [0.0, 0.25, 0.5, 0.75, 1.0]


def period_rows(enriched: DataFrame, periods: dict | None = None, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """One row per (period, row) for the rows inside each period, with a ``period`` column.

    All periods come from one pass over the rows: each row is tagged with the
    periods it falls in and exploded.
    """
    periods = DEFAULT_PERIODS if periods is None else periods
    day = C.local_day("ts", offset_hours)
    tags = []
    for name, span in periods.items():
        if span is None:
            cond = F.lit(True)
        else:
            first, last = C.as_date(span[0]), C.as_date(span[1])
            cond = day.between(F.lit(first), F.lit(last))
        tags.append(F.when(cond, F.lit(name)))
    names = F.filter(F.array(*tags), lambda p: p.isNotNull())
    return enriched.withColumn("period", F.explode(names))


def strata(rows: DataFrame, target: str, group_cols: list[str]) -> DataFrame:
    """Adds ``bin``: the target's stratum among the intervals cut by its distinct quantiles.

    The cuts come from an exact percentile per group; its buffer holds one count
    per distinct target value, which is small for a count of cars.
    """
    if not group_cols:
        return strata(rows.withColumn("_all", F.lit(1)), target, ["_all"]).drop("_all")
    cuts = rows.groupBy(*group_cols).agg(
        F.array_sort(F.array_distinct(F.percentile(F.col(target).cast("double"), STRATA_LEVELS))).alias("_cuts")
    )
    joined = rows.join(F.broadcast(cuts), group_cols)
    below = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(target).cast("double")))
    return joined.withColumn("bin", F.greatest(F.lit(1), below).cast("int")).drop("_cuts")


def stratified_split(
    rows: DataFrame,
    target: str = "y",
    id_col: str = "row_id",
    share: Decimal | str = Decimal("0.1"),
    seed: int = 1,
    group_cols: list[str] | None = None,
    prefix_len: int = 4,
) -> DataFrame:
    """Adds ``bin`` and ``is_test``: in each bin of n rows, the first ceil(share * n) rows in
    order of md5('<seed>:<id>') and then id are test rows.

    ``share`` is a decimal so that ceil(share * n) is exact.
    """
    groups = list(group_cols or [])
    share = Decimal(str(share))
    binned = strata(rows, target, groups)
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    binned = binned.withColumn("_h", h).withColumn("_p", F.substring("_h", 1, prefix_len))
    keys = [*groups, "bin"]
    counts = binned.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_c"))
    through = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    scale = len(str(share).split(".")[-1]) if "." in str(share) else 0
    share_lit = F.lit(share).cast(f"decimal(20,{scale})")
    counts = counts.withColumns(
        {
            "_through": F.sum("_c").over(through),
            "_m": F.ceil(F.sum("_c").over(whole).cast("decimal(20,0)") * share_lit),
        }
    )
    boundary = counts.where(
        ((F.col("_through") - F.col("_c")) < F.col("_m")) & (F.col("_through") >= F.col("_m"))
    ).select(*keys, F.col("_p").alias("_edge"), (F.col("_through") - F.col("_c")).alias("_before"), "_m")
    assigned = binned.join(F.broadcast(boundary), keys, "left").withColumn(
        "is_test",
        F.when(F.col("_edge").isNull(), F.lit(False))
        .when(F.col("_p") < F.col("_edge"), F.lit(True))
        .when(F.col("_p") > F.col("_edge"), F.lit(False)),
    )
    settled = assigned.where(F.col("is_test").isNotNull())
    edge = assigned.where(F.col("is_test").isNull())
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_h", id_col))
    edge = edge.withColumn("is_test", (F.col("_before") + rank) <= F.col("_m"))
    return settled.unionByName(edge).drop("_h", "_p", "_edge", "_before", "_m")


def drop_unseen(split: DataFrame, keys: list[str], group_cols: list[str], role_col: str = "is_test") -> DataFrame:
    """Removes test rows any of whose ``keys`` does not occur among the group's train rows.

    Each key is checked separately with a semi join against the distinct train values, which come from one pass over
    the train rows. The test rows that stay are kept, so that reading the result again costs no more joins.
    """
    train = split.where(~F.col(role_col))
    test = split.where(F.col(role_col))
    levels = materialize(train.select(*group_cols, *keys).distinct())
    for key in keys:
        seen = levels.select(*group_cols, key).distinct()
        test = test.join(seen, [*group_cols, key], "left_semi")
    return train.unionByName(keep_rows(test, "test-rows"))
