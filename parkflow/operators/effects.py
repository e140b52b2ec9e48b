"""Additive-effects model: a mean plus hour, cell and weekday effects fitted one after another.

Each effect is the mean residual of the earlier fit at that level. Training rows are
first summed per (group, hour, cell, weekday) into a count ``n`` and a sum ``s`` of
the target, so every later step works on that compact table instead of the rows:
an effect is sum(s - n * fitted) / sum(n) over its level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Factor order of the model: hour of day, then map cell, then weekday.
FACTORS = ["hour", "grid_key", "weekday"]


def training_cells(train: DataFrame, group_cols: list[str], target: str = "y") -> DataFrame:
    """Training rows summed per (group, hour, grid_key, weekday)."""
    return train.groupBy(*group_cols, *FACTORS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(target).cast("double")).alias("s")
    )


def fit(cells: DataFrame, group_cols: list[str], factors: list[str] | None = None) -> dict[str, DataFrame]:
    """Fit the mean and one effect table per factor, in order.

    Returns ``{"mu": (group, mu, rows), factor: (group, factor, effect, rows), ...}``.
    Effect tables for hour and weekday have at most 24 and 7 rows per group and are
    broadcast; the cell table grows with the map and is joined normally.
    """
    factors = factors or FACTORS
    mu = cells.groupBy(*group_cols).agg((F.sum("s") / F.sum("n")).alias("mu"), F.sum("n").alias("rows"))
    fitted = cells.join(F.broadcast(mu.select(*group_cols, "mu")), group_cols).withColumn("_fit", F.col("mu"))
    model = {"mu": mu}
    for factor in factors:
        eff = fitted.groupBy(*group_cols, factor).agg(
            (F.sum(F.col("s") - F.col("n") * F.col("_fit")) / F.sum("n")).alias("effect"), F.sum("n").alias("rows")
        )
        model[factor] = eff
        table = eff.select(*group_cols, factor, F.col("effect").alias(f"_b_{factor}"))
        if factor != "grid_key":
            table = F.broadcast(table)
        fitted = fitted.join(table, [*group_cols, factor]).withColumn("_fit", F.col("_fit") + F.col(f"_b_{factor}")).drop(
            f"_b_{factor}"
        )
    return model


def predict(rows: DataFrame, model: dict[str, DataFrame], group_cols: list[str], factors: list[str]) -> DataFrame:
    """Adds ``prediction`` = mu + the effects of ``factors`` at the row's levels (null if a level is unseen)."""
    out = rows.join(F.broadcast(model["mu"].select(*group_cols, "mu")), group_cols, "left").withColumn("prediction", F.col("mu"))
    for factor in factors:
        table = model[factor].select(*group_cols, factor, F.col("effect").alias(f"_b_{factor}"))
        if factor != "grid_key":
            table = F.broadcast(table)
        out = out.join(table, [*group_cols, factor], "left").withColumn(
            "prediction", F.col("prediction") + F.col(f"_b_{factor}")
        ).drop(f"_b_{factor}")
    return out.drop("mu")


def nested_errors(rows: DataFrame, model: dict[str, DataFrame], group_cols: list[str], keys: list[str], target: str = "y") -> DataFrame:
    """Errors of the mean alone and after each effect is added in turn, per ``keys``, from one pass.

    ``rmse`` is an array: with 0, 1, 2, ... effects. Also returns ``rows``, ``unseen_rows`` (their cell has no
    effect, which adds 0 like any unseen level) and ``bias``, the mean of prediction - target with all effects. Rows that
    agree in the keys, all levels and the target are summed before they are joined with the model.
    """
    factors = [f for f in FACTORS if f in model]
    by = list(dict.fromkeys([*group_cols, *keys, *factors, target]))
    out = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    out = out.join(F.broadcast(model["mu"].select(*group_cols, "mu")), group_cols)
    error = F.col("mu") - F.col(target).cast("double")
    errors = [error]
    for factor in factors:
        table = model[factor].select(*group_cols, factor, F.col("effect").alias(f"_b_{factor}"))
        out = out.join(table if factor == "grid_key" else F.broadcast(table), [*group_cols, factor], "left")
        error = error + F.coalesce(F.col(f"_b_{factor}"), F.lit(0.0))
        errors.append(error)
    unseen = F.when(F.col("_b_grid_key").isNull(), F.col("_n")).otherwise(0)
    n = F.sum("_n")
    return out.groupBy(*keys).agg(
        n.alias("rows"),
        F.sum(unseen).alias("unseen_rows"),
        F.array(*(F.sqrt(F.sum(F.col("_n") * e * e) / n) for e in errors)).alias("rmse"),
        (F.sum(F.col("_n") * errors[-1]) / n).alias("bias"),
    )


def rmse(pred: DataFrame, group_cols: list[str], target: str = "y", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error per group, with the number of scored rows."""
    err = F.col(target).cast("double") - F.col(prediction)
    return pred.groupBy(*group_cols).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.col(prediction)).alias("test_rows")
    )


def effect_table(model: dict[str, DataFrame], group_cols: list[str], factors: list[str]) -> DataFrame:
    """All effect tables in long form: (group, factor, level, effect, rows)."""
    parts = [
        model[f].select(*group_cols, F.lit(f).alias("factor"), F.col(f).cast("bigint").alias("level"), "effect", "rows")
        for f in factors
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forecast_grid(model: dict[str, DataFrame], group_cols: list[str]) -> DataFrame:
    """Prediction for every (cell, weekday, hour) whose levels each occur in training.

    The hour and weekday effects (at most 24 x 7 pairs per group) are combined into
    one array per group, broadcast, and exploded against the cell table, so the
    output is produced in parallel by cell.
    """
    hours = model["hour"].groupBy(*group_cols).agg(F.collect_list(F.struct("hour", F.col("effect").alias("bh"))).alias("_h"))
    days = model["weekday"].groupBy(*group_cols).agg(F.collect_list(F.struct("weekday", F.col("effect").alias("bw"))).alias("_w"))
    pairs = (
        hours.join(days, group_cols)
        .join(model["mu"].select(*group_cols, "mu"), group_cols)
        .select(
            *group_cols,
            F.flatten(
                F.transform(
                    "_h",
                    lambda h: F.transform(
                        "_w",
                        lambda w: F.struct(
                            h["hour"].alias("hour"), w["weekday"].alias("weekday"), (F.col("mu") + h["bh"] + w["bw"]).alias("base")
                        ),
                    ),
                )
            ).alias("_pairs"),
        )
    )
    cells = model["grid_key"].select(*group_cols, "grid_key", F.col("effect").alias("bg"))
    out = cells.join(F.broadcast(pairs), group_cols).select(*group_cols, "grid_key", "bg", F.explode("_pairs").alias("p"))
    return out.select(
        *group_cols, "grid_key", F.col("p.weekday").alias("weekday"), F.col("p.hour").alias("hour"),
        (F.col("p.base") + F.col("bg")).alias("prediction"),
    )


def model_table(model: dict[str, DataFrame], group_cols: list[str]) -> DataFrame:
    """A whole model as one table, for storage: the effects, and the mean as a factor without a level."""
    mean = model["mu"].select(*group_cols, F.lit("mean").alias("factor"), F.lit(None).cast("bigint").alias("level"), F.col("mu").alias("effect"), "rows")
    return effect_table(model, group_cols, [f for f in FACTORS if f in model]).unionByName(mean)


def model_from_table(table: DataFrame, group_cols: list[str]) -> dict[str, DataFrame]:
    """The model that :func:`model_table` made the table of."""
    model = {"mu": table.where("factor = 'mean'").select(*group_cols, F.col("effect").alias("mu"), "rows")}
    for factor in FACTORS:
        kind = "bigint" if factor == "grid_key" else "int"
        model[factor] = table.where(F.col("factor") == factor).select(*group_cols, F.col("level").cast(kind).alias(factor), "effect", "rows")
    return model
