"""The modelling job: split each period, fit additive-effects and kNN models, and score them.

Periods are one local day, one local week and the whole feed. Each period's rows
are split once (stratified on the number of parked cars) and test rows with a
cell, hour or weekday unseen in training are dropped. Every model of a run reuses
the same checkpointed split.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators import bootstrap as B
from parkflow.operators import effects as E
from parkflow.operators import knn as N
from parkflow.operators import neighbours as NB
from parkflow.operators import snapshots as S
from parkflow.operators import split as SP
from parkflow.plans import sql_parts as Q
from parkflow.plans.ingest_jobs import ingest_feed_files
from parkflow.session import keep_rows, materialize, read_or_none, round_doubles, scratch_path
from parkflow.sources.tables import read_snapshots

GROUP = ["period"]
KS = [5, 7, 9]
SPLIT_SCHEMA = "period string, row_id bigint, role string, y int, hour int, weekday int, grid_key bigint, grid_lat double, grid_lon double"
MODEL_SCHEMA = "period string, factor string, level bigint, effect double, rows bigint"
PERIOD_LABELS = {"day": "One Day", "week": "One Week", "full": "Full Sample"}


def modelling_rows(spark: SparkSession, source_dir: str, periods: dict | None = None) -> DataFrame:
    """Current, enriched rows with a known target ``y``, once per period they fall in."""
    raw = read_snapshots(spark, source_dir)
    spans = list((SP.DEFAULT_PERIODS if periods is None else periods).values())
    if spans and all(spans):
        # All copies of a snapshot row share its ts, so the range may come before the deduplication and reach the scan.
        raw = raw.where(reduce(or_, (C.local_days_predicate(first, last) for first, last in spans)))
    rows = S.enrich(S.current_rows(raw)).where(F.col("total_cars").isNotNull())
    rows = rows.withColumn("y", F.col("total_cars")).select(
        "row_id", "ts", "y", "hour", "weekday", "grid_key", "grid_lat", "grid_lon"
    )
    return SP.period_rows(rows, periods)


def build_splits(
    spark: SparkSession,
    source_dir: str,
    periods: dict | None = None,
    seed: int = 1,
    share: Decimal | str = Decimal("0.1"),
) -> DataFrame:
    """Train and test rows per period with ``role``; unseen test keys removed.

    The rows are stored before and after they are split, as each is read several times, mostly for a few columns.
    """
    rows = keep_rows(modelling_rows(spark, source_dir, periods), "modelling-rows")
    split = keep_rows(SP.stratified_split(rows, "y", "row_id", share, seed, GROUP), "split-rows")
    covered = SP.drop_unseen(split, ["grid_key", "hour", "weekday"], GROUP)
    return covered.withColumn("role", F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")))


def stratified_split(spark: SparkSession, source_dir: str, period: str = "full", seed: int = 1) -> DataFrame:
    periods = {period: SP.DEFAULT_PERIODS[period]}
    rows = modelling_rows(spark, source_dir, periods)
    return SP.stratified_split(rows, "y", "row_id", Decimal("0.1"), seed, GROUP).select("row_id", "y", "bin", "is_test")


SPLIT_COLUMNS = ["period", "row_id", "role", "y", "hour", "weekday", "grid_key"]


def period_splits(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Train and test rows of each period. With ``output`` they are stored there, for the ``split`` of the model jobs."""
    out = build_splits(spark, source_dir)
    if output:
        out.select(*SPLIT_COLUMNS, "grid_lat", "grid_lon").write.mode("overwrite").partitionBy("period").parquet(output)
        out = spark.read.schema(SPLIT_SCHEMA).parquet(output)
    return out.select(*SPLIT_COLUMNS)


class Models:
    """Fitted models over one split, shared by every report of a run."""

    def __init__(self, splits: DataFrame):
        self.splits = splits
        self.train = splits.where(F.col("role") == "train")
        self.test = splits.where(F.col("role") == "test")
        self.model = E.fit(materialize(E.training_cells(self.train, GROUP)), GROUP)

    def scores(self, factors: list[str]) -> DataFrame:
        pred = E.predict(self.test, self.model, GROUP, factors)
        return E.rmse(pred, GROUP)

    def knn(self, ks: list[int] = KS, periods: list[str] | None = None) -> DataFrame:
        train, test = self.train, self.test
        if periods:
            train = train.where(F.col("period").isin(periods))
            test = test.where(F.col("period").isin(periods))
        points = N.feature_points(train, GROUP)
        queries = test.select(*GROUP, F.col("hour").alias("q_hour"), F.col("grid_key").alias("q_key")).distinct()
        preds = N.knn_predict_points(queries, points, GROUP, ks)
        return N.attach_predictions(test.select(*GROUP, "row_id", "y", "hour", "grid_key", "grid_lat", "grid_lon"), preds, GROUP, ks)


def _models(spark: SparkSession, source_dir: str, only: str | None = None, split: str | None = None) -> Models:
    """Models of all periods, or of one, for which only its days are read.

    ``split`` is a folder to which :func:`period_splits` stored its rows; with it nothing is split again.
    """
    if split:
        stored = spark.read.schema(SPLIT_SCHEMA).parquet(split)
        return Models(stored.where(F.col("period") == only) if only else stored)
    periods = {only: SP.DEFAULT_PERIODS[only]} if only else None
    return Models(build_splits(spark, source_dir, periods))


def training_mean(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    m = _models(spark, source_dir, split=split)
    counts = m.splits.groupBy("period").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"), F.count_if(F.col("role") == "test").alias("test_rows")
    )
    out = m.model["mu"].select("period", "mu").join(counts, "period")
    return round_doubles(out, decimals)


def residual_effects(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    m = _models(spark, source_dir, split=split)
    table = E.effect_table(m.model, GROUP, E.FACTORS)
    table = table.where((F.col("factor") != "weekday") | (F.col("period") != "day"))
    return round_doubles(table, decimals)


def baseline_model(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    return round_doubles(_models(spark, source_dir, split=split).scores([]), decimals)


def hour_model(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    return round_doubles(_models(spark, source_dir, split=split).scores(["hour"]).select("period", "rmse"), decimals)


def hour_grid_model(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    return round_doubles(_models(spark, source_dir, split=split).scores(["hour", "grid_key"]).select("period", "rmse"), decimals)


def hour_grid_weekday_model(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    out = _models(spark, source_dir, split=split).scores(E.FACTORS).where(F.col("period").isin("week", "full"))
    return round_doubles(out.select("period", "rmse"), decimals)


def effects_prediction_map(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    m = _models(spark, source_dir, "day", split=split)
    pred = E.predict(m.test.where(F.col("period") == "day"), m.model, GROUP, ["hour", "grid_key"])
    return round_doubles(pred.select("row_id", "grid_lon", "grid_lat", "y", "prediction"), decimals)


def availability_forecast_grid(spark: SparkSession, source_dir: str, output: str | None = None, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    m = _models(spark, source_dir, split=split)
    full = {name: t.where(F.col("period") == "full") for name, t in m.model.items()}
    out = E.forecast_grid(full, GROUP).select("grid_key", "weekday", "hour", "prediction")
    if output:
        out.write.mode("overwrite").parquet(output)
    return round_doubles(out, decimals)


def knn_predict(spark: SparkSession, source_dir: str, period: str = "day", k: int = 5, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    pred = _models(spark, source_dir, period, split=split).knn([k], [period])
    return round_doubles(pred.select("row_id", "k", "y", "prediction"), decimals)


def knn_rmse_by_period(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    pred = _models(spark, source_dir, split=split).knn(KS)
    return round_doubles(E.rmse(pred, ["period", "k"]), decimals)


def knn_rmse(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    pred = _models(spark, source_dir, "day", split=split).knn(KS, ["day"])
    return round_doubles(E.rmse(pred, ["k"]), decimals)


def knn_prediction_map(spark: SparkSession, source_dir: str, k: int = 5, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    pred = _models(spark, source_dir, "day", split=split).knn([k], ["day"])
    return round_doubles(pred.select("row_id", "grid_lon", "grid_lat", "y", "prediction"), decimals)


NEIGHBOUR_FEATURES = ("hour", "lat_index", "lon_index")


def knn_scaled_features(
    spark: SparkSession, source_dir: str, features: tuple[str, ...] = NEIGHBOUR_FEATURES, decimals: int | None = 6, split: str | None = None
) -> DataFrame:
    """Held-out error of kNN with each feature divided by its interquartile range, next to the unscaled distance.

    ``features`` may name hour, weekday, grid_key and the cell's lat_index and lon_index.
    """
    m = _models(spark, source_dir, "day", split=split)
    cells = {name: F.round(F.col(degrees) * C.GRID_SCALE).cast("bigint") for name, degrees in (("lat_index", "grid_lat"), ("lon_index", "grid_lon"))}
    train, test = (rows.withColumns(cells).select("y", *features) for rows in (m.train, m.test))
    found = NB.predict_by_neighbours(test, train, NB.quartile_ranges(train, list(features)), KS)
    errors = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"pred_{k}").alias("prediction")) for k in KS)))
    scaled = E.rmse(found.select("y", errors.alias("p")).select("y", "p.*"), ["k"]).withColumn("distance", F.lit("scaled"))
    unscaled = E.rmse(m.knn(KS, ["day"]), ["k"]).withColumn("distance", F.lit("unscaled"))
    return round_doubles(unscaled.unionByName(scaled).select("distance", "k", "rmse", "test_rows"), decimals)


def tuning_curve(train: DataFrame, ks: list[int] = KS, replicates: int = 25, seed: int = 1) -> DataFrame:
    """Bootstrap kNN error per k: mean and sample sd over replicates of RMSE, R^2 and MAE.

    Each replicate predicts its hold-out rows from its drawn rows, where a row drawn m times counts m times. Rows
    are summed per (hour, cell, y) first, so the work grows with these, not with rows times replicates. All
    replicates run in one search keyed by ``replicate``.
    """
    groups = materialize(train.groupBy("hour", "grid_key", "y").agg(F.count(F.lit(1)).alias("n")))
    drawn = materialize(B.group_draws(groups, replicates, seed).drop("n"))
    rep = ["replicate"]
    points = N.feature_points(drawn.where("draws > 0"), rep, weight="draws")
    held = drawn.where("held > 0")
    queries = held.select(*rep, F.col("hour").alias("q_hour"), F.col("grid_key").alias("q_key")).distinct()
    preds = N.knn_predict_points(queries, points, rep, ks)
    scored = N.attach_predictions(held.select(*rep, "held", "y", "hour", "grid_key"), preds, rep, ks).where("prediction is not null")
    y, p, w = F.col("y").cast("double"), F.col("prediction"), F.col("held")
    sums = {"w": w, "e2": w * (y - p) * (y - p), "e1": w * F.abs(y - p), "y": w * y, "p": w * p, "yy": w * y * y, "pp": w * p * p, "yp": w * y * p}
    per = scored.groupBy("k", "replicate").agg(*(F.sum(c).alias(f"_{name}") for name, c in sums.items()))

    def spread(a: str, b: str) -> F.Column:
        return F.col(f"_{a}{b}") / F.col("_w") - F.col(f"_{a}") * F.col(f"_{b}") / (F.col("_w") * F.col("_w"))

    per = per.select(
        "k",
        "replicate",
        F.sqrt(F.col("_e2") / F.col("_w")).alias("rmse"),
        (F.col("_e1") / F.col("_w")).alias("mae"),
        F.try_divide(spread("y", "p") * spread("y", "p"), spread("y", "y") * spread("p", "p")).alias("rsquared"),
    )
    return per.groupBy("k").agg(
        F.avg("rmse").alias("rmse_mean"),
        F.stddev_samp("rmse").alias("rmse_sd"),
        F.avg("rsquared").alias("rsquared_mean"),
        F.stddev_samp("rsquared").alias("rsquared_sd"),
        F.avg("mae").alias("mae_mean"),
        F.stddev_samp("mae").alias("mae_sd"),
    )


def knn_tuning_curve(spark: SparkSession, source_dir: str, replicates: int = 25, seed: int = 1, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    m = _models(spark, source_dir, "day", split=split)
    return round_doubles(tuning_curve(m.train.where(F.col("period") == "day"), KS, replicates, seed), decimals)


def best_k(curve: DataFrame) -> DataFrame:
    """The k with the lowest mean bootstrap RMSE, ties to the smaller k."""
    return curve.agg(F.min(F.struct("rmse_mean", "k")).alias("b")).select(
        F.col("b.k").cast("int").alias("k"), F.col("b.rmse_mean").alias("rmse_mean")
    )


def knn_best_k(spark: SparkSession, source_dir: str, decimals: int | None = 6, split: str | None = None) -> DataFrame:
    m = _models(spark, source_dir, "day", split=split)
    return round_doubles(best_k(tuning_curve(m.train.where(F.col("period") == "day"))), decimals)


def model_comparison(
    spark: SparkSession,
    source_dir: str,
    periods: dict | None = None,
    seed: int = 1,
    k: int = 5,
    output: str | None = None,
    decimals: int | None = 6,
    split: str | None = None,
) -> DataFrame:
    """The modelling job end to end: the twelve labelled scores in a fixed order.

    The split is made once, or read from ``split`` (see :func:`period_splits`), and one pass over its test rows
    scores all effect models.
    """
    m = _models(spark, source_dir, split=split) if split else Models(build_splits(spark, source_dir, periods, seed))
    errors = E.nested_errors(m.test, m.model, GROUP, GROUP)
    scores = errors.select("period", F.posexplode("rmse").alias("model", "rmse"))
    knn = E.rmse(m.knn([k], ["day"]), ["period"]).withColumn("model", F.lit(4))
    scores = scores.unionByName(knn.select("period", "model", "rmse"))
    labels = spark.createDataFrame(
        [
            (1, "day", 0, "One Day Baseline (mean)"),
            (2, "day", 1, "One Day Hour Effect Model"),
            (3, "day", 2, "One Day Location + Hour Effects Model"),
            (4, "week", 0, "One Week Baseline (mean)"),
            (5, "week", 1, "One Week Hour Effect Model"),
            (6, "week", 2, "One Week Location + Hour Effects Model"),
            (7, "week", 3, "One Week Weekday + Location + Hour Effects Model"),
            (8, "full", 0, "Full Sample Baseline (mean)"),
            (9, "full", 1, "Full Sample Hour Effect Model"),
            (10, "full", 2, "Full Sample Location + Hour Effects Model"),
            (11, "full", 3, "Full Sample Weekday + Location + Hour Effects Model"),
            (12, "day", 4, "One Day knn Model"),
        ],
        "position int, period string, model int, method string",
    )
    out = labels.join(F.broadcast(scores), ["period", "model"], "left").select("position", "method", "rmse")
    if output:
        out.coalesce(1).write.mode("overwrite").parquet(output)
    return round_doubles(out, decimals)


def forecast_model(spark: SparkSession, source_dir: str, store: str) -> dict[str, DataFrame]:
    """The effects model of the whole history, kept in the folder ``store``.

    The first run stores the split of the history, fits the model on it and stores that, too. Later runs read the model, and
    one whose predecessor broke off goes on from the stored split. A folder without rows counts as not written.
    """
    split, model = f"{store.rstrip('/')}/split", f"{store.rstrip('/')}/model"
    stored = read_or_none(spark, model, MODEL_SCHEMA)
    if stored is None or stored.isEmpty():
        rows = read_or_none(spark, split, SPLIT_SCHEMA)
        if rows is None or rows.isEmpty():
            period_splits(spark, source_dir, output=split)
        fitted = _models(spark, source_dir, "full", split=split).model
        E.model_table(fitted, GROUP).write.mode("overwrite").parquet(model)
        stored = spark.read.schema(MODEL_SCHEMA).parquet(model)
    return E.model_from_table(stored, GROUP)


def forecast_errors(new_rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Per local day of new snapshot rows, how far the stored model's predictions were off.

    Rows without total_cars are left out. An hour, cell or weekday that the history lacks has no effect.
    """
    rows = S.with_grid(S.with_local_time(new_rows.where(F.col("total_cars").isNotNull())))
    rows = rows.select(F.lit("full").alias("period"), F.to_date("local_ts").alias("local_day"), "hour", "weekday", "grid_key", F.col("total_cars").alias("y"))
    found = E.nested_errors(rows, model, GROUP, ["local_day"])
    return found.select("local_day", "rows", "unseen_rows", F.element_at("rmse", -1).alias("rmse"), F.element_at("rmse", 1).alias("baseline_rmse"), "bias")


def new_feed_forecast_error(spark: SparkSession, source_dir: str, store: str | None = None, decimals: int | None = 6) -> DataFrame:
    """How well the model of the stored history forecast the newly delivered feed files, per local day.

    ``store`` keeps the split and the model between runs (see :func:`forecast_model`); without it they are
    made anew in the shared scratch folder.
    """
    model = forecast_model(spark, source_dir, store or scratch_path(spark, "forecast-model"))
    return round_doubles(forecast_errors(ingest_feed_files(spark, source_dir), model), decimals)


_PERIOD_ROWS = f"""
{Q.CURRENT_ROWS},
base AS (
    SELECT row_id, total_cars AS y, hour({Q.LOCAL})::INT AS hour, (dayofweek({Q.LOCAL}) + 1)::INT AS weekday,
           floor(latitude * 1000 + 0.5)::BIGINT * 10000000 + floor(longitude * 1000 + 0.5)::BIGINT * 10 AS grid_key,
           CAST({Q.LOCAL} AS DATE) AS d
    FROM current_rows WHERE total_cars IS NOT NULL
),
prows AS (
    SELECT 'day' AS period, * FROM base WHERE d = DATE '2026-03-14'
    UNION ALL SELECT 'week', * FROM base WHERE d BETWEEN DATE '2026-03-19' AND DATE '2026-03-25'
    UNION ALL SELECT 'full', * FROM base
),
cuts AS (
    SELECT period, list_sort(list_distinct([quantile_cont(y, 0.0), quantile_cont(y, 0.25), quantile_cont(y, 0.5),
                                            quantile_cont(y, 0.75), quantile_cont(y, 1.0)])) AS c
    FROM prows GROUP BY period
),
binned AS (
    SELECT p.*, greatest(1, len(list_filter(c, lambda v: v < p.y)))::INT AS bin,
           md5('1:' || CAST(row_id AS VARCHAR)) AS h
    FROM prows p JOIN cuts USING (period)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, bin ORDER BY h, row_id) AS r,
           count(*) OVER (PARTITION BY period, bin) AS nb
    FROM binned
),
split AS (SELECT *, r <= ceil(nb * 0.1) AS is_test FROM ranked),
train AS (SELECT * FROM split WHERE NOT is_test),
test AS (
    SELECT * FROM split s WHERE is_test
      AND EXISTS (SELECT 1 FROM train t WHERE t.period = s.period AND t.grid_key = s.grid_key)
      AND EXISTS (SELECT 1 FROM train t WHERE t.period = s.period AND t.hour = s.hour)
      AND EXISTS (SELECT 1 FROM train t WHERE t.period = s.period AND t.weekday = s.weekday)
)"""

STRATIFIED_SPLIT_SQL = f"""
WITH {_PERIOD_ROWS}
SELECT row_id, y, bin, is_test FROM split WHERE period = 'full'"""

PERIOD_SPLITS_SQL = f"""
WITH {_PERIOD_ROWS}
SELECT period, row_id, 'train' AS role, y, hour, weekday, grid_key FROM train
UNION ALL SELECT period, row_id, 'test', y, hour, weekday, grid_key FROM test"""

_EFFECTS = """
mu AS (SELECT period, avg(y) AS mu, count(*) AS rows FROM train GROUP BY period),
bh AS (SELECT t.period, hour, avg(y - mu) AS b_hour, count(*) AS rows FROM train t JOIN mu USING (period) GROUP BY 1, 2),
bg AS (SELECT t.period, grid_key, avg(y - mu - b_hour) AS b_grid, count(*) AS rows
       FROM train t JOIN mu USING (period) JOIN bh USING (period, hour) GROUP BY 1, 2),
bw AS (SELECT t.period, weekday, avg(y - mu - b_hour - b_grid) AS b_weekday, count(*) AS rows
       FROM train t JOIN mu USING (period) JOIN bh USING (period, hour) JOIN bg USING (period, grid_key) GROUP BY 1, 2),
scored AS (
    SELECT s.period, s.row_id, s.y, mu, b_hour, b_grid, b_weekday
    FROM test s JOIN mu USING (period) JOIN bh USING (period, hour) JOIN bg USING (period, grid_key)
    JOIN bw USING (period, weekday)
)"""

TRAINING_MEAN_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT period, round(mu, 6) AS mu, rows AS train_rows, (SELECT count(*) FROM test WHERE test.period = mu.period) AS test_rows
FROM mu"""

RESIDUAL_EFFECTS_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT period, 'hour' AS factor, hour::BIGINT AS level, round(b_hour, 6) AS effect, rows FROM bh
UNION ALL SELECT period, 'grid_key', grid_key, round(b_grid, 6), rows FROM bg
UNION ALL SELECT period, 'weekday', weekday::BIGINT, round(b_weekday, 6), rows FROM bw WHERE period <> 'day'"""

BASELINE_MODEL_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT period, round(sqrt(avg((y - mu) ^ 2)), 6) AS rmse, count(*) AS test_rows FROM scored GROUP BY period"""

HOUR_MODEL_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT period, round(sqrt(avg((y - mu - b_hour) ^ 2)), 6) AS rmse FROM scored GROUP BY period"""

HOUR_GRID_MODEL_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT period, round(sqrt(avg((y - mu - b_hour - b_grid) ^ 2)), 6) AS rmse FROM scored GROUP BY period"""

HOUR_GRID_WEEKDAY_MODEL_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT period, round(sqrt(avg((y - mu - b_hour - b_grid - b_weekday) ^ 2)), 6) AS rmse
FROM scored WHERE period <> 'day' GROUP BY period"""

EFFECTS_PREDICTION_MAP_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT s.row_id, (floor(c.longitude * 1000 + 0.5) / 1000)::DOUBLE AS grid_lon,
       (floor(c.latitude * 1000 + 0.5) / 1000)::DOUBLE AS grid_lat, s.y, round(mu + b_hour + b_grid, 6) AS prediction
FROM scored s JOIN current_rows c USING (row_id) WHERE s.period = 'day'"""

AVAILABILITY_FORECAST_GRID_SQL = f"""
WITH {_PERIOD_ROWS}, {_EFFECTS}
SELECT bg.grid_key, bw.weekday, bh.hour, round(mu + b_hour + b_grid + b_weekday, 6) AS prediction
FROM mu JOIN bh USING (period) JOIN bg USING (period) JOIN bw USING (period) WHERE period = 'full'"""

_KNN = """
pts AS (SELECT period, hour, grid_key, count(*) AS n, sum(y) AS s FROM train GROUP BY 1, 2, 3),
qs AS (SELECT DISTINCT period, hour AS qh, grid_key AS qk FROM test),
d AS (
    SELECT q.period, qh, qk, (CAST(hour - qh AS HUGEINT) * CAST(hour - qh AS HUGEINT)
                                 + CAST(grid_key - qk AS HUGEINT) * CAST(grid_key - qk AS HUGEINT)) AS d2,
           sum(n) AS n, sum(s) AS s
    FROM qs q JOIN pts p USING (period) GROUP BY 1, 2, 3, 4
),
cum AS (SELECT *, sum(n) OVER w AS cn, sum(s) OVER w AS cs FROM d
        WINDOW w AS (PARTITION BY period, qh, qk ORDER BY d2 ROWS UNBOUNDED PRECEDING)),
kk AS (SELECT unnest([5, 7, 9]) AS k),
pick AS (SELECT period, qh, qk, k, arg_min(cs / cn, d2) FILTER (WHERE cn >= k) AS p, sum(n) AS tn, sum(s) AS ts
         FROM cum, kk GROUP BY 1, 2, 3, 4),
preds AS (SELECT t.period, t.row_id, t.y, k, coalesce(p, ts / tn) AS prediction
          FROM test t JOIN pick ON t.period = pick.period AND t.hour = pick.qh AND t.grid_key = pick.qk)"""

KNN_PREDICT_SQL = f"""
WITH {_PERIOD_ROWS}, {_KNN}
SELECT row_id, k, y, round(prediction, 6) AS prediction FROM preds WHERE period = 'day' AND k = 5"""

KNN_RMSE_SQL = f"""
WITH {_PERIOD_ROWS}, {_KNN}
SELECT k, round(sqrt(avg((y - prediction) ^ 2)), 6) AS rmse, count(*) AS test_rows FROM preds WHERE period = 'day' GROUP BY k"""

KNN_RMSE_BY_PERIOD_SQL = f"""
WITH {_PERIOD_ROWS}, {_KNN}
SELECT period, k, round(sqrt(avg((y - prediction) ^ 2)), 6) AS rmse, count(*) AS test_rows FROM preds GROUP BY period, k"""

KNN_PREDICTION_MAP_SQL = f"""
WITH {_PERIOD_ROWS}, {_KNN}
SELECT p.row_id, (floor(c.longitude * 1000 + 0.5) / 1000)::DOUBLE AS grid_lon,
       (floor(c.latitude * 1000 + 0.5) / 1000)::DOUBLE AS grid_lat, p.y, round(prediction, 6) AS prediction
FROM preds p JOIN current_rows c USING (row_id) WHERE p.period = 'day' AND k = 5"""

# Quartile ranges of whole numbers are multiples of a quarter, so distances are compared as integers.
KNN_SCALED_FEATURES_SQL = f"""
WITH {_PERIOD_ROWS}, {_KNN},
cells AS (SELECT 'train' AS role, * FROM train WHERE period = 'day' UNION ALL SELECT 'test', * FROM test WHERE period = 'day'),
placed AS (SELECT role, row_id, y, hour, floor(c.latitude * 1000 + 0.5)::BIGINT AS lat, floor(c.longitude * 1000 + 0.5)::BIGINT AS lon
           FROM cells JOIN current_rows c USING (row_id)),
near AS (SELECT * FROM placed WHERE role = 'train'),
scale AS (SELECT coalesce(nullif((4 * (quantile_cont(hour, 0.75) - quantile_cont(hour, 0.25)))::HUGEINT, 0), 4) AS rh,
                 coalesce(nullif((4 * (quantile_cont(lat, 0.75) - quantile_cont(lat, 0.25)))::HUGEINT, 0), 4) AS ra,
                 coalesce(nullif((4 * (quantile_cont(lon, 0.75) - quantile_cont(lon, 0.25)))::HUGEINT, 0), 4) AS ro FROM near),
spots AS (SELECT hour, lat, lon, count(*) AS n, sum(y) AS s FROM near GROUP BY 1, 2, 3),
asked AS (SELECT DISTINCT hour AS qh, lat AS qa, lon AS qo FROM placed WHERE role = 'test'),
far AS (SELECT qh, qa, qo, (hour - qh)::HUGEINT * (hour - qh) * ra * ra * ro * ro + (lat - qa)::HUGEINT * (lat - qa) * rh * rh * ro * ro
               + (lon - qo)::HUGEINT * (lon - qo) * rh * rh * ra * ra AS d2, sum(n) AS n, sum(s) AS s
        FROM asked, spots, scale GROUP BY 1, 2, 3, 4),
running AS (SELECT *, sum(n) OVER w AS cn, sum(s) OVER w AS cs FROM far WINDOW w AS (PARTITION BY qh, qa, qo ORDER BY d2)),
found AS (SELECT qh, qa, qo, k, coalesce(arg_min(cs / cn, d2) FILTER (WHERE cn >= k), sum(s) / sum(n)) AS p FROM running, kk GROUP BY 1, 2, 3, 4)
SELECT 'scaled' AS distance, k, round(sqrt(avg((y - p) ^ 2)), 6) AS rmse, count(*) AS test_rows
FROM placed JOIN found ON hour = qh AND lat = qa AND lon = qo WHERE role = 'test' GROUP BY k
UNION ALL SELECT 'unscaled', k, round(sqrt(avg((y - prediction) ^ 2)), 6), count(*) FROM preds WHERE period = 'day' GROUP BY k"""
