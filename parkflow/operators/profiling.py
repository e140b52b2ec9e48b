"""Descriptions of a stored table: columns and types, summaries, distinct counts, time span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.operators.quantiles import exact_quantiles

TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _epoch_seconds(c: F.Column) -> F.Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, as a double."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz")) / F.lit(1e6)


def overview(df: DataFrame, order_col: str = "row_id", sample_rows: int = 5) -> DataFrame:
    """One row per column: position, name, type, row count, non-null count and first values.

    The counts are one aggregate over the table. The first values come from the
    ``sample_rows`` rows with the lowest ``order_col`` (a distributed top-k).
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)]
    )
    first = df.orderBy(F.col(order_col).asc_nulls_last()).limit(sample_rows)
    rendered = first.agg(
        *[
            F.array_join(
                F.transform(
                    F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.coalesce(F.col(f"`{f.name}`").cast("string"), F.lit("NULL")).alias("v")))),
                    lambda s: s["v"],
                ),
                ", ",
            ).alias(f"_fv{i}")
            for i, f in enumerate(fields)
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_total").alias("total_rows"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col(f"_fv{i}").alias("first_values"),
            )
            for i, f in enumerate(fields)
        ]
    )
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(rendered.withColumn("_one", F.lit(1))), "_one")
    return joined.select(F.inline(rows)).withColumn("position", F.col("position").cast("int"))


def column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Min, quartiles, mean, max and null count of numeric and time columns; text gets the null count.

    Time columns are measured in seconds since 1970. Quartiles are exact continuous quantiles, found without
    gathering a column's values in one task; the rest comes from one aggregate.
    """
    kinds = {name: df.schema[name].dataType for name in columns}
    values = {name: _epoch_seconds(F.col(f"`{name}`")) for name, kind in kinds.items() if isinstance(kind, TIME_TYPES)}
    values |= {name: F.col(f"`{name}`").cast("double") for name, kind in kinds.items() if isinstance(kind, NUMERIC_TYPES)}
    cells = [F.struct(F.lit(name).alias("column_name"), values.get(name, F.lit(None).cast("double")).alias("value"), F.col(f"`{name}`").isNull().alias("missing")) for name in columns]
    long = df.select(F.inline(F.array(*cells)))
    totals = long.groupBy("column_name").agg(
        F.min("value").alias("min_value"), F.avg("value").alias("mean_value"), F.max("value").alias("max_value"), F.count_if("missing").alias("nulls")
    )
    quartiles = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    named = F.explode(F.array(*map(F.lit, columns))).alias("column_name")
    out = df.sparkSession.range(1).select(named).join(totals, "column_name", "left").join(quartiles, "column_name", "left")
    q1, median, q3 = (F.get("quantiles", i) for i in range(3))
    return out.select(
        "column_name", "min_value", q1.alias("q1"), median.alias("median"), "mean_value", q3.alias("q3"), "max_value", F.coalesce("nulls", F.lit(0)).alias("nulls")
    )


def column_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values per column, null counted as one value when present."""
    aggs = []
    for name in columns:
        aggs.append(F.count_distinct(F.col(name)).alias(f"{name}__d"))
        aggs.append(F.max(F.col(name).isNull().cast("int")).alias(f"{name}__n"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                (F.col(f"{name}__d") + F.coalesce(F.col(f"{name}__n"), F.lit(0))).cast("bigint").alias("distinct_values"),
            )
            for name in columns
        ]
    )
    return wide.select(F.inline(rows))


def time_span(df: DataFrame, ts: str = "ts") -> DataFrame:
    """First and last time, number of distinct times, and rows with a time."""
    known = df.where(F.col(ts).isNotNull())
    return known.agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count_distinct(ts).alias("snapshots"),
        F.count(F.lit(1)).alias("rows"),
    )
