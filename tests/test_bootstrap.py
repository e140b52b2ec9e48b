"""Compound bootstrap draws for groups of equal rows have the distribution of single draws."""

import math

import pytest
from pyspark.sql import functions as F

from parkflow.operators import bootstrap


@pytest.mark.parametrize("n", [1, 7, 5000])
def test_moments_of_group_draws(spark, n):
    groups = spark.range(40).select(F.col("id").alias("key"), F.lit(n).cast("long").alias("n"))
    drawn = bootstrap.group_draws(groups, 100)
    assert drawn.count() == 4000
    assert drawn.where("held < 0 or held > n or draws < n - held or (held = n and draws > 0)").count() == 0
    row = drawn.agg(F.avg("held").alias("held"), F.avg("draws").alias("draws"), F.stddev("held").alias("sh"), F.stddev("draws").alias("sd"), F.corr("held", "draws").alias("c")).first()
    missed = math.exp(-1)
    error = 5 / math.sqrt(4000)
    assert row.held == pytest.approx(n * missed, abs=error * math.sqrt(n * missed * (1 - missed)))
    assert row.draws == pytest.approx(n, abs=error * math.sqrt(n))
    assert row.sh == pytest.approx(math.sqrt(n * missed * (1 - missed)), rel=0.08)
    assert row.sd == pytest.approx(math.sqrt(n), rel=0.08)
    assert row.c == pytest.approx(-missed / math.sqrt(missed * (1 - missed)), abs=0.08)


def test_draws_are_reproducible_and_differ_between_seeds(spark):
    groups = spark.createDataFrame([(i, 20) for i in range(50)], "key int, n int")
    one, again, other = (sorted(map(tuple, bootstrap.group_draws(g, 3, seed).collect())) for g, seed in ((groups, 1), (groups.repartition(5), 1), (groups, 2)))
    assert one == again != other
