"""Reproducible bootstrap replicates of rows that were summed into groups of equal ones.

In the online form of the bootstrap (Oza and Russell, 2001) each row has a Poisson(1) weight per replicate, drawn
from a seeded hash: a row drawn m times weighs m, and rows of weight 0 are the replicate's hold-out. Of equal
rows only the sums of weights matter. A replicate has n rows on average, and all replicates
are one DataFrame keyed by ``replicate``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest weight tabulated; P(Poisson(1) > 30) is below 1e-33.
MAX_DRAWS = 30
# Groups with more rows than this are drawn as a whole.
EXACT_ROWS = 50


def _poisson_cdf(j_max: int) -> list[float]:
    out, term, total = [], math.exp(-1.0), 0.0
    for j in range(j_max + 1):
        total += term
        out.append(total)
        term /= j + 1
    return out


def uniform_hash(*cols: F.Column) -> F.Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns (53 bits kept)."""
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def poisson_weight(u: F.Column) -> F.Column:
    """Inverse Poisson(1) distribution: the number of cumulative probabilities below u."""
    terms = [F.when(u >= F.lit(c), F.lit(1)).otherwise(F.lit(0)) for c in _poisson_cdf(MAX_DRAWS - 1)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def group_draws(groups: DataFrame, replicates: int, seed: int = 1, count: str = "n") -> DataFrame:
    """Every group of equal rows once per replicate 1..replicates, with ``draws`` and ``held``.

    Of the ``count`` rows of a group, ``held`` are not drawn and the others are drawn ``draws`` times in all: one
    compound draw instead of one per row, so the work grows with the groups. Up to ``EXACT_ROWS`` rows are drawn
    one by one inside the expression; beyond, both numbers are rounded normal variables with the same mean and spread.
    The columns of ``groups`` must tell its rows apart; they feed the hash.
    """
    keys = [F.col(f"`{c}`") for c in groups.columns]
    out = groups.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    n = F.col(count)

    def one_more(total: F.Column, i: F.Column) -> F.Column:
        weight = poisson_weight(uniform_hash(F.lit(seed), F.col("replicate"), i, *keys))
        return F.struct((total["held"] + F.when(weight == 0, 1).otherwise(0)).alias("held"), (total["draws"] + weight).alias("draws"))

    none = F.struct(F.lit(0).alias("held"), F.lit(0).alias("draws"))
    single = F.aggregate(F.sequence(F.lit(1), F.least(n, F.lit(EXACT_ROWS)).cast("int")), none, one_more)

    # Two independent normal variables from two uniform ones (Box and Muller, 1958).
    radius = F.sqrt(-2 * F.ln(1 - uniform_hash(F.lit(seed), F.col("replicate"), F.lit(-1), *keys)))
    angle = 2 * math.pi * uniform_hash(F.lit(seed), F.col("replicate"), F.lit(-2), *keys)
    missed = math.exp(-1.0)
    held = F.greatest(F.lit(0), F.least(n, F.round(n * missed + F.sqrt(n * missed * (1 - missed)) * radius * F.cos(angle))))
    mean = 1 / (1 - missed)  # of a row's draws, given that it is drawn
    drawn = F.greatest(n - held, F.round((n - held) * mean + F.sqrt((n - held) * mean * (2 - mean)) * radius * F.sin(angle)))
    few = n <= EXACT_ROWS
    out = out.withColumn("_single", single)
    return out.withColumns(
        {"held": F.when(few, F.col("_single.held")).otherwise(held).cast("bigint"), "draws": F.when(few, F.col("_single.draws")).otherwise(drawn).cast("bigint")}
    ).drop("_single")
