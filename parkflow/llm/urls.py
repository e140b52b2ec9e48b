"""Judging URLs by host and path rules and, where no rule fits, by their characters.

Two character models, one of accepted and one of rejected URLs, give each URL a difference
of log-likelihoods per character. Each model mixes contexts of 0 to 5 characters: a longer
context counts as far as it has been seen. The limit on the difference is the one that
separates URLs kept out of the training best.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.llm import textops
from parkflow.llm.workers import ship_package
from parkflow.session import materialize

ALLOW, BLOCK = "allow", "block"
CONTEXT = 5
TABLE_BITS = 18
SMOOTHING = 4.0
# A table of counts travels in so many slices; a task that makes one takes about so many URLs.
SLICES = 16
URLS_PER_TABLE = 200_000
# Limits that are tried for each unit of the score.
STEPS = 4096


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def fitting_rule(host: Column, path: Column, rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.lit(value(r))) for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _hashed(urls: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For contexts of each length, the table places of context and of context with next character."""
    parts, sizes = [[] for _ in range(CONTEXT + 1)], [np.zeros(0, np.int64)]
    shift = np.uint64(64 - TABLE_BITS)
    for _, _, data, bounds in textops.chunks(urls):
        padded = np.insert(textops.LOWER[data].astype(np.uint64) + np.uint64(1), np.repeat(bounds[:-1], CONTEXT), 0)
        at = np.flatnonzero(padded)
        context = np.zeros(len(at), np.uint64)
        for k in range(CONTEXT + 1):
            if k:
                context = context * np.uint64(257) + padded[at - k]
            salted = textops.mix(context * np.uint64(8) + np.uint64(k))
            parts[k].append((salted >> shift, textops.mix(salted + padded[at]) >> shift))
        sizes.append(np.diff(bounds))
    joined = [tuple(np.concatenate(x) for x in zip(*p)) if p else (np.zeros(0, np.uint64),) * 2 for p in parts]
    return joined, np.concatenate(sizes)


def _count_urls(batches):
    """For each verdict, counts of contexts and of contexts with the next character, cut into slices that can be added up."""
    counts = {}
    for batch in batches:
        verdicts = batch.column("verdict")
        for verdict in verdicts.unique().to_pylist():
            table = counts.setdefault(verdict, np.zeros((2, 1 << TABLE_BITS), np.int64))
            for places in _hashed(batch.filter(pc.equal(verdicts, verdict)).column("url").cast(pa.string()))[0]:
                for row, place in enumerate(places):
                    table[row] += np.bincount(place.astype(np.int64), minlength=1 << TABLE_BITS)
    for verdict, table in counts.items():
        parts = [part.tobytes() for part in table.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_pydict({"verdict": [verdict] * SLICES, "slice": pa.array(range(SLICES), pa.int32()), "counts": parts})


def _add_up(slices: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(part, np.int64) for part in slices["counts"])
    return slices.iloc[:1].assign(counts=[total.tobytes()])


def _counts(examples: DataFrame, urls: int) -> dict[str, np.ndarray]:
    """The counts of all examples per verdict. A table has a fixed size, so few tasks make one."""
    few = examples.coalesce(max(8, urls // URLS_PER_TABLE))
    slices = few.mapInArrow(_count_urls, "verdict string, slice int, counts binary")
    rows = slices.groupBy("verdict", "slice").applyInPandas(_add_up, slices.schema).orderBy("verdict", "slice").collect()
    whole = {v: np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows if r["verdict"] == v]) for v in (ALLOW, BLOCK)}
    return {v: table.reshape(2, -1).astype(np.float32) for v, table in whole.items()}


@dataclass(frozen=True)
class UrlModel:
    accepted: np.ndarray
    rejected: np.ndarray
    limit: float

    def difference(self, urls: pa.Array) -> np.ndarray:
        """Log-likelihood per character under the accepted model less that under the rejected."""
        places, sizes = _hashed(urls)
        logs = []
        for counts in (self.accepted, self.rejected):
            chance = np.full(int(sizes.sum()), 1 / 256)
            for context, both in places:
                chance = (counts[1][both] + SMOOTHING * chance) / (np.maximum(counts[0][context], counts[1][both]) + SMOOTHING)
            logs.append(np.log(chance))
        sums = np.concatenate([[0], np.cumsum(logs[0] - logs[1])])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(sums[edges]) / np.maximum(sizes, 1)


def _scored(shared) -> Callable:
    @F.pandas_udf(T.DoubleType())
    def score(urls: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(np.zeros(len(urls)))
        return pd.Series(shared.value.difference(pa.array(urls, pa.string())))

    return score


def fit_url_model(labelled: DataFrame) -> UrlModel | None:
    """A model from the columns ``url`` and ``verdict``; None if a verdict has no URL.

    All different URLs are used: those whose hash is divisible by five set the limit, the others are counted. A verdict that
    lacks one of both kinds uses what it has for both.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col("verdict").isNotNull() & F.col("url").isNotNull()).select("url", "verdict").distinct()
    known = materialize(known.withColumn("held", F.pmod(F.xxhash64("url"), F.lit(5)) == 0))
    sizes = {(r["verdict"], r["held"]): r["count"] for r in known.groupBy("verdict", "held").count().collect()}
    if {verdict for verdict, _ in sizes} != {ALLOW, BLOCK}:
        return None
    single = [verdict for verdict in (ALLOW, BLOCK) if len({held for v, held in sizes if v == verdict}) == 1]
    both = F.col("verdict").isin(single)
    counts = _counts(known.where(~F.col("held") | both).select("url", "verdict"), sum(sizes.values()))
    trial = UrlModel(counts[ALLOW], counts[BLOCK], 0.0)
    score = _scored(labelled.sparkSession.sparkContext.broadcast(trial))
    steps = known.where(F.col("held") | both).groupBy("verdict", F.floor(score("url") * STEPS).alias("step")).count().toPandas()
    # Per step of the score: a limit at its lower end blocks what lies in the steps below.
    table = steps.pivot_table("count", "step", "verdict", "sum", 0).reindex(columns=[ALLOW, BLOCK], fill_value=0)
    table = table.reindex(table.index.union([0]), fill_value=0).sort_index()
    below = (table.cumsum() - table) / table.sum()
    balanced = (1 - below[ALLOW] + below[BLOCK]).to_numpy()
    best = table.index.to_numpy()[balanced == balanced.max()] / STEPS
    return UrlModel(trial.accepted, trial.rejected, float(best[np.argmin(np.abs(best))]))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Id, host, path, fitting rule (or null), verdict and the character models' score per row.

    The models learn from the table's own URLs that a rule accepts or rejects. Where no
    rule fits, a URL is allowed unless its score is under the calibrated limit. Null or empty URLs, and all
    URLs if only one verdict has examples, are then allowed.
    """
    url = F.col("url")
    host, path = host_and_path(url)
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").cast("string").alias("url"))
    parts = rows.withColumn("host", F.coalesce(host, F.lit(""))).withColumn("path", F.coalesce(path, F.lit("")))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path))
    ruled = ruled.withColumn("_ruled", fitting_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict))
    model = fit_url_model(ruled.select("url", F.col("_ruled").alias("verdict")))
    score = _scored(pages.sparkSession.sparkContext.broadcast(model))
    limit = model.limit if model else 0.0
    judged = ruled.withColumn("score", score("url"))
    own = F.when((F.coalesce(F.length("url"), F.lit(0)) > 0) & (F.col("score") < limit), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("_ruled", own).alias("verdict"), "score")
