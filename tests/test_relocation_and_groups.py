"""Moving cars between map cells, groups of cells, and distances on the map, against plain versions."""

import os
import random

import numpy as np
import pandas as pd
import pytest

from parkflow.operators import relocation, usage_groups, walking


def key(lat, lon):
    return lat * 10_000_000 + lon * 10


def one_by_one(balance):
    """Serve all pairs in turn; ``balance`` maps (lat, lon) to cars."""
    left, moves = dict(balance), []
    pairs = [((110 * (a[0] - b[0])) ** 2 + (90 * (a[1] - b[1])) ** 2, key(*a), key(*b), a, b) for a in left for b in left if left[a] > 0 > left[b]]
    for far, source, target, a, b in sorted(pairs):
        if cars := min(left[a], -left[b]):
            left[a], left[b] = left[a] - cars, left[b] + cars
            moves.append((source, target, cars, round(far**0.5, 6)))
    return sorted(moves)


def plan_of(moves):
    return sorted((r.from_grid_key, r.to_grid_key, r.cars, round(r.metres, 6)) for r in moves.collect())


def test_moves_equal_those_made_one_by_one(spark):
    dice = random.Random(5)
    cells = {(32070 + dice.randrange(12), 34780 + dice.randrange(12)): dice.randrange(-4, 5) for _ in range(110)}
    cells |= {(32900, 34100): -9, (-5, -7): 3}  # far away, and on the other side of zero
    table = spark.createDataFrame([(key(*c), n) for c, n in cells.items()], "grid_key long, balance int")
    assert plan_of(relocation.relocation_plan(table)) == one_by_one({c: n for c, n in cells.items() if n})
    assert plan_of(relocation.relocation_plan(table.where("balance > 0"))) == []


def test_a_long_row_of_cells_takes_few_steps(spark, monkeypatch):
    # Every pair waits for the one before: distances grow along the row, and cells spare and lack one car in turn.
    cells, lon = {}, 34000
    for i in range(40):
        cells[(32070, lon)] = 1 if i % 2 else -1
        lon += 40 - i
    steps, kept = [], relocation.materialize
    monkeypatch.setattr(relocation, "materialize", lambda df: steps.append(1) or kept(df))
    table = spark.createDataFrame([(key(*c), n) for c, n in cells.items()], "grid_key long, balance int")
    assert plan_of(relocation.relocation_plan(table)) == one_by_one(cells)
    assert len(steps) < 20


def test_nearest_cars_near_and_far():
    dice = np.random.default_rng(3)
    spots = np.unique(np.concatenate([dice.integers(0, 30, (200, 2)), [[400, -300], [-90, 500]]]), axis=0)
    bits = np.where(dice.random(len(spots)) < 0.1, dice.integers(0, 1 << 62, len(spots)), 0)
    got = walking.nearest_counts(pd.DataFrame({"lat": spots[:, 0], "lon": spots[:, 1], "bits": bits}))
    got = got.groupby(["lat", "lon", "far"])["n"].sum().to_dict()
    want = {}
    for lat, lon in spots:
        far = (110 * (spots[:, 0] - lat)) ** 2 + (90 * (spots[:, 1] - lon)) ** 2
        for bit in range(62):
            if (has := (bits >> bit) & 1 == 1).any():
                at = (lat, lon, far[has].min())
                want[at] = want.get(at, 0) + 1
    assert got == want


def cost(profile, weight, group):
    centres = {g: np.average(profile[group == g], axis=0, weights=weight[group == g]) for g in np.unique(group)}
    far = np.stack([((profile - c) ** 2).sum(axis=1) for c in centres.values()], 1)
    own = far[np.arange(len(group)), np.searchsorted(list(centres), group)]
    return centres, far, own, (weight * own).sum()


def best_of_random_starts(profile, weight, k, starts=20):
    dice, costs = np.random.default_rng(1), []
    for _ in range(starts):
        centres = profile[dice.choice(len(profile), k, replace=False)]
        for _ in range(100):
            group = ((profile[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.stack([np.average(profile[group == g], axis=0, weights=weight[group == g]) if (group == g).any() else centres[g] for g in range(k)])
        costs.append(cost(profile, weight, group)[3])
    return min(costs)


def test_few_profiles_are_groups_of_their_own(spark):
    rows = [(1, 0, 2.0), (2, 0, 5.0), (3, 7, 1.0), (4, 7, 0.0)]
    need = spark.createDataFrame(rows, "grid_key long, hour int, expected_cars double")
    found = {r.grid_key: r.cell_group for r in usage_groups.usage_groups(usage_groups.daily_profiles(need)).collect()}
    assert set(found) == {1, 2, 3} and found[1] == found[2] != found[3]
