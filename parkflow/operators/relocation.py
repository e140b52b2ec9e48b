"""Which cars to drive where: map cells that can spare cars serve those that lack some, the nearest pairs first.

Taken one by one, the pairs would need one task. But what a pair moves depends on cells nearby only, so the map is cut into
tiles that are worked out side by side, each with the tiles around it. A pair that cells farther away might still change
is left for the next step, which has wider tiles and only the cells that are left. So a few steps are enough.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators.walking import CELL_METRES, squared_metres
from parkflow.session import materialize

# Height and width of the first tiles, in cells, and how much wider they get with each step.
FIRST_SIDE, WIDER = 16, 4
# Pairs that are compared at once.
BLOCK = 4_000_000


def _pairs(lat, lon, spare, lack, reach, near, far):
    """Pairs with a distance from ``near`` to under ``far`` that one of both cells can judge, in the order of service."""
    found = [np.zeros((3, 0), np.int64)]
    step = max(BLOCK // max(len(lack), 1), 1)
    for start in range(0, len(spare), step):
        block = spare[start : start + step, None]
        metres = squared_metres(lat[block] - lat[lack], lon[block] - lon[lack])
        i, j = np.nonzero((metres >= near) & (metres < np.minimum(far, np.maximum(reach[block], reach[lack]))))
        found.append(np.stack([metres[i, j], block[i, 0], lack[j]]))
    metres, source, target = np.concatenate(found, axis=1)
    order = np.lexsort((lon[target], lat[target], lon[source], lat[source], metres))
    return zip(metres[order].tolist(), source[order].tolist(), target[order].tolist())


def certain_moves(cells: pd.DataFrame, side: int) -> pd.DataFrame:
    """Moves from the cells of one tile that no cell outside the tiles around it can change.

    ``cells`` has lat, lon and balance of all of them and tile_lat and tile_lon of the one in the middle. A cell can judge its
    pairs up to the distance of the first cell that is not here, or up to its first pair with a cell that can't.
    """
    lat, lon, left = (cells[c].to_numpy().astype(np.int64) for c in ("lat", "lon", "balance"))
    corner = [int(cells[c].iloc[0]) * side for c in ("tile_lat", "tile_lon")]
    edges = [np.minimum(at - start + side + 1, start + 2 * side - at) * size for at, start, size in zip((lat, lon), corner, CELL_METRES)]
    reach, moves = np.minimum(*edges) ** 2, []
    near, far = 0, squared_metres(2, 0)
    while near < reach.max() and (left > 0).any() and (left < 0).any():
        for metres, source, target in _pairs(lat, lon, np.flatnonzero(left > 0), np.flatnonzero(left < 0), reach, near, far):
            if not left[source] or not left[target]:
                continue
            if metres >= reach[source] or metres >= reach[target]:
                reach[source], reach[target] = min(reach[source], metres), min(reach[target], metres)
                continue
            cars = min(left[source], -left[target])
            left[source] -= cars
            left[target] += cars
            if corner[0] <= lat[source] < corner[0] + side and corner[1] <= lon[source] < corner[1] + side:
                moves.append((source, target, metres, cars))
        near, far = far, 2 * far
    source, target, metres, cars = np.array(moves, np.int64).reshape(-1, 4).T
    key = lat * 10_000_000 + lon * 10
    return pd.DataFrame({"source": key[source], "target": key[target], "far": metres, "cars": cars})


def _moves_by_tile(left: DataFrame, side: int) -> DataFrame:
    """The certain moves of all tiles: source, target, far and cars."""
    lat, lon = C.key_indexes("grid_key")
    cells = left.select(lat.alias("lat"), lon.alias("lon"), "balance")
    for index in ("lat", "lon"):
        tiles = F.array(*(F.floor(F.col(index) / side) + step for step in (-1, 0, 1)))
        cells = cells.withColumn(f"tile_{index}", F.explode(tiles))
    return cells.groupBy("tile_lat", "tile_lon").applyInPandas(lambda tile: certain_moves(tile, side), "source long, target long, far long, cars long")


def relocation_plan(balances: DataFrame) -> DataFrame:
    """Moves between map cells, given each cell's ``balance``: the cars it can spare, or lacks if negative.

    Pairs are served by distance, then from_grid_key, then to_grid_key, until nothing is spare or nothing lacking. Returns
    from_grid_key, to_grid_key, cars and metres for every pair that moves any.
    """
    left = materialize(balances.where("balance <> 0").select("grid_key", F.col("balance").cast("long")))
    moves, side = [left.limit(0).selectExpr("grid_key as source", "grid_key as target", "balance as far", "balance as cars")], FIRST_SIDE
    while left.agg(F.count_if(F.col("balance") > 0) * F.count_if(F.col("balance") < 0)).first()[0]:
        settled = materialize(_moves_by_tile(left, side))
        moves.append(settled)
        changes = settled.select(F.col("source").alias("grid_key"), (-F.col("cars")).alias("balance"))
        changes = changes.unionByName(settled.select(F.col("target").alias("grid_key"), F.col("cars").alias("balance")))
        left = left.unionByName(changes).groupBy("grid_key").agg(F.sum("balance").alias("balance"))
        left = materialize(left.where("balance <> 0"))
        side *= WIDER
    every = reduce(DataFrame.unionByName, moves)
    return every.select(F.col("source").alias("from_grid_key"), F.col("target").alias("to_grid_key"), "cars", F.sqrt("far").alias("metres"))
