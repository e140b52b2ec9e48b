"""How far the nearest parked car is from every map cell.

Whether a cell has a car is kept as bits, 64 snapshots in one number. A cell looks at the others in order of distance and
joins up their bits: the snapshots that a cell adds are those in which it has the nearest car. So one step settles up to
64 snapshots, and a cell near the centre needs only the few cells around it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions import columns as C
from parkflow.operators.snapshots import snapshot_times

# Height and width of a map cell of 0.001 degrees, in metres.
CELL_METRES = (110, 90)
# Cells within so many rows are looked up for all cells at once.
NEAR_ROWS = 12


def squared_metres(lat, lon):
    """Of differences between cell indexes; works on columns, arrays and numbers, and is exact."""
    return (lat * CELL_METRES[0]) * (lat * CELL_METRES[0]) + (lon * CELL_METRES[1]) * (lon * CELL_METRES[1])


def _offsets(rows: int) -> np.ndarray:
    """Steps (lat, lon) to all cells not farther than ``rows`` rows, nearest first."""
    lat, lon = (x.ravel() for x in np.mgrid[-rows : rows + 1, -2 * rows : 2 * rows + 1])
    far = squared_metres(lat, lon)
    order = np.argsort(far, kind="stable")
    return np.stack([lat, lon], 1)[order[: np.searchsorted(far[order], squared_metres(rows, 0), "right")]]


def nearest_counts(cells: pd.DataFrame) -> pd.DataFrame:
    """For cells (lat, lon, bits) of up to 64 snapshots: in how many of them the nearest car is how far from each cell."""
    lat, lon = cells["lat"].to_numpy(), cells["lon"].to_numpy()
    bits = cells["bits"].to_numpy().view(np.uint64)
    has = bits != 0
    width = int(lon.max() - lon.min()) + 4 * NEAR_ROWS + 1  # so that a step across the edge of the map meets no cell
    place = (lat - lat.min()) * width + lon - lon.min()
    order = np.flatnonzero(has)[np.argsort(place[has])]
    places, there = place[order], bits[order]
    open_bits = np.full(len(cells), np.bitwise_or.reduce(bits))  # snapshots for which a cell has no nearest car yet
    cell, far, count = [], [], []

    def settle(which, distance, found):
        n = np.bitwise_count(found).astype(np.int64)
        cell.append(which[n > 0])
        far.append(np.broadcast_to(distance, n.shape)[n > 0])
        count.append(n[n > 0])

    left = np.arange(len(cells))
    for a, b in _offsets(NEAR_ROWS):
        left = left[open_bits[left] != 0]
        if not len(left) or not len(places):
            break
        wanted = place[left] + a * width + b
        at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
        found = np.where(places[at] == wanted, there[at], np.uint64(0)) & open_bits[left]
        open_bits[left] ^= found
        settle(left, squared_metres(a, b), found)
    for i in left[open_bits[left] != 0]:
        distance = squared_metres(lat[order] - lat[i], lon[order] - lon[i])
        nearest = np.argsort(distance, kind="stable")
        through = np.bitwise_or.accumulate(there[nearest] & open_bits[i])
        new = through ^ np.concatenate([np.zeros(1, np.uint64), through[:-1]])
        settle(np.full(len(new), i), distance[nearest], new)
    cell, far, count = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (cell, far, count))
    return pd.DataFrame({"lat": lat[cell], "lon": lon[cell], "far": far.astype(np.int64), "n": count})


def nearest_car(current: DataFrame) -> DataFrame:
    """Per map cell, the distance in metres to the nearest cell with a car, over all snapshots that have one anywhere.

    Returns grid_key, snapshots, mean_metres, median_metres, p90_metres and max_metres for every cell with a row. The cell at
    (0, 0), where faulty rows lie, is left out. A task holds one number per map cell, for 64 snapshots.
    """
    placed = current.select("ts", "total_cars", C.cell_index("latitude").alias("lat"), C.cell_index("longitude").alias("lon"))
    placed = placed.where(C.grid_key("lat", "lon") != 0)
    occupied = placed.where("total_cars >= 1").select("ts", "lat", "lon")
    times = snapshot_times(occupied).select("ts", F.expr("(snap_idx - 1) div 64").alias("part"), F.expr("cast((snap_idx - 1) % 64 as int)").alias("bit"))
    bits = occupied.join(times, "ts").select("part", "lat", "lon", F.expr("shiftleft(1L, bit)").alias("bits"))
    last = times.agg(F.max("part").alias("last")).where("last is not null")  # one row, or none without any car
    cells = placed.select("lat", "lon").distinct().join(F.broadcast(last), F.lit(True))
    empty = cells.select(F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"), "lat", "lon", F.lit(0).cast("long").alias("bits"))
    every = bits.unionByName(empty).groupBy("part", "lat", "lon").agg(F.bit_or("bits").alias("bits"))
    counts = every.groupBy("part").applyInPandas(nearest_counts, "lat long, lon long, far long, n long")
    counts = counts.groupBy("lat", "lon", "far").agg(F.sum("n").alias("n")).withColumn("metres", F.sqrt("far"))
    stats = counts.groupBy("lat", "lon").agg(
        F.sum("n").alias("snapshots"),
        F.sum(F.col("metres") * F.col("n")).alias("total"),
        F.percentile("metres", [0.5, 0.9], F.col("n")).alias("q"),  # of distinct distances with their numbers
        F.max("metres").alias("max_metres"),
    )
    mean = (F.col("total") / F.col("snapshots")).alias("mean_metres")
    return stats.select(C.grid_key("lat", "lon").alias("grid_key"), "snapshots", mean, F.get("q", F.lit(0)).alias("median_metres"), F.get("q", F.lit(1)).alias("p90_metres"), "max_metres")
