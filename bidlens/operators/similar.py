"""The decided bids that are most like each open bid.

A bid's position is a list of numbers, and bids are alike if their positions are close.
Decided bids are divided into cells, each around one of them, its centre. An open bid first
looks through the nearest cells that hold enough bids. The distances found there bound how
far its comparables can be, so it then needs only the cells that reach nearer than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.sources.storage import stored

NEIGHBOURS = 5

#: Decided bids in a cell, on average, as long as there are fewer than MAX_CELLS cells.
#: Every task holds all centres.
CELL, MAX_CELLS = 2000, 2000

#: Open bids and decided bids that one task compares, on average. A fuller cell takes several tasks.
BLOCK = 10_000

#: Open bids compared at once.
ROWS = 256

#: A cell is skipped if its bids are at most this much nearer than those found already.
SLACK = 1.1


@dataclass
class Cells:
    """Centre, number of bids, and distance from the centre to its farthest bid."""

    centre: np.ndarray
    size: np.ndarray
    radius: np.ndarray


def points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each position of the column."""
    rows = len(column)
    flat = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        squares += np.subtract.outer(x, y) ** 2
    return np.sqrt(squares)


def choose_centres(decided: DataFrame, features: int, cell: int) -> np.ndarray:
    count = min(MAX_CELLS, -(-decided.count() // cell))
    chosen = decided.orderBy(F.xxhash64("bid"), "bid").limit(count).select("position").collect()
    return np.unique([r[0] for r in chosen], axis=0) if chosen else np.zeros((1, features))


def with_cell(decided: DataFrame, centre: np.ndarray) -> DataFrame:
    """``decided`` with the cell of the nearest centre and the distance to it."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                apart = distances(points(part.column("position")), centre)
                columns = [*part.columns, pa.array(apart.argmin(1)), pa.array(apart.min(1))]
                yield pa.RecordBatch.from_arrays(columns, ["bid", "position", "cell", "reach"])

    return decided.mapInArrow(of_batches, "bid string, position array<double>, cell long, reach double")


def cells_to_search(position: np.ndarray, bound: np.ndarray, cells: Cells, neighbours: int, slack: float) -> np.ndarray:
    """Open bids x cells: whether the bid needs the cell. Where ``bound`` is NaN these are
    the nearest cells with enough bids, else the others that can hold a bid nearer than it."""
    apart = distances(position, cells.centre)
    order = np.argsort(apart, 1)
    size = cells.size[order]
    first = np.zeros(apart.shape, bool)
    np.put_along_axis(first, order, size.cumsum(1) - size < neighbours, 1)
    # A cell lies beyond the plane half-way between its centre and the open bid's own one.
    between = distances(cells.centre[order[:, 0]], cells.centre)
    behind = apart**2 - apart.min(1, keepdims=True) ** 2
    plane = np.divide(behind, 2 * between, out=np.zeros(apart.shape), where=between > 0)
    nearest = np.maximum(apart - cells.radius, plane)
    return np.where(np.isnan(bound)[:, None], first, ~first & (nearest * slack < bound[:, None]))


def searches(opened: DataFrame, cells: Cells, neighbours: int, slack: float) -> DataFrame:
    """(bid, position, cell) for every cell that an open bid needs. ``opened`` has the
    columns bid, position and bound."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                bound = part.column("bound").to_numpy(zero_copy_only=False)
                row, cell = np.nonzero(cells_to_search(points(part.column("position")), bound, cells, neighbours, slack))
                columns = [part.column(name).take(pa.array(row)) for name in ("bid", "position")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cell)], ["bid", "position", "cell"])

    return opened.select("bid", "position", F.col("bound").cast("double").alias("bound")).mapInArrow(
        of_batches, "bid string, position array<double>, cell long"
    )


def search(wanted: DataFrame, decided: DataFrame, neighbours: int) -> DataFrame:
    """(bid, other, distance): the nearest decided bids in each cell that an open bid
    needs. Both sides of a full cell are dealt to blocks, and each pair of blocks is a task."""

    def blocks(bids: DataFrame, name: str) -> DataFrame:
        return bids.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    # One row for each cell, so at most MAX_CELLS.
    shares = F.broadcast(blocks(wanted, "rows").join(blocks(decided, "columns"), "cell"))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("bid"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = wanted.join(shares, "cell").select("bid", "position", "cell", dealt("rows").alias("i"), every("columns").alias("j"))
    right = decided.join(shares, "cell").select("bid", "position", "cell", every("rows").alias("i"), dealt("columns").alias("j"))

    def nearest(opened: pa.Table, others: pa.Table) -> pa.Table:
        rows, columns, apart = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        if opened.num_rows and others.num_rows:
            position, among = points(opened.column("position")), points(others.column("position"))
            count = min(neighbours, len(among))
            for start in range(0, len(position), ROWS):
                found = distances(position[start : start + ROWS], among)
                near = np.argpartition(found, count - 1, 1)[:, :count]
                rows.append(np.repeat(np.arange(start, start + len(found)), count))
                columns.append(near.ravel())
                apart.append(np.take_along_axis(found, near, 1).ravel())
        bids = opened.column("bid").take(pa.array(np.concatenate(rows)))
        found = others.column("bid").take(pa.array(np.concatenate(columns)))
        return pa.table({"bid": bids, "other": found, "distance": np.concatenate(apart)})

    keys = ("cell", "i", "j")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(nearest, "bid string, other string, distance double")


def ranked(found: DataFrame, neighbours: int) -> DataFrame:
    order = Window.partitionBy("bid").orderBy("distance", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def similar_bids(
    opened: DataFrame, decided: DataFrame, features: int, work: str,
    neighbours: int = NEIGHBOURS, slack: float = SLACK, cell: int = CELL,
) -> DataFrame:
    """(bid, other, distance, rank): the ``neighbours`` nearest decided bids of each open
    bid, or all if there are fewer. Both tables have one row (bid, position) for each bid,
    with ``features`` numbers in a position. At each rank the distance is at most ``slack``
    times the least possible. Intermediate tables go to the new folder ``work``."""
    # Of the bids at one position, no more than the neighbours can be needed.
    alike = Window.partitionBy("position").orderBy("bid")
    distinct = decided.select("bid", "position", F.row_number().over(alike).alias("copy")).where(F.col("copy") <= neighbours)
    distinct = stored(distinct.drop("copy"), f"{work}/decided")
    centre = choose_centres(distinct, features, cell)
    placed = stored(with_cell(distinct, centre), f"{work}/cells")
    size, radius = np.zeros(len(centre), int), np.zeros(len(centre))
    for row in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("reach").alias("radius")).collect():
        size[row["cell"]], radius[row["cell"]] = row["size"], row["radius"]
    cells, placed = Cells(centre, size, radius), placed.drop("reach")

    def look(bids: DataFrame, name: str) -> DataFrame:
        wanted = stored(searches(bids, cells, neighbours, slack), f"{work}/{name}")
        return search(wanted, placed, neighbours)

    first = stored(ranked(look(opened.withColumn("bound", F.lit(None)), "near"), neighbours), f"{work}/first")
    bounds = first.where(F.col("rank") == neighbours).select("bid", F.col("distance").alias("bound"))
    more = look(opened.join(bounds, "bid"), "farther")
    return ranked(first.drop("rank").unionByName(more), neighbours)
