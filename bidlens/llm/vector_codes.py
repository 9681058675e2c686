"""Short codes for vectors: product quantization by exact k-means over metric trees.

A vector is cut into equal consecutive parts, and each part is named by the nearest
entry of its part's codebook. The parts of a batch of vectors are put into a metric
tree once (the anchors hierarchy). Every ball of the tree keeps the sum and number
of its parts. A round walks the tree with a list of the entries that can be nearest
somewhere in a ball. Balls inherit the list from their parent and shorten it; a ball
left with one entry is counted as a whole, without looking at its parts.

The trees are saved, so each round reads them in parallel and sends only one sum per
codebook component and task. The codebooks, 256 vectors, are all that the driver holds.

All arithmetic is on whole numbers, so the result doesn't depend on how the rows are
dealt. Vectors that are null, hold a null or non-finite component, or have another
length than most are left out. Components are clipped to ``LARGEST``, so that
distances are exact in doubles. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bidlens.llm.tables import join_totals, saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Components become whole numbers in units of 1/SCALE.
SCALE = 1024
LARGEST = 1 << 20

#: Parts in a ball that isn't divided further.
LEAF = 64

#: Relative room for rounding when an entry is ruled out for a ball.
SLACK = 1e-9


@dataclass
class Balls:
    """A metric tree in walking order. Ball i covers the points
    ``first[i]:last[i]``; its near half is ball i + 1 and its far half ball
    ``far[i]``, or it has no halves if that is 0."""

    sums: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    far: np.ndarray


def distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(-1))


def anchor_owners(points: np.ndarray) -> np.ndarray:
    """The anchor of each point. Each new anchor is the point furthest from its own
    anchor, and takes over the points that are nearer to it. The triangle inequality
    spares those within half the distance between both anchors."""
    pivots = [0]
    owner = np.zeros(len(points), np.int64)
    away = distances(points, points[0])
    while len(pivots) < math.isqrt(len(points) - 1) + 1:
        far = int(np.argmax(away))
        if away[far] == 0:
            break
        between = distances(points[pivots], points[far])
        open_ = np.flatnonzero(away >= between[owner] / 2)
        nearer = distances(points[open_], points[far])
        taken = nearer < away[open_]
        owner[open_[taken]] = len(pivots)
        away[open_[taken]] = nearer[taken]
        pivots.append(far)
    return owner


def grow(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A tree (rows, halves) over some points: anchors first, then from that middle
    layer up by joining the two balls that make the smallest one, and down within
    each anchor."""
    if len(rows) <= LEAF or (points[rows] == points[rows[0]]).all():
        return rows, None
    owner = anchor_owners(points[rows])
    balls = [grow(points, rows[owner == anchor]) for anchor in np.unique(owner)]
    centers = np.array([points[ball[0]].mean(0) for ball in balls])
    radii = np.array([distances(points[ball[0]], center).max() for ball, center in zip(balls, centers)])
    joined = np.sqrt(((centers[:, None] - centers[None]) ** 2).sum(-1)) + radii[:, None] + radii[None]
    np.fill_diagonal(joined, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(np.argmin(joined)), len(balls))
        rows = np.concatenate((balls[a][0], balls[b][0]))
        balls[a], balls[b] = (rows, (balls[a], balls[b])), None
        centers[a] = points[rows].mean(0)
        radii[a] = distances(points[rows], centers[a]).max()
        gone = np.isinf(joined[a])
        joined[a] = np.where(gone, np.inf, distances(centers, centers[a]) + radii + radii[a])
        joined[:, a] = joined[a]
        joined[b], joined[:, b] = np.inf, np.inf
    return next(ball for ball in balls if ball)


def plant(points: np.ndarray) -> tuple[Balls, np.ndarray]:
    """The tree over ``points`` and the points' order in it."""
    root = grow(points.astype(float), np.arange(len(points)))
    order = root[0]
    first, last, far = [], [], []
    waiting = [(root, 0, None)]
    while waiting:
        (rows, halves), start, parent = waiting.pop()
        if parent is not None:
            far[parent] = len(far)
        if halves:
            near, other = halves
            waiting.append((other, start + len(near[0]), len(far)))
            waiting.append((near, start, None))
        first.append(start)
        last.append(start + len(rows))
        far.append(0)
    first, last = np.array(first), np.array(last)
    running = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], 0)))
    sums = running[last] - running[first]
    centers = sums / (last - first)[:, None]
    radius = np.array([distances(points[order[a:b]], c).max() for a, b, c in zip(first, last, centers)])
    return Balls(sums, radius, first, last, np.array(far)), order


def nearest_entries(balls: Balls, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nearest, sums, counts): the nearest entry of each point, and the sum and
    number of the points of each entry. Of entries at the same distance, the first
    counts; so only the first of equal entries can be one."""
    nearest = np.empty(len(points), np.int64)
    looked_at = np.zeros(len(points), bool)
    sums = np.zeros(entries.shape, np.int64)
    counts = np.zeros(len(entries), np.int64)
    _, distinct = np.unique(entries, axis=0, return_index=True)
    exact, at = entries.astype(float), points.astype(float)
    norms = (exact**2).sum(1)
    apart = np.sqrt(np.maximum(norms[:, None] + norms - 2 * exact @ exact.T, 0))
    centers = balls.sums / (balls.last - balls.first)[:, None]
    waiting = [(0, np.sort(distinct))]
    while waiting:
        ball, among = waiting.pop()
        first, last = balls.first[ball], balls.last[ball]
        if len(among) > 1:
            # An entry is never nearest if the plane midway to the best one lies outside the ball.
            # Distances are compared without the part that all entries share.
            gaps = norms[among] - 2 * (exact[among] @ centers[ball])
            best = gaps.argmin()
            room = SLACK * (1 + norms[among] + norms[among[best]])
            among = among[gaps - gaps[best] <= 2 * balls.radius[ball] * apart[among[best], among] + room]
        if len(among) == 1:
            nearest[first:last] = among[0]
            sums[among[0]] += balls.sums[ball]
            counts[among[0]] += last - first
        elif balls.far[ball]:
            waiting += [(ball + 1, among), (balls.far[ball], among)]
        else:
            nearest[first:last] = among[(norms[among] - 2 * (at[first:last] @ exact[among].T)).argmin(1)]
            looked_at[first:last] = True
    np.add.at(sums, nearest[looked_at], points[looked_at])
    return nearest, sums, counts + np.bincount(nearest[looked_at], minlength=len(entries))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the usable vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", F.col("embedding").alias("vector")).where(
        F.col("embedding").isNotNull() & finite
    )
    length = usable.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    if length % PARTS:
        raise ValueError(f"Vectors of {length} components can't be cut into {PARTS} equal parts")
    return usable.where(F.size("vector") == length)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors x components in units of 1/SCALE, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


BALLS = ("sums", "radius", "first", "last", "far")
TREE = pa.struct([(name, pa.binary()) for name in ("points", "row", *BALLS)])


def plant_trees(vectors: DataFrame) -> DataFrame:
    """One row for each batch of vectors: their ids, labels, and a tree for each part."""
    ids, labels = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    tree = from_arrow_type(TREE).simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = []
            for points in np.split(whole_numbers(batch.column("vector")), PARTS, axis=1):
                balls, order = plant(points)
                tree = {name: getattr(balls, name).tobytes() for name in BALLS}
                trees.append({"points": points[order].astype(np.int32).tobytes(), "row": order.tobytes(), **tree})
            ends = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, batch.column(c)) for c in ("vec_id", "label")]
                + [pa.array([trees], pa.list_(TREE))],
                ["vec_id", "label", "trees"],
            )

    return vectors.mapInArrow(of_batches, f"vec_id array<{ids}>, label array<{labels}>, trees array<{tree}>")


def read_tree(tree: dict, width: int) -> tuple[Balls, np.ndarray, np.ndarray]:
    """(balls, points, row of each point) of a saved tree."""
    of = {name: np.frombuffer(tree[name], float if name == "radius" else np.int64) for name in BALLS}
    of["sums"] = of["sums"].reshape(-1, width)
    points = np.frombuffer(tree["points"], np.int32).astype(np.int64).reshape(-1, width)
    return Balls(**of), points, np.frombuffer(tree["row"], np.int64)


def improved(codebooks: np.ndarray, trees: DataFrame) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean of its parts,
    rounded down. Entries without parts stay."""
    parts, entries, width = codebooks.shape

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for part, tree in enumerate(trees):
                    balls, points, _ = read_tree(tree, width)
                    _, more, number = nearest_entries(balls, points, codebooks[part])
                    sums[part] += more
                    counts[part] += number
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])],
            ["place", "total", "number"],
        )

    totals = trees.select("trees").mapInArrow(of_batches, "place long, total long, number long")
    rows = totals.groupBy("place").agg(F.sum("total").alias("total"), F.sum("number").alias("number")).collect()
    better = codebooks.copy().ravel()
    for row in rows:
        better[row["place"]] = row["total"] // row["number"]
    return better.reshape(codebooks.shape)


def coded(codebooks: np.ndarray, trees: DataFrame) -> DataFrame:
    """(vec_id, label, code, error) for every vector of the trees."""
    width = codebooks.shape[2]
    ids, labels = (trees.schema[c].dataType.elementType.simpleString() for c in ("vec_id", "label"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees").to_pylist()):
                vec_id, label = (batch.column(c)[i].values for c in ("vec_id", "label"))
                codes, error = np.zeros((len(vec_id), len(trees)), np.uint8), np.zeros(len(vec_id), np.int64)
                for part, tree in enumerate(trees):
                    balls, points, row = read_tree(tree, width)
                    nearest, _, _ = nearest_entries(balls, points, codebooks[part])
                    codes[row, part] = nearest
                    error[row] += ((points - codebooks[part][nearest]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [vec_id, label, pa.array([code.tobytes().hex() for code in codes]), pa.array(error)],
                    ["vec_id", "label", "code", "error"],
                )

    return trees.mapInArrow(of_batches, f"vec_id {ids}, label {labels}, code string, error long")


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """Parts x entries x components: the parts of the vectors with the smallest ids."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    if not first.num_rows:
        return np.zeros((PARTS, 0, 0), np.int64)
    whole = whole_numbers(first.column("vector").combine_chunks())
    return np.stack(np.split(whole, PARTS, axis=1))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, code, error, label, label_error) for every usable vector, the
    codebooks). A code has two hex digits for each part. ``error`` is the squared
    distance between vector and code; ``label_error`` sums it over equal labels."""
    usable = whole_vectors(vectors)
    codebooks = first_codebooks(usable)
    trees = saved(plant_trees(usable), "trees")
    for _ in range(rounds):
        codebooks = improved(codebooks, trees)
    codes = saved(coded(codebooks, trees), "codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("vectors"))
    return join_totals(codes, saved(totals, "labels"), "label", "vectors").drop("vectors"), codebooks
