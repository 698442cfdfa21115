"""Link 64-bit fingerprints within a given Hamming distance using pivot distance tables.

Each fingerprint is represented by its distances to a fixed set of pivots. By the triangle
inequality, two fingerprints within distance r differ by at most r in each of these coordinates.
The coordinates are used to partition fingerprints across tasks, subdivide each task's data, and
prune pairs by their maximum coordinate difference. Only the remaining candidates are compared
bitwise. Each split replicates fingerprints within r of the boundary to both sides, so no link is
missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.batches import mix64, prepare_workers
from stageloom.llm.components import union_roots
from stageloom.llm.frames import repartition_for_compute, stored

PIVOTS = mix64(np.arange(1, 65, dtype=np.uint64))
MAX_DISTANCE = 6

_MAX_GRID_PIVOTS = 32
_LEAF_SIZE = 384
_DENSE_PIVOTS = 12
_MAX_PENDING_LINKS = 2**18


def find_pivot_links(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 2**15
) -> DataFrame:
    """Return ``node`` to ``parent`` links connecting all fingerprints within ``max_distance``.

    ``fingerprints`` must be a materialized table with distinct ``fingerprint`` values. Each task
    returns a spanning forest of its links rather than all pairs. The grid targets ``cell_size``
    fingerprints per cell. Cells over four times that size, e.g. from a dense cluster, are split
    into blocks that are compared pairwise to bound task memory.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"pivots prune distances from 0 to {MAX_DISTANCE} only")
    prepare_workers(fingerprints.sparkSession)
    cells = _grid_cells(
        F.col("fingerprint"), fingerprints.count() / cell_size, max_distance
    )
    with_cells = fingerprints.select("fingerprint", F.explode(cells).alias("cell"))
    sizes = with_cells.groupBy("cell").agg(
        F.ceil(F.count("*") / (4 * cell_size)).alias("n_blocks")
    )
    oversized_cells = stored(sizes.filter(F.col("n_blocks") > 1), "crowded-cells")

    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)

    def link_tile(tile: pa.Table) -> pa.Table:
        values = np.sort(tile["fingerprint"].to_numpy())
        roots = link_fingerprints(values.view(np.uint64), max_distance)
        is_linked = roots != np.arange(len(values))
        return pa.table({"node": values[is_linked], "parent": values[roots[is_linked]]})

    tiles = (
        with_cells.join(oversized_cells, "cell", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            "fingerprint", "cell", F.sort_array(F.array(block, "other")).alias("blocks")
        )
    )
    by_tile = repartition_for_compute(tiles, "cell", "blocks").groupBy("cell", "blocks")
    return by_tile.applyInArrow(link_tile, "node bigint, parent bigint")


def _grid_cells(fingerprint: Column, split_factor: float, radius: int) -> Column:
    """Return a fingerprint's grid cells, each holding about ``1 / split_factor`` of all rows."""
    threshold = 31 - radius // 2
    overlap_fraction = (
        sum(math.comb(64, threshold + step + 1) for step in range(radius)) / 2**64
    )
    n_pivots = math.ceil(math.log(max(split_factor, 1), 2 / (1 + overlap_fraction)))
    pivots = PIVOTS[: min(n_pivots, _MAX_GRID_PIVOTS)].view(np.int64).tolist()

    def split_cells(cells: Column, pivot: Column) -> Column:
        distance = F.bit_count(fingerprint.bitwiseXOR(pivot))
        near = F.transform(cells, lambda cell: cell * 2)
        far = F.transform(cells, lambda cell: cell * 2 + 1)
        one_side = F.when(distance <= threshold, near).when(
            distance > threshold + radius, far
        )
        return one_side.otherwise(F.concat(near, far))

    initial_cells = F.array(F.lit(0)).cast("array<bigint>")
    return F.aggregate(F.lit(pivots).cast("array<bigint>"), initial_cells, split_cells)


def link_fingerprints(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the lowest index in each unsigned fingerprint's connected component."""
    table = np.stack(
        [np.bitwise_count(values ^ pivot) for pivot in PIVOTS], axis=1
    ).view(np.int8)
    roots = np.arange(len(values))
    pending_links = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for indices, pivots in _partition_into_leaves(table, radius):
        for pairs in _iter_candidate_pairs(table[indices][:, pivots], radius):
            pairs = indices[pairs]
            distances = np.bitwise_count(values[pairs[0]] ^ values[pairs[1]])
            pending_links.append(pairs[:, distances <= radius])
            n_pending += pending_links[-1].shape[1]
            if n_pending > _MAX_PENDING_LINKS:
                union_roots(roots, *np.hstack(pending_links))
                pending_links, n_pending = pending_links[:1], 0
    union_roots(roots, *np.hstack(pending_links))
    return roots


def _partition_into_leaves(
    table: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's row indices and its pivots in descending order of variance.

    Leaves overlap so that every pair within ``radius`` shares at least one leaf.
    """
    pending = [np.arange(len(table))] if len(table) > 1 else []
    while pending:
        indices = pending.pop()
        pivots = np.argsort(
            -table[indices[:: len(indices) // 128 + 1]].var(axis=0), kind="stable"
        )
        if len(indices) > _LEAF_SIZE:
            distances = table[indices, pivots[0]]
            threshold = round(distances.mean() - (radius + 1) / 2)
            near = indices[distances <= threshold + radius]
            far = indices[distances > threshold]
            if len(near) ** 2 + len(far) ** 2 < len(indices) ** 2:
                pending += [near, far]
                continue
        yield indices, pivots


def _iter_candidate_pairs(table: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield blocks of row pairs whose maximum coordinate difference is at most ``radius``."""
    leading = np.ascontiguousarray(table[:, :_DENSE_PIVOTS].T)
    for low in range(0, len(table), _LEAF_SIZE):
        for high in range(low, len(table), _LEAF_SIZE):
            left = leading[:, low : low + _LEAF_SIZE, None]
            right = leading[:, None, high : high + _LEAF_SIZE]
            is_close = np.abs(left - right).max(axis=0) <= radius
            pairs = np.array(np.divmod(np.flatnonzero(is_close), right.shape[2])) + [
                [low],
                [high],
            ]
            pairs = pairs[:, pairs[0] < pairs[1]]
            yield pairs[
                :, np.abs(table[pairs[0]] - table[pairs[1]]).max(axis=1) <= radius
            ]
