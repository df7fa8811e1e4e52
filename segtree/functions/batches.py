"""NumPy kernels for k-means, shared by every path that runs inside a task.

The arithmetic matches :mod:`segtree.functions.vectors`: squared distances fold
over the dimensions in order, ties go to the lowest cluster id, and coordinates
are summed exactly, each cut into integers of BIN_BITS bits by the size of its
bits.  Results therefore do not depend on how points are spread over batches,
tasks or paths, and coordinates may have any magnitude whose square is a double.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BIN_BITS = 40
LOWEST_BIN = -13  # squares of smaller parts are no longer doubles
INT64_LIMIT = (1 << 63) - 1
BLOCK_CELLS = 1 << 18  # coordinates that are cut into integers at a time


def bin_unit(b: int) -> float:
    """What 1 stands for in bin ``b``; bin 0 holds the bits from 2^-20 to 2^19."""
    return 2.0 ** (BIN_BITS * b - BIN_BITS // 2)


def bin_of(x: float) -> int:
    """The bin of the highest bit of ``x``."""
    return (math.frexp(x)[1] - 1 + BIN_BITS // 2) // BIN_BITS


def binned(x: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Bins and integers, lowest bin first, whose products with the bins' units add up to ``x``."""
    found, b = [], bin_of(np.abs(x).max(initial=0.0))
    while b >= LOWEST_BIN and x.any():
        part = np.trunc(x / bin_unit(b))
        x = x - part * bin_unit(b)
        found.append((b, part.astype(np.int64)))
        b -= 1
    return found[::-1]


def squared_distances(x: np.ndarray, centers: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """(centres, points) squared distances.

    ``centers`` is (centres, dims), or (groups, centres, dims) with each
    point's ``group``.
    """
    total = np.zeros((centers.shape[-2], x.shape[0]))
    for j, column in enumerate(np.ascontiguousarray(x.T)):
        at = centers[:, j, None] if group is None else centers[:, :, j].T[:, group]
        difference = column - at
        total += difference * difference
    return total


def exact_sums(values: np.ndarray, w: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct labels and, for each, the exact weighted sum of its integer rows."""
    order, found, starts = _by_label(labels)
    return found, _sums_of(values, w, order, starts)


def coordinate_sums(x: np.ndarray, w: np.ndarray, labels: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
    """Exact weighted sums of the coordinates with each label: dimensions, bin (lowest first), distinct labels and sums.

    A few dimensions are cut into integers at a time, so wide points need little more room than their own.
    """
    order, found, starts = _by_label(labels)
    step = max(1, BLOCK_CELLS // max(len(x), 1))
    for j in range(0, x.shape[1], step):
        for b, values in binned(x[:, j : j + step]):
            yield slice(j, j + step), b, found, _sums_of(values, w, order, starts)


def _by_label(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal labels together, the distinct labels and where each starts."""
    order = np.argsort(labels, kind="stable")
    return order, *np.unique(labels[order], return_index=True)


def _sums_of(values: np.ndarray, w: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if (int(np.abs(values).max(initial=0)) + 1) * max(int(w.sum()), 1) >= INT64_LIMIT:
        values, w = values.astype(object), w.astype(object)
    return np.add.reduceat(values[order] * w[order, None], starts, axis=0)


def _vectors(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dim)


def _groups(batch: pa.RecordBatch, positions: dict[str, int]) -> np.ndarray:
    """Each row's position among the groups, -1 for a group without centres."""
    names = batch.column("_group").dictionary_encode()
    lookup = np.array([positions.get(name, -1) for name in names.dictionary.to_pylist()], dtype=np.int64)
    return lookup[names.indices.to_numpy(zero_copy_only=False)]


def center_sums(positions: dict[str, int], centers: np.ndarray):
    """For ``mapInArrow``: a task's coordinate sums and weight per group and nearest centre.

    Rows are ``slot`` (group position x centres + centre), ``dim``, ``bin`` and
    ``total``; the last ``dim`` holds the weight.
    """
    _, m, dim = centers.shape

    def add(batches):
        totals: dict[tuple[int, int], np.ndarray] = {}
        weights: dict[int, int] = {}
        for batch in batches:
            group = _groups(batch, positions)
            known = group >= 0
            if not known.any():
                continue
            x, group = _vectors(batch, dim)[known], group[known]
            w = batch.column("w").to_numpy(zero_copy_only=False)[known]
            slots = group * m + squared_distances(x, centers, group).argmin(axis=0)
            for slot, (n,) in zip(*exact_sums(np.ones((len(x), 1), np.int64), w, slots)):
                weights[int(slot)] = weights.get(int(slot), 0) + int(n)
            for at, b, found, sums in coordinate_sums(x, w, slots):
                for slot, part in zip(found, sums):
                    totals.setdefault((int(slot), b), np.zeros(dim, object))[at] += part.astype(object)
        rows = [(slot, dim, 0, n) for slot, n in weights.items()]
        rows += [(slot, j, b, int(v)) for (slot, b), row in totals.items() for j, v in enumerate(row) if v]
        types = (pa.int64(), pa.int32(), pa.int32(), pa.decimal128(38, 0))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["slot", "dim", "bin", "total"])

    return add


def likely_points(positions: dict[str, int], chosen: np.ndarray, turn: int, count: int):
    """For ``mapInArrow``: each group's ``count`` distinct points with the least ``rank`` among a task's points.

    The rank is the point's draw of this turn over its weight and its squared
    distance to the nearest chosen point, (groups, points, dims); without chosen
    points the weight alone counts.
    """
    _, m, dim = chosen.shape

    def pick(batches):
        group, rank, x = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, dim))
        for batch in batches:
            new = _groups(batch, positions)
            draws = batch.column("draws").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, turn]
            ranks = point_ranks(_vectors(batch, dim), batch.column("w").to_numpy(zero_copy_only=False), draws, chosen, new)
            likely = np.flatnonzero((new >= 0) & (ranks < np.inf))
            group, rank = np.concatenate([group, new[likely]]), np.concatenate([rank, ranks[likely]])
            x = np.concatenate([x, _vectors(batch, dim)[likely]])
            least = least_ranks(group, rank, count)
            group, rank, x = group[least], rank[least], x[least]
        yield pa.record_batch({"slot": group, "rank": rank, "features": pa.array(list(x), pa.list_(pa.float64()))})

    return pick


def point_ranks(x: np.ndarray, w: np.ndarray, draws: np.ndarray, chosen: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Draws over weights and squared distances to the nearest chosen point; infinite for chosen points."""
    if not chosen.shape[-2]:
        return draws / w
    with np.errstate(divide="ignore"):
        return draws / (w * squared_distances(x, chosen, group).min(axis=0))


def least_ranks(group: np.ndarray, rank: np.ndarray, count: int) -> np.ndarray:
    """Positions of each group's ``count`` least ranks; equal ranks are copies of one point and count once."""
    order = np.lexsort((rank, group))
    g, r = group[order], rank[order]
    order = order[np.concatenate([[True], (g[1:] != g[:-1]) | (r[1:] != r[:-1])])[: len(order)]]
    g = group[order]
    return order[np.arange(len(g)) - np.searchsorted(g, g) < count]


def center_weights(positions: dict[str, int], centers: np.ndarray):
    """For ``mapInArrow``: the weight of the points nearest to each centre, as ``slot`` and ``n``."""
    groups, m, dim = centers.shape

    def add(batches):
        total = np.zeros(groups * m, np.int64)
        for batch in batches:
            group = _groups(batch, positions)
            x, w = _vectors(batch, dim)[group >= 0], batch.column("w").to_numpy(zero_copy_only=False)[group >= 0]
            group = group[group >= 0]
            np.add.at(total, group * m + squared_distances(x, centers, group).argmin(axis=0), w)
        used = np.flatnonzero(total)
        yield pa.record_batch({"slot": used, "n": total[used]})

    return add


def far_apart(candidates: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Positions of up to ``k`` of the candidates, (candidates, dims).

    The heaviest comes first, then always the one with the greatest weight times
    squared distance to those chosen; the lowest position among equals.
    """
    picked = [int(weights.argmax())]
    nearest = squared_distances(candidates, candidates[picked])[0]
    while len(picked) < k and (weights * nearest).max() > 0:
        picked.append(int((weights * nearest).argmax()))
        nearest = np.minimum(nearest, squared_distances(candidates, candidates[picked[-1:]])[0])
    return np.array(picked)


def center_labels(positions: dict[str, int], centers: np.ndarray, ids: np.ndarray):
    """For ``mapInArrow``: rows with their nearest centre's ``cluster_id`` and ``distance_sq``."""
    dim = centers.shape[2]

    def label(batches):
        for batch in batches:
            group = _groups(batch, positions)
            if (group < 0).any():
                batch, group = batch.filter(pa.array(group >= 0)), group[group >= 0]
            distances = squared_distances(_vectors(batch, dim), centers, group)
            near = distances.argmin(axis=0)
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_group"]
            names = [name for name in batch.schema.names if name != "_group"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(ids[group, near], pa.int32()), pa.array(distances[near, np.arange(len(near))])],
                [*names, "cluster_id", "distance_sq"],
            )

    return label


def stacked(packed: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """Packed centres of several groups as centres (groups, most centres, dims) and cluster ids.

    A group with fewer centres has infinitely distant ones in their place.
    """
    most = max((len(centers) for centers in packed), default=0)
    dim = len(packed[0][0]["center"]) if most else 0
    values, ids = np.full((len(packed), most, dim), np.inf), np.full((len(packed), most), -1)
    for i, centers in enumerate(packed):
        values[i, : len(centers)] = [c["center"] for c in centers]
        ids[i, : len(centers)] = [c["cluster_id"] for c in centers]
    return values, ids


def tree_leaves(parents: list[str], centers: np.ndarray, ids: np.ndarray, root: str = "r"):
    """For ``mapInArrow``: rows with ``leaf_id``, reached from ``root`` by the nearest child each time."""
    dim = centers.shape[2]
    position = {parent: i for i, parent in enumerate(parents)}
    names = np.array([[f"{parent}.{c}" for c in row] for parent, row in zip(parents, ids)], dtype=object)
    below = np.array([[position.get(name, -1) for name in row] for row in names], dtype=np.int64)

    def descend(batches):
        for batch in batches:
            x, leaf = _vectors(batch, dim), np.full(batch.num_rows, root, dtype=object)
            rows, at = np.arange(len(x)), np.full(len(x), position[root])
            while len(rows):
                near = squared_distances(x[rows], centers, at).argmin(axis=0)
                leaf[rows], at = names[at, near], below[at, near]
                rows, at = rows[at >= 0], at[at >= 0]
            yield batch.append_column("leaf_id", pa.array(leaf, pa.string()))

    return descend


def subtree_leaves(points: pa.Table, nodes: pa.Table) -> pa.Table:
    """For a cogrouped ``applyInArrow``: points that reached ``leaf_id``, moved down the subtree ``nodes`` below it."""
    points = points.drop_columns("_portion")
    if not len(points) or not len(nodes):
        return points
    walk = tree_leaves(nodes["parent_id"].to_pylist(), *stacked(nodes["centers"].to_pylist()), nodes["subtree"][0].as_py())
    return pa.Table.from_batches(walk(points.drop_columns("leaf_id").to_batches()))
