"""Finish small subtrees inside one task each.

Once a node's distinct points fit a per-task budget, growing its subtree
with one Spark job per Lloyd iteration is mostly scheduling overhead.  Such
nodes are grouped with ``groupBy(node).applyInArrow`` and their subtrees
are grown with NumPy, many nodes in parallel.  Points stay in arrays from the
first column to the last.  The arithmetic is the same as on the distributed
path, so the tree does not depend on the budget:

* coordinates are summed exactly, as integers in bins, then converted to
  double and divided once;
* squared distances are folded left to right over the dimensions;
* ties go to the lowest cluster id;
* a node's first centres are drawn with the same numbers, which come with the
  points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segtree.functions.batches import BLOCK_CELLS, bin_unit, coordinate_sums, far_apart, least_ranks, point_ranks, squared_distances


def nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of the nearest centre; the first (lowest id) among equals."""
    return squared_distances(x, centers).argmin(axis=0)


def exact_means(x: np.ndarray, w: np.ndarray, labels: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Weighted means per cluster from exact sums of the coordinates; empty clusters keep ``old``."""
    weights = np.bincount(labels, weights=w, minlength=len(old))
    total = np.zeros_like(old)
    for at, b, found, sums in coordinate_sums(x, w, labels):
        total[found, at] += sums.astype(np.float64) * bin_unit(b)
    return np.where(weights[:, None] > 0, total / np.maximum(weights, 1)[:, None], old)


def initial_centers(x: np.ndarray, w: np.ndarray, draws: np.ndarray, turns: tuple[int, ...], k: int) -> np.ndarray:
    """Start centres of one node, as :func:`segtree.operators.kmeans.init_centers` finds them."""
    chosen = np.zeros(0, np.int64)
    for turn, count in enumerate(turns):
        ranks = point_ranks(x, w, draws[:, turn], x[chosen])
        likely = np.flatnonzero(ranks < np.inf)
        chosen = np.concatenate([chosen, likely[least_ranks(np.zeros(len(likely), np.int64), ranks[likely], count)]])
    weights = np.bincount(nearest(x, x[chosen]), weights=w, minlength=len(chosen)).astype(np.int64)
    return x[chosen][far_apart(x[chosen], weights, k)]


RECORD_TYPES = {
    "kind": pa.string(),
    "node_id": pa.string(),
    "parent_id": pa.string(),
    "depth": pa.int32(),
    "cluster_id": pa.int32(),
    "n_rows": pa.int64(),
    "n_distinct": pa.int64(),
    "is_leaf": pa.bool_(),
    "stop_reason": pa.string(),
    "center": pa.list_(pa.float64()),
    "features": pa.list_(pa.float64()),
    "w": pa.int64(),
}
RECORD_SCHEMA = (
    "kind string, node_id string, parent_id string, depth int, cluster_id int, n_rows long, "
    "n_distinct long, is_leaf boolean, stop_reason string, center array<double>, "
    "features array<double>, w long"
)


def vectors(x: np.ndarray) -> pa.ListArray:
    """The rows of ``x`` as an Arrow column, without an object per value."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(np.ascontiguousarray(x).reshape(-1)))


def records(kind: str, n: int, **columns: object) -> pa.Table:
    """``n`` records of a kind; columns that are not given are null."""
    given = {"kind": pa.repeat(kind, n)} | {c: v if isinstance(v, pa.Array) else pa.array(v, RECORD_TYPES[c]) for c, v in columns.items()}
    return pa.table({c: given.get(c, pa.nulls(n, t)) for c, t in RECORD_TYPES.items()}, pa.schema(RECORD_TYPES.items()))


def used_slots(x: np.ndarray, idx: np.ndarray) -> np.ndarray:
    """The dimensions in which any of the points ``idx`` is not zero."""
    step = max(1, BLOCK_CELLS // x.shape[1])
    return np.flatnonzero(np.any([x[idx[i : i + step]].any(axis=0) for i in range(0, len(idx), step)], axis=0))


def grow_subtree(
    node_id: str,
    depth: int,
    x: np.ndarray,
    w: np.ndarray,
    draws: np.ndarray,
    turns: tuple[int, ...],
    k: int,
    max_leaf_size: int,
    max_depth: int,
    max_iter: int,
) -> pa.Table:
    """Grow one node's subtree; returns its node, centre and leaf records."""
    stack = [(node_id, depth, np.arange(x.shape[0]))]
    nodes, found, centers_of, leaf_ids, leaf = [], [], [], [], np.empty(len(x), np.int32)
    while stack:
        nid, d, idx = stack.pop()
        # Slots that are zero in all points are zero in all centres too, and add nothing to a distance.
        # Each dimension lies together in memory, as distances need it, so that no step copies the points.
        used = used_slots(x, idx)
        xs, ws = x.T[np.ix_(used, idx)].T, w[idx]
        centers = initial_centers(xs, ws, draws[idx], turns, k)
        for _ in range(max_iter):
            labels = nearest(xs, centers)
            moved = exact_means(xs, ws, labels, centers)
            same = np.array_equal(moved, centers)
            centers = moved
            if same:
                break
        labels = nearest(xs, centers)
        whole = np.zeros((len(centers), x.shape[1]))
        whole[:, used] = centers
        centers_of.append(whole)
        for c in range(centers.shape[0]):
            members = idx[labels == c]
            n_rows, n_distinct = int(w[members].sum()), len(members)
            found.append((nid, c, n_rows))
            if not n_distinct:
                continue
            child, cd = f"{nid}.{c}", d + 1
            if n_rows <= max_leaf_size:
                stop = "size"
            elif n_distinct < 2:
                stop = "unsplittable"
            elif cd >= max_depth:
                stop = "max_depth"
            else:
                stop = None
            nodes.append((child, nid, cd, c, n_rows, n_distinct, stop is not None, stop))
            if stop is None:
                stack.append((child, cd, members))
            else:
                leaf[members] = len(leaf_ids)
                leaf_ids.append(child)
    node_fields = ("node_id", "parent_id", "depth", "cluster_id", "n_rows", "n_distinct", "is_leaf", "stop_reason")
    return pa.concat_tables(
        [
            records("node", len(nodes), **dict(zip(node_fields, zip(*nodes)))),
            records("center", len(found), **dict(zip(("parent_id", "cluster_id", "n_rows"), zip(*found))), center=vectors(np.concatenate(centers_of))),
            records("leaf", len(x), node_id=pa.array(leaf_ids, pa.string()).take(pa.array(leaf)), features=vectors(x), w=w),
        ]
    )


def matrix_of(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of doubles as (rows, dims)."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def subtree_grower(group_cols: list[str], turns: tuple[int, ...], k: int, max_leaf_size: int, max_depth: int, max_iter: int):
    """The function handed to ``applyInArrow``: one node's points in, records out."""

    def grow(points: pa.Table) -> pa.Table:
        x, draws = matrix_of(points["features"]), matrix_of(points["draws"])
        w = points["w"].to_numpy()
        node_id, depth = points["node_id"][0].as_py(), points["depth"][0].as_py()
        out = grow_subtree(node_id, depth, x, w, draws, turns, k, max_leaf_size, max_depth, max_iter)
        first = pa.array(np.zeros(len(out), np.int64))
        for i, g in enumerate(group_cols):
            out = out.add_column(i, g, points[g].slice(0, 1).take(first))
        return out

    return grow
