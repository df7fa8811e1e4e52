"""One walk over the JSON of saved reports, inside the task that holds them."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa

NODE_FIELDS = "node_id string, parent_id string, depth int, cid string, own string, n_children int, n_records int, record_size long"
NODES_PER_BATCH = 10_000


def _whole(value: object) -> int:
    """A size as a whole number, 0 where it is none."""
    try:
        return int(float(value)) if not isinstance(value, int) else value
    except (TypeError, ValueError, OverflowError):
        return 0


def nodes_of(tree: object) -> Iterator[tuple]:
    """The NODE_FIELDS of every cluster node of a parsed report, parents first.

    A child without a ``clusterId`` is a record: it is counted, and its size added.
    """
    todo = [(tree, "r", None, 0, None)]
    while todo:
        node, node_id, parent_id, depth, cid = todo.pop()
        fields = node if isinstance(node, dict) else {}
        children = fields.get("children")
        clusters, records = [], []
        for child in children if isinstance(children, list) else []:
            own_id = child.get("clusterId") if isinstance(child, dict) else None
            if own_id is None:
                records.append(child)
            else:
                text = own_id if isinstance(own_id, str) else json.dumps(own_id)
                clusters.append((child, f"{node_id}.{text}", node_id, depth + 1, text))
        own = {k: v for k, v in fields.items() if k != "children"} if fields else node
        size = sum(_whole(r.get("size")) for r in records if isinstance(r, dict))
        yield node_id, parent_id, depth, cid, json.dumps(own, ensure_ascii=False), len(clusters), len(records), size
        todo += clusters[::-1]


def report_nodes(carried: list[str]):
    """For ``mapInArrow``: the nodes of each row's ``doc``, with the columns to carry along."""
    names = [f.split()[0] for f in NODE_FIELDS.split(", ")]
    types = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[f.split()[1]] for f in NODE_FIELDS.split(", ")]

    def walk(batches):
        for batch in batches:
            rows, found = [], []

            def taken() -> pa.RecordBatch:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                return pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(rows)) for c in carried), *columns], [*carried, *names])

            for i, doc in enumerate(batch["doc"]):
                for node in nodes_of(json.loads(doc.as_py())):
                    rows.append(i)
                    found.append(node)
                    if len(rows) == NODES_PER_BATCH:
                        yield taken()
                        rows, found = [], []
            if rows:
                yield taken()

    return walk
