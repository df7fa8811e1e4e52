"""Near duplicates by SimHash: documents whose fingerprints differ in a few bits.

To find close fingerprints without comparing all pairs, each one is mapped to
the bit counts of its 32 two-bit segments. The Manhattan distance of two such
vectors never exceeds the number of differing bits, so fingerprints within the
limit are also close on this grid, and on one half of it within half the limit.
Every fingerprint is entered in its own cell and the adjacent cells of either
half; close ones meet in a cell, where the exact distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segtree.llm.components import components
from segtree.llm.words import blocks
from segtree.session import checkpoint_root

SEED = 42
CELL_ROWS = 4096
_ODD = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's shingles of lower-cased words, repeats included, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) of every row; a text without words, empty or null has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [fingerprint(t, shingle) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def grid_cells(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, cell) for the own and the adjacent cells on both halves of the grid."""
    counts = fp - ((fp >> np.uint64(1)) & _ODD)  # each two-bit field now holds the number of its set bits
    rows, cells = [], []
    for half in (0, 1):
        own = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        tag = np.uint64(half << 32)
        rows.append(np.arange(len(fp)))
        cells.append(own | tag)
        for at in range(0, 32, 2):
            field, one = (own >> np.uint64(at)) & np.uint64(3), np.uint64(1 << at)
            for may, cell in ((field < 2, own + one), (field > 0, own - one)):
                rows.append(np.flatnonzero(may))
                cells.append(cell[may] | tag)
    return np.concatenate(rows), np.concatenate(cells)


def _enter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 10_000):
            part = batch.slice(at, 10_000)
            fp = part["fp"].to_numpy()
            rows, cells = grid_cells(fp.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(fp[rows]), part["doc"].take(pa.array(rows))], ["cell", "fp", "doc"])


def spanning_links(fp: np.ndarray, doc: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all members of one cell that are connected within it, one fewer than members at most."""
    found, left = [], np.arange(len(fp))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fp[left] ^ fp[at]) <= most
            found += [(int(doc[at]), int(doc[x])) for x in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return found


def _close_pairs(most: int):
    """Links within runs of equal (cell, part), over rows sorted by them; a run may go on in the next batch."""

    def links(cell: np.ndarray, fp: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(cell)]]))
        a, b = [], []
        small = np.repeat(sizes <= 8, sizes)
        for step in range(1, 8):
            same = (cell[step:] == cell[:-step]) & small[step:]
            i = np.flatnonzero(same)
            i = i[np.bitwise_count(fp[i] ^ fp[i + step]) <= most]
            a.append(doc[i])
            b.append(doc[i + step])
        for s, n in zip(starts[sizes > 8], sizes[sizes > 8]):
            if pairs := spanning_links(fp[s : s + n], doc[s : s + n], most):
                one, other = zip(*pairs)
                a.append(np.array(one, np.int64))
                b.append(np.array(other, np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        for batch in batches:
            new = [batch["group"].to_numpy(), batch["fp"].to_numpy().view(np.uint64), batch["doc"].to_numpy()]
            rows = [np.concatenate(x) for x in zip(kept, new)]
            if not len(rows[0]):
                continue
            cut = np.flatnonzero(rows[0] != rows[0][-1])
            cut = cut[-1] + 1 if len(cut) else 0
            kept = [x[cut:] for x in rows]
            if cut:
                yield links(*(x[:cut] for x in rows))
        if len(kept[0]):
            yield links(*kept)

    return run


def close_links(points: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) between documents that connect all fingerprints within `max_distance` bits.

    `points` has one row (fp, doc) per distinct fingerprint. The links span
    every group of close fingerprints without listing all of its pairs. A cell
    with more than CELL_ROWS members is split into parts, and every two of its
    parts are compared in a group of their own.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("the grid finds fingerprints that differ in at most 5 bits")
    entered = points.mapInArrow(_enter_cells, "cell long, fp long, doc long")
    shared = entered.withColumn("n", F.count("*").over(Window.partitionBy("cell"))).where("n > 1")
    # An ordinary cell is one group. A crowded one is split, and every two of its parts meet in a group.
    one = shared.where(F.col("n") <= CELL_ROWS).select(F.xxhash64("cell").alias("group"), "fp", "doc")
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    crowded = shared.where(F.col("n") > CELL_ROWS).select("cell", "fp", "doc", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    pair = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    groups = one.union(crowded.select(pair.alias("group"), "fp", "doc"))
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return groups.repartition(partitions, "group").sortWithinPartitions("group").mapInArrow(_close_pairs(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) of every document.

    Documents are linked if their fingerprints differ in at most `max_distance`
    bits; component_id is the smallest doc_id that links lead to, the
    document's own included. Texts without words share fingerprint 0 and link
    like others. Repeated rows stay repeated. A row without a doc_id joins the
    component of its fingerprint, or has none if no other row has it.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    points = prints.groupBy("fp").agg(F.min("doc_id").alias("doc"))
    found = components(close_links(points.where("doc is not null"), max_distance))
    groups = points.join(found, points["doc"] == found["node"], "left").select("fp", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
