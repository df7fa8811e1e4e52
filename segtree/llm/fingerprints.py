"""Bottom-k sketches of documents: the k smallest hashes of their five-word shingles.

Sketches are sorted arrays in ordinary columns. Those of the parts of a text or
of a collection merge into the sketch of the whole, and two of them estimate how
much their texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from segtree.llm.words import blocks, find_words, phrase_hashes, span_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HASH_RANGE = 2**32


def sketches(texts: pa.Array, size: int, shingle: int) -> pa.Array:
    words = find_words(texts)
    hashes = span_hashes(words.data, words.start, words.end)
    found = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        own = phrase_hashes(hashes[a:b], min(shingle, b - a)) if b > a else hashes[:0]
        found.append(np.unique(own >> np.uint64(32))[:size])
    bounds = np.cumsum([0, *map(len, found)])
    values = np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def with_sketches(
    docs: DataFrame, texts: dict[str, str], keep: list[str] | None = None, size: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """doc_id, the columns to keep, and a sketch for each text column; `texts` maps text columns to sketch names.

    A text with fewer words than a shingle has one shingle, all its words. A
    text without words, or null, has an empty sketch. Rows stay as they are
    otherwise, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(texts))
        for batch in blocks(batches, text=first):
            found = [sketches(batch[t].cast(pa.large_string()).fill_null(""), size, shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *found], [*kept, *texts.values()])

    kept = ["doc_id", *(keep or [])]
    docs = docs.select(*kept, *texts)
    schema = StructType([*docs.select(*kept).schema, *(StructField(name, ArrayType(LongType())) for name in texts.values())])
    return docs.mapInArrow(run, schema)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts or collections together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    full = F.lit(float(size - 1)) * HASH_RANGE / F.element_at(sketch, -1)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(full)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 for two texts without any."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def digits(sketch: Column) -> Column:
    """A sketch as hexadecimal text, eight digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 8, "0")), ""))
