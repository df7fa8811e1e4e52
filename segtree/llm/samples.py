"""A bounded sample of labelled documents, to fit a model on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GROUP_ROWS = 1000  # Spark cuts groups to so many rows before the shuffle, not to more


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, even: bool = False) -> pa.Table:
    """(doc_id, text, label) of at most `rows` labelled documents, always the same ones.

    `labels` has doc_id and label. Only the chosen ids, never more than `rows`,
    are broadcast to find their texts. Rows without an id, a label or a text are
    not chosen from, and a repeated doc_id counts once, with its smallest text. An `even` sample has
    as many documents of every label, as far as there are so many; otherwise
    labels are as frequent in it as among all documents.
    """
    known = labels.select(F.col("doc_id").cast("long"), "label").where("doc_id is not null and label is not null")
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    if even:
        # Small groups within each label first, so that no task gets all documents of a common label.
        group = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 + 2 * rows // GROUP_ROWS))
        known = known.distinct().withColumn("turn", F.row_number().over(Window.partitionBy("label", group).orderBy(*order)))
        known = known.where(F.col("turn") <= GROUP_ROWS).withColumn("turn", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
        order = [F.col("turn"), *order]
    chosen = known.orderBy(*order).limit(rows).select("doc_id", "label").dropDuplicates(["doc_id"])
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    return found.toArrow().sort_by("doc_id")
