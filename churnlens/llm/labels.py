"""Splitting labelled documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import whole_text


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by the checksum of their id; never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` whole texts for either value of a 0/1 label: text, label.

    The choice is random but fixed (by a hash of the id) and leaves held-out
    documents away.  Null ids, labels and texts are no examples.
    """
    usable = (
        labels.filter(~is_held_out() & F.col(label).isin(0, 1))
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.max(label).cast("int").alias("label"))
    )
    order = F.xxhash64("of", F.lit(11))
    chosen = usable.filter("label = 0").orderBy(order).limit(per_class)
    chosen = chosen.unionByName(usable.filter("label = 1").orderBy(order).limit(per_class))
    # At most 2 * per_class ids, so they can go to every task.
    return docs.select("doc_id", "text").filter("text is not null").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("of")
    ).select(whole_text().alias("text"), "label")
