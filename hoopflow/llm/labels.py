"""Folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for one document in ``FOLDS``, by the checksum of its id; their labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled (doc_id, label) rows outside the held-out fold, chosen by a hash of the id."""
    rows = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return rows.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most)
