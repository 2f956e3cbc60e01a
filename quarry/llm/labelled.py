"""Held-out rows and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the crc32 of its id;
    false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list[str], list]:
    """Texts and labels of at most ``limit`` rows of ``labels`` (doc_id and ``label``),
    picked evenly by a hash of their ids. Null labels, ids and texts are left out."""
    picked = (
        labels.select("doc_id", F.col(label).alias("label")).dropna().distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    )
    # The sample has at most ``limit`` pairs of numbers or short strings.
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(picked), "doc_id").select("text", "label").toPandas()
    rows = rows.sort_values(["text", "label"])
    return rows.text.tolist(), rows.label.tolist()
