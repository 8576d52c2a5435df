"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept back for testing: one in four, by the checksum of its id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def row_key() -> Column:
    """A hash of a document's id and text, by which a row is found again without carrying its text."""
    return F.xxhash64("doc_id", "text")


def pick(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` distinct rows of each label (all, where it has fewer), the same ones every time.

    One pass counts the labels and another picks by ``key``, a hash; no label is gathered whole.
    Rows that agree in label and key count once. Never are more than twice ``size`` rows of a label
    returned. Rows without a label are not picked. Labels are few: a sample of each has to fit one machine.
    """
    share = rows.groupBy(label).agg((size / F.approx_count_distinct(key)).alias("_share"))
    picked = rows.join(F.broadcast(share), label).filter(F.pmod(key, F.lit(1_000_003)) < F.col("_share") * 1_000_003).dropDuplicates([label, key])
    order = Window.partitionBy(label).orderBy(key)
    return picked.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= 2 * size).drop("_share", "_place")


def fetch_texts(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """``picked`` (with a column ``_key`` from :func:`row_key`, of a bounded sample) with the ``text`` of its documents.

    The sample is broadcast, so no other text leaves its task. Exact copies of a row come once.
    """
    texts = docs.select(row_key().alias("_key"), "text")
    return texts.join(F.broadcast(picked), "_key").dropDuplicates(picked.columns)


def per_label(docs: DataFrame, label: str, size: int) -> DataFrame:
    """:func:`pick` from documents (doc_id, text, label) that carry their label, with their texts."""
    keys = docs.select(label, row_key().alias("_key"), "doc_id")
    return fetch_texts(docs, pick(keys, label, "_key", size)).drop("_key")
