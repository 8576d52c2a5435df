"""Ordered per-key state that survives a hot key.

Replaying edits or counting locks needs each row's view of the rows before
it, ordered within a key. A plain ``Window.partitionBy(key)`` puts a key in
one task, and one store, scope or network may hold a third of all rows.
These helpers split every key into time buckets (an hour by default): the
window runs per ``(key, bucket)``, a small per-bucket summary carries the
state from earlier buckets, and one join adds it back. The result equals the
plain window, row for row, while the largest task holds one key-hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"
_K = "_key"


def hour_bucket(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def _with_key_and_bucket(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Pack the keys into one never-NULL struct (a NULL flag and a value per key).

    Plain equality on it groups NULL keys together, so the window, the
    per-bucket summary and the join back all use the same hash partitioning. A frame that already carries them
    (from ``keep_key=True``) keeps them, so chained lookups share one
    partitioning.
    """
    if _K in df.columns and _B in df.columns:
        return df
    fields = []
    for k in keys:
        dtype = df.schema[k].dataType.simpleString()
        default = F.lit("").cast(dtype) if dtype == "string" else F.lit(0).cast(dtype)
        fields += [F.col(k).isNull().alias(f"{k}_null"), F.coalesce(F.col(k), default).alias(k)]
    return df.withColumn(_K, F.struct(*fields)).withColumn(_B, bucket)


def _join_back(df: DataFrame, summary: DataFrame) -> DataFrame:
    return df.join(summary, [_K, _B], "left")


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    bucket: Column,
    keep_key: bool = False,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` strictly before each row."""
    d = _with_key_and_bucket(df, keys, bucket).withColumn("_v", value)
    w = Window.partitionBy(_K, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.last("_v", ignorenulls=True).over(w))
    key_order = F.struct(*[F.col(o) for o in order])
    summary = d.groupBy(_K, _B).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), key_order)).alias("_bucket_last")
    )
    ws = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(_K, _B, F.last("_bucket_last", ignorenulls=True).over(ws).alias("_carry"))
    d = _join_back(d, summary)
    d = d.withColumn(out, F.coalesce("_local", "_carry")).drop("_v", "_local", "_carry")
    return d if keep_key else d.drop(_B, _K)


def next_after(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out``: the first non-NULL ``value`` strictly after each row."""
    d = _with_key_and_bucket(df, keys, bucket).withColumn("_v", value)
    w = Window.partitionBy(_K, _B).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    d = d.withColumn("_local", F.first("_v", ignorenulls=True).over(w))
    key_order = F.struct(*[F.col(o) for o in order])
    summary = d.groupBy(_K, _B).agg(
        F.min_by("_v", F.when(F.col("_v").isNotNull(), key_order)).alias("_bucket_first")
    )
    ws = Window.partitionBy(_K).orderBy(_B).rowsBetween(1, Window.unboundedFollowing)
    summary = summary.select(_K, _B, F.first("_bucket_first", ignorenulls=True).over(ws).alias("_carry"))
    d = _join_back(d, summary)
    return d.withColumn(out, F.coalesce("_local", "_carry")).drop("_v", "_local", "_carry", _B, _K)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    delta: Column,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out``: the sum of ``delta`` over all rows up to and including each row."""
    d = _with_key_and_bucket(df, keys, bucket).withColumn("_v", F.coalesce(delta, F.lit(0)).cast("long"))
    w = Window.partitionBy(_K, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum("_v").over(w))
    summary = d.groupBy(_K, _B).agg(F.sum("_v").alias("_bucket_sum"))
    ws = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(_K, _B, F.coalesce(F.sum("_bucket_sum").over(ws), F.lit(0)).alias("_carry"))
    d = _join_back(d, summary)
    return d.withColumn(out, (F.col("_local") + F.col("_carry")).cast("long")).drop("_v", "_local", "_carry", _B, _K)


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows strictly before each row."""
    d = _with_key_and_bucket(df, keys, bucket).withColumn("_v", value)
    w = Window.partitionBy(_K, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max("_v").over(w))
    summary = d.groupBy(_K, _B).agg(F.max("_v").alias("_bucket_max"))
    ws = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(_K, _B, F.max("_bucket_max").over(ws).alias("_carry"))
    d = _join_back(d, summary)
    return d.withColumn(out, F.greatest("_local", "_carry")).drop("_v", "_local", "_carry", _B, _K)
