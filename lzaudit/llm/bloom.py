"""Blocked Bloom filters as plain columns: each key has four bits in one 64-bit word.

A filter drops most rows that a later join would not match, before they are
shuffled. It never drops a row that would match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 8 MB. With more than some five million keys the filter lets more strangers through, and the join after it does the rest.
MAX_WORDS = 1 << 20


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 24), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of a filter word."""
    bits = F.lit(0).cast("long")
    for k in range(4):
        at = F.shiftright(F.xxhash64(key), 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return bits


def _filter(keys: DataFrame, words: int) -> DataFrame:
    """One row with the whole filter, an array of ``words`` longs."""
    filled = keys.groupBy(_word(F.col("key"), words).alias("word")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    one = filled.union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return one.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("filter"))


def may_hold(keys: DataFrame, size: int, key: Column) -> Column:
    """Whether ``key`` may be in the column ``key`` of ``keys``, which has about ``size`` rows."""
    words = min(MAX_WORDS, 2 * size + 1)
    return F.get(_filter(keys, words).scalar(), _word(key, words)).bitwiseAND(_bits(key)) == _bits(key)
