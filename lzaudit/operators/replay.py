"""Replay put and lift events into a set, per key, in event order.

Allowlist edits and lock operations share this shape: an event either puts
a member in a set or lifts it out, a repeated put or a lift of an absent
member changes nothing, and the set starts empty. An event's effect depends
only on the last put or lift before it, so the replay is a windowed lookup
of that one value (split by hour, see ``functions.windows``), not a
sequential scan. Effective changes alternate put, lift, put, ... per key,
so each stay in the set runs from a put to the next effective change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.functions.windows import hour_bucket, last_before, next_after


def replay(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    action: str,
    put: str,
    lift: str,
) -> DataFrame:
    """Add ``change``: 'put' or 'lift' when the event changed the set, else NULL."""
    e = events.withColumn(
        "_act", F.when(F.col(action) == put, F.lit("put")).when(F.col(action) == lift, F.lit("lift"))
    )
    e = last_before(e, keys, [ts, tiebreak], F.col("_act"), "_before", hour_bucket(ts))
    member = F.coalesce(F.col("_before") == "put", F.lit(False))
    change = F.when((F.col("_act") == "put") & ~member, F.lit("put")).when(
        (F.col("_act") == "lift") & member, F.lit("lift")
    )
    return e.withColumn("change", change).drop("_act", "_before")


def stays(replayed: DataFrame, keys: Sequence[str], ts: str, tiebreak: str) -> DataFrame:
    """One row per stay in the set: the put row plus ``valid_to`` (NULL while open)."""
    changes = replayed.filter(F.col("change").isNotNull())
    changes = next_after(changes, keys, [ts, tiebreak], F.col(ts), "valid_to", hour_bucket(ts))
    puts = changes.filter(F.col("change") == "put").withColumn("valid_from", F.col(ts))
    return puts.filter(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))
