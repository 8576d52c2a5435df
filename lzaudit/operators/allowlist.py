"""Store allowlists rebuilt from their add and remove edits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.operators.replay import replay, stays

# End of the log span: the default instant for point-in-time views.
LOG_END = dt.datetime(2026, 3, 8)

KEYS = ["store_id", "ip"]


def replayed_edits(edits: DataFrame) -> DataFrame:
    """Edits with trimmed ``ip`` and ``change`` ('put', 'lift' or NULL for no-ops)."""
    e = edits.withColumn("ip", F.trim("ip"))
    return replay(e, KEYS, "ts", "edit_id", "action", "add", "remove")


def allowlist_intervals(edits: DataFrame) -> DataFrame:
    """One row per stay of an address on a store's allowlist, ``[valid_from, valid_to)``."""
    s = stays(replayed_edits(edits), KEYS, "ts", "edit_id")
    return s.select("store_id", "ip", "valid_from", "valid_to")


def allowlist_as_of(intervals: DataFrame, at: dt.datetime = LOG_END) -> DataFrame:
    """Each store's allowlist as it stood at ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return intervals.filter(live).select("store_id", "ip", F.col("valid_from").alias("since"))


def allowlist_churn(edits: DataFrame) -> DataFrame:
    """Effective adds and removes, no-op edits and addresses per store and day."""
    r = replayed_edits(edits)
    return r.groupBy("store_id", F.to_date("ts").alias("day")).agg(
        F.count(F.when(F.col("change") == "put", 1)).alias("adds"),
        F.count(F.when(F.col("change") == "lift", 1)).alias("removes"),
        F.count(F.when(F.col("change").isNull(), 1)).alias("noops"),
        F.count_distinct("ip").alias("addresses"),
    )


def stale_allowlist_entries(
    intervals: DataFrame, requests: DataFrame, at: dt.datetime = LOG_END, idle_days: int = 7
) -> DataFrame:
    """Entries open at ``at`` that no request used in the ``idle_days`` before it."""
    t = F.lit(at).cast("timestamp_ntz")
    open_ = allowlist_as_of(intervals, at)
    last = (
        requests.filter(F.col("ts") < t)
        .select("store_id", F.trim("client_ip").alias("ip"), "ts")
        .groupBy("store_id", "ip")
        .agg(F.max("ts").alias("last_request_ts"))
    )
    j = open_.join(last, KEYS, "left")
    idle = F.col("last_request_ts").isNull() | (F.col("last_request_ts") < t - F.expr(f"INTERVAL {idle_days} DAYS"))
    return j.filter(idle).select("store_id", "ip", "since", "last_request_ts")


def allowlist_entry_usage(intervals: DataFrame, audited: DataFrame) -> DataFrame:
    """Requests each allowlist interval saw, and how many it admitted.

    ``audited`` holds one row per request with the interval it fell in
    (``allowlist_from``), as ``requests.audit_requests`` gives it.
    """
    used = (
        audited.filter(F.col("allowlist_from").isNotNull())
        .groupBy("store_id", F.col("_ip").alias("ip"), F.col("allowlist_from").alias("valid_from"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("reason") == "allowlist", 1)).alias("admitted"),
            F.max("ts").alias("last_request_ts"),
        )
    )
    j = intervals.join(used, ["store_id", "ip", "valid_from"], "left")
    return j.select(
        "store_id",
        "ip",
        "valid_from",
        "valid_to",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("admitted", F.lit(0)).alias("admitted"),
        "last_request_ts",
    )
