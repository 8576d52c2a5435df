"""Delete locks on resource groups, rebuilt from the activity log.

A named lock is put on a resource group and lifted by name. Lock state per
(scope, lock name) is replayed as a set (see ``replay``), and the number of
locks standing at each delete attempt is a running sum of +1/-1 changes in
(ts, activity_id) order. Both lookups are split by hour, so the busiest
resource group does not end up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.functions.windows import hour_bucket, last_before, next_after, running_sum
from lzaudit.landing_zone import LOCK_DELETE, LOCK_WRITE
from lzaudit.operators.replay import replay, stays
from lzaudit.sources.storage import write_table

LOG_START = dt.datetime(2026, 3, 1)
LOG_END = dt.datetime(2026, 3, 8)
ORDER = ["ts", "activity_id"]


LOCK_LOG_COLUMNS = ["activity_id", "ts", "scope", "operation", "lock_name", "lock_type", "status", "caller"]


def one_per_activity(activity: DataFrame) -> DataFrame:
    """The columns lock reports need, one row per activity_id (rows sharing one are copies).

    Whole rows are compared, so filters on any column still reach the scan.
    """
    return activity.select(*LOCK_LOG_COLUMNS).dropDuplicates()


def _stored(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """``df`` written to a table of its own where there is a folder for it, so that later steps don't repeat it."""
    return write_table(df, f"{work_dir}/{name}") if work_dir else df


def is_delete_attempt():
    op = F.col("operation")
    return op.endswith("/delete") & (op != LOCK_DELETE)


def _lock_changes(activity: DataFrame) -> DataFrame:
    ev = activity.filter(
        (F.col("status") == "Succeeded")
        & F.col("lock_name").isNotNull()
        & F.col("operation").isin(LOCK_WRITE, LOCK_DELETE)
    )
    return replay(ev, ["scope", "lock_name"], "ts", "activity_id", "operation", LOCK_WRITE, LOCK_DELETE)


def lock_intervals(activity: DataFrame) -> DataFrame:
    """One row per stand of a named lock on a resource group, ``[valid_from, valid_to)``."""
    s = stays(_lock_changes(activity), ["scope", "lock_name"], "ts", "activity_id")
    return s.select("scope", "lock_name", "lock_type", "valid_from", "valid_to")


def locked_deletes(activity: DataFrame) -> DataFrame:
    """Each delete attempt with the number of locks standing on its resource group.

    ``activity`` should hold one row per activity_id. Lock changes ordered
    before an attempt (by ts, then activity_id) count for it.
    """
    changes = _lock_changes(activity).filter(F.col("change").isNotNull()).select(
        "scope", "ts", "activity_id", F.when(F.col("change") == "put", 1).otherwise(-1).alias("_delta"),
        F.lit(False).alias("_attempt"),
    )
    attempts = activity.filter(is_delete_attempt()).select(
        "scope", "ts", "activity_id", "operation", "status", "caller",
        F.lit(0).alias("_delta"), F.lit(True).alias("_attempt"),
    )
    u = changes.unionByName(attempts, allowMissingColumns=True)
    u = running_sum(u, ["scope"], ORDER, F.col("_delta"), "live_locks", hour_bucket("ts"))
    u = u.filter("_attempt")
    return u.select(
        "activity_id", "ts", "scope", "operation", "status", "caller",
        F.col("live_locks").cast("int").alias("live_locks"), (F.col("live_locks") > 0).alias("blocked"),
    )


def lock_guard_summary(deletes: DataFrame) -> DataFrame:
    """Delete attempts per scope and day, blocked ones, and blocked ones that succeeded."""
    return deletes.groupBy("scope", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked"),
        F.count(F.when(F.col("blocked") & (F.col("status") == "Succeeded"), 1)).alias("succeeded_while_locked"),
    )


def delete_attempts_by_caller(deletes: DataFrame) -> DataFrame:
    """Attempts, blocked attempts and failures per caller."""
    return deletes.groupBy("caller").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked"),
        F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"),
        F.count(F.when(F.col("blocked") & (F.col("status") == "Succeeded"), 1)).alias("blocked_succeeded"),
        F.count_distinct("scope").alias("scopes"),
    )


def _standing(intervals: DataFrame, keys: list[str], end: dt.datetime, start: dt.datetime | None = None) -> DataFrame:
    """How many locks stand from each instant where that number changes: keys, ts, until, locks.

    Intervals are clipped to [start, end). Changes at one instant are summed
    first, so equal or touching intervals leave no gap between them.
    """
    t = F.lit(end).cast("timestamp_ntz")
    lo = F.col("valid_from") if start is None else F.greatest("valid_from", F.lit(start).cast("timestamp_ntz"))
    iv = intervals.select(*keys, lo.alias("lo"), F.least(F.coalesce("valid_to", t), t).alias("hi")).filter("lo < hi")
    edges = F.array(
        F.struct(F.col("lo").alias("ts"), F.lit(1).alias("delta")), F.struct(F.col("hi").alias("ts"), F.lit(-1).alias("delta"))
    )
    e = iv.select(*keys, F.inline(edges)).groupBy(*keys, "ts").agg(F.sum("delta").alias("delta")).filter("delta != 0")
    e = next_after(e, keys, ["ts"], F.col("ts"), "until", hour_bucket("ts"))
    return running_sum(e, keys, ["ts"], F.col("delta"), "locks", hour_bucket("ts"))


def _seconds(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1e6


def unlocked_windows(
    intervals: DataFrame, deletes: DataFrame, end: dt.datetime = LOG_END, work_dir: str | None = None
) -> DataFrame:
    """Gaps with no lock, from a scope's first lock to ``end``, and the deletes in them."""
    t = F.lit(end).cast("timestamp_ntz")
    gaps = _standing(intervals, ["scope"], end).filter("locks = 0").select(
        "scope", F.col("ts").alias("window_start"), F.coalesce("until", t).alias("window_end")
    )
    gaps = _stored(gaps.filter("window_start < window_end"), work_dir, "gaps")
    # Place each delete in the latest window starting at or before it (an as-of
    # lookup split by hour), then keep it when it falls before that window's end.
    marks = gaps.select(
        "scope", F.col("window_start").alias("ts"), F.lit(0).alias("_ord"),
        F.struct("window_start", "window_end").alias("_w"),
    )
    att = deletes.select("scope", "ts", F.lit(1).alias("_ord"), F.lit(None).cast(marks.schema["_w"].dataType).alias("_w"))
    u = last_before(marks.unionByName(att), ["scope"], ["ts", "_ord"], F.col("_w"), "_in", hour_bucket("ts"))
    hits = u.filter((F.col("_ord") == 1) & F.col("_in").isNotNull() & (F.col("ts") < F.col("_in.window_end")))
    counts = hits.groupBy("scope", F.col("_in.window_start").alias("window_start")).agg(F.count(F.lit(1)).alias("deletes"))
    out = gaps.join(counts, ["scope", "window_start"], "left")
    return out.select(
        "scope",
        "window_start",
        "window_end",
        _seconds("window_start", "window_end").alias("duration_s"),
        F.coalesce("deletes", F.lit(0)).alias("deletes"),
    )


def lock_coverage(scopes: DataFrame, intervals: DataFrame, start: dt.datetime = LOG_START, end: dt.datetime = LOG_END) -> DataFrame:
    """Whether a lock stands at ``end`` and the share of [start, end) a lock stood, per scope.

    ``scopes`` has ``scope`` and ``deployments``.
    """
    t = F.lit(end).cast("timestamp_ntz")
    span = (end - start).total_seconds()
    held = _standing(intervals, ["scope"], end, start).filter("locks > 0")
    covered = held.groupBy("scope").agg((F.sum(_seconds("ts", "until")) / span).alias("locked_share"))
    stats = intervals.groupBy("scope").agg(
        F.count_distinct("lock_name").alias("locks"),
        F.max((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).alias("locked_at_end"),
    )
    j = scopes.join(stats, "scope", "left").join(covered, "scope", "left")
    return j.select(
        "scope",
        "deployments",
        F.coalesce("locked_at_end", F.lit(False)).alias("locked_at_end"),
        F.coalesce("locked_share", F.lit(0.0)).cast("double").alias("locked_share"),
        F.coalesce("locks", F.lit(0)).alias("locks"),
    )


def activity_kind() -> F.Column:
    """lock, unlock, delete, write or other, from the operation."""
    return (
        F.when(F.col("operation") == LOCK_WRITE, F.lit("lock"))
        .when(F.col("operation") == LOCK_DELETE, F.lit("unlock"))
        .when(F.col("operation").endswith("/delete"), F.lit("delete"))
        .when(F.col("operation").endswith("/write"), F.lit("write"))
        .otherwise(F.lit("other"))
    )


def locks_as_of(intervals: DataFrame, at: dt.datetime = LOG_END) -> DataFrame:
    """The locks standing on each resource group at ``at``, with the time each was put."""
    t = F.lit(at).cast("timestamp_ntz")
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return intervals.filter(live).select("scope", "lock_name", "lock_type", F.col("valid_from").alias("since"))


def lock_type_report(activity: DataFrame, end: dt.datetime = LOG_END, work_dir: str | None = None) -> DataFrame:
    """Seconds under each type of lock per scope, and the writes attempted under a ReadOnly lock.

    ``activity`` should hold one row per activity_id. Locks of one type that
    overlap count once. A lock has the type it was put with, whatever the
    operation that lifts it says.
    """
    operation = F.col("operation")
    events = activity.filter(operation.endswith("/write") | (operation == LOCK_DELETE))
    events = _stored(events.select("scope", *ORDER, "operation", "lock_name", "lock_type", "status"), work_dir, "events")
    changes = _stored(_lock_changes(events).filter(F.col("change").isNotNull()), work_dir, "lock_changes")
    stood = _standing(stays(changes, ["scope", "lock_name"], "ts", "activity_id"), ["scope", "lock_type"], end)
    held = stood.filter("locks > 0").groupBy("scope").agg(*(
        F.sum(F.when(F.col("lock_type") == kind, _seconds("ts", "until"))).alias(f"{kind.lower()}_s")
        for kind in ("CanNotDelete", "ReadOnly")
    ))
    # Changes of one lock alternate, so the change before a lift is its put.
    typed = last_before(changes, ["scope", "lock_name"], ORDER, F.coalesce("lock_type", F.lit("")), "_put_type", hour_bucket("ts"))
    put = F.col("change") == "put"
    typed = typed.filter(F.when(put, F.col("lock_type")).otherwise(F.col("_put_type")) == "ReadOnly")
    writes = events.filter(operation.endswith("/write") & (operation != LOCK_WRITE))
    u = typed.select("scope", *ORDER, F.lit(None).cast("string").alias("status"), F.when(put, 1).otherwise(-1).alias("_delta")).unionByName(
        writes.select("scope", *ORDER, "status", F.lit(0).alias("_delta"))
    )
    u = running_sum(u, ["scope"], ORDER, F.col("_delta"), "locks", hour_bucket("ts")).filter("_delta = 0 and locks > 0")
    tried = u.groupBy("scope").agg(
        F.count(F.lit(1)).alias("writes"), F.count(F.when(F.col("status") == "Succeeded", 1)).alias("succeeded")
    )
    out = activity.select("scope").distinct().join(held, "scope", "left").join(tried, "scope", "left")
    return out.select(
        "scope",
        F.coalesce("cannotdelete_s", F.lit(0.0)).alias("cannotdelete_s"),
        F.coalesce("readonly_s", F.lit(0.0)).alias("readonly_s"),
        F.coalesce("writes", F.lit(0)).alias("readonly_writes"),
        F.coalesce("succeeded", F.lit(0)).alias("readonly_writes_succeeded"),
    )
