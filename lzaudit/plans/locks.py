"""Lock and role jobs: locks, guarded deletes and missing grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.landing_zone import NETWORKING_GROUP, render
from lzaudit.operators import grants as gr, locks as lk
from lzaudit.operators.inventory import with_defaults
from lzaudit.sources.storage import run_dir, write_table
from lzaudit.sources.tables import Estate

DELETE_COLUMNS = ["activity_id", "ts", "scope", "operation", "status", "live_locks", "blocked"]


def _activity(est: Estate) -> DataFrame:
    return lk.one_per_activity(est.activity_log)


def lock_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.lock_intervals(_activity(Estate(spark, data_dir)))


def locked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.locked_deletes(_activity(Estate(spark, data_dir))).select(*DELETE_COLUMNS)


def lock_guard_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-attempt lock table, then summarise attempts per scope and day."""
    d = lk.locked_deletes(_activity(Estate(spark, data_dir))).select(*DELETE_COLUMNS)
    written = write_table(d, f"{run_dir(spark, 'lock_guard_audit', out_dir)}/locked_deletes")
    return lk.lock_guard_summary(written)


def unlocked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    a, work_dir = _activity(Estate(spark, data_dir)), run_dir(spark, "unlocked_windows")
    intervals = write_table(lk.lock_intervals(a), f"{work_dir}/intervals")
    deletes = write_table(lk.locked_deletes(a).select("scope", "ts"), f"{work_dir}/deletes")
    return lk.unlocked_windows(intervals, deletes, work_dir=work_dir)


def delete_attempts_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.delete_attempts_by_caller(lk.locked_deletes(_activity(Estate(spark, data_dir))))


def network_lock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    d = with_defaults(est.deployments)
    scope = render(NETWORKING_GROUP, F.col("project_abbr"), F.col("environment"), F.col("location_abbr"), F.col("license_plate"))
    scopes = d.groupBy(scope.alias("scope")).agg(F.count(F.lit(1)).alias("deployments"))
    intervals = write_table(lk.lock_intervals(_activity(est)), f"{run_dir(spark, 'network_lock_coverage')}/intervals")
    return lk.lock_coverage(scopes, intervals)


def missing_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return gr.missing_grants(est.sign_ins, est.role_grants, "exact")


def missing_grants_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return gr.missing_grants(est.sign_ins, est.role_grants, "contains")


def role_grant_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the plan of grants to make (nothing is granted) and return it."""
    est = Estate(spark, data_dir)
    plan = gr.grant_status(est.sign_ins, est.role_grants, "exact")
    return write_table(plan, f"{run_dir(spark, 'role_grant_audit', out_dir)}/grant_plan").select(
        "principal", "scope", "role", "status", "sign_ins", "last_ts"
    )


def principal_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.principal_resolution(Estate(spark, data_dir).sign_ins)


def duplicate_role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.duplicate_role_grants(Estate(spark, data_dir).role_grants)


def unused_storage_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return gr.unused_storage_grants(est.role_grants, est.sign_ins)


def locks_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locks standing at the end of the log span, per resource group."""
    return lk.locks_as_of(lk.lock_intervals(_activity(Estate(spark, data_dir))))


def lock_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time under each type of lock, and writes tried under a ReadOnly one, per resource group."""
    return lk.lock_type_report(_activity(Estate(spark, data_dir)), work_dir=run_dir(spark, "lock_type_report"))


def subscription_role_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions with deployments, and whether a service principal may manage each."""
    est = Estate(spark, data_dir)
    return gr.subscription_role_gaps(est.deployments, est.role_grants)
