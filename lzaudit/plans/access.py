"""Store access jobs: allowlist history and request verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.operators import allowlist as al, requests as rq
from lzaudit.sources.storage import run_dir, write_table
from lzaudit.sources.tables import Estate

AUDIT_COLUMNS = ["request_id", "ts", "store_id", "client_ip", "allowed", "reason"]


def audited(est: Estate, one_per_request: bool = True, intervals: DataFrame | None = None) -> DataFrame:
    req = est.store_requests
    if one_per_request:
        req = rq.one_per_request(req.drop("user_agent"))
    iv = al.allowlist_intervals(est.firewall_edits) if intervals is None else intervals
    return rq.audit_requests(req, iv, est.store_policies)


def allowlist_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.allowlist_intervals(Estate(spark, data_dir).firewall_edits)


def audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return audited(Estate(spark, data_dir), one_per_request=False).select(*AUDIT_COLUMNS)


def allowlist_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.allowlist_as_of(al.allowlist_intervals(Estate(spark, data_dir).firewall_edits))


def allowlist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.allowlist_churn(Estate(spark, data_dir).firewall_edits)


def stale_allowlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return al.stale_allowlist_entries(al.allowlist_intervals(est.firewall_edits), est.store_requests)


def allowlist_entry_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    iv = al.allowlist_intervals(est.firewall_edits)
    return al.allowlist_entry_usage(iv, audited(est, intervals=iv))


def request_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.request_verdict_summary(audited(Estate(spark, data_dir)))


def policy_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.policy_breaches(audited(Estate(spark, data_dir)))


def weak_tls_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return rq.weak_tls_clients(est.store_requests, est.store_policies)


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.request_bursts(Estate(spark, data_dir).store_requests)


def distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.distinct_clients_approx(Estate(spark, data_dir).store_requests)


def store_access_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild allowlists, judge every request once, write both tables, count verdicts."""
    est = Estate(spark, data_dir)
    base = run_dir(spark, "store_access_audit", out_dir)
    iv = write_table(al.allowlist_intervals(est.firewall_edits), f"{base}/allowlist_intervals")
    verdicts = audited(est, intervals=iv).select(*AUDIT_COLUMNS, "status_code").withColumn("day", F.to_date("ts"))
    written = write_table(verdicts, f"{base}/request_verdicts", ["day"])
    return rq.verdict_summary(written).select("store_id", "reason", "allowed", "requests", "logged_success")
