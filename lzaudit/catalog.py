"""Every job by name, for the command line and for tests.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; see the
module of each for what it computes.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lzaudit.plans import access, estate, flows, inventory, locks
from lzaudit.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = {
    flows: [
        "attribute_flows", "tag_flows", "classify_flows", "flow_rule_audit", "subnet_ranges", "network_validation",
        "address_space_overlaps", "service_tag_ranges", "rule_set_validation", "rule_shadowing", "rule_hit_counts",
        "unmatched_ports_top", "admin_port_exposure", "internet_exposed_services", "unattributed_flows", "flow_dedup",
        "hourly_traffic_volume", "late_flow_report", "top_talkers", "first_seen_remotes", "distinct_remotes_approx",
        "remote_heavy_hitters_approx", "port_scan_detection", "flow_sessions", "traffic_baseline_anomalies",
        "subnet_traffic_matrix", "subnet_utilisation", "flow_bytes_quantiles", "rule_hit_timeline",
        "rule_decision_drift",
    ],
    access: [
        "allowlist_intervals", "audit_requests", "allowlist_as_of", "allowlist_churn", "stale_allowlist_entries",
        "allowlist_entry_usage", "request_verdict_summary", "policy_breaches", "weak_tls_clients", "request_bursts",
        "distinct_clients_approx", "store_access_audit",
    ],
    locks: [
        "lock_intervals", "locked_deletes", "lock_guard_audit", "unlocked_windows", "delete_attempts_by_caller",
        "network_lock_coverage", "missing_grants", "missing_grants_contains", "role_grant_audit",
        "principal_resolution", "duplicate_role_grants", "unused_storage_grants", "locks_as_of",
        "lock_type_report", "subscription_role_gaps",
    ],
    inventory: [
        "validate_deployments", "render_expected_resources", "reconcile_inventory", "audit_settings", "audit_links",
        "inventory_audit", "compliance_scorecard", "renamed_resources", "resource_location_mismatch",
        "orphan_resources", "deployment_network_check", "snapshot_diff", "settings_history",
        "policy_settings_mismatch", "snapshot_current_merge", "resource_dependency_closure", "delete_blast_radius",
        "nsg_rule_drift", "landing_zone_plan", "removal_causes",
    ],
    estate: ["backend_readiness", "estate_exposure_report", "network_traffic_clusters", "deployment_timeline"],
    streams: [
        "flow_rule_audit_stream", "admin_exposure_alerts_stream", "windowed_traffic_stream",
        "store_access_audit_stream", "flow_log_ingest", "request_ingest", "activity_ingest",
    ],
}

JOBS: dict[str, Job] = {name: getattr(mod, name) for mod, names in _MODULES.items() for name in names}

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def duckdb_statements() -> dict[str, str]:
    """DuckDB statements stating what some jobs return, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
