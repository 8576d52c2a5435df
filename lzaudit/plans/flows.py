"""Flow jobs: subnets, tags, rule verdicts and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.operators import decisions, exposure, flows as fl, networks as nw, rules as rl, traffic as tr
from lzaudit.sources.storage import run_dir, write_table
from lzaudit.sources.tables import Estate

ATTRIBUTE_COLUMNS = [
    "flow_id", "ts", "network_id", "direction", "protocol", "src_ip", "src_port", "dst_ip", "dst_port",
    "bytes", "local_ip", "network_cidr", "subnet_index", "subnet", "nsg", "subnet_cidr",
]
TAG_COLUMNS = [
    "flow_id", "network_id", "direction", "protocol", "src_ip", "src_port", "dst_ip", "dst_port",
    "subnet", "nsg", "src_tags", "dst_tags",
]
CLASSIFY_COLUMNS = [
    "flow_id", "network_id", "subnet", "direction", "protocol", "dst_port", "priority", "rule_name", "verdict",
]
VERDICT_COLUMNS = [
    "flow_id", "ts", "network_id", "subnet", "nsg", "direction", "protocol", "src_ip", "dst_ip", "local_ip",
    "dst_port", "bytes", "src_tags", "network_ranges", "priority", "rule_name", "verdict",
]


def attributed(est: Estate, flows: DataFrame | None = None) -> DataFrame:
    return fl.attribute_flows(est.flow_logs if flows is None else flows, est.networks)


def classified(est: Estate, flows: DataFrame | None = None) -> DataFrame:
    """Every flow record attributed, tagged and classified (copies kept)."""
    tagged = fl.tag_flows(attributed(est, flows), est.service_tags)
    return rl.classify_flows(tagged, est.security_rules)


def one_verdict_per_flow(est: Estate, columns: list[str] = VERDICT_COLUMNS) -> DataFrame:
    """Classified flows narrowed to ``columns``, one row per flow_id."""
    return tr.one_per_flow(classified(est).select(*columns))


def attribute_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributed(Estate(spark, data_dir)).select(*ATTRIBUTE_COLUMNS)


def tag_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return fl.tag_flows(attributed(est), est.service_tags).select(*TAG_COLUMNS)


def classify_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified(Estate(spark, data_dir)).select(*CLASSIFY_COLUMNS)


def flow_rule_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attribute, tag and classify every flow, write the per-flow verdicts, and count them.

    The verdict table (one row per flow_id, partitioned by day) is written
    first; the summary is read from it, so a lost executor never forces the
    classification to run again.
    """
    est = Estate(spark, data_dir)
    verdicts = one_verdict_per_flow(
        est, ["flow_id", "ts", "network_id", "subnet", "direction", "protocol", "dst_port", "bytes", "priority", "rule_name", "verdict"]
    ).withColumn("event_date", F.to_date("ts"))
    path = f"{run_dir(spark, 'flow_rule_audit', out_dir)}/flow_verdicts"
    written = write_table(verdicts, path, ["event_date"])
    return exposure.rule_audit_summary(written).select("subnet", "direction", "priority", "verdict", "flows", "bytes")


def subnet_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.subnet_ranges(Estate(spark, data_dir).networks)


def network_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every network's address space and quarantine the unusable ones.

    Networks whose subnets cannot be derived are written, with their problem,
    to ``quarantine`` under the run folder; the validation of all networks is
    written beside it and returned.
    """
    est = Estate(spark, data_dir)
    base = run_dir(spark, "network_validation", out_dir)
    checked = write_table(nw.network_validation(est.networks), f"{base}/validation")
    bad = est.networks.join(checked.filter(~F.col("usable")).select("network_id", "first_range", "problem"), "network_id")
    write_table(bad, f"{base}/quarantine")
    return checked.select("network_id", "first_range", "problem", "usable", "shared_range")


def address_space_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return nw.address_space_overlaps(Estate(spark, data_dir).networks)


def service_tag_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.service_tag_ranges(Estate(spark, data_dir).service_tags)


def rule_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return rl.rule_set_validation(est.security_rules, est.service_tags)


def rule_shadowing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.rule_shadowing(Estate(spark, data_dir).security_rules)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    v = one_verdict_per_flow(est, ["flow_id", "nsg", "direction", "priority", "bytes"])
    return exposure.rule_hit_counts(v, est.security_rules)


def unmatched_ports_top(spark: SparkSession, data_dir: str) -> DataFrame:
    v = one_verdict_per_flow(Estate(spark, data_dir), ["flow_id", "subnet", "direction", "dst_port", "bytes", "verdict"])
    return exposure.unmatched_ports_top(v)


def admin_port_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["flow_id", "ts", "network_id", "subnet", "direction", "src_ip", "dst_port", "network_ranges", "verdict"]
    return exposure.admin_port_exposure(one_verdict_per_flow(Estate(spark, data_dir), cols))


def internet_exposed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["flow_id", "network_id", "subnet", "local_ip", "protocol", "dst_port", "direction", "src_ip", "src_tags", "bytes", "verdict"]
    return exposure.internet_exposed_services(one_verdict_per_flow(Estate(spark, data_dir), cols))


def unattributed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.unattributed_flows(attributed(Estate(spark, data_dir)))


def flow_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.flow_dedup(Estate(spark, data_dir).flow_logs)


def hourly_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.hourly_traffic_volume(Estate(spark, data_dir).flow_logs)


def late_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.late_flow_report(Estate(spark, data_dir).flow_logs)


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.top_talkers(Estate(spark, data_dir).flow_logs)


def first_seen_remotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.first_seen_remotes(Estate(spark, data_dir).flow_logs)


def distinct_remotes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.distinct_remotes_approx(Estate(spark, data_dir).flow_logs)


def remote_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.remote_heavy_hitters(Estate(spark, data_dir).flow_logs)


def port_scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.port_scan_detection(Estate(spark, data_dir).flow_logs)


def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.flow_sessions(Estate(spark, data_dir).flow_logs)


def traffic_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_baseline_anomalies(tr.hourly_traffic_volume(Estate(spark, data_dir).flow_logs))


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.subnet_traffic_matrix(attributed(Estate(spark, data_dir)))


def subnet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.subnet_utilisation(attributed(Estate(spark, data_dir)))


def flow_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.flow_bytes_quantiles(attributed(Estate(spark, data_dir)))


def rule_hit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly flows and bytes per deciding rule, one row per flow_id counted once."""
    v = one_verdict_per_flow(Estate(spark, data_dir), ["flow_id", "ts", "nsg", "direction", "priority", "rule_name", "bytes"])
    return exposure.rule_hit_timeline(v)


def rule_decision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the platform treats flows otherwise than the rule table says."""
    est = Estate(spark, data_dir)
    return decisions.rule_decision_drift(classified(est), est.flow_decisions, est.security_rules)
