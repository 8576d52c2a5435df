"""Inventory jobs: variables, templates, settings, links and snapshot history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lzaudit.operators import graph, history as hi, inventory as inv, locks as lk, networks as nw, plan, removals, rule_drift
from lzaudit.sources.storage import run_dir, write_table
from lzaudit.sources.tables import Estate

RECONCILE_COLUMNS = ["snapshot_date", "deployment_id", "slot", "resource_id", "kind", "parent", "name", "status"]
SETTINGS_COLUMNS = ["snapshot_date", "resource_id", "kind", "setting", "expected", "actual", "status"]
LINK_COLUMNS = ["snapshot_date", "deployment_id", "resource_id", "slot", "link", "target_id", "status"]
FINDING_COLUMNS = ["deployment_id", "snapshot_date", "resource_id", "slot", "check_kind", "finding"]


class Inventory:
    """The checks of one data set, built lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.est = Estate(spark, data_dir)
        self.snapshots = inv.one_per_snapshot_row(self.est.resource_snapshots)
        self.deployments = self.est.deployments

    def validated(self) -> DataFrame:
        return inv.validate_deployments(self.deployments)

    def reconciled(self) -> DataFrame:
        return inv.reconcile_inventory(self.snapshots, self.deployments)

    def settings(self) -> DataFrame:
        return inv.audit_settings(self.snapshots)

    def written(self, job: str, out_dir: str | None = None) -> DataFrame:
        """The reconciled inventory as a table, for jobs that read it more than once."""
        return write_table(self.reconciled(), f"{run_dir(self.est.spark, job, out_dir)}/reconciled")

    def links(self, reconciled: DataFrame | None = None) -> DataFrame:
        return inv.audit_links(self.reconciled() if reconciled is None else reconciled, self.snapshots)


def validate_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inventory(spark, data_dir).validated().select(
        "deployment_id", "environment", "location", "location_abbr", "violations", "valid"
    )


def render_expected_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.render_expected_resources(Estate(spark, data_dir).deployments)


def reconcile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inventory(spark, data_dir).reconciled().select(*RECONCILE_COLUMNS)


def audit_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inventory(spark, data_dir).settings().select(*SETTINGS_COLUMNS)


def audit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inventory(spark, data_dir).links().select(*LINK_COLUMNS)


def inventory_findings(i: Inventory, reconciled: DataFrame | None = None) -> DataFrame:
    rec = i.reconciled() if reconciled is None else reconciled
    return inv.inventory_findings(i.validated(), rec, i.settings(), i.links(rec))


def inventory_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the reconciled inventory, then one findings table partitioned by snapshot date."""
    i = Inventory(spark, data_dir)
    base = run_dir(spark, "inventory_audit", out_dir)
    rec = write_table(i.reconciled(), f"{base}/reconciled")
    found = write_table(inventory_findings(i, rec), f"{base}/findings", ["snapshot_date"])
    return found.select(*FINDING_COLUMNS)


def compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inventory(spark, data_dir)
    rec = i.written("compliance_scorecard")
    return inv.compliance_scorecard(i.deployments, i.snapshots, i.validated(), rec, i.settings(), i.links(rec))


def renamed_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.renamed_resources(Inventory(spark, data_dir).reconciled())


def resource_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inventory(spark, data_dir)
    return inv.resource_location_mismatch(i.snapshots, i.deployments)


def orphan_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inventory(spark, data_dir)
    return inv.orphan_resources(i.snapshots, i.deployments, i.est.networks)


def deployment_network_check(spark: SparkSession, data_dir: str) -> DataFrame:
    est = Estate(spark, data_dir)
    return inv.deployment_network_check(est.deployments, nw.network_validation(est.networks), est.networks)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.snapshot_diff(Inventory(spark, data_dir).snapshots)


def settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.settings_history(Inventory(spark, data_dir).snapshots)


def policy_settings_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inventory(spark, data_dir)
    return hi.policy_settings_mismatch(i.est.store_policies, i.snapshots)


def snapshot_current_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the snapshot dates not merged yet into a current-state table keyed by resource.

    Each call with new dates adds one state, a partition of the table under
    ``state_dir``. A later call goes on from the last one, so it merges new dates
    alone and a merged date, or one before it, changes nothing.
    """
    path = f"{state_dir.rstrip('/') if state_dir else run_dir(spark, 'snapshot_current_merge')}/current"
    # An empty first state, so that there is a table even before any snapshot.
    spark.createDataFrame([], hi.STATE_SCHEMA).write.mode("ignore").parquet(f"{path}/merged_through=1900-01-01")

    states = spark.read.schema(f"{hi.STATE_SCHEMA}, merged_through date").parquet(path)
    last = states.agg(F.max("merged_through")).first()[0] or dt.date(1900, 1, 1)
    current = states.filter(F.col("merged_through") == F.lit(last)).select(*hi.STATE_COLUMNS)
    new = Estate(spark, data_dir).resource_snapshots.filter(F.col("snapshot_date") > F.lit(last))
    newest = new.agg(F.max("snapshot_date")).first()[0]
    if newest is None:
        return current
    merged = hi.merge_snapshots(current, inv.one_per_snapshot_row(new), newest)
    return write_table(merged, f"{path}/merged_through={newest}").select(*hi.STATE_COLUMNS)


def nsg_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, changed and extra rules of each security group, per snapshot date."""
    i = Inventory(spark, data_dir)
    return rule_drift.nsg_rule_drift(i.est.deployed_rules, i.reconciled())


def resource_dependency_closure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    i = Inventory(spark, data_dir)
    c = graph.transitive_closure(graph.link_edges(i.snapshots), run_dir(spark, "dependency_closure", out_dir))
    return c.select("snapshot_date", F.col("src").alias("resource_id"), F.col("dst").alias("depends_on"), "hops")


def delete_blast_radius(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Direct and transitive dependents of each resource, through links and containment."""
    i = Inventory(spark, data_dir)
    deps = graph.link_edges(i.snapshots).unionByName(graph.containment_edges(i.snapshots)).distinct()
    # Reverse each dependency: the search runs from a resource to what depends on it.
    rev = deps.select("snapshot_date", F.col("dst").alias("src"), F.col("src").alias("dst"))
    c = graph.transitive_closure(rev, run_dir(spark, "blast_radius", out_dir))
    return c.groupBy("snapshot_date", F.col("src").alias("resource_id")).agg(
        F.count(F.when(F.col("hops") == 1, 1)).alias("direct"), F.count(F.lit(1)).alias("dependents")
    )


def landing_zone_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What to create and update, in order, so that every valid deployment is as declared on the newest snapshot date."""
    i = Inventory(spark, data_dir)
    newest = i.est.resource_snapshots.agg(F.max("snapshot_date")).first()[0]
    i.snapshots = i.snapshots.filter(F.col("snapshot_date") == F.lit(newest).cast("date"))
    rec = i.written("landing_zone_plan", out_dir)
    return plan.landing_zone_plan(rec, i.settings(), i.links(rec))


def removal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deletes that may have removed each resource missing since the snapshot before."""
    i = Inventory(spark, data_dir)
    removed = removals.with_group(removals.removed_resources(i.snapshots), i.snapshots)
    activity = lk.one_per_activity(i.est.activity_log)
    return removals.removal_causes(removed, activity.filter(lk.is_delete_attempt()))
