"""Laws the audits keep: row counts, disjoint intervals, order independence, clean estates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lzaudit.landing_zone import BASELINE, LINK_RULES
from lzaudit.operators import allowlist as al, history as hi, inventory as inv, locks as lk
from lzaudit.plans import access, flows
from lzaudit.sources.tables import Estate, read_table
from tests.build import table
from tests.rows import spark_rows


def test_narrow_operators_keep_the_row_count(spark, sf001):
    n = read_table(spark, sf001, "flow_logs").count()
    assert flows.attribute_flows(spark, sf001).count() == n
    assert flows.tag_flows(spark, sf001).count() == n
    assert flows.classify_flows(spark, sf001).count() == n
    assert access.audit_requests(spark, sf001).count() == read_table(spark, sf001, "store_requests").count()


def _overlaps(df, keys):
    w = Window.partitionBy(*keys).orderBy("valid_from")
    prev_end = F.lag(F.coalesce("valid_to", F.lit(dt.datetime(9999, 1, 1)))).over(w)
    return df.withColumn("_p", prev_end).filter(F.col("_p") > F.col("valid_from")).count()


def test_intervals_never_overlap(spark, sf001):
    est = Estate(spark, sf001)
    assert _overlaps(al.allowlist_intervals(est.firewall_edits), ["store_id", "ip"]) == 0
    assert _overlaps(lk.lock_intervals(lk.one_per_activity(est.activity_log)), ["scope", "lock_name"]) == 0


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    est = Estate(spark, sf001)
    edits = est.firewall_edits
    shuffled = edits.repartition(7).orderBy(F.rand(3))
    assert spark_rows(al.allowlist_intervals(edits)) == spark_rows(al.allowlist_intervals(shuffled))
    act = lk.one_per_activity(est.activity_log)
    assert spark_rows(lk.locked_deletes(act)) == spark_rows(lk.locked_deletes(act.repartition(5).orderBy(F.rand(1))))


def test_clean_snapshot_gives_no_findings(spark):
    deps = table(spark, "deployments", [
        {"deployment_id": 7, "project_abbr": "abc", "license_plate": "x1y2", "environment": "dev",
         "location": "Canada Central", "location_abbr": "ca"},
    ])
    expected = inv.render_expected_resources(deps).collect()
    baseline: dict[str, dict[str, str]] = {}
    for kind, setting, value in BASELINE:
        baseline.setdefault(kind, {})[setting] = value
    ids = {r["slot"]: 1000 + r["slot"] for r in expected}
    links: dict[int, dict[str, int]] = {}
    for src, link, dst in LINK_RULES:
        links.setdefault(src, {})[link] = ids[dst]
    day = dt.date(2026, 3, 1)
    snaps = table(spark, "resource_snapshots", [
        {"snapshot_date": day, "resource_id": ids[r["slot"]], "deployment_id": 7, "kind": r["kind"], "name": r["name"],
         "parent": r["parent"], "location": "Canada Central", "settings": baseline.get(r["kind"], {}),
         "links": links.get(r["slot"], {})}
        for r in expected
    ])
    assert len(expected) == 19
    rec = inv.reconcile_inventory(snaps, deps)
    findings = inv.inventory_findings(inv.validate_deployments(deps), rec, inv.audit_settings(snaps), inv.audit_links(rec, snaps))
    assert findings.count() == 0
    assert rec.filter("status = 'present'").count() == 19


def test_merging_a_date_again_changes_nothing(spark, sf0001):
    snaps = inv.one_per_snapshot_row(read_table(spark, sf0001, "resource_snapshots"))
    days = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    state = spark.createDataFrame([], hi.STATE_SCHEMA)
    for day in days:
        state = hi.merge_snapshots(state, snaps.filter(F.col("snapshot_date") == day), day)
    again = hi.merge_snapshots(state, snaps.filter(F.col("snapshot_date") == days[-1]), days[-1])
    assert spark_rows(again.select(*hi.STATE_COLUMNS)) == spark_rows(state.select(*hi.STATE_COLUMNS))
