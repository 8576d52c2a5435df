"""Rule decisions, work plans, timelines and removals on small hand-built estates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lzaudit.landing_zone import BASELINE, LINK_RULES
from lzaudit.operators import flows as flow_operators, inventory as inv, removals, timeline
from lzaudit.operators.decisions import rule_decision_drift
from lzaudit.operators.plan import landing_zone_plan, stages
from lzaudit.plans import flows, inventory
from lzaudit.sources.tables import read_table
from tests.build import table, ts

D0, D1 = dt.date(2026, 3, 1), dt.date(2026, 3, 3)


def test_each_way_a_decision_can_differ(spark):
    rules = table(spark, "security_rules", [{"nsg": "core", "name": n, "priority": p} for n, p in (("web", 100), ("ssh", 200))])
    schema = "flow_id long, nsg string, direction string, priority int, rule_name string, verdict string"
    web = ("core", "Inbound", 100, "web", "Allow")
    none = ("core", "Inbound", None, None, "NoMatch")
    flows_ = [(1, *web), (1, *web), (2, *web), (3, *web), (4, *web), (5, *none), (6, *none), (7, None, "Inbound", None, None, "Unattributed"), (8, *web)]
    decisions = table(spark, "flow_decisions", [
        {"flow_id": i, "decision": d, "rule_name": r}
        for i, d, r in [(1, "Allow", "web"), (1, "Allow", "web"), (2, "Deny", "web"), (3, "Allow", "ssh"), (4, "Allow", None),
                        (5, "Deny", "platform-deny"), (6, "Allow", "ssh"), (7, "Allow", "web"), (99, "Deny", "web")]
    ])
    got = rule_decision_drift(spark.createDataFrame(flows_, schema), decisions, rules).collect()
    assert sum(r.flows for r in got) == 8
    assert {(r.priority, r.decision, r.logged_rule): r.status for r in got} == {
        (100, "Allow", "web"): "same", (100, "Deny", "web"): "decision", (100, "Allow", "ssh"): "rule", (100, "Allow", None): "same",
        (None, "Deny", "platform-deny"): "same", (None, "Allow", "ssh"): "rule", (None, "Allow", "web"): "unattributed", (100, None, None): "not_logged",
    }


def test_all_flows_are_compared(spark, sf001):
    total = flows.rule_decision_drift(spark, sf001).agg(F.sum("flows")).first()[0]
    assert total == read_table(spark, sf001, "flow_logs").select("flow_id").distinct().count()


def sound_zone(spark):
    """A deployment and a snapshot that equals its templates, baseline and links."""
    deployments = table(spark, "deployments", [{"deployment_id": 1, "project_abbr": "abc", "license_plate": "x1"}])
    rows = []
    for r in inv.render_expected_resources(deployments).collect():
        rows.append({
            "snapshot_date": D0, "resource_id": 100 + r.slot, "deployment_id": 1, "kind": r.kind, "name": r.name, "parent": r.parent,
            "settings": {s: v for k, s, v in BASELINE if k == r.kind}, "links": {link: 100 + to for slot, link, to in LINK_RULES if slot == r.slot},
        })
    return deployments, rows


def plan(spark, deployments, rows):
    snapshots = table(spark, "resource_snapshots", rows)
    reconciled = inv.reconcile_inventory(snapshots, deployments)
    got = landing_zone_plan(reconciled, inv.audit_settings(snapshots), inv.audit_links(reconciled, snapshots)).collect()
    return sorted((r.stage, r.slot, r.resource_id, r.action, r.changes) for r in got)


def test_plans_hold_what_is_missing_or_wrong_in_order(spark):
    order = stages()
    assert (order[1], order[13], order[7]) == (1, 3, 5)
    assert all(order[slot] > order[target] for slot, _, target in LINK_RULES)
    deployments, rows = sound_zone(spark)
    assert plan(spark, deployments, rows) == []
    rows = [r for r in rows if r["resource_id"] != 110]  # the security group of the core subnet
    for r in rows:
        if r["resource_id"] == 105:
            r["settings"] = {**r["settings"], "sku_name": "premium"} | {"soft_delete_retention_days": None}
    assert plan(spark, deployments, rows) == [(2, 5, 105, "update", 2), (2, 10, None, "create", 0), (3, 13, 113, "update", 1)]


def test_events_appear_once_for_each_owner(spark):
    deployments = table(spark, "deployments", [
        {"deployment_id": i, "project_abbr": p, "license_plate": "x1", "subscription_id": f"s{i}"} for i, p in ((1, "abc"), (2, "xyz"))
    ])
    policies = table(spark, "store_policies", [{"store_id": 9, "deployment_id": 2}] * 2)
    activity = table(spark, "activity_log", [
        {"activity_id": i, "ts": ts("2026-03-02"), "scope": s, "operation": "write", "target": "t", "caller": "c"}
        for i, s in ((1, "x1-dev-networking"), (1, "x1-dev-networking"), (2, "rg-abc-core-dev-ca"), (3, "RG-abc-core-dev-ca"), (4, None))
    ])
    edits = table(spark, "firewall_edits", [{"edit_id": i, "store_id": s, "ip": "10.0.0.1", "action": "add"} for i, s in ((1, 9), (2, 8))])
    account = "/subscriptions/s1/resourceGroups/g/providers/Microsoft.Storage/storageAccounts/stgabcdevtfstateca"
    grants = table(spark, "role_grants", [{"assignment_id": i, "scope": s, "principal_id": "p"} for i, s in (("a", account), ("b", "/subscriptions/s2"), ("c", f"{account}/blob"))])
    owned = timeline.owners(deployments, inv.render_expected_resources(deployments), policies)
    got = timeline.deployment_timeline(timeline.events(activity, edits, grants), owned).collect()
    assert sorted((r.source, r.event_id, r.deployment_id or 0) for r in got) == [
        ("activity", "1", 1), ("activity", "1", 2), ("activity", "2", 1), ("activity", "3", 0), ("activity", "4", 0),
        ("firewall", "1", 2), ("firewall", "2", 0), ("grant", "a", 1), ("grant", "b", 2), ("grant", "c", 0),
    ]


def test_removals_find_the_deletes_of_their_group(spark):
    def snapshot(day, resource_id, kind, name, parent):
        return {"snapshot_date": day, "resource_id": resource_id, "deployment_id": 1, "kind": kind, "name": name, "parent": parent}

    snapshots = table(spark, "resource_snapshots", [
        snapshot(D0, 1, "resource_group", "g1", ""), snapshot(D0, 2, "subnet", "core", "net/vnet"), snapshot(D0, 3, "storage", "acc", "g1"),
        snapshot(D0, 4, "container", "tfstate", "acc"), snapshot(D0, 5, "container", "lost", "none"), snapshot(D0, 6, "vm", "vm", "g2"),
        snapshot(D1, 3, "storage", "acc", "g1"), snapshot(D1, 7, "vm", "new", "g2"),
    ])
    deletes = spark.createDataFrame(
        [(1, ts("2026-03-01T00:00:00"), "g1", "Succeeded", "ann"), (2, ts("2026-03-03T23:59:59"), "g1", "Succeeded", "bob"),
         (3, ts("2026-03-03T23:59:59"), "g1", "Succeeded", "cy"), (4, ts("2026-03-04T00:00:00"), "g1", "Succeeded", "dee"),
         (5, ts("2026-03-02T00:00:00"), "g2", "Failed", "eve"), (6, ts("2026-03-02T00:00:00"), "net", "Succeeded", None)],
        "activity_id long, ts timestamp_ntz, scope string, status string, caller string",
    )
    removed = removals.with_group(removals.removed_resources(snapshots), snapshots)
    got = {r.resource_id: (r.deletes, r.last_caller) for r in removals.removal_causes(removed, deletes).collect()}
    assert got == {1: (3, "cy"), 2: (1, None), 4: (3, "cy"), 5: (0, None), 6: (0, None)}


def test_removals_are_those_of_the_snapshot_diff(spark, sf001):
    causes = inventory.removal_causes(spark, sf001)
    assert causes.count() == inventory.snapshot_diff(spark, sf001).filter("change = 'removed'").count() > 0
    assert "NestedLoop" not in causes._jdf.queryExecution().toString()


def test_tag_segments(spark):
    tags = table(spark, "service_tags", [{"tag": t, "cidr": c} for t, c in (("All", "0.0.0.0/0"), ("Net", "10.0.0.0/24"), ("Host", "10.0.0.7/32"))])
    entries = flow_operators.tag_entries(tags)
    assert entries.count() == 65_538
    segments = flow_operators.tag_lookup(entries).filter(F.col("block") == 10 << 8).first().segments
    base = 10 << 24
    assert [(s.lo - base, s.hi - base, s.tags) for s in segments] == [
        (0, 6, ["All", "Net"]), (7, 7, ["All", "Host", "Net"]), (8, 255, ["All", "Net"]), (256, 65_535, ["All"]),
    ]
