"""Snapshot merges across calls, and deployed rules against the rule set, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from lzaudit.landing_zone import BASTION_RULES
from lzaudit.operators.history import STATE_COLUMNS
from lzaudit.operators.rule_drift import nsg_rule_drift
from lzaudit.plans.inventory import snapshot_current_merge
from tests.build import table

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3)]


def _snapshot(spark, folder, rows):
    rows = [{"snapshot_date": d, "resource_id": i, "name": n, "settings": {}, "links": {}} for d, i, n in rows]
    table(spark, "resource_snapshots", rows).write.mode("overwrite").parquet(f"{folder}/resource_snapshots.parquet")


def _merged(spark, folder):
    rows = snapshot_current_merge(spark, str(folder), str(folder / "state")).collect()
    return {r["resource_id"]: (r["name"], r["first_seen"], r["last_seen"], r["deleted"], r["version"]) for r in rows}


def test_merge_goes_on_from_the_last_date(spark, tmp_path):
    a, b, c = DAYS
    _snapshot(spark, tmp_path, [(a, 1, "x"), (a, 2, "y"), (b, 1, "x2")])
    first = {1: ("x2", a, b, False, 2), 2: ("y", a, a, True, 1)}
    assert _merged(spark, tmp_path) == first
    assert _merged(spark, tmp_path) == first
    # Only the new date counts; what an old one says now does not.
    _snapshot(spark, tmp_path, [(a, 9, "late"), (c, 2, "y")])
    assert _merged(spark, tmp_path) == {1: ("x2", a, b, True, 2), 2: ("y", a, c, False, 1)}


def test_merge_of_no_snapshots_has_all_columns(spark, tmp_path):
    _snapshot(spark, tmp_path, [])
    merged = snapshot_current_merge(spark, str(tmp_path))
    assert merged.columns == STATE_COLUMNS and merged.isEmpty()


def test_missing_changed_and_extra_rules(spark):
    day = DAYS[0]

    def rule(nsg, k, **other):
        priority, direction, access, protocol, source, destination, source_ports, ports = BASTION_RULES[k]
        return {
            "snapshot_date": day, "nsg_id": nsg, "name": f"r{k}", "priority": priority, "direction": direction,
            "access": access, "protocol": protocol, "source_address_prefix": source,
            "destination_address_prefix": destination, "source_port_range": source_ports,
            "destination_port_ranges": ports[::-1],
        } | other

    rows = [rule(1, k) for k in range(1, 7)]
    rows[0] |= {"destination_port_ranges": None, "destination_port_range": "443"}
    rows[1] |= {"access": "Deny", "destination_port_ranges": ["8080"]}
    rows += [rows[2], rule(1, 7, priority=801), rule(2, 0), rule(5, 0)]
    groups = spark.createDataFrame(
        [(day, 7, 9, 1, "present"), (day, 7, 10, 2, "present"), (day, 8, 9, 3, "present"), (day, 9, 9, None, "missing")],
        "snapshot_date date, deployment_id long, slot int, resource_id long, status string",
    )
    got = {tuple(r)[1:] for r in nsg_rule_drift(table(spark, "deployed_rules", rows), groups).collect()}
    assert got == {
        (7, 1, 9, "Inbound", 100, None, "missing", None),
        (7, 1, 9, "Outbound", 800, None, "missing", None),
        (7, 1, 9, "Inbound", 300, "r2", "changed", "access,ports"),
        (7, 1, 9, "Outbound", 801, "r7", "extra", None),
        (7, 2, 10, "Inbound", 100, "r0", "extra", None),
        (None, 5, None, "Inbound", 100, "r0", "extra", None),
        *((8, 3, 9, r[1], r[0], None, "missing", None) for r in BASTION_RULES),
    }
