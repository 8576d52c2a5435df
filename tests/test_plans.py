"""Physical plans: no pair explosions, no Python in the hot path, pruned and broadcast flow joins."""

from __future__ import annotations

import re

import pytest

from lzaudit.catalog import JOBS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["tag_flows", "classify_flows"])
def test_flow_joins_are_broadcast_and_scan_is_pruned(spark, sf0001, name):
    p = plan_of(JOBS[name](spark, sf0001))
    assert "SortMergeJoin" not in p and "ShuffledHashJoin" not in p
    assert p.count("BroadcastHashJoin") >= 3
    flow_scan = next(line for line in p.splitlines() if "flow_logs" in line and "FileScan" in line)
    assert "received_at" not in flow_scan and "packets" not in flow_scan


@pytest.mark.parametrize("name, table, column", [
    ("admin_port_exposure", "flow_logs", "dst_port"),
    ("internet_exposed_services", "flow_logs", "direction"),
    ("lock_intervals", "activity_log", "operation"),
])
def test_filters_reach_the_scan(spark, sf0001, name, table, column):
    p = plan_of(JOBS[name](spark, sf0001))
    scans = [line for line in p.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
    assert scans and all(column in line.split("PushedFilters")[1] for line in scans)


def test_unlocked_windows_plan_stays_small(spark, sf0001):
    assert plan_of(JOBS["unlocked_windows"](spark, sf0001)).count("Exchange") < 20


def test_repeated_flows_are_removed_without_sorting(spark, sf0001):
    assert "SortAggregate" not in plan_of(JOBS["top_talkers"](spark, sf0001))
