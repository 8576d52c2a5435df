"""Allowlist replay, request verdicts, locks and grants on hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lzaudit.functions.windows import hour_bucket, last_before, max_before, next_after, running_sum
from lzaudit.operators import allowlist as al, grants as gr, inventory as inv, locks as lk, requests as rq
from tests.build import table, ts

IP = "203.0.113.5"


def edit(i, t, action, ip=IP, store=1):
    return {"edit_id": i, "ts": ts(t), "store_id": store, "ip": ip, "action": action, "actor": "ops"}


def test_allowlist_set_semantics(spark):
    edits = table(spark, "firewall_edits", [
        edit(1, "2026-03-01 00:00:00", "add"),
        edit(2, "2026-03-01 01:00:00", "add"),
        edit(3, "2026-03-01 02:00:00", "remove"),
        edit(4, "2026-03-01 03:00:00", "remove"),
        edit(5, "2026-03-01 04:00:00", "add", ip=" 198.51.100.1 "),
        edit(6, "2026-03-01 04:00:00", "remove", ip="198.51.100.1"),
        edit(7, "2026-03-01 05:00:00", "remove", ip="198.51.100.2"),
        edit(8, "2026-03-01 06:00:00", "add", ip="198.51.100.3"),
        edit(9, "2026-03-01 07:00:00", "rename", ip="198.51.100.3"),
    ])
    got = sorted((r["ip"], r["valid_from"], r["valid_to"]) for r in al.allowlist_intervals(edits).collect())
    assert got == [
        ("198.51.100.3", ts("2026-03-01 06:00:00"), None),
        (IP, ts("2026-03-01 00:00:00"), ts("2026-03-01 02:00:00")),
    ]
    churn = {r["day"]: (r["adds"], r["removes"], r["noops"], r["addresses"]) for r in al.allowlist_churn(edits).collect()}
    # Effective: adds 1, 5, 8 and removes 3, 6; no-ops: repeated add 2, repeated
    # remove 4, remove 7 with no add, and the unknown action 9.
    assert list(churn.values()) == [(3, 2, 4, 4)]


def test_request_gate_boundaries(spark):
    edits = table(spark, "firewall_edits", [edit(1, "2026-03-01 00:00:00", "add"), edit(2, "2026-03-01 02:00:00", "remove")])
    pol = table(spark, "store_policies", [
        {"store_id": 1, "kind": "storage", "private_endpoint": False, "public_network": True, "bypass": "AzureServices",
         "default_action": "Deny", "min_tls": "1.2", "allow_shared_key": False, "allow_anonymous": False},
        {"store_id": 2, "kind": "key_vault", "private_endpoint": False, "public_network": True, "bypass": "None",
         "default_action": "Allow"},
    ])

    def req(i, t, store=1, tls="1.2", auth="identity", trusted=False):
        return {"request_id": i, "ts": ts(t), "store_id": store, "client_ip": f" {IP}", "via_private_endpoint": False,
                "trusted_service": trusted, "tls_version": tls, "auth_type": auth, "operation": "Get", "status_code": 200}

    reqs = table(spark, "store_requests", [
        req(1, "2026-03-01 00:00:00"),
        req(2, "2026-03-01 02:00:00"),
        req(3, "2026-03-01 01:00:00", tls="1.10"),
        req(4, "2026-03-01 01:00:00", tls=None),
        req(5, "2026-03-01 01:00:00", auth="shared_key"),
        req(6, "2026-03-01 05:00:00", trusted=True, auth="anonymous"),
        req(7, "2026-03-01 05:00:00", store=2, tls=None, auth="shared_key"),
        req(8, "2026-03-01 05:00:00", store=3),
    ])
    iv = al.allowlist_intervals(edits)
    got = {r["request_id"]: (r["allowed"], r["reason"]) for r in rq.audit_requests(reqs, iv, pol).collect()}
    assert got == {
        1: (True, "allowlist"), 2: (False, "default_deny"), 3: (True, "allowlist"), 4: (False, "tls"),
        5: (False, "shared_key"), 6: (False, "anonymous"), 7: (True, "default_allow"), 8: (None, "no_policy"),
    }


def act(i, t, op, scope="rg-a", lock=None, status="Succeeded", caller="u1"):
    return {"activity_id": i, "ts": ts(t), "scope": scope, "operation": op, "lock_name": lock,
            "lock_type": "CanNotDelete" if lock else None, "status": status, "caller": caller, "correlation_id": "c"}


W, D = "Microsoft.Authorization/locks/write", "Microsoft.Authorization/locks/delete"
DEL = "Microsoft.Compute/virtualMachines/delete"


def test_two_locks_one_lifted_still_blocks(spark):
    a = table(spark, "activity_log", [
        act(1, "2026-03-01 00:00:00", W, lock="l1"),
        act(2, "2026-03-01 00:00:00", W, lock="l2"),
        act(3, "2026-03-01 01:00:00", D, lock="l1"),
        act(4, "2026-03-01 02:00:00", DEL),
        act(6, "2026-03-01 03:00:00", D, lock="l2"),
        act(5, "2026-03-01 03:00:00", DEL),
        act(7, "2026-03-01 03:00:00", DEL),
        act(8, "2026-03-01 04:00:00", D, lock="l9"),
        act(9, "2026-03-01 05:00:00", DEL),
        act(9, "2026-03-01 05:00:00", DEL),
    ])
    once = lk.one_per_activity(a)
    got = {r["activity_id"]: (r["live_locks"], r["blocked"]) for r in lk.locked_deletes(once).collect()}
    assert got == {4: (1, True), 5: (1, True), 7: (0, False), 9: (0, False)}
    windows = lk.unlocked_windows(lk.lock_intervals(once), lk.locked_deletes(once)).collect()
    assert [(w["window_start"], w["deletes"]) for w in windows] == [(ts("2026-03-01 03:00:00"), 3)]


def test_equal_locks_after_an_earlier_one_leave_their_gap(spark):
    a = table(spark, "activity_log", [
        act(1, "2026-03-01 00:00:00", W, lock="l0"),
        act(2, "2026-03-01 01:00:00", D, lock="l0"),
        act(3, "2026-03-01 02:00:00", W, lock="l1"),
        act(4, "2026-03-01 02:00:00", W, lock="l2"),
        act(5, "2026-03-01 03:00:00", D, lock="l1"),
        act(6, "2026-03-01 03:00:00", D, lock="l2"),
    ])
    windows = lk.unlocked_windows(lk.lock_intervals(a), lk.locked_deletes(a)).orderBy("window_start").collect()
    assert [(w["window_start"], w["window_end"]) for w in windows] == [
        (ts("2026-03-01 01:00:00"), ts("2026-03-01 02:00:00")), (ts("2026-03-01 03:00:00"), lk.LOG_END),
    ]


def test_writes_count_under_the_type_a_lock_was_put_with(spark):
    def typed(row, kind):
        return row | {"lock_type": kind}

    write = "Microsoft.Compute/virtualMachines/write"
    a = table(spark, "activity_log", [
        typed(act(1, "2026-03-01 00:00:00", W, lock="l1"), "ReadOnly"),
        act(2, "2026-03-01 00:30:00", write),
        act(3, "2026-03-01 00:40:00", write, status="Failed"),
        typed(act(4, "2026-03-01 01:00:00", D, lock="l1"), "CanNotDelete"),
        act(5, "2026-03-01 01:00:00", write),
        act(6, "2026-03-07 23:00:00", W, lock="l2"),
        act(7, "2026-03-07 23:30:00", write),
        act(8, "2026-03-02 00:00:00", write, scope="rg-b"),
    ])
    assert {tuple(r) for r in lk.lock_type_report(a).collect()} == {("rg-a", 3600.0, 3600.0, 2, 1), ("rg-b", 0.0, 0.0, 0, 0)}


def test_hot_key_helpers_equal_plain_windows(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b", None]), i, f"2026-03-0{rnd.randint(1, 3)} {rnd.randint(0, 23):02d}:00:{rnd.randint(0, 59):02d}",
             rnd.choice([None, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, id long, t string, v int").withColumn("ts", F.to_timestamp("t").cast("timestamp_ntz"))
    b = hour_bucket("ts")
    got = running_sum(df, ["k"], ["ts", "id"], F.col("v"), "rs", b)
    got = last_before(got, ["k"], ["ts", "id"], F.col("v"), "lb", b)
    got = next_after(got, ["k"], ["ts", "id"], F.col("v"), "na", b)
    got = max_before(got, ["k"], ["ts", "id"], F.col("v"), "mb", b)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select(
        "id",
        F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lb"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("na"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mb"),
    )
    assert sorted(got.select("id", "rs", "lb", "na", "mb").collect()) == sorted(want.collect())


def test_grants_exact_and_contains(spark):
    sign = table(spark, "sign_ins", [
        {"sign_in_id": 1, "ts": ts("2026-03-01 00:00:00"), "account_type": "user", "account_name": "a", "object_id": "p1", "scope": "s1", "required_role": "Reader"},
        {"sign_in_id": 2, "ts": ts("2026-03-01 00:00:00"), "account_type": "servicePrincipal", "account_name": "b", "object_id": "p2", "scope": "s1", "required_role": "Reader"},
        {"sign_in_id": 3, "ts": ts("2026-03-01 00:00:00"), "account_type": "managedIdentity", "account_name": "c", "object_id": "p3", "scope": "s1", "required_role": "Reader"},
        {"sign_in_id": 4, "ts": ts("2026-03-01 00:00:00"), "account_type": "user", "account_name": "d", "object_id": None, "scope": "s1", "required_role": "Reader"},
    ])
    grants = table(spark, "role_grants", [
        {"assignment_id": "g1", "principal_id": "p1", "principal_type": "User", "role_name": "Reader", "scope": "s1"},
        {"assignment_id": "g2", "principal_id": "p2", "principal_type": "ServicePrincipal", "role_name": "Reader (custom)", "scope": "s1"},
        {"assignment_id": "g3", "principal_id": "p2", "principal_type": "ServicePrincipal", "role_name": "Reader", "scope": "sub"},
    ])
    exact = sorted(gr.missing_grants(sign, grants).collect(), key=lambda r: r["status"])
    assert [(r["principal"], r["status"]) for r in exact] == [("p2", "missing"), (None, "unresolved")]
    loose = gr.missing_grants(sign, grants, "contains").collect()
    assert [(r["principal"], r["status"]) for r in loose] == [(None, "unresolved")]


def test_variables_are_independent_and_exact(spark):
    deps = table(spark, "deployments", [
        {"deployment_id": 1, "environment": None, "location": "Canada East", "location_abbr": "ca"},
        {"deployment_id": 2, "environment": "Dev", "location": "canada central", "location_abbr": "CA"},
        {"deployment_id": 3, "environment": "prod ", "location": None, "location_abbr": None},
    ])
    got = {r["deployment_id"]: (r["environment"], r["violations"], r["valid"]) for r in inv.validate_deployments(deps).collect()}
    assert got == {
        1: ("dev", [], True),
        2: ("Dev", ["bad_environment", "bad_location", "bad_location_abbr"], False),
        3: ("prod ", ["bad_environment"], False),
    }
