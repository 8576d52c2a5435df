"""Subnet carving, address parsing, tags and rule classification on hand-built rows."""

from __future__ import annotations

import ipaddress

import pytest
from pyspark.sql import functions as F

from lzaudit.functions.ipv4 import ipv4_text, ipv4_value, parse_cidr
from lzaudit.operators import flows as fl, networks as nw, traffic as tr
from lzaudit.plans import flows as pf
from tests.build import table, ts

ADDRESSES = [
    "10.0.0.0", "10.0.63.255", "10.0.64.0", "10.0.127.255", "10.0.128.0", "10.0.191.255", "10.0.192.0",
    "10.0.255.255", "10.1.0.0", "255.255.255.255", "0.0.0.0", " 10.1.2.3 ", "10.0.0.256", "unknown", "-", "",
    "fe80::1", "1.2.3", "1.2.3.4.5", None,
]


def test_ipv4_value_agrees_with_ipaddress(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string")
    got = {r["a"]: r["v"] for r in df.select("a", ipv4_value("a").alias("v")).collect()}
    for a in ADDRESSES:
        try:
            want = int(ipaddress.IPv4Address(a.strip())) if a is not None else None
        except ValueError:
            want = None
        assert got[a] == want, a


def test_parse_cidr_and_text_round_trip(spark):
    cases = ["10.0.0.0/16", "10.0.1.7/16", "0.0.0.0/0", "255.255.255.255/32", "10.0.0.0/33", "10.0.0.0", "x/8", None]
    df = spark.createDataFrame([(c,) for c in cases], "c string").withColumn("p", parse_cidr("c"))
    got = {r["c"]: r for r in df.select("c", "p.*", ipv4_text(F.col("p.base")).alias("t")).collect()}
    for c in cases:
        try:
            # A range must be written a.b.c.d/p; text without a prefix is malformed.
            net = ipaddress.IPv4Network(c.strip(), strict=False) if c and "/" in c else None
        except ValueError:
            net = None
        r = got[c]
        assert r["valid"] == (net is not None), c
        if net is not None:
            assert r["base"] == int(net.network_address)
            assert r["last"] == int(net.broadcast_address)
            assert r["t"] == str(net.network_address)
            assert r["host_bits"] == (int(ipaddress.IPv4Address(c.split("/")[0])) != int(net.network_address))


def test_subnet_ranges_split_a_slash_16(spark):
    nets = table(spark, "networks", [
        {"network_id": 1, "address_space": ["10.0.0.0/16"]},
        {"network_id": 2, "address_space": [" 10.0.1.0/24 ", "172.16.0.0/24"]},
        {"network_id": 3, "address_space": ["10.0.0.0/31"]},
        {"network_id": 4, "address_space": []},
        {"network_id": 5, "address_space": None},
    ])
    rows = nw.subnet_ranges(nets).orderBy("network_id", "subnet_index").collect()
    one = [(r["subnet"], r["subnet_cidr"], r["first_ip"], r["last_ip"], r["size"]) for r in rows if r["network_id"] == 1]
    assert one == [
        ("core", "10.0.0.0/18", "10.0.0.0", "10.0.63.255", 16384),
        ("data", "10.0.64.0/18", "10.0.64.0", "10.0.127.255", 16384),
        ("security", "10.0.128.0/18", "10.0.128.0", "10.0.191.255", 16384),
        ("AzureBastionSubnet", "10.0.192.0/18", "10.0.192.0", "10.0.255.255", 16384),
    ]
    assert {r["network_id"] for r in rows} == {1, 2}
    v = {r["network_id"]: r["problem"] for r in nw.network_validation(nets).collect()}
    assert v == {1: None, 2: None, 3: "too_small", 4: "no_address_space", 5: "no_address_space"}


def _flow(i, direction, src, dst, dport=443, proto="Tcp", network=1, sport=50000):
    return {"flow_id": i, "ts": ts("2026-03-01 00:00:00"), "network_id": network, "direction": direction,
            "protocol": proto, "src_ip": src, "src_port": sport, "dst_ip": dst, "dst_port": dport, "flow_state": "B",
            "packets": 1, "bytes": 10, "received_at": ts("2026-03-01 00:01:00")}


@pytest.fixture()
def estate(spark):
    nets = table(spark, "networks", [{"network_id": 1, "address_space": ["10.0.0.0/16"]}])
    tags = table(spark, "service_tags", [
        {"tag": "Internet", "cidr": "0.0.0.0/0"}, {"tag": "Edge", "cidr": "203.0.113.7/32"},
        {"tag": "Edge", "cidr": "203.0.113.7/32"}, {"tag": "Cloud", "cidr": "203.0.113.0/24"},
        {"tag": "Broken", "cidr": "203.0.113.0/33"},
    ])
    flows = table(spark, "flow_logs", [
        _flow(1, "Inbound", "203.0.113.7", "10.0.192.5"),
        _flow(2, "Inbound", "255.255.255.255", "10.0.0.1"),
        _flow(3, "Inbound", None, "10.0.64.1"),
        _flow(4, "Inbound", "203.0.113.9", "10.1.0.0"),
        _flow(5, "Outbound", "10.0.192.9", "10.0.0.3", dport=22),
        _flow(6, "Inbound", "203.0.113.7", "10.0.192.5", network=99),
        _flow(7, "Inbound", "203.0.113.7", "10.0.192.5", dport=None, proto="Icmp", sport=None),
    ])
    return nets, tags, flows


def test_attribute_and_tag(spark, estate):
    nets, tags, flows = estate
    t = fl.tag_flows(fl.attribute_flows(flows, nets), tags)
    got = {r["flow_id"]: r for r in t.collect()}
    assert got[1]["subnet"] == "AzureBastionSubnet" and got[1]["subnet_cidr"] == "10.0.192.0/18"
    assert got[1]["src_tags"] == ["Cloud", "Edge", "Internet"]
    assert got[1]["dst_tags"] == ["Internet", "VirtualNetwork"]
    assert got[2]["src_tags"] == ["Internet"] and got[2]["subnet"] == "core"
    assert got[3]["src_tags"] == [] and got[3]["subnet"] == "data"
    assert got[4]["subnet"] is None and got[4]["network_cidr"] == "10.0.0.0/16"
    assert got[5]["subnet"] == "AzureBastionSubnet" and got[5]["dst_tags"] == ["Internet", "VirtualNetwork"]
    assert got[6]["subnet"] is None and got[6]["network_cidr"] is None and got[6]["dst_tags"] == ["Internet"]
    assert t.count() == flows.count()


def _rule(priority, access, direction="Inbound", src="*", dst="*", ports="443", ranges=None, proto="Tcp", sport="*", nsg="AzureBastionSubnet", name=None):
    return {"nsg": nsg, "name": name or f"r{priority}", "priority": priority, "direction": direction, "access": access,
            "protocol": proto, "source_address_prefix": src, "destination_address_prefix": dst,
            "source_port_range": sport, "destination_port_range": None if ranges else ports,
            "destination_port_ranges": ranges}


def test_network_validation_quarantines_unusable(spark, tmp_path):
    src = tmp_path / "data"
    table(spark, "networks", [
        {"network_id": 1, "name": "a", "address_space": ["10.0.0.0/16"]},
        {"network_id": 2, "name": "b", "address_space": ["10.0.0.0/33"]},
        {"network_id": 3, "name": "c", "address_space": []},
    ]).write.parquet(str(src / "networks.parquet"))
    out = tmp_path / "out"
    got = {r["network_id"]: r["usable"] for r in pf.network_validation(spark, str(src), str(out)).collect()}
    assert got == {1: True, 2: False, 3: False}
    q = spark.read.parquet(*[str(p) for p in out.glob("network_validation/*/quarantine")])
    assert {(r["network_id"], r["problem"]) for r in q.collect()} == {(2, "malformed"), (3, "no_address_space")}


def test_overlapping_pairs_come_out_once_and_are_not_collected_again(spark):
    nets = table(spark, "networks", [
        {"network_id": 1, "address_space": ["10.0.0.0/16", "10.0.0.0/16", "bad"]},
        {"network_id": 2, "address_space": ["10.0.0.0/16", "10.0.3.0/24"]},
        {"network_id": 3, "address_space": ["10.1.0.0/16"]},
    ])
    out = nw.address_space_overlaps(nets)
    assert sorted(map(tuple, out.collect())) == [
        (1, 2, "10.0.0.0/16", "10.0.0.0/16", 65536), (1, 2, "10.0.0.0/16", "10.0.3.0/24", 256),
    ]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan.split("Aggregate")[0]


def test_sessions_across_hours(spark):
    def flow(i, at, state, sport=1):
        return _flow(i, "Inbound", "10.0.0.1", "10.0.0.2", sport=sport) | {"ts": ts(f"2026-03-01 {at}:00"), "flow_state": state}

    flows = table(spark, "flow_logs", [
        # Goes on over two hours; at 02:05 its last record meets the begin of the next session.
        flow(1, "00:50", "B"), flow(2, "01:00", "C"), flow(2, "01:00", "C"), *(flow(i, f"01:{i}", "C") for i in range(14, 60, 9)),
        flow(70, "02:05", "E"), flow(71, "02:05", "B"), flow(72, "02:20", "C"), flow(73, "02:36", "E"),
        # At the edge, but too late; then a begin at the same instant as the first record.
        flow(80, "00:45", "B", 2), flow(81, "01:01", "C", 2), flow(82, "01:01", "B", 2), flow(83, "01:02", "E", 2),
        # Exactly the gap.
        flow(90, "00:50", "C", None), flow(91, "01:05", "C", None),
    ])
    out = tr.flow_sessions(flows)
    got = {(r.src_port, f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.records, r.bytes, r.closed) for r in out.collect()}
    assert got == {
        (1, "00:50", "02:05", 9, 90, True), (1, "02:05", "02:20", 2, 20, False), (1, "02:36", "02:36", 1, 10, True),
        (2, "00:45", "00:45", 1, 10, False), (2, "01:01", "01:02", 3, 30, True), (None, "00:50", "01:05", 2, 20, False),
    }
    # Looking up earlier records by joins moved every record several times.
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
