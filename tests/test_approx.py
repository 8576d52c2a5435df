"""Approximate reports against exact answers, and overlap search on hand-built networks."""

from __future__ import annotations

from pyspark.sql import functions as F

from lzaudit.operators import networks as nw, traffic as tr
from lzaudit.plans import access, flows
from lzaudit.sources.tables import Estate, read_table
from tests.build import table


def test_distinct_remotes_within_error(spark, sf001):
    f = read_table(spark, sf001, "flow_logs")
    approx = {(r[0], r[1]): r[2] for r in flows.distinct_remotes_approx(spark, sf001).collect()}
    exact = f.select("network_id", F.to_date("ts").alias("day"), tr.remote_ip().alias("r")).filter("r IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in exact.groupBy("network_id", "day").agg(F.count_distinct("r")).collect()}
    assert approx.keys() == exact.keys()
    outside = sum(abs(approx[k] - v) > 0.06 * v for k, v in exact.items())
    assert outside <= 0.01 * len(exact)


def test_distinct_clients_within_error(spark, sf001):
    r = read_table(spark, sf001, "store_requests")
    approx = {(x[0], x[1]): x[2] for x in access.distinct_clients_approx(spark, sf001).collect()}
    exact = r.groupBy("store_id", F.to_date("ts").alias("day")).agg(F.count_distinct(F.trim("client_ip")))
    exact = {(x[0], x[1]): x[2] for x in exact.collect()}
    assert approx.keys() == exact.keys()
    assert sum(abs(approx[k] - v) > 0.06 * v for k, v in exact.items()) <= 0.01 * len(exact)


def test_quantiles_within_rank_error(spark, sf001):
    got = {(r["subnet"], r["direction"]): r for r in flows.flow_bytes_quantiles(spark, sf001).collect()}
    a = flows.attributed(Estate(spark, sf001))
    vals = tr.one_per_flow(a.select("flow_id", "subnet", "direction", "bytes")).filter("subnet IS NOT NULL AND bytes IS NOT NULL")
    groups: dict = {}
    for r in vals.collect():
        groups.setdefault((r["subnet"], r["direction"]), []).append(r["bytes"])
    assert got.keys() == groups.keys()
    for key, xs in groups.items():
        n = len(xs)
        assert got[key]["flows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_heavy_hitters_within_error(spark):
    # Network 1 has few frequent remotes among 60,000 others, network 2 only even ones, network 3 too few flows.
    # Every seventh record comes twice.
    i = F.col("id")
    rare = F.concat(F.lit("10."), (i / 65536).cast("int"), F.lit("."), (i / 256).cast("int") % 256, F.lit("."), i % 256)
    frequent = F.concat(F.lit("192.0.2."), F.floor(F.sqrt(i % 9973)))
    one = spark.range(120_000).select(i, F.lit(1).alias("network_id"), F.when(i % 2 == 0, rare).when(i % 31 == 0, None).otherwise(frequent).alias("src_ip"))
    two = spark.range(200_000, 250_000).select(i, F.lit(2), F.concat(F.lit("198.51."), (i % 1100 / 250).cast("int"), F.lit("."), i % 1100 % 250))
    three = spark.range(300_000, 309_999).select(i, F.lit(3), F.lit("192.0.2.1"))
    once = one.union(two).union(three).withColumnRenamed("id", "flow_id").withColumns({"direction": F.lit("Inbound"), "dst_ip": F.lit("10.9.0.4")})
    got = {(r[0], r[1]): r[2] for r in tr.remote_heavy_hitters(once.union(once.filter("flow_id % 7 = 0")).repartition(6)).collect()}
    counts = {(r[0], r[1]): r[2] for r in once.filter("src_ip is not null").groupBy("network_id", "src_ip").count().collect()}
    flows = {1: 120_000, 2: 50_000, 3: 0}
    assert {k for k, c in counts.items() if flows[k[0]] and c >= 0.001 * flows[k[0]]} <= got.keys()
    assert len([k for k in got if k[0] == 1]) > 10 and not any(k[0] == 3 for k in got)
    for k, estimate in got.items():
        assert counts[k] >= 0.00075 * flows[k[0]]
        assert counts[k] - 0.00025 * flows[k[0]] <= estimate <= counts[k]


def test_overlaps_nested_and_identical(spark):
    nets = table(spark, "networks", [
        {"network_id": 1, "address_space": ["10.0.0.0/16", "172.16.0.0/24"]},
        {"network_id": 2, "address_space": ["10.0.4.0/22"]},
        {"network_id": 3, "address_space": [" 172.16.0.0/24", "10.0.0.0/8", "bad"]},
        {"network_id": 4, "address_space": ["192.168.0.0/24"]},
    ])
    got = sorted(tuple(r) for r in nw.address_space_overlaps(nets).collect())
    assert got == [
        (1, 2, "10.0.0.0/16", "10.0.4.0/22", 1024),
        (1, 3, "10.0.0.0/16", "10.0.0.0/8", 65536),
        (1, 3, "172.16.0.0/24", "172.16.0.0/24", 256),
        (2, 3, "10.0.4.0/22", "10.0.0.0/8", 1024),
    ]
