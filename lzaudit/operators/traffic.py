"""Traffic analytics over flow records.

Flow logs deliver some records twice (identical rows, same ``flow_id``).
Each operator here that counts flows first projects the few columns it
needs and then keeps one row per ``flow_id``, so the de-duplicating shuffle
moves narrow rows only. Aggregations are partial (map-side) first, and the
top-k reports use a per-partition group limit before their shuffle, so a
network holding a large share of the traffic does not load one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lzaudit.functions.ipv4 import in_range, pow2, valid_ipv4_text
from lzaudit.functions.windows import hour_bucket
from lzaudit.operators.flows import remote_text
from lzaudit.operators.networks import subnet_name, subnet_of

FLOW_COLUMNS = [
    "flow_id", "ts", "network_id", "direction", "protocol", "src_ip", "src_port", "dst_ip",
    "dst_port", "flow_state", "packets", "bytes", "received_at",
]


def one_per_flow(df: DataFrame) -> DataFrame:
    """Keep one row per flow_id (rows sharing a flow_id are copies).

    Whole rows are compared, so later filters still reach the scan: narrow
    ``df`` to the columns needed first.
    """
    return df.dropDuplicates()


def remote_ip() -> Column:
    """Trimmed remote address when valid IPv4, else NULL."""
    return valid_ipv4_text(remote_text(F.col("direction"), F.col("src_ip"), F.col("dst_ip")))


def flow_dedup(flows: DataFrame) -> DataFrame:
    """One row per flow_id with its columns and the number of copies."""
    rest = [c for c in FLOW_COLUMNS if c != "flow_id"]
    g = flows.groupBy("flow_id").agg(*[F.any_value(c).alias(c) for c in rest], F.count(F.lit(1)).alias("copies"))
    return g.select(*FLOW_COLUMNS, "copies")


def hourly_traffic_volume(flows: DataFrame) -> DataFrame:
    """Flows, packets, bytes and distinct remotes per network, direction and hour."""
    f = one_per_flow(
        flows.select("flow_id", "network_id", "direction", "ts", "packets", "bytes", remote_ip().alias("remote"))
    )
    return f.groupBy("network_id", "direction", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("remote").alias("remotes"),
    )


def late_flow_report(flows: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Arrival delay per network and day, and the share arriving over an hour late."""
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) / 1e6
    f = one_per_flow(flows.select("flow_id", "network_id", "ts", delay.alias("delay")))
    g = f.groupBy("network_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late"),
        F.max("delay").cast("double").alias("max_delay_s"),
    )
    return g.withColumn("late_share", F.col("late") / F.col("records"))


def _remote_flows(flows: DataFrame, *extra: str) -> DataFrame:
    f = flows.select("flow_id", "network_id", "ts", *extra, remote_ip().alias("remote_ip"))
    return one_per_flow(f).filter(F.col("remote_ip").isNotNull())


def top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    """The k remote addresses exchanging most bytes with each network."""
    f = _remote_flows(flows, "bytes")
    g = f.groupBy("network_id", "remote_ip").agg(
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"), F.count(F.lit(1)).alias("flows")
    )
    w = Window.partitionBy("network_id").orderBy(F.desc("bytes"), F.desc("flows"), F.asc("remote_ip"))
    r = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("network_id", F.col("rank").cast("int").alias("rank"), "remote_ip", "bytes", "flows")


def first_seen_remotes(flows: DataFrame) -> DataFrame:
    """Each network's remote addresses with the day and time first seen."""
    f = _remote_flows(flows)
    daily = f.groupBy("network_id", "remote_ip", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("flows")
    )
    first = daily.groupBy("network_id", "remote_ip").agg(F.min(F.struct("day", "first_ts", "flows")).alias("m"))
    return first.select(
        "network_id",
        "remote_ip",
        F.col("m.day").alias("first_day"),
        F.col("m.first_ts").alias("first_ts"),
        F.col("m.flows").alias("flows_first_day"),
    )


def distinct_remotes_approx(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct remote addresses per network and day (HyperLogLog++)."""
    f = flows.select("network_id", "ts", remote_ip().alias("remote")).filter(F.col("remote").isNotNull())
    g = f.groupBy("network_id", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("remote", rsd).cast("double").alias("remotes")
    )
    return g


def remote_heavy_hitters(flows: DataFrame, support: float = 0.001, min_flows: int = 10_000) -> DataFrame:
    """Remote addresses carrying about ``support`` of a network's flows or more.

    One pass: each task keeps a frequent-items sketch for every network it meets, and
    only sketches are merged, so what is shuffled for a network does not grow with its
    remotes. A remote with the full share is always reported, one with less than three
    quarters of it never, and ``est_flows`` lies under the true count by a quarter of it at most.
    """
    error = support / 4
    # The sketch fills three quarters of a table; with s places, a count is at most 3.5 / s of all flows too high.
    tracked = math.ceil(0.75 * 3.5 / error)
    f = one_per_flow(flows.select("flow_id", "network_id", remote_ip().alias("remote_ip")))
    frequent = F.expr(f"approx_top_k(remote_ip, {math.ceil(2 / support)}, {tracked})")
    per = f.groupBy("network_id").agg(F.count(F.lit(1)).alias("n"), frequent.alias("frequent")).filter(F.col("n") >= min_flows)
    hits = per.select("network_id", "n", F.inline("frequent")).filter(F.col("item").isNotNull() & (F.col("count") >= F.lit(support) * F.col("n")))
    return hits.select("network_id", F.col("item").alias("remote_ip"), (F.col("count") - F.floor(F.lit(error) * F.col("n"))).alias("est_flows"))


def port_scan_detection(flows: DataFrame, min_ports: int = 20, window: str = "10 minutes") -> DataFrame:
    """Sources reaching many distinct destination ports of one network in a window."""
    src = valid_ipv4_text(F.col("src_ip"))
    f = flows.filter((F.col("direction") == "Inbound") & src.isNotNull() & F.col("dst_port").isNotNull())
    f = one_per_flow(
        f.select("flow_id", "network_id", "ts", "dst_port", src.alias("src_ip"), F.trim("dst_ip").alias("dst_ip"))
    )
    g = f.groupBy("network_id", "src_ip", F.window("ts", window).start.alias("window_start")).agg(
        F.count_distinct("dst_port").alias("ports"),
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("dst_ip").alias("hosts"),
    )
    return g.filter(F.col("ports") >= min_ports)


SESSION_KEY = ["network_id", "protocol", "src_ip", "src_port", "dst_ip", "dst_port"]


def flow_sessions(flows: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Join begin, continuing and end records of one connection into sessions.

    Within a connection key, records in (ts, flow_id) order start a new
    session when first, when in state ``B``, or when more than the gap after
    the previous record. One shuffle brings the records of a connection and
    hour together, so a very busy connection is spread over tasks. There they
    become parts of sessions; only parts that may go on in another hour are
    moved again and joined.
    """
    f = flows.select("flow_id", *SESSION_KEY, "ts", "flow_state", "packets", "bytes", hour_bucket("ts").alias("_hour"))
    f = one_per_flow(f.repartition(*SESSION_KEY, "_hour"))
    hour = Window.partitionBy(*SESSION_KEY, "_hour").orderBy("ts", "flow_id")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    f = f.withColumns({"_prev_ts": F.lag("ts").over(hour), "_place": F.row_number().over(hour).cast("long")})
    # The first record of an hour may belong to a session of the hour before if it comes within the gap.
    late = F.when(F.col("_prev_ts").isNull(), F.minute("ts") >= gap_minutes).otherwise(F.col("ts") > F.col("_prev_ts") + gap)
    f = f.withColumn("_starts", F.coalesce(F.col("flow_state") == "B", F.lit(False)) | F.coalesce(late, F.lit(False)))
    f = f.withColumns({
        "session_start": F.last(F.when(F.col("_starts"), F.col("ts")), ignorenulls=True).over(hour),
        "_open_ts": F.first(F.when(~F.col("_starts"), F.col("ts"))).over(hour),
    })
    ended = F.coalesce(F.col("flow_state") == "E", F.lit(False)).cast("long")
    parts = f.groupBy(*SESSION_KEY, "_hour", "session_start").agg(
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        (F.max(2 * F.col("_place") + ended) % 2 == 1).alias("closed"),
        F.max("_open_ts").alias("_open_ts"),
    )
    # A part without a start may go on from before; one that starts at the same instant may belong to it.
    whole = F.col("session_start").isNotNull() & (F.minute("session_end") + gap_minutes < 60)
    whole = F.coalesce(whole & ~F.col("session_start").eqNullSafe(F.col("_open_ts")), F.lit(False))
    key = Window.partitionBy(*SESSION_KEY).orderBy("_hour", "session_start")
    edge = parts.filter(~whole).withColumns({"_prev_end": F.lag("session_end").over(key), "_place": F.row_number().over(key).cast("long")})
    starts = F.col("session_start").isNotNull() | F.col("_prev_end").isNull() | (F.col("_first_ts") > F.col("_prev_end") + gap)
    start = F.when(starts, F.coalesce("session_start", "_first_ts"))
    edge = edge.withColumn("session_start", F.last(start, ignorenulls=True).over(key))
    joined = edge.groupBy(*SESSION_KEY, "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("records").alias("records"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        (F.max(2 * F.col("_place") + F.col("closed").cast("long")) % 2 == 1).alias("closed"),
    )
    return parts.filter(whole).select(joined.columns).unionByName(joined)


def traffic_baseline_anomalies(hourly: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Network-hours whose flow count is over mean + sigmas * stddev of that network."""
    h = hourly.groupBy("network_id", "hour").agg(F.sum("flows").alias("flows"))
    stats = h.groupBy("network_id").agg(
        F.avg("flows").alias("baseline_mean"), F.stddev_pop("flows").alias("baseline_std")
    )
    j = h.join(stats, "network_id")
    j = j.filter((F.col("baseline_std") > 0) & (F.col("flows") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))
    return j.select(
        "network_id",
        "hour",
        "flows",
        "baseline_mean",
        "baseline_std",
        ((F.col("flows") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"),
    )


def subnet_traffic_matrix(attributed: DataFrame) -> DataFrame:
    """Flows and bytes between each pair of subnets inside one network."""
    base, prefix = F.col("network_base"), F.col("network_prefix")
    s = subnet_of(F.col("src_addr"), base, prefix)
    d = subnet_of(F.col("dst_addr"), base, prefix)
    f = attributed.select("flow_id", "network_id", "bytes", s.alias("s"), d.alias("d"))
    f = one_per_flow(f.filter(F.col("s").isNotNull() & F.col("d").isNotNull()))
    g = f.groupBy("network_id", "s", "d").agg(
        F.count(F.lit(1)).alias("flows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")
    )
    return g.select(
        "network_id",
        subnet_name(F.col("s")).alias("src_subnet"),
        subnet_name(F.col("d")).alias("dst_subnet"),
        "flows",
        "bytes",
    )


def subnet_utilisation(attributed: DataFrame) -> DataFrame:
    """Distinct local addresses seen in each subnet against its size."""
    f = attributed.filter(F.col("subnet").isNotNull())
    g = f.groupBy("network_id", "subnet").agg(
        F.any_value("subnet_cidr").alias("subnet_cidr"),
        F.any_value(pow2(30 - F.col("network_prefix"))).alias("size"),
        F.count_distinct("local_ip").alias("active"),
    )
    return g.withColumn("utilisation", F.col("active") / F.col("size"))


def flow_bytes_quantiles(attributed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes per subnet and direction."""
    f = one_per_flow(attributed.select("flow_id", "subnet", "direction", "bytes"))
    f = f.filter(F.col("subnet").isNotNull() & F.col("bytes").isNotNull())
    g = f.groupBy("subnet", "direction").agg(
        F.count(F.lit(1)).alias("flows"),
        F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "subnet",
        "direction",
        "flows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def outside_network(addr: Column) -> Column:
    """Address valid and in none of the flow network's valid ranges."""
    return addr.isNotNull() & ~F.coalesce(
        F.exists("network_ranges", lambda r: in_range(addr, r["lo"], r["hi"])), F.lit(False)
    )
