"""Place flow records in subnets and tag their endpoints.

``attribute_flows`` and ``tag_flows`` are narrow: each input row gives one
output row, the network table is joined by id (behind a size check for
broadcast) and the tag ranges are a broadcast lookup keyed by /16 block, so
the flow table is never shuffled and either may run on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lzaudit.functions.ipv4 import in_range, ipv4_value, parse_cidr
from lzaudit.functions.joins import broadcast_if_small
from lzaudit.operators.networks import network_ranges, subnet_name, subnet_cidr, subnet_of

# Most entries that a broadcast tag lookup may be made of: one per range and
# /16 block touched, so 65,536 for a range of all addresses.
MAX_TAG_ENTRIES = 250_000


def empty_tags() -> Column:
    return F.array().cast("array<string>")


def local_text(direction: Column, src_ip: Column, dst_ip: Column) -> Column:
    """The address inside the network: dst for Inbound, src for Outbound."""
    return F.when(direction == "Inbound", dst_ip).when(direction == "Outbound", src_ip)


def remote_text(direction: Column, src_ip: Column, dst_ip: Column) -> Column:
    """The counterpart address: src for Inbound, dst for Outbound."""
    return F.when(direction == "Inbound", src_ip).when(direction == "Outbound", dst_ip)


def attribute_flows(flows: DataFrame, networks: DataFrame) -> DataFrame:
    """Add the network range and the subnet of each flow's local address.

    Adds ``local_ip``, ``network_cidr``, ``subnet_index``, ``subnet``, ``nsg``
    and ``subnet_cidr`` (NULL when the network is unknown, has no usable
    range, or the local address is invalid or outside it), plus the address
    values ``src_addr``, ``dst_addr``, ``local_addr`` and the network's valid
    ranges ``network_ranges`` for the operators that follow. Networks are
    matched by id only, because private ranges repeat across networks.
    """
    nets = network_ranges(networks).select(
        "network_id", "network_base", "network_prefix", "network_cidr", "network_ranges"
    )
    nets = broadcast_if_small(nets)
    d = flows.join(nets, "network_id", "left")
    d = d.withColumn("src_addr", ipv4_value("src_ip")).withColumn("dst_addr", ipv4_value("dst_ip"))
    d = d.withColumn("local_addr", local_text(F.col("direction"), F.col("src_addr"), F.col("dst_addr")))
    local = F.trim(local_text(F.col("direction"), F.col("src_ip"), F.col("dst_ip")))
    d = d.withColumn("local_ip", F.when(F.col("local_addr").isNotNull(), local))
    idx = subnet_of(F.col("local_addr"), F.col("network_base"), F.col("network_prefix"))
    d = d.withColumn("subnet_index", idx)
    d = d.withColumn("subnet", subnet_name(F.col("subnet_index")))
    d = d.withColumn("nsg", F.col("subnet"))
    return d.withColumn(
        "subnet_cidr",
        F.when(
            F.col("subnet_index").isNotNull(),
            subnet_cidr(F.col("network_base"), F.col("network_prefix"), F.col("subnet_index")),
        ),
    )


def service_tag_ranges(service_tags: DataFrame) -> DataFrame:
    """One row per distinct (tag, trimmed cidr): validity, bounds and copies."""
    t = service_tags.withColumn("cidr", F.trim("cidr"))
    g = t.groupBy("tag", "cidr").agg(F.count(F.lit(1)).alias("copies"))
    g = g.withColumn("_c", parse_cidr(F.col("cidr"), 32))
    return g.select(
        "tag",
        "cidr",
        F.col("_c.valid").alias("valid"),
        F.col("_c.prefix_len").alias("prefix_len"),
        F.col("_c.base").alias("first_ip"),
        F.col("_c.last").alias("last_ip"),
        "copies",
    )


def tag_entries(service_tags: DataFrame) -> DataFrame:
    """The part of each tag range in each /16 block that it touches: block, lo, hi and tag."""
    r = service_tag_ranges(service_tags).filter("valid").select("tag", "first_ip", "last_ip").distinct()
    r = r.withColumn("block", F.explode(F.sequence(F.shiftright("first_ip", 16), F.shiftright("last_ip", 16))))
    start = F.shiftleft("block", 16)
    return r.select("block", F.greatest("first_ip", start).alias("lo"), F.least("last_ip", start + 65535).alias("hi"), "tag")


def tag_lookup(entries: DataFrame) -> DataFrame:
    """One row per /16 block (at most 65,536) with its segments: lo, hi and all tags that hold there.

    Overlapping ranges are cut where any of them starts or ends. An address so
    lies in one segment at most, whose sorted tags are ready to use.
    """
    def cut(ranges: Column) -> Column:
        edges = F.array_sort(F.array_distinct(F.concat(F.transform(ranges, lambda r: r["lo"]), F.transform(ranges, lambda r: r["hi"] + 1))))

        def segment(lo: Column, i: Column) -> Column:
            held = F.filter(ranges, lambda r: in_range(lo, r["lo"], r["hi"]))
            tags = F.array_sort(F.array_distinct(F.transform(held, lambda r: r["tag"])))
            return F.struct(lo.alias("lo"), (F.get(edges, i + 1) - 1).alias("hi"), tags.alias("tags"))

        return F.filter(F.transform(edges, segment), lambda s: F.size(s["tags"]) > 0)

    blocks = entries.groupBy("block").agg(F.collect_list(F.struct("lo", "hi", "tag")).alias("ranges"))
    return blocks.select("block", cut(F.col("ranges")).alias("segments"))


def _tags_of(addr: Column, segments: Column, network: Column) -> Column:
    own = F.get(F.filter(segments, lambda s: in_range(addr, s["lo"], s["hi"])), 0)["tags"]
    tags = F.coalesce(own, empty_tags())
    in_vnet = F.coalesce(F.exists(network, lambda r: in_range(addr, r["lo"], r["hi"])), F.lit(False))
    return F.when(in_vnet, F.array_sort(F.array_union(tags, F.array(F.lit("VirtualNetwork"))))).otherwise(tags)


def tag_flows(attributed: DataFrame, service_tags: DataFrame) -> DataFrame:
    """Add ``src_tags`` and ``dst_tags``: every tag whose range holds the address.

    Overlapping ranges give every matching tag, not only the longest prefix;
    ``VirtualNetwork`` is added for addresses in any valid range of the
    flow's own network. Tags are distinct and sorted; a NULL or invalid
    address gets an empty array. The row count never changes.
    """
    entries = tag_entries(service_tags)
    lookup = tag_lookup(entries)
    if entries.limit(MAX_TAG_ENTRIES + 1).count() <= MAX_TAG_ENTRIES:
        lookup = F.broadcast(lookup)
    s, t = lookup.alias("_s"), lookup.alias("_d")
    d = attributed.join(s, F.shiftright(attributed["src_addr"], 16) == F.col("_s.block"), "left")
    d = d.join(t, F.shiftright(d["dst_addr"], 16) == F.col("_d.block"), "left")
    d = d.withColumn("src_tags", _tags_of(F.col("src_addr"), F.col("_s.segments"), F.col("network_ranges")))
    d = d.withColumn("dst_tags", _tags_of(F.col("dst_addr"), F.col("_d.segments"), F.col("network_ranges")))
    return d.drop(F.col("_s.block"), F.col("_s.segments"), F.col("_d.block"), F.col("_d.segments"))
