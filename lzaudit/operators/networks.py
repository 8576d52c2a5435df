"""Networks and the subnets carved from them.

A landing zone divides the first address range of its network into four
equal subnets, by fixed index: core, data, security, AzureBastionSubnet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lzaudit.functions.ipv4 import cidr_text, ipv4_text, parse_cidr, pow2
from lzaudit.landing_zone import SUBNET_NAMES

def subnet_names() -> Column:
    """The subnet names as an array, by index."""
    return F.array(*[F.lit(n) for n in SUBNET_NAMES])


def subnet_name(index: Column) -> Column:
    """Subnet name of a 0-based index; NULL for a NULL index."""
    return F.when(index.isNotNull(), F.element_at(subnet_names(), index + 1))


def network_ranges(networks: DataFrame) -> DataFrame:
    """Parse each network's address space.

    Adds ``first_range`` (trimmed first element), ``problem``, ``usable``,
    ``network_base``/``network_prefix``/``network_cidr`` (the first range
    with host bits cleared, when usable, prefix at most 30) and
    ``network_ranges`` (every valid element as ``struct<lo, hi, cidr>``).
    """
    n = networks.withColumn("first_range", F.trim(F.try_element_at("address_space", F.lit(1))))
    n = n.withColumn("_c", parse_cidr("first_range", 32))
    c = F.col("_c")
    problem = (
        F.when(F.coalesce(F.size("address_space"), F.lit(0)) <= 0, F.lit("no_address_space"))
        .when(~c["valid"], F.lit("malformed"))
        .when(c["prefix_len"] > 30, F.lit("too_small"))
        .when(c["host_bits"], F.lit("host_bits"))
    )
    n = n.withColumn("problem", problem)
    n = n.withColumn("usable", F.col("problem").isNull() | (F.col("problem") == "host_bits"))
    ranges = F.transform(
        F.filter(F.transform("address_space", lambda e: parse_cidr(e, 32)), lambda r: r["valid"]),
        lambda r: F.struct(
            r["base"].alias("lo"), r["last"].alias("hi"), cidr_text(r["base"], r["prefix_len"]).alias("cidr")
        ),
    )
    usable = F.col("usable")
    return n.select(
        *[x for x in networks.columns],
        "first_range",
        "problem",
        "usable",
        F.when(usable, c["base"]).alias("network_base"),
        F.when(usable, c["prefix_len"]).alias("network_prefix"),
        F.when(usable, cidr_text(c["base"], c["prefix_len"])).alias("network_cidr"),
        F.coalesce(ranges, F.array().cast("array<struct<lo:bigint,hi:bigint,cidr:string>>")).alias(
            "network_ranges"
        ),
    )


def subnet_of(addr, base, prefix):
    """Subnet index (0 to 3) of an address inside a network range, else NULL."""
    inside = (addr >= base) & (addr <= base + pow2(32 - prefix) - 1)
    return F.when(inside, F.floor((addr - base) / pow2(30 - prefix)).cast("int"))


def subnet_cidr(base, prefix, index):
    return F.concat(ipv4_text(base + index * pow2(30 - prefix)), F.lit("/"), (prefix + 2).cast("string"))


def subnet_ranges(networks: DataFrame) -> DataFrame:
    """Four rows per usable network: each subnet's range, bounds and size."""
    n = network_ranges(networks).filter("usable")
    n = n.select("network_id", "network_cidr", "network_base", "network_prefix", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("subnet_index"))
    size = pow2(30 - F.col("network_prefix"))
    first = F.col("network_base") + F.col("subnet_index") * size
    return n.select(
        "network_id",
        "network_cidr",
        F.col("subnet_index").cast("int").alias("subnet_index"),
        subnet_name(F.col("subnet_index")).alias("subnet"),
        subnet_cidr(F.col("network_base"), F.col("network_prefix"), F.col("subnet_index")).alias("subnet_cidr"),
        ipv4_text(first).alias("first_ip"),
        ipv4_text(first + size - 1).alias("last_ip"),
        size.alias("size"),
    )


def network_validation(networks: DataFrame) -> DataFrame:
    """One row per network: its first range, the first problem, and range reuse.

    Reuse is counted per normalised range with a partial aggregation and
    joined back, so a range shared by many networks costs one row.
    """
    n = network_ranges(networks).withColumn("_norm", F.when(F.col("usable"), F.col("network_cidr")))
    uses = n.filter(F.col("_norm").isNotNull()).groupBy("_norm").agg(F.count(F.lit(1)).alias("_n"))
    n = n.join(uses, "_norm", "left")
    return n.select(
        "network_id",
        "first_range",
        "problem",
        "usable",
        F.coalesce(F.col("usable") & (F.col("_n") > 1), F.lit(False)).alias("shared_range"),
    )


def address_space_overlaps(networks: DataFrame) -> DataFrame:
    """Pairs of ranges of different networks that share addresses.

    CIDR blocks are nested or disjoint, so two overlap exactly when the one
    with the longer prefix lies in the other. Each distinct block looks up its
    ancestors at every prefix length by an equi-join on (prefix length, block);
    only then do the networks that hold the two blocks join. Every pair comes
    out once, so the pairs, which may far outnumber the networks, are neither
    shuffled nor held.
    """
    r = networks.select("network_id", F.explode("address_space").alias("r")).withColumn("r", parse_cidr("r", 32)).filter("r.valid")
    r = r.select("network_id", F.col("r.base").alias("lo"), F.col("r.prefix_len").alias("q"))
    r = r.withColumn("cidr", cidr_text(F.col("lo"), F.col("q"))).distinct()
    blocks = r.select("cidr", "lo", "q").distinct()
    inner = blocks.select(
        F.col("cidr").alias("in_cidr"), "lo", pow2(32 - F.col("q")).alias("overlap"), F.explode(F.sequence(F.lit(0), F.col("q"))).alias("q")
    )
    inner = inner.withColumn("lo", F.col("lo") - F.pmod(F.col("lo"), pow2(32 - F.col("q"))))
    nested = inner.join(blocks.select(F.col("cidr").alias("out_cidr"), "lo", "q"), ["q", "lo"])
    holders = nested.select("in_cidr", "out_cidr", "overlap").join(r.select(F.col("network_id").alias("in_net"), F.col("cidr").alias("in_cidr")), "in_cidr")
    pairs = holders.join(r.select(F.col("network_id").alias("out_net"), F.col("cidr").alias("out_cidr")), "out_cidr")
    a_is_in = F.col("in_net") < F.col("out_net")
    # Two networks with one and the same block meet twice, once in each order.
    pairs = pairs.filter(a_is_in | ((F.col("in_net") > F.col("out_net")) & (F.col("in_cidr") != F.col("out_cidr"))))
    return pairs.select(
        F.when(a_is_in, F.col("in_net")).otherwise(F.col("out_net")).alias("network_a"),
        F.when(a_is_in, F.col("out_net")).otherwise(F.col("in_net")).alias("network_b"),
        F.when(a_is_in, F.col("in_cidr")).otherwise(F.col("out_cidr")).alias("range_a"),
        F.when(a_is_in, F.col("out_cidr")).otherwise(F.col("in_cidr")).alias("range_b"),
        "overlap",
    )
