"""Which documents could be similar: shared steps of the operators that compare shingle sets.

Texts with equal sets become one node. Nodes that agree in any of their keys
are candidates; they meet in blocks of bounded size, and only the texts in
blocks are read again. After the comparison, every row gets its group's name.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lzaudit.llm.bloom import may_hold
from lzaudit.llm.components import components
from lzaudit.llm.samples import row_key
from lzaudit.sources.storage import write_table


def equal_sets(sketches: DataFrame, keys: Column, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """``sketches`` as a table with a row number, and one node for each distinct set in it.

    ``sketches`` has doc_id, row_key, n_shingles, set_key (null for an empty set) and what ``keys``, an
    array of long, needs. A node has node, set_key, n, keys and ``first``, its row of the lowest doc_id.
    """
    sketches = write_table(sketches.withColumn("row", F.monotonically_increasing_id()), f"{work_dir}/sketches")
    first = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row", "row_key")
    nodes = sketches.filter("set_key is not null").withColumn("keys", keys).groupBy("set_key").agg(
        F.min(first).alias("first"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
    )
    return sketches, write_table(nodes.withColumn("node", F.col("first.row")), f"{work_dir}/nodes")


def _in_blocks(clusters: DataFrame, percent: int, size: int, least: int) -> DataFrame:
    """(node, block): blocks of bounded size in which every pair of a cluster that can be similar meets.

    ``clusters`` has node, n (its shingles) and cluster. A cluster too large for
    one block is first cut by set size: similar sets are at most one step of a
    geometric scale apart. What is still too large is cut by hash, and each two
    parts form a block.
    """
    def parts(of: Column) -> Column:
        return F.ceil(of / size)

    def total(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.join(df.groupBy(*keys).agg(F.sum(F.greatest("n", F.lit(least))).alias("total")), keys)

    step = F.floor(F.log(F.col("n")) / float(np.log(100 / percent))).cast("long")
    whole = total(clusters, ["cluster"])
    steps = F.when(parts(F.col("total")) <= 1, F.array(F.lit(-1).cast("long"))).otherwise(F.array(step, step + 1))
    cut = total(whole.select("node", "n", "cluster", F.explode(steps).alias("step")), ["cluster", "step"])
    cut = cut.withColumn("parts", parts(F.col("total"))).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    mates = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.struct(F.least(k, "part"), F.greatest(k, "part")))
    return cut.select("node", "cluster", "step", F.explode(mates).alias("pair")).select("node", F.xxhash64("cluster", "step", "pair").alias("block"))


def candidate_blocks(nodes: DataFrame, percent: int, size: int, work_dir: str, least: int = 1) -> DataFrame:
    """(node, block, doc_id, row_key): where nodes that share a key, directly or through others, meet.

    Sets of a block hold about ``size`` shingles together, or one set alone holds more. A set counts
    as ``least`` shingles at least, so that a block has about ``size / least`` sets at most.
    """
    members = nodes.select("node", F.explode("keys").alias("key"))
    first = members.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    mates = members.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = components(mates, f"{work_dir}/clusters").withColumnRenamed("component", "cluster")
    blocks = _in_blocks(nodes.select("node", "n").join(clusters, "node"), percent, size, least)
    named = blocks.join(nodes.select("node", "first.doc_id", "first.row_key"), "node")
    return write_table(named, f"{work_dir}/blocks")


def block_texts(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """``blocks`` with the text of each node. Other texts are filtered out where they are read."""
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), row_key().alias("_key"), "text")
    needed = may_hold(blocks.select(F.col("row_key").alias("key")), blocks.count(), F.col("_key"))
    own = (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return texts.filter(needed).join(blocks, own).select("block", "node", "text")


def name_groups(sketches: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row of ``sketches`` with component_id, kept and chosen, from ``groups`` (node, component)."""
    grouped = nodes.select("node", "first").join(groups, "node")
    lowest = grouped.groupBy("component").agg(F.min("first").alias("lowest"))
    named = nodes.select("set_key", "node", "first").join(grouped.join(lowest, "component").select("node", "lowest"), "node", "left")
    named = named.select("set_key", F.coalesce("lowest", "first").alias("lowest"))
    out = sketches.join(named, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("lowest.doc_id"))
    chosen = F.coalesce(F.col("row") == F.col("lowest.row"), F.lit(True))
    return out.select(
        "doc_id", "row_key", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, chosen).alias("kept"), chosen.alias("chosen"),
    )
