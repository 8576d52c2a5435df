"""Reachability over resource references, one snapshot date at a time.

The closure is a breadth-first search run as a loop of DataFrame joins:
each round joins the newest frontier to the edges, keeps the pairs not
reached before (a left anti-join), and writes them, so every round starts
from files and the lineage stays one round long. The loop ends when a round
adds nothing; cycles end there too. Rounds number the longest shortest
path, a handful for landing-zone graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.sources.storage import write_table

KEY = ["snapshot_date", "src", "dst"]


def link_edges(snapshots: DataFrame) -> DataFrame:
    """Edges (snapshot_date, src, dst): src's links name dst, a resource of that date."""
    e = snapshots.select("snapshot_date", F.col("resource_id").alias("src"), F.explode(F.map_values("links")).alias("dst"))
    ids = snapshots.select("snapshot_date", F.col("resource_id").alias("dst")).distinct()
    return e.join(ids, ["snapshot_date", "dst"]).select(*KEY).distinct()


def containment_edges(snapshots: DataFrame) -> DataFrame:
    """Edges from a resource to every same-deployment resource named as its parent."""
    child = snapshots.filter(F.col("parent") != "").select(
        "snapshot_date", "deployment_id", F.col("resource_id").alias("src"), F.col("parent").alias("name")
    )
    parent = snapshots.select("snapshot_date", "deployment_id", "name", F.col("resource_id").alias("dst"))
    return child.join(parent, ["snapshot_date", "deployment_id", "name"]).select(*KEY).distinct()


def transitive_closure(edges: DataFrame, work_dir: str) -> DataFrame:
    """Every (snapshot_date, src, dst) with dst reachable from src, and the fewest hops."""
    spark = edges.sparkSession
    e = write_table(edges.filter(F.col("src") != F.col("dst")).select(*KEY).distinct(), f"{work_dir}/edges")
    step = e.select("snapshot_date", F.col("src").alias("mid"), F.col("dst").alias("next"))
    frontier = e
    reached = write_table(e.withColumn("hops", F.lit(1)), f"{work_dir}/reached_1")
    parts = [f"{work_dir}/reached_1"]
    hops = 1
    while True:
        hops += 1
        nxt = frontier.select("snapshot_date", "src", F.col("dst").alias("mid")).join(step, ["snapshot_date", "mid"])
        nxt = nxt.select("snapshot_date", "src", F.col("next").alias("dst")).filter(F.col("src") != F.col("dst")).distinct()
        nxt = nxt.join(reached.select(*KEY), KEY, "left_anti")
        path = f"{work_dir}/reached_{hops}"
        frontier = write_table(nxt.withColumn("hops", F.lit(hops)), path).select(*KEY)
        if frontier.isEmpty():
            break
        parts.append(path)
        reached = spark.read.parquet(*parts)
    return spark.read.parquet(*parts).select(*KEY, F.col("hops").cast("int").alias("hops"))
