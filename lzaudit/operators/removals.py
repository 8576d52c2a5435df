"""Resources that left the inventory, and the logged deletes that may have removed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.operators.inventory import snapshot_dates


def removed_resources(snapshots: DataFrame) -> DataFrame:
    """Resources of one snapshot date that the next lacks, as they were: d0, d1 and the columns that place them.

    ``snapshots`` should hold one row per (snapshot_date, resource_id).
    """
    dates = snapshot_dates(snapshots)
    at = F.array_position(dates, F.col("snapshot_date")).cast("int")
    old = snapshots.select(
        F.col("snapshot_date").alias("d0"), F.get(dates, at).alias("d1"), "resource_id", "deployment_id", "kind", "name", "parent"
    )
    new = snapshots.select(F.col("snapshot_date").alias("d1"), "resource_id")
    return old.filter("d1 is not null").join(new, ["d1", "resource_id"], "left_anti")


def with_group(resources: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``scope``, the resource group each resource was in; that of a container is its storage account's."""
    accounts = snapshots.filter("kind = 'storage'").groupBy(
        F.col("snapshot_date").alias("d0"), "deployment_id", F.col("name").alias("parent")
    ).agg(F.min("parent").alias("_account_group"))
    kind = F.col("kind")
    scope = (
        F.when(kind == "resource_group", F.col("name"))
        .when(kind == "subnet", F.substring_index("parent", "/", 1))
        .when(kind == "container", F.col("_account_group"))
        .otherwise(F.col("parent"))
    )
    return resources.join(accounts, ["d0", "deployment_id", "parent"], "left").withColumn("scope", scope).drop("_account_group")


def removal_causes(removed: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add the number of candidate deletes, and the time and caller of the latest.

    ``removed`` has scope, d0 and d1, ``deletes`` the delete attempts with their
    status. Deletes are first summed by scope and day, and each pair of dates looks
    up its days, so that a busy group costs one row a day whatever was removed in it.
    """
    done = deletes.filter("status = 'Succeeded'")
    daily = done.groupBy("scope", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.max(F.struct("ts", "activity_id", "caller")).alias("last")
    )
    spans = removed.select("scope", "d0", "d1").distinct().withColumn("day", F.explode(F.sequence("d0", "d1")))
    causes = spans.join(daily, ["scope", "day"]).groupBy("scope", "d0", "d1").agg(F.sum("n").alias("deletes"), F.max("last").alias("last"))
    return removed.join(causes, ["scope", "d0", "d1"], "left").select(
        "d0", "d1", "resource_id", "deployment_id", "kind", "name", F.coalesce("deletes", F.lit(0)).cast("long").alias("deletes"),
        F.col("last.ts").alias("last_delete"), F.col("last.caller").alias("last_caller"),
    )
