"""Who changed what: events of several logs in one table, by the deployments they touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lzaudit.functions.joins import broadcast_if_small

STATE_STORE_SLOT = 18
_ACCOUNTS = "/storageAccounts/"


def owners(deployments: DataFrame, expected: DataFrame, policies: DataFrame) -> DataFrame:
    """(source, place, deployment_id): every deployment behind a name that a log may mention.

    ``expected`` holds the rendered resources. A resource group, a network's group,
    a state store and a subscription may each belong to several deployments.
    """
    def named(df: DataFrame, source: str, place: Column) -> DataFrame:
        return df.select(F.lit(source).alias("source"), place.alias("place"), "deployment_id")

    groups = named(expected.filter("kind = 'resource_group'"), "activity", F.col("name"))
    networks = named(expected.filter("kind = 'subnet'"), "activity", F.substring_index("parent", "/", 1))
    stores = named(policies, "firewall", F.col("store_id").cast("string"))
    accounts = named(expected.filter(F.col("slot") == STATE_STORE_SLOT), "grant", F.concat(F.lit(_ACCOUNTS), "name"))
    subscriptions = named(deployments, "grant", F.concat(F.lit("/subscriptions/"), "subscription_id"))
    return groups.unionAll(networks).unionAll(stores).unionAll(accounts).unionAll(subscriptions).distinct()


def events(activity: DataFrame, edits: DataFrame, grants: DataFrame) -> DataFrame:
    """Control-plane operations, allowlist edits and role grants in one form, repeated ids once."""
    def form(df: DataFrame, source: str, key: str, place: Column, ts: str, actor: Column, action: str, target: Column) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), place.alias("place"), F.col(key).cast("string").alias("event_id"), F.col(ts).alias("ts"),
            actor.cast("string").alias("actor"), F.col(action).alias("action"), target.alias("object"),
        ).dropDuplicates(["event_id"])

    scope = F.col("scope")
    account = F.concat(F.lit(_ACCOUNTS), F.substring_index(scope, _ACCOUNTS, -1))
    place = F.when(scope.contains(_ACCOUNTS), account).otherwise(scope)
    operations = form(activity, "activity", "activity_id", scope, "ts", F.col("caller"), "operation", F.coalesce("lock_name", "target"))
    changes = form(edits, "firewall", "edit_id", F.col("store_id").cast("string"), "ts", F.col("actor"), "action", F.col("ip"))
    roles = form(grants, "grant", "assignment_id", place, "created_at", F.lit(None), "role_name", F.col("principal_id"))
    return operations.unionAll(changes).unionAll(roles)


def deployment_timeline(found: DataFrame, owned: DataFrame) -> DataFrame:
    """One row per event and deployment that it belongs to; an event of none has a NULL deployment."""
    joined = found.join(broadcast_if_small(owned), ["source", "place"], "left")
    return joined.select("deployment_id", "source", "event_id", "ts", "actor", "action", "object")
