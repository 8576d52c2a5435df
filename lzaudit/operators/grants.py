"""Role grants that sign-ins need, checked without granting anything.

A sign-in resolves to a principal (its object id) when the account is a
user or a service principal; the required role must be granted to that
principal on exactly the signed-in scope. ``match="contains"`` keeps the
looser test that accepts any role whose name contains the required one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.landing_zone import SUBSCRIPTION_ROLE

RESOLVABLE = ["user", "servicePrincipal"]


def principal() -> F.Column:
    return F.when(F.col("account_type").isin(RESOLVABLE) & F.col("object_id").isNotNull(), F.col("object_id"))


def grant_status(sign_ins: DataFrame, grants: DataFrame, match: str = "exact") -> DataFrame:
    """Sign-ins grouped by (principal, scope, role) that lack the role, with counts.

    Columns: principal, scope, role, status ('missing' or 'unresolved'),
    sign_ins, last_ts. Sign-ins are reduced to their distinct needs before
    the anti-join, so the join sees one row per need, not per sign-in.
    """
    if match not in ("exact", "contains"):
        raise ValueError("match must be 'exact' or 'contains'")
    s = sign_ins.withColumn("principal", principal())
    needs = s.groupBy("principal", "scope", F.col("required_role").alias("role")).agg(
        F.count(F.lit(1)).alias("sign_ins"), F.max("ts").alias("last_ts")
    )
    g = grants.select(
        F.col("principal_id").alias("_g_principal"), F.col("scope").alias("_g_scope"), F.col("role_name").alias("_g_role")
    ).distinct()
    key = (needs["principal"] == g["_g_principal"]) & (needs["scope"] == g["_g_scope"])
    role_ok = (g["_g_role"] == needs["role"]) if match == "exact" else g["_g_role"].contains(needs["role"])
    resolved = needs.filter(F.col("principal").isNotNull())
    missing = resolved.join(g, key & role_ok, "left_anti").withColumn("status", F.lit("missing"))
    unresolved = needs.filter(F.col("principal").isNull()).withColumn("status", F.lit("unresolved"))
    out = missing.unionByName(unresolved)
    return out.select("principal", "scope", "role", "status", "sign_ins", "last_ts")


def missing_grants(sign_ins: DataFrame, grants: DataFrame, match: str = "exact") -> DataFrame:
    """Distinct (principal, scope, role, status) lacking the required role."""
    return grant_status(sign_ins, grants, match).select("principal", "scope", "role", "status")


def principal_resolution(sign_ins: DataFrame) -> DataFrame:
    """Sign-ins per (account type, account name, object id), and whether they resolve."""
    g = sign_ins.groupBy("account_type", "account_name", "object_id").agg(
        F.count(F.lit(1)).alias("sign_ins"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return g.withColumn("resolvable", principal().isNotNull())


def duplicate_role_grants(grants: DataFrame) -> DataFrame:
    """Role assignments repeated for one (principal, role, scope)."""
    g = grants.groupBy("principal_id", "role_name", "scope").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("assignment_id").alias("assignments"),
        F.count_distinct(F.struct(*grants.columns)).alias("_whole"),
    )
    g = g.filter(F.col("row_count") > 1)
    return g.select(
        "principal_id", "role_name", "scope", "row_count", "assignments",
        (F.col("row_count") - F.col("_whole")).alias("exact_copies"),
    )


def unused_storage_grants(grants: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """Storage data role grants on accounts the principal never signed in to."""
    g = grants.filter(
        F.col("role_name").contains("Storage Blob Data") & F.col("scope").contains("/storageAccounts/")
    )
    used = sign_ins.select(F.col("object_id").alias("principal_id"), "scope").filter(
        F.col("principal_id").isNotNull()
    ).distinct()
    g = g.join(used, ["principal_id", "scope"], "left_anti")
    return g.groupBy("principal_id", "role_name", "scope").agg(
        F.count_distinct("assignment_id").alias("assignments"), F.min("created_at").alias("created_at")
    )


def subscription_role_gaps(deployments: DataFrame, grants: DataFrame, role: str = SUBSCRIPTION_ROLE) -> DataFrame:
    """Per subscription with deployments: the service principals that hold ``role`` on all of it.

    Grants to users, of longer role names, or on a part of the subscription don't count.
    """
    held = grants.filter((F.col("principal_type") == "ServicePrincipal") & (F.col("role_name") == role))
    held = held.groupBy("scope").agg(F.count_distinct("principal_id").alias("holders"))
    d = deployments.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("deployments"))
    j = d.join(held, F.concat(F.lit("/subscriptions/"), "subscription_id") == F.col("scope"), "left")
    holders = F.coalesce("holders", F.lit(0))
    return j.select("subscription_id", "deployments", holders.alias("holders"), (holders == 0).alias("missing"))
