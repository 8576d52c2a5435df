"""Store requests judged against their store's network and auth policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.functions.ipv4 import ipv4_value
from lzaudit.functions.joins import broadcast_if_small
from lzaudit.functions.tls import tls_below

PASSING = ["private_endpoint", "bypass", "allowlist", "default_allow"]
POLICY_FIELDS = [
    "kind", "private_endpoint", "public_network", "bypass", "default_action", "min_tls",
    "allow_shared_key", "allow_anonymous",
]
REQUEST_COLUMNS = [
    "request_id", "ts", "store_id", "client_ip", "via_private_endpoint", "trusted_service",
    "tls_version", "auth_type", "operation", "status_code", "user_agent",
]


def one_per_request(df: DataFrame) -> DataFrame:
    """Keep one row per request_id (rows sharing a request_id are copies).

    Whole rows are compared, so later filters still reach the scan: narrow
    ``df`` to the columns needed first.
    """
    return df.dropDuplicates()


def audit_requests(requests: DataFrame, intervals: DataFrame, policies: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``reason`` to each request.

    The network gate is the first that applies: no policy (``allowed``
    NULL), private endpoint, public access disabled, trusted-service
    bypass, allowlist interval holding the client at the request's time,
    then the default action. A request that passed can still be refused for
    TLS, shared key or anonymous access, in that order. NULL policy fields
    are not checked. Also adds ``kind``, ``_ip`` (trimmed client address) and
    ``allowlist_from`` (start of the interval the client fell in).

    Intervals of one (store, address) never overlap, so the interval join
    adds at most one match per request; it is an equi-join on (store,
    address) with the time test as a residual condition.
    """
    r = requests.withColumn("_ip", F.trim("client_ip"))
    iv = intervals.select(
        F.col("store_id").alias("_iv_store"),
        F.col("ip").alias("_iv_ip"),
        F.col("valid_from").alias("allowlist_from"),
        F.col("valid_to").alias("_iv_to"),
    )
    cond = (
        (r["store_id"] == iv["_iv_store"])
        & (r["_ip"] == iv["_iv_ip"])
        & (iv["allowlist_from"] <= r["ts"])
        & (iv["_iv_to"].isNull() | (r["ts"] < iv["_iv_to"]))
    )
    r = r.join(iv, cond, "left").drop("_iv_store", "_iv_ip", "_iv_to")
    pol = policies.select(
        F.col("store_id").alias("_p_store"), F.lit(True).alias("_has_policy"),
        *[F.col(c).alias(f"p_{c}") for c in POLICY_FIELDS],
    )
    pol = broadcast_if_small(pol)
    r = r.join(pol, r["store_id"] == pol["_p_store"], "left").drop("_p_store")
    def p(c: str):
        return F.col(f"p_{c}")

    gate = (
        F.when(F.col("_has_policy").isNull(), F.lit("no_policy"))
        .when(p("private_endpoint") & F.col("via_private_endpoint"), F.lit("private_endpoint"))
        .when(~p("public_network"), F.lit("public_disabled"))
        .when((p("bypass") == "AzureServices") & F.col("trusted_service"), F.lit("bypass"))
        .when(F.col("allowlist_from").isNotNull(), F.lit("allowlist"))
        .when(p("default_action") == "Deny", F.lit("default_deny"))
        .otherwise(F.lit("default_allow"))
    )
    r = r.withColumn("_gate", gate)
    auth = (
        F.when(tls_below(F.col("tls_version"), p("min_tls")), F.lit("tls"))
        .when((p("allow_shared_key") == F.lit(False)) & (F.col("auth_type") == "shared_key"), F.lit("shared_key"))
        .when((p("allow_anonymous") == F.lit(False)) & (F.col("auth_type") == "anonymous"), F.lit("anonymous"))
    )
    r = r.withColumn("_auth", auth)
    passed = F.col("_gate").isin(PASSING)
    reason = F.when(passed & F.col("_auth").isNotNull(), F.col("_auth")).otherwise(F.col("_gate"))
    allowed = F.when(F.col("_gate") == "no_policy", F.lit(None).cast("boolean")).otherwise(
        passed & F.col("_auth").isNull()
    )
    out = r.withColumn("reason", reason).withColumn("allowed", allowed).withColumnRenamed("p_kind", "kind")
    return out.drop("_gate", "_auth", "_has_policy", *[f"p_{c}" for c in POLICY_FIELDS if c != "kind"])


def verdict_summary(audited: DataFrame) -> DataFrame:
    """Requests per (store, reason), with those the log records as successful."""
    return audited.groupBy("store_id", "reason").agg(
        F.any_value("allowed").alias("allowed"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status_code") < 400, 1)).alias("logged_success"),
    )


def request_verdict_summary(audited: DataFrame) -> DataFrame:
    """Daily requests and clients per store kind and reason."""
    return audited.groupBy(F.to_date("ts").alias("day"), "kind", "reason").agg(
        F.any_value("allowed").alias("allowed"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("_ip").alias("clients"),
    )


def policy_breaches(audited: DataFrame) -> DataFrame:
    """Requests logged as successful that the policy should have refused."""
    f = audited.filter((F.col("allowed") == F.lit(False)) & (F.col("status_code") < 400))
    return f.select(
        "request_id", "ts", "store_id", F.col("_ip").alias("client_ip"), "operation", "auth_type", "reason",
        "status_code",
    )


def weak_tls_clients(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Clients that used a TLS version below their store's minimum."""
    pol = broadcast_if_small(policies.filter(F.col("min_tls").isNotNull()).select("store_id", "min_tls"))
    r = requests.select("request_id", "ts", "store_id", F.trim("client_ip").alias("client_ip"), "tls_version")
    r = one_per_request(r).join(pol, "store_id").filter(tls_below(F.col("tls_version"), F.col("min_tls")))
    return r.groupBy("store_id", "client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.array_sort(F.collect_set("tls_version")).alias("versions"),
        F.count(F.when(F.col("tls_version").isNull(), 1)).alias("unknown_version"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def request_bursts(requests: DataFrame, threshold: int = 50) -> DataFrame:
    """Clients sending more than ``threshold`` requests to one store in one clock minute."""
    r = requests.select("request_id", "ts", "store_id", F.trim("client_ip").alias("client_ip"), "operation")
    g = one_per_request(r).groupBy("store_id", "client_ip", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.array_sort(F.collect_set("operation")).alias("operations"),
    )
    return g.filter(F.col("requests") > threshold)


def distinct_clients_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per store and day (HyperLogLog++)."""
    return requests.groupBy("store_id", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct(F.trim("client_ip"), rsd).cast("double").alias("clients")
    )


INGEST_AUTH = ["identity", "shared_key", "sas", "anonymous"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``client_addr``, ``day`` and ``problem`` (first failing check, NULL when valid)."""
    r = requests.withColumn("client_ip", F.trim("client_ip")).withColumn("client_addr", ipv4_value("client_ip"))
    problem = (
        F.when(F.col("client_addr").isNull(), F.lit("bad_client_ip"))
        .when(~F.coalesce(F.col("auth_type").isin(INGEST_AUTH), F.lit(False)), F.lit("bad_auth_type"))
        .when(
            F.col("tls_version").isNotNull() & ~F.col("tls_version").rlike(r"^\d+\.\d+$"), F.lit("bad_tls_version")
        )
    )
    return r.withColumn("day", F.to_date("ts")).withColumn("problem", problem)
