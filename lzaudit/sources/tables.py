"""Declared schemas of the estate tables, and batch and stream readers.

Schemas are declared, never inferred, so a malformed file fails fast and a
stream can start before any file exists. A data set is a folder holding one
``<table>.parquet`` (a file or a folder of files) per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, B, TS, D = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "deployments": _schema(
        ("deployment_id", L), ("project_abbr", S), ("license_plate", S), ("environment", S),
        ("location", S), ("location_abbr", S), ("subscription_id", S), ("tenant_id", S),
        ("network_id", L), ("tags", MapType(S, S)), ("submitted_at", TS),
    ),
    "networks": _schema(
        ("network_id", L), ("name", S), ("resource_group", S), ("address_space", ArrayType(S)),
        ("location", S), ("updated_at", TS),
    ),
    "flow_logs": _schema(
        ("flow_id", L), ("ts", TS), ("network_id", L), ("direction", S), ("protocol", S),
        ("src_ip", S), ("src_port", I), ("dst_ip", S), ("dst_port", I), ("flow_state", S),
        ("packets", L), ("bytes", L), ("received_at", TS),
    ),
    "security_rules": _schema(
        ("nsg", S), ("name", S), ("priority", I), ("direction", S), ("access", S), ("protocol", S),
        ("source_address_prefix", S), ("destination_address_prefix", S), ("source_port_range", S),
        ("destination_port_range", S), ("destination_port_ranges", ArrayType(S)),
    ),
    "service_tags": _schema(("tag", S), ("cidr", S)),
    "store_policies": _schema(
        ("store_id", L), ("deployment_id", L), ("kind", S), ("store_name", S),
        ("private_endpoint", B), ("public_network", B), ("bypass", S), ("default_action", S),
        ("min_tls", S), ("allow_shared_key", B), ("allow_anonymous", B), ("updated_at", TS),
    ),
    "firewall_edits": _schema(
        ("edit_id", L), ("ts", TS), ("store_id", L), ("ip", S), ("action", S), ("actor", S),
    ),
    "store_requests": _schema(
        ("request_id", L), ("ts", TS), ("store_id", L), ("client_ip", S),
        ("via_private_endpoint", B), ("trusted_service", B), ("tls_version", S), ("auth_type", S),
        ("operation", S), ("status_code", I), ("user_agent", S),
    ),
    "activity_log": _schema(
        ("activity_id", L), ("ts", TS), ("scope", S), ("operation", S), ("lock_name", S),
        ("lock_type", S), ("target", S), ("status", S), ("caller", S), ("correlation_id", S),
    ),
    "sign_ins": _schema(
        ("sign_in_id", L), ("ts", TS), ("account_type", S), ("account_name", S), ("object_id", S),
        ("scope", S), ("required_role", S),
    ),
    "role_grants": _schema(
        ("assignment_id", S), ("principal_id", S), ("principal_type", S), ("role_name", S),
        ("scope", S), ("created_at", TS),
    ),
    "resource_snapshots": _schema(
        ("snapshot_date", D), ("resource_id", L), ("deployment_id", L), ("kind", S), ("name", S),
        ("parent", S), ("location", S), ("settings", MapType(S, S)), ("links", MapType(S, L)),
        ("captured_at", TS),
    ),
    "deployed_rules": _schema(
        ("snapshot_date", D), ("nsg_id", L), ("name", S), ("priority", I), ("direction", S), ("access", S),
        ("protocol", S), ("source_address_prefix", S), ("destination_address_prefix", S), ("source_port_range", S),
        ("destination_port_range", S), ("destination_port_ranges", ArrayType(S)),
    ),
    "flow_decisions": _schema(("flow_id", L), ("decision", S), ("rule_name", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Glob that a file stream source accepts for a file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class Estate:
    """The tables of one data set folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
