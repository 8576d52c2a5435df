"""Security rules found on each group, compared with the landing zone's rule set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lzaudit.landing_zone import BASTION_NSG_SLOT, BASTION_RULES, NSG_SLOTS

PLACE = ["snapshot_date", "nsg_id", "direction", "priority"]
FIELDS = ["access", "protocol", "source", "destination", "source_ports", "ports"]


def _port_set(ports: Column) -> Column:
    return F.array_sort(F.array_distinct(ports))


def _rule_set() -> Column:
    return F.array(*(
        F.struct(
            F.lit(direction).alias("direction"), F.lit(priority).alias("priority"),
            F.struct(
                *(F.lit(v).alias(f) for f, v in zip(FIELDS, (access, protocol, source, destination, source_ports))),
                _port_set(F.array(*map(F.lit, ports))).alias("ports"),
            ).alias("wanted"),
        )
        for priority, direction, access, protocol, source, destination, source_ports, ports in BASTION_RULES
    ))


def nsg_rule_drift(deployed: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Missing, changed and extra rules per security group and snapshot date.

    Rules pair on direction and priority; their names don't matter, and ports
    are compared as sets. ``fields`` lists what differs in a changed rule.
    Groups that are no present resource of a template have neither slot nor
    deployment, and all their rules are extra.
    """
    groups = reconciled.filter((F.col("status") == "present") & F.col("slot").isin(NSG_SLOTS)).select(
        "snapshot_date", F.col("resource_id").alias("nsg_id"), "deployment_id", "slot"
    )
    wanted = groups.filter(F.col("slot") == BASTION_NSG_SLOT).select("snapshot_date", "nsg_id", F.inline(_rule_set()))
    ports = F.coalesce("destination_port_ranges", F.when(F.col("destination_port_range").isNotNull(), F.array("destination_port_range")))
    found = deployed.dropDuplicates(["snapshot_date", "nsg_id", "name"]).select(
        *PLACE, "name",
        F.struct(
            "access", "protocol", F.col("source_address_prefix").alias("source"),
            F.col("destination_address_prefix").alias("destination"), F.col("source_port_range").alias("source_ports"),
            _port_set(ports).alias("ports"),
        ).alias("found"),
    )
    differ = F.concat_ws(",", *(F.when(~F.col(f"found.{f}").eqNullSafe(F.col(f"wanted.{f}")), F.lit(f)) for f in FIELDS))
    status = (
        F.when(F.col("found").isNull(), F.lit("missing")).when(F.col("wanted").isNull(), F.lit("extra"))
        .when(differ != "", F.lit("changed"))
    )
    drift = wanted.join(found, PLACE, "full_outer").withColumn("status", status).filter(F.col("status").isNotNull())
    return drift.join(groups, ["snapshot_date", "nsg_id"], "left").select(
        "snapshot_date", "deployment_id", "nsg_id", "slot", "direction", "priority", "name", "status",
        F.when(F.col("status") == "changed", differ).alias("fields"),
    )
