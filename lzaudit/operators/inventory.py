"""Inventory snapshots checked against the landing-zone templates.

Each valid deployment must contain nineteen resources whose kinds, names
and parents follow from its variables. Snapshots are matched against the
rendered templates, their settings against the baseline and their links
against the link rules. The templates, baseline and link rules are fixed
literal arrays expanded inside each row (``explode``), never a joined
table, so no step pairs rows beyond what it reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lzaudit.landing_zone import (
    BASELINE,
    DEFAULT_ENVIRONMENT,
    DEFAULT_LOCATION,
    DEFAULT_LOCATION_ABBR,
    ENVIRONMENTS,
    LINK_RULES,
    LOCATION_ABBRS,
    LOCATIONS,
    NETWORK_NAME,
    NETWORK_PARENT,
    TEMPLATES,
    render,
)

SNAPSHOT_KEY = ["snapshot_date", "resource_id"]
MATCH_KEY = ["snapshot_date", "deployment_id", "kind", "parent", "name"]


def one_per_snapshot_row(snapshots: DataFrame) -> DataFrame:
    """Keep one row per (snapshot_date, resource_id); repeated rows are copies."""
    return snapshots.dropDuplicates(SNAPSHOT_KEY)


def snapshot_dates(snapshots: DataFrame) -> Column:
    """Sorted distinct snapshot dates, as a scalar subquery (one small array)."""
    return snapshots.select(F.array_sort(F.collect_set("snapshot_date"))).scalar()


def with_defaults(deployments: DataFrame) -> DataFrame:
    """Replace omitted (NULL) variables with their defaults."""
    return (
        deployments.withColumn("environment", F.coalesce("environment", F.lit(DEFAULT_ENVIRONMENT)))
        .withColumn("location", F.coalesce("location", F.lit(DEFAULT_LOCATION)))
        .withColumn("location_abbr", F.coalesce("location_abbr", F.lit(DEFAULT_LOCATION_ABBR)))
    )


def validate_deployments(deployments: DataFrame) -> DataFrame:
    """Defaults applied, plus ``violations`` (in check order) and ``valid``.

    Matching is exact: case and spaces count. Bad rows are reported, never
    raised.
    """
    d = with_defaults(deployments)
    violations = F.array_compact(
        F.array(
            F.when(~F.col("environment").isin(ENVIRONMENTS), F.lit("bad_environment")),
            F.when(~F.col("location").isin(LOCATIONS), F.lit("bad_location")),
            F.when(~F.col("location_abbr").isin(LOCATION_ABBRS), F.lit("bad_location_abbr")),
        )
    )
    return d.withColumn("violations", violations).withColumn("valid", F.size("violations") == 0)


def _template_rows() -> Column:
    p, e, l, x = F.col("project_abbr"), F.col("environment"), F.col("location_abbr"), F.col("license_plate")
    names = {slot: render(name, p, e, l) for slot, _, name, _ in TEMPLATES}
    network = render(NETWORK_PARENT, p, e, l, x)
    rows = []
    for slot, kind, _, parent in TEMPLATES:
        if parent == 0:
            par = F.lit("")
        elif parent == "network":
            par = network
        else:
            par = names[parent]
        rows.append(F.struct(F.lit(slot).alias("slot"), F.lit(kind).alias("kind"), names[slot].alias("name"), par.alias("parent")))
    return F.array(*rows)


def render_expected_resources(deployments: DataFrame) -> DataFrame:
    """One row per (deployment_id, slot) of every valid deployment: kind, name, parent."""
    d = validate_deployments(deployments).filter("valid")
    t = d.select("deployment_id", F.explode(_template_rows()).alias("t"))
    return t.select("deployment_id", "t.slot", "t.kind", "t.name", "t.parent")


def reconcile_inventory(snapshots: DataFrame, deployments: DataFrame) -> DataFrame:
    """Snapshot rows marked present or unexpected, and templated rows missing.

    ``snapshots`` should hold one row per (snapshot_date, resource_id).
    Expected rows are rendered for every snapshot date; the match is a full
    outer equi-join on (date, deployment, kind, parent, name). Also carries
    each actual row's ``links`` for the link audit.
    """
    dates = snapshot_dates(snapshots)
    expected = render_expected_resources(deployments).withColumn("snapshot_date", F.explode(dates))
    actual = snapshots.select(*MATCH_KEY, "resource_id", "links")
    j = expected.join(actual, MATCH_KEY, "full_outer")
    status = (
        F.when(F.col("slot").isNotNull() & F.col("resource_id").isNotNull(), F.lit("present"))
        .when(F.col("resource_id").isNull(), F.lit("missing"))
        .otherwise(F.lit("unexpected"))
    )
    return j.select(
        "snapshot_date", "deployment_id", F.col("slot").cast("int").alias("slot"), "resource_id", "kind", "parent",
        "name", status.alias("status"), "links",
    )


def _baseline_map() -> Column:
    kinds: dict[str, list[Column]] = {}
    for kind, setting, expected in BASELINE:
        kinds.setdefault(kind, []).append(F.struct(F.lit(setting).alias("setting"), F.lit(expected).alias("expected")))
    args: list[Column] = []
    for kind, entries in kinds.items():
        args += [F.lit(kind), F.array(*entries)]
    return F.create_map(*args)


def audit_settings(snapshots: DataFrame) -> DataFrame:
    """Baseline settings that are absent or differ, one row per difference."""
    s = snapshots.select(
        "snapshot_date", "resource_id", "deployment_id", "kind", "settings",
        F.explode(F.try_element_at(_baseline_map(), F.col("kind"))).alias("b"),
    )
    has = F.coalesce(F.map_contains_key("settings", F.col("b.setting")), F.lit(False))
    actual = F.try_element_at("settings", F.col("b.setting"))
    status = F.when(~has, F.lit("absent")).when(~F.coalesce(actual == F.col("b.expected"), F.lit(False)), F.lit("changed"))
    s = s.select(
        "snapshot_date", "resource_id", "deployment_id", "kind", F.col("b.setting").alias("setting"),
        F.col("b.expected").alias("expected"), F.when(has, actual).alias("actual"), status.alias("status"),
    )
    return s.filter(F.col("status").isNotNull())


def _link_rules_map() -> Column:
    slots: dict[int, list[Column]] = {}
    for src, link, dst in LINK_RULES:
        slots.setdefault(src, []).append(F.struct(F.lit(link).alias("link"), F.lit(dst).alias("to_slot")))
    args: list[Column] = []
    for src, entries in slots.items():
        args += [F.lit(src), F.array(*entries)]
    return F.create_map(*args)


def audit_links(reconciled: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Link checks of present resources: absent, dangling, wrong_target or ok."""
    present = reconciled.filter(F.col("status") == "present")
    p = present.select(
        "snapshot_date", "deployment_id", "resource_id", "slot", "links",
        F.explode(F.try_element_at(_link_rules_map(), F.col("slot"))).alias("r"),
    )
    p = p.select(
        "snapshot_date", "deployment_id", "resource_id", "slot", F.col("r.link").alias("link"),
        F.col("r.to_slot").alias("to_slot"),
        F.coalesce(F.map_contains_key("links", F.col("r.link")), F.lit(False)).alias("_has"),
        F.try_element_at("links", F.col("r.link")).alias("target_id"),
    )
    exists = snapshots.select("snapshot_date", F.col("resource_id").alias("target_id"), F.lit(True).alias("_exists")).distinct()
    p = p.join(exists, ["snapshot_date", "target_id"], "left")
    slot_ids = present.groupBy("snapshot_date", "deployment_id", F.col("slot").alias("to_slot")).agg(
        F.collect_set("resource_id").alias("_ids")
    )
    p = p.join(slot_ids, ["snapshot_date", "deployment_id", "to_slot"], "left")
    status = (
        F.when(~F.col("_has"), F.lit("absent"))
        .when(F.col("_exists").isNull(), F.lit("dangling"))
        .when(~F.coalesce(F.array_contains("_ids", F.col("target_id")), F.lit(False)), F.lit("wrong_target"))
        .otherwise(F.lit("ok"))
    )
    return p.select("snapshot_date", "deployment_id", "resource_id", "slot", "link", "target_id", status.alias("status"))


def inventory_findings(
    validated: DataFrame, reconciled: DataFrame, settings: DataFrame, links: DataFrame
) -> DataFrame:
    """One findings table from the variable, presence, setting and link checks."""
    cols = ["deployment_id", "snapshot_date", "resource_id", "slot", "check_kind", "finding"]
    v = validated.select(
        "deployment_id", F.lit(None).cast("date").alias("snapshot_date"), F.lit(None).cast("long").alias("resource_id"),
        F.lit(None).cast("int").alias("slot"), F.lit("variables").alias("check_kind"), F.explode("violations").alias("finding"),
    )
    r = reconciled.filter(F.col("status") != "present").select(
        "deployment_id", "snapshot_date", "resource_id", "slot", F.lit("presence").alias("check_kind"),
        F.col("status").alias("finding"),
    )
    slots = reconciled.filter(F.col("status") == "present").select("snapshot_date", "resource_id", "slot")
    s = settings.join(slots, ["snapshot_date", "resource_id"], "left").select(
        "deployment_id", "snapshot_date", "resource_id", "slot", F.lit("setting").alias("check_kind"),
        F.concat_ws(":", "setting", "status").alias("finding"),
    )
    lk = links.filter(F.col("status") != "ok").select(
        "deployment_id", "snapshot_date", "resource_id", "slot", F.lit("link").alias("check_kind"),
        F.concat_ws(":", "link", "status").alias("finding"),
    )
    return v.select(*cols).unionByName(r.select(*cols)).unionByName(s.select(*cols)).unionByName(lk.select(*cols))


def compliance_scorecard(
    deployments: DataFrame, snapshots: DataFrame, validated: DataFrame, reconciled: DataFrame,
    settings: DataFrame, links: DataFrame,
) -> DataFrame:
    """Counts of each kind of finding per deployment and snapshot date."""
    key = ["deployment_id", "snapshot_date"]
    grid = validated.select("deployment_id", F.size("violations").cast("int").alias("variable_violations")).withColumn(
        "snapshot_date", F.explode(snapshot_dates(snapshots))
    )
    rc = reconciled.groupBy(*key).agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("present", "missing", "unexpected")]
    )
    st = settings.groupBy(*key).agg(
        F.count(F.when(F.col("status") == "changed", 1)).alias("settings_changed"),
        F.count(F.when(F.col("status") == "absent", 1)).alias("settings_absent"),
    )
    lb = links.filter(F.col("status") != "ok").groupBy(*key).agg(F.count(F.lit(1)).alias("links_bad"))
    j = grid.join(rc, key, "left").join(st, key, "left").join(lb, key, "left")
    counts = ["present", "missing", "unexpected", "settings_changed", "settings_absent", "links_bad"]
    for c in counts:
        j = j.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    bad = F.col("variable_violations") == 0
    for c in counts[1:]:
        bad = bad & (F.col(c) == 0)
    return j.select(*key, "variable_violations", *counts, bad.alias("compliant"))


def renamed_resources(reconciled: DataFrame) -> DataFrame:
    """Missing templated resources paired with their single likely replacement."""
    g = reconciled.filter(F.col("status").isin("missing", "unexpected")).groupBy(
        "snapshot_date", "deployment_id", "kind", "parent"
    ).agg(
        F.count(F.when(F.col("status") == "missing", 1)).alias("_m"),
        F.count(F.when(F.col("status") == "unexpected", 1)).alias("_u"),
        F.max(F.when(F.col("status") == "missing", F.struct("slot", "name"))).alias("_miss"),
        F.max(F.when(F.col("status") == "unexpected", F.struct("name", "resource_id"))).alias("_cand"),
    )
    g = g.filter((F.col("_m") == 1) & (F.col("_u") == 1))
    return g.select(
        "snapshot_date", "deployment_id", F.col("_miss.slot").alias("slot"), F.col("_miss.name").alias("expected_name"),
        F.col("_cand.name").alias("actual_name"), F.col("_cand.resource_id").alias("resource_id"),
    )


def resource_location_mismatch(snapshots: DataFrame, deployments: DataFrame) -> DataFrame:
    """Snapshot resources in a region other than their deployment's."""
    d = with_defaults(deployments).select("deployment_id", F.col("location").alias("expected_location"))
    j = snapshots.join(d, "deployment_id")
    j = j.filter(~F.coalesce(F.col("location") == F.col("expected_location"), F.lit(False)))
    return j.select("snapshot_date", "resource_id", "deployment_id", "kind", "name", "location", "expected_location")


def orphan_resources(snapshots: DataFrame, deployments: DataFrame, networks: DataFrame) -> DataFrame:
    """Resources whose recorded parent does not exist in the same snapshot."""
    s = snapshots.filter(F.col("parent") != "")
    net_names = deployments.select("deployment_id", "network_id").join(
        networks.select("network_id", F.concat_ws("/", "resource_group", "name").alias("_net")), "network_id"
    ).select("deployment_id", "_net")
    names = snapshots.select("snapshot_date", "deployment_id", F.col("name").alias("parent"), F.lit(True).alias("_named")).distinct()
    s = s.join(net_names, "deployment_id", "left").join(names, ["snapshot_date", "deployment_id", "parent"], "left")
    is_net = F.col("parent").contains("/")
    exists = F.when(is_net, F.coalesce(F.col("_net") == F.col("parent"), F.lit(False))).otherwise(F.col("_named").isNotNull())
    s = s.filter(~exists)
    return s.select("snapshot_date", "resource_id", "deployment_id", "kind", "name", "parent")


def deployment_network_check(deployments: DataFrame, validation: DataFrame, networks: DataFrame) -> DataFrame:
    """Whether each deployment's looked-up network exists and has a usable range."""
    d = with_defaults(deployments)
    v = validation.select("network_id", "usable", "shared_range", F.lit(True).alias("_known"))
    n = networks.select("network_id", F.col("name").alias("_name"))
    j = d.join(v, "network_id", "left").join(n, "network_id", "left")
    status = (
        F.when(F.col("network_id").isNull(), F.lit("no_network"))
        .when(F.col("_known").isNull(), F.lit("unknown_network"))
        .when(~F.col("usable"), F.lit("unusable_range"))
        .when(F.col("shared_range"), F.lit("shared_range"))
        .otherwise(F.lit("ok"))
    )
    expected = render(NETWORK_NAME, F.col("project_abbr"), F.col("environment"), F.col("location_abbr"), F.col("license_plate"))
    return j.select(
        "deployment_id", "network_id", status.alias("status"), expected.alias("expected_name"),
        F.when(F.col("_known").isNotNull(), F.coalesce(F.col("_name") == expected, F.lit(False))).alias("name_matches"),
    )
