"""Changes across inventory snapshot dates.

Maps are compared as sets of pairs through their sorted entries, so two
snapshots that list the same settings in another order are equal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lzaudit.landing_zone import POLICY_SETTING_PAIRS
from lzaudit.operators.inventory import snapshot_dates

STATE_COLUMNS = [
    "resource_id", "deployment_id", "kind", "name", "parent", "settings", "links", "first_seen", "last_seen",
    "deleted", "version",
]
STATE_SCHEMA = (
    "resource_id long, deployment_id long, kind string, name string, parent string, settings map<string,string>, "
    "links map<string,long>, first_seen date, last_seen date, deleted boolean, version int"
)


def map_key(m: str) -> Column:
    """A comparable form of a map: its entries sorted."""
    return F.array_sort(F.map_entries(F.col(m)))


def attributes() -> Column:
    return F.struct("kind", "name", "parent", map_key("settings").alias("s"), map_key("links").alias("l"))


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Resources added, removed, renamed, or with changed settings or links, per consecutive dates."""
    dates = snapshot_dates(snapshots)
    idx = F.array_position(dates, F.col("snapshot_date")).cast("int")
    s = snapshots.select(
        "snapshot_date", "resource_id", "deployment_id", "name", "parent",
        map_key("settings").alias("s"), map_key("links").alias("l"), idx.alias("_i"), F.size(dates).alias("_n"),
    )
    new = s.filter(F.col("_i") > 1).select(
        F.col("snapshot_date").alias("d1"), F.element_at(dates, F.col("_i") - 1).alias("n_d0"), "resource_id",
        *[F.col(c).alias(f"n_{c}") for c in ("deployment_id", "name", "parent", "s", "l")], F.lit(True).alias("_new"),
    )
    old = s.filter(F.col("_i") < F.col("_n")).select(
        F.element_at(dates, F.col("_i") + 1).alias("d1"), F.col("snapshot_date").alias("o_d0"), "resource_id",
        *[F.col(c).alias(f"o_{c}") for c in ("deployment_id", "name", "parent", "s", "l")], F.lit(True).alias("_old"),
    )
    j = new.join(old, ["d1", "resource_id"], "full_outer")
    both = F.col("_new").isNotNull() & F.col("_old").isNotNull()
    renamed = both & ((F.col("n_name") != F.col("o_name")) | (F.col("n_parent") != F.col("o_parent")))
    changes = F.array_compact(
        F.array(
            F.when(F.col("_old").isNull(), F.lit("added")),
            F.when(F.col("_new").isNull(), F.lit("removed")),
            F.when(renamed, F.lit("renamed")),
            F.when(both & (F.col("n_s") != F.col("o_s")), F.lit("settings_changed")),
            F.when(both & (F.col("n_l") != F.col("o_l")), F.lit("links_changed")),
        )
    )
    j = j.select("*", F.explode(changes).alias("change"))
    is_rename = F.col("change") == "renamed"
    return j.select(
        F.coalesce("n_d0", "o_d0").alias("d0"),
        "d1",
        "resource_id",
        F.coalesce("n_deployment_id", "o_deployment_id").alias("deployment_id"),
        "change",
        F.when(is_rename, F.concat_ws("|", "o_name", "o_parent")).alias("old_value"),
        F.when(is_rename, F.concat_ws("|", "n_name", "n_parent")).alias("new_value"),
    )


def settings_history(snapshots: DataFrame) -> DataFrame:
    """One row per version of each resource: a run of consecutive dates with equal attributes.

    The window is per resource, whose rows number at most the snapshot dates.
    """
    dates = snapshot_dates(snapshots)
    s = snapshots.select(
        "*", F.array_position(dates, F.col("snapshot_date")).cast("int").alias("_i"), attributes().alias("_a"),
        F.size(dates).alias("_n"),
    )
    w = Window.partitionBy("resource_id").orderBy("snapshot_date")
    new = (
        F.lag("_i").over(w).isNull()
        | (F.col("_i") != F.lag("_i").over(w) + 1)
        | (F.col("_a") != F.lag("_a").over(w))
    )
    s = s.withColumn("_new", new.cast("int"))
    s = s.withColumn("version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    g = s.groupBy("resource_id", "version").agg(
        F.min_by(F.struct("deployment_id", "kind", "name", "parent", "settings", "links"), F.col("snapshot_date")).alias("v"),
        F.min("snapshot_date").alias("valid_from"),
        F.max("_i").alias("_last"),
        F.max("_n").alias("_n"),
    )
    valid_to = F.when(F.col("_last") < F.col("_n"), F.element_at(dates, F.col("_last") + 1))
    return g.select(
        "resource_id", "version", "v.deployment_id", "v.kind", "v.name", "v.parent", "v.settings", "v.links",
        "valid_from", valid_to.alias("valid_to"),
    )


def merge_snapshots(current: DataFrame, rows: DataFrame, newest: dt.date) -> DataFrame:
    """Upsert snapshot rows into the current-state table, all their dates at once.

    New resources start at version 1, and each date on which the attributes differ
    from those last seen raises it. Resources absent on ``newest``, the last date of
    ``rows``, are marked deleted and keep their last attributes. ``rows`` holds one
    row per resource and date, all later than those merged into ``current``.
    The window is per resource, whose rows number at most the new dates and one.
    """
    own = ["deployment_id", "kind", "name", "parent", "settings", "links"]
    known = current.select("resource_id", *own, "first_seen", "last_seen", "version")
    day = F.col("snapshot_date")
    seen = known.unionByName(rows.select("resource_id", *own, day.alias("first_seen"), day.alias("last_seen"), F.lit(None).cast("int").alias("version")))
    before = F.lag(attributes()).over(Window.partitionBy("resource_id").orderBy("last_seen"))
    changed = F.coalesce(before != attributes(), F.lit(False)).cast("int")
    merged = seen.withColumn("changed", changed).groupBy("resource_id").agg(
        F.max_by(F.struct(*own), "last_seen").alias("last"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        (F.coalesce(F.max("version"), F.lit(1)) + F.sum("changed")).cast("int").alias("version"),
    )
    return merged.select(
        "resource_id", "last.*", "first_seen", "last_seen", (F.col("last_seen") < F.lit(newest)).alias("deleted"), "version"
    )


def policy_text() -> dict[str, Column]:
    """Each comparable policy field written as the inventory records it."""
    return {
        "default_action": F.col("default_action"),
        "bypass": F.col("bypass"),
        "min_tls": F.concat(F.lit("TLS"), F.regexp_replace("min_tls", r"\.", "_")),
        "allow_shared_key": F.lower(F.col("allow_shared_key").cast("string")),
        "allow_anonymous": F.lower(F.col("allow_anonymous").cast("string")),
        "public_network": F.lower(F.col("public_network").cast("string")),
    }


def policy_settings_mismatch(policies: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Store policy fields that disagree with the settings recorded in the inventory."""
    pairs: dict[str, list[Column]] = {}
    for kind, field, key in POLICY_SETTING_PAIRS:
        pairs.setdefault(kind, []).append(F.struct(F.lit(field).alias("field"), F.lit(key).alias("key")))
    pair_map = F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.array(*v))])
    values = F.create_map(*[x for k, v in policy_text().items() for x in (F.lit(k), v)])
    p = policies.select("store_id", "kind", values.alias("_vals"), F.explode(F.try_element_at(pair_map, F.col("kind"))).alias("pr"))
    p = p.select(
        "store_id", "kind", F.col("pr.field").alias("field"), F.col("pr.key").alias("_key"),
        F.try_element_at("_vals", F.col("pr.field")).alias("policy_value"),
    ).filter(F.col("policy_value").isNotNull())
    s = snapshots.select(F.col("resource_id").alias("store_id"), "snapshot_date", "settings")
    j = p.join(s, "store_id")
    has = F.coalesce(F.map_contains_key("settings", F.col("_key")), F.lit(False))
    rec = F.try_element_at("settings", F.col("_key"))
    j = j.filter(~has | ~F.coalesce(rec == F.col("policy_value"), F.lit(False)))
    return j.select("store_id", "snapshot_date", "field", "kind", "policy_value", F.when(has, rec).alias("recorded_value"))
