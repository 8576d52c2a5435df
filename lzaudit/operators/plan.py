"""The work that would bring each landing zone to its declared state, in order."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lzaudit.landing_zone import LINK_RULES, TEMPLATES


def stages() -> dict[int, int]:
    """Each slot's place in the order of work: one more than the highest among its parent and the slots it links to."""
    needs = {slot: {parent} - {0, "network"} for slot, _, _, parent in TEMPLATES}
    for slot, _, target in LINK_RULES:
        needs[slot].add(target)

    @cache
    def stage(slot: int) -> int:
        return 1 + max(map(stage, needs[slot]), default=0)

    return {slot: stage(slot) for slot in needs}


def landing_zone_plan(reconciled: DataFrame, settings: DataFrame, links: DataFrame) -> DataFrame:
    """Resources to create, and those to update with the number of changes, each with its stage.

    All three inputs hold one snapshot date: the reconciled inventory, settings that
    differ from the baseline, and link checks. A zone that equals its templates has
    no row. Unexpected resources are left alone.
    """
    changes = settings.select("resource_id").unionAll(links.filter("status != 'ok'").select("resource_id"))
    changes = changes.groupBy("resource_id").agg(F.count("*").alias("changes"))
    planned = reconciled.filter("status in ('missing', 'present')").join(changes, "resource_id", "left")
    planned = planned.filter("status = 'missing' or changes > 0")
    stage = F.create_map(*(F.lit(x) for pair in stages().items() for x in pair))
    return planned.select(
        "deployment_id", "slot", "resource_id", "kind", "name",
        F.when(F.col("status") == "missing", "create").otherwise("update").alias("action"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"), stage[F.col("slot")].alias("stage"),
    )
