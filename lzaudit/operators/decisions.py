"""What the platform did with each flow, compared with what the rule table says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPUTED = ["nsg", "direction", "priority", "rule_name", "verdict"]


def rule_decision_drift(verdicts: DataFrame, decisions: DataFrame, rules: DataFrame) -> DataFrame:
    """Flows per combination of computed verdict and logged decision, and how the two agree.

    ``verdicts`` has flow_id and the ``COMPUTED`` columns of every flow record,
    ``decisions`` what was logged. Both are cut to these columns and hashed by
    flow_id once, which removes copies and joins them; all else works on the few
    combinations that occur.

    ``status`` is the first that applies: not_logged, unattributed (the flow is in
    no subnet), decision (the verdict was not carried out), rule (another rule than
    the computed one decided, or one of the group's rules where none matches), or
    same. A fallback rule of the platform may do anything with a flow that no rule
    matches.
    """
    computed = verdicts.select("flow_id", *COMPUTED).dropDuplicates(["flow_id"])
    logged = decisions.select("flow_id", "decision", F.col("rule_name").alias("logged_rule"), F.lit(True).alias("_logged")).dropDuplicates(["flow_id"])
    found = computed.join(logged, "flow_id", "left").groupBy(*COMPUTED, "decision", "logged_rule", "_logged").agg(F.count("*").alias("flows"))
    known = rules.select(F.col("nsg").alias("_nsg"), F.col("name").alias("_name"), F.lit(True).alias("_known")).distinct()
    found = found.join(known, (F.col("nsg") == F.col("_nsg")) & (F.col("logged_rule") == F.col("_name")), "left")
    matched = F.col("priority").isNotNull()
    other_rule = F.when(matched, F.col("logged_rule") != F.col("rule_name")).otherwise(F.col("_known"))
    status = (
        F.when(F.col("_logged").isNull(), "not_logged")
        .when(F.col("verdict") == "Unattributed", "unattributed")
        .when(F.col("verdict").isin("Allow", "Deny") & ~F.col("decision").eqNullSafe(F.col("verdict")), "decision")
        .when(F.coalesce(other_rule, F.lit(False)), "rule")
        .otherwise("same")
    )
    return found.select(*COMPUTED, "decision", "logged_rule", status.alias("status"), "flows")
