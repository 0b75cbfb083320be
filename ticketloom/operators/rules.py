"""Effective-dated rules that override the built-in routing and SLA lookups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import first_match, map_lookup
from ticketloom.model import ROUTING, SLA_HOURS, Lookup
from ticketloom.operators.enrichment import route, with_created_time
from ticketloom.operators.joins import join_skewed


@dataclass(frozen=True)
class RuleTableSpec:
    """A rule table's join key (`matches`), value column (`target`), output column (`decides`) and fallback lookup."""

    matches: str
    target: str
    decides: str
    fallback: Lookup


TEAM_RULES = RuleTableSpec(
    matches="request_type",
    target="target_team",
    decides="support_team",
    fallback=ROUTING,
)
SLA_RULES = RuleTableSpec(
    matches="priority", target="target_hours", decides="sla_hours", fallback=SLA_HOURS
)


def with_valid_until(rules: DataFrame, spec: RuleTableSpec) -> DataFrame:
    """Add `valid_until`, the `valid_from` of the next rule for the same key (null for the latest rule).

    Ties on `valid_from` go to the highest `rule_id`; the other rules get an empty validity period.
    """
    version_window = Window.partitionBy(spec.matches).orderBy("valid_from", "rule_id")
    return rules.withColumn("valid_until", F.lead("valid_from").over(version_window))


def apply_rules(tickets: DataFrame, rules: DataFrame, spec: RuleTableSpec) -> DataFrame:
    """Set each ticket's team or SLA, and its `rule_id`, from the rule in effect at its `created_time`.

    If no rule matches, the built-in lookup is used and `rule_id` is null. Validity periods never overlap,
    so the point-in-time join returns one row per ticket and needs no deduplication.
    """
    periods = with_valid_until(rules, spec).select(
        spec.matches, F.struct("*").alias("_rule")
    )
    rule = F.col("_rule")
    created_time = F.col("created_time")
    is_effective = (rule["valid_from"] <= created_time) & (
        rule["valid_until"].isNull() | (created_time < rule["valid_until"])
    )
    resolved_value = F.coalesce(
        rule[spec.target], map_lookup(spec.fallback, spec.matches)
    )
    return (
        join_skewed(tickets, periods, [spec.matches], "left", also=is_effective)
        .withColumns({"rule_id": rule["rule_id"], spec.decides: resolved_value})
        .drop("_rule")
    )


def audit_rules(tickets: DataFrame, rules: DataFrame, spec: RuleTableSpec) -> DataFrame:
    """Return each rule with its validity period, the number of ticket rows it applies to (`n_rows`) and `status`.

    A rule is `applied` if it matches any ticket. If superseded by a rule with the same `valid_from`, it is
    `duplicate` (same target) or `overruled` (different target). Otherwise it is `unused`.
    """
    usage_counts = (
        apply_rules(with_created_time(tickets), rules, spec).groupBy("rule_id").count()
    )
    same_start_window = Window.partitionBy(spec.matches, "valid_from")
    never_effective = F.col("valid_until") == F.col("valid_from")
    status_conditions = {
        "applied": F.col("count").isNotNull(),
        "duplicate": never_effective
        & (
            F.col(spec.target)
            == F.max_by(spec.target, "rule_id").over(same_start_window)
        ),
        "overruled": never_effective,
    }
    return (
        with_valid_until(rules, spec)
        .join(usage_counts, "rule_id", "left")
        .select(
            F.lit(spec.decides).alias("decides"),
            "rule_id",
            F.col(spec.matches).alias("matched_value"),
            F.col(spec.target).cast("string").alias("target"),
            "valid_from",
            "valid_until",
            F.zeroifnull("count").alias("n_rows"),
            first_match(status_conditions, otherwise="unused").alias("status"),
        )
    )


def compute_change_impact(
    tickets: DataFrame, routing_rules: DataFrame, sla_rules: DataFrame
) -> DataFrame:
    """Summarize the team reassignments and SLA changes that applying the latest rules would cause."""

    def get_latest_rules(rules: DataFrame, spec: RuleTableSpec) -> DataFrame:
        latest_target = F.max_by(spec.target, F.struct("valid_from", "rule_id"))
        return rules.groupBy(spec.matches).agg(latest_target.alias(spec.target))

    row_count = F.col("count")
    sla_delta = F.zeroifnull(F.col("target_hours").cast("bigint") - F.col("sla_hours"))
    return (
        route(tickets.groupBy("request_type", "priority").count())
        .join(get_latest_rules(routing_rules, TEAM_RULES), "request_type", "left")
        .join(get_latest_rules(sla_rules, SLA_RULES), "priority", "left")
        .groupBy(
            F.col("support_team").alias("old_team"),
            F.coalesce("target_team", "support_team").alias("new_team"),
        )
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(sla_delta < 0, row_count).otherwise(0)).alias("n_tighter"),
            F.sum(F.when(sla_delta > 0, row_count).otherwise(0)).alias("n_looser"),
            F.sum(sla_delta * row_count).alias("hours_change"),
        )
    )
