"""Enrichment of events with network zones and sensitivity labels.

Spark broadcasts the zone map where its size in bytes allows it.  The rule catalog
is compiled into one expression with literal patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import found_in, full_match

def enrich_zone(events: DataFrame, zones: DataFrame, host_col: str = "host",
                out: str = "security_zone") -> DataFrame:
    """Left join on the exact address; 'NA' when unmatched or the zone is null.

    Every event appears once: the zone map has one row per address.
    """
    z = zones.select(F.col("iphost").alias("__iphost"),
                     F.col("security_zone").alias("__zone")).dropDuplicates(["__iphost"])
    j = events.join(z, events[host_col] == z["__iphost"], "left")
    return j.withColumn(out, F.coalesce(F.col("__zone"), F.lit("NA"))).drop("__iphost", "__zone")


def ordered_rules(rules: DataFrame, kind: str) -> DataFrame:
    """Rules of one kind in matching order: priority (null last), pattern, id."""
    return rules.where(F.col("kind") == kind).select(
        "site", "pattern", "sensitivity_type", "priority", "rule_id")


def _rule_sort_key(r) -> tuple:
    return (r["priority"] is None, r["priority"] if r["priority"] is not None else 0,
            r["pattern"], r["rule_id"])


def label_by_rules(events: DataFrame, rules: DataFrame, kind: str, value: Column,
                   mode: str = "full", out: str = "sensitivity_type",
                   default: str | None = "NA", site_col: str = "site") -> DataFrame:
    """Label each row with the type of the first rule of its site that matches.

    ``mode`` 'full': the pattern must match the whole value; 'find': it may
    match anywhere.  Both ignore case, and the value is always literal text.
    The catalog becomes one CASE expression with literal patterns, compiled once
    per task.
    """
    test = full_match if mode == "full" else found_in
    cases = F
    for rule in sorted(ordered_rules(rules, kind).collect(), key=_rule_sort_key):
        hit = (F.col(site_col) == F.lit(rule["site"])) & test(value, rule["pattern"], ignore_case=True)
        cases = cases.when(hit, F.lit(rule["sensitivity_type"]))
    label = F.lit(default).cast("string")
    if cases is not F:
        label = cases.otherwise(label)
    return events.withColumn(out, label)
