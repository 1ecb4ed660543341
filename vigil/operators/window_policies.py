"""Window policies: alerts on aggregates over each event's recent past.

A policy names a filter, the columns to group by, a window such as ``5 minutes``, an
aggregate and a threshold.  Its versions rule one after another.  Policies are a small
table that people write, so they are read on the driver and compiled into expressions;
the events are passed over once for all of them.
"""

from __future__ import annotations

import json
import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import expressions
from vigil.operators.alerts import APPLICATION_COLUMNS
from vigil.operators.ordered import micros, sliding_time_aggregate
from vigil.session import without_ansi

EVENT_COLUMNS = {
    "hdfsAuditLog": APPLICATION_COLUMNS["hdfsAuditLog"],
    "securityLog": {"event_ts": "timestamp", "user": "string", "allowed": "boolean"},
    "gcLog": APPLICATION_COLUMNS["gcLog"],
}
COMPARISONS = {">=": operator.ge, ">": operator.gt, "<=": operator.le, "<": operator.lt,
               "=": operator.eq, "==": operator.eq, "!=": operator.ne, "<>": operator.ne}
AGGREGATES = ("count", "sum", "avg", "min", "max")
COUNTED = ("site string, policy_id string, version int, since int, application string, grouped array<string>, "
           "event_id string, event_ts timestamp, value double, unit string")
# What a restart of the window depends on.
COMPARED = ("enabled", "deleted", "policy_def", "dedupe_def", "notification_def")


@dataclass(frozen=True)
class Rule:
    """One version of a window policy and the time it rules, in microseconds.

    ``since`` is the version at which the window last started empty.
    """

    site: str
    policy_id: str
    version: int
    since: int
    application: str
    filter: str
    group_by: tuple[str, ...]
    window_us: int
    aggregate: str
    field: str | None
    op: str
    threshold: float
    start: int | None = None
    end: int | None = None


def _definition(spark: SparkSession, application: str, text: str | None) -> dict | None:
    """The parts of a policy definition, or None if it can't run on the application's events."""
    columns = EVENT_COLUMNS.get(application)
    try:
        spec = json.loads(text or "")
        size, unit = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", spec["window"]).groups()
        group_by = tuple(c.lower() for c in spec.get("groupBy") or ())
        field = spec.get("field")
        found = {"filter": spec.get("filter", "true"), "group_by": group_by, "window_us": micros(int(size), unit),
                 "aggregate": spec["aggregate"], "field": field and field.lower(), "op": spec["op"],
                 "threshold": float(spec["threshold"])}
    except (ValueError, KeyError, TypeError, AttributeError):
        return None
    named = [*group_by, *([found["field"]] if field else [])]
    sound = (columns and found["aggregate"] in AGGREGATES and found["op"] in COMPARISONS and found["window_us"] > 0
             and (field or found["aggregate"] == "count") and all(c in columns for c in named)
             and (found["aggregate"] == "count" or columns[found["field"]] in ("double", "long", "int"))
             and expressions.fault(spark, columns, found["filter"]) is None)
    return found if sound else None


def rules(spark: SparkSession, policies: DataFrame, by_version: bool = False) -> list[Rule]:
    """Rules of the valid window policies that are enabled and not deleted.

    The highest version of a policy rules all events.  With ``by_version``, each version
    rules from its ``modified_at`` to the next one's.  Where a version changes what the policy
    does, or turns it on or off, its window starts empty.
    """
    micro = F.unix_micros("modified_at").alias("at")
    rows = policies.where("policy_type = 'window'").select(
        "site", "policy_id", "version", "application", micro, *COMPARED).collect()
    histories: dict[tuple, list] = {}
    for r in sorted(rows, key=lambda r: (r["at"], r["version"]) if by_version else (r["version"],)):
        histories.setdefault((r["site"], r["policy_id"]), []).append(r)
    found = []
    for history in histories.values():
        since = None
        for k, r in enumerate(history):
            if not k or any(r[c] != history[k - 1][c] for c in COMPARED):
                since = r["version"]
            if not by_version and k < len(history) - 1 or not r["enabled"] or r["deleted"]:
                continue
            spec = _definition(spark, r["application"], r["policy_def"])
            if spec:
                end = history[k + 1]["at"] if by_version and k < len(history) - 1 else None
                found.append(Rule(r["site"], r["policy_id"], r["version"], since, r["application"], **spec,
                                  start=r["at"] if by_version else None, end=end))
    return found


def counted_events(events: DataFrame, ruling: list[Rule], application: str, event_id: F.Column) -> DataFrame:
    """One row for each event and policy that counts it, with the policy's group and field.

    The events' column ``unit`` stays, if they have one.
    """
    expressions.register_functions(events.sparkSession)
    us = F.unix_micros("event_ts")
    unit = F.col("unit") if "unit" in events.columns else F.lit(None).cast("string").alias("unit")
    hits = []
    for r in (r for r in ruling if r.application == application):
        test = (F.col("site") == r.site) & F.coalesce(F.expr(r.filter), F.lit(False))
        test = test if r.start is None else test & (us >= r.start)
        test = test if r.end is None else test & (us < r.end)
        value = F.col(r.field) if r.field else F.lit(1)
        value = F.when(value.isNotNull(), 1.0) if r.aggregate == "count" else value.cast("double")
        group = F.array(*[F.col(c).cast("string") for c in r.group_by]).cast("array<string>")
        hits.append(F.when(test, F.struct(
            F.lit(r.policy_id).alias("policy_id"), F.lit(r.version).alias("version"), F.lit(r.since).alias("since"),
            F.lit(application).alias("application"), group.alias("grouped"), value.alias("value"))))
    if not hits:
        return events.sparkSession.createDataFrame([], COUNTED)
    with without_ansi(events.sparkSession):
        found = events.where("event_ts is not null").select(
            "site", event_id.alias("event_id"), "event_ts", unit, F.array_compact(F.array(*hits)).alias("hits"))
        found = found.withColumn("hit", F.explode("hits"))
    return found.select("site", "hit.policy_id", "hit.version", "hit.since", "hit.application", "hit.grouped",
                        "event_id", "event_ts", "hit.value", "unit")


def over_threshold(counted: DataFrame, ruling: list[Rule]) -> DataFrame:
    """The counted events at which the aggregate over the window meets the threshold.

    ``value`` becomes the aggregate.  Policies with the same kind of window are counted
    together; a busy group is split by time.
    """
    kinds: dict[tuple, list[Rule]] = {}
    for r in ruling:
        kinds.setdefault((r.window_us, r.aggregate), []).append(r)
    parts = []
    for (window_us, aggregate), members in kinds.items():
        own = [(F.col("site") == r.site) & (F.col("policy_id") == r.policy_id) & (F.col("version") == r.version)
               for r in members]
        rows = counted.where(reduce(operator.or_, own))
        found = sliding_time_aggregate(rows, ["site", "policy_id", "since", "grouped"], "event_ts", window_us,
                                       "sum" if aggregate == "count" else aggregate, "value", "found")
        if aggregate == "count":
            found = found.withColumn("found", F.coalesce("found", F.lit(0.0)))
        met = [mine & COMPARISONS[r.op](F.col("found"), F.lit(r.threshold)) for mine, r in zip(own, members)]
        parts.append(found.where(reduce(operator.or_, met)).withColumn("value", F.col("found")).drop("found"))
    return reduce(DataFrame.unionByName, parts) if parts else counted.limit(0)
