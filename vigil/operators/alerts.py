"""Alert policies: validation, evaluation, rendering, routing and suppression.

Policy definitions are a small table that people write, so they are read on the
driver and compiled into Spark expressions.  All stateless policies of a
stream are then evaluated in one pass over the events: each policy becomes a
``when(site = s AND expr, policy)`` entry of an array that is exploded, so no
join between events and policies is needed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import expressions, sequential
from vigil.session import without_ansi

# Event columns a policy of each application may name (case-insensitive).
APPLICATION_COLUMNS: dict[str, dict[str, str]] = {
    "hdfsAuditLog": {"event_ts": "timestamp", "user": "string", "host": "string",
                     "cmd": "string", "src": "string", "dst": "string",
                     "allowed": "boolean", "sensitivity_type": "string",
                     "security_zone": "string"},
    "hbaseSecurityLog": {"event_ts": "timestamp", "user": "string", "host": "string",
                         "request": "string", "status": "string", "scope": "string",
                         "action": "string", "sensitivity_type": "string"},
    "hiveQueryLog": {"event_ts": "timestamp", "user": "string", "command": "string",
                     "resource": "string", "sensitivity_type": "string"},
    "gcLog": {"event_ts": "timestamp", "host": "string", "event_type": "string",
              "paused_gc_time_sec": "double", "perm_area_gc": "boolean"},
    "hadoopJmxMetric": {"collected_at": "timestamp", "host": "string", "metric": "string",
                        "value": "double"},
}

DEDUPE_SCHEMA = "struct<alertDedupIntervalMin:int, emailDedupIntervalMin:int, fields:array<string>>"
CHANNELS_SCHEMA = "array<struct<channel:string, topic:string, recipients:string>>"


def current_policies(policies: DataFrame) -> DataFrame:
    """The highest version of each (site, policy_id), with a ``live`` flag."""
    w = Window.partitionBy("site", "policy_id").orderBy(F.desc("version"))
    cur = policies.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")
    return cur.withColumn("live", F.col("enabled") & ~F.col("deleted"))


def policies_as_of(policies: DataFrame, at) -> DataFrame:
    """Snapshot at time ``at``: the highest version modified by then, unless deleted."""
    w = Window.partitionBy("site", "policy_id").orderBy(F.desc("version"))
    snap = policies.where(F.col("modified_at") <= F.lit(at)) \
        .withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")
    return snap.where(~F.col("deleted"))


@dataclass
class Verdict:
    valid: bool
    reason: str | None
    expression: str | None


def check_expression(spark: SparkSession, application: str, policy_def: str | None) -> Verdict:
    """Whether a filter policy's definition holds an expression that can run."""
    cols = APPLICATION_COLUMNS.get(application)
    if cols is None:
        return Verdict(False, f"unknown application {application!r}", None)
    try:
        spec = json.loads(policy_def) if policy_def else None
    except ValueError as e:
        return Verdict(False, f"policy definition is not JSON: {e}", None)
    expr = spec.get("expression") if isinstance(spec, dict) else None
    reason = expressions.fault(spark, cols, expr)
    return Verdict(reason is None, reason, expr)


def validate_policies(spark: SparkSession, policies: DataFrame) -> DataFrame:
    """One row per current filter policy: valid flag and reason when invalid."""
    cur = current_policies(policies).where(F.col("policy_type") == "filter") \
        .select("site", "policy_id", "version", "application", "policy_def", "live")
    out = []
    for r in cur.collect():
        v = check_expression(spark, r["application"], r["policy_def"])
        out.append((r["site"], r["policy_id"], r["version"], r["application"], v.valid,
                    v.reason, v.expression, r["live"]))
    schema = ("site string, policy_id string, version int, application string, "
              "valid boolean, reason string, expression string, live boolean")
    return spark.createDataFrame(out, schema)


def live_filter_policies(spark: SparkSession, policies: DataFrame, application: str) -> list:
    """Live and valid filter policies of one application, as driver-side rows."""
    v = validate_policies(spark, policies)
    cur = current_policies(policies).select("site", "policy_id", "alert_executor_id")
    rows = v.where(F.col("valid") & F.col("live") & (F.col("application") == application)) \
        .join(cur, ["site", "policy_id"]).orderBy("site", "policy_id").collect()
    return rows


def evaluate(events: DataFrame, rows: list, application: str) -> DataFrame:
    """One row per (policy, event) of the same site whose expression is true.

    Adds ``policy_id``, ``application`` and ``alert_executor_id``.  Null and
    false both mean no match, and so does a comparison of text that isn't a number
    with a number.
    """
    hit_type = "struct<policy_id:string, application:string, alert_executor_id:string>"
    expressions.register_functions(events.sparkSession)
    hits = [F.when((F.col("site") == F.lit(r["site"]))
                   & F.coalesce(F.expr(r["expression"]), F.lit(False)),
                   F.struct(F.lit(r["policy_id"]).alias("policy_id"),
                            F.lit(application).alias("application"),
                            F.lit(r["alert_executor_id"]).alias("alert_executor_id")))
            for r in rows]
    arr = F.array_compact(F.array(*hits)) if hits else F.array().cast(f"array<{hit_type}>")
    with without_ansi(events.sparkSession):
        # Spark takes the text functions in a projection, but not in a generator.
        out = events.withColumn("__hits", arr).withColumn("__hit", F.explode("__hits")).drop("__hits")
    return out.select("*", "__hit.*").drop("__hit")


def render(matches: DataFrame, context: dict[str, F.Column], ts: str = "event_ts",
           subject: str = "user") -> DataFrame:
    """Alert rows: a context map of the given attributes as text (nulls left
    out), ``ts`` and a message naming the policy and the subject."""
    kv = []
    for k, c in context.items():
        kv += [F.lit(k), c.cast("string")]
    ctx = F.map_filter(F.create_map(*kv), lambda k, v: v.isNotNull())
    msg = F.format_string("Policy %s matched %s for %s %s", F.col("policy_id"),
                          F.coalesce(F.col("cmd") if "cmd" in matches.columns else F.lit(""),
                                     F.lit("")),
                          F.lit(subject), F.coalesce(F.col(subject).cast("string"), F.lit("")))
    return matches.withColumn("context", ctx).withColumn("ts", F.col(ts)) \
        .withColumn("message", msg)


def with_dedupe_settings(alerts: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each alert to its current policy's dedup interval and fields."""
    cur = current_policies(policies).select(
        F.col("site").alias("__ps"), F.col("policy_id").alias("__pp"),
        F.from_json("dedupe_def", DEDUPE_SCHEMA).alias("__dd"))
    j = alerts.join(cur, (alerts["site"] == cur["__ps"]) & (alerts["policy_id"] == cur["__pp"]),
                    "left")
    return j.withColumn("__interval", F.col("__dd.alertDedupIntervalMin")) \
        .withColumn("__fields", F.col("__dd.fields")).drop("__ps", "__pp", "__dd")


def suppress_alerts(alerts: DataFrame, policies: DataFrame) -> DataFrame:
    """Alerts emitted by duplicate suppression (see the policies' dedupe_def).

    Key: site, policy and the context values of the policy's dedup fields
    (missing equals null).  ``alerts`` needs alert_id, site, policy_id, ts
    and context.
    """
    d = with_dedupe_settings(alerts, policies)
    d = d.withColumn("__dkey", F.transform(
        F.coalesce("__fields", F.array().cast("array<string>")),
        lambda f: F.try_element_at(F.col("context"), f)))
    out = sequential.suppress_duplicates(d, ["site", "policy_id", "__dkey"], "ts",
                                         ["ts", "alert_id"], "__interval")
    return out.drop("__interval", "__fields", "__dkey")


def policy_channels(policies: DataFrame) -> DataFrame:
    """Distinct notification channels of each current policy, with targets."""
    cur = current_policies(policies).select(
        "site", "policy_id", F.explode(F.from_json("notification_def", CHANNELS_SCHEMA)).alias("c"))
    ch = cur.select("site", "policy_id", F.col("c.channel").alias("channel"),
                    F.when(F.col("c.channel") == "kafka", F.col("c.topic"))
                    .when(F.col("c.channel") == "email", F.col("c.recipients")).alias("target"))
    return ch.where(F.col("channel").isNotNull()).groupBy("site", "policy_id", "channel") \
        .agg(F.min("target").alias("target"))


def route(alerts: DataFrame, policies: DataFrame) -> DataFrame:
    """One outbox row per (alert, channel); alerts without a policy go to 'store'."""
    per_policy = policies_channels_lists(policies)
    j = alerts.join(per_policy, ["site", "policy_id"], "left")
    store_only = F.array(F.struct(F.lit("store").alias("channel"),
                                  F.lit(None).cast("string").alias("target")))
    chans = F.coalesce(F.col("__channels"), store_only)
    return j.withColumn("__c", F.explode(chans)).select(
        *alerts.columns, F.col("__c.channel").alias("channel"), F.col("__c.target").alias("target"))


def policies_channels_lists(policies: DataFrame) -> DataFrame:
    """Channels of every current policy; one that names none has an empty list."""
    lists = policy_channels(policies).groupBy("site", "policy_id").agg(
        F.collect_list(F.struct("channel", "target")).alias("__channels"))
    none = F.array().cast(lists.schema["__channels"].dataType)
    return current_policies(policies).select("site", "policy_id").join(
        lists, ["site", "policy_id"], "left").withColumn("__channels", F.coalesce("__channels", none))
