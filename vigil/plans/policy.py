"""Alert-policy jobs: validation, evaluation, rendering, suppression, routing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import normalize_path
from vigil.operators import alerts as A
from vigil.operators import enrich, sequences, tables
from vigil.plans.common import hdfs_events, table

UTC = dt.timezone.utc
HDFS_APP = "hdfsAuditLog"


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current filter policy checked against its application's columns."""
    v = A.validate_policies(spark, table(spark, data_dir, "policies"))
    return v.select("site", "policy_id", "version", "application", "valid", "reason")


def enriched(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    """HDFS audit events with normalised src, sensitivity type and security zone."""
    events = events.withColumn("src", normalize_path(F.col("src")))
    events = enrich.label_by_rules(events, table(spark, data_dir, "sensitivity_rules"), "hdfs",
                                   F.col("src"), mode="full")
    return enrich.enrich_zone(events, table(spark, data_dir, "ip_zones"))


def enriched_hdfs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and derived HDFS events as the HDFS audit policies take them."""
    return enriched(spark, data_dir, sequences.reassemble_commands(hdfs_events(spark, data_dir)))


def hdfs_policy_matches(spark: SparkSession, data_dir: str, policies: DataFrame | None = None) -> DataFrame:
    """Matches of the stored filter policies, or of others, on the HDFS audit events."""
    if policies is None:
        policies = table(spark, data_dir, "policies")
    rows = A.live_filter_policies(spark, policies, HDFS_APP)
    return A.evaluate(enriched_hdfs_events(spark, data_dir), rows, HDFS_APP)


def evaluate_policies(spark: SparkSession, data_dir: str, policies: DataFrame | None = None) -> DataFrame:
    """Every live, valid HDFS filter policy of a site run on that site's events."""
    m = hdfs_policy_matches(spark, data_dir, policies)
    return m.select("site", "policy_id", "msg_partition", "msg_offset", "cmd", "event_ts", "user")


def hdfs_context() -> dict:
    """Alert context of an HDFS audit match: attribute name -> value column."""
    return {
        "user": F.col("user"), "host": F.col("host"), "cmd": F.col("cmd"), "src": F.col("src"),
        "dst": F.col("dst"),
        "allowed": F.when(F.col("allowed"), "true").when(~F.col("allowed"), "false"),
        "sensitivityType": F.col("sensitivity_type"), "securityZone": F.col("security_zone"),
        "policyId": F.col("policy_id"),
    }


def render_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per policy match with the policy's tags and an event context."""
    ctx = hdfs_context()
    r = A.render(hdfs_policy_matches(spark, data_dir), ctx)
    return r.select("site", "policy_id", "msg_partition", "msg_offset", "cmd", "application",
                    "alert_executor_id", "ts", "context", "message")


def suppress_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts left after suppressing repeats within each policy's interval."""
    a = table(spark, data_dir, "alert_history").select(
        "alert_id", "site", "policy_id", "ts", "context")
    kept = A.suppress_alerts(a, table(spark, data_dir, "policies"))
    return kept.select("alert_id", "site", "policy_id", "ts")


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An outbox row per stored alert and notification channel of its policy,
    written partitioned by channel."""
    a = table(spark, data_dir, "alert_history").select("alert_id", "site", "policy_id", "ts")
    out = A.route(a, table(spark, data_dir, "policies")).select(
        "alert_id", "channel", "target", "ts")
    return tables.write_snapshot(spark, out, "route_alerts", "outbox", partition_by=["channel"]) \
        .select("alert_id", "channel", "target", "ts")


def policy_channel_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending outbox messages per site, channel and day after suppression."""
    pol = table(spark, data_dir, "policies")
    a = table(spark, data_dir, "alert_history").select(
        "alert_id", "site", "policy_id", "ts", "context")
    kept = A.suppress_alerts(a, pol).select("alert_id", "site", "policy_id", "ts")
    routed = A.route(kept, pol)
    return routed.groupBy("site", "channel", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"))


COMPARED = ["policy_type", "policy_def", "dedupe_def", "notification_def", "enabled", "severity"]


def policy_snapshot_diff(spark: SparkSession, data_dir: str, t1: str = "2026-03-01",
                         t2: str = "2026-03-15") -> DataFrame:
    """Policies added, changed and deleted between two snapshot times."""
    pol = table(spark, data_dir, "policies")
    old = A.policies_as_of(pol, dt.datetime.fromisoformat(t1).replace(tzinfo=UTC))
    new = A.policies_as_of(pol, dt.datetime.fromisoformat(t2).replace(tzinfo=UTC))
    return tables.snapshot_diff(old, new, ["site", "policy_id"], COMPARED)


def change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per policy edit: create, update or delete, with its time."""
    pol = table(spark, data_dir, "policies")
    first = pol.groupBy("site", "policy_id").agg(F.min("version").alias("__first"))
    j = pol.join(first, ["site", "policy_id"])
    op = F.when(F.col("deleted"), "delete").when(F.col("version") == F.col("__first"), "create") \
        .otherwise("update")
    return j.select(F.lit("policy").alias("service"), "site", "policy_id", "version",
                    op.alias("operation"), F.col("modified_at").alias("ts"))


def policy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events evaluated and alerts produced per live HDFS filter policy and minute."""
    pol = table(spark, data_dir, "policies")
    rows = A.live_filter_policies(spark, pol, HDFS_APP)
    ev = enriched_hdfs_events(spark, data_dir).withColumn(
        "minute", F.date_trunc("minute", "event_ts"))
    evaluated = ev.groupBy("site", "minute").agg(F.count(F.lit(1)).alias("evaluated"))
    live = spark.createDataFrame([(r["site"], r["policy_id"]) for r in rows],
                                 "site string, policy_id string")
    base = evaluated.join(F.broadcast(live), "site")
    matched = A.evaluate(ev, rows, HDFS_APP).groupBy("site", "policy_id", "minute").agg(
        F.count(F.lit(1)).alias("matched"))
    out = base.join(matched, ["site", "policy_id", "minute"], "left")
    return out.select("site", "policy_id", "minute", "evaluated",
                      F.coalesce("matched", F.lit(0)).cast("long").alias("matched"))


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables (as views) stating what the queries return.

CHANGE_AUDIT_SQL = """
SELECT 'policy' AS service, p.site, p.policy_id, p.version,
       CASE WHEN p.deleted THEN 'delete'
            WHEN p.version = min(p.version) OVER (PARTITION BY p.site, p.policy_id) THEN 'create'
            ELSE 'update' END AS operation,
       p.modified_at AS ts
FROM policies p
"""

POLICY_SNAPSHOT_DIFF_SQL = """
WITH s1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, policy_id ORDER BY version DESC) r
                 FROM policies WHERE modified_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
  WHERE r = 1 AND NOT deleted),
s2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, policy_id ORDER BY version DESC) r
                 FROM policies WHERE modified_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00')
  WHERE r = 1 AND NOT deleted)
SELECT coalesce(s1.site, s2.site) AS site, coalesce(s1.policy_id, s2.policy_id) AS policy_id,
       CASE WHEN s1.site IS NULL THEN 'added' WHEN s2.site IS NULL THEN 'deleted'
            ELSE 'changed' END AS change,
       s1.version AS old_version, s2.version AS new_version
FROM s1 FULL OUTER JOIN s2 ON s1.site = s2.site AND s1.policy_id = s2.policy_id
WHERE s1.site IS NULL OR s2.site IS NULL
   OR s1.policy_type IS DISTINCT FROM s2.policy_type OR s1.policy_def IS DISTINCT FROM s2.policy_def
   OR s1.dedupe_def IS DISTINCT FROM s2.dedupe_def
   OR s1.notification_def IS DISTINCT FROM s2.notification_def
   OR s1.enabled IS DISTINCT FROM s2.enabled OR s1.severity IS DISTINCT FROM s2.severity
"""

# Reference SQL (DuckDB) of the outbox: the channels listed on the current
# version of each policy, 'store' for alerts with no channel to go to.
ROUTE_ALERTS_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (site, policy_id) site, policy_id, notification_def FROM policies
  ORDER BY site, policy_id, version DESC
), listed AS (
  SELECT site, policy_id, json_extract_string(c.value, '$.channel') AS channel,
         CASE json_extract_string(c.value, '$.channel')
              WHEN 'kafka' THEN json_extract_string(c.value, '$.topic')
              WHEN 'email' THEN json_extract_string(c.value, '$.recipients') END AS target
  FROM cur, json_each(CASE WHEN json_valid(cur.notification_def)
                           AND json_type(cur.notification_def) = 'ARRAY'
                           THEN cur.notification_def ELSE '[]' END) c
), channels AS (
  SELECT site, policy_id, channel, min(target) AS target FROM listed
  WHERE channel IS NOT NULL GROUP BY ALL
)
SELECT a.alert_id, coalesce(c.channel, 'store') AS channel, c.target, a.ts
FROM alert_history a LEFT JOIN channels c ON c.site = a.site AND c.policy_id = a.policy_id
"""
