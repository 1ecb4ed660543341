"""HBase access and service-authentication jobs, and the union of event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import enrich, ordered
from vigil.plans.common import (AUTH_EVENTS_CTE, HBASE_EVENTS_CTE, HDFS_EVENTS_CTE, auth_events,
                                 hbase_events, hdfs_events, table)
from vigil.sources import logs


def enrich_scope_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each HBase event with the first rule pattern found in its scope."""
    ev = hbase_events(spark, data_dir).select("msg_offset", "site", "scope")
    return enrich.label_by_rules(ev, table(spark, data_dir, "sensitivity_rules"), "hbase",
                                 F.col("scope"), mode="find")


# Declared stream schema of HBase audit events: (name, type, default).
HBASE_STREAM_SCHEMA = [
    ("event_ts", "timestamp", None), ("user", "string", None), ("host", "string", None),
    ("request", "string", None), ("status", "string", None), ("scope", "string", None),
    ("action", "string", None), ("sensitivity_type", "string", "NA"),
]
# Value used for a null of each type when the schema declares no default.
TYPE_DEFAULTS = {"string": "NA", "long": -1, "int": -1, "boolean": True}


def conform(df: DataFrame, schema: list[tuple[str, str, object]], keep: list[str]) -> DataFrame:
    """Keep ``keep`` plus the declared attributes, cast and null-filled.

    An absent or null attribute takes its declared default, else the type's
    default ('NA' for strings, -1 for integers, true for booleans); other types
    stay null.  Undeclared attributes are dropped.
    """
    cols = [F.col(k) for k in keep]
    for name, typ, default in schema:
        c = F.col(name).try_cast(typ) if name in df.columns else F.lit(None).cast(typ)
        fill = default if default is not None else TYPE_DEFAULTS.get(typ)
        cols.append((F.coalesce(c, F.lit(fill).cast(typ)) if fill is not None else c).alias(name))
    return df.select(*cols)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed HBase events conformed to the declared stream schema."""
    return conform(hbase_events(spark, data_dir), HBASE_STREAM_SCHEMA, ["msg_offset"])


def failed_login_alerts(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Failed logins at which the user has 10 or more failures in the last 5 minutes."""
    ev = auth_events(spark, data_dir).where(~F.col("allowed")) \
        .select("msg_offset", "site", "user", "event_ts")
    out = ordered.sliding_time_aggregate(ev, ["site", "user"], "event_ts",
                                         ordered.micros(5, "minute"), "count", out="fail_count")
    return out.where(F.col("fail_count") >= threshold).withColumn(
        "fail_count", F.col("fail_count").cast("long"))


def route_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key security log records by user; failures and unparsed lines get own topics."""
    raw = table(spark, data_dir, "auth_lines").dropDuplicates(["msg_offset"])
    p = logs.parse_auth(raw)
    topic = F.when(~F.col("parsed"), "unparsed").when(F.col("allowed"), "auth_ok") \
        .otherwise("auth_failed")
    return p.select("msg_offset", F.when(F.col("parsed"), F.col("user")).alias("key"),
                    topic.alias("topic"), F.col("line").alias("value"))


def stream_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """HDFS, HBase and auth events as one stream that keeps each event's stream name."""
    h = hdfs_events(spark, data_dir).select(
        F.lit("hdfs_audit").alias("stream"),
        F.concat_ws(":", F.col("msg_partition").cast("string"),
                    F.col("msg_offset").cast("string")).alias("record_id"),
        "event_ts", "site", "user", "allowed", F.col("cmd").alias("action"),
        F.col("src").alias("resource"))
    b = hbase_events(spark, data_dir).select(
        F.lit("hbase_audit").alias("stream"), F.col("msg_offset").cast("string").alias("record_id"),
        "event_ts", "site", "user", (F.col("status") == "allowed").alias("allowed"),
        F.col("request").alias("action"), F.col("scope").alias("resource"))
    a = auth_events(spark, data_dir).select(
        F.lit("auth").alias("stream"), F.col("msg_offset").cast("string").alias("record_id"),
        "event_ts", "site", "user", "allowed", F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("string").alias("resource"))
    return h.unionByName(b).unionByName(a)


# Reference SQL (DuckDB) of the failed-login job: (t - 5 min, t] in microseconds.
FAILED_LOGIN_ALERTS_SQL = AUTH_EVENTS_CTE + """
, w AS (SELECT msg_offset, site, "user", event_ts,
               count(*) OVER (PARTITION BY site, "user" ORDER BY epoch_us(event_ts)
                              RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS fail_count
        FROM auth_events WHERE NOT allowed)
SELECT * FROM w WHERE fail_count >= 10
"""

# Reference SQL (DuckDB) of the HBase scope labels: first rule found anywhere
# in the scope, ignoring case.
ENRICH_SCOPE_SENSITIVITY_SQL = HBASE_EVENTS_CTE + """
, hits AS (
  SELECT e.msg_offset,
         arg_min(r.sensitivity_type, (r.priority IS NULL, r.priority, r.pattern, r.rule_id))
             AS sensitivity_type
  FROM hbase_events e JOIN sensitivity_rules r
    ON r.kind = 'hbase' AND r.site = e.site AND regexp_matches(e.scope, r.pattern, 'i')
  GROUP BY e.msg_offset)
SELECT e.msg_offset, e.site, e.scope, coalesce(h.sensitivity_type, 'NA') AS sensitivity_type
FROM hbase_events e LEFT JOIN hits h USING (msg_offset)
"""

ROUTE_LOG_LINES_SQL = AUTH_EVENTS_CTE + """
SELECT r.msg_offset, e."user" AS key,
       CASE WHEN e.msg_offset IS NULL THEN 'unparsed' WHEN e.allowed THEN 'auth_ok'
            ELSE 'auth_failed' END AS topic,
       r.line AS value
FROM auth_raw r LEFT JOIN auth_events e USING (msg_offset)
"""

STREAM_UNION_SQL = "WITH h AS (" + HDFS_EVENTS_CTE + "SELECT * FROM hdfs_events), b AS (" \
    + HBASE_EVENTS_CTE + "SELECT * FROM hbase_events), a AS (" + AUTH_EVENTS_CTE \
    + """SELECT * FROM auth_events)
SELECT 'hdfs_audit' AS stream, msg_partition || ':' || msg_offset AS record_id, event_ts, site,
       "user", allowed, cmd AS action, src AS resource FROM h
UNION ALL
SELECT 'hbase_audit', CAST(msg_offset AS VARCHAR), event_ts, site, "user", status = 'allowed',
       request, scope FROM b
UNION ALL
SELECT 'auth', CAST(msg_offset AS VARCHAR), event_ts, site, "user", allowed, NULL, NULL FROM a
"""
