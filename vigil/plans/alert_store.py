"""Queries and maintenance over the stored alerts (``alert_history``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.text import contains_ignore_case, full_match
from vigil.operators import ordered, tables
from vigil.plans.common import table

UTC = dt.timezone.utc


def _ts(s: str) -> F.Column:
    return F.lit(dt.datetime.fromisoformat(s).replace(tzinfo=UTC))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "alert_history")


def alert_scan(spark: SparkSession, data_dir: str, start: str = "2026-03-08",
               end: str = "2026-03-15", application: str = "hdfsAuditLog") -> DataFrame:
    """HDFS audit alerts with start <= ts < end and a few chosen fields."""
    a = alerts(spark, data_dir)
    return a.where((F.col("application") == application) & (F.col("ts") >= _ts(start))
                   & (F.col("ts") < _ts(end))).select(
        "alert_id", "ts", "site", "policy_id",
        F.try_element_at("context", F.lit("user")).alias("user"))


def alert_lookup(alerts_df: DataFrame, ids: DataFrame, site: str = "lab",
                 policy_id: str = "perm_gen_collected") -> DataFrame:
    """Alerts fetched by id list and by the (site, policy) secondary key."""
    sec = (F.col("site") == site) & (F.col("policy_id") == policy_id)
    out = tables.key_lookup(alerts_df.select("alert_id", "site", "policy_id", "ts"),
                            ids, "alert_id", sec)
    return out.select("alert_id", "site", "policy_id", "ts", "matched_by")


def filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set membership, full-match regex, substring and null tests with AND/OR."""
    a = alerts(spark, data_dir)
    pred = (F.col("application").isin("hdfsAuditLog", "hbaseSecurityLog")
            & F.col("alert_source").isNotNull()
            & (full_match(F.try_element_at("context", F.lit("src")), "/data/hr/.*")
               | contains_ignore_case(F.col("description"), "SVC_ETL")))
    return a.where(F.coalesce(pred, F.lit(False))).select(
        "alert_id", "application", "alert_source", "description")


def filter_keep_missing(spark: SparkSession, data_dir: str,
                        source: str = "10.20.0.15") -> DataFrame:
    """Alerts from one address, where alerts lacking an address also pass."""
    a = alerts(spark, data_dir)
    return a.where((F.col("alert_source") == source) | F.col("alert_source").isNull()).select(
        "alert_id", "alert_source", F.col("alert_source").isNull().alias("is_missing"))


# ------------------------------------------------------------------ hierarchy

TREE_KEYS = ["site", "application", "policy_id"]


def alert_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert and distinct-user counts at the root and every prefix of
    site > application > policy; null or empty keys become 'unassigned'."""
    a = alerts(spark, data_dir)
    keyed = a.select(
        *[F.when(F.col(k).isNull() | (F.col(k) == ""), F.lit("unassigned"))
          .otherwise(F.col(k)).alias(k) for k in TREE_KEYS],
        F.nullif(F.try_element_at("context", F.lit("user")), F.lit("")).alias("__user"))
    r = keyed.rollup(*TREE_KEYS).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("__user").alias("users"),
        *[F.grouping(k).alias(f"__g_{k}") for k in TREE_KEYS])
    level = sum(1 - F.col(f"__g_{k}") for k in TREE_KEYS)
    return r.select(level.cast("int").alias("level"), *TREE_KEYS, "alerts", "users")


def _with_parent_keys(tree: DataFrame) -> DataFrame:
    """Add the node's own key (``__own``) and its parent's keys (``__p_*``)."""
    out = tree
    for i, k in enumerate(TREE_KEYS):
        out = out.withColumn(f"__p_{k}", F.when(F.col("level") > i + 1, F.col(k)))
    own = F.lit(None).cast("string")
    for i, k in enumerate(TREE_KEYS):
        own = F.when(F.col("level") == i + 1, F.col(k)).otherwise(own)
    return out.withColumn("__own", own)


def alert_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hierarchy node with its alert count and number of direct children."""
    tree = _with_parent_keys(alert_tree(spark, data_dir))
    kids = tree.where(F.col("level") > 0).groupBy(
        (F.col("level") - 1).alias("level"),
        *[F.col(f"__p_{k}").alias(k) for k in TREE_KEYS]).agg(
        F.count(F.lit(1)).alias("children"))
    j = ordered.null_safe_join(tree, kids, ["level"] + TREE_KEYS, "left")
    return j.select("level", *TREE_KEYS, "alerts",
                    F.coalesce("children", F.lit(0)).cast("long").alias("children"))


def alert_tree_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy nodes ranked among their siblings by alert count."""
    tree = _with_parent_keys(alert_tree(spark, data_dir))
    w = Window.partitionBy("level", *[f"__p_{k}" for k in TREE_KEYS]) \
        .orderBy(F.desc("alerts"), F.asc("__own"))
    return tree.select("level", *TREE_KEYS, "alerts",
                       F.row_number().over(w).alias("sibling_rank"))


# ------------------------------------------------------------------ top-N, sample, page

def top_alert_policies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top (site, policy) pairs by number of stored alerts."""
    a = alerts(spark, data_dir)
    order = [F.desc("alerts"), F.asc("site"), F.asc("policy_id")]
    top = a.groupBy("site", "policy_id").agg(F.count(F.lit(1)).alias("alerts")) \
        .orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "site", "policy_id", "alerts")


def alert_bucket_sample(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Newest three alerts per (site, application, policy)."""
    a = alerts(spark, data_dir).select("site", "application", "policy_id", "alert_id", "ts")
    return ordered.top_k_per_group(a, ["site", "application", "policy_id"],
                                   [F.desc("ts"), F.desc("alert_id")], k, "ts")


def alert_page(spark: SparkSession, data_dir: str, cursor_ts: str = "2026-03-20",
               cursor_id: int = 0, size: int = 100) -> DataFrame:
    """The next page of alerts, newest first, after a (ts, alert_id) cursor."""
    a = alerts(spark, data_dir).select("alert_id", "ts")
    cursor = (dt.datetime.fromisoformat(cursor_ts).replace(tzinfo=UTC), cursor_id)
    page = tables.keyset_page(a, ["ts", "alert_id"], cursor, size)
    return page.select(F.col("pos").cast("int").alias("pos"), "alert_id", "ts")


def alert_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time extent and number of stored alerts per application."""
    return alerts(spark, data_dir).groupBy("application").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("alerts"))


# ------------------------------------------------------------------ maintenance

def alert_upsert(spark: SparkSession, alerts_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply partial updates by alert_id and write the new snapshot."""
    snap = tables.upsert(alerts_df, updates, ["alert_id"])
    out = tables.write_snapshot(spark, snap, "alert_upsert", "alert_history")
    return out.select("alert_id", "site", "policy_id", "alert_source", "ts", "description")


def alert_delete_by_key(spark: SparkSession, alerts_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove alerts whose ids are listed and write the remaining table."""
    rest = tables.delete_by_key(alerts_df, ids, ["alert_id"])
    out = tables.write_snapshot(spark, rest, "alert_delete_by_key", "alert_history")
    return out.select("alert_id", "site", "policy_id", "ts")


def alert_delete_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove gcLog alerts before 2026-03-08 and alerts from 10.1.*; unknown stays."""
    a = alerts(spark, data_dir)
    pred = ((F.col("application") == "gcLog") & (F.col("ts") < _ts("2026-03-08"))) \
        | F.col("alert_source").like("10.1.%")
    rest = tables.delete_by_query(a, pred)
    out = tables.write_snapshot(spark, rest, "alert_delete_by_query", "alert_history")
    return out.select("alert_id", "application", "alert_source", "ts")


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables (as views) stating what the queries return.

ALERT_SPAN_SQL = """
SELECT application, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS alerts
FROM alert_history GROUP BY application
"""

ALERT_SCAN_SQL = """
SELECT alert_id, ts, site, policy_id, context['user'] AS "user"
FROM alert_history
WHERE application = 'hdfsAuditLog'
  AND ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""

FILTER_KEEP_MISSING_SQL = """
SELECT alert_id, alert_source, alert_source IS NULL AS is_missing
FROM alert_history WHERE alert_source = '10.20.0.15' OR alert_source IS NULL
"""

FILTER_ALERTS_SQL = """
SELECT alert_id, application, alert_source, description FROM alert_history
WHERE coalesce(application IN ('hdfsAuditLog', 'hbaseSecurityLog') AND alert_source IS NOT NULL
  AND (regexp_full_match(context['src'], '/data/hr/.*')
       OR contains(lower(description), 'svc_etl')), false)
"""

TOP_ALERT_POLICIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, site, policy_id) AS INTEGER) AS rank,
       site, policy_id, alerts
FROM (SELECT site, policy_id, count(*) AS alerts FROM alert_history GROUP BY site, policy_id)
ORDER BY alerts DESC, site, policy_id LIMIT 10
"""

ALERT_BUCKET_SAMPLE_SQL = """
SELECT site, application, policy_id, alert_id, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY site, application, policy_id
                               ORDER BY ts DESC, alert_id DESC) AS r FROM alert_history)
WHERE r <= 3
"""

ALERT_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, alert_id DESC) AS INTEGER) AS pos, alert_id, ts
FROM alert_history
WHERE ts < TIMESTAMPTZ '2026-03-20 00:00:00+00'
   OR (ts = TIMESTAMPTZ '2026-03-20 00:00:00+00' AND alert_id < 0)
ORDER BY ts DESC, alert_id DESC LIMIT 100
"""

ALERT_DELETE_BY_QUERY_SQL = """
SELECT alert_id, application, alert_source, ts FROM alert_history
WHERE NOT coalesce((application = 'gcLog' AND ts < TIMESTAMPTZ '2026-03-08 00:00:00+00')
                   OR alert_source LIKE '10.1.%', false)
"""

ALERT_TREE_SQL = """
WITH k AS (
  SELECT CASE WHEN site IS NULL OR site = '' THEN 'unassigned' ELSE site END AS site,
         CASE WHEN application IS NULL OR application = '' THEN 'unassigned'
              ELSE application END AS application,
         CASE WHEN policy_id IS NULL OR policy_id = '' THEN 'unassigned' ELSE policy_id END
           AS policy_id,
         nullif(context['user'], '') AS u
  FROM alert_history)
SELECT CAST(3 - grouping(site) - grouping(application) - grouping(policy_id) AS INTEGER) AS level,
       site, application, policy_id, count(*) AS alerts, count(DISTINCT u) AS users
FROM k GROUP BY ROLLUP (site, application, policy_id)
"""

ALERT_TREE_COUNTS_SQL = "WITH tree AS (" + ALERT_TREE_SQL + """)
SELECT t.level, t.site, t.application, t.policy_id, t.alerts,
       (SELECT count(*) FROM tree c
        WHERE c.level = t.level + 1 AND (t.level < 1 OR c.site = t.site)
          AND (t.level < 2 OR c.application = t.application)) AS children
FROM tree t
"""

ALERT_TREE_SORT_SQL = "WITH tree AS (" + ALERT_TREE_SQL + """)
SELECT level, site, application, policy_id, alerts,
       row_number() OVER (
           PARTITION BY level, CASE WHEN level >= 2 THEN site END,
                        CASE WHEN level >= 3 THEN application END
           ORDER BY alerts DESC,
                    CASE level WHEN 1 THEN site WHEN 2 THEN application WHEN 3 THEN policy_id END
       ) AS sibling_rank
FROM tree
"""
