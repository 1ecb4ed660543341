"""End-to-end alert jobs: raw audit records to routed, deduplicated alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import alerts as A
from vigil.operators import enrich, tables
from vigil.plans import policy
from vigil.plans.common import hbase_events, table


def _alert_ids(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumn("alert_id", F.xxhash64(*cols))


def hdfs_audit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw HDFS audit records parsed, reassembled, enriched, evaluated against every
    live policy of their site, rendered, deduplicated and routed to channels."""
    pol = table(spark, data_dir, "policies")
    rendered = policy.render_alerts(spark, data_dir)
    rendered = _alert_ids(rendered, "site", "policy_id", "msg_partition", "msg_offset", "cmd")
    # Suppression reads the alerts more than once; the written table keeps the
    # parse, reassembly and policy evaluation from running again for each read.
    rendered = tables.write_snapshot(spark, rendered, "hdfs_audit_alerts", "rendered")
    kept = A.suppress_alerts(rendered, pol)
    routed = A.route(kept, pol)
    return routed.select("alert_id", "site", "policy_id", "application", "alert_executor_id",
                         "msg_partition", "msg_offset", "cmd", "ts", "context", "message",
                         "channel", "target")


HBASE_APP = "hbaseSecurityLog"


def hbase_audit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw HBase audit lines parsed, labelled by scope sensitivity, evaluated against
    live HBase policies, rendered and deduplicated."""
    pol = table(spark, data_dir, "policies")
    ev = enrich.label_by_rules(hbase_events(spark, data_dir),
                               table(spark, data_dir, "sensitivity_rules"), "hbase",
                               F.col("scope"), mode="find")
    rows = A.live_filter_policies(spark, pol, HBASE_APP)
    m = A.evaluate(ev, rows, HBASE_APP)
    ctx = {k: F.col(k) for k in ("user", "host", "request", "status", "scope", "action")}
    ctx["sensitivityType"] = F.col("sensitivity_type")
    ctx["policyId"] = F.col("policy_id")
    r = A.render(m.withColumn("cmd", F.col("request")), ctx)
    r = _alert_ids(r, "site", "policy_id", "msg_offset")
    r = tables.write_snapshot(spark, r, "hbase_audit_alerts", "rendered")
    kept = A.suppress_alerts(r, pol)
    return kept.select("alert_id", "site", "policy_id", "application", "alert_executor_id",
                       "msg_offset", "ts", "context", "message")
