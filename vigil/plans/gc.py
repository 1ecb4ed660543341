"""Jobs over NameNode garbage-collection logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import ordered, sequential, tables
from vigil.plans.common import GC_EVENTS_CTE, gc_events

GC_ORDER = ["event_ts", "path", "line_no"]


def gc_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """GC log lines to pause events with heap sizes, written as an events table."""
    ev = gc_events(spark, data_dir)
    return tables.write_snapshot(spark, ev, "gc_event_ingest", "gc_events")


def policy_events(events: DataFrame) -> DataFrame:
    """GC events with the columns that policies name and the site that the host's name holds."""
    cluster = F.get(F.split("host", r"\."), F.lit(1))
    return events.select("path", "line_no", F.regexp_replace(cluster, r"\d+$", "").alias("site"), "event_ts", "host",
                         "event_type", F.col("paused_sec").alias("paused_gc_time_sec"),
                         F.col("perm_used_kb").isNotNull().alias("perm_area_gc"))


def perm_gen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """GC events in which the permanent generation was collected."""
    return gc_events(spark, data_dir).where(F.col("perm_used_kb").isNotNull()).select(
        "path", "line_no", "host", "event_ts", "event_type", "perm_used_kb")


def gc_pause_alerts(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """GC events at which the host paused 30 s or more within the last 10 minutes."""
    ev = gc_events(spark, data_dir).where(F.col("paused_sec").isNotNull()) \
        .select("path", "line_no", "host", "event_ts", "paused_sec")
    out = ordered.sliding_time_aggregate(ev, ["host"], "event_ts", ordered.micros(10, "minute"),
                                         "sum", value="paused_sec", out="sum_paused_sec")
    return out.where(F.col("sum_paused_sec") >= threshold).select(
        "path", "line_no", "host", "event_ts", "sum_paused_sec")


def _last_non_null(value: str) -> F.Column:
    order = F.struct(*[F.col(c) for c in GC_ORDER])
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def gc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and two-minute period: pause total and last young/tenured heap gauges."""
    ev = gc_events(spark, data_dir)
    order = F.struct(*[F.col(c) for c in GC_ORDER])
    both = F.col("young_used_kb").isNotNull() & F.col("tenured_used_kb").isNotNull()
    period = F.window("event_ts", "2 minutes").start
    return ev.groupBy("host", period.alias("period_start")).agg(
        F.coalesce(F.sum("paused_sec"), F.lit(None).cast("double")).alias("paused_sec"),
        _last_non_null("young_used_kb").alias("young_used_kb"),
        _last_non_null("tenured_used_kb").alias("tenured_used_kb"),
        F.max_by(F.col("young_used_kb") + F.col("tenured_used_kb"), F.when(both, order))
        .alias("total_used_kb"))


def gc_anchored_batches(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Each host's GC pauses in ten-minute batches anchored at their first event."""
    ev = gc_events(spark, data_dir).where(F.col("paused_sec").isNotNull())
    out = sequential.anchored_batches(ev, ["host"], "event_ts", GC_ORDER,
                                      ordered.micros(minutes, "minute"), "paused_sec")
    return out.select("host", "batch_start", "cnt", "avg_paused_sec", "closed")


# Reference SQL (DuckDB) over the landed tables, one statement per job above.

GC_EVENT_INGEST_SQL = GC_EVENTS_CTE + "SELECT * FROM gc_events"

PERM_GEN_ALERTS_SQL = GC_EVENTS_CTE + """
SELECT path, line_no, host, event_ts, event_type, perm_used_kb
FROM gc_events WHERE perm_used_kb IS NOT NULL
"""

# Ten minutes back from each event, exclusive: (t - 10 min, t] in microseconds.
GC_PAUSE_ALERTS_SQL = GC_EVENTS_CTE + """
, w AS (SELECT path, line_no, host, event_ts,
               sum(paused_sec) OVER (PARTITION BY host ORDER BY epoch_us(event_ts)
                                     RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
               AS sum_paused_sec
        FROM gc_events WHERE paused_sec IS NOT NULL)
SELECT * FROM w WHERE sum_paused_sec >= 30
"""

GC_METRICS_SQL = GC_EVENTS_CTE + """
SELECT host, to_timestamp(floor(epoch(event_ts) / 120) * 120) AS period_start,
       sum(paused_sec) AS paused_sec,
       arg_max(young_used_kb, (event_ts, path, line_no)) FILTER (WHERE young_used_kb IS NOT NULL)
           AS young_used_kb,
       arg_max(tenured_used_kb, (event_ts, path, line_no))
           FILTER (WHERE tenured_used_kb IS NOT NULL) AS tenured_used_kb,
       arg_max(young_used_kb + tenured_used_kb, (event_ts, path, line_no))
           FILTER (WHERE young_used_kb IS NOT NULL AND tenured_used_kb IS NOT NULL)
           AS total_used_kb
FROM gc_events GROUP BY ALL
"""

# Anchors found one batch at a time: the next anchor is the first pause at or
# after the current anchor plus ten minutes.
GC_ANCHORED_BATCHES_SQL = GC_EVENTS_CTE + """
, pauses AS (SELECT host, event_ts, paused_sec FROM gc_events WHERE paused_sec IS NOT NULL),
anchors(host, anchor_ts) AS (
  SELECT host, min(event_ts) FROM pauses GROUP BY host
  UNION ALL
  SELECT p.host, min(p.event_ts)
  FROM anchors a JOIN pauses p ON p.host = a.host AND p.event_ts >= a.anchor_ts + INTERVAL 10 MINUTE
  GROUP BY p.host
),
spans AS (SELECT host, anchor_ts,
                 lead(anchor_ts) OVER (PARTITION BY host ORDER BY anchor_ts) AS next_anchor
          FROM anchors)
SELECT s.host, s.anchor_ts AS batch_start, count(*) AS cnt, avg(p.paused_sec) AS avg_paused_sec,
       s.next_anchor IS NOT NULL AS closed
FROM spans s JOIN pauses p ON p.host = s.host AND p.event_ts >= s.anchor_ts
                          AND (s.next_anchor IS NULL OR p.event_ts < s.next_anchor)
GROUP BY s.host, s.anchor_ts, s.next_anchor
"""
