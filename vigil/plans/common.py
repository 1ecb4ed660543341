"""Typed inputs shared by the jobs: parsed events from the landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import use_utc
from vigil.sources import logs
from vigil.sources.tables import read_table


def hdfs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed HDFS audit events, one per (msg_partition, msg_offset)."""
    use_utc(spark)
    return logs.hdfs_audit_events(read_table(spark, data_dir, "audit_lines"))[0]


def hbase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return logs.hbase_audit_events(read_table(spark, data_dir, "hbase_lines"))[0]


def auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return logs.auth_events(read_table(spark, data_dir, "auth_lines"))[0]


def gc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return logs.gc_events(read_table(spark, data_dir, "gc_lines"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


# Reference SQL (DuckDB) of the typed HDFS audit events, as a WITH clause that
# defines ``hdfs_events``; the audit jobs' reference SQL builds on it.
HDFS_EVENTS_CTE = r"""
WITH hdfs_raw AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, site, line
  FROM audit_lines
), hdfs_fields AS (
  SELECT msg_partition, msg_offset, site,
         regexp_extract(line, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}).*?allowed=(.*?)ugi=(.*?)ip=/(.*?)cmd=(.*?)src=(.*?)dst=(.*?)perm=',
                        ['ts', 'allowed', 'ugi', 'ip', 'cmd', 'src', 'dst']) AS g
  FROM hdfs_raw
  WHERE regexp_matches(line, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}).*?allowed=(.*?)ugi=(.*?)ip=/(.*?)cmd=(.*?)src=(.*?)dst=(.*?)perm=')
), hdfs_trimmed AS (
  SELECT msg_partition, msg_offset, site,
         try_strptime(g.ts || '+0000', '%Y-%m-%d %H:%M:%S,%g%z') AS event_ts,
         regexp_replace(g.allowed, '^\s+|\s+$', '', 'g') AS allowed_txt,
         regexp_replace(g.ugi, '^\s+|\s+$', '', 'g') AS ugi,
         regexp_replace(g.ip, '^\s+|\s+$', '', 'g') AS host,
         regexp_replace(g.cmd, '^\s+|\s+$', '', 'g') AS cmd,
         regexp_replace(g.src, '^\s+|\s+$', '', 'g') AS src,
         regexp_replace(g.dst, '^\s+|\s+$', '', 'g') AS dst
  FROM hdfs_fields
), hdfs_events AS (
  SELECT msg_partition, msg_offset, site, event_ts,
         allowed_txt = 'true' AS allowed,
         regexp_replace(CASE WHEN strpos(ugi, '/') > 0 THEN split_part(ugi, '/', 1)
                             WHEN strpos(ugi, '@') > 0 THEN split_part(ugi, '@', 1)
                             WHEN strpos(ugi, '(') > 0 THEN split_part(ugi, '(', 1)
                             ELSE ugi END, '^\s+|\s+$', '', 'g') AS "user",
         host, cmd,
         CASE WHEN src = 'null' THEN NULL ELSE src END AS src,
         CASE WHEN dst = 'null' THEN NULL ELSE dst END AS dst
  FROM hdfs_trimmed
  WHERE event_ts IS NOT NULL AND allowed_txt IN ('true', 'false')
)
"""

# Reference SQL (DuckDB) of the typed authentication events, as a WITH clause
# that defines ``auth_events``.
AUTH_EVENTS_CTE = r"""
WITH auth_raw AS (
  SELECT DISTINCT ON (msg_offset) msg_offset, site, line FROM auth_lines
), auth_fields AS (
  SELECT msg_offset, site,
         try_strptime(regexp_extract(line, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\s+\S+\s+\S+:\s(.*)$', 1)
                      || '+0000', '%Y-%m-%d %H:%M:%S,%g%z') AS event_ts,
         string_split_regex(regexp_replace(
             regexp_extract(line, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\s+\S+\s+\S+:\s(.*)$', 2),
             '^\s+|\s+$', '', 'g'), '\s+') AS words
  FROM auth_raw
  WHERE regexp_matches(line, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\s+\S+\s+\S+:\s(.*)$')
), auth_events AS (
  SELECT msg_offset, site, event_ts,
         regexp_replace(CASE WHEN strpos(words[4], '/') > 0 THEN split_part(words[4], '/', 1)
                             WHEN strpos(words[4], '@') > 0 THEN split_part(words[4], '@', 1)
                             WHEN strpos(words[4], '(') > 0 THEN split_part(words[4], '(', 1)
                             ELSE words[4] END, '^\s+|\s+$', '', 'g') AS "user",
         lower(words[2]) = 'successful' AS allowed
  FROM auth_fields
  WHERE len(words) >= 4 AND event_ts IS NOT NULL
)
"""

# Reference SQL (DuckDB) of the GC pause events, as a WITH RECURSIVE clause
# that defines ``gc_events`` (recursive so that jobs may add recursive steps).
GC_EVENTS_CTE = r"""
WITH RECURSIVE gc_raw AS (
  SELECT DISTINCT ON (path, line_no) path, line_no, host, line FROM gc_lines
), gc_timed AS (
  SELECT *, last_value(try_strptime(regexp_extract(line, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4})', 1),
                                    '%Y-%m-%dT%H:%M:%S.%g%z') IGNORE NULLS)
            OVER (PARTITION BY path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS event_ts
  FROM gc_raw
), gc_events AS (
  SELECT path, line_no, host, event_ts,
         CASE WHEN contains(line, '[ParNew (promotion failed): ') THEN 'PromotionFailure'
              WHEN contains(line, '[ParNew: ') THEN 'ParNew'
              WHEN contains(line, 'CMS-initial-mark: ') THEN 'CMSInitialMark'
              WHEN contains(line, 'CMS-remark: ') THEN 'CMSRemark'
              WHEN contains(line, '[Full GC') THEN 'FullGC'
              WHEN contains(line, '(concurrent mode failure): ') THEN 'ConcurrentModeFailure'
         END AS event_type,
         CASE WHEN contains(line, '[Times') THEN TRY_CAST(list_last(regexp_extract_all(
              split_part(line, '[Times', 1), '([0-9]+(?:\.[0-9]+)?) secs\]', 1)) AS DOUBLE)
         END AS paused_sec,
         CAST(coalesce(nullif(regexp_extract(line, 'ParNew[^:\]]*: (\d+)K->(\d+)K\((\d+)K\)', 1), ''),
                       nullif(regexp_extract(line, 'YG occupancy: (\d+) K \((\d+) K\)', 1), ''))
              AS BIGINT) AS young_used_kb,
         CAST(coalesce(nullif(regexp_extract(line, 'ParNew[^:\]]*: (\d+)K->(\d+)K\((\d+)K\)', 3), ''),
                       nullif(regexp_extract(line, 'YG occupancy: (\d+) K \((\d+) K\)', 2), ''))
              AS BIGINT) AS young_total_kb,
         CAST(coalesce(nullif(regexp_extract(line, 'CMS-initial-mark: (\d+)K\((\d+)K\)', 1), ''),
                       nullif(regexp_extract(line, 'CMS-remark: (\d+)K\((\d+)K\)', 1), ''),
                       nullif(regexp_extract(line, 'CMS: (\d+)K->(\d+)K\((\d+)K\)', 1), ''),
                       nullif(regexp_extract(line, 'failure\): (\d+)K->(\d+)K\((\d+)K\)', 1), ''))
              AS BIGINT) AS tenured_used_kb,
         CAST(coalesce(nullif(regexp_extract(line, 'CMS-initial-mark: (\d+)K\((\d+)K\)', 2), ''),
                       nullif(regexp_extract(line, 'CMS-remark: (\d+)K\((\d+)K\)', 2), ''),
                       nullif(regexp_extract(line, 'CMS: (\d+)K->(\d+)K\((\d+)K\)', 3), ''),
                       nullif(regexp_extract(line, 'failure\): (\d+)K->(\d+)K\((\d+)K\)', 3), ''))
              AS BIGINT) AS tenured_total_kb,
         CAST(nullif(regexp_extract(line, 'CMS Perm : (\d+)K->', 1), '') AS BIGINT) AS perm_used_kb
  FROM gc_timed
  WHERE event_type IS NOT NULL
)
"""

# Reference SQL (DuckDB) of the typed HBase audit events, as a WITH clause
# that defines ``hbase_events``.
HBASE_EVENTS_CTE = r"""
WITH hbase_raw AS (
  SELECT DISTINCT ON (msg_offset) msg_offset, site, line FROM hbase_lines
), hbase_fields AS (
  SELECT msg_offset, site,
         regexp_extract(line, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}).*?Access (allowed|denied)',
                        ['ts', 'status']) AS h,
         regexp_extract(line, 'context: \(\s*user=(.*?),\s*scope=(.*?),\s*family=(.*?),\s*action=(.*?)\)',
                        ['u', 'scope', 'family', 'action']) AS c,
         regexp_replace(regexp_extract(line, 'remote address: /?([^;]*)', 1), '^\s+|\s+$', '', 'g')
             AS host,
         regexp_replace(regexp_extract(line, 'request: ([^;]*)', 1), '^\s+|\s+$', '', 'g')
             AS request
  FROM hbase_raw
  WHERE regexp_matches(line, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}).*?Access (allowed|denied)')
    AND regexp_matches(line, 'context: \(\s*user=(.*?),\s*scope=(.*?),\s*family=(.*?),\s*action=(.*?)\)')
), hbase_trimmed AS (
  SELECT msg_offset, site, host, request, h.status AS status,
         try_strptime(h.ts || '+0000', '%Y-%m-%d %H:%M:%S,%g%z') AS event_ts,
         regexp_replace(c.u, '^\s+|\s+$', '', 'g') AS u,
         regexp_replace(c.scope, '^\s+|\s+$', '', 'g') AS scope_txt,
         regexp_replace(c.family, '^\s+|\s+$', '', 'g') AS family,
         regexp_replace(c.action, '^\s+|\s+$', '', 'g') AS action
  FROM hbase_fields
), hbase_events AS (
  SELECT msg_offset, site, event_ts,
         regexp_replace(CASE WHEN strpos(u, '/') > 0 THEN split_part(u, '/', 1)
                             WHEN strpos(u, '@') > 0 THEN split_part(u, '@', 1)
                             WHEN strpos(u, '(') > 0 THEN split_part(u, '(', 1)
                             ELSE u END, '^\s+|\s+$', '', 'g') AS "user",
         host, request, status,
         CASE WHEN scope_txt = 'GLOBAL' THEN scope_txt
              ELSE (CASE WHEN strpos(scope_txt, ':') > 0 THEN scope_txt
                         ELSE 'default:' || scope_txt END)
                   || (CASE WHEN family <> '' THEN ':' || family ELSE '' END) END AS scope,
         action
  FROM hbase_trimmed WHERE event_ts IS NOT NULL
)
"""
