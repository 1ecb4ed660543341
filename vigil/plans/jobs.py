"""Jobs over crawled MapReduce job pages: runtimes, counters, new jobs, Hive queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.hive_query import resources
from vigil.operators import alerts as A
from vigil.operators import enrich, tables
from vigil.plans.common import table

UTC = dt.timezone.utc
FINISHED = ("SUCCEEDED", "FAILED", "KILLED")
QUERY_KEY = "hive.query.string"


def latest_fetch(df: DataFrame, key: str = "job_id", ts: str = "fetched_at") -> DataFrame:
    """The row with the latest ``ts`` per key, by aggregation (no sort per key)."""
    cols = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(ts)).alias("__r"))
    return agg.select(key, *[F.col("__r")[c].alias(c) for c in cols])


def job_runtime_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs, total and longest run time per site and user over finished jobs."""
    j = latest_fetch(table(spark, data_dir, "job_confs").select(
        "job_id", "site", "user", "state", "fetched_at", "started_at", "finished_at"))
    j = j.where(F.col("state").isin(*FINISHED) & F.col("finished_at").isNotNull())
    rt = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return j.groupBy("site", F.coalesce("user", F.lit("unassigned")).alias("user")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum(rt).alias("runtime_sec"),
        F.max(rt).alias("max_runtime_sec"))


_COUNTER_ROW = (r"<tr>\s*<td>(.*?)</td>\s*<td>(.*?)</td>\s*<td>(.*?)</td>\s*<td>(.*?)</td>"
                r"\s*<td>(.*?)</td>\s*</tr>")


def job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter totals from the last fetched counters page of each job."""
    j = latest_fetch(table(spark, data_dir, "job_confs").where(
        F.col("counters_page").isNotNull()).select(
        "job_id", "site", "user", "state", "fetched_at", "counters_page"))
    page = F.col("counters_page")
    rows = F.arrays_zip(F.regexp_extract_all(page, F.lit(_COUNTER_ROW), 1).alias("g"),
                        F.regexp_extract_all(page, F.lit(_COUNTER_ROW), 2).alias("c"),
                        F.regexp_extract_all(page, F.lit(_COUNTER_ROW), 5).alias("t"))
    e = j.select("job_id", "site", "user", "state", F.explode(rows).alias("r"))
    total = F.regexp_replace(F.trim(F.col("r.t")), ",", "")
    out = e.select("job_id", "site", "user", "state",
                   F.col("r.g").alias("counter_group"), F.col("r.c").alias("counter"),
                   F.when(total.rlike(r"^-?\d+$"), total.try_cast("long")).alias("total"))
    return out.where(F.col("total").isNotNull())


def new_jobs(spark: SparkSession, data_dir: str, cut: str = "2026-03-15",
             lookback_min: int = 60) -> DataFrame:
    """Jobs first seen after the cut that are running or finished within the look-back;
    their ids are recorded as processed for the next run."""
    cut_ts = dt.datetime.fromisoformat(cut).replace(tzinfo=UTC)
    since = cut_ts - dt.timedelta(minutes=lookback_min)
    j = table(spark, data_dir, "job_confs").select(
        "job_id", "site", "user", "state", "fetched_at", "finished_at")
    processed = j.where(F.col("fetched_at") < F.lit(cut_ts)).select("job_id").distinct()
    fresh = j.join(processed, "job_id", "left_anti")
    after = F.col("fetched_at") >= F.lit(cut_ts)
    hit = after & ((F.col("state") == "RUNNING") | (F.col("finished_at") >= F.lit(since)))
    g = fresh.groupBy("job_id").agg(
        F.max(F.coalesce(hit, F.lit(False))).alias("__hit"),
        F.min_by(F.struct("site", "user", "fetched_at"), F.col("fetched_at")).alias("__first"),
        F.max_by("state", F.struct("fetched_at", "state")).alias("last_state"))
    out = g.where("__hit").select("job_id", F.col("__first.site").alias("site"),
                                  F.col("__first.user").alias("user"),
                                  F.col("__first.fetched_at").alias("first_seen"), "last_state")
    written = tables.write_snapshot(spark, out, "new_jobs", "reported")
    tables.write_snapshot(spark, written.select("job_id"), "new_jobs", "processed_ids")
    return written


# ---------------------------------------------------------------- Hive queries

def strip_query(q: Column) -> Column:
    """Drop leading white space and leading '--' comment lines."""
    return F.regexp_replace(q, r"^(?:\s*--[^\n]*(?:\n|$))*\s*", "")


def operation_of(q: Column) -> Column:
    """SELECT for reads (INSERT feeds a write from a read), else the DDL/DML word."""
    w = F.upper(F.regexp_extract(q, r"^([A-Za-z]+)", 1))
    return (F.when(w.isin("SELECT", "INSERT"), "SELECT")
            .when(w.isin("CREATE", "DROP", "ALTER", "DELETE", "UPDATE"), w)
            .otherwise("OTHER"))


def insert_target(q: Column) -> Column:
    t = F.regexp_extract(q, r"(?is)^INSERT\s+(?:OVERWRITE|INTO)\s+TABLE\s+([^\s(;]+)", 1)
    t2 = F.regexp_extract(q, r"(?is)^INSERT\s+INTO\s+(?!TABLE\s)([^\s(;]+)", 1)
    is_insert = F.upper(F.regexp_extract(q, r"^([A-Za-z]+)", 1)) == "INSERT"
    return F.when(is_insert, F.lower(F.nullif(F.coalesce(F.nullif(t, F.lit("")), t2), F.lit(""))))


def hive_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Hive job with its stripped query, user and database."""
    j = table(spark, data_dir, "job_confs").where(F.col("conf").isNotNull())
    q = F.try_element_at("conf", F.lit(QUERY_KEY))
    j = j.where(F.coalesce(q != "", F.lit(False))).select(
        "job_id", "site", "fetched_at", "started_at", q.alias("query"),
        F.try_element_at("conf", F.lit("mapreduce.job.user.name")).alias("user"),
        F.try_element_at("conf", F.lit("hive.current.database")).alias("database"))
    j = latest_fetch(j)
    return j.withColumn("stmt", strip_query(F.col("query")))


def hive_query_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation and insert target of each crawled Hive job's query."""
    h = hive_jobs(spark, data_dir)
    return h.select("job_id", "user", "database", operation_of(F.col("stmt")).alias("operation"),
                    insert_target(F.col("stmt")).alias("target"))


def _with_resources(jobs: DataFrame) -> DataFrame:
    """Each job once for every table or column that its query touches, with the command."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [resources(q.as_py(), d.as_py()) for q, d in zip(batch.column("query"), batch.column("database"))]
            yield pa.record_batch([*batch.columns, pa.array([c for c, _ in found], pa.string()),
                                   pa.array([r for _, r in found], pa.list_(pa.string()))],
                                  names=[*batch.schema.names, "command", "resources"])

    schema = T.StructType([*jobs.schema, T.StructField("command", T.StringType()),
                           T.StructField("resources", T.ArrayType(T.StringType()))])
    return jobs.mapInArrow(each, schema).withColumn("resource", F.explode("resources")).drop("resources")


def hive_query_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables and columns that each Hive query touches, and its command."""
    return _with_resources(hive_jobs(spark, data_dir)).select("job_id", "site", "user", "command", "resource")


def hive_query_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Hive query as an operation with its insert target and the resources it touches."""
    return _with_resources(hive_jobs(spark, data_dir)).select(
        "job_id", "site", "user", "database", operation_of(F.col("stmt")).alias("operation"),
        insert_target(F.col("stmt")).alias("target"), F.col("started_at").alias("event_ts"), "command", "resource")


def enrich_resource_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resource a Hive query touches, labelled by the first fully matching rule."""
    ev = hive_query_events(spark, data_dir)
    return enrich.label_by_rules(ev, table(spark, data_dir, "sensitivity_rules"), "hive",
                                 F.col("resource"), mode="full")


def hive_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hive resource-access events checked against live Hive filter policies."""
    ev = enrich_resource_sensitivity(spark, data_dir)
    rows = A.live_filter_policies(spark, table(spark, data_dir, "policies"), "hiveQueryLog")
    m = A.evaluate(ev, rows, "hiveQueryLog")
    return m.select("site", "policy_id", "job_id", "event_ts", "user", "command", "resource",
                    "sensitivity_type", "application", "alert_executor_id")


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables (as views) stating what the queries return.

JOB_RUNTIME_BY_USER_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC) r
                 FROM job_confs) WHERE r = 1)
SELECT site, coalesce("user", 'unassigned') AS "user", count(*) AS jobs,
       sum(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS runtime_sec,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_runtime_sec
FROM last WHERE state IN ('SUCCEEDED', 'FAILED', 'KILLED') AND finished_at IS NOT NULL
GROUP BY site, coalesce("user", 'unassigned')
"""

JOB_COUNTERS_SQL = r"""
WITH latest AS (
  SELECT DISTINCT ON (job_id) job_id, site, "user", state, counters_page FROM job_confs
  WHERE counters_page IS NOT NULL ORDER BY job_id, fetched_at DESC
), table_rows AS (
  SELECT job_id, site, "user", state,
         unnest(regexp_extract_all(counters_page,
             '<tr>\s*<td>.*?</td>\s*<td>.*?</td>\s*<td>.*?</td>\s*<td>.*?</td>\s*<td>.*?</td>\s*</tr>'))
             AS tr
  FROM latest
), cells AS (
  SELECT *, regexp_extract(tr,
             '<tr>\s*<td>(.*?)</td>\s*<td>(.*?)</td>\s*<td>(.*?)</td>\s*<td>(.*?)</td>\s*<td>(.*?)</td>\s*</tr>',
             ['grp', 'counter', 'map', 'reduce', 'total']) AS c
  FROM table_rows
)
SELECT job_id, site, "user", state, c.grp AS counter_group, c.counter AS counter,
       TRY_CAST(replace(trim(c.total), ',', '') AS BIGINT) AS total
FROM cells
WHERE regexp_full_match(replace(trim(c.total), ',', ''), '-?\d+')
  AND TRY_CAST(replace(trim(c.total), ',', '') AS BIGINT) IS NOT NULL
"""

NEW_JOBS_SQL = """
WITH fresh AS (
  SELECT * FROM job_confs WHERE job_id NOT IN (
    SELECT job_id FROM job_confs WHERE fetched_at < TIMESTAMPTZ '2026-03-15 00:00:00+00')
)
SELECT job_id, arg_min({'site': site, 'user': "user"}, fetched_at).site AS site,
       arg_min({'site': site, 'user': "user"}, fetched_at).user AS "user",
       min(fetched_at) AS first_seen, arg_max(state, (fetched_at, state)) AS last_state
FROM fresh GROUP BY job_id
HAVING bool_or(fetched_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
               AND (state = 'RUNNING'
                    OR finished_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00' - INTERVAL 1 HOUR))
"""

HIVE_QUERY_OPERATIONS_SQL = r"""
WITH q AS (
  SELECT DISTINCT ON (job_id) job_id, conf['mapreduce.job.user.name'] AS "user",
         conf['hive.current.database'] AS database,
         regexp_replace(conf['hive.query.string'], '^(?:\s*--[^\n]*(?:\n|$))*\s*', '') AS stmt
  FROM job_confs
  WHERE conf IS NOT NULL AND conf['hive.query.string'] <> ''
  ORDER BY job_id, fetched_at DESC
), w AS (SELECT *, upper(regexp_extract(stmt, '^([A-Za-z]+)', 1)) AS word FROM q)
SELECT job_id, "user", database,
       CASE WHEN word IN ('SELECT', 'INSERT') THEN 'SELECT'
            WHEN word IN ('CREATE', 'DROP', 'ALTER', 'DELETE', 'UPDATE') THEN word
            ELSE 'OTHER' END AS operation,
       CASE WHEN word = 'INSERT' THEN lower(nullif(coalesce(
           nullif(regexp_extract(stmt, '(?is)^INSERT\s+(?:OVERWRITE|INTO)\s+TABLE\s+([^\s(;]+)', 1), ''),
           CASE WHEN NOT regexp_matches(stmt, '(?is)^INSERT\s+INTO\s+TABLE\s')
                THEN regexp_extract(stmt, '(?is)^INSERT\s+INTO\s+([^\s(;]+)', 1) END), ''))
       END AS target
FROM w
"""
