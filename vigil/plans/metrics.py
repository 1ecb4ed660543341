"""Jobs over packed minute metrics: unpacking, time series, rollups, top series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.plans.common import table

UTC = dt.timezone.utc
RPC_QUEUE = "hadoop.namenode.rpc.callqueuelength"


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def distinct_packs(packs: DataFrame) -> DataFrame:
    """Exact repeated packs once.  Maps cannot be grouped, so the tags are
    compared as their sorted entry list."""
    keyed = packs.withColumn("__tk", F.array_sort(F.map_entries("tags")))
    return keyed.dropDuplicates(["prefix", "ts", "__tk", "value"]).drop("__tk")


def unpack(packs: DataFrame, start: dt.datetime | None = None,
           end: dt.datetime | None = None) -> DataFrame:
    """Points of packed metrics: element i is at ts + i minutes.

    Null and NaN elements are dropped; with a range, points outside
    [start, end) are dropped.  Packs starting at or after ``end`` are pruned
    at the scan.
    """
    p = packs
    if end is not None:
        p = p.where(F.col("ts") < F.lit(end))
    p = distinct_packs(p)
    pts = p.select("prefix", "ts", "tags", F.posexplode("value").alias("i", "value"))
    pts = pts.withColumn("point_ts", F.timestamp_add("MINUTE", F.col("i"), F.col("ts")))
    pts = pts.where(F.col("value").isNotNull() & ~F.isnan("value"))
    if start is not None:
        pts = pts.where(F.col("point_ts") >= F.lit(start))
    if end is not None:
        pts = pts.where(F.col("point_ts") < F.lit(end))
    return pts.select(
        "prefix", *[F.try_element_at("tags", F.lit(k)).alias(k)
                    for k in ("site", "cluster", "hostname", "rack")],
        "point_ts", "value")


def metric_unpack(spark: SparkSession, data_dir: str, metric: str = RPC_QUEUE,
                  start: str = "2026-03-05", end: str = "2026-03-12") -> DataFrame:
    """Points of one named metric clipped to [start, end)."""
    if not metric:
        raise ValueError("a metric name is required")
    packs = table(spark, data_dir, "metric_packs").where(F.col("prefix") == metric)
    return unpack(packs, _t(start), _t(end))


def timeseries_aggregate(spark: SparkSession, data_dir: str, metric: str = RPC_QUEUE,
                         start: str = "2026-03-05", end: str = "2026-03-12",
                         interval_min: int = 60) -> DataFrame:
    """Aggregates per host and bucket floor((t - start) / interval)."""
    pts = metric_unpack(spark, data_dir, metric, start, end)
    us = interval_min * 60_000_000
    bucket = F.floor((F.unix_micros("point_ts") - F.lit(int(_t(start).timestamp() * 1_000_000)))
                     / F.lit(us)).cast("long")
    return pts.groupBy("site", F.coalesce("hostname", F.lit("unassigned")).alias("hostname"),
                       bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"),
        (F.sum("value") / F.count(F.lit(1))).alias("mean"),
        F.max("value").alias("hi"), F.min("value").alias("lo"))


def slot_count(start: dt.datetime, end: dt.datetime, interval_min: int) -> int:
    span_us = int((end - start).total_seconds() * 1_000_000) - 1
    return span_us // (interval_min * 60_000_000) + 1


def timeseries_dense(spark: SparkSession, data_dir: str, metric: str = RPC_QUEUE,
                     start: str = "2026-03-05", end: str = "2026-03-12",
                     interval_min: int = 60) -> DataFrame:
    """One zero-filled array of bucket sums per host over the whole range."""
    n = slot_count(_t(start), _t(end), interval_min)
    agg = timeseries_aggregate(spark, data_dir, metric, start, end, interval_min)
    per_host = agg.groupBy("site", "hostname").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "total"))).alias("__m"))
    sums = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")),
                       lambda k: F.coalesce(F.try_element_at("__m", k), F.lit(0.0)))
    return per_host.select("site", "hostname", sums.alias("sums"))


def top_series(spark: SparkSession, data_dir: str, k: int = 5, metric: str = RPC_QUEUE,
               start: str = "2026-03-05", end: str = "2026-03-12") -> DataFrame:
    """The hourly series of the five hosts with the largest total over the range."""
    agg = timeseries_aggregate(spark, data_dir, metric, start, end)
    order = [F.desc("__sum"), F.asc("site"), F.asc("hostname")]
    top = agg.groupBy("site", "hostname").agg(F.sum("total").alias("__sum")) \
        .orderBy(*order).limit(k)
    top = top.select("site", "hostname", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    # At most k rows: safe to broadcast.
    j = agg.join(F.broadcast(top), ["site", "hostname"])
    return j.select(F.col("rank").cast("int").alias("rank"), "site", "hostname", "bucket", "total")


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, maximum, count, sum and average of every metric per site."""
    pts = unpack(table(spark, data_dir, "metric_packs"))
    return pts.groupBy("prefix", "site", F.to_date("point_ts").alias("day")).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"),
        F.avg("value").alias("mean"))


def scale_packed_metric(spark: SparkSession, data_dir: str,
                        metric: str = "hadoop.namenode.jvm.memheapusedm") -> DataFrame:
    """Heap megabytes turned into gibibytes element-wise, keeping the packed form."""
    packs = distinct_packs(table(spark, data_dir, "metric_packs").where(F.col("prefix") == metric))
    return packs.select("prefix", "ts", "tags",
                        F.transform("value", lambda x: x / F.lit(1024.0)).alias("gib"))


def metric_group_stats(spark: SparkSession, data_dir: str,
                       metric: str = "hadoop.datanode.bytesread") -> DataFrame:
    """DataNode read-throughput points grouped by site and rack ('unassigned' if missing)."""
    pts = unpack(table(spark, data_dir, "metric_packs").where(F.col("prefix") == metric))
    un = F.lit("unassigned")
    return pts.groupBy(F.coalesce("site", un).alias("site"), F.coalesce("rack", un).alias("rack")) \
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"),
             F.avg("value").alias("mean"), F.max("value").alias("hi"), F.min("value").alias("lo"))


def lineitem_flag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, average, maximum and minimum of quantity per return flag and
    line status: the grouped-aggregate query over a tagged table."""
    from vigil.operators.aggregates import group_aggregate
    li = table(spark, data_dir, "lineitem")
    return group_aggregate(li, ["l_returnflag", "l_linestatus"],
                           [("count", None), ("sum", "l_quantity"), ("avg", "l_quantity"),
                            ("max", "l_quantity"), ("min", "l_quantity")])


# Reference SQL (DuckDB) over the landed tables, one statement per job above.

# Points of every distinct pack: element i (one-based here) is at ts + i - 1
# minutes; null and NaN elements are dropped.
PACK_POINTS_CTE = """
WITH packs AS (SELECT DISTINCT prefix, ts, tags, value FROM metric_packs),
elements AS (SELECT prefix, ts, tags, unnest(value) AS v, generate_subscripts(value, 1) AS i
             FROM packs),
points AS (
  SELECT prefix, tags['site'] AS site, tags['cluster'] AS cluster,
         tags['hostname'] AS hostname, tags['rack'] AS rack,
         ts + to_minutes(CAST(i - 1 AS BIGINT)) AS point_ts, v AS value
  FROM elements WHERE v IS NOT NULL AND NOT isnan(v)
)
"""

# Points of the call-queue metric inside [2026-03-05, 2026-03-12) and their
# hourly buckets counted from the range start.
RPC_RANGE_CTE = PACK_POINTS_CTE + """
, rpc_points AS (
  SELECT * FROM points
  WHERE prefix = 'hadoop.namenode.rpc.callqueuelength'
    AND point_ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
    AND point_ts < TIMESTAMPTZ '2026-03-12 00:00:00+00'
), rpc_buckets AS (
  SELECT site, coalesce(hostname, 'unassigned') AS hostname,
         CAST(floor((epoch_us(point_ts) - epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00'))
                    / 3600000000) AS BIGINT) AS bucket,
         count(*) AS cnt, sum(value) AS total, sum(value) / count(*) AS mean,
         max(value) AS hi, min(value) AS lo
  FROM rpc_points GROUP BY ALL
)
"""

METRIC_UNPACK_SQL = RPC_RANGE_CTE + "SELECT * FROM rpc_points"

TIMESERIES_AGGREGATE_SQL = RPC_RANGE_CTE + "SELECT * FROM rpc_buckets"

TIMESERIES_DENSE_SQL = RPC_RANGE_CTE + """
, hosts AS (SELECT DISTINCT site, hostname FROM rpc_buckets),
slots AS (SELECT h.site, h.hostname, k.k, coalesce(b.total, 0.0) AS total
          FROM hosts h CROSS JOIN range(168) k(k)
          LEFT JOIN rpc_buckets b ON b.site IS NOT DISTINCT FROM h.site
                                 AND b.hostname = h.hostname AND b.bucket = k.k)
SELECT site, hostname, list(total ORDER BY k) AS sums FROM slots GROUP BY site, hostname
"""

TOP_SERIES_SQL = RPC_RANGE_CTE + """
, ranked AS (
  SELECT site, hostname,
         row_number() OVER (ORDER BY sum(total) DESC, site ASC, hostname ASC) AS rank
  FROM rpc_buckets GROUP BY site, hostname
)
SELECT r.rank, b.site, b.hostname, b.bucket, b.total
FROM rpc_buckets b JOIN ranked r ON r.site IS NOT DISTINCT FROM b.site
                                AND r.hostname = b.hostname
WHERE r.rank <= 5
"""

METRIC_DOWNSAMPLE_SQL = PACK_POINTS_CTE + """
SELECT prefix, site, CAST(point_ts AS DATE) AS day, min(value) AS lo, max(value) AS hi,
       count(*) AS cnt, sum(value) AS total, avg(value) AS mean
FROM points GROUP BY ALL
"""

SCALE_PACKED_METRIC_SQL = """
SELECT DISTINCT prefix, ts, tags, list_transform(value, lambda x: x / 1024.0) AS gib
FROM (SELECT DISTINCT prefix, ts, tags, value FROM metric_packs
      WHERE prefix = 'hadoop.namenode.jvm.memheapusedm')
"""

METRIC_GROUP_STATS_SQL = PACK_POINTS_CTE + """
SELECT coalesce(site, 'unassigned') AS site, coalesce(rack, 'unassigned') AS rack,
       count(*) AS cnt, sum(value) AS total, avg(value) AS mean, max(value) AS hi,
       min(value) AS lo
FROM points WHERE prefix = 'hadoop.datanode.bytesread' GROUP BY ALL
"""
