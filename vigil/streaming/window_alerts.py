"""Window policies on log streams, right in whatever order the records land.

Events that count for a policy are kept in a table.  A micro-batch adds its own and then
counts the windows of the hours anew that these can change; the last count of an hour is the
one that holds.  Some events depend on others that may land later: an upload on its five
steps, a collection's time on the lines before it.  Those are derived again, for one user and
host or one log file at a time, when more of it lands.

Everything is written in folders named by the micro-batch, so one that is repeated after a
stop overwrites its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import sequences, tables
from vigil.operators.ordered import MICROS, null_safe_join
from vigil.operators.window_policies import Rule, counted_events, over_threshold, rules
from vigil.plans.gc import policy_events
from vigil.plans.policy import enriched
from vigil.session import path_exists, run_dir, use_utc
from vigil.sources import logs
from vigil.sources.tables import read_table
from vigil.streaming.ingest import AUDIT_SCHEMA, AUTH_SCHEMA, GC_SCHEMA, read_landed, run_ingest

HOUR = MICROS["hour"]
RESULT = ("site string, policy_id string, application string, event_id string, event_ts timestamp, "
          "value double, version int")


def _hour() -> Column:
    return F.floor(F.unix_micros("event_ts") / F.lit(HOUR))


class _Counts:
    """Tables of one stream: counted events, units derived anew, hours counted anew, alerts."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = os.path.join(self.base, name, f"batch={batch_id}")
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        """What the micro-batches before this one (or all) have written."""
        path = os.path.join(self.base, name)
        if before == 0 or not path_exists(self.spark, path):
            return None
        rows = self.spark.read.parquet(path)
        return rows if before is None else rows.where(F.col("batch") < before)

    def add(self, counted: DataFrame, units: DataFrame | None, ruling: list[Rule], batch_id: int) -> None:
        """Take in newly counted events and count the hours that they can change.

        ``units`` names what was derived anew; its earlier events no longer hold.
        """
        new = self.write(counted.withColumn("hour", _hour()), "counted", batch_id)
        changed, rows = new.select("hour"), new
        old = self.read("counted", batch_id)
        if units is not None:
            units = self.write(units, "units", batch_id)
        if old is not None:
            made = self.read("units", batch_id)
            if made is not None:
                last = made.groupBy("unit").agg(F.max("batch").alias("last"))
                old = old.join(last, "unit", "left").where("last is null or last = batch").drop("last")
            if units is not None:
                changed = changed.union(old.join(units, "unit", "left_semi").select("hour"))
                old = old.join(units, "unit", "left_anti")
            rows = new.unionByName(old.select(*new.columns))
        reach = max((r.window_us for r in ruling), default=0) // HOUR + 1
        changed = self.write(changed.distinct().select(F.explode(F.sequence(
            "hour", F.col("hour") + reach)).alias("hour")).distinct(), "recounted", batch_id)
        # One row for each hour, at most.
        needed = changed.select(F.explode(F.sequence(F.col("hour") - reach, "hour")).alias("hour")).distinct()
        found = over_threshold(rows.join(needed, "hour", "left_semi").drop("unit"), ruling)
        self.write(found.join(changed, "hour", "left_semi"), "alerts", batch_id)

    def alerts(self) -> DataFrame | None:
        found, counted = self.read("alerts"), self.read("recounted")
        if found is None:
            return None
        last = counted.groupBy("hour").agg(F.max("batch").alias("batch"))
        return found.join(last, ["hour", "batch"], "left_semi")


def _audit_batch(spark: SparkSession, data_dir: str, base: str, counts: _Counts,
                 ruling: Callable[[], list[Rule]]) -> Callable[[int], None]:
    pair = F.to_json(F.struct("user", "host"), {"ignoreNullFields": "false"})
    event_id = F.concat_ws(":", "msg_partition", "msg_offset", "cmd")

    def step(batch_id: int) -> None:
        events = spark.read.parquet(os.path.join(base, "events"))
        fresh = events.where(F.col("batch") == batch_id)
        current = ruling()
        direct = counted_events(enriched(spark, data_dir, sequences.direct_commands(fresh)), current,
                                "hdfsAuditLog", event_id)
        pairs = tables.write_snapshot(spark, sequences.upload_steps(fresh).select("user", "host").distinct(),
                                      "window_alerts", "pairs")
        steps = sequences.upload_steps(events.where(F.col("batch") <= batch_id))
        uploads = sequences.copy_from_local(null_safe_join(steps, pairs, ["user", "host"], "left_semi"))
        derived = enriched(spark, data_dir, uploads.withColumn("unit", pair))
        counts.add(direct.unionByName(counted_events(derived, current, "hdfsAuditLog", event_id)),
                   pairs.select(pair.alias("unit")), current, batch_id)

    return step


def run(spark: SparkSession, data_dir: str, policies: Callable[[], DataFrame], out_dir: str | None = None,
        files_per_batch: int | None = None, by_version: bool = False) -> DataFrame:
    """Alerts of all window policies on the HDFS audit, authentication and GC logs.

    One row for each policy and event at which the policy's aggregate over the window that
    ends there meets the threshold.  ``policies`` is read again at each micro-batch, so edits
    apply to the events that land from then on.  ``by_version`` lets each version of a policy
    rule its own time.  Pass the same ``out_dir`` to carry on after a stop.
    """
    use_utc(spark)
    base = out_dir or run_dir(spark, "window_alerts")
    ruling = lambda: rules(spark, policies(), by_version)
    counts = {name: _Counts(spark, os.path.join(base, name)) for name in ("audit", "auth", "gc")}

    root = counts["audit"].base
    stream = read_landed(spark, data_dir, "audit_lines", AUDIT_SCHEMA, files_per_batch)
    run_ingest(spark, stream, ["msg_partition", "msg_offset"], logs.parse_hdfs_audit, logs.HDFS_EVENT_COLUMNS,
               ["msg_partition", "msg_offset"], root, os.path.join(root, "_checkpoint"),
               _audit_batch(spark, data_dir, root, counts["audit"], ruling))

    auth = counts["auth"].base

    def auth_batch(batch_id: int) -> None:
        current = ruling()
        fresh = spark.read.parquet(os.path.join(auth, "events", f"batch={batch_id}"))
        counted = counted_events(fresh, current, "securityLog", F.col("msg_offset").cast("string"))
        counts["auth"].add(counted, None, current, batch_id)

    stream = read_landed(spark, data_dir, "auth_lines", AUTH_SCHEMA, files_per_batch)
    run_ingest(spark, stream, ["msg_offset"], logs.parse_auth, logs.AUTH_EVENT_COLUMNS, ["msg_offset"], auth,
               os.path.join(auth, "_checkpoint"), auth_batch)

    def gc_batch(lines: DataFrame, batch_id: int) -> None:
        current = ruling()
        paths = counts["gc"].write(lines.dropDuplicates(["path", "line_no"]), "lines", batch_id).select("path").distinct()
        files = counts["gc"].read("lines").where(F.col("batch") <= batch_id).join(paths, "path", "left_semi")
        events = policy_events(logs.gc_events(files)).withColumn("unit", F.col("path"))
        counted = counted_events(events, current, "gcLog", F.concat_ws(":", "path", "line_no"))
        counts["gc"].add(counted, paths.select(F.col("path").alias("unit")), current, batch_id)

    stream = read_landed(spark, data_dir, "gc_lines", GC_SCHEMA, files_per_batch)
    (stream.writeStream.foreachBatch(gc_batch).trigger(availableNow=True)
     .option("checkpointLocation", os.path.join(counts["gc"].base, "_checkpoint")).start().awaitTermination())

    found = spark.createDataFrame([], RESULT)
    for each in counts.values():
        alerts = each.alerts()
        if alerts is not None:
            found = found.unionByName(alerts.select(*found.columns))
    return found


def window_policy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event at which a live window policy's aggregate meets its threshold."""
    found = run(spark, data_dir, lambda: read_table(spark, data_dir, "policies"))
    return found.drop("version")
