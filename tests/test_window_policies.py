"""Window policies on streams that land in any order, against a plain count of every window."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vigil.operators.window_policies import rules
from vigil.plans.common import auth_events, gc_events
from vigil.plans.gc import policy_events
from vigil.plans.policy import enriched_hdfs_events
from vigil.streaming import window_alerts

SPECS = {
    "uploads": ("hdfsAuditLog", {"filter": "cmd LIKE 'user:copy%'", "groupBy": ["user", "host"], "window": "2 hours",
                                 "aggregate": "count", "op": ">=", "threshold": 1}),
    "deletes": ("hdfsAuditLog", {"filter": "cmd = 'delete'", "groupBy": ["USER"], "window": "10 minutes",
                                 "aggregate": "count", "op": ">", "threshold": 6}),
    "logins": ("securityLog", {"filter": "NOT allowed", "groupBy": [], "window": "1 hour", "aggregate": "count",
                               "op": ">=", "threshold": 9}),
    "pauses": ("gcLog", {"filter": "true", "groupBy": ["host"], "window": "90 minutes", "aggregate": "avg",
                         "field": "paused_gc_time_sec", "op": "<", "threshold": 0.05}),
    "broken": ("gcLog", {"filter": "size > 1", "groupBy": ["host"], "window": "90 minutes", "aggregate": "count",
                         "op": "<", "threshold": 5}),
    "function": ("gcLog", {"filter": "user() = 'x'", "groupBy": [], "window": "1 minute", "aggregate": "count",
                           "op": "<", "threshold": 5}),
}
SCHEMA = ("site string, policy_id string, version int, application string, policy_type string, policy_def string, "
          "dedupe_def string, notification_def string, enabled boolean, deleted boolean, modified_at timestamp")
UTC = dt.timezone.utc


def _row(name, version=1, at=dt.datetime(2026, 1, 1, tzinfo=UTC), enabled=True, site="east", **changed):
    app, spec = SPECS[name]
    return (site, name, version, app, "window", json.dumps(spec | changed), None, "[]", enabled, False, at)


@pytest.fixture(scope="module")
def events(spark, small_dir):
    """All events by application, as dictionaries with their ids."""
    frames = {
        "hdfsAuditLog": (enriched_hdfs_events(spark, small_dir), F.concat_ws(":", "msg_partition", "msg_offset", "cmd")),
        "securityLog": (auth_events(spark, small_dir), F.col("msg_offset").cast("string")),
        "gcLog": (policy_events(gc_events(spark, small_dir)), F.concat_ws(":", "path", "line_no")),
    }
    return {app: [r.asDict() for r in df.withColumn("event_id", i).where("site = 'east' and event_ts is not null").collect()]
            for app, (df, i) in frames.items()}


TESTS = {"uploads": lambda e: e["cmd"].startswith("user:copy"), "deletes": lambda e: e["cmd"] == "delete",
         "logins": lambda e: not e["allowed"], "pauses": lambda e: True}


def _plain(events, name, spec, start=None, end=None):
    """Alerts of one policy: for each event, a look at all others."""
    app = SPECS[name][0]
    size, unit = spec["window"].split()
    window = dt.timedelta(**{unit.rstrip("s") + "s": int(size)})
    groups = {}
    for e in events[app]:
        at = e["event_ts"].replace(tzinfo=UTC)
        if TESTS[name](e) and (start is None or at >= start) and (end is None or at < end):
            groups.setdefault(tuple(e[c.lower()] for c in spec["groupBy"]), []).append(e)
    found = {}
    for group in groups.values():
        for e in group:
            past = [p for p in group if e["event_ts"] - window < p["event_ts"] <= e["event_ts"]]
            value = float(len(past))
            if spec["aggregate"] == "avg":
                values = [p["paused_gc_time_sec"] for p in past if p["paused_gc_time_sec"] is not None]
                value = sum(values) / len(values) if values else None
            if value is not None and eval(f"value {spec['op']} {spec['threshold']}"):
                found[name, e["event_id"]] = round(value, 6)
    return found


def _landed(small_dir, parts):
    """The logs in several lots, the newest first, each with copies of some later records."""
    folders = []
    for k in range(parts):
        folders.append(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        for name in ("audit_lines", "auth_lines", "gc_lines"):
            rows = pq.read_table(os.path.join(small_dir, f"{name}.parquet")).sort_by([("landed_at", "descending")])
            cuts = [len(rows) * i // parts for i in range(parts + 1)]
            lot = pa.concat_tables([rows.slice(cuts[k], cuts[k + 1] - cuts[k]), rows.slice(0, 40)])
            pq.write_table(lot, os.path.join(folders[-1], f"{name}_{k}.parquet"))
    return folders


def test_alerts_equal_a_plain_count_whatever_lands_first(spark, small_dir, events):
    policies = spark.createDataFrame([_row(n) for n in SPECS] + [_row("deletes", site="west", threshold=10 ** 6)], SCHEMA)
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ("sensitivity_rules.parquet", "ip_zones.parquet"):
        shutil.copy(os.path.join(small_dir, name), landing)
    for lot in _landed(small_dir, 3):
        for name in os.listdir(lot):
            os.rename(os.path.join(lot, name), os.path.join(landing, name))
        found = window_alerts.run(spark, landing, lambda: policies, out_dir=out).collect()
    expected = {}
    for name in TESTS:
        one = _plain(events, name, SPECS[name][1])
        assert one, name
        expected |= one
    assert {(r.policy_id, r.event_id): round(r.value, 6) for r in found} == expected
    assert len(found) == len(expected) and {r.site for r in found} == {"east"}


def test_each_version_rules_its_own_time(spark, small_dir, events):
    first, second, third, last = (dt.datetime(2026, 3, d, tzinfo=UTC) for d in (3, 9, 12, 20))
    policies = spark.createDataFrame([
        _row("deletes", 1, first, threshold=0), _row("deletes", 2, second, threshold=0),
        _row("deletes", 3, third, threshold=0, window="2 days"),
        _row("deletes", 4, last, enabled=False), _row("logins", 1, first)], SCHEMA)
    found = window_alerts.run(spark, small_dir, lambda: policies, by_version=True).collect()
    # The second version changes nothing, so its window carries on from the first one's.
    spec = SPECS["deletes"][1]
    expected = (_plain(events, "deletes", spec | {"threshold": 0}, first, third)
                | _plain(events, "deletes", spec | {"threshold": 0, "window": "2 days"}, third, last)
                | _plain(events, "logins", SPECS["logins"][1], first))
    assert {(r.policy_id, r.event_id): r.value for r in found} == expected
    at = {r.event_id: r.event_ts.replace(tzinfo=UTC) for r in found if r.policy_id == "deletes"}
    assert {r.version for r in found} == {1, 2, 3}
    assert all(r.version == 1 + (at[r.event_id] >= second) + (at[r.event_id] >= third)
               for r in found if r.policy_id == "deletes")


def test_definitions_that_cannot_run_are_skipped(spark):
    wrong = [{"window": "soon"}, {"window": "0 minutes"}, {"aggregate": "median"}, {"field": None}, {"op": "~"},
             {"aggregate": "sum", "field": "host"}, {"groupBy": ["rack"]}, {"threshold": "many"}, {"groupBy": 5}]
    rows = [_row("pauses", site=str(k), **w) for k, w in enumerate(wrong)]
    rows += [("x", "text", 1, "gcLog", "window", t, None, None, True, False, None) for t in ("{", None, "[]", "3")]
    assert rules(spark, spark.createDataFrame(rows, SCHEMA)) == []
