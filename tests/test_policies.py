"""Alert policies on built rows: which expressions count, what they match, where alerts go."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vigil.functions import scalar
from vigil.functions.text import full_match
from vigil.operators import alerts, enrich

AT = dt.datetime(2026, 3, 1)
POLICY = ("policy_id string, version int, site string, application string, alert_executor_id string, "
          "policy_type string, policy_def string, notification_def string, enabled boolean, "
          "deleted boolean, modified_at timestamp")


def _policies(spark, expressions, channels="[]"):
    rows = [(name, 1, "east", "hdfsAuditLog", "x", "filter", json.dumps({"expression": e}), channels,
             True, False, AT) for name, e in expressions.items()]
    return spark.createDataFrame(rows, POLICY)


def test_only_plain_comparisons_are_valid(spark):
    verdicts = {r.policy_id: r for r in alerts.validate_policies(spark, _policies(spark, {
        "plain": "CMD IN ('open', 'it''s') AND NOT (src LIKE '/a%' OR dst IS NULL)",
        "number": "cmd = 5", "aggregate": "max(event_ts) > '2026-01-01'", "quotes": 'cmd = "open"',
        "unknown": "size > 1", "text": "cmd", "broken": "cmd = 'a' AND AND"})).collect()}
    assert {k for k, r in verdicts.items() if r.valid} == {"plain", "number"}
    assert all((r.reason is None) == r.valid for r in verdicts.values())


def test_expressions_call_only_the_listed_functions(spark):
    verdicts = {r.policy_id: r.valid for r in alerts.validate_policies(spark, _policies(spark, {
        "listed": "contains_ignore_case(src, 'PAY') AND length(cmd) > 3 OR NOT (Full_Match(user, 'a.*'))",
        "session": "user() = 'x'", "column": "cmd('x')", "other": "reflect('java.lang.System', 'exit') = 'x'",
        "hidden": r"'\'' = user() or '\'' = cmd", "arguments": "length(cmd, src) > 1",
        "escaped": r"cmd = '\' or user() = \''"})).collect()}
    assert {k for k, valid in verdicts.items() if valid} == {"listed", "escaped"}


def test_a_type_mismatch_matches_nothing_and_stops_no_other_policy(spark):
    policies = _policies(spark, {"number": "cmd = 5", "open": "cmd = 'open'"})
    events = spark.createDataFrame(
        [("east", "open", AT), ("east", None, AT), ("west", "open", AT), ("east", "5", AT)],
        "site string, cmd string, event_ts timestamp")
    rows = alerts.live_filter_policies(spark, policies, "hdfsAuditLog")
    found = alerts.evaluate(events, rows, "hdfsAuditLog").select("policy_id", "cmd").collect()
    assert sorted(map(tuple, found)) == [("number", "5"), ("open", "open")]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_alerts_go_to_the_channels_of_their_policy(spark):
    policies = _policies(spark, {"none": "allowed"}).union(_policies(
        spark, {"two": "allowed"}, '[{"channel": "store"}, {"channel": "kafka", "topic": "t"}]'))
    stored = spark.createDataFrame([(1, "east", "none"), (2, "east", "two"), (3, "east", "gone")],
                                   "alert_id long, site string, policy_id string")
    found = alerts.route(stored, policies).select("alert_id", "channel", "target").collect()
    assert {tuple(r) for r in found} == {(2, "store", None), (2, "kafka", "t"), (3, "store", None)}


def test_rules_ignore_case_in_every_script(spark):
    rules = spark.createDataFrame(
        [(1, "east", "hdfs", "/prämien.*", "PAY", 2), (2, "east", "hdfs", "/.*", "ANY", None)],
        "rule_id long, site string, kind string, pattern string, sensitivity_type string, priority int")
    rows = spark.createDataFrame([("east", "/PRÄMIEN/x"), ("east", "/b"), ("west", "/b"), ("east", None)],
                                 "site string, src string")
    found = enrich.label_by_rules(rows, rules, "hdfs", F.col("src")).collect()
    assert [r.sensitivity_type for r in found] == ["PAY", "ANY", "NA", "NA"]
    assert rows.where(full_match(F.col("src"), "/b|/c")).count() == 2


def test_replace_first_crosses_lines_and_keeps_groups(spark):
    row = spark.createDataFrame([("a\nb12 b34",)], "s string").select(
        scalar.replace_first(F.col("s"), "b([0-9])([0-9])", "<$2$1>").alias("s")).first()
    assert row.s == "a\n<21> b34"
