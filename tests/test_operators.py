"""Operators checked against brute-force versions on small rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vigil.functions.text import normalize_path, principal_user, strip_ws
from vigil.operators import ordered, sequential

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def test_normalize_path(spark):
    rows = [("a/b/././../c",), ("/a//b/",), ("/../x",), ("/",), (None,), ("/dàta/ a b/./c",)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string")
           .select(normalize_path(F.col("p"))).collect()]
    assert got == ["/a/c", "/a/b", "/x", "/", None, "/dàta/ a b/c"]
    # Applying the rule twice equals applying it once.
    twice = spark.createDataFrame(rows, "p string").select(
        (normalize_path(normalize_path(F.col("p"))) == normalize_path(F.col("p"))).alias("ok"))
    assert all(r.ok in (True, None) for r in twice.collect())


def test_resolved_paths_with_dots_and_slashes(spark):
    rows = {"/a/b.c": "/a/b.c", "/.staging/x": "/.staging/x", "/a/..": "/", "/a/.": "/a", "/a..": "/a..",
            "a": "/a", "": "/", "//a": "/a", "/a /b": "/a /b"}
    got = spark.createDataFrame([(p,) for p in rows], "p string").select("p", normalize_path(F.col("p")).alias("n"))
    assert {r.p: r.n for r in got.collect()} == rows


def test_white_space_is_stripped_at_both_ends(spark):
    rows = {" \t\n a b\r\f\x0b ": "a b", "\u00a0a\u2003": "\u00a0a\u2003", " ": "", "a": "a"}
    got = spark.createDataFrame([(p,) for p in rows], "p string").select("p", strip_ws(F.col("p")).alias("n"))
    assert {r.p: r.n for r in got.collect()} == rows


def test_principal_user(spark):
    rows = [("user1@REALM (auth:KERBEROS)",), ("hadoop/host@REALM (auth:KERBEROS)",),
            ("bob (auth:SIMPLE)",), ("plain",)]
    got = [r[0] for r in spark.createDataFrame(rows, "u string")
           .select(principal_user(F.col("u"))).collect()]
    assert got == ["user1", "hadoop", "bob", "plain"]


def _events(n=300, keys=("a", "b", None), seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # Coarse times so many rows share a timestamp, spread over two days.
        t = T0 + dt.timedelta(seconds=rnd.randrange(0, 2 * 86400 // 30) * 30)
        out.append((i, rnd.choice(keys), t, rnd.random() < 0.3, float(rnd.randrange(0, 50))))
    return out


SCHEMA = "id long, k string, ts timestamp, flag boolean, v double"


def test_sliding_time_aggregate_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMA)
    T = ordered.micros(10, "minute")
    got = {r.id: (r.c, r.s) for r in ordered.sliding_time_aggregate(
        ordered.sliding_time_aggregate(df, ["k"], "ts", T, "count", out="c"),
        ["k"], "ts", T, "sum", value="v", out="s").collect()}
    for i, k, t, _, _ in rows:
        win = [r for r in rows if r[1] == k and t - dt.timedelta(minutes=10) < r[2] <= t]
        assert got[i] == (len(win), sum(r[4] for r in win))


def test_last_rows_count_matches_brute_force(spark):
    rows = _events(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.n for r in ordered.last_rows_count(df, ["k"], ["ts", "id"], "ts",
                                                        F.col("flag"), 5, "n").collect()}
    for k in ("a", "b", None):
        seq = sorted([r for r in rows if r[1] == k], key=lambda r: (r[2], r[0]))
        for j, r in enumerate(seq):
            assert got[r[0]] == sum(1 for x in seq[max(0, j - 4):j + 1] if x[3])


def test_next_match_matches_brute_force(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    out = ordered.next_match(df, ["k"], ["ts", "id"], "ts", F.col("flag"), "nxt")
    got = {r.id: (r.nxt.id if r.nxt else None) for r in out.collect()}
    for k in ("a", "b", None):
        seq = sorted([r for r in rows if r[1] == k], key=lambda r: (r[2], r[0]))
        for j, r in enumerate(seq):
            later = [x for x in seq[j + 1:] if x[3]]
            assert got[r[0]] == (later[0][0] if later else None)


def test_running_max_and_row_numbers(spark):
    rows = _events(seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    rm = {r.id: r.m for r in ordered.running_max(df, ["k"], ["ts", "id"], "ts", "v", "m").collect()}
    rn = {r.id: r.n for r in ordered.global_row_number(df, ["k"], ["ts", "id"], "ts", "n").collect()}
    for k in ("a", "b", None):
        seq = sorted([r for r in rows if r[1] == k], key=lambda r: (r[2], r[0]))
        for j, r in enumerate(seq):
            assert rm[r[0]] == max(x[4] for x in seq[:j + 1])
            assert rn[r[0]] == j + 1


def test_anchored_batches_example(spark):
    rows = [("h", minutes(m), i, 1.0 + i) for i, m in enumerate([0, 9, 15, 24, 25])]
    df = spark.createDataFrame(rows, "host string, ts timestamp, n long, p double")
    out = sequential.anchored_batches(df, ["host"], "ts", ["ts", "n"],
                                      ordered.micros(10, "minute"), "p")
    got = sorted((r.batch_start, r.cnt, r.closed) for r in out.collect())
    assert got == [(minutes(0), 2, True), (minutes(15), 2, True), (minutes(25), 1, False)]


def test_suppress_duplicates_example(spark):
    rows = [(i, "s", "p", minutes(m), 10) for i, m in enumerate([0, 9, 15, 24, 25])]
    rows += [(10, "s", "q", minutes(0), -1), (11, "s", "r", minutes(0), None),
             (12, "s", "r", minutes(1), None)]
    df = spark.createDataFrame(rows, "alert_id long, site string, policy_id string, "
                                     "ts timestamp, iv int")
    out = sequential.suppress_duplicates(df, ["site", "policy_id"], "ts", ["ts", "alert_id"], "iv")
    assert sorted(r.alert_id for r in out.collect()) == [0, 2, 4, 11, 12]


def test_fill_forward_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for k in ("a", "b", None):
        # Gaps in the positions, runs of nulls and a key whose first rows are null.
        pos = sorted(rnd.sample(range(0, 200), 60))
        for p in pos:
            rows.append((k, p, None if rnd.random() < 0.6 else float(p)))
    df = spark.createDataFrame(rows, "k string, p long, v double")
    got = {(r.k, r.p): r.f for r in ordered.fill_forward(df, ["k"], "p", "v", "f",
                                                         block=7).collect()}
    assert len(got) == len(rows)
    for k, p, _ in rows:
        earlier = [r[2] for r in rows if r[0] == k and r[1] <= p and r[2] is not None]
        want = earlier[-1] if earlier else None
        assert got[(k, p)] == want


def test_policy_snapshot_diff_on_built_rows(spark):
    from vigil.operators import alerts, tables

    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 15)
    day = dt.timedelta(days=1)
    # (site, policy_id, version, modified_at, deleted, severity, dedupe_def)
    rows = [
        ("s", "kept", 1, t1 - day, False, 1, None),
        ("s", "kept", 2, t1 + day, False, 1, None),        # version bump only, nulls equal
        ("s", "changed", 1, t1 - day, False, 1, "d"),
        ("s", "changed", 2, t1 + day, False, 3, "d"),      # severity differs
        ("s", "added", 1, t1 + day, False, 1, None),
        ("s", "deleted", 1, t1 - day, False, 1, None),
        ("s", "deleted", 2, t2 - day, True, 1, None),      # deleted before the second snapshot
        ("s", "late", 1, t1 - day, False, 1, None),
        ("s", "late", 2, t2 + day, False, 5, None),        # edited after the second snapshot
        ("s", "gone_early", 1, t1 - 2 * day, True, 1, None),  # absent from both snapshots
    ]
    pol = spark.createDataFrame(rows, "site string, policy_id string, version int, "
                                      "modified_at timestamp, deleted boolean, severity int, "
                                      "dedupe_def string")
    diff = tables.snapshot_diff(alerts.policies_as_of(pol, t1), alerts.policies_as_of(pol, t2),
                                ["site", "policy_id"], ["severity", "dedupe_def"])
    got = sorted(tuple(r) for r in diff.collect())
    assert got == [("s", "added", "added", None, 1), ("s", "changed", "changed", 1, 2),
                   ("s", "deleted", "deleted", 1, None)]


def test_previous_row_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: (r.prev_v, r.prev_id) for r in ordered.previous_row(
        df, ["k"], ["ts", "id"], "ts", ["v", "id"]).collect()}
    assert len(got) == len(rows)
    for i, k, t, _, _ in rows:
        before = sorted((r for r in rows if r[1] == k and (r[2], r[0]) < (t, i)),
                        key=lambda r: (r[2], r[0]))
        assert got[i] == ((before[-1][4], before[-1][0]) if before else (None, None))
