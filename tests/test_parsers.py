"""Log parsers compared with plain-Python readings of the same line rules."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from vigil.plans.common import auth_events, gc_events, hbase_events, hdfs_events

WS = " \t\n\r\f\v"
TIME = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3})")


def _time(line):
    m = TIME.match(line)
    if not m:
        return None
    try:
        t = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t + dt.timedelta(milliseconds=int(m.group(2)))


def _principal(u):
    for sep in ("/", "@", "("):
        if sep in u:
            return u.split(sep, 1)[0].strip(WS)
    return u.strip(WS)


def _rows(path):
    return pq.read_table(path).to_pylist()


def _hdfs_expected(rows):
    out = {}
    markers = ["allowed=", "ugi=", "ip=/", "cmd=", "src=", "dst=", "perm="]
    for r in rows:
        line, key = r["line"], (r["msg_partition"], r["msg_offset"])
        if key in out or line is None:
            continue
        t = _time(line)
        if t is None:
            continue
        pos, cuts = len(TIME.match(line).group(0)), []
        for m in markers:
            i = line.find(m, pos)
            if i < 0:
                break
            cuts.append((i, i + len(m)))
            pos = i + len(m)
        if len(cuts) < len(markers):
            continue
        f = [line[cuts[i][1]:cuts[i + 1][0]].strip(WS) for i in range(len(markers) - 1)]
        if f[0] not in ("true", "false"):
            continue
        out[key] = (r["site"], t, f[0] == "true", _principal(f[1]), f[2], f[3],
                    None if f[4] == "null" else f[4], None if f[5] == "null" else f[5])
    return out


def test_hdfs_audit_parse(spark, small_dir):
    exp = _hdfs_expected(_rows(os.path.join(small_dir, "audit_lines.parquet")))
    got = {(r.msg_partition, r.msg_offset): (r.site, r.event_ts, r.allowed, r.user, r.host,
                                             r.cmd, r.src, r.dst)
           for r in hdfs_events(spark, small_dir).collect()}
    assert got == exp


HB = re.compile(r"context: \(\s*user=(.*?),\s*scope=(.*?),\s*family=(.*?),\s*action=(.*?)\)",
                re.S)


def test_hbase_audit_parse(spark, small_dir):
    exp = {}
    for r in _rows(os.path.join(small_dir, "hbase_lines.parquet")):
        line = r["line"]
        if r["msg_offset"] in exp or line is None or _time(line) is None:
            continue
        st = re.search(r"Access (allowed|denied)", line)
        ctx = HB.search(line)
        if not st or not ctx:
            continue
        user, scope, fam, action = (x.strip(WS) for x in ctx.groups())
        if scope != "GLOBAL":
            scope = (scope if ":" in scope else "default:" + scope) + (":" + fam if fam else "")
        addr = re.search(r"remote address: /?([^;]*)", line)
        req = re.search(r"request: ([^;]*)", line)
        exp[r["msg_offset"]] = (_time(line), _principal(user),
                                addr.group(1).strip(WS) if addr else "",
                                req.group(1).strip(WS) if req else "", st.group(1), scope, action)
    got = {r.msg_offset: (r.event_ts, r.user, r.host, r.request, r.status, r.scope, r.action)
           for r in hbase_events(spark, small_dir).collect()}
    assert got == exp


def test_auth_parse(spark, small_dir):
    exp = {}
    pat = re.compile(r"^(\S+ \S+)\s+\S+\s+\S+:\s(.*)$", re.S)
    for r in _rows(os.path.join(small_dir, "auth_lines.parquet")):
        line = r["line"]
        if r["msg_offset"] in exp or line is None or _time(line) is None:
            continue
        m = pat.match(line)
        if not m:
            continue
        words = m.group(2).strip(WS).split()
        if len(words) < 4:
            continue
        exp[r["msg_offset"]] = (_time(line), _principal(words[3]), words[1].lower() == "successful")
    got = {r.msg_offset: (r.event_ts, r.user, r.allowed)
           for r in auth_events(spark, small_dir).collect()}
    assert got == exp


def test_gc_parse_shapes(spark, small_dir):
    got = gc_events(spark, small_dir)
    rows = {(r.path, r.line_no): r for r in got.collect()}
    raw = {(r["path"], r["line_no"]): r["line"] for r in
           _rows(os.path.join(small_dir, "gc_lines.parquet"))}
    for key, r in rows.items():
        line = raw[key]
        if r.event_type == "ParNew":
            m = re.search(r"ParNew[^:\]]*: (\d+)K->\d+K\((\d+)K\)", line)
            assert (r.young_used_kb, r.young_total_kb) == (int(m.group(1)), int(m.group(2)))
        if r.perm_used_kb is not None:
            assert f"CMS Perm : {r.perm_used_kb}K->" in line
        head = line.split("[Times")[0]
        nums = re.findall(r"([0-9]+(?:\.[0-9]+)?) secs\]", head)
        assert r.paused_sec == (float(nums[-1]) if nums and "[Times" in line else None)
    # Every concurrent-mode failure continues a line that carries the time.
    assert all(r.event_ts is not None for r in rows.values())
