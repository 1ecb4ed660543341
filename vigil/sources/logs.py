"""Parsers from raw log records to typed events.

Each parser is a pure DataFrame transform built from regular-expression column
functions, so it runs unchanged on a batch table and on a streaming frame.
Lines that do not parse are kept apart as rejects (with their record key)
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import (ISO_TIME_RE, LOG_TIME_RE, parse_iso_time,
                                  parse_log_time, principal_user, strip_ws)
from vigil.operators.ordered import fill_forward

# --------------------------------------------------------------------------
# HDFS audit log
# --------------------------------------------------------------------------

# Markers of an HDFS audit line, in the order they must appear.
HDFS_AUDIT_MARKERS = ["allowed=", "ugi=", "ip=/", "cmd=", "src=", "dst=", "perm="]

HDFS_EVENT_COLUMNS = ["msg_partition", "msg_offset", "site", "event_ts", "allowed",
                      "user", "host", "cmd", "src", "dst"]

# Length of the leading 'YYYY-MM-DD HH:MM:SS,mmm' time.
_LOG_TIME_LEN = 23


def _null_if_text_null(c):
    return F.when(c == "null", F.lit(None).cast("string")).otherwise(c)


def parse_hdfs_audit(raw: DataFrame) -> DataFrame:
    """Add the typed audit fields and a ``parsed`` flag to raw audit records.

    A line parses when it starts with 'YYYY-MM-DD HH:MM:SS,mmm' and holds the
    markers allowed=, ugi=, ip=/, cmd=, src=, dst=, perm= in that order; each
    field is the trimmed text between its marker and the next.  ``allowed``
    must read 'true' or 'false'.  The text 'null' in src and dst becomes null.

    Each marker is searched after the end of the previous one.  Taking the
    first occurrence of each marker in turn gives the same fields as a lazy
    regular expression over the markers, and a substring search costs far less
    than regex backtracking on every line.
    """
    df = raw
    after = f"{_LOG_TIME_LEN + 1}"
    for i, m in enumerate(HDFS_AUDIT_MARKERS):
        df = df.withColumn(f"__p{i}", F.expr(
            f"CASE WHEN {after} > 0 THEN locate('{m}', line, {after}) ELSE 0 END"))
        after = f"__p{i} + {len(m)}" if i == 0 else f"CASE WHEN __p{i} > 0 THEN __p{i} + {len(m)} ELSE 0 END"

    def field(i):
        start = F.col(f"__p{i}") + F.lit(len(HDFS_AUDIT_MARKERS[i]))
        return strip_ws(F.substring(F.col("line"), start, F.col(f"__p{i + 1}") - start))

    # Fields first, in a projection of their own, so each is cut and trimmed
    # once and later expressions refer to it by name.
    head = F.substring(F.col("line"), 1, _LOG_TIME_LEN)
    df = df.select(
        *raw.columns, head.alias("__head"),
        F.coalesce(head.rlike("^" + LOG_TIME_RE + "$") & (F.col("__p6") > 0),
                   F.lit(False)).alias("__found"),
        *[field(i).alias(f"__f{i}") for i in range(len(HDFS_AUDIT_MARKERS) - 1)])
    allowed_txt = F.col("__f0")
    df = df.select(
        *raw.columns,
        F.when(F.col("__found"), parse_log_time(F.col("__head"))).alias("event_ts"),
        F.when(allowed_txt == "true", True).when(allowed_txt == "false", False)
        .alias("allowed"),
        principal_user(F.col("__f1")).alias("user"),
        F.col("__f2").alias("host"),
        F.col("__f3").alias("cmd"),
        _null_if_text_null(F.col("__f4")).alias("src"),
        _null_if_text_null(F.col("__f5")).alias("dst"),
        "__found",
    )
    ok = F.col("__found") & F.col("event_ts").isNotNull() & F.col("allowed").isNotNull()
    typed = ["event_ts", "allowed", "user", "host", "cmd", "src", "dst"]
    # The typed fields leave through a one-row inline.  A filter on them (such
    # as ``parsed``) then stays above it instead of being pushed beneath the
    # projections, where each marker position would be copied into the filter.
    return df.select(*raw.columns, F.inline(F.array(F.struct(
        *[F.col(c) for c in typed], ok.alias("parsed")))))


def hdfs_audit_events(raw: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed HDFS audit events and rejects from ``audit_lines`` records.

    Redelivered copies share (msg_partition, msg_offset) and are counted once.
    Returns ``(events, rejects)``.
    """
    if dedupe:
        raw = raw.dropDuplicates(["msg_partition", "msg_offset"])
    parsed = parse_hdfs_audit(raw)
    events = parsed.where("parsed").select(*HDFS_EVENT_COLUMNS)
    rejects = parsed.where(~F.col("parsed")).select(
        "msg_partition", "msg_offset", "site", "line", "landed_at")
    return events, rejects


# --------------------------------------------------------------------------
# HBase access-controller audit log
# --------------------------------------------------------------------------

_HBASE_HEAD_RE = r"(?s)^(" + LOG_TIME_RE + r").*?Access (allowed|denied)"
_HBASE_CTX_RE = (r"context: \(\s*user=(.*?),\s*scope=(.*?),\s*family=(.*?),"
                 r"\s*action=(.*?)\)")

HBASE_EVENT_COLUMNS = ["msg_offset", "site", "event_ts", "user", "host", "request",
                       "status", "scope", "action"]


def parse_hbase_audit(raw: DataFrame) -> DataFrame:
    """Add typed fields and a ``parsed`` flag to HBase audit records.

    Scope 'GLOBAL' stays as it is; otherwise a scope without namespace gets
    'default:' and a non-empty family is appended as ':family'.
    """
    line = F.col("line")
    head_ok = line.rlike(_HBASE_HEAD_RE)
    ctx_ok = line.rlike(_HBASE_CTX_RE)

    def ctx(i):
        return strip_ws(F.regexp_extract(line, _HBASE_CTX_RE, i))

    scope_txt, family = ctx(2), ctx(3)
    scope = (
        F.when(scope_txt == "GLOBAL", scope_txt)
        .otherwise(F.concat(
            F.when(F.instr(scope_txt, ":") > 0, scope_txt)
            .otherwise(F.concat(F.lit("default:"), scope_txt)),
            F.when(family != "", F.concat(F.lit(":"), family)).otherwise(F.lit(""))))
    )
    df = raw.select(
        "*",
        parse_log_time(F.regexp_extract(line, _HBASE_HEAD_RE, 1)).alias("event_ts"),
        principal_user(ctx(1)).alias("user"),
        strip_ws(F.regexp_extract(line, r"remote address: /?([^;]*)", 1)).alias("host"),
        strip_ws(F.regexp_extract(line, r"request: ([^;]*)", 1)).alias("request"),
        F.regexp_extract(line, _HBASE_HEAD_RE, 2).alias("status"),
        scope.alias("scope"),
        ctx(4).alias("action"),
    )
    ok = F.coalesce(head_ok & ctx_ok, F.lit(False)) & F.col("event_ts").isNotNull()
    return df.withColumn("parsed", ok)


def hbase_audit_events(raw: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed HBase audit events and rejects; copies share ``msg_offset``."""
    if dedupe:
        raw = raw.dropDuplicates(["msg_offset"])
    parsed = parse_hbase_audit(raw)
    events = parsed.where("parsed").select(*HBASE_EVENT_COLUMNS)
    rejects = parsed.where(~F.col("parsed")).select("msg_offset", "site", "line", "landed_at")
    return events, rejects


# --------------------------------------------------------------------------
# Service authorization and RPC authentication log
# --------------------------------------------------------------------------

_AUTH_RE = r"(?s)^(" + LOG_TIME_RE + r")\s+\S+\s+\S+:\s(.*)$"

AUTH_EVENT_COLUMNS = ["msg_offset", "site", "event_ts", "user", "allowed"]


def parse_auth(raw: DataFrame) -> DataFrame:
    """Add ``event_ts``, ``user``, ``allowed`` and ``parsed`` to auth records.

    The message after the logger name needs at least four words.  It is an
    allow when its second word is 'successful' (any case); the user is the
    fourth word through the principal rule.
    """
    line = F.col("line")
    words = F.split(strip_ws(F.regexp_extract(line, _AUTH_RE, 2)), r"\s+")
    df = raw.select(
        "*",
        parse_log_time(F.regexp_extract(line, _AUTH_RE, 1)).alias("event_ts"),
        principal_user(F.get(words, 3)).alias("user"),
        (F.lower(F.get(words, 1)) == "successful").alias("allowed"),
    )
    ok = F.coalesce(line.rlike(_AUTH_RE), F.lit(False)) & (F.size(words) >= 4) \
        & F.col("event_ts").isNotNull()
    return df.withColumn("parsed", ok)


def auth_events(raw: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    if dedupe:
        raw = raw.dropDuplicates(["msg_offset"])
    parsed = parse_auth(raw)
    events = parsed.where("parsed").select(*AUTH_EVENT_COLUMNS)
    rejects = parsed.where(~F.col("parsed")).select("msg_offset", "site", "line", "landed_at")
    return events, rejects


# --------------------------------------------------------------------------
# JVM garbage-collection log
# --------------------------------------------------------------------------

# Collection shapes, tried in this order; the first marker found names the event.
GC_SHAPES = [
    ("PromotionFailure", "[ParNew (promotion failed): "),
    ("ParNew", "[ParNew: "),
    ("CMSInitialMark", "CMS-initial-mark: "),
    ("CMSRemark", "CMS-remark: "),
    ("FullGC", "[Full GC"),
    ("ConcurrentModeFailure", "(concurrent mode failure): "),
]

GC_EVENT_COLUMNS = ["path", "line_no", "host", "event_ts", "event_type", "paused_sec",
                    "young_used_kb", "young_total_kb", "tenured_used_kb",
                    "tenured_total_kb", "perm_used_kb"]


def _first_long(line, patterns_and_groups):
    """First pattern that matches, as a long; null when none does."""
    out = F.lit(None).cast("long")
    for pat, g in reversed(patterns_and_groups):
        out = F.when(line.rlike(pat), F.regexp_extract(line, pat, g).try_cast("long")).otherwise(out)
    return out


def gc_events(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """GC pause events with heap sizes before collection, from ``gc_lines``.

    A line without a leading time takes the time of the nearest earlier line
    of the same file that has one (a concurrent-mode failure continues on a
    line of its own).  Pause seconds are the number before the last ' secs]'
    ahead of '[Times'.  Sizes are in K; absent parts are null.
    """
    if dedupe:
        raw = raw.dropDuplicates(["path", "line_no"])
    line = F.col("line")
    own_ts = parse_iso_time(F.regexp_extract(line, "^(" + ISO_TIME_RE + ")", 1))
    # Filling a missing time looks back within one rotated file only.
    df = fill_forward(raw.withColumn("__own_ts", own_ts), ["path"], "line_no", "__own_ts",
                      "event_ts").drop("__own_ts")

    etype = F.lit(None).cast("string")
    for name, marker in reversed(GC_SHAPES):
        etype = F.when(F.instr(line, marker) > 0, F.lit(name)).otherwise(etype)

    before_times = F.substring_index(line, "[Times", 1)
    paused = F.when(
        F.instr(line, "[Times") > 0,
        F.regexp_extract(before_times, r"(?s).*[^0-9.]([0-9]+(?:\.[0-9]+)?) secs\]", 1)
    )
    young_re = r"ParNew[^:\]]*: (\d+)K->(\d+)K\((\d+)K\)"
    yg_re = r"YG occupancy: (\d+) K \((\d+) K\)"
    ten = [r"CMS-initial-mark: (\d+)K\((\d+)K\)", r"CMS-remark: (\d+)K\((\d+)K\)",
           r"CMS: (\d+)K->(\d+)K\((\d+)K\)", r"failure\): (\d+)K->(\d+)K\((\d+)K\)"]
    out = df.select(
        "path", "line_no", "host", "event_ts",
        etype.alias("event_type"),
        F.nullif(paused, F.lit("")).try_cast("double").alias("paused_sec"),
        _first_long(line, [(young_re, 1), (yg_re, 1)]).alias("young_used_kb"),
        _first_long(line, [(young_re, 3), (yg_re, 2)]).alias("young_total_kb"),
        _first_long(line, [(ten[0], 1), (ten[1], 1), (ten[2], 1), (ten[3], 1)])
        .alias("tenured_used_kb"),
        _first_long(line, [(ten[0], 2), (ten[1], 2), (ten[2], 3), (ten[3], 3)])
        .alias("tenured_total_kb"),
        _first_long(line, [(r"CMS Perm : (\d+)K->", 1)]).alias("perm_used_kb"),
    )
    return out.where(F.col("event_type").isNotNull())
