"""Column helpers shared by the log parsers and the enrichment steps.

Every helper builds a Spark expression, so the work stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading log time 'YYYY-MM-DD HH:MM:SS,mmm' as written by log4j appenders.
LOG_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}"
# Leading ISO time with zone offset, as written by JVM GC logging.
ISO_TIME_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def principal_user(c: Column) -> Column:
    """User of a Kerberos or simple principal.

    The text before the first '/', else before the first '@', else before the
    first '(', trimmed: ``hdfs/nn1@REALM`` -> ``hdfs``, ``bob@REALM`` -> ``bob``,
    ``bob (auth:SIMPLE)`` -> ``bob``.
    """
    return strip_ws(
        F.when(F.instr(c, "/") > 0, F.substring_index(c, "/", 1))
        .when(F.instr(c, "@") > 0, F.substring_index(c, "@", 1))
        .when(F.instr(c, "(") > 0, F.substring_index(c, "(", 1))
        .otherwise(c)
    )


def parse_log_time(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS,mmm' read as UTC; null when it is not a valid time.

    The zone is appended to the text, so the result does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(F.concat(c, F.lit("+0000")),
                              F.lit("yyyy-MM-dd HH:mm:ss,SSSZ"))


def parse_iso_time(c: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.mmm+hhmm' to a UTC instant; null when invalid."""
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ"))


def normalize_path(c: Column) -> Column:
    """Resolve '.', '..' and repeated slashes of an absolute or relative path.

    Segments are split on '/', empty and '.' segments are dropped and '..'
    removes the previous kept segment (nothing when none is kept).  The result
    is '/' followed by the kept segments; '/' when none remain.  Case, spaces
    and non-ASCII letters are kept.  Null stays null.  Most paths are resolved already
    and are returned as they are.
    """
    kept = F.aggregate(
        F.split(c, "/"),
        F.array().cast("array<string>"),
        lambda acc, x: F.when((x == "") | (x == "."), acc)
        .when(x == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(x))),
    )
    resolved = F.startswith(c, F.lit("/")) & ~(
        F.contains(c, F.lit("//")) | F.contains(c, F.lit("/.")) | F.endswith(c, F.lit("/")))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(resolved, c).otherwise(
        F.concat(F.lit("/"), F.array_join(kept, "/")))


def full_match(c: Column, pattern: Column | str, ignore_case: bool = False) -> Column:
    """True when the regular expression matches the whole value.

    The pattern is grouped before anchoring, so alternations stay inside the
    anchors: ``a|b`` becomes ``^(?:a|b)$``.
    """
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    flags = F.lit("(?iu)" if ignore_case else "")
    return F.regexp_like(c, F.concat(flags, F.lit("^(?:"), p, F.lit(")$")))


def found_in(c: Column, pattern: Column | str, ignore_case: bool = False) -> Column:
    """True when the regular expression is found anywhere in the value."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    flags = F.lit("(?iu)" if ignore_case else "")
    return F.regexp_like(c, F.concat(flags, p))


def contains_ignore_case(c: Column, s: Column | str) -> Column:
    s = F.lit(s) if isinstance(s, str) else s
    return F.contains(F.lower(c), F.lower(s))
