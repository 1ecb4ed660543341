"""Per-key ordered operators that stay parallel when one key is very hot.

A plain ``Window.partitionBy(user)`` puts every event of a user into one task,
so one service account holding a third of the data would serialise the job.
The operators here partition by the key *and* a coarse time bucket and carry
only a bounded amount of context across bucket edges:

* :func:`sliding_time_aggregate`  aggregate over (t - T, t] at each event
* :func:`global_row_number`       position of each row in its key's order
* :func:`last_rows_count`         count of flagged rows among the last n rows
* :func:`next_match`              the first later row of the key meeting a test
* :func:`followed_within`         the first later row within T meeting a pair test
* :func:`fill_forward`            the nearest earlier non-null value of a column
* :func:`previous_row`            columns of the row just before, in key order
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
          "day": 86_400_000_000}


def micros(amount: int, unit: str) -> int:
    unit = unit.rstrip("s")
    return int(amount) * MICROS[unit]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps one copy of each key."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def sliding_time_aggregate(df: DataFrame, keys: list[str], ts: str, period_us: int,
                           agg: str = "count", value: str | None = None,
                           out: str = "agg") -> DataFrame:
    """Add ``out`` = aggregate over rows of the same key with time in (t - T, t].

    Rows sharing a timestamp are all counted (range frame).  Each row lives in
    time bucket ``floor(t / T)``; its frame can only reach the bucket before,
    so every bucket is processed together with a copy of the previous one.  A
    hot key is thereby split into as many tasks as it has buckets.
    """
    us, bucket, target = "__us", "__bucket", "__target"
    base = df.withColumn(us, F.unix_micros(F.col(ts))) \
        .withColumn(bucket, F.floor(F.col(us) / F.lit(period_us)))
    both = base.withColumn(target, F.lit(True)).unionByName(
        base.withColumn(bucket, F.col(bucket) + 1).withColumn(target, F.lit(False)))
    w = Window.partitionBy(*keys, bucket).orderBy(us).rangeBetween(-(period_us - 1), 0)
    if agg == "count":
        expr = F.count(F.lit(1)).over(w)
    elif agg == "sum":
        expr = F.sum(value).over(w)
    elif agg == "max":
        expr = F.max(value).over(w)
    elif agg == "min":
        expr = F.min(value).over(w)
    elif agg == "avg":
        expr = F.avg(value).over(w)
    else:
        raise ValueError(f"unknown aggregate {agg!r}")
    return both.withColumn(out, expr).where(F.col(target)).drop(us, bucket, target)


def _day_chunk(ts: str) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS["day"]))


def global_row_number(df: DataFrame, keys: list[str], order: list[str], ts: str,
                      out: str = "rn", extra_sums: dict[str, Column] | None = None
                      ) -> DataFrame:
    """Add ``out``: 1-based position of the row in its key's ``order``.

    ``order`` must start with the time column ``ts``.  Rows are numbered per
    (key, day) in parallel; day offsets come from a small per-(key, day) count
    table.  ``extra_sums`` adds running sums (name -> numeric column) the same
    way, inclusive of the row itself.
    """
    extra_sums = extra_sums or {}
    chunk = "__chunk"
    d = df.withColumn(chunk, _day_chunk(ts))
    for name, c in extra_sums.items():
        d = d.withColumn(f"__v_{name}", c)
    w_local = Window.partitionBy(*keys, chunk).orderBy(*order)
    w_run = w_local.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__local", F.row_number().over(w_local))
    for name in extra_sums:
        d = d.withColumn(f"__lsum_{name}", F.sum(f"__v_{name}").over(w_run))

    per_chunk = d.groupBy(*keys, chunk).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(f"__v_{n}").alias(f"__s_{n}") for n in extra_sums])
    w_prev = Window.partitionBy(*keys).orderBy(chunk) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(
        *keys, chunk,
        F.coalesce(F.sum("__n").over(w_prev), F.lit(0)).alias("__off"),
        *[F.coalesce(F.sum(f"__s_{n}").over(w_prev), F.lit(0)).alias(f"__soff_{n}")
          for n in extra_sums])
    j = null_safe_join(d, per_chunk, keys + [chunk])
    j = j.withColumn(out, (F.col("__off") + F.col("__local")).cast("long"))
    for name in extra_sums:
        j = j.withColumn(name, F.col(f"__soff_{name}") + F.col(f"__lsum_{name}"))
    drop = [chunk, "__local", "__off"] + [c for n in extra_sums for c in
                                          (f"__v_{n}", f"__lsum_{n}", f"__soff_{n}")]
    return j.drop(*drop)


def fill_forward(df: DataFrame, keys: list[str], pos: str, value: str, out: str,
                 block: int = 100_000) -> DataFrame:
    """Add ``out``: ``value`` of the nearest row of the same key, at or before
    this one by the integer column ``pos``, where ``value`` is not null.

    Rows are filled per (key, block of ``pos``) in parallel; the value carried
    into a block comes from a small table holding each block's last non-null
    value, so one very large key is still many tasks.
    """
    blk = "__blk"
    d = df.withColumn(blk, F.floor(F.col(pos) / F.lit(block)))
    w = Window.partitionBy(*keys, blk).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__local", F.last(value, ignorenulls=True).over(w))
    per_block = d.groupBy(*keys, blk).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(pos))).alias("__last"))
    w_prev = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(
        *keys, blk, F.last("__last", ignorenulls=True).over(w_prev).alias("__carry"))
    j = null_safe_join(d, per_block, keys + [blk])
    return j.withColumn(out, F.coalesce("__local", "__carry")).drop(blk, "__local", "__carry")


def previous_row(df: DataFrame, keys: list[str], order: list[str], ts: str,
                 cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: its value on the row just
    before this one in the key's ``order`` (null for the key's first row).

    ``order`` must start with the time column ``ts`` and be unique per row.
    Rows look back within their (key, day) in parallel; the first row of a
    day takes the last row of the key's previous day with rows, from a small
    per-(key, day) table.
    """
    chunk = "__chunk"
    d = df.withColumn(chunk, _day_chunk(ts))
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    d = d.withColumn("__first", F.row_number().over(w) == 1)
    for c in cols:
        d = d.withColumn(f"__lag_{c}", F.lag(c).over(w))
    last = d.groupBy(*keys, chunk).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]),
                 F.struct(*[F.col(c) for c in order])).alias("__last"))
    w_prev = Window.partitionBy(*keys).orderBy(chunk)
    last = last.select(*keys, chunk, F.lag("__last").over(w_prev).alias("__carry"))
    j = null_safe_join(d, last, keys + [chunk])
    for c in cols:
        j = j.withColumn(prefix + c, F.when(F.col("__first"), F.col("__carry")[c])
                         .otherwise(F.col(f"__lag_{c}")))
    return j.drop(chunk, "__first", "__carry", *[f"__lag_{c}" for c in cols])


def last_rows_count(df: DataFrame, keys: list[str], order: list[str], ts: str,
                    flag: Column, n: int, out: str) -> DataFrame:
    """Add ``out`` = number of flagged rows among the row and the n - 1 before it.

    Uses running sums: count = S(rn) - S(rn - n), where S(rn - n) is looked up
    by an equi-join on (key, position), which spreads a hot key evenly.
    """
    numbered = global_row_number(df, keys, order, ts, out="__rn",
                                 extra_sums={"__cum": flag.cast("long")})
    prev = numbered.select(*keys, (F.col("__rn") + n).alias("__rn"),
                           F.col("__cum").alias("__cum_prev"))
    j = null_safe_join(numbered, prev, keys + ["__rn"], "left")
    return j.withColumn(out, (F.col("__cum") - F.coalesce("__cum_prev", F.lit(0))).cast("long")) \
        .drop("__rn", "__cum", "__cum_prev")


def next_match(df: DataFrame, keys: list[str], order: list[str], ts: str,
               cond: Column, out: str) -> DataFrame:
    """Add ``out``: the ``order`` struct of the first strictly later row of the
    same key for which ``cond`` holds (null when there is none).

    Searched per (key, day) with a following-rows frame, and across days via a
    small per-(key, day) table of first matches.
    """
    chunk = "__chunk"
    key_struct = F.struct(*[F.col(c) for c in order])
    d = df.withColumn(chunk, _day_chunk(ts)) \
        .withColumn("__cand", F.when(cond, key_struct))
    w_in = Window.partitionBy(*keys, chunk).orderBy(*order) \
        .rowsBetween(1, Window.unboundedFollowing)
    d = d.withColumn("__in_chunk", F.min("__cand").over(w_in))
    firsts = d.groupBy(*keys, chunk).agg(F.min("__cand").alias("__first"))
    w_after = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select(*keys, chunk, F.min("__first").over(w_after).alias("__later"))
    j = null_safe_join(d, firsts, keys + [chunk], "left")
    return j.withColumn(out, F.coalesce("__in_chunk", "__later")) \
        .drop(chunk, "__cand", "__in_chunk", "__later")


def followed_within(a: DataFrame, b: DataFrame, keys: list[str], ts: str,
                    order: list[str], within_us: int, pair_cond, prefix_b: str = "b_"
                    ) -> DataFrame:
    """For each row of ``a``, the first row of ``b`` (same key, later in
    ``order``, time at most ``within_us`` after a's) meeting ``pair_cond``.

    An interval join on (key, time bucket of width ``within_us``): each a row
    probes its own bucket and the next, so pairs stay local to the key and a
    bounded time span.  ``pair_cond(a_cols, b_cols)`` gets two dicts of Columns.
    Returns a's columns plus b's columns prefixed with ``prefix_b``; a rows
    without a match are left out.
    """
    us_a = F.unix_micros(F.col(ts))
    a2 = a.withColumn("__a_us", us_a) \
        .withColumn("__bk", F.explode(F.array(
            F.floor(F.col("__a_us") / within_us), F.floor(F.col("__a_us") / within_us) + 1)))
    bcols = b.columns
    b2 = b.select(*[F.col(c).alias(prefix_b + c) for c in bcols]) \
        .withColumn("__b_us", F.unix_micros(F.col(prefix_b + ts))) \
        .withColumn("__bk", F.floor(F.col("__b_us") / within_us))
    cond = reduce(lambda x, y: x & y,
                  [a2[k].eqNullSafe(b2[prefix_b + k]) for k in keys] + [a2["__bk"] == b2["__bk"]])
    j = a2.join(b2, cond, "inner").drop(b2["__bk"])
    a_order = F.struct(*[F.col(c) for c in order])
    b_order = F.struct(*[F.col(prefix_b + c) for c in order])
    acols = {c: F.col(c) for c in a.columns}
    bc = {c: F.col(prefix_b + c) for c in bcols}
    j = j.where((b_order > a_order) & (F.col("__b_us") <= F.col("__a_us") + within_us)
                & pair_cond(acols, bc))
    best = j.groupBy(*[F.col(c) for c in a.columns]).agg(
        F.min(F.struct(b_order.alias("__o"), *[F.col(prefix_b + c) for c in bcols]))
        .alias("__best"))
    return best.select(*a.columns, *[F.col("__best")[prefix_b + c].alias(prefix_b + c)
                                     for c in bcols])


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    ts: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a list of sort Columns).

    Two rounds: the top k per (group, day), then the top k of those per group,
    so a group holding much of the table is still ranked by many tasks.
    """
    chunk = "__chunk"
    d = df.withColumn(chunk, _day_chunk(ts))
    first = d.withColumn("__r", F.row_number().over(
        Window.partitionBy(*keys, chunk).orderBy(*order))).where(F.col("__r") <= k)
    second = first.withColumn("__r", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order))).where(F.col("__r") <= k)
    return second.drop(chunk, "__r")


def running_max(df: DataFrame, keys: list[str], order: list[str], ts: str, value: str,
                out: str) -> DataFrame:
    """Add ``out`` = maximum of ``value`` over the row and all earlier rows of its key.

    Per (key, day) running maxima, combined with the maximum of all earlier
    days from a small per-(key, day) table, so no key is one task.
    """
    chunk = "__chunk"
    d = df.withColumn(chunk, _day_chunk(ts))
    w = Window.partitionBy(*keys, chunk).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__local", F.max(value).over(w))
    days = d.groupBy(*keys, chunk).agg(F.max(value).alias("__dmax"))
    w_prev = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, chunk, F.max("__dmax").over(w_prev).alias("__before"))
    j = null_safe_join(d, days, keys + [chunk], "left")
    return j.withColumn(out, F.greatest("__local", "__before")).drop(chunk, "__local", "__before")
