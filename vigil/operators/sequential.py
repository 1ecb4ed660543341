"""Operators whose result depends on their own earlier output.

An anchored batch starts at its first event and closes at the first event at
least T later; duplicate suppression emits an alert only when it is far enough
from the key's last *emitted* alert.  No window frame expresses either, so the
scan runs in order per key with ``applyInPandas``.

Keys are first cut into independent segments: a gap of at least T between two
consecutive events always starts a new batch (and always lets an alert through),
so segments can be scanned in parallel and a busy key is not one task.

The step functions are plain Python over sorted arrays and are shared with the
streaming state handlers in :mod:`vigil.streaming`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEVEN_DAYS_US = 7 * 86_400_000_000


# ---------------------------------------------------------------- step functions

def anchored_batch_step(times_us: np.ndarray, values: np.ndarray, period_us: int,
                        anchor: int | None = None, cnt: int = 0, total: float = 0.0
                        ) -> tuple[list[tuple[int, int, float]], tuple[int | None, int, float]]:
    """Scan sorted events into anchored batches.

    Returns the batches closed by this input as (anchor, count, sum) and the
    open batch (anchor, count, sum) to carry on.
    """
    closed = []
    for t, v in zip(times_us.tolist(), values.tolist()):
        if anchor is None:
            anchor, cnt, total = t, 1, float(v)
        elif t >= anchor + period_us:
            closed.append((anchor, cnt, total))
            anchor, cnt, total = t, 1, float(v)
        else:
            cnt += 1
            total += float(v)
    return closed, (anchor, cnt, total)


def dedup_step(times_us: np.ndarray, interval_us: int, last: int | None = None
               ) -> tuple[np.ndarray, int | None]:
    """Emit flags for sorted alert times of one key, given the last emission."""
    keep = np.zeros(len(times_us), dtype=bool)
    for i, t in enumerate(times_us.tolist()):
        if last is None or t - last >= interval_us or t - last > SEVEN_DAYS_US:
            keep[i] = True
            last = t
    return keep, last


# ---------------------------------------------------------------- batch operators

# Independent scan groups are packed into this many hash buckets per task
# group, so Python is entered once per bucket rather than once per tiny group.
SCAN_BUCKETS = 256


def scan_bucket(cols: list[str]) -> F.Column:
    """Hash bucket of a scan group; a bucket holds many whole groups."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(SCAN_BUCKETS))

def _segments(df: DataFrame, keys: list[str], order: list[str], us: str, gap_us_col) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(us).over(w)
    new_seg = (prev.isNull() | (F.col(us) - prev >= gap_us_col)).cast("int")
    return df.withColumn("__seg", F.sum(new_seg).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def anchored_batches(df: DataFrame, keys: list[str], ts: str, order: list[str],
                     period_us: int, value: str) -> DataFrame:
    """One row per anchored batch: keys, batch_start, cnt, avg_<value>, closed.

    ``closed`` is false for each key's last batch, which may still grow.
    """
    d = df.select(*keys, *[c for c in order if c not in keys], value) \
        .withColumn("__us", F.unix_micros(F.col(ts)))
    d = _segments(d, keys, order, "__us", F.lit(period_us))
    d = d.select(*keys, "__seg", *[c for c in order if c not in keys], "__us",
                 F.col(value).cast("double").alias("__v"))
    key_schema = ", ".join(f"`{k}` {t}" for k, t in
                           [(f.name, f.dataType.simpleString()) for f in d.schema.fields
                            if f.name in keys])
    schema = f"{key_schema}, batch_us long, cnt long, total double"
    sort_cols = [c for c in order if c not in keys]

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        # One pass over the bucket in (key, time) order; the scan restarts at
        # every key change (segments of one key need no restart: a gap of at
        # least T always closes the open batch).
        pdf = pdf.sort_values([*keys, *sort_cols], kind="mergesort")
        key_rows = list(zip(*[pdf[k].tolist() for k in keys]))
        times, vals = pdf["__us"].to_numpy(), pdf["__v"].to_numpy()
        rows, start = [], 0
        for i in range(1, len(key_rows) + 1):
            if i == len(key_rows) or key_rows[i] != key_rows[start]:
                closed, (a, c, t) = anchored_batch_step(times[start:i], vals[start:i], period_us)
                for b_us, n, tot in closed + ([(a, c, t)] if a is not None else []):
                    rows.append((*key_rows[start], b_us, n, tot))
                start = i
        return pd.DataFrame(rows, columns=[*keys, "batch_us", "cnt", "total"])

    batches = d.withColumn("__bucket", scan_bucket([*keys, "__seg"])) \
        .groupBy("__bucket").applyInPandas(scan, schema)
    last = Window.partitionBy(*keys)
    return batches.select(
        *keys,
        F.timestamp_micros("batch_us").alias("batch_start"),
        F.col("cnt").cast("long").alias("cnt"),
        (F.col("total") / F.col("cnt")).alias(f"avg_{value}"),
        (F.col("batch_us") < F.max("batch_us").over(last)).alias("closed"),
    )


def suppress_duplicates(df: DataFrame, key_cols: list[str], ts: str, order: list[str],
                        interval_min: str) -> DataFrame:
    """Keep the rows a duplicate-suppression scan emits.

    ``interval_min`` names a column with the key's interval in minutes:
    null or 0 emits every row, -1 emits none; otherwise a row is emitted when
    it is the key's first or at least the interval after the last emitted one.
    A key idle for more than seven days starts afresh.  ``order`` must be
    unique per row (for example time and id); it identifies the kept rows.
    """
    d = df.withColumn("__us", F.unix_micros(F.col(ts))) \
        .withColumn("__iv", F.col(interval_min).cast("long") * 60_000_000)
    always = d.where(F.col("__iv").isNull() | (F.col("__iv") == 0))
    scanned = d.where(F.col("__iv") > 0) \
        .withColumn("__dk", F.to_json(F.struct(*[F.col(c) for c in key_cols])))
    # A gap of at least the interval (or over seven days) always emits, so it
    # starts an independent segment of the key.
    gap = F.least(F.col("__iv"), F.lit(SEVEN_DAYS_US + 1))
    seg = _segments(scanned.select("__dk", *order, "__us", "__iv"), ["__dk"], order, "__us", gap)
    seg = seg.select("__dk", "__seg", *order, "__us", "__iv")
    schema = seg.select(*order).schema

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        # One pass in (key, order) order, restarting at every key change.
        pdf = pdf.sort_values(["__dk", *order], kind="mergesort")
        dk, us, iv = pdf["__dk"].tolist(), pdf["__us"].to_numpy(), pdf["__iv"].to_numpy()
        keep = np.zeros(len(dk), dtype=bool)
        start = 0
        for i in range(1, len(dk) + 1):
            if i == len(dk) or dk[i] != dk[start]:
                keep[start:i], _ = dedup_step(us[start:i], int(iv[start]))
                start = i
        return pdf.loc[keep, order]

    kept = seg.withColumn("__bucket", scan_bucket(["__dk", "__seg"])) \
        .groupBy("__bucket").applyInPandas(scan, schema)
    emitted = scanned.join(kept, order, "left_semi").drop("__dk")
    return always.unionByName(emitted).drop("__us", "__iv")
