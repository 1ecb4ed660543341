"""Table maintenance and keyed access: upsert, deletes, lookups, paging, diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import run_dir


def upsert(base: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """New snapshot where each field takes the latest non-null update value.

    Updates are applied in order of their ``__version`` column when present
    (else all at version 1).  Fields an update leaves null keep the stored
    value.  Keys only in ``updates`` are added.  One shuffle on the key.
    """
    cols = base.columns
    u = updates if "__version" in updates.columns else updates.withColumn("__version", F.lit(1))
    u = u.select(*[F.col(c) if c in u.columns else F.lit(None).cast(base.schema[c].dataType).alias(c)
                   for c in cols], "__version")
    both = base.withColumn("__version", F.lit(0)).unionByName(u)
    fields = [c for c in cols if c not in key]
    agg = both.groupBy(*key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("__version"))).alias(c)
          for c in fields])
    return agg.select(*cols)


def delete_by_key(base: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not in ``keys``; repeated or unknown keys do nothing."""
    return base.join(keys.select(*key), key, "left_anti")


def delete_by_query(base: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true (unknown keeps the row)."""
    return base.where(~F.coalesce(predicate, F.lit(False)))


def key_lookup(base: DataFrame, ids: DataFrame, id_col: str, secondary: Column) -> DataFrame:
    """Rows whose id is in ``ids`` or that match the secondary-key predicate,
    each once, with ``matched_by`` 'id', 'secondary' or 'both'."""
    hits = ids.select(F.col(id_col).alias("__id")).distinct().withColumn("__hit", F.lit(True))
    j = base.join(hits, base[id_col] == hits["__id"], "left")
    by_id = F.coalesce(F.col("__hit"), F.lit(False))
    by_sec = F.coalesce(secondary, F.lit(False))
    return j.where(by_id | by_sec).withColumn(
        "matched_by",
        F.when(by_id & by_sec, "both").when(by_id, "id").otherwise("secondary")
    ).drop("__id", "__hit")


def keyset_page(df: DataFrame, order_desc: list[str], cursor: tuple, size: int,
                pos: str = "pos") -> DataFrame:
    """The next ``size`` rows after ``cursor`` in descending ``order_desc`` order.

    Rows strictly after the cursor are those lexicographically smaller; the
    sort with a limit plans as a top-N (no global sort of the table).
    """
    conds = []
    for i, c in enumerate(order_desc):
        eq = [F.col(order_desc[j]) == F.lit(cursor[j]) for j in range(i)]
        conds.append(reduce(lambda a, b: a & b, eq + [F.col(c) < F.lit(cursor[i])]))
    after = reduce(lambda a, b: a | b, conds)
    top = df.where(after).orderBy(*[F.desc(c) for c in order_desc]).limit(size)
    # The window sees only the ``size`` rows left after the limit.
    return top.withColumn(pos, F.row_number().over(
        Window.orderBy(*[F.desc(c) for c in order_desc])))


def write_snapshot(spark: SparkSession, df: DataFrame, job: str, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table for this run and read it back.

    Reading the written table cuts the lineage, so a lost executor recomputes
    from the table rather than from the whole input.
    """
    path = f"{run_dir(spark, job)}/{name}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def snapshot_diff(old: DataFrame, new: DataFrame, key: list[str], compare: list[str],
                  version: str = "version") -> DataFrame:
    """Keys added, deleted and changed between two keyed snapshots.

    Changed means any ``compare`` column differs, null equal to null.
    """
    o = old.select(*key, *[F.col(c).alias(f"__o_{c}") for c in compare + [version]])
    n = new.select(*key, *[F.col(c).alias(f"__n_{c}") for c in compare + [version]])
    o = o.withColumn("__o_present", F.lit(True))
    n = n.withColumn("__n_present", F.lit(True))
    j = o.join(n, key, "full_outer")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"__o_{c}").eqNullSafe(F.col(f"__n_{c}")) for c in compare])
    change = (F.when(F.col("__o_present").isNull(), "added")
              .when(F.col("__n_present").isNull(), "deleted")
              .when(differs, "changed"))
    return j.select(*key, change.alias("change"),
                    F.col(f"__o_{version}").alias(f"old_{version}"),
                    F.col(f"__n_{version}").alias(f"new_{version}")) \
        .where(F.col("change").isNotNull())
