"""Groups of linked items: connected components and links inside shared buckets."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.tables import write_snapshot
from vigil.session import passing_table


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Each pass points all larger neighbours of a node, then all
    smaller ones, at the smallest node of its neighbourhood, until the links
    form stars.  A node's smallest neighbour is aggregated before the shuffle, and
    links are kept in written tables between passes.  Null nodes, self links and
    repeated links add nothing.
    """
    spark = links.sparkSession
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct())
    edges = write_snapshot(spark, edges, "components", "links")

    def state() -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state()
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = write_snapshot(
            spark, small.select("a", F.col("m").alias("b"))
            .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(), "components", "links")
        now = state()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())


def block_buckets(value: Column, max_bits: int) -> Column:
    """Keys of which two 64-bit fingerprints within ``max_bits`` share at least one.

    The bits are cut into ``max_bits + 2`` blocks, of which at least two are equal;
    a key is a pair of blocks with the pair's number.
    """
    edges = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    blocks = [(F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)), b - a)
              for a, b in zip(edges, edges[1:])]
    return F.array(*[F.shiftleft(F.shiftleft(F.lit(n).cast("long"), width).bitwiseOR(x), other)
                     .bitwiseOR(y)
                     for n, ((x, width), (y, other)) in enumerate(combinations(blocks, 2))])


def crowded(keyed: DataFrame) -> DataFrame:
    """Rows of the buckets that hold more than one item (``id``).

    Of buckets with the same items only one is left, as the others would only give the
    same pairs again.  Two sets of items count as the same when their number and two
    sums of hashes, of 96 bits together, are equal.
    """
    held = keyed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"),
        F.sum(F.hash("id").cast("long")).alias("s")).where("n > 1")
    return keyed.join(held.groupBy("n", "x", "s").agg(F.min("bucket").alias("bucket")).select("bucket"),
                      "bucket", "left_semi")


def bucket_components(crowd: DataFrame, close: Callable[[Column, Column], Column],
                      verified: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Components of the items that share a bucket and pass a check.

    ``crowd`` comes from ``crowded``, with a ``mark`` for each item, and is a written
    table.  ``close`` compares two marks inside the join, so pairs that only share a
    bucket never leave it.
    ``verified`` takes the pairs of ids that are left (``a`` < ``b``, each pair once)
    and keeps the linked ones.  Every item is first checked against the smallest item
    of each of its buckets.  After that only pairs of different groups are compared, so
    a dense group is joined up by a few links per member instead of all its pairs; the
    groups are those that all pairs would give.
    """
    least = crowd.groupBy("bucket").agg(F.min(F.struct("id", "mark")).alias("least"))
    later = crowd.join(least, "bucket").where(F.col("least.id") < F.col("id"))
    leads = (later.where(close(F.col("least.mark"), F.col("mark")))
             .select(F.col("least.id").alias("a"), F.col("id").alias("b")).distinct())
    groups = connected_components(verified(leads))
    # All pairs with a bucket's smallest item are done, so buckets of two are settled.
    named = (later.drop("least").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    # One of two items of different groups is outside the smallest group that is left.
    mixed = (named.groupBy("bucket").agg(F.min("component").alias("low"),
                                         F.max("component").alias("high")).where("low < high"))
    with passing_table(crowd.sparkSession, named.join(mixed.drop("high"), "bucket"), "components") as named:
        named = named.join(named.groupBy("id").agg(F.collect_list("bucket").alias("held")), "id")
        others = named.where("component > low").select(
            "bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "mark", "held")])
        # Items that share several buckets are a pair in the first of them only.
        first = F.array_min(F.array_intersect("other_held", "held"))
        pairs = (others.join(named, "bucket")
                 .where((F.col("other_component") > F.col("component"))
                        & close(F.col("other_mark"), F.col("mark")) & (F.col("bucket") == first))
                 .select(F.least("other_id", "id").alias("a"), F.greatest("other_id", "id").alias("b"))
                 .distinct())
        return connected_components(groups.toDF("a", "b").union(verified(pairs)))
