"""Sensitivity annotation of the crawled catalog of files, Hive and HBase objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import enrich
from vigil.plans.common import table

SEPARATOR = {"hdfs": "/", "hive": "/", "hbase": ":"}


def ancestors(resource: F.Column, sep: str) -> F.Column:
    """Proper ancestors of a resource by whole segments: '/a/b/c' -> ['/', '/a', '/a/b'];
    'ns:t:f' -> ['ns', 'ns:t']."""
    parts = F.split(resource, "/" if sep == "/" else ":")
    n = F.size(parts)
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                           lambda i: F.array_join(F.slice(parts, 1, i), sep))
    if sep == "/":
        prefixes = F.transform(prefixes, lambda p: F.when(p == "", F.lit("/")).otherwise(p))
    return F.when(n > 1, F.filter(prefixes, lambda p: (p != "") & (p != resource))) \
        .otherwise(F.array().cast("array<string>"))


def annotate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed resource's own sensitivity label and the sorted set of labels below it."""
    listing = table(spark, data_dir, "resource_listing").select("site", "kind", "resource") \
        .dropDuplicates(["site", "kind", "resource"])
    rules = table(spark, data_dir, "sensitivity_rules")
    labelled = None
    for kind in SEPARATOR:
        part = enrich.label_by_rules(listing.where(F.col("kind") == kind), rules, kind,
                                     F.col("resource"), mode="full", out="own_type",
                                     default=None)
        labelled = part if labelled is None else labelled.unionByName(part)
    # Each labelled resource reports its label to every listed-or-not ancestor.
    up = None
    for kind, sep in SEPARATOR.items():
        part = labelled.where((F.col("kind") == kind) & F.col("own_type").isNotNull()).select(
            "site", "kind", F.explode(ancestors(F.col("resource"), sep)).alias("resource"),
            "own_type")
        up = part if up is None else up.unionByName(part)
    below = up.groupBy("site", "kind", "resource").agg(
        F.array_sort(F.collect_set("own_type")).alias("below_types"))
    j = labelled.join(below, ["site", "kind", "resource"], "left")
    return j.select("site", "kind", "resource", "own_type",
                    F.coalesce("below_types", F.array().cast("array<string>")).alias("below_types"))
