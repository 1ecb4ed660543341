"""Grouped aggregation with the query language's five functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUNCTIONS = {"count": F.count, "sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min}


def group_aggregate(df: DataFrame, keys: list[str], aggs: list[tuple[str, str | None]]) -> DataFrame:
    """Group by ``keys`` (a missing key value becomes 'unassigned') and compute
    ``aggs``, a list of (function, field) with function in count, sum, avg,
    max, min; ``count`` takes no field.  An empty key list is one global group.

    Partial aggregation runs before the shuffle, so only one row per group and
    task crosses the network.
    """
    cols = [F.coalesce(F.col(k).cast("string"), F.lit("unassigned")).alias(k) for k in keys]
    exprs = []
    for fn, field in aggs:
        if fn == "count":
            exprs.append(F.count(F.lit(1)).alias("count"))
        else:
            exprs.append(FUNCTIONS[fn](F.col(field)).alias(f"{fn}_{field}"))
    return df.groupBy(*cols).agg(*exprs)
