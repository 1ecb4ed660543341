"""Centroid clustering of embedding vectors, with exact integer arithmetic."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.tables import write_snapshot

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
STEPS_PER_UNIT = 64
# Beyond this size of a component, a squared distance may not fit a long.
LARGEST = 1 << 27
_EXACT_IN_DOUBLE = 1 << 22
_BLOCK = 1 << 12


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid (all of whole numbers)."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= _EXACT_IN_DOUBLE:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], axis=1)


def scan(vectors: np.ndarray, seen: tuple[np.ndarray, np.ndarray, np.ndarray] | None,
         history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of every vector among the last of ``history``, and what is known of it.

    Returns the centroid's number (the smaller of equals), the distances to all centroids at
    the vector's last full scan, the round of that scan, and how many vectors were scanned.
    ``seen`` has the same of the round before.  A distance can have changed by no more than
    the way from where its centroid was at the last scan to where it is now, whatever detours
    it made in between.  Where these bounds leave another centroid in question, the vector is
    scanned again.
    """
    now = len(history) - 1
    if seen is None:
        nearest = np.zeros(len(vectors), dtype=np.int64)
        bounds = np.zeros((len(vectors), history.shape[1]))
        scanned = np.zeros(len(vectors), dtype=np.int64)
        doubtful = np.arange(len(vectors))
    else:
        nearest, bounds, scanned = (x.copy() for x in seen)
        moved = np.sqrt(((history[now].astype(np.float64) - history) ** 2).sum(-1))[scanned]
        rows = np.arange(len(vectors))
        most = (bounds + moved)[rows, nearest]
        least = bounds - moved
        least[rows, nearest] = np.inf
        # The margin covers the rounding of roots and sums.
        doubtful = np.nonzero(least.min(1, initial=np.inf) <= most * (1 + 1e-9) + 1e-6)[0]
    for at in range(0, len(doubtful), _BLOCK):
        rows = doubtful[at: at + _BLOCK]
        exact = squared_distances(vectors[rows], history[now])
        nearest[rows] = exact.argmin(1)
        bounds[rows] = np.sqrt(exact)
        scanned[rows] = now
    return nearest, bounds, scanned, len(doubtful)


def _assigned(table: DataFrame, history: np.ndarray) -> DataFrame:
    """The vectors with their cluster, their distance to it and the bounds for the next round."""
    dimensions = history.shape[2]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, seen = _vectors(batch.column("vector"), dimensions), None
            if "cluster" in batch.schema.names:
                seen = (batch.column("cluster").to_numpy(), _vectors(batch.column("bounds"), history.shape[1]),
                        batch.column("scanned").to_numpy())
            nearest, bounds, scanned, _ = scan(vectors, seen, history)
            off = vectors - history[-1][nearest]
            rows = pa.array(bounds.ravel())
            starts = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * history.shape[1])
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("vector"), pa.array(nearest), pa.array((off ** 2).sum(1)),
                 pa.ListArray.from_arrays(starts, rows), pa.array(scanned)],
                names=["vec_id", "vector", "cluster", "distance", "bounds", "scanned"])

    return table.mapInArrow(each, "vec_id long, vector array<bigint>, cluster long, distance long, "
                                  "bounds array<double>, scanned long")


def _moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    k, dimensions = centroids.shape

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            clusters = batch.column("cluster").to_numpy()
            vectors = _vectors(batch.column("vector"), dimensions)
            for c in np.unique(clusters):
                sums[c] += vectors[clusters == c].sum(0)
            counts += np.bincount(clusters, minlength=k)
        used = np.nonzero(counts)[0]
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                              names=["cluster", "n", "sums"])

    parts = table.select("cluster", "vector").mapInArrow(each, "cluster long, n long, sums array<bigint>")
    total = lambda c: F.sum(F.col(c).cast("decimal(19,0)"))
    rows = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
            .groupBy("cluster", "place").agg(total("n").alias("n"), total("part").alias("total")).collect())
    out = centroids.copy()
    for r in rows:
        out[r.cluster, r.place] = int(r.total) // int(r.n)
    return out


def clusters(embeddings: DataFrame, n_clusters: int = CLUSTERS, rounds: int = ROUNDS,
             dimensions: int = DIMENSIONS, id_col: str = "vec_id", vector_col: str = "embedding",
             seed: int = 1) -> DataFrame:
    """Cluster of every vector after ``rounds`` moves of the centroids.

    Vectors with another number of components, or one that is null or not finite, are left
    out.  A component x counts as floor(64 x), at most 2^27 in size.  The first centroids are
    the vectors with the smallest SHA-256 of ``seed:id``; with fewer vectors there are fewer
    clusters.  Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sums over the cluster and over all; null if too large for a long) and
    ``centroid_sha256`` of the final centroid's components.  Repeated rows count each time; an
    empty table gives no rows.

    Each round writes the vectors with the distances known of them, so a lost executor
    repeats one round at most.  The driver holds the centroids of all rounds.
    """
    spark = embeddings.sparkSession
    x = F.col(vector_col).cast("array<double>")
    whole = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)
                                                 & (F.abs(v) < float("inf")))
    limit = float(LARGEST // STEPS_PER_UNIT)
    kept = (embeddings.where(whole)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(
                F.greatest(F.least(v, F.lit(limit)), F.lit(-limit)) * STEPS_PER_UNIT)).alias("vector")))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.select(key.alias("key"), "vector").orderBy(F.asc_nulls_last("key"), "vector").limit(n_clusters).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia",
                               "0L as inertia", "'' as centroid_sha256")
    history, table = centroids[None], kept
    for k in range(rounds + 1):
        table = write_snapshot(spark, _assigned(table, history), "centroids", f"round_{k}")
        if k < rounds:
            history = np.concatenate([history, _moved(table, history[-1])[None]])

    sums = {r.cluster: r.total for r in table.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")).collect()}
    longs = lambda n: int(n) if n < 2 ** 63 else None
    facts = [(int(c), longs(n), longs(sum(sums.values(), Decimal(0))),
              sha256(",".join(map(str, history[-1][c].tolist())).encode()).hexdigest())
             for c, n in sums.items()]
    named = spark.createDataFrame(facts, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return (table.join(F.broadcast(named), "cluster")
            .select("vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia",
                    "inertia", "centroid_sha256"))
