"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.linking import block_buckets, bucket_components, crowded
from vigil.operators.tables import write_snapshot

HASH_SEED = 42
PIVOTS = 16
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: the majority bits of its shingles' XXH64 values.

    Words end at ASCII white space and A-Z count as a-z.  Repeated shingles count
    each time; a text shorter than a shingle is one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[: last + 1].tolist(), ends[-(last + 1):].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, last + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at: at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and the 64-bit ``fingerprint`` (as a signed long) of every row."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64)
                                                             .view(np.int64))],
                                  names=[id_col, "fingerprint"])

    kept = docs.select(F.col(id_col).cast("long"), text_col)
    return kept.mapInArrow(each, f"`{id_col}` long, fingerprint long")


def _pivot_distances(fingerprint: Column) -> Column:
    """The fingerprint and its Hamming distances to the reference fingerprints."""
    pivots = np.random.default_rng(7).integers(-2**63, 2**63 - 1, PIVOTS, dtype=np.int64).tolist()
    return F.struct(fingerprint.alias("bits"), *[
        F.bit_count(fingerprint.bitwiseXOR(F.lit(p))).cast("byte").alias(f"p{k}")
        for k, p in enumerate(pivots)])


def _within(max_bits: int) -> Callable[[Column, Column], Column]:
    """Check of two marks: the pivot distances discard, the bits decide."""
    def close(a: Column, b: Column) -> Column:
        gaps = [F.abs(a[f"p{k}"] - b[f"p{k}"]) for k in range(PIVOTS)]
        return ((F.greatest(*gaps) <= max_bits)
                & (F.bit_count(a["bits"].bitwiseXOR(b["bits"])) <= max_bits))

    return close


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``id_col``, ``fingerprint`` and ``component_id``, the smallest id
    reachable over fingerprints that differ in at most ``max_bits`` bits.  Equal
    fingerprints are linked once, whatever their number.  Distances to reference
    fingerprints differ by no more than the fingerprints themselves, so pairs with
    a larger difference in any of them are discarded before the bits are counted.
    Null and wordless texts have fingerprint 0 and link like others; a row without
    an id keeps a null group.
    """
    marks = write_snapshot(docs.sparkSession, fingerprints(docs, shingle_words, id_col, text_col),
                           "near_duplicates", "fingerprints")
    distinct = (marks.where(F.col(id_col).isNotNull())
                .groupBy(F.col("fingerprint").alias("id")).agg(F.min(id_col).alias("lead")))
    distinct = write_snapshot(docs.sparkSession, distinct, "near_duplicates", "distinct")
    keyed = distinct.select("id", F.explode(block_buckets(F.col("id"), max_bits)).alias("bucket"))
    crowd = write_snapshot(docs.sparkSession,
                           crowded(keyed).withColumn("mark", _pivot_distances(F.col("id"))),
                           "near_duplicates", "pivots")
    groups = bucket_components(crowd, _within(max_bits))
    named = (distinct.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("id", "lead", F.coalesce("component", "id").alias("component")))
    leads = named.groupBy("component").agg(F.min("lead").alias("component_id"))
    named = named.join(leads, "component").select(F.col("id").alias("fingerprint"), "component_id")
    return (marks.join(named, "fingerprint", "left")
            .select(id_col, "fingerprint",
                    F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")))
