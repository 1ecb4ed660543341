"""Exact duplicates among documents, found through a perfect-hash index of known texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.tables import write_snapshot

# Texts that one part of the index holds, on average.
PART_TEXTS = 8192
_DIGEST_BYTES = 32
_WORDS = _DIGEST_BYTES // 8
_SPACE = 2  # bits of a level for each text that reaches it
_MIX = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = (keys[:, 1 + level % (_WORDS - 1)] + np.uint64((level + 1) * _MIX % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return ((h ^ (h >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct digests from 0 to n - 1 without storing them.

    On each level a digest hashes to a bit.  Those that have theirs for themselves are
    numbered by the set bits up to it; the others go on to the next level.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(b.sum()) for b in levels)])
        self.ranks = [np.cumsum(b) - 1 for b in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = _SPACE * len(keys) + 1
            at = _places(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each digest's number.  One that isn't a member gets any number, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for k, bits in enumerate(self.levels):
            at = _places(keys[left], k, len(bits))
            here = bits[at]
            found[left[here]] = self.before[k] + self.ranks[k][at[here]]
            left = left[~here]
        return found


def _keys(digests: pa.Array) -> np.ndarray:
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, dtype=np.uint64).reshape(-1, _WORDS)


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the SHA-256 ``digest`` of the text and a number of its own for every row."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"),
                       F.monotonically_increasing_id().alias("row_no"))


def distinct_texts(rows: DataFrame, n_parts: int) -> DataFrame:
    """One row for each digest: its winner (the row with the largest id) and number of rows."""
    winner = F.max(F.struct("doc_id", "row_no"))
    return (rows.groupBy("digest").agg(winner.alias("winner"), F.count("*").alias("n"))
            .select("digest", F.col("winner.doc_id").alias("keep_id"), F.col("winner.row_no").alias("keep_row"), "n",
                    F.pmod(F.xxhash64("digest"), F.lit(n_parts)).alias("part")))


def build_index(known: DataFrame) -> DataFrame:
    """Index of distinct texts: one row for each ``part``.

    ``levels`` are the bits of the part's perfect hash.  Its numbers are the slots of
    ``digests`` (end to end), ``keep_id``, ``keep_row`` and ``n``.
    """
    def each(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = _keys(table["digest"])
        hashed = PerfectHash.of(keys)
        order = np.argsort(hashed.slots(keys))
        columns = [[table["part"][0].as_py()], [[np.packbits(b).tobytes() for b in hashed.levels]],
                   [[len(b) for b in hashed.levels]], [keys[order].tobytes()]]
        columns += [[table[c].take(pa.array(order)).to_pylist()] for c in ("keep_id", "keep_row", "n")]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("levels", pa.list_(pa.binary())), ("sizes", longs),
                        ("digests", pa.binary()), ("keep_id", longs), ("keep_row", longs), ("n", longs)])
    return known.groupBy("part").applyInArrow(
        each, "part long, levels array<binary>, sizes array<bigint>, digests binary, "
              "keep_id array<bigint>, keep_row array<bigint>, n array<bigint>")


def look_up(fresh: DataFrame, index: DataFrame) -> DataFrame:
    """Winner and number of rows of every text that is in the index, new, or both.

    ``fresh`` comes from ``distinct_texts`` with the index's number of parts.  A text whose
    slot holds the same digest, byte for byte, gets the winner there.  Others are groups of
    their own.
    """
    names = ["digest", "keep_id", "keep_row", "n"]
    schema = pa.schema([("digest", pa.binary()), *((c, pa.int64()) for c in names[1:])])

    def each(new: pa.Table, part: pa.Table) -> pa.Table:
        if not len(part):
            return new.select(names).cast(schema)
        row = {c: part[c][0] for c in part.column_names}
        hashed = PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in
                              zip(row["levels"].as_py(), row["sizes"].as_py())])
        stored = np.frombuffer(row["digests"].as_py(), dtype=np.uint64).reshape(-1, _WORDS)
        counts = row["n"].values.to_numpy().copy()
        member = np.zeros(len(new), dtype=bool)
        if len(new):
            keys = _keys(new["digest"])
            slots = hashed.slots(keys)
            member = (slots >= 0) & (stored[slots] == keys).all(1)
            counts[slots[member]] += new["n"].to_numpy()[member]
        split = pa.Array.from_buffers(pa.binary(_DIGEST_BYTES), len(stored), [None, pa.py_buffer(stored.tobytes())])
        old = pa.table([split.cast(pa.binary()), row["keep_id"].values, row["keep_row"].values, pa.array(counts)],
                       schema=schema)
        return pa.concat_tables([old, new.filter(pa.array(~member)).select(names).cast(schema)])

    return fresh.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(
        each, "digest binary, keep_id long, keep_row long, n long")


def exact_duplicates(history: DataFrame, fresh: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group of every document of either table, and whether it stays.

    Texts are equal when their SHA-256 is; a null text counts as empty.  Of equal texts the
    row with the largest id stays, but a row of ``history`` stays whatever the ids in
    ``fresh``.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Of repeated rows with one id, one stays.  A row without an id stays only where no row of
    its table with that text has one.  Empty tables add nothing.

    ``history`` becomes an index of parts that each fit a task.  The texts of ``fresh`` are
    grouped before they are looked up, so copies don't crowd a part.
    """
    spark = history.sparkSession
    known = write_snapshot(spark, digests(history, id_col, text_col), "exact_dedup", "known")
    # Row numbers below zero are those of the fresh rows.
    new = write_snapshot(spark, digests(fresh, id_col, text_col).withColumn("row_no", -1 - F.col("row_no")),
                         "exact_dedup", "fresh")
    n_parts = max(known.count(), new.count()) // PART_TEXTS + 1
    index = write_snapshot(spark, build_index(distinct_texts(known, n_parts)), "exact_dedup", "index")
    groups = look_up(distinct_texts(new, n_parts), index)
    return known.union(new).join(groups.withColumnRenamed("keep_row", "winner"), "digest").select(
        "doc_id", "keep_id", F.col("n").alias("group_size"),
        (F.col("row_no") == F.col("winner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
