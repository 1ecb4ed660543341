"""Long passages that repeat across documents, found by windows of doubling length."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm import words
from vigil.llm.bitmap import filter_of, maybe_in

WINDOW_WORDS = 50


def _anchored(found: words.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window, the place of its anchor and the anchor's hash.

    The anchor is the half-length run with the smallest hash in the window, so equal
    windows have equal anchors wherever they stand.
    """
    half = (window + 1) // 2
    hashes = found.hashes()
    starts, _ = words.runs(hashes, found.first, window)
    if not len(starts):
        return starts, starts, hashes[:0]
    halves = words.runs(hashes, np.array([0, len(hashes)]), half)[1]
    inside = np.lib.stride_tricks.sliding_window_view(halves, window - half + 1)
    anchors = np.empty(len(starts), dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = starts[at: at + (1 << 16)]
        anchors[at: at + len(part)] = part + inside[part].argmin(axis=1)
    return starts, anchors, halves[anchors]


def _half_windows(docs: DataFrame, window: int) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.pieces(batches, "text"):
            found = words.split(data, offsets, words.white_space_words())
            _, anchors, hashes = _anchored(found, window)
            anchors, chosen = np.unique(anchors, return_index=True)
            doc = np.searchsorted(found.first, anchors, side="right") - 1
            yield pa.record_batch([batch.column(0).take(pa.array(doc)),
                                   pa.array(hashes[chosen].view(np.int64))], names=["doc_id", "hash"])

    return docs.select("doc_id", "text").mapInArrow(each, "doc_id long, hash long")


def _full_windows(docs: DataFrame, window: int, repeated: np.ndarray) -> DataFrame:
    """Windows around the half-length runs that the filter ``repeated`` lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.pieces(batches, "text"):
            found = words.split(data, offsets, words.white_space_words())
            starts, _, hashes = _anchored(found, window)
            starts = starts[maybe_in(shared.value, hashes)]
            doc = np.searchsorted(found.first, starts, side="right") - 1
            ends = words.runs(found.hashes(), np.array([0, len(found.starts)]), window)[1]
            yield pa.record_batch([batch.column(0).take(pa.array(doc)),
                                   pa.array(starts - found.first[doc]),
                                   pa.array(ends[starts].view(np.int64))],
                                  names=["doc_id", "place", "hash"])

    return docs.select("doc_id", "text").mapInArrow(each, "doc_id long, place long, hash long")


def _in_two_documents(windows: DataFrame) -> DataFrame:
    """Hashes that two documents have; ``first_id`` is the smallest."""
    return (windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .where("first_id < last_id").drop("last_id"))


def repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Starts of the windows that a document with a smaller id has as well.

    Returns ``doc_id`` and ``places``, word positions from 0.  Half-length runs are
    compared first; only those found in two documents are extended to the full
    window.  Every window holds one anchor run that depends on its words alone, so
    the first comparison needs few runs and misses none.  Windows are equal when their
    64-bit hashes are: among n different ones, about n^2 / 4e19 pairs are wrongly equal.
    """
    repeated = filter_of(_in_two_documents(_half_windows(docs, window_words)).select("hash"))
    windows = _full_windows(docs, window_words, repeated)
    found = windows.join(_in_two_documents(windows), "hash").where("doc_id > first_id")
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def without_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS,
                              with_text: bool = True) -> DataFrame:
    """Every document without the words that its repeated windows cover.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words
    joined by spaces) and, unless ``with_text`` is false, that ``kept`` text.  Words are
    compared as written and end at ASCII white space.  All windows are judged on the
    input.  A null text has no words; a row without an id loses none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    marked = named.join(repeated_passages(named, window_words), "doc_id", "left").union(
        docs.where("doc_id is null").withColumn("places", F.lit(None).cast("array<bigint>")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digests, texts = [], [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                found = (text.as_py() or "").encode().split()
                kept = found
                if places.is_valid:
                    steps = np.zeros(len(found) + 1, dtype=np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(steps, starts, 1)
                    np.add.at(steps, starts + window_words, -1)
                    kept = [found[i] for i in np.nonzero(np.cumsum(steps[:-1]) == 0)[0]]
                joined = b" ".join(kept)
                total.append(len(found))
                removed.append(len(found) - len(kept))
                digests.append(sha256(joined).hexdigest())
                texts.append(joined.decode() if with_text else "")
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()),
                       pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if with_text:
                columns, names = [*columns, pa.array(texts, pa.string())], [*names, "kept"]
            yield pa.record_batch(columns, names=names)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return marked.mapInArrow(each, schema + (", kept string" if with_text else ""))
