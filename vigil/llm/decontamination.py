"""Benchmark items that leaked into documents, found by shared n-grams and local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm import words
from vigil.operators.tables import write_snapshot

GRAM_WORDS = 5
LEAST_SCORE = 0.6
# The filter of benchmark n-grams is a bitmap of fixed size: 2^26 bits, 8 MB.
FILTER_BITS = 26


def _item_grams(benchmark: DataFrame, gram_words: int) -> DataFrame:
    """Every n-gram of every item, with its position and the item's length in words."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.pieces(batches, "text", lower=True):
            found = words.split(data, offsets, words.plain_words())
            starts, grams = words.runs(found.hashes(), found.first, gram_words)
            item = np.searchsorted(found.first, starts, side="right") - 1
            yield pa.record_batch(
                [batch.column(0).take(pa.array(item)), pa.array(starts - found.first[item]),
                 pa.array(np.diff(found.first)[item]), pa.array(grams.view(np.int64))],
                names=["item_id", "place", "n_words", "gram"])

    return benchmark.mapInArrow(each, "item_id long, place long, n_words long, gram long")


def _filter_of(grams: DataFrame) -> np.ndarray:
    """Bitmap with two bits set for each n-gram; its size doesn't follow the benchmark."""
    mask = (1 << FILTER_BITS) - 1
    bits = grams.select(F.explode(F.array(
        F.col("gram").bitwiseAND(F.lit(mask)),
        F.shiftrightunsigned("gram", 64 - FILTER_BITS))).alias("bit"))
    cells = (bits.groupBy(F.shiftright("bit", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap


def _passages(docs: DataFrame, bitmap: np.ndarray, reach: int, gram_words: int) -> DataFrame:
    """Stretches of documents around n-grams that the filter lets through.

    A stretch reaches ``reach`` words beyond its outermost n-grams, so it holds all
    of any item that overlaps one of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    low, six, one = np.uint64((1 << FILTER_BITS) - 1), np.uint64(6), np.uint64(1)

    def known(bits: np.ndarray) -> np.ndarray:
        return (shared.value[bits >> six] >> (bits & np.uint64(63))) & one == one

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.pieces(batches, "text", lower=True):
            found = words.split(data, offsets, words.plain_words())
            starts, grams = words.runs(found.hashes(), found.first, gram_words)
            hit = known(grams & low)
            hit[hit] = known(grams[hit] >> np.uint64(64 - FILTER_BITS))
            starts, grams = starts[hit], grams[hit]
            if not len(starts):
                continue
            doc = np.searchsorted(found.first, starts, side="right") - 1
            new = np.r_[True, (np.diff(doc) > 0) | (np.diff(starts) > 2 * reach)]
            cuts = np.r_[np.nonzero(new)[0], len(starts)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                k = doc[a]
                begin = max(found.first[k], starts[a] - reach)
                end = min(found.first[k + 1], starts[b - 1] + gram_words + reach)
                text = b" ".join(found.data[found.starts[i]: found.ends[i]].tobytes()
                                 for i in range(begin, end))
                rows.append((batch.column(0)[int(k)].as_py(), int(begin - found.first[k]),
                             text.decode(errors="replace"), grams[a:b].view(np.int64).tolist()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "start_word", "passage", "grams"), r)) for r in rows],
                schema=pa.schema([("doc_id", pa.int64()), ("start_word", pa.int64()),
                                  ("passage", pa.string()), ("grams", pa.list_(pa.int64()))]))

    return docs.mapInArrow(each, "doc_id long, start_word long, passage string, grams array<long>")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences and where the best match ends.

    An equal word counts 1; a different, missing or extra one costs 1.
    """
    at = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        step = np.maximum(row - 1, 0)
        np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -1), out=step[1:])
        row = np.maximum.accumulate(step + at) - at
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _aligned(pairs: DataFrame) -> DataFrame:
    def hashes(column: pa.Array) -> list[np.ndarray]:
        found = words.split(*words.texts_of(pc.utf8_lower(column)), words.plain_words())
        return np.split(found.hashes(), found.first[1:-1])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scores = []
            for item, passage in zip(hashes(batch.column("item")), hashes(batch.column("passage"))):
                score, end = align(item, passage)
                back = align(item[::-1], passage[:end][::-1])[1]
                scores.append((score / max(1, len(item)), end - back, end))
            score, start, end = zip(*scores)
            yield pa.record_batch([batch.column("passage_key"), batch.column("item_id"),
                                   pa.array(score, pa.float64()), pa.array(start, pa.int64()),
                                   pa.array(end, pa.int64())],
                                  names=["passage_key", "item_id", "score", "from", "to"])

    return pairs.mapInArrow(
        each, "passage_key string, item_id long, score double, `from` long, `to` long")


def leaked_items(docs: DataFrame, benchmark: DataFrame, gram_words: int = GRAM_WORDS,
                 least_score: float = LEAST_SCORE, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: whole, edited or partly reworded.

    Returns ``doc_id``, ``item_id``, ``score`` (aligned words less edits, over the
    item's words), ``start_word`` and ``end_word`` of the match.  Words ignore case
    and ASCII punctuation.  A document is aligned with every item of which it shares
    an n-gram, however common that is: an edited copy may keep only n-grams that
    verbatim copies have too.  Copies of a passage are aligned once.  Rows without an
    id or text, and items shorter than an n-gram, are never matched.
    """
    spark = docs.sparkSession
    docs = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .where("doc_id is not null"))
    items = (benchmark.select(F.col(item_col).cast("long").alias("item_id"),
                              F.col(item_text_col).alias("text"))
             .where("item_id is not null and text is not null")
             .groupBy("item_id").agg(F.max("text").alias("text")))
    grams = write_snapshot(spark, _item_grams(items, gram_words), "leaked_items", "item_grams")
    reach = grams.agg(F.max("n_words")).first()[0] or 0
    passages = _passages(docs, _filter_of(grams), reach, gram_words)
    passages = write_snapshot(
        spark, passages.withColumn("passage_key", F.sha2("passage", 256)), "leaked_items", "passages")

    hits = passages.select("passage_key", F.explode("grams").alias("gram")).distinct()
    seeds = grams.select("gram", "item_id").distinct()
    pairs = hits.join(seeds, "gram").select("passage_key", "item_id").distinct()
    texts = passages.groupBy("passage_key").agg(F.min("passage").alias("passage"))
    scored = _aligned(pairs.join(texts, "passage_key")
                      .join(items.withColumnRenamed("text", "item"), "item_id"))
    found = (scored.where(F.col("score") >= least_score)
             .join(passages.select("passage_key", "doc_id", "start_word"), "passage_key"))
    best = F.max(F.struct("score", (F.col("start_word") + F.col("from")).alias("start_word"),
                          (F.col("start_word") + F.col("to")).alias("end_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  **settings) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaked = leaked_items(docs, benchmark, id_col=id_col, **settings)
    leaked = leaked.select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)
