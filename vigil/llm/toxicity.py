"""Toxic passages: high-scoring segments of word log-odds, calibrated by extreme values.

All significant passages of a text count for its score, not just the strongest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import words

# Label statistics live in a table of fixed size, whatever the vocabulary.
CELLS = 1 << 20
# Words share evidence with words of the same beginning; the last entry is the whole word.
BEGINNINGS = (4, 5, 7, None)
PRIOR_TEXTS = 20.0
# Each word costs this much, so that only toxic stretches rise above zero.
DRIFT = 1.5
# No single word can decide a text: log-odds stay within this distance of the average.
MOST_LOG_ODDS = 6.0
SAMPLE_ROWS = 30_000
# Shorter texts are judged as if they had this many words.
LEAST_WORDS = 30
# A passage counts if a clean text of that length holds one as strong in at most 5 % of cases.
SIGNIFICANT = float(np.log(20))


@dataclass
class Model:
    """Texts by the hashed beginnings of their words, and the calibration of a best segment.

    The best segment of ``n`` clean words follows an extreme-value law: it exceeds s
    about ``n * exp(location - rate * s)`` times.  ``slope`` and ``offset`` turn that
    surprise into a probability.
    """

    toxic: np.ndarray
    total: np.ndarray
    rate: float = 1.0
    location: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, found: words.Words) -> np.ndarray:
        """Log-odds of every word less the drift; a word's prior is that of its beginning."""
        base = (self.toxic.sum() + 1) / (self.total.sum() + 2)
        share = np.full(len(found.starts), base)
        for cells in _cells(found):
            share = ((self.toxic[cells] + PRIOR_TEXTS * share)
                     / (self.total[cells] + PRIOR_TEXTS))
        share = np.clip(share, 1e-9, 1 - 1e-9)
        odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
        return np.clip(odds, -MOST_LOG_ODDS, MOST_LOG_ODDS) - DRIFT

    def chance_level(self, n_words: np.ndarray) -> np.ndarray:
        """``rate`` times the sum that one segment of a clean text is expected to reach."""
        return np.log(np.maximum(n_words, LEAST_WORDS)) + self.location

    def passages(self, scores: np.ndarray, first: np.ndarray, best: np.ndarray
                 ) -> list[list[tuple[int, int, float]]]:
        """Significant segments of each text, as (first word, end, surprise)."""
        level = self.chance_level(np.diff(first))
        found: list[list[tuple[int, int, float]]] = [[] for _ in best]
        for k in np.nonzero(self.rate * best - level >= SIGNIFICANT)[0]:
            found[k] = [(a, b, self.rate * total - level[k]) for a, b, total in
                        segments(scores[first[k]: first[k + 1]], (SIGNIFICANT + level[k]) / self.rate)]
        return found

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.offset, -30, 30)))


def _cells(found: words.Words) -> list[np.ndarray]:
    return [((found.hashes(longest) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
             >> np.uint64(44)).astype(np.int64) for k, longest in enumerate(BEGINNINGS)]


def best_segments(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the best run of consecutive scores of each text, 0 if none is positive."""
    texts = len(first) - 1
    slots = first[:-1] + np.arange(texts)
    # At each text's start the sum falls by more than the text before can have raised it.
    raised = np.concatenate(([0.0], np.cumsum(np.maximum(scores, 0))))[first]
    steps = np.zeros(len(scores) + texts)
    steps[slots] = -1 - np.concatenate(([0.0], np.diff(raised)[:-1]))
    steps[np.arange(len(scores)) + np.repeat(np.arange(texts) + 1, np.diff(first))] = scores
    walk = np.cumsum(steps)
    return np.maximum.reduceat(walk - np.minimum.accumulate(walk), slots)


def segments(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Every separate segment that sums to at least ``least``, as (start, end, sum).

    One scan keeps the sum since the last fall to zero; a segment ends at its
    highest sum, and the scan goes on behind it once the sum has dropped by
    ``least`` or to zero.
    """
    found, start, at, best, end = [], 0, 0.0, 0.0, 0
    for i, x in enumerate([*scores.tolist(), -np.inf]):
        at += x
        if at > best:
            best, end = at, i + 1
        elif at <= 0 or at <= best - least:
            if best >= least:
                found.append((start, end, best))
            start, at, best = i + 1, 0.0, 0.0
    return found


def combined_surprise(surprises: list[float]) -> float:
    """How unlikely it is that a clean text holds all these segments, or the strongest of them.

    The r strongest, of sum T, occur together with a chance of about
    ``exp(-T) * T ** (r - 1) / (r! * (r - 1)!)`` (Karlin and Altschul's sum statistics).
    """
    total = np.cumsum(np.sort(surprises)[::-1])
    r = np.arange(1, len(total) + 1)
    orders = np.cumsum(np.log(r))
    return float((total - (r - 1) * np.log(total) + 2 * orders - np.log(r)).max())


def _labelled(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Texts of at most ``sample_rows`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select("doc_id", F.col("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return docs.join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("tuning"))


def _count_words(sample: DataFrame) -> Model:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, total = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int64)
        for batch, data, offsets in words.pieces(batches, "text", lower=True):
            found = words.split(data, offsets, words.plain_words())
            label = batch.column("toxic").to_numpy() > 0
            text = np.repeat(np.arange(len(label)), np.diff(found.first))
            for cells in _cells(found):  # a text counts once for each of its words
                seen = np.unique(text * CELLS + cells)
                total += np.bincount(seen % CELLS, minlength=CELLS)
                toxic += np.bincount(seen[label[seen // CELLS]] % CELLS, minlength=CELLS)
        used = np.nonzero(total)[0]
        for at in range(0, len(used), 1 << 16):
            part = used[at: at + (1 << 16)]
            yield pa.record_batch([pa.array(part), pa.array(toxic[part]), pa.array(total[part])],
                                  names=["cell", "toxic", "total"])

    counts = (sample.select("text", "toxic").mapInArrow(each, "cell long, toxic long, total long")
              .groupBy("cell").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
              .toArrow())
    model = Model(np.zeros(CELLS, np.float32), np.zeros(CELLS, np.float32))
    cells = counts["cell"].to_numpy()
    model.toxic[cells] = counts["toxic"].to_numpy()
    model.total[cells] = counts["total"].to_numpy()
    return model


def _judged(texts: DataFrame, model: Model, keep: list[str], schema: str) -> DataFrame:
    """``keep`` columns with each text's best segment, word count, passages and probability."""
    passage = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.pieces(batches, "text", lower=True):
            found = words.split(data, offsets, words.plain_words())
            scores = shared.value.word_scores(found)
            best = best_segments(scores, found.first)
            n_words = np.diff(found.first)
            passages = shared.value.passages(scores, found.first, best)
            surprise = shared.value.rate * best - shared.value.chance_level(n_words)
            for k, several in enumerate(passages):
                if several:
                    surprise[k] = max(surprise[k], combined_surprise([x for _, _, x in several]))
            yield pa.record_batch(
                [*(batch.column(c) for c in keep), pa.array(best), pa.array(n_words), pa.array(surprise),
                 pa.array([[dict(zip(("first", "end", "surprise"), p)) for p in several]
                           for several in passages], passage),
                 pa.array(shared.value.probability(surprise))],
                names=[*keep, "best", "n_words", "surprise", "passages", "score"])

    return texts.select("text", *keep).mapInArrow(
        each, f"{schema}, best double, n_words long, surprise double, "
              "passages array<struct<first: long, end: long, surprise: double>>, score double")


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn word log-odds and their calibration from labelled documents.

    At most ``sample_rows`` labelled rows are used.  Three quarters of them give the
    word counts; the rest fit the extreme-value law of clean texts and the final
    probability.  Without labels of both kinds every text scores near 0.
    """
    sample = _labelled(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"), sample_rows)
    model = _count_words(sample.where("not tuning"))

    def judged() -> pa.Table:
        return _judged(sample.where("tuning"), model, ["toxic"], "toxic long").select(
            "toxic", "best", "n_words", "surprise").toArrow()

    tuned = judged()
    label, best = tuned["toxic"].to_numpy() > 0, tuned["best"].to_numpy()
    n_words = np.log(np.maximum(tuned["n_words"].to_numpy(), LEAST_WORDS))
    if not label.any() or label.all():
        model.slope, model.offset = 0.0, -5.0
        return model
    # Moments of the Gumbel law: its deviation gives the rate, its mean the location.
    clean = ~label
    model.rate = float(np.pi / np.sqrt(6) / max(0.5, best[clean].std()))
    model.location = float((model.rate * best[clean] - n_words[clean]).mean() - np.euler_gamma)
    tuned = judged()  # which passages are significant is known only now
    label, surprise = tuned["toxic"].to_numpy() > 0, tuned["surprise"].to_numpy()
    features = np.column_stack([surprise, np.ones(len(surprise))])
    fit = np.array([0.1, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        slope = features.T @ (label - p) - 1e-3 * fit
        fit = fit + np.linalg.solve((features.T * (p * (1 - p) + 1e-6)) @ features
                                    + 1e-3 * np.eye(2), slope)
    model.slope, model.offset = map(float, fit)
    return model


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``score`` (0 to 1) and toxic ``passages`` of every row; null and empty texts are clean.

    A passage has the numbers of its first word and of the word behind it, and its surprise.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _judged(texts, model, ["doc_id"], "doc_id long").select("doc_id", "score", "n_words", "passages")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of their ids, whose labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def without_toxic(docs: DataFrame, model: Model, most: float = 0.7) -> DataFrame:
    """The documents that score below ``most``, with all their columns."""
    rejected = toxicity(docs, model).where(F.col("score") >= most).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
