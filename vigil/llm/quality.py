"""Text quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import words
from vigil.operators.tables import write_snapshot

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
# A share is an outlier this many spreads above the third quartile of its group.
SPREADS = 6.0
# Most sources have quartiles of 0.  Their limits are 5 % of symbols, more than one
# repeated line in ten, and 12 % of repeated words.
LEAST_SPREAD = {"symbol_share": 0.008, "dup_line_share": 0.02, "repeat_share": 0.02}
# With fewer documents, the limits of a source lean towards those of its language.
FULL_GROUP = 100
# One repeated line says little in a short text: shares of lines are of ten at least.
LEAST_LINES = 10
SHARES = tuple(LEAST_SPREAD)


def _repeated_words(found: words.Words, length: int) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in that text."""
    starts, hashes = words.runs(found.hashes(), found.first, length)
    text = np.searchsorted(found.first, starts, side="right") - 1
    order = np.lexsort((hashes, text))
    same = (np.diff(hashes[order]) == 0) & (np.diff(text[order]) == 0)
    twice = starts[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else starts
    steps = np.zeros(len(found.starts) + 1, dtype=np.int64)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + length, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(steps[:-1]) > 0)))
    return np.diff(covered[found.first])


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def measures(docs: DataFrame) -> DataFrame:
    """Counts behind the rules for every row; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` (words in
    eight-word windows that the text has twice or more).
    """
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.pieces(batches, "text"):
            found = words.split(data, offsets, words.white_space_words())

            def per_text(marks: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])

            # Bytes 0x80 to 0xBF continue a character.
            chars = per_text((found.data != 0) & ((data & 0xC0) != 0x80))
            lines = np.array([_repeated_lines(t.as_py()) for t in batch.column("text")])
            counts = [np.diff(found.first), chars, per_text(symbol[data]), lines[:, 0], lines[:, 1],
                      _repeated_words(found, REPEAT_WORDS)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"),
                                   batch.column("source"), *(pa.array(c) for c in counts)],
                                  names=["doc_id", "lang", "source", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", "text"
                       ).mapInArrow(each, "doc_id long, lang string, source string, "
                                    + ", ".join(f"{n} long" for n in names))


def _limits(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Upper limit of every share by group, from merged sketches."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SHARES])
    at = {q: {s: F.kll_sketch_get_quantile_double(s, F.lit(q)) for s in SHARES} for q in (0.25, 0.75)}
    limits = [(at[0.75][s] + SPREADS * F.greatest(at[0.75][s] - at[0.25][s], F.lit(LEAST_SPREAD[s])))
              .alias(s) for s in SHARES]
    return merged.select(*keys, F.struct("n", *limits).alias(name))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts of under 20 words or with over 30 % repeated words.
    ``kept`` is false for them and for outliers of their group: texts whose share of
    symbols, repeated lines or repeated words lies far above the quartiles of the
    same language and source.  The quartiles come from one mergeable sketch per
    source, merged again per language.  The fewer documents a source has, the more the
    limits of its language count.  A missing language or source is a group of its own.
    """
    def share(part: str, whole: str, least: int = 1) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(least))

    rows = write_snapshot(docs.sparkSession, measures(docs), "quality", "measures")
    rows = (rows.withColumn("symbol_share", share("n_symbols", "word_chars"))
            .withColumn("dup_line_share", share("n_dup_lines", "n_lines", LEAST_LINES))
            .withColumn("repeat_share", share("n_repeat_words", "n_words"))
            .withColumn("lang", F.coalesce("lang", F.lit("")))
            .withColumn("source", F.coalesce("source", F.lit(""))))
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in SHARES])
    sketches = write_snapshot(docs.sparkSession, sketches, "quality", "sketches")
    joined = (rows.join(_limits(sketches, ["lang", "source"], "own"), ["lang", "source"])
              .join(_limits(sketches, ["lang"], "wide"), "lang"))
    weight = F.least(F.col("own.n") / FULL_GROUP, F.lit(1.0))
    outlier = F.greatest(*[(F.col(s) > weight * F.col(f"own.{s}") + (1 - weight) * F.col(f"wide.{s}"))
                           .cast("int") for s in SHARES]) == 1
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words")))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"),
                         (~failed & ~outlier).alias("kept"))
