"""Phrases whose words stand together more often than chance, per language."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm import words
from vigil.operators.tables import write_snapshot

MOST_WORDS = 5
LEAST_COUNT = 100
TOP = 2000
UNKNOWN_LANG = "und"
# A phrase never reaches over one of these characters.
BREAKS = b".,;:!?\n\v\f\r"
# Text whose suffixes one task sorts in memory, and suffixes that are summed before they leave one.
TASK_BYTES = 1 << 22
TASK_ROWS = 1 << 18
# Suffixes sampled for each task, to deal out all of them in equal shares; and in total.
SAMPLED, MOST_SAMPLED = 100, 1_000_000

_PARTS = 64


def _byte_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: whether it is part of a word, its lower case (A-Z only), whether it ends a piece."""
    inside, lower = np.ones(256, dtype=np.uint8), np.arange(256, dtype=np.uint8)
    ends = np.isin(lower, list(BREAKS))
    inside[ends] = 0
    inside[list(b" \t")] = 0
    lower[ord("A"): ord("Z") + 1] += 32
    return inside, lower, ends


def _all_suffixes(lang: pa.Array, data: np.ndarray, offsets: np.ndarray, most_words: int) -> pa.Array:
    """What follows each word's start up to the end of its piece, ``most_words`` at most.

    The language goes first, and each word ends in a space.
    """
    inside, lower, ends = _byte_maps()
    found = words.split(data, offsets, inside)
    n = len(found.starts)
    breaks = np.r_[0, np.cumsum(ends[data])]
    goes_on = np.zeros(n, dtype=bool)
    goes_on[:-1] = breaks[found.ends[:-1]] == breaks[found.starts[1:]]
    last = found.first[1:] - 1
    goes_on[last[last >= 0]] = False
    # Every second item is a word; the others are what lies between two words.
    edges = np.column_stack((found.starts, found.ends)).ravel().astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), max(0, len(edges) - 1),
                                  [None, pa.py_buffer(edges), pa.py_buffer(lower[data])])
    there = np.ones(n, dtype=bool)
    parts = [lang.cast(pa.large_string()).take(pa.array(np.repeat(np.arange(len(lang)), np.diff(found.first))))]
    for k in range(most_words):
        parts.append(texts.take(pa.array(2 * np.minimum(np.arange(n) + k, n - 1), mask=~there)))
        there = there & np.r_[goes_on[k:], np.zeros(min(k, n), dtype=bool)]
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    return pc.binary_join_element_wise(*parts, empty, space, null_handling="skip")


def _suffixes(docs: DataFrame, most_words: int, bounds: list[str]) -> DataFrame:
    """Distinct suffixes of each stretch of text with their count ``n``.

    ``part`` is the number of ``bounds``, which are sorted, up to the suffix.
    """
    def summed(held: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_arrays(held)
        rows = rows.take(pc.sort_indices(rows))
        new = np.r_[True, pc.not_equal(rows[1:], rows[:-1]).to_numpy(zero_copy_only=False)]
        starts = np.nonzero(new)[0]
        counts = np.diff(np.r_[starts, len(rows)])
        rows = rows.take(pa.array(starts))
        cuts = [bisect_left(rows, b, key=lambda x: x.as_py()) for b in bounds]
        part = np.repeat(np.arange(len(bounds) + 1, dtype=np.int32), np.diff([0, *cuts, len(rows)]))
        table = pa.table({"part": part, "suffix": rows.cast(pa.string()), "n": counts})
        yield from table.to_batches(1 << 14)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch, data, offsets in words.pieces(batches, "text"):
            held.append(_all_suffixes(batch.column("lang"), data, offsets, most_words))
            size += len(held[-1])
            if size >= TASK_ROWS:
                yield from summed(held)
                held, size = [], 0
        if size:
            yield from summed(held)

    # An encoded language has no space.
    lang = F.url_encode(F.coalesce("lang", F.lit(UNKNOWN_LANG))).alias("lang")
    return docs.select("text", lang).mapInArrow(each, "part int, suffix string, n long")


def _equal_shares(docs: DataFrame, most_words: int) -> list[str]:
    """Suffixes that cut the sorted ones of all texts into shares that each fit a task."""
    size = docs.agg(F.count("*").alias("docs"), F.sum(F.octet_length("text")).alias("text")).first()
    n_tasks = max(docs.sparkSession.sparkContext.defaultParallelism, (size.text or 0) // TASK_BYTES + 1)
    wanted = min(SAMPLED * n_tasks, MOST_SAMPLED)
    share = min(1.0, wanted / max(1, size.docs))
    each = min(1.0, wanted / max(1, share * (size.text or 0) / 8))
    some = _suffixes(docs.sample(share, seed=1), most_words, []).sample(each, seed=1)
    found = sorted({r.suffix for r in some.select("suffix").collect()})
    return [found[k * len(found) // n_tasks] for k in range(1, n_tasks)] if len(found) >= n_tasks else found


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Every prefix that occurs ``least`` times, as (a row that has it, its words, its count).

    ``suffixes`` has a row of word numbers for each suffix, filled up with -1.  Pointers to
    the rows are sorted by multikey quicksort: a pivot word parts them three ways, and the
    equal part, whose size is the prefix's count, goes on with the next word.  A part with
    fewer than ``least`` occurrences can't hold a frequent prefix and is left unsorted.
    """
    found = []
    parts = [(np.arange(len(suffixes)), 0)]
    while parts:
        rows, depth = parts.pop()
        if not len(rows) or counts[rows].sum() < least:
            continue
        word = suffixes[rows, depth]
        pivot = word[len(word) // 2]
        equal = rows[word == pivot]
        if len(equal) < len(rows):
            parts += [(rows[word < pivot], depth), (rows[word > pivot], depth)]
        n = int(counts[equal].sum())
        if pivot >= 0 and n >= least:
            found.append((int(equal[0]), depth + 1, n))
            if depth + 1 < suffixes.shape[1]:
                parts.append((equal, depth + 1))
    return found


def _numbered(suffixes: pa.Array, most_words: int) -> np.ndarray:
    parts = pc.split_pattern(suffixes, " ")
    ids = parts.flatten().dictionary_encode().indices.to_numpy()
    starts = np.r_[0, np.cumsum(parts.value_lengths().to_numpy())]
    length = np.diff(starts) - 1
    table = np.full((len(length), most_words), -1, dtype=np.int32)
    for k in range(most_words):
        table[length > k, k] = ids[starts[:-1][length > k] + k]
    return table


def _prefix_counts(docs: DataFrame, least: int, most_words: int) -> DataFrame:
    """Count ``a`` of every phrase of a language that occurs ``least`` times.

    One-word phrases are counted too, and the empty phrase counts all words.  Suffixes are
    dealt out by ranges of their leading words, so all tasks get equal shares whatever words
    are common.  A phrase's suffixes lie side by side.  Only a phrase that a task's first or
    last suffix starts with can have more of them in another task; those are passed on
    whatever their count, and summed.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        suffix, n = rows["suffix"].chunk(0), rows["n"].to_numpy()
        table = _numbered(suffix, most_words + 1)
        found = frequent_prefixes(table, n, least)
        for end in set(pc.min_max(suffix).as_py().values()):
            row = pc.index(suffix, end).as_py()
            same = np.ones(len(n), dtype=bool)
            for depth in range(most_words + 1):
                same &= table[:, depth] == table[row, depth]
                total = int(n[same].sum())
                if table[row, depth] >= 0 and total < least:
                    found.append((row, depth + 1, total))
        texts = suffix.take(pa.array([x[0] for x in found], pa.int64())).to_pylist()
        phrases = {" ".join(t.split(" ")[:x[1]]): x[2] for t, x in zip(texts, found)}
        yield pa.record_batch([pa.array(phrases, pa.string()), pa.array(phrases.values(), pa.int64())],
                              names=["key", "n"])

    bounds = _equal_shares(docs, most_words)
    found = (_suffixes(docs, most_words, bounds).repartitionById(len(bounds) + 1, "part")
             .select("suffix", "n").mapInArrow(each, "key string, n long"))
    lang = F.substring_index("key", " ", 1)
    return (found.groupBy("key").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
            .select(F.url_decode(lang).alias("lang"), F.substr("key", F.length(lang) + 2).alias("phrase"), "a"))


def _whole(n: Column) -> Column:
    return n.cast("decimal(19,0)")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than by chance they occur.

    ``docs`` has ``text`` and ``lang`` (null: ``und``).  A phrase has 2 to ``most_words``
    neighbouring words of one piece of text; pieces end at ``.,;:!?`` and line ends, and A-Z
    count as a-z.  Returns ``lang``, ``rank``, ``phrase``, its count ``a`` (``least_count`` at
    least), the counts ``l`` and ``r`` of its two parts, the language's words ``n`` and
    ``score`` = 1000 a n / (l r), rounded down, for the cut into two parts that scores least.
    A phrase that only ever occurs inside a longer one is left out.  Equal scores rank by
    count, then by phrase.  Null and empty texts and tables add nothing; repeated rows count
    each time.
    """
    spark = docs.sparkSession
    counts = write_snapshot(spark, _prefix_counts(docs, least_count, most_words), "collocations", "counts")
    phrases = counts.where(F.contains("phrase", F.lit(" ")))
    split = phrases.withColumn("words", F.split("phrase", " "))
    n_words = F.size("words")
    inner = (split.where(n_words > 2).select("lang", F.explode(F.array(
        F.array_join(F.slice("words", 1, n_words - 1), " "),
        F.array_join(F.slice("words", 2, n_words - 1), " "))).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    own = split.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")
    cuts = own.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), n_words - 1), lambda k: F.struct(
            k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"),
            F.array_join(F.slice("words", k + 1, n_words - k), " ").alias("right")))).alias("cut"))
    for side, name in (("left", "l"), ("right", "r")):
        known = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias(name))
        cuts = (cuts.withColumn("part", F.col(f"cut.{side}")).join(known, ["lang", "part"]).drop("part"))
    # One row for each language.
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * _whole(F.col("a")) * _whole(F.col("n")),
                            _whole(F.col("l")) * _whole(F.col("r")))
    scored = cuts.join(totals, "lang").withColumn("score", score)
    least = (scored.groupBy("lang", "phrase").agg(F.min(F.struct(
        "score", "cut.k", "a", "l", "r", "n")).alias("x")).select("lang", "phrase", "x.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are ranked in parts first, so no task gets them all.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    for keys in (["lang", part], ["lang"]):
        least = least.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return least.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
