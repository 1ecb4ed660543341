"""Fuzzy duplicate lines across documents, with one occurrence of each group kept."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigil.llm import words
from vigil.llm.bitmap import filter_of, maybe_in
from vigil.llm.linking import bucket_components, crowded
from vigil.operators.tables import write_snapshot
from vigil.session import freed_shuffles, passing_table

LEAST_WORDS = 5
LEAST_SIMILARITY = 0.8
# Longer lines are compared in parts, which bounds each comparison.
MOST_WORDS = 512
# A long line is cut between two words in one of so many cases.
PART_WORDS = 64
# Hashes that a task holds before it passes them on.
MOST_HELD = 1 << 22
BLANKS = b" \t\r\v\f"
# A word becomes one of the characters from U+0800 to U+D7FF.
FIRST_LETTER, LETTERS = 0x0800, 0xD000
# Classes of letters by which lines are told apart before their edit distance is taken.
CLASSES = 512
# Code points of scripts without spaces between words: Thai and Lao, Myanmar, Khmer,
# Japanese syllables and Chinese characters.
SPACELESS = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF)]


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every line; an empty last line of a text is left out."""
    breaks = np.nonzero(data == 10)[0]
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.r_[starts[1:], len(data)][: len(starts)]
    return starts, ends - (data[ends - 1] == 10)


def _words(data: np.ndarray, starts: np.ndarray) -> words.Words:
    """Words of every line; in scripts without spaces each character is one."""
    found = words.split(data, np.r_[starts, len(data)], words.plain_words())
    lead = np.nonzero(data[:-2] >= 0xE0)[0]
    if len(lead):
        code = ((data[lead] & 15).astype(np.int64) << 12 | (data[lead + 1] & 63).astype(np.int64) << 6
                | data[lead + 2] & 63)
        code[data[lead] >= 0xF0] = 0
        alone = np.zeros(len(lead), dtype=bool)
        for low, high in SPACELESS:
            alone |= (code >= low) & (code <= high)
        edges = np.union1d(lead[alone], lead[alone] + 3)
        edges = edges[edges < len(data)]
        edges = edges[(found.data[edges] != 0) & (found.data[edges - 1] != 0) & (edges > 0)]
        found.starts, found.ends = np.union1d(found.starts, edges), np.union1d(found.ends, edges)
        found.first = np.searchsorted(found.starts, found.offsets)
    return found


def _cuts(hashes: np.ndarray) -> np.ndarray:
    """First word of every part of a long line.

    The cuts depend on the two words beside them, so behind an edit they are at the
    same words again.  No part is under five words.
    """
    n = len(hashes)
    cuts = np.nonzero((hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(PART_WORDS) == 0)[0] + 1
    cuts = cuts[(cuts >= LEAST_WORDS) & (np.diff(np.r_[cuts, n]) >= LEAST_WORDS)]
    return np.concatenate([np.arange(a, max(a + 1, b - LEAST_WORDS + 1), MOST_WORDS)
                           for a, b in zip(np.r_[0, cuts], np.r_[cuts, n])])


def _characters(letters: np.ndarray, first: np.ndarray) -> pa.Array:
    """Strings of three-byte characters, one character for each letter."""
    code = letters + FIRST_LETTER
    data = np.empty((len(code), 3), dtype=np.uint8)
    data[:, 0] = 0xE0 | code >> 12
    data[:, 1] = 0x80 | code >> 6 & 63
    data[:, 2] = 0x80 | code & 63
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer((first * 3).astype(np.int32)),
                                       pa.py_buffer(data.tobytes()))


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of ``_characters``: letters, and where each string's letters begin."""
    data, offsets = words.texts_of(column)
    data = data.reshape(-1, 3).astype(np.int64)
    code = (data[:, 0] & 15) << 12 | (data[:, 1] & 63) << 6 | data[:, 2] & 63
    return code - FIRST_LETTER, offsets // 3


def _described(docs: DataFrame) -> DataFrame:
    """Place, content hash and letters of every line, or part of one, that isn't blank.

    ``begin`` and ``end`` count characters in the line.  There is one letter for each
    word, so that an edit distance of such strings counts words.  Lines under five
    words have no letters.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.pieces(batches, "text"):
            starts, ends = _lines(data, offsets)
            if not len(starts):
                continue
            doc = np.searchsorted(offsets, starts, side="right") - 1
            breaks = np.r_[0, np.cumsum(data == 10)]
            line_no = breaks[starts] - breaks[offsets[doc]]
            # Lower case may take other numbers of bytes, but not of lines, words or characters.
            low, low_offsets = words.texts_of(pc.utf8_lower(batch.column("text")))
            low_starts, _ = _lines(low, low_offsets)
            found = _words(low, low_starts)
            hashes = found.hashes()
            n_words = np.diff(found.first)

            whole = np.nonzero((n_words >= LEAST_WORDS) & (n_words <= MOST_WORDS))[0]
            rows = [np.stack([whole, 0 * whole, 0 * whole, ends[whole] - starts[whole],
                              found.first[whole], found.first[whole + 1]])]
            for k in np.nonzero(n_words > MOST_WORDS)[0]:
                a, b = found.first[k], found.first[k + 1]
                cuts = _cuts(hashes[a:b]) + a
                chars = np.r_[0, np.cumsum(low[low_starts[k]: found.ends[b - 1]] & 0xC0 != 0x80)]
                begin = chars[found.starts[cuts] - low_starts[k]]
                begin[0] = 0
                rows.append(np.stack([np.full(len(cuts), k), np.arange(len(cuts)), begin,
                                      np.r_[begin[1:], ends[k] - starts[k]], cuts, np.r_[cuts[1:], b]]))
            line, part_no, begin, end, a, b = np.concatenate(rows, axis=1)
            at = np.r_[0, np.cumsum(b - a)]
            taken = np.repeat(a - at[:-1], b - a) + np.arange(at[-1])
            letters = (hashes[taken] % np.uint64(LETTERS)).astype(np.int64)
            same = words.span_hash(hashes, a, b).view(np.int64)

            short, short_ids = [], []
            for k in np.nonzero(n_words < LEAST_WORDS)[0]:
                text = data[starts[k]: ends[k]].tobytes().strip(BLANKS)
                if text:
                    short.append(k)
                    short_ids.append(int.from_bytes(blake2b(text, digest_size=8).digest(), "big", signed=True))
            none = np.zeros(len(short), dtype=np.int64)
            for lines, columns, strings in (
                    (line, [part_no, begin, end, same], _characters(letters, at)),
                    (np.array(short, dtype=np.int64),
                     [none, none, ends[short] - starts[short] if short else none,
                      np.array(short_ids, dtype=np.int64)], pa.nulls(len(short), pa.string()))):
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(doc[lines])), pa.array(line_no[lines]),
                     *[pa.array(c) for c in columns], strings],
                    names=["doc_id", "line_no", "part_no", "begin", "end", "id", "letters"])

    return docs.mapInArrow(each, "doc_id long, line_no long, part_no long, begin long, end long, "
                                 "id long, letters string")


def _triples(letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and 32-bit hash of every three neighbouring words."""
    lines = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.nonzero(lines[:-2] == lines[2:])[0]
    x = letters.astype(np.uint64)
    mixed = ((x[inside] << np.uint64(32) | x[inside + 1] << np.uint64(16) | x[inside + 2])
             * np.uint64(0x9E3779B97F4A7C15))
    return lines[inside], (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)


def _packed(triples: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct hashes by their first byte; those found twice come a second time."""
    found, n = np.unique(triples.astype(np.uint32), return_counts=True)
    for part in (found, found[n > 1]):
        cuts = np.searchsorted(part, np.arange(257, dtype=np.int64) << 24)
        # The sorted second bytes apart from the rest compress well.
        packed = [(part[a:b] >> 16).astype(np.uint8).tobytes() + part[a:b].astype(np.uint16).tobytes()
                  for a, b in zip(cuts, cuts[1:])]
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(packed, pa.binary())],
                              names=["slot", "packed"])


def _repeated_triples(lines: DataFrame) -> DataFrame:
    """Hashes of three neighbouring words that occur at least twice.

    They travel packed, three bytes each, and are counted in a table of fixed size.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(_triples(*_letters(batch.column(0)))[1])
            n += len(held[-1])
            if n >= MOST_HELD:
                yield from _packed(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from _packed(np.concatenate(held))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, seen = None, np.zeros(1 << 24, dtype=np.uint8)

        def repeated() -> pa.RecordBatch:
            found = np.nonzero(seen > 1)[0].astype(np.uint64) | np.uint64((slot or 0) << 24)
            return pa.record_batch([pa.array(_spread(found).view(np.int64))], names=["triple"])

        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if k != slot:
                    yield repeated()
                    slot = k
                    seen[:] = 0
                data = np.frombuffer(packed.as_buffer(), dtype=np.uint8)
                n = len(data) // 3
                at = data[:n].astype(np.int64) << 16 | data[n:].copy().view(np.uint16)
                seen[at] = np.minimum(seen[at] + 1, 2)
        yield repeated()

    return (lines.select("letters").mapInArrow(pack, "slot long, packed binary").where("packed <> X''")
            .repartition("slot").sortWithinPartitions("slot").mapInArrow(count, "triple long"))


def _spread(hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes of 32-bit ones."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def _with_partners(lines: DataFrame, least_similarity: float) -> DataFrame:
    """Lines that may have a similar one: few of their triples occur nowhere else.

    An edit breaks at most three triples (a longer partner may break two more), and the
    others are in both lines.
    """
    repeated = lines.sparkSession.sparkContext.broadcast(filter_of(_repeated_triples(lines)))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, first = _letters(batch.column("letters"))
            line, triples = _triples(letters, first)
            single = np.bincount(line[~maybe_in(repeated.value, _spread(triples))],
                                 minlength=batch.num_rows)
            most = 3 * np.floor(_most_edits(np.diff(first), least_similarity)) + 2
            yield batch.filter(pa.array(single <= most))

    return lines.mapInArrow(each, lines.schema)


def _letter_counts(lines: DataFrame) -> np.ndarray:
    """How often each letter occurs; the table has the same size for every input."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LETTERS, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(_letters(batch.column(0))[0], minlength=LETTERS)
        yield pa.record_batch([pa.array(np.arange(LETTERS)), pa.array(counts)], names=["letter", "n"])

    found = (lines.select("letters").mapInArrow(each, "letter long, n long")
             .groupBy("letter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(LETTERS, dtype=np.int64)
    counts[found["letter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _most_edits(n_words, least_similarity: float):
    """Words that may differ in lines of which the longer one has ``n_words``."""
    return n_words * (1 - least_similarity) + 1e-9


def _rare_pairs(letters: np.ndarray, first: np.ndarray, rarity: np.ndarray,
                least_similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring words of which two similar lines share at least one, by line.

    An edit breaks at most two pairs.  So if all lines sort their pairs alike, and each
    takes two more than its edits can break, one is in common (a longer partner may
    break one more).  Pairs of rare words come first, so few other lines share them.
    """
    lines = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.nonzero(lines[:-1] == lines[1:])[0]
    a, b, line = letters[inside], letters[inside + 1], lines[inside]
    # Line (20 bits), rarity (12) and pair (32) in one number.
    order = np.sort((line << 44 | np.minimum(rarity[a] + rarity[b], 4095) << 32
                     | a << 16 | b).astype(np.uint64))
    line = (order >> np.uint64(44)).astype(np.int64)
    place = np.arange(len(line)) - (first[:-1] - np.arange(len(first) - 1))[line]
    most = 2 * np.floor(_most_edits(np.diff(first), least_similarity)).astype(np.int64) + 2
    new = np.r_[True, order[1:] != order[:-1]][: len(order)]
    kept = (place < most[line]) & new
    return line[kept], (order[kept] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _marks(lines: DataFrame) -> DataFrame:
    """Number of words of every line, and which classes of letters it has an odd number of.

    An edit changes at most two of these bits.  There are so many classes that the bits
    also tell the longest lines apart.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, first = _letters(batch.column("letters"))
            n = np.diff(first)
            cells = np.repeat(np.arange(len(n)) * CLASSES, n) + letters % CLASSES
            odd = np.bincount(cells, minlength=len(n) * CLASSES).astype(np.uint8) & 1
            bits = np.packbits(odd).view(np.int64).reshape(len(n), -1)
            yield pa.record_batch(
                [batch.column("id"), pa.StructArray.from_arrays(
                    [pa.array(n), *[pa.array(np.ascontiguousarray(b)) for b in bits.T]], names)],
                names=["id", "mark"])

    names = ["n", *(f"odd{k}" for k in range(CLASSES // 64))]
    return lines.mapInArrow(each, f"id long, mark struct<{', '.join(f'{c}: long' for c in names)}>")


def _buckets(lines: DataFrame, least_similarity: float) -> DataFrame:
    """Rare pairs of every line, with the line's id."""
    rarity = lines.sparkSession.sparkContext.broadcast(
        np.round(100 * np.log2(_letter_counts(lines) + 1)).astype(np.int64))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            line, pairs = _rare_pairs(*_letters(batch.column("letters")), rarity.value, least_similarity)
            yield pa.record_batch([pa.array(pairs), batch.column("id").take(pa.array(line))],
                                  names=["bucket", "id"])

    return lines.mapInArrow(each, "bucket long, id long")


def duplicate_lines(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Every repeated line, or part of a long line, except the first of its group.

    Returns ``doc_id``, ``line_no``, ``part_no`` (from 0), ``begin`` and ``end`` (where the
    part lies in its line) and ``kept_doc_id``, the document that keeps the group's first
    occurrence by id and place.  Lines are compared without case and punctuation; equal
    ones are one item.  Two different lines are linked when their edit distance, in
    words, is at most ``1 - least_similarity`` of the longer one; links chain.  All such
    lines are found for a ``least_similarity`` from 0.7.  Two words count as equal when
    their hashes are, which happens to one of 53,248 pairs of different words.  Lines
    under five words repeat only a line with the same characters, and blank lines stay.
    Lines over 512 words are compared in parts.  In scripts without spaces each character
    counts as a word.  Rows without an id or text have no lines here.
    """
    if least_similarity < 0.7:
        raise ValueError("least_similarity must be at least 0.7")
    spark = docs.sparkSession
    docs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .where("doc_id is not null and text is not null"))
    places = _described(docs)
    lines = places.groupBy("id").agg(
        F.any_value("letters").alias("letters"),
        F.min(F.struct("doc_id", "line_no", "part_no")).alias("first"), F.count("*").alias("n"))
    # All letters are only needed to find the lines that may have a similar one.
    with freed_shuffles(spark), passing_table(spark, lines, "duplicate_lines") as lettered:
        lines = write_snapshot(spark, lettered.drop("letters"), "duplicate_lines", "lines")
        fuzzy = write_snapshot(spark, _with_partners(
            lettered.where("letters is not null").select("id", "letters"), least_similarity),
            "duplicate_lines", "fuzzy")

    def edits(n_words: Column) -> Column:
        return F.floor(_most_edits(n_words, least_similarity)).cast("int")

    def close(a: Column, b: Column) -> Column:
        most = edits(F.greatest(a["n"], b["n"]))
        odd = sum(F.bit_count(a[f"odd{k}"].bitwiseXOR(b[f"odd{k}"])) for k in range(CLASSES // 64))
        return (F.abs(a["n"] - b["n"]) <= most) & (odd <= 2 * most)

    def similar(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(fuzzy.select(F.col("id").alias(side),
                                            F.col("letters").alias(f"text_{side}")), side)
        longer = F.greatest(F.length("text_a"), F.length("text_b"))
        distance = F.call_function("levenshtein", "text_a", "text_b", edits(longer))  # -1: too many
        return pairs.where(distance >= 0).select("a", "b")

    shared = crowded(_buckets(fuzzy, least_similarity)).join(_marks(fuzzy), "id")
    with freed_shuffles(spark), passing_table(spark, shared, "duplicate_lines") as crowd:
        groups = bucket_components(crowd, close, similar)
    named = lines.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "first", "n", F.coalesce("component", "id").alias("component"))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n"))
    repeated_ids = named.drop("n").join(kept.where("n > 1"), "component").select("id", "kept")
    place = F.struct("doc_id", "line_no", "part_no")
    return (places.drop("letters").join(repeated_ids, "id").where(place != F.col("kept"))
            .select("doc_id", "line_no", "part_no", "begin", "end",
                    F.col("kept.doc_id").alias("kept_doc_id")))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the given parts of lines; a line of which nothing is left goes."""
    def cut(text: str | None, parts: np.ndarray | None) -> str | None:
        if text is None or parts is None:
            return text
        lines: list[str | None] = text.split("\n")
        for part in sorted(parts, key=lambda p: (p["line_no"], p["begin"]), reverse=True):
            k = part["line_no"]
            lines[k] = lines[k][: part["begin"]] + lines[k][part["end"]:]
        for k in {part["line_no"] for part in parts}:
            lines[k] = lines[k] or None
        return "\n".join(line for line in lines if line is not None)

    return pd.Series([cut(*both) for both in zip(texts, gone)], dtype=object)


def without_duplicate_lines(docs: DataFrame, **settings) -> DataFrame:
    """The documents without their repeated lines, with all their columns.

    A line whose parts are all repeated goes with its line break.  A document that
    keeps no line has an empty text.
    """
    gone = duplicate_lines(docs, **settings).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_set(F.struct("line_no", "begin", "end")).alias("__gone"))
    joined = docs.join(gone, F.col("doc_id") == F.col("__id"), "left")
    return joined.withColumn("text", _without("text", "__gone")).select(*docs.columns)
