"""Words of whole texts as arrays of positions and hashes, computed per Arrow batch.

Texts are read as UTF-8 bytes.  All word separators are ASCII, so splitting bytes
equals splitting characters.  A batch is handled in pieces of whole texts, so
memory follows the piece size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PIECE_BYTES = 1 << 20

_MIX = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def white_space_words() -> np.ndarray:
    """Byte map of words as written: white space becomes 0, other bytes stay."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 1
    table[list(WHITE_SPACE)] = 0
    return table


def plain_words() -> np.ndarray:
    """Byte map of words without ASCII case and punctuation; letters beyond ASCII stay."""
    table = np.zeros(256, dtype=np.uint8)
    for b in range(256):
        c = bytes([b])
        if b >= 0x80 or c.isalnum():
            table[b] = c.lower()[0]
    return table


@dataclass
class Words:
    """Words of some texts: byte spans, and for text k the words first[k]:first[k + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """64-bit hash of every word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return span_hash(_MIX[self.data], self.starts, ends)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(1 << max(16, int(n).bit_length()))


@lru_cache(maxsize=2)
def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def span_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def runs(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` consecutive words within one text."""
    valid = np.ones(len(words), dtype=bool)
    for k in range(len(first) - 1):
        valid[max(first[k], first[k + 1] - length + 1): first[k + 1]] = False
    starts = np.nonzero(valid)[0]
    return starts, span_hash(words, starts, starts + length)


def split(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Split texts that lie end to end in ``data`` into words by a byte map (0 separates)."""
    mapped = table[data]
    inside = mapped != 0
    before = np.empty(len(data), dtype=bool)
    after = np.empty(len(data), dtype=bool)
    if len(data):
        before[0] = after[-1] = True
        np.logical_not(inside[:-1], out=before[1:])
        np.logical_not(inside[1:], out=after[:-1])
        before[offsets[:-1][offsets[:-1] < len(data)]] = True
        after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.nonzero(inside & before)[0]
    ends = np.nonzero(inside & after)[0] + 1
    return Words(mapped, starts, ends, np.searchsorted(starts, offsets), offsets)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null text counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data or b"", dtype=np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text_col: str, lower: bool = False,
           most: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows with about ``most`` bytes of text each.

    ``lower`` turns the letters of every script to lower case first.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text_col)
        data, offsets = texts_of(pc.utf8_lower(column) if lower else column)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield (batch.slice(at, to - at), data[offsets[at]: offsets[to]],
                   offsets[at: to + 1] - offsets[at])
            at = to
