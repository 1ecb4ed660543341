"""Byte-pair encoding and decoding by a depth-first walk over shared word prefixes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The byte-level pre-tokenizer's split: contractions, letters, digits, other signs, space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# White space as Unicode defines it, and the stretches that the split never crosses.
_SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Encodings kept between texts by one worker; older ones are computed again when needed.
KEPT_WORDS = 400_000
# Prefixes of words longer than this many bytes are encoded in order, which bounds the recursion.
_LONG = 256


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes words with a byte-pair vocabulary, each shared prefix once.

    The encoding of a prefix is that of a shorter prefix and one last token.  The
    last token is the one that stays apart from its predecessor when the two are
    merged by rank.  Words are visited in sorted order, which is the depth-first
    order of their trie, and a stack holds the state of every prefix on the path.
    """

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        letters = _byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in file["model"]["vocab"]
               if all(c in letters for c in token)}
        self.ids = {raw[t]: i for t, i in file["model"]["vocab"].items() if t in raw}
        merges = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        self.ranks = {(raw[a], raw[b]): n for n, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes_of = {i: t for t, i in self.ids.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.tails = {token[k:] for token in self.ids for k in range(len(token))}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        for a, b in self.ranks:
            self.parts.setdefault(a + b, (a, b))
        self.made = {token: self.ranks[pair] for token, pair in self.parts.items()}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, tuple[str, bytes]] = {}
        specials = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.pattern = regex.compile(SPLIT)
        self.specials = regex.compile(f"({specials})") if specials else None

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merges by rank would leave the two neighbouring tokens as they are.

        The merges that made the tokens are undone, latest first.  A merge across the
        boundary that ranks before the one last undone would have come first.
        """
        known = self.apart.get((left, right))
        if known is not None:
            return known
        pair, limit = (left, right), len(self.ranks)
        while True:
            if self.ranks.get((left, right), limit) < limit:
                known = False
                break
            made_left, made_right = self.made.get(left, -1), self.made.get(right, -1)
            if made_left == made_right == -1:
                known = True
                break
            if made_left > made_right:
                left, limit = self.parts[left][1], made_left
            else:  # of equal merges the left one comes first
                right, limit = self.parts[right][0], made_right + 1
        self.apart[pair] = known
        return known

    def _last_token(self, word: bytes, end: int, last: list[bytes | None]) -> bytes:
        """Last token of ``word[:end]``; fills ``last`` for the shorter prefixes it asks for."""
        ids, tails = self.ids, self.tails
        start, starts = end - 1, []
        while start >= 0 and (token := word[start:end]) in tails:
            if token in ids:
                starts.append(start)
            start -= 1
        for start in reversed(starts):
            token = word[start:end]
            if not start:
                break
            before = last[start] or self._last_token(word, start, last)
            apart = self.apart.get((before, token))
            if self._stay_apart(before, token) if apart is None else apart:
                break
        last[end] = token
        return token

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Ids of each word, visiting the words in the depth-first order of their trie."""
        path, last = b"", [b""]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            last[shared + 1:] = [None] * (len(word) - shared)
            for end in range(shared + 1, len(word) if len(word) > _LONG else 0):
                self._last_token(word, end, last)
            ids, end = [], len(word)
            while end:
                token = last[end] or self._last_token(word, end, last)
                ids.append(self.ids[token])
                end -= len(token)
            path = word
            yield word, ids[::-1]

    def add(self, stretches: set[str]) -> None:
        """Encode new stretches of text, so that ``known`` has their ids and decoded bytes."""
        known = self.known
        split = {text: self.pattern.findall(text) for text in stretches}
        new = {word for found in split.values() for word in found}.difference(known)
        for word, ids in self._encode_words([word.encode() for word in new]):
            known[word.decode()] = ",".join(map(str, ids)), word
        for text, found in split.items():
            if len(found) > 1:
                known[text] = ",".join([known[word][0] for word in found]), text.encode()

    def split(self, text: str) -> list[str]:
        """Stretches of a text; a special token's text is one of its own."""
        if self.specials is None or not any(s in text for s in self.special):
            return STRETCH.findall(text)
        out = []
        for i, part in enumerate(self.specials.split(text)):
            out += [part] if i % 2 else STRETCH.findall(part)
        return out

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Comma-joined ids of every text, and the text that the ids decode to."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if len(self.apart) > KEPT_WORDS:
            self.apart.clear()
        for text, i in self.special.items():
            self.known[text] = str(i), self.bytes_of[i]
        split = [self.split(text) for text in texts]
        self.add(set().union(*split).difference(self.known))
        for found in split:
            pairs = [self.known[stretch] for stretch in found]
            yield (",".join([ids for ids, _ in pairs]),
                   b"".join([raw for _, raw in pairs]).decode(errors="replace"))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TrieEncoder:
    """A worker keeps its encoder, and the words that it knows, for later tasks."""
    return TrieEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """Contents of a tokenizer file in JSON, read by the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of every text and what they decode to.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the comma-joined decimal ids),
    ``decoded_sha256`` and, unless ``with_ids`` is false, ``ids`` (array of int) and
    ``decoded``.  ``vocabulary`` is a byte-level BPE tokenizer file in JSON.  Texts
    are encoded whole, without added special tokens; a null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    more = [("ids", pa.list_(pa.int32())), ("decoded", pa.string())] if with_ids else []
    schema = pa.schema([(id_col, pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string()), *more])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                columns: list[list] = [[] for _ in schema.names[1:]]
                for ids, decoded in encoder.encode(texts):
                    columns[0].append(ids.count(",") + 1 if ids else 0)
                    columns[1].append(sha256(ids.encode()).hexdigest())
                    columns[2].append(sha256(decoded.encode()).hexdigest())
                    if with_ids:
                        columns[3].append([int(i) for i in ids.split(",")] if ids else [])
                        columns[4].append(decoded)
                yield pa.record_batch(
                    [part.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))],
                    schema=schema)

    types = f"`{id_col}` long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(
        each, types + (", ids array<int>, decoded string" if with_ids else ""))
