"""Personal data in texts: fixed formats, and spans learnt from labelers that disagree."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.tables import write_snapshot

# Fixed formats first, in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "written_email", "number")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# A match never starts inside a run of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looser candidates for the labelers.
_WRITTEN = re.compile(r"[A-Za-z0-9._-]{1,64}\s?[\[(]?\bat\b[\])]?\s?[A-Za-z0-9-]{1,64}"
                      r"\s?[\[(]?\bdot\b[\])]?\s?[a-z]{2,6}\b")
_NUMBER = re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9](?:[\x20().-]?[0-9]){6,18}(?![0-9A-Za-z])")
# Words that announce personal data, and endings and prefixes that it often has.
CUES = ("phone", "tel", "call", "mobile", "fax", "email", "mail", "contact", "ssn", "passport",
        "card", "account", "telefon", "correo")
ADDRESS_ENDINGS = ("com", "org", "net", "edu", "de", "fr", "es", "uk")
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_CUE = re.compile(rf"\b(?:{'|'.join(CUES)})\b\W*$", re.IGNORECASE)
_GROUPED = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}$")
LEAST_PROBABILITY = 0.9


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of every fixed format, leftmost matches of each kind."""
    found, last = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > last and _LOCAL.match(text[start - 1]):
                start -= 1
            if start < match.start():
                found.append((start, 0, match.end()))
                last = match.end()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_digits(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _vote(text: str, kind: int, start: int, end: int) -> list[int]:
    """Votes of the format, gazetteer and context labelers: 2 for, 1 against, 0 none."""
    span = text[start:end]
    digits = _digits(span)
    format_ = 2 if kind < 5 or _GROUPED.search(span) else 1
    if kind in (0, 4):
        listed = 2 if re.split(r"\W+", span.lower())[-1] in ADDRESS_ENDINGS else 1
    elif kind == 1:
        listed = 1 if digits.startswith("0") else 0
    else:
        listed = 2 if len(digits) >= 12 and digits.startswith(CARD_PREFIXES) else 0
    before = text[max(0, start - 24): start]
    return [format_, listed, 2 if _CUE.search(before) else 1 if before[-1:].isdigit() else 0]


def _candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Spans with a key that packs their features and votes."""
    fixed = fixed_spans(text)
    loose = [(m.start(), 5, m.end()) for m in _NUMBER.finditer(text)]
    if "dot" in text:
        loose += [(m.start(), 4, m.end()) for m in _WRITTEN.finditer(text)]
    # Furthest end of the fixed spans so far; those are in the order of their starts.
    starts, ends = [s[0] for s in fixed], [0, *accumulate((s[2] for s in fixed), max)]
    loose = [s for s in loose if ends[bisect_left(starts, s[2])] <= s[0]]
    out = []
    for start, kind, end in fixed + loose:
        span = text[start:end]
        key = kind
        for value, size in ((min(len(_digits(span)), 20), 21),
                            (min(len(re.findall(r"[^0-9A-Za-z]", span)), 5), 6),
                            *((v, 3) for v in _vote(text, kind, start, end))):
            key = key * size + value
        out.append((start, kind, end, key))
    return out


def _unpack(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-hot features (kind, digits, signs, announced) and votes of packed keys."""
    votes = np.stack([keys // 9 % 3, keys // 3 % 3, keys % 3], axis=1)
    signs, digits, kind = keys // 27 % 6, keys // 162 % 21, keys // 3402
    parts = [np.eye(n)[v] for v, n in ((kind, 6), (digits, 21), (signs, 6), (votes[:, 2], 3))]
    return np.concatenate([np.ones((len(keys), 1)), *parts], axis=1), votes


def labeler_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans are personal, by expectation-maximisation over vote patterns.

    Each labeler has its own chance of every vote for real and for other spans.
    """
    real = np.where((votes == 2).sum(1) > (votes == 1).sum(1), 0.9, 0.2)
    for _ in range(rounds):
        weights = np.stack([1 - real, real]) * counts
        odds = np.log((weights.sum(1) + 1) / (counts.sum() + 2))[:, None]
        for j in range(votes.shape[1]):
            table = np.stack([np.bincount(votes[:, j], w, 3) + 1 for w in weights])
            odds = odds + np.log(table / table.sum(1, keepdims=True))[:, votes[:, j]]
        real = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -30, 30)))
    return real


def accepted_keys(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys whose features a logistic classifier, trained on the posteriors, accepts."""
    if not len(keys):
        return keys
    features, votes = _unpack(keys)
    target, fit = labeler_posteriors(votes, counts), np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        curve = (features.T * (counts * p * (1 - p))) @ features + np.eye(len(fit))
        fit = fit + np.linalg.solve(curve, features.T @ (counts * (target - p)) - fit)
    return keys[1 / (1 + np.exp(-np.clip(features @ fit, -30, 30))) >= LEAST_PROBABILITY]


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind_no`` (place in
    ``KINDS``) and ``end`` in characters, ordered.  Addresses, card and phone numbers
    in a fixed format always count.  Looser candidates count when the classifier
    accepts them.  It learns from all candidates of the corpus, grouped by features
    and votes into a table of bounded size.  A null text has no personal data.
    """
    spans = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind_no", "end", "key")]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("start", "kind_no", "end", "key"), s)) for s in _candidates(t or "")]
                    for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, spans)],
                                  names=["doc_id", "found"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        each, "doc_id long, found array<struct<start:int,kind_no:int,end:int,key:int>>")
    found = write_snapshot(docs.sparkSession, found, "personal_data", "candidates")
    groups = found.select(F.explode("found.key").alias("key")).groupBy("key").count().toArrow()
    accepted = accepted_keys(groups["key"].to_numpy().astype(np.int64), groups["count"].to_numpy())
    known = F.array(*[F.lit(int(k)) for k in accepted]).cast("array<int>")
    kept = F.filter("found", lambda s: (s["kind_no"] < 4) | F.array_contains(known, s["key"]))
    return found.select("doc_id", F.array_sort(F.transform(kept, lambda s: s.dropFields("key")))
                        .alias("spans"))
