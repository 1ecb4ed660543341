"""Phrases, clusters and exact copies against plain versions on built rows."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from vigil.llm import centroids, collocations, exact_dedup


def _plain_collocations(rows, least, top):
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    found[lang, tuple(words[i: i + k])] += 1
    often = {p: n for p, n in found.items() if len(p[1]) > 1 and n >= least}
    inner = {(lang, w[i: i + k]) for (lang, w), n in often.items() for k in range(2, len(w))
             for i in range(len(w) - k + 1) if n >= found[lang, w[i: i + k]]}
    ranked = defaultdict(list)
    for (lang, w), a in often.items():
        if (lang, w) not in inner:
            score, k = min((1000 * a * total[lang] // (found[lang, w[:k]] * found[lang, w[k:]]), k)
                           for k in range(1, len(w)))
            ranked[lang].append((-score, -a, " ".join(w).encode(), found[lang, w[:k]], found[lang, w[k:]]))
    return {(lang, i + 1, x[2].decode(), -x[1], x[3], x[4], total[lang], -x[0])
            for lang, each in ranked.items() for i, x in enumerate(sorted(each)[:top])}


def test_collocations_equal_plain_counts(spark):
    rng = np.random.default_rng(3)
    names = np.array(["the", "The", "of", "new", "york", "città", "\x00", "\x01a", "a\x1cb", "x,", "y.\n", "漢字"])
    rows = [(["en", "de", None][k % 3], " ".join(rng.choice(names, 40, p=[.3, .1, .1, .1, .1, *[.3 / 7] * 7])))
            for k in range(300)]
    rows += [("en", None), (None, ""), ("fr", " \t "), ("en", "new york city\tnew  york") ] * 12
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    for top in (7, 2000):
        found = [tuple(r) for r in collocations.collocations(docs.repartition(5), least_count=11, top=top).collect()]
        assert len(found) == len(set(found)) > 15
        assert set(found) == _plain_collocations(rows, 11, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_prefix_counts_of_sorted_suffixes():
    rows = np.array([[1, 2, 3], [1, 2, -1], [1, 4, 5], [2, 2, 2], [1, 2, 3]])
    found = collocations.frequent_prefixes(rows, np.array([1, 1, 1, 5, 2]), 3)
    assert {(tuple(rows[r, :d]), n) for r, d, n in found} == {
        ((1,), 5), ((1, 2), 4), ((1, 2, 3), 3), ((2,), 5), ((2, 2), 5), ((2, 2, 2), 5)}


def _plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted((sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for left in range(rounds, -1, -1):
        near = [min(range(len(middle)), key=lambda c: far(v, middle[c])) for _, v in kept]
        groups = [[v for (_, v), c in zip(kept, near) if c == j] for j in range(len(middle))]
        if left:
            middle = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, middle)]
    sums = [sum(far(v, m) for v in g) for g, m in zip(groups, middle)]
    return sorted((i, c, far(v, middle[c]), sums[c], sum(sums),
                   sha256(",".join(map(str, middle[c])).encode()).hexdigest()) for (i, v), c in zip(kept, near))


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    rows = [(k, (rng.normal(size=4) + 3 * (k % 5)).tolist()) for k in range(400)]
    rows += [(500 + k, [0.25, -0.5, 1e-9, 0.0]) for k in range(20)] + [(600, [3e5, 1.0, 2.0, -1.0])]
    rows += [(700, None), (701, [1.0]), (702, [1.0, None, 1.0, 1.0]), (703, [1.0, math.nan, 1.0, 1.0]),
             (704, [1.0, math.inf, 1.0, 1.0]), (1, rows[1][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    for k in (7, 1):
        found = centroids.clusters(table, n_clusters=k, rounds=4, dimensions=4).collect()
        assert sorted(tuple(r) for r in found) == _plain_clusters(rows, k, 4)
    few = centroids.clusters(table.where("vec_id < 3"), dimensions=4).collect()
    assert sorted(tuple(r) for r in few) == _plain_clusters([r for r in rows if r[0] < 3], 16, 3)
    assert centroids.clusters(table).count() == centroids.clusters(table.limit(0)).count() == 0


def test_bounds_spare_most_scans_and_miss_no_change():
    rng = np.random.default_rng(6)
    middles = rng.integers(-900, 900, (8, 6))
    vectors = middles[rng.integers(0, 8, 3000)] + rng.integers(-60, 60, (3000, 6))
    history, seen, scanned = middles[None], None, []
    for _ in range(6):
        *seen, n = centroids.scan(vectors, seen and tuple(seen), history)
        scanned.append(n)
        assert (seen[0] == centroids.squared_distances(vectors, history[-1]).argmin(1)).all()
        # The centroids go to and fro, so summed steps would loosen the bounds ever more.
        history = np.concatenate([history, (middles + rng.integers(-9, 9, middles.shape))[None]])
    assert scanned[0] == 3000 and max(scanned[1:]) < 300


def test_exact_copies_keep_the_largest_id(spark, documents):
    rows = [(k, f"text {k % 70}") for k in range(300)] + [(900, None), (901, ""), (902, " "), (903, "Text 1")]
    rows += [(299, "text 19"), (None, "text 5"), (None, "alone"), (None, "alone")]
    docs = documents(*rows)
    upper = "coalesce(doc_id >= 150, false)"
    found = exact_dedup.exact_duplicates(docs.where(upper), docs.where(f"not {upper}")).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[sha256((text or "").encode()).hexdigest()].append(-1 if doc_id is None else doc_id)
    assert len(found) == len(rows)
    for r in found:
        group = groups[r.text_sha256]
        keep = max(group)
        assert (r.keep_id, r.group_size) == (keep if keep >= 0 else None, len(group))
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in found) == len(groups)


@pytest.mark.parametrize("which", ["known", "fresh", "both"])
def test_exact_copies_with_an_empty_side(documents, which):
    docs, none = documents((1, "a"), (2, "a"), (3, "b")), documents()
    found = exact_dedup.exact_duplicates(none if which != "fresh" else docs, none if which != "known" else docs)
    assert {r.doc_id for r in found.where("kept").collect()} == ({2, 3} if which != "both" else set())


def test_perfect_hash_numbers_every_member_once():
    keys = np.frombuffer(b"".join(sha256(str(k).encode()).digest() for k in range(5000)), np.uint64).reshape(-1, 4)
    hashed = exact_dedup.PerfectHash.of(keys[:4000])
    assert sorted(hashed.slots(keys[:4000])) == list(range(4000))
    assert hashed.slots(keys[4000:]).max() < 4000
