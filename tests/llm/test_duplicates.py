"""Near-duplicate documents, repeated lines and repeated passages on built rows."""

import random
import time
from pathlib import Path

from vigil.llm import line_dedup, simhash, substring_dedup
from vigil.session import OUTPUT_DIR_CONF


def test_components_follow_chains_and_ignore_repeated_links(spark):
    from vigil.llm.linking import connected_components
    links = [(9, 8), (8, 7), (7, 1), (8, 9), (5, 5), (20, 21), (None, 3), (1, 30)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {1: 1, 7: 1, 8: 1, 9: 1, 30: 1, 20: 20, 21: 20}


def test_near_duplicates_equal_all_pairs(documents, prose):
    base = prose(0, 300).split()
    rows = [(k, " ".join(base[:150] + [f"new{k}"] + base[151:])) for k in range(10, 30)]
    rows += [(3, prose(1000, 80)), (4, prose(1000, 80).upper()), (5, None), (6, ""), (None, "a b"),
             (7, "short text"), (7, "short text")]
    found = simhash.near_duplicates(documents(*rows)).collect()
    assert len(found) == len(rows)
    marks = {r.doc_id: simhash.fingerprint(dict(rows)[r.doc_id]) for r in found if r.doc_id is not None}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_lines_keep_one_occurrence(documents, prose):
    line, other = prose(0, 60), prose(500, 30)
    edited = line.replace("w00030x", "changed")
    docs = documents((1, f"{line}\nown first line here is kept"), (2, f"{edited}\n{other}\n\nend"),
                     (3, f"{other}!"), (4, None), (5, ""), (None, line), (6, "short one\nshort one"))
    kept = line_dedup.without_duplicate_lines(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {1: f"{line}\nown first line here is kept", 2: f"{other}\n\nend", 3: "",
                     4: None, 5: "", None: line, 6: "short one"}


def test_lines_within_the_edit_limit_are_all_found(documents, prose):
    rows, expected = [], set()
    for k, n in enumerate([5, 6, 9, 10, 15, 19, 20, 24, 40, 75] * 3):
        words = prose(1000 * k, n).split()
        edits = [1, max(1, n // 10), n // 5][k // 10]
        changed = list(words)
        for e in range(edits):
            changed[e * n // edits + n // edits // 2] = f"new{k}x{e}"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
        expected.add((2 * k + 1, 2 * k))
    rows.append((900, " ".join([*prose(8000, 16).split(), *(f"far{e}" for e in range(5))])))
    rows.append((901, prose(8000, 21)))
    found = line_dedup.duplicate_lines(documents(*rows)).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == expected


def test_lines_equal_all_pairs_compared(documents):
    draw = random.Random(5)
    vocabulary = [f"word{k}" for k in range(30)]
    lines = [[draw.choice(vocabulary) for _ in range(draw.randint(5, 14))] for _ in range(60)]
    for line in lines[:60]:
        for _ in range(draw.randint(0, 3)):
            at, edited = draw.randrange(len(line)), list(line)
            edited[at: at + draw.randint(0, 1)] = draw.choice([[], [draw.choice(vocabulary)]])
            lines.append(edited)
    lines = [line for line in lines if len(line) >= 5]
    draw.shuffle(lines)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    keeper = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if 5 * edits(a, b) <= max(len(a), len(b)) and keeper[i] != keeper[j]:
                low, high = sorted((keeper[i], keeper[j]))
                keeper = [low if k == high else k for k in keeper]
    found = line_dedup.duplicate_lines(documents(*(
        (k, "A title\n" * (k == 0) + " ".join(line).upper() + "!") for k, line in enumerate(lines))))
    assert {r.doc_id: r.kept_doc_id for r in found.collect()} == {
        i: k for i, k in enumerate(keeper) if i != k}


def test_long_lines_that_share_words_are_one_candidate_pair_at_most(documents, prose, monkeypatch):
    from vigil.llm import linking
    shared, pairs = prose(0, 60), []

    def components(crowd, close, similar):
        def checked(found):
            pairs.extend((r.a, r.b) for r in found.collect())
            return similar(found)
        return linking.bucket_components(crowd, close, checked)

    monkeypatch.setattr(line_dedup, "bucket_components", components)
    # Each has 90 words of its own, and a near copy of its own.
    rows = [(k, f"{shared} {prose(1000 * (k // 2 + 1), 90 - k % 2)}") for k in range(12)]
    found = line_dedup.duplicate_lines(documents(*rows)).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(k + 1, k) for k in range(0, 12, 2)}
    assert len(pairs) == len(set(pairs)) == 6


def test_buckets_with_the_same_items_are_kept_once(spark):
    from vigil.llm.linking import bucket_components, crowded
    held = {1: [5, 6, 7], 2: [5, 6, 7], 3: [5, 6], 4: [7], 5: [8, 9], 6: [6, 5]}
    rows = [(b, i) for b, items in held.items() for i in items]
    crowd = crowded(spark.createDataFrame(rows, "bucket long, id long"))
    assert sorted((r.bucket, r.id) for r in crowd.collect()) == [
        (1, 5), (1, 6), (1, 7), (3, 5), (3, 6), (5, 8), (5, 9)]
    # 6 and 7 are linked, but neither is linked to the smallest item of a bucket.
    marked = crowd.selectExpr("bucket", "id", "if(id = 5, 0, id) as mark")
    groups = bucket_components(marked, lambda a, b: (a - b).between(-1, 1)).collect()
    assert {r.node: r.component for r in groups} == {6: 6, 7: 6, 8: 8, 9: 8}


def test_short_lines_and_scripts_without_spaces(documents):
    line = "今天天气很好我们一起去公园散步吧"
    docs = documents((1, f"Read more\n---\n\nC++\n{line}"), (2, "Read more\n---\n\nC#\nread more"),
                     (3, line.replace("公", "花")), (4, "明年他们打算搬到北方的小城市生活"))
    texts = {r.doc_id: r.text for r in line_dedup.without_duplicate_lines(docs).collect()}
    assert texts == {1: f"Read more\n---\n\nC++\n{line}", 2: "\nC#\nread more", 3: "",
                     4: "明年他们打算搬到北方的小城市生活"}


def test_long_lines_lose_only_repeated_parts(documents, prose):
    long = prose(0, 400)
    texts = {r.doc_id: r.text for r in line_dedup.without_duplicate_lines(
        documents((1, long), (2, long), (3, prose(5000, 400)))).collect()}
    assert texts == {1: long, 2: "", 3: prose(5000, 400)}


def test_long_lines_realign_after_an_edit(documents, prose):
    long = prose(0, 1003)
    found = line_dedup.without_duplicate_lines(documents((1, long), (2, f"Inserted {long}"))).collect()
    assert {r.doc_id: r.text for r in found} == {1: long, 2: ""}


def test_repeated_lines_leave_no_shuffle_files_and_no_copy_of_all_lines(spark, documents, prose, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {p for folder in disk.localDirs() for p in Path(folder.getPath()).rglob("shuffle_*")}

    before = shuffled()
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        found = line_dedup.duplicate_lines(documents((1, prose(0, 30)), (2, prose(0, 30)), (3, prose(90, 30))))
        end = time.monotonic() + 20
        while shuffled() - before and time.monotonic() < end:
            time.sleep(0.1)
        assert not shuffled() - before
        assert {p.parent.name for p in tmp_path.rglob("*.parquet")} == {"lines", "fuzzy", "links"}
        assert [(r.doc_id, r.kept_doc_id) for r in found.collect()] == [(2, 1)]
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)


def test_passages_equal_brute_force(documents, prose):
    shared, edge = prose(0, 70), prose(300, 50)
    rows = [(4, f"{prose(900, 9)} {shared}\n{prose(700, 12)}"), (2, f"a b {shared} c"),
            (9, f"{edge}\t{edge} z"), (8, edge), (5, prose(300, 49)), (6, None), (7, " "), (None, shared)]
    found = {r.doc_id: r for r in
             substring_dedup.without_repeated_passages(documents(*rows)).collect()}
    first: dict = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k: k + 50]), doc_id) < doc_id:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[doc_id].n_removed, found[doc_id].kept) == (len(gone), kept)
    assert found[None].n_removed == 0


def test_empty_tables(documents):
    none = documents()
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.without_duplicate_lines(none).count() == 0
    assert substring_dedup.without_repeated_passages(none).count() == 0
