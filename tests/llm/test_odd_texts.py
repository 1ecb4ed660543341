"""Very long, repetitive and wordless texts, and fixed formats against plain versions."""

import random
import re

import numpy as np
import pytest

from vigil.llm import jobs, language, personal_data, secret_scan, toxicity, trie_bpe


def test_repeated_characters_encode_as_in_the_tokenizers_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.default_tokenizer()
    known = tokenizers.Tokenizer.from_file(path)
    texts = [c * n for c in ("&", "n", "T", "<", "a", "1", "ha", "=-", "漢", " ") for n in (60, 255, 2500, 9001)]
    texts += [" ".join("a" * 60 * k for k in range(40)), "& " * 3000 + "&" * 3000]
    rows = trie_bpe.encode_documents(documents(*enumerate(texts)), trie_bpe.read_vocabulary(path)).collect()
    for row in rows:
        assert row.ids == known.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]


def test_best_segments_do_not_depend_on_the_text_before():
    rng = np.random.default_rng(4)
    texts = [np.full(400_000, 3.0), np.array([-1.0, 0.5]), np.array([]), np.full(9, -2.0), *rng.normal(size=(30, 40))]
    first = np.cumsum([0, *map(len, texts)])
    together = toxicity.best_segments(np.concatenate(texts), first)
    for text, found in zip(texts, together):
        best = at = 0.0
        for x in text:
            at = max(0.0, at + x)
            best = max(best, at)
        assert found == pytest.approx(best, abs=1e-6)


def test_pages_without_a_known_language(spark, documents):
    model = language.train(documents((1, "a b c"), (2, None)).selectExpr("doc_id", "text", "cast(null as string) as lang"))
    pages = spark.createDataFrame([(1, "http://a.example/x", "<html lang='de'>Hallo</html>"), (2, None, None)],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.lang, r.declared) for r in language.identify(pages, model).collect()}
    assert found == {1: (None, "de"), 2: (None, None)}


def test_every_language_of_the_sample_can_be_named(spark):
    rows = [(100 * k + j, f"w{k}a w{k}b w{k}c " * 5, f"l{k:02d}") for k in range(80) for j in range(3)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.languages) == 80


def _luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _plain_personal(text):
    """Fixed formats by their patterns alone."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                                                   for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_personal_data_of_random_texts():
    rng = random.Random(1)
    pieces = ["@", ".", "-", "+", " ", "a", "B9", "x.y", "1", "12", "255", "256", "0", "4111 1111", "11111111", "(", ")", "é", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(4000)]
    # An address and numbers made up for the test, among very many zeros.
    texts += ["0" * 5000 + "1.2.3.4", "1.2.3." + "0" * 5000, "a@b.example " * 500 + "1.2.3.4 " * 500 + "555 0101 " * 3000]
    for text in texts:
        assert personal_data.fixed_spans(text) == _plain_personal(text), text[:80]


def test_secrets_of_random_texts(documents):
    rng = random.Random(2)
    # Made-up credentials, whole and cut short.
    pieces = ["password", "Token", "api_key", "secret", '"', "'", " ", ":", "=", "hunter2", "AKIA", "ABCDEFGH12345678", "Z9",
              "0123456789abcdef", "beef", "é", "\n", ".", "/"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 24))) for _ in range(1500)]
    rules = [(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
              r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             (r"(AKIA[A-Z0-9]+)", 20), (r"([0-9a-f]+)", 24)]
    rows = secret_scan.secrets(documents(*enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        expected = sorted((m.start(), k, m.end()) for k, (p, least) in enumerate(rules) for m in re.finditer(p, text)
                          if len(m[1]) >= least)
        assert [(s.start, s.kind_no, s.end) for s in row.spans if s.kind_no < 3] == expected, text
