"""Language of web pages: text evidence fused with markup, address and host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import words
from vigil.operators.tables import write_snapshot

# Word statistics live in tables of fixed size, whatever the vocabulary.
CELLS = 1 << 16
SAMPLE_ROWS = 20_000
# Neighbouring words depend on each other: text evidence counts as so many words at most.
MOST_WORDS = 50.0
PRIOR_PAGES = 5.0
_TAGS = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


@dataclass
class Model:
    """Log-probability of hashed word beginnings in every language."""

    languages: list[str]
    table: np.ndarray

    def evidence(self, found: words.Words) -> np.ndarray:
        """Log-likelihood of each text in each language, tempered for long texts."""
        cells = _cells(found)
        sums = np.zeros((len(cells) + 1, len(self.languages)))
        np.cumsum(self.table[cells], axis=0, out=sums[1:])
        n_words = np.maximum(np.diff(found.first), 1)[:, None]
        return np.diff(sums[found.first], axis=0) * np.minimum(1, MOST_WORDS / n_words)


def _cells(found: words.Words) -> np.ndarray:
    return (found.hashes(4) >> np.uint64(48)).astype(np.int64)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from at most ``sample_rows`` documents with a language, chosen by a hash of ids."""
    sample = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    languages = [r[0] for r in sample.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages) + 1, CELLS), np.int64)
        for batch, data, offsets in words.pieces(batches, "text", lower=True):
            found = words.split(data, offsets, words.plain_words())
            place = [languages.index(x) if x in languages else -1
                     for x in batch.column("lang").to_pylist()]
            np.add.at(counts, (np.repeat(place, np.diff(found.first)), _cells(found)), 1)
        lang, cell = np.nonzero(counts[:-1])
        yield pa.record_batch([pa.array(lang), pa.array(cell), pa.array(counts[lang, cell])],
                              names=["lang", "cell", "n"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "lang")
    counts = (texts.mapInArrow(each, "lang long, cell long, n long").groupBy("lang", "cell")
              .agg(F.sum("n").alias("n")).toArrow())
    table = np.full((CELLS, len(languages)), 0.05)
    table[counts["cell"].to_numpy(), counts["lang"].to_numpy()] += counts["n"].to_numpy()
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _with_text_evidence(pages: DataFrame, model: Model) -> DataFrame:
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_TAGS.sub(" ", h or "") for h in batch.column("html").to_pylist()]
            plain = pa.record_batch([*batch.columns, pa.array(texts, pa.large_string())],
                                    names=[*batch.schema.names, "plain"])
            for part, data, offsets in words.pieces(iter([plain]), "plain", lower=True):
                found = words.split(data, offsets, words.plain_words())
                evidence = pa.array(list(shared.value.evidence(found)), pa.list_(pa.float64()))
                yield pa.record_batch([part.column("page_id"), part.column("host"),
                                       part.column("suffix"), part.column("declared"), evidence],
                                      names=["page_id", "host", "suffix", "declared", "evidence"])

    return pages.mapInArrow(each, "page_id long, host string, suffix string, declared string, "
                                  "evidence array<double>")


def identify(pages: DataFrame, model: Model) -> DataFrame:
    """Most probable language of every page.

    Returns ``page_id``, ``lang``, ``probability``, ``declared`` (the language that the
    markup names) and ``host``.  The prior of a page is the mix of languages of its
    host, smoothed by that of its address suffix, smoothed by that of all pages; each
    comes from grouped counts of what the texts alone suggest.  The declared language
    counts by how often pages of each language declare it.  A page without text,
    address or markup is judged by the evidence that it has.  A model that knows no language
    names none.
    """
    languages = model.languages
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/:?#]+)", 1))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1))
        .alias("declared"), "html")
    if not languages:
        return rows.selectExpr("page_id", "cast(null as string) as lang", "cast(null as double) as probability",
                               "nullif(declared, '') as declared", "host")
    rows = write_snapshot(pages.sparkSession, _with_text_evidence(rows, model)
                          .withColumn("guess", F.array_position("evidence", F.array_max("evidence"))),
                          "language", "evidence")

    def counts(*keys: str) -> DataFrame:
        each = [F.count_if(F.col("guess") == k + 1).cast("double") for k in range(len(languages))]
        return rows.groupBy(*keys).agg(F.array(*each).alias("n"))

    def smoothed(n: Column, parent: Column) -> Column:
        total = F.aggregate(n, F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(n, parent, lambda x, p: (x + PRIOR_PAGES * p) / (total + PRIOR_PAGES))

    even = F.array_repeat(F.lit(1 / max(1, len(languages))), len(languages))
    overall = counts().select(smoothed(F.col("n"), even).alias("overall"), F.col("n").alias("all"))
    # One row: the counts of all pages.
    whole = overall.first()
    everywhere = F.array(*[F.lit(x) for x in whole["overall"]])
    all_pages = F.array(*[F.lit(x) for x in whole["all"]])
    by_suffix = counts("suffix").select("suffix", smoothed(F.col("n"), everywhere).alias("by_suffix"))
    by_host = (counts("host", "suffix").join(by_suffix, "suffix")
               .select("host", smoothed(F.col("n"), F.col("by_suffix")).alias("prior")))
    # Share of each language's pages that declare this language.
    declared = counts("declared").select("declared", F.zip_with(
        "n", all_pages, lambda x, total: (x + 0.5) / (total + 1)).alias("says"))
    joined = rows.join(by_host, "host").join(declared, "declared")
    known = F.when(F.col("declared") == "", F.transform("says", lambda _: F.lit(0.0))).otherwise(
        F.transform("says", F.ln))
    total = F.zip_with(F.zip_with("evidence", F.transform("prior", F.ln), lambda a, b: a + b),
                       known, lambda a, b: a + b)
    best = F.array_max("total")
    weight = F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    return joined.withColumn("total", total).select(
        "page_id", F.element_at(F.array(*[F.lit(x) for x in languages]),
                                F.array_position("total", best).cast("int")).alias("lang"),
        (1 / weight).alias("probability"), F.nullif("declared", F.lit("")).alias("declared"), "host")
