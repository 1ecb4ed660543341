"""Credentials in texts: known formats, and strings that pass tests of randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.tables import write_snapshot

# Known formats, in the order in which spans with equal starts are listed.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
# Candidates for the tests: long strings of an encoding's alphabet with a digit and a letter.
RANDOM = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[0-9+/_-]{0,64}[A-Za-z])"
          r"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ("assign", "access", "hex", "random")
LEAST_SECRET = 6
# Strings whose uniformity, runs or serial correlation is this unlikely by chance aren't random.
LEAST_CHANCE = 0.001
# How often neighbours in ordinary identifiers change between digit, capital and small letter.
ORDINARY_CHANGES = 0.25
FALSE_DISCOVERIES = 0.01


def match_spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in characters) and text of every match, from the left."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,match:string>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    found = F.aggregate(parts, begin, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(begin["spans"])


def _tail(z: Column) -> Column:
    """Upper tail of the normal law, by a logistic approximation within 0.0002."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _tested(match: Column) -> Column:
    """Chance of the string if it is random, and if it is an ordinary identifier."""
    text = F.regexp_replace(match, "=+$", "")
    n = F.length(text).cast("double")
    size = (F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(text.rlike("^[A-Z2-7]+$"), 32.0)
            .when(text.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36.0)
            .when(text.rlike("^[0-9A-Za-z]+$"), 62.0).otherwise(64.0))
    letters = F.regexp_extract_all(text, F.lit("."), F.lit(0))
    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))

    def tests(codes: Column) -> Column:
        # Chi-squared distance from equal use of the alphabet, as a normal deviate.
        counts = F.transform(F.array_distinct(codes),
                             lambda c: F.size(F.filter(codes, lambda x: x == c)).cast("double"))
        squares = _sum(F.transform(counts, lambda c: c * c))
        free = size - 1
        uniform = ((F.pow((size / n * squares - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free)))
                   / F.sqrt(2 / (9 * free)))
        mean = _sum(codes) / n
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1),
                           F.slice(codes, F.lit(2), F.size(codes) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        # Runs above and below the mean.
        above = F.size(F.filter(codes, lambda x: x > mean)).cast("double")
        expected = 2 * above * (n - above) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
        runs = F.size(F.filter(pairs, lambda p: (p["a"] > mean) != (p["b"] > mean))) + 1
        # Correlation of each character with the next.
        variance = F.greatest(_sum(F.transform(codes, lambda x: (x - mean) * (x - mean))), F.lit(1.0))
        serial = _sum(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / variance
        chance = 3 * F.least(_tail(uniform), 2 * _tail(F.abs(runs - expected) / spread),
                             2 * _tail(F.abs(serial) * F.sqrt(n)))

        def kind(code: Column) -> Column:
            return F.when(code < 58, 0).when(code < 91, 1).otherwise(2)

        changes = F.size(F.filter(pairs, lambda p: kind(p["a"]) != kind(p["b"])))
        usual = (n - 1) * ORDINARY_CHANGES
        ordinary = _tail((changes - usual) / F.sqrt(usual * (1 - ORDINARY_CHANGES)))
        return F.struct(chance.alias("chance"), ordinary.alias("ordinary"))

    return F.element_at(F.transform(F.array(codes), tests), 1)


def _discovery_limit(found: DataFrame) -> float:
    """Largest chance that keeps the expected share of false discoveries within bounds.

    Benjamini-Hochberg over all candidates, on a histogram of fixed size.
    """
    cells = (found.select(F.explode("random").alias("r"))
             .select(F.floor(-20 * F.log10("r.ordinary")).alias("cell"))
             .groupBy("cell").agg(F.count("*").alias("n")))
    order = Window.orderBy(F.desc("cell"))  # at most a few hundred cells
    ranked = cells.select("cell", F.sum("n").over(order).alias("rank"),
                          F.sum("n").over(Window.partitionBy()).alias("all"))
    limit = F.pow(F.lit(10.0), -F.col("cell") / 20)
    return ranked.where(limit <= F.col("rank") * FALSE_DISCOVERIES / F.col("all")).agg(
        F.max(limit)).first()[0] or 0.0


def secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind_no`` (place in
    ``KINDS``) and ``end`` in characters, ordered.  Known formats are assignments to
    names such as "password", access keys and long hexadecimal strings.  Other long
    strings are added as "random" when none of three tests speaks against
    randomness and they are unlike ordinary identifiers.  Short strings prove less,
    so they need a clearer result.  A null text has no secrets.
    """
    text = F.coalesce("text", F.lit(""))
    known = {
        "assign": F.filter(match_spans(text, ASSIGN), lambda s: F.length(
            F.regexp_extract(s["match"], ASSIGN, 2)) >= LEAST_SECRET),
        "access": match_spans(text, ACCESS),
        "hex": match_spans(text, HEX),
    }
    tested = F.transform(match_spans(text, RANDOM), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _tested(s["match"]).alias("t")))
    tested = F.transform(F.filter(tested, lambda s: s["t"]["chance"] >= LEAST_CHANCE),
                         lambda s: F.struct(
                             s["start"].alias("start"), s["end"].alias("end"),
                             s["t"]["ordinary"].alias("ordinary")))
    found = write_snapshot(docs.sparkSession, docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), tested.alias("random"),
        *[F.transform(s, lambda x: x.dropFields("match")).alias(k) for k, s in known.items()]),
        "secrets", "spans")

    def numbered(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end")))

    limit = F.lit(_discovery_limit(found))
    base = F.concat(*[numbered(F.col(k), k) for k in KINDS[:3]])
    new = F.filter("random", lambda r: (r["ordinary"] <= limit) & ~F.exists(
        base, lambda b: (b["start"] <= r["start"]) & (r["end"] <= b["end"])))
    return found.select("doc_id", F.array_sort(F.concat(base, numbered(new, "random"))).alias("spans"))


def listed(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Ordered spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")
