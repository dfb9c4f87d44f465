"""Secrets in whole texts: known forms, and strings that look random.

Everything here is a column expression; texts never leave the JVM.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import table_path

#: Known forms: kind, pattern, and the group that needs a number of characters.
KNOWN_FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Strings that are scored by the character models.
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
#: Log-likelihood ratio from which a string counts as random, as if one string in some
#: 20,000 were. It is that of the whole string, so a short one has to look more random.
LEAST_RATIO = 10.0
#: Pairs that the frequency of the second character is worth beside those counted.
BACKOFF = 5
#: About so many documents give words to learn from, and as many random strings.
SAMPLE_DOCS = 500
#: Whole words, not the letters of a longer code.
WORD = r"(?<![A-Za-z0-9+/=])[A-Za-z][a-z]+(?![A-Za-z0-9+/=])"
_SPANS = "array<struct<start:int, rank:int, stop:int, found:string>>"


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Places of all matches of a pattern, from left to right, in code points.

    The text between matches and the matches themselves alternate, so a running
    sum of their lengths gives every place."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(matches.alias("m"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("g"), F.slice(gaps, F.lit(1), F.size(matches)).alias("b"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["b"])
        stop = start + F.length(part["m"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), part["m"].alias("found")))
        return F.struct(stop.alias("at"), F.when(F.length(part["g"]) >= least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(F.array().cast(_SPANS))


def labelled_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Samples ``(string, random)`` to learn from, of a hashed choice of documents.

    Ordinary are names, constants and paths made of the documents' different words, and
    dates, numbers and ruled lines. Random are digests, written in four ways."""
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < sample_docs)
    words = chosen.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).select(F.lower("word").alias("word")).distinct()
    twice = lambda mark, word: F.concat(F.lit(mark), word, F.lit(mark), word)
    word = F.col("word")
    names = [twice("_", word), twice("-", word), twice("/", word), twice("_", F.upper(word)), twice("", F.initcap(word)), F.concat(word, F.lit("="), word)]
    known = chosen.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"))
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod("id", F.lit(10_000)).cast("int"))
    others = [F.date_format(day, form) for form in ("yyyy-MM-dd", "/yyyy/MM/dd/", "yyyyMMdd")] + [F.col("id").cast("string")]
    others += [F.lit(mark * 20) for mark in "-=_+/"]
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat_ws(" ", "id", "salt"), 512))), r"[\s=]", "")
    plain = F.regexp_replace(digest, "[+/]", "")
    random = known.withColumn("salt", F.explode(F.sequence(F.lit(1), F.lit(8)))).select(F.explode(F.array(digest, plain, F.lower(plain), F.upper(plain))), F.lit(True))
    ordinary = words.select(F.explode(F.array(*names)).alias("string")).union(known.select(F.explode(F.array(*others))))
    return ordinary.withColumn("random", F.lit(False)).union(random)


def character_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random against
    ordinary, from two Markov models that back off to single characters. Pair
    (a, b) of ASCII codes stands at 128 a + b."""
    chars = F.split("string", "")
    pairs = strings.select("random", F.explode(F.zip_with(chars, F.slice(chars, F.lit(2), F.size(chars)), lambda a, b: F.ascii(a) * 128 + F.ascii(b))).alias("pair"))
    rows = pairs.where("pair % 128 > 0 and pair < 16384").groupBy("random", "pair").count().collect()  # at most 2 x 128 x 128
    counts = {(row.random, row.pair): row["count"] for row in rows}
    total = lambda kind, pairs: sum(counts.get((kind, pair), 0) for pair in pairs)
    before = {(kind, a): total(kind, range(128 * a, 128 * a + 128)) for kind in (True, False) for a in range(128)}
    single = {(kind, b): total(kind, range(b, 128 * 128, 128)) + 0.5 for kind in (True, False) for b in range(128)}
    every = {kind: sum(single[kind, b] for b in range(128)) for kind in (True, False)}

    def chance(kind: bool, pair: int) -> float:
        a, b = divmod(pair, 128)
        return (counts.get((kind, pair), 0) + BACKOFF * single[kind, b] / every[kind]) / (before[kind, a] + BACKOFF)

    return [round(math.log(chance(True, pair) / chance(False, pair)), 4) for pair in range(128 * 128)]


def _randomness(string: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string, summed over its neighbouring characters."""
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    step = lambda done, c: F.struct(F.ascii(c).alias("last"), (done["sum"] + F.when((done["last"] > 0) & (F.ascii(c) > 0), F.get(ratios, done["last"] * 128 + F.ascii(c))).otherwise(0.0)).alias("sum"))
    return F.aggregate(F.split(string, ""), start, step, lambda done: done["sum"])


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``spans(start, rank, stop, found)`` of every document, sorted.

    Rank 0 to 2 are the KNOWN_FORMS; rank 3 marks other strings that the character
    models find random and that touch no known form. A null text has no spans.
    Repeated rows are searched each; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*[_spans(text, rank, *form[1:]) for rank, form in enumerate(KNOWN_FORMS)])
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    found = docs.select("doc_id", known.alias("known"), _spans(text, len(KNOWN_FORMS), CANDIDATE, 0, 0).alias("strings"))
    apart = lambda one: ~F.exists("known", lambda k: (k["start"] < one["stop"]) & (k["stop"] > one["start"]))
    random = F.filter("strings", lambda one: apart(one) & (_randomness(one["found"], table) >= LEAST_RATIO))
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and places, without the secrets."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_secrets(docs, character_ratios(labelled_strings(docs)))
    kinds = F.array(*[F.lit(form[0]) for form in KNOWN_FORMS], F.lit("random"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    known = F.filter("spans", lambda s: s["rank"] < len(KNOWN_FORMS))
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
