"""Secret scan: known credential formats, plus strings that look random.

Three patterns find credentials by their form. Two character Markov models,
one of random strings and one of ordinary identifiers, find the rest: a string
is reported when the first explains its characters better than the second by
``MIN_EVIDENCE`` nats. Both models are trained from labelled samples.

Everything runs as built-in expressions over one scan of the texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.llm.columns import let, read_table


class Format(NamedTuple):
    """A credential format: matches whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Format("access", r"AKIA[A-Z0-9]+", 0, 20),
    Format("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: The characters that the models tell apart; candidates consist of them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: From 12 characters on, the models recognise more than nine in ten random strings that they have not seen.
#: Rulers such as a row of dashes are no candidates.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{12,}"
#: Words, numbers and rulers, which serve as ordinary strings.
ORDINARY = r"[A-Za-z][A-Za-z_-]{3,}|(?<![A-Za-z0-9+/_=-])[0-9]{4,}(?![A-Za-z0-9+/_=-])|[+/_=-]{4,}"
RANDOM = "random"
#: Log-likelihood ratio from which a string counts as random: odds of about 20,000 to 1.
MIN_EVIDENCE = 10.0
#: Documents whose words serve as ordinary identifiers; those with the smallest hashed ids are taken.
SAMPLE_DOCS = 500

SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,found:string>>"


def spans_of(text: Column, pattern: str, rank: int, kind: str, value_group: int = 0, least: int = 0) -> Column:
    """The matches of ``pattern`` as (start, rank, end, kind, found), in code points, end exclusive.

    The pieces between matches give the offsets, since a built-in function
    returns the matches but not their positions. Adding an entry copies an array,
    so the offsets are summed in chunks: a text with four times the matches takes
    eight times the copying, not sixteen times.
    """
    size = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["found"]), F.lit(0))

    def located(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
        return let(F.arrays_zip(found.alias("found"), gaps.alias("gap"), values.alias("value")), in_chunks)

    def in_chunks(parts: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        chunks = F.transform(F.sequence(F.lit(1), F.size(parts), width), lambda at: F.slice(parts, at, width))
        return let(chunks, spans_in)

    def spans_in(chunks: Column) -> Column:
        sizes = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda total, part: total + size(part)))
        begins = F.aggregate(sizes, F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))
        return F.flatten(F.zip_with(chunks, F.slice(begins, 1, F.size(chunks)), spans_from))

    def spans_from(chunk: Column, begin: Column) -> Column:
        start = F.struct(begin.cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(acc: Column, part: Column) -> Column:
            at = acc["at"] + F.length(part["gap"])
            end = at + F.length(part["found"])
            span = F.struct(at.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["found"].alias("found"))
            kept = F.when(F.length(part["value"]) >= least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
            return F.struct(F.coalesce(end, acc["at"]).alias("at"), kept.alias("spans"))

        return F.aggregate(chunk, start, step)["spans"]

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: F.when(F.size(f) > 0, located(f)).otherwise(F.array().cast(SPAN)))


def labelled_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(string, is_random): the words and numbers of a bounded sample of documents, and a random string for each.

    Words that mix letters and digits are left out, as they may be secrets themselves.
    The random strings are digests written in hexadecimal and in Base64.
    """
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    words = (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        .select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("string"))
        .distinct()
    )
    digest = F.sha2("string", 256)
    random = F.when(F.crc32("string") % 2 == 0, F.substring(digest, 1, 40)).otherwise(F.base64(F.unhex(digest)))
    return words.select("string", F.lit(False).alias("is_random")).union(words.select(random, F.lit(True)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of successive characters, random against ordinary.

    The list has one entry per pair of ``ALPHABET`` characters, the first one
    varying slowest. Counts start at one half, so unseen pairs keep a chance.
    """
    size = len(ALPHABET)
    pairs = (
        samples.select("is_random", "string", F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("i"))
        .select("is_random", F.expr("substring(string, i, 1)").alias("a"), F.expr("substring(string, i + 1, 1)").alias("b"))
        .groupBy("is_random", "a", "b")
        .count()
        .where(F.lit(ALPHABET).contains(F.col("a")) & F.lit(ALPHABET).contains(F.col("b")))
    )
    counts = {label: [[0.5] * size for _ in ALPHABET] for label in (True, False)}
    for row in pairs.collect():  # at most two rows for each pair of characters
        counts[row["is_random"]][ALPHABET.index(row["a"])][ALPHABET.index(row["b"])] += row["count"]
    ratios = []
    for random, ordinary in zip(counts[True], counts[False]):
        ratios += [math.log(r / sum(random)) - math.log(o / sum(ordinary)) for r, o in zip(random, ordinary)]
    return ratios


def evidence(string: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string over ``ALPHABET``: above 0, the random model explains it better."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return let(
        F.filter(codes, lambda c: c >= 0),
        lambda c: F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(c) - 1, F.lit(1))),
            F.lit(0.0),
            lambda total, i: total + F.coalesce(F.get(table, F.get(c, i - 1) * len(ALPHABET) + F.get(c, i)), F.lit(0.0)),
        ),
    )


def find_secrets(docs: DataFrame, ratios: list[float], min_evidence: float = MIN_EVIDENCE) -> DataFrame:
    """(doc_id, base, added): spans found by format, and random-looking ones that touch none of those.

    NULL texts count as empty and have no spans. Every row of ``docs`` gives
    one row; extra columns are ignored.
    """

    def random_looking(text: Column, base: Column) -> Column:
        return F.filter(
            spans_of(text, CANDIDATE, len(FORMATS), RANDOM),
            lambda s: (evidence(s["found"], ratios) >= min_evidence) & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        )

    def both(text: Column) -> Column:
        based = F.array_sort(F.concat(*[spans_of(text, f.pattern, rank, f.kind, f.group, f.least) for rank, f in enumerate(FORMATS)]))
        return let(based, lambda base: F.struct(base.alias("base"), random_looking(text, base).alias("added")))

    found = docs.select("doc_id", let(F.coalesce("text", F.lit("")), both).alias("found"))
    return found.select("doc_id", "found.base", "found.added")


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of a column are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by format, a digest of those spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, train(labelled_strings(docs)))
    return found.select(
        "doc_id",
        *[count_kind("base", f.kind).alias(f"n_{f.kind}") for f in FORMATS],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("long").alias("n_random"),
    )
