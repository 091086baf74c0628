"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every rule names a measure of a text and the range that a text worth keeping
lies in. The measures are built-in expressions, so the whole filter is one
``select`` over a scan: no shuffle and no user functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.llm.columns import let, read_table, words_of

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it for on as was by at "
    "der die und das ein eine mit von zu ist nicht den des für auf "
    "le la les de un une et est dans que pour en du "
    "el los las y del se por con para es"
).split()

SYMBOLS = r"[#*$%&|<>]"


class Rule(NamedTuple):
    """``measure`` must lie in ``lowest``..``highest``; an open end is None."""

    measure: str
    lowest: float | None
    highest: float | None


#: What a text must meet besides the base limits below.
RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("capitals_ratio", None, 0.3),
    Rule("stop_word_ratio", 0.01, None),
    Rule("dup_line_ratio", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_word_count(words: Column, window: int = 3) -> Column:
    """How many of ``words`` lie in a window of ``window`` words that occurs twice or more.

    Window hashes are sorted with their positions, so equal windows stand side
    by side; the cost is that of a sort, also for very long texts.
    """
    marks = F.transform(
        F.sequence(F.lit(0), F.size(words) - window),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(window)]).alias("h"), i.alias("at")),
    )

    def has_twin(all_marks: Column, mark: Column, i: Column) -> Column:
        same = [F.coalesce(F.get(all_marks, j)["h"] == mark["h"], F.lit(False)) for j in (i - 1, i + 1)]
        return same[0] | same[1]

    starts = let(F.array_sort(marks), lambda m: F.transform(F.filter(m, lambda x, i: has_twin(m, x, i)), lambda x: x["at"]))
    # A window reaches to the next repeated one or over its own words, whichever is nearer.
    reach = let(
        F.array_sort(starts),
        lambda s: F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
    )
    return F.when(F.size(words) > window, F.aggregate(reach, F.lit(0), lambda a, x: a + x)).otherwise(0).cast("long")


def repeated_line_count(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the same text."""
    full = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(full, lambda line: F.xxhash64(line))
    return let(hashes, lambda h: F.size(h) - F.size(F.array_distinct(h))).cast("long")


def with_measures(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and, for the whole text of every row, each measure that rules can name."""
    text = F.coalesce(F.col("text"), F.lit(""))
    per_word = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0), lambda a, x: a + F.length(x)).cast("long").alias("word_chars"),
            repeated_word_count(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
        ),
    )
    counted = docs.select(
        *keep,
        per_word.alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        repeated_line_count(text).alias("n_dup_lines"),
        F.regexp_count(text, F.lit("\n")).alias("n_breaks"),
    ).select(*keep, "w.*", "n_symbols", "n_capitals", "n_dup_lines", "n_breaks")
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counted.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "capitals_ratio": F.col("n_capitals") / chars,
            "stop_word_ratio": F.col("n_stop_words") / words,
            "dup_line_ratio": F.col("n_dup_lines") / (F.col("n_breaks") + 1),
        }
    )


def compile_rules(rules: Iterable[Rule]) -> Column:
    """One condition that is true where every rule holds."""
    checks = []
    for rule in rules:
        if rule.lowest is not None:
            checks.append(F.col(rule.measure) >= rule.lowest)
        if rule.highest is not None:
            checks.append(F.col(rule.measure) <= rule.highest)
    return reduce(and_, checks, F.lit(True))


def apply_quality_rules(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Each document's counts and ratios, ``base_failed``, and whether it is ``kept``.

    A text fails the base limits with under ``MIN_WORDS`` words, or when more
    than ``MAX_REPEAT_PERCENT`` percent of its words lie in repeated windows.
    NULL and empty texts have no words and fail. Repeated rows give repeated
    results, and an empty table gives an empty one.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return with_measures(docs, "doc_id").withColumn("base_failed", failed).withColumn("kept", ~failed & compile_rules(rules))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules applied to every document."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[rule.measure for rule in RULES],
    )
