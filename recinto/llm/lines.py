"""Line deduplication: of lines that are equal or one word apart, the earliest stays.

Equal lines meet under one hash. Lines one edit apart (a word changed, added or
left out) are found by their *deletion neighbourhood*: every variant of a line
with one word left out becomes a hashed key. Two lines with the same word
changed share a variant; a line with a word added has the other line among its
variants. The earliest line under a key is matched with the rest of them, not
each with each, so a pattern that thousands of lines follow costs no more than
its lines. Matches are verified on the words themselves.

Variants are as many as words, so they are made only for lines that can have a
partner: one edit leaves either the first or the last words of a line intact,
and a line that shares neither with another one needs no variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

from recinto.llm.columns import let, read_table, words_of
from recinto.operators.sequence import with_global_position
from recinto.session import stage

#: Words from which a line may differ from another by one edit and still repeat it; shorter ones must be equal.
EDIT_WORDS = 8
#: Marks the key of a line as it is, without a word left out.
WHOLE = -1
#: Lines that a task hands on at once, or those of one longer text.
BATCH_LINES = 1 << 15

#: Odd, so its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def _document_key() -> Column:
    """Tells documents apart, also those that share a doc_id or have none."""
    return F.xxhash64("doc_id", "text")


def _shared_words(n: int) -> int:
    """How many words at one end a line of ``n`` words has in common with a partner, at least."""
    return 1 << ((n - 1) // 2).bit_length() - 1


def _ends(words: list[bytes]) -> list[int]:
    """Hashes of the first and of the last words of a line.

    As many words are taken as the largest power of two that fits into the line
    twice, so lines of almost any two neighbouring lengths take equally many. Where
    the number changes, the longer line gives the shorter one's hashes as well.
    """
    n = len(words)
    if n < EDIT_WORDS:
        return []
    out = []
    for size in (n, n - 1) if n & (n - 1) == 0 and n > EDIT_WORDS else (n,):
        take = 1 << (size // 2).bit_length() - 1
        out += [xxhash.xxh64_intdigest(b" ".join(words[:take]), 0), xxhash.xxh64_intdigest(b" ".join(words[-take:]), 1)]
    return out


def _line_table(docs: DataFrame) -> DataFrame:
    """(place, hash, ends): every line that has words; places sort by document, then by line."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, hashes, ends, stops = [], [], [], [], [0]

            def lines_so_far() -> pa.RecordBatch:
                where = pa.array(rows, pa.int64())
                marks = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in (hashes, ends)]
                columns = [
                    batch.column("doc_id").take(where),
                    batch.column("doc_key").take(where),
                    pa.array(numbers, pa.int32()),
                    marks[0],
                    pa.ListArray.from_arrays(pa.array(stops, pa.int32()), marks[1]),
                ]
                return pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_key", "line", "hash", "ends"])

            for row, text in enumerate(batch.column("text")):
                for number, line in enumerate((text.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")):
                    # bytes.split() cuts at exactly the six ASCII blanks.
                    words = line.split()
                    if words:
                        rows.append(row)
                        numbers.append(number)
                        hashes.append(xxhash.xxh64_intdigest(b" ".join(words)))
                        ends += _ends(words)
                        stops.append(len(ends))
                if len(rows) >= BATCH_LINES:
                    yield lines_so_far()
                    rows, numbers, hashes, ends, stops = [], [], [], [], [0]
            yield lines_so_far()

    keyed = docs.select("doc_id", _document_key().alias("doc_key"), "text")
    marks = StructType(keyed.schema.fields[:2]).add("line", IntegerType()).add("hash", LongType()).add("ends", ArrayType(LongType()))
    return keyed.mapInArrow(cut, marks).select(F.struct("doc_id", "doc_key", "line").alias("place"), "hash", "ends")


def _with_words(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(place, hash, words): the words of the lines at ``places``."""
    wanted = places.groupBy(F.col("place.doc_key").alias("_key")).agg(F.collect_list(F.struct("place", "hash")).alias("wanted"))
    texts = docs.select(_document_key().alias("_key"), "text").join(wanted, "_key")
    found = let(
        F.split("text", "\n", -1),
        lambda lines: F.transform("wanted", lambda w: F.struct(w["place"], w["hash"], F.get(lines, w["place"]["line"]).alias("body"))),
    )
    # Rows that are equal throughout give the same lines; one of them is enough.
    return texts.select(F.explode(found).alias("f")).select("f.place", "f.hash", words_of(F.col("f.body")).alias("words")).dropDuplicates(["hash"])


def variant_keys(words: list[str]) -> np.ndarray:
    """Hashes of a line without its first word, without its second, ..., and of the whole line last.

    A line's hash is a polynomial over its words' hashes, so leaving a word out
    takes two sums instead of a new pass.
    """
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    n = len(words)
    factors = np.full(n + 1, BASE, np.uint64)
    factors[0] = 1
    powers = np.cumprod(factors, dtype=np.uint64)
    before = np.concatenate(([np.uint64(0)], np.cumsum(hashes * powers[:n], dtype=np.uint64)))
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    after = (before[n] - before[1:]) * inverse
    return np.concatenate((before[:n] + after, before[n:])).view(np.int64)


def _variants(lines: DataFrame) -> DataFrame:
    """(key, gap, id): the deletion neighbourhood of every line; ``gap`` is the word left out.

    Where only one end of a line is shared, the edit lies outside that end.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("id", "head", "tail", "words")]
            for line_id, head, tail, words in zip(*columns):
                keys, n = variant_keys(words), len(words)
                gaps = np.arange(0 if tail else _shared_words(n), n if head else n - _shared_words(n), dtype=np.int32)
                keys, gaps = np.append(keys[gaps], keys[n]), np.append(gaps, np.int32(WHOLE))
                ids = np.full(len(keys), line_id, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(gaps), pa.array(ids)], ["key", "gap", "id"])

    return lines.select("id", "head", "tail", "words").mapInArrow(expand, "key long, gap int, id long")


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether at most one word must be changed, added or left out to turn ``a`` into ``b``."""
    longest = max(len(a), len(b))
    if longest - min(len(a), len(b)) > 1:
        return False
    same = lambda x, y: sum(1 for _ in takewhile(lambda p: p[0] == p[1], zip(x, y)))
    return same(a, b) + same(reversed(a), reversed(b)) >= longest - 1


@F.pandas_udf(BooleanType())
def _verified(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([one_edit_apart(list(x), list(y)) for x, y in zip(a, b)], dtype=bool)


def _edited_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(hash, kept): lines one edit away from an earlier line, with the earliest such line's place."""
    ends = distinct.select("hash", F.posexplode("ends").alias("side", "end"))
    shared = ends.groupBy("end").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("end")
    # Hashes of first words stand at even places, those of last words at odd ones.
    likely = stage(
        ends.join(shared, "end", "left_semi")
        .groupBy("hash")
        .agg(F.max(F.col("side") % 2 == 0).alias("head"), F.max(F.col("side") % 2 == 1).alias("tail")),
        "lines-ends",
    )
    lines = _with_words(docs, distinct.join(likely, "hash", "left_semi").select("place", "hash")).join(likely, "hash")
    lines = stage(with_global_position(lines, [F.col("place"), F.col("hash")], "id"), "lines-likely")
    keys = stage(_variants(lines), "lines-variants")

    gapped, whole = keys.where(F.col("gap") != WHOLE), keys.where(F.col("gap") == WHOLE)
    first = gapped.groupBy("key", "gap").agg(F.min("id").alias("earlier"), F.max("id").alias("last")).where("earlier < last")
    changed = gapped.join(first, ["key", "gap"]).where("id > earlier").select("id", "earlier")
    added = gapped.join(whole.select("key", F.col("id").alias("other")), "key").select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("earlier")
    )
    matches = changed.union(added).groupBy("id").agg(F.min("earlier").alias("earlier"))
    originals = lines.select(F.col("id").alias("earlier"), F.col("place").alias("kept"), F.col("words").alias("kept_words"))
    return lines.join(matches, "id").join(originals, "earlier").where(_verified("words", "kept_words")).select("hash", "kept")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, doc_key, line, kept): every line that repeats an earlier one, and the place of that one.

    Lines are compared by their words; blank lines never repeat. Documents are
    in the order of their doc_id, NULL first, and lines count from 0. Rows equal
    in doc_id and text are one document. NULL texts have no lines.
    """
    occurrences = stage(_line_table(docs), "lines-all")
    distinct = stage(
        occurrences.groupBy("hash").agg(F.min("place").alias("place"), F.min("ends").alias("ends")), "lines-distinct"
    )
    edited = _edited_repeats(docs, distinct)
    kept = distinct.join(edited, "hash", "left").select("hash", F.coalesce("kept", "place").alias("kept"))
    return occurrences.join(kept, "hash").where("place != kept").select("place.*", "kept").distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, and ``removed_lines``, how many went.

    Other columns stay as they are. A text may end up empty.
    """
    gone = repeated_lines(docs).groupBy(F.col("doc_key").alias("_key")).agg(F.collect_list("line").alias("_gone"))

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n", -1), rest))
    joined = docs.withColumn("_key", _document_key()).join(gone, "_key", "left")
    return joined.withColumns({"text": text, "removed_lines": F.coalesce(F.size("_gone"), F.lit(0))}).drop("_key", "_gone")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "text", "removed_lines")
