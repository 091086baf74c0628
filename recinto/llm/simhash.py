"""Near-duplicate detection by SimHash fingerprints.

A document's fingerprint has 64 bits; two documents are linked when theirs
differ in at most two. Finding the links:

1. A fingerprint is cut into two segments of 32 bits. Of two fingerprints at
   distance two or less, one segment differs by at most one bit, so they agree
   on one of the 64 *one-wildcard variants*: (segment, bit left out, remaining
   bits). Fingerprints that share no variant with another one are alone.
2. The others are verified on the whole 64 bits. Two fingerprints are within
   two bits exactly when some 64-bit value is within one bit of both, so each
   candidate stands under itself and its 64 one-bit neighbours, and whoever
   meets there is linked. No pairs are formed, so a group of thousands of near
   copies costs in proportion to its size.
3. Connected components of those links are the groups.

All this runs on distinct fingerprints: exact copies count once. Joins are
sort-merge joins, so Spark's driver never has to hold a table of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.llm.columns import read_table
from recinto.operators.components import connected_components
from recinto.session import stage

SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENT_BITS = 32
#: Shingles whose bits are counted at once; bounds the memory that a very long text takes.
BLOCK = 1 << 16

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half of the shingle hashes have it.

    Letters A-Z are lower-cased and words are split at ASCII blanks. A text
    with fewer words than a shingle is one shingle; without words it gives 0.
    """
    # bytes.split() cuts at exactly the six ASCII blanks.
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(first[at : at + BLOCK], last[at : at + BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text, as a signed 64-bit integer."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(fingerprints, "doc_id long, fp long")


def _segment_variants() -> Column:
    """The one-wildcard variants of ``fp``, each as (segment and bit, remaining bits)."""
    out = []
    for segment in range(64 // SEGMENT_BITS):
        part = F.shiftrightunsigned("fp", segment * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1)
        out += [
            F.struct(F.lit(segment * SEGMENT_BITS + bit).alias("wild"), part.bitwiseAND(~(1 << bit)).alias("rest"))
            for bit in range(SEGMENT_BITS)
        ]
    return F.array(*out)


def _neighbourhood() -> Column:
    """``fp`` and the 64 values one bit away from it."""
    flips = [1 << b for b in range(63)] + [-(1 << 63)]
    return F.array("fp", *[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips])


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """(fp, group): the groups of the distinct values ``fp`` linked at two bits or fewer; lone ones are left out."""
    variants = fingerprints.select("fp", F.explode(_segment_variants()).alias("v")).select("fp", "v.*")
    shared = variants.groupBy("wild", "rest").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    candidates = stage(variants.join(shared.hint("merge"), ["wild", "rest"], "left_semi").select("fp").distinct(), "simhash-candidates")
    near = candidates.select("fp", F.explode(_neighbourhood()).alias("value"))
    meeting = near.groupBy("value").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    # Who meets under a value is linked to the smallest fingerprint there.
    links = near.join(meeting.hint("merge"), "value").select(F.col("fp").alias("node"), F.col("low").alias("key")).distinct()
    return connected_components(links).select(F.col("node").alias("fp"), F.col("label").alias("group"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp, component_id): component_id is the smallest doc_id that links lead to, a document's own included.

    NULL and blank texts have fingerprint 0 and are linked like any other.
    Rows without a doc_id take part but never name a group; repeated rows give
    repeated results; extra columns are ignored.
    """
    marked = stage(with_fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    grouped = distinct.join(fingerprint_groups(distinct).hint("merge"), "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest.hint("merge"), "group").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Rows equal in doc_id and text count as one. Rows without a doc_id can't be
    told apart by it, so they stay, one for each text.
    """
    keepers = (
        near_duplicate_groups(docs, shingle_words)
        .where("doc_id = component_id")
        .select(F.col("doc_id").alias("_keeper"))
        .distinct()
    )
    kept = docs.join(keepers.hint("merge"), F.col("doc_id") == F.col("_keeper"), "left").where("doc_id IS NULL OR _keeper IS NOT NULL")
    return kept.drop("_keeper").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
