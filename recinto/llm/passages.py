"""Substring deduplication: passages that documents share, wherever they stand in a text.

Texts are cut into small paragraphs where sentences and lines end, so a passage
copied into the middle of another text still gives the same paragraphs. Equal
ones meet under one hash. Near-equal ones share most of their five-word shingles,
so in any order of all shingles they also share some of their first few. Paragraphs
meet there twice: first in the order of the hashes, then, if enough of those shingles
occur in others too, with their rarest shingles first. Variants of a sentence that differ
too much each have rare shingles of their own, so they aren't compared. For the others the exact
Jaccard similarity of their shingles decides. Connected components of equal and
near-equal paragraphs are the groups; the earliest member of a group stays.

Long stretches without a stop are also cut into pieces of a few words, at places
that the words around them choose, so a passage copied out of one is found too.

Neighbouring paragraphs that other documents have too make up a shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from recinto.llm.columns import read_table, words_of
from recinto.operators.components import connected_components
from recinto.session import stage

SHINGLE_WORDS = 5
#: Two sets of shingles are this similar if four ninths of their sizes' sum, or more, are in both. So in any order of
#: the shingles, a set of n has one of its first n // 5 + 1 in common with every similar set, and one of its first
#: n // 9 + 1 with every similar set that isn't smaller. Of its first n // 5 + k it has k in common, or all but n // 5
#: if it has fewer.
SIMILARITY = 0.8
#: That k for the first meeting, 8 at most. More would spare more paragraphs the second one, but give each more values to meet under.
MET_SHINGLES = 4
#: The shortest paragraph that stays within ``SIMILARITY`` when a word is added at one end. Shorter ones have
#: similar ones only if they repeat up to three words over and over; all others are compared for equality only.
NEAR_WORDS = 8
#: Words in whole shared paragraphs from which a passage counts; its first sentence often starts within another.
PASSAGE_WORDS = 20
#: Stretches of more words without a sentence or line end are cut into pieces as well.
LONG_WORDS = 49
#: Every so many neighbouring words of a long stretch hold a cut. Cuts depend on 7 words to either side, so of
#: 50 copied words the pieces that both texts have hold 20 or more.
CUT_WORDS = 8

SENTENCE_ENDS = b".!?"
#: Characters of short texts that are cut at once.
PORTION_CHARS = 200_000

#: Odd, so its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: An odd factor that gives words an order for cuts.
ORDER = np.random.default_rng(11).integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1)


def _stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back. The disk that its shuffles took is free at once, not when Spark next collects garbage."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return stage(df, label)
    finally:
        conf.set(setting, before)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _inner_stops(hashes: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray) -> np.ndarray:
    """``ends`` and the cuts within long stretches: the word with the smallest score of every ``CUT_WORDS``.

    A word's score comes from itself and the next one; ends score lowest, so few cuts stand near them.
    """
    stops = np.flatnonzero(sentence_ends) + 1
    lengths = np.diff(stops, prepend=0)
    if lengths.max() <= LONG_WORDS:
        return ends
    scores = (hashes * np.uint64(BASE) + np.roll(hashes, -1)) * ORDER
    scores = np.concatenate(([np.uint64(0)], np.where(ends, np.uint64(0), scores | np.uint64(1))))
    windows = np.lib.stride_tricks.sliding_window_view(scores, CUT_WORDS)
    chosen = np.zeros(len(scores), bool)
    chosen[windows.argmin(axis=1) + np.arange(len(windows))] = True
    return ends | (chosen[1:] & np.repeat(lengths > LONG_WORDS, lengths))


def _first_shingles(hashes: np.ndarray, lengths: np.ndarray, compared: np.ndarray) -> np.ndarray:
    """For every paragraph the bytes of its smallest shingle hashes; similar ones have ``MET_SHINGLES`` of them in common.

    ``lengths`` are those of the paragraphs, in words; those not ``compared`` get none.
    """
    at = np.flatnonzero(np.repeat(compared, lengths) & (np.repeat(np.cumsum(lengths), lengths) >= np.arange(len(hashes)) + SHINGLE_WORDS))
    shingles = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(_powers(BASE, SHINGLE_WORDS)[:SHINGLE_WORDS]):
        shingles += hashes[at + k] * factor
    owners = np.repeat(np.arange(len(lengths)), lengths)[at]
    order = np.lexsort((shingles, owners))
    shingles = shingles[order]  # the owners were in order before
    new = np.ones(len(at), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    shingles, owners = shingles[new], owners[new]
    sizes = np.bincount(owners, minlength=len(lengths))
    first = np.arange(len(owners)) - (np.cumsum(sizes) - sizes)[owners] < sizes[owners] // 5 + MET_SHINGLES
    stops = 8 * np.cumsum(np.bincount(owners[first], minlength=len(lengths)))
    data = shingles[first].tobytes()
    bands = np.empty(len(lengths), object)
    bands[:] = [data[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]
    return bands


def paragraphs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, hash, bands, n_pieces) of the paragraphs of several texts and then of their pieces, in words.

    ``text`` is a position in ``texts``. A paragraph ends with a sentence, with a line, or after one word in 64,
    chosen by its hash. Only those that hold several pieces have ``n_pieces``
    above 0; their pieces follow in order, without bands. ``bands`` holds the bytes of the hashes under which
    similar paragraphs meet. What a text gives doesn't depend on the others.
    """
    words, breaks, firsts = [], [], []
    for text in texts:
        firsts.append(len(words))
        for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
            words += line.split()
            breaks.append(len(words))
    n = len(words)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty, empty.astype(object), empty
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    sentence_ends = np.fromiter((w[-1] in SENTENCE_ENDS for w in words), bool, n)
    sentence_ends[[b - 1 for b in breaks if b]] = True
    ends = sentence_ends | (hashes >> np.uint64(58) == 0)
    stops = np.flatnonzero(ends) + 1
    starts = np.concatenate(([0], stops[:-1]))
    lengths = stops - starts
    sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * _powers(BASE, n)[:n], dtype=np.uint64)))
    piece_stops = np.flatnonzero(_inner_stops(hashes, ends, sentence_ends)) + 1
    owners = np.searchsorted(stops, piece_stops)
    n_pieces = np.bincount(owners, minlength=len(stops))
    n_pieces[n_pieces == 1] = 0
    several = n_pieces[owners] > 0
    all_starts = np.concatenate((starts, np.concatenate(([0], piece_stops[:-1]))[several]))
    all_stops = np.concatenate((stops, piece_stops[several]))
    whole = (sums[all_stops] - sums[all_starts]) * _powers(pow(BASE, -1, 1 << 64), n)[all_starts]

    n_pieces = np.concatenate((n_pieces, np.zeros(int(several.sum()), np.int64)))
    again, inside = np.zeros(n, bool), np.arange(n) - np.repeat(starts, lengths)
    for k in (1, 2, 3):
        again[k:] |= (hashes[k:] == hashes[:-k]) & (inside[k:] >= k)
    compared = (lengths >= NEAR_WORDS) | (np.logical_or.reduceat(again, starts) & (lengths >= SHINGLE_WORDS))
    bands = _first_shingles(hashes, lengths, compared)
    owner = np.searchsorted(firsts, all_starts, side="right") - 1
    return owner, all_starts - np.array(firsts)[owner], all_stops - all_starts, whole.view(np.int64), bands, n_pieces


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(position of the first, texts): neighbouring texts of about ``PORTION_CHARS`` together; longer ones stand alone."""
    first, portion, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if portion and size + len(text) > PORTION_CHARS:
            yield first, portion
            first, portion, size = i, [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield first, portion


def _paragraph_table(docs: DataFrame) -> DataFrame:
    """(doc_id, doc_key, start, length, hash, bands, pieces) of every paragraph and piece.

    ``bands`` is empty for short paragraphs and for pieces. ``pieces`` holds the
    starts of a paragraph's pieces, if it has several, and is NULL for a piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _portions(batch.column("text")):
                owners, starts, lengths, hashes, bands, n_pieces = paragraphs(texts)
                if not len(starts):
                    continue
                n_bands = np.zeros(len(starts), np.int64)
                n_bands[: len(bands)] = [len(b) // 8 for b in bands]
                ends, piece_ends = (np.concatenate(([0], np.cumsum(n))).astype(np.int32) for n in (n_bands, n_pieces))
                where = pa.array(first + owners)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(where),
                        batch.column("doc_key").take(where),
                        pa.array(starts.astype(np.int32)),
                        pa.array(lengths.astype(np.int32)),
                        pa.array(hashes),
                        pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(bands), np.int64)),
                        pa.ListArray.from_arrays(piece_ends, starts[len(bands) :].astype(np.int32), mask=pa.array(np.arange(len(starts)) >= len(bands))),
                    ],
                    ["doc_id", "doc_key", "start", "length", "hash", "bands", "pieces"],
                )

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    columns = "doc_id long, doc_key long, start int, length int, hash long, bands array<long>, pieces array<int>"
    return keyed.mapInArrow(cut, columns)


def jaccard(a: list[str], b: list[str], size: int = SHINGLE_WORDS) -> float:
    """Similarity of two lists of words by their sets of shingles."""
    x, y = ({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} for words in (a, b))
    return len(x & y) / len(x | y)


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaccard(list(x), list(y)) >= SIMILARITY for x, y in zip(a, b)], dtype=bool)


def _met_words(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """(hash, words) of the paragraphs that have as many values of ``bands`` in common with different ones as similar ones have."""
    banded = cuts.select("hash", F.explode("bands").alias("value"))
    several = banded.groupBy("value").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
    common = banded.join(_stage(several.select("value"), "passages-values"), "value", "left_semi")
    common = _stage(common.groupBy("hash").agg(F.count_distinct("value").alias("n_common")), "passages-met")
    # All values stand in ``bands`` if there are few; a fifth of them may differ then.
    needed = F.least(F.lit(MET_SHINGLES), F.expr("size(bands) - size(bands) div 5")).alias("needed")
    banded = cuts.where(F.size("bands") > 0).select("hash", F.struct("doc_key", "start", "length").alias("at"), needed)
    places = banded.join(common, "hash").where("n_common >= needed").groupBy("hash").agg(F.min("at").alias("at"))
    wanted = places.groupBy(F.col("at.doc_key").alias("doc_key")).agg(F.collect_list(F.struct("hash", "at")).alias("wanted"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "text").join(wanted, "doc_key")
    return _stage(
        texts.select(words_of(F.col("text")).alias("all"), "wanted")
        .select("all", F.explode("wanted").alias("w"))
        .select("w.hash", F.slice("all", F.col("w.at.start") + 1, F.col("w.at.length")).alias("words"))
        .dropDuplicates(["hash"]),
        "passages-words",
    )


def _rare_shingles(words: DataFrame) -> DataFrame:
    """(value, hash, size, place) of the rarest shingles of each paragraph: similar ones have one of them in common.

    ``size`` counts a paragraph's shingles, ``place`` tells how many of them are rarer.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1)))
    shingles = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS))))
    every = words.select("hash", shingles.alias("shingles")).select("hash", F.size("shingles").alias("size"), F.explode("shingles").alias("value"))
    every = _stage(every, "passages-shingles")
    common = every.join(every.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "value")
    own = Window.partitionBy("hash")
    rarer = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "value")) - 1
    return common.withColumn("place", rarer).where("place <= size div 5").select("value", "hash", "size", "place")


def _near_links(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """(hash, other): links that connect all similar paragraphs.

    The paragraphs that share a rare shingle are its members. Leaders are compared
    with all other members. Members similar
    to a leader lead no more, as they are linked already, but stay for the
    leaders to come: they may be similar to one that the first leader is not
    similar to. There are four times as many leaders each round, so a shingle of n
    members takes log n rounds at most, and one of near copies a single one.
    At the end, two members that never led may still be similar although they were
    linked to different leaders. They are compared if no links connect them yet.

    Of two similar paragraphs, the one with fewer shingles has a common one among its
    very rarest. Only members that have the shingle there lead, and pairs
    that have too few shingles left from it on are not compared.
    """
    words = _met_words(docs, cuts)
    others = words.select(F.col("hash").alias("other"), F.col("words").alias("other_words"))
    members = everyone = _stage(_rare_shingles(words).withColumn("open", F.expr("place <= size div 9")), "passages-members")
    by_shingle = Window.partitionBy("value").orderBy("hash")
    enough = F.expr("9 * least(size - place, other_size - other_place) >= 4 * (size + other_size)")
    as_other = [F.col(name).alias(f"other_{name}") for name in ("size", "place")]

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(enough).select(F.least("hash", "other").alias("hash"), F.greatest("hash", "other").alias("other"))
        near = pairs.distinct().join(words, "hash").join(others, "other").where(_similar("words", "other_words"))
        return _stage(near.select("hash", "other"), "passages-links")

    links, led_before, leading = [], [], 1
    while True:
        leaders = members.where("open").withColumn("n", F.row_number().over(by_shingle)).where(F.col("n") <= leading)
        leaders = _stage(leaders.select("value", F.col("hash").alias("other"), *as_other), "passages-leaders")
        if leaders.isEmpty():
            break
        links.append(similar(members.join(leaders, "value").where("hash != other")))
        both = links[-1].union(links[-1].select("other", "hash"))
        linked = members.join(leaders, "value").join(both, ["hash", "other"], "left_semi")
        linked = linked.select("value", "hash").distinct().withColumn("linked", F.lit(True))
        led = leaders.select("value", F.col("other").alias("hash"))
        led_before.append(led)
        left = members.join(led, ["value", "hash"], "left_anti").join(linked, ["value", "hash"], "left")
        left = left.withColumn("open", F.col("open") & F.col("linked").isNull()).drop("linked")
        left = _stage(left, "passages-members")
        members = left.join(left.where("open").select("value").distinct(), "value", "left_semi")
        leading *= 4
    if not links:
        return members.select("hash", F.col("hash").alias("other"))
    groups = _near_groups(reduce(DataFrame.union, links))
    followers = everyone.join(reduce(DataFrame.union, led_before), ["value", "hash"], "left_anti").join(groups, "hash", "left")
    followers = followers.withColumn("group", F.coalesce("group", "hash"))
    parted = followers.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("open").alias("any"))
    followers = _stage(followers.join(parted.where("any and low < high"), "value", "left_semi"), "passages-followers")
    rest = followers.select("value", F.col("hash").alias("other"), F.col("group").alias("other_group"), *as_other)
    links.append(similar(followers.where("open").join(rest, "value").where("group != other_group")))
    return reduce(DataFrame.union, links)


def _near_groups(links: DataFrame) -> DataFrame:
    """(hash, group) of all paragraphs that ``links`` (hash, other) connect."""
    edges = links.select(F.col("hash").alias("node"), F.col("other").alias("key")).union(links.select("other", "other"))
    return connected_components(edges).select(F.col("node").alias("hash"), F.col("label").alias("group"))


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_words, first_doc_ids, removed): every passage that other documents have too.

    ``start`` counts words from 0. ``first_doc_ids`` are the documents where the
    passage's paragraphs occur first, by doc_id; ``removed`` tells whether the
    passage goes as a repetition of another document's. That is decided for each
    paragraph, and a passage ends where the decision changes, so every paragraph
    stays where it occurs first. A few words that were cut out of a longer stretch
    go only together with their neighbours. Rows equal in doc_id and
    text are one document; rows without a doc_id come first. NULL and blank
    texts have no passages.
    """
    cuts = _stage(_paragraph_table(docs), "passages-paragraphs")
    groups = _near_groups(_near_links(docs, cuts))
    doc = F.struct("doc_id", "doc_key")
    spread = cuts.groupBy("hash").agg(F.min(doc).alias("first"), F.max(doc).alias("last")).join(groups, "hash", "left")
    spread = _stage(spread.where("group IS NOT NULL OR first != last"), "passages-spread")
    grouped = spread.where("group IS NOT NULL")
    near = grouped.groupBy("group").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first != last")
    near = grouped.select("hash", "group").join(near, "group").select("hash", "first")
    shared = _stage(spread.where("group IS NULL").select("hash", "first").union(near), "passages-shared")
    stop = F.col("start") + F.col("length")
    pieces = F.transform("pieces", lambda at, i: F.struct(at.alias("start"), (F.coalesce(F.get("pieces", i + 1), stop) - at).alias("length")))
    parts = F.when(F.size("pieces") > 0, pieces).otherwise(F.array(F.struct("start", "length")))
    found = (
        cuts.select("doc_id", "doc_key", "start", "length", "hash", "pieces")
        .join(shared, "hash")
        .select("doc_id", "doc_key", "first", (F.col("pieces").isNull() | (F.size("pieces") > 0)).alias("piece"), F.explode(parts).alias("part"))
        .select("doc_id", "doc_key", "first", "piece", "part.start", "part.length")
        # One shuffle and one sort serve the grouping and the windows over a document.
        .repartition("doc_key")
        .groupBy("doc_key", "doc_id", "start", "length")
        .agg(F.min("first").alias("first"), F.max("piece").alias("piece"))
    )
    by_doc = Window.partitionBy("doc_key", "doc_id").orderBy("start")
    follows = F.coalesce(F.lag(F.col("start") + F.col("length")).over(by_doc) == F.col("start"), F.lit(False))
    number = lambda opens: F.sum(opens.cast("int")).over(by_doc)
    changes = F.coalesce(F.lag("removed").over(by_doc) != F.col("removed"), F.lit(False))
    words_in = lambda group: F.sum("length").over(Window.partitionBy("doc_key", "doc_id", group))
    only_pieces = F.min("piece").over(Window.partitionBy("doc_key", "doc_id", "run"))
    stretches = found.withColumn("removed", F.col("first") != doc).withColumn("follows", follows)
    stretches = stretches.withColumn("stretch", number(~F.col("follows")))
    stretches = stretches.withColumn("shared_words", words_in("stretch")).where(F.col("shared_words") >= PASSAGE_WORDS)
    runs = stretches.withColumn("changes", ~F.col("follows") | changes).withColumn("run", number(F.col("changes")))
    runs = runs.withColumn("removed", F.col("removed") & ((words_in("run") >= PASSAGE_WORDS) | ~only_pieces))
    runs = runs.withColumn("changes", ~F.col("follows") | changes).withColumn("run", number(F.col("changes")))
    return (
        runs.groupBy("doc_key", "doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.sum("length").alias("n_words"),
            F.array_sort(F.collect_set("first.doc_id")).alias("first_doc_ids"),
            F.first("removed").alias("removed"),
        )
        .select("doc_id", "start", "n_words", "first_doc_ids", "removed")
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that documents share with each other."""
    return shared_passages(read_table(spark, tables_dir, "documents"))
