"""Sharding: documents dealt to shards of nearly equal size, equal texts together.

The atomic groups are ranges of text hashes: a range holds all copies of its
texts, and there are ``GROUPS`` of them whatever the size of the corpus, so
their sizes fit on the driver. The smallest capacity with which consecutive
groups fit into the shards is found by binary search with a greedy check, and
the cuts are made there. A group larger than a fair share gets a shard of its
own first, so it does not set the capacity of the others.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.llm.columns import read_table
from recinto.operators.sequence import with_global_position
from recinto.session import stage

SHARDS = 24
#: Ranges of text hashes.
GROUPS = 1 << 16
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def _greedy_cuts(sums: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where shards end that are filled up to ``capacity`` one by one; None if the groups don't fit."""
    cuts, at = [], 0
    while at < len(sums) - 1:
        if len(cuts) == shards:
            return None
        after = bisect_right(sums, sums[at] + capacity) - 1
        if after == at:
            return None
        cuts.append(at := after)
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` runs of consecutive groups hold all of them."""
    sums = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if _greedy_cuts(sums, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """The ends of ``shards`` runs of consecutive groups, none over the smallest capacity.

    Within that capacity, each cut is the one nearest to an equal share of what
    is left, so the last shards are not left short.
    """
    sums, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    # earliest[k]: from where the groups to the end still fit into k shards.
    earliest, back = [len(sizes)], [-s for s in reversed(sums)]
    for _ in range(shards):
        earliest.append(len(sizes) - (bisect_right(back, capacity - sums[earliest[-1]]) - 1))
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        first, last = max(at, earliest[left - 1]), bisect_right(sums, sums[at] + capacity) - 1
        share = sums[at] + (sums[-1] - sums[at]) / left
        near = min(max(bisect_right(sums, share) - 1, first), last)
        if near < last and abs(sums[near + 1] - share) < abs(sums[near] - share):
            near += 1
        cuts.append(at := near)
    return cuts


def assign_groups(sizes: dict[int, int], shards: int) -> tuple[list[int], list[int]]:
    """(single, ends): groups with a shard of their own, and the last group of each further shard."""
    rest, single = dict(sorted(sizes.items())), []
    while len(single) < shards - 1 and rest:
        largest = max(rest, key=rest.get)
        if rest[largest] * (shards - len(single)) <= sum(rest.values()):
            break
        single.append(largest)
        del rest[largest]
    groups = list(rest)
    return single, [groups[c - 1] if c else -1 for c in cut_groups(list(rest.values()), shards - len(single))]


def _shard_of(group: Column, single: list[int], ends: list[int]) -> Column:
    """The shard of a group, as ``assign_groups`` dealt them."""
    shard = F.size(F.filter(F.array(*[F.lit(e) for e in ends[:-1]]).cast("array<int>"), lambda e: e < group)) + len(single)
    for i, g in enumerate(single):
        shard = F.when(group == g, i).otherwise(shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): a shard for every row, with gap-free slots from 0 in each.

    A row's size is the UTF-8 length of its text and ``ROW_BYTES``; NULL texts
    count as empty. Copies of a text share a shard. Repeated rows get slots of
    their own; extra columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        ).withColumn("group", F.pmod("hash", F.lit(GROUPS)).cast("int")),
        "shard-rows",
    )
    # One row for each range of hashes at most.
    sizes = {row["group"]: row["size"] for row in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    dealt = rows.withColumn("shard", _shard_of(F.col("group"), *assign_groups(sizes, shards)))
    placed = with_global_position(dealt, [F.col("shard"), F.col("hash"), F.col("doc_id")])
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to shards of nearly equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
