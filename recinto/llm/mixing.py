"""Mixing sources to target weights.

A source's weight is its share of all words raised to an exponent, normalised:
at 1 the mix follows the data, towards 0 small sources gain. The exponent is
bisected until the mix is as even as a limit allows: a limit on how often a
document may recur, or a target entropy of the weights.

The mix holds every document at least once. The source with the lowest
demand gets exactly one pass, the others as many as their weights ask for,
the last one in part. Documents are dealt to blocks by hash; each pass is a
permutation of a source's blocks, and a partial pass takes blocks until its
word budget is met. Only the small table of blocks is sorted and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recinto.llm.columns import read_table
from recinto.session import stage

#: How often a document may recur in the mix.
MAX_PASSES = 2.0
#: Blocks per source; a budget is met to within half a block.
BLOCKS = 256
#: Exponents tried at once; each job narrows the range by this factor.
TRIES = 32


def _mix_at(shares: DataFrame, low: float, high: float) -> list:
    """(exponent, passes, entropy) of the mix at evenly spaced exponents, lowest first."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(TRIES)), lambda i: F.lit(low) + i * (high - low) / TRIES)
    powers = shares.select("share", F.explode(steps).alias("x")).withColumn("w", F.pow("share", "x"))
    total = F.sum("w")
    passes = F.pow(F.max("share") / F.min("share"), 1 - F.col("x"))
    entropy = F.log(total) - F.col("x") * F.sum(F.col("w") * F.log("share")) / total
    return powers.groupBy("x").agg(passes.alias("passes"), entropy.alias("entropy")).orderBy("x").collect()


def find_exponent(shares: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None) -> float:
    """The smallest exponent from 0 to 1 that meets the limits; 1 if there is none.

    ``max_passes`` limits how often a document recurs; ``entropy`` is the most
    that the weights may have, in nats. Both fall as the exponent rises.
    """
    low, high = 0.0, 1.0
    for _ in range(4):
        for row in _mix_at(shares, low, high):
            if (max_passes is None or row["passes"] <= max_passes) and (entropy is None or row["entropy"] <= entropy):
                high = row["x"]
                break
            low = row["x"]
        if low >= high:
            break
    return high


def _turns(blocks: DataFrame, max_passes: float | None, entropy: float | None) -> DataFrame:
    """(source, block, passes, turns): when each block enters the mix, as (pass, place, part) with places from 0 to 1."""
    words = blocks.groupBy("source").agg(F.sum("words").alias("source_words"))
    # A source without words has no share; its documents pass once.
    total = words.agg(F.sum("source_words")).first()[0] or 1
    shares = stage(words.where("source_words > 0").withColumn("share", F.col("source_words") / F.lit(total)), "mixing-shares")
    exponent = find_exponent(shares, max_passes, entropy)
    largest = shares.agg(F.max("share")).first()[0] or 1.0
    passes = F.coalesce(F.pow(F.lit(largest) / F.col("share"), F.lit(1 - exponent)), F.lit(1.0))
    known = shares.select(F.col("source").alias("s"), "source_words", passes.alias("passes"))
    every = blocks.join(known, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source",
        "block",
        F.coalesce("passes", F.lit(1.0)).alias("passes"),
        F.coalesce(F.col("words") / F.col("source_words"), F.lit(0.0)).alias("part"),
    )
    every = every.withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))))
    # Each pass has an order of its own.
    permuted = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "block", "pass"), "block")
    placed = every.withColumn("place", F.coalesce(F.sum("part").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    taken = placed.where((F.col("pass") <= F.floor("passes")) | (F.col("place") + F.col("part") / 2 <= F.col("passes") - F.floor("passes")))
    return taken.groupBy("source", "block", "passes").agg(F.collect_list(F.struct("pass", "place", "part")).alias("turns"))


def mix_sources(docs: DataFrame, max_passes: float | None = MAX_PASSES, entropy: float | None = None) -> DataFrame:
    """``docs`` with each row as often as the mix asks for, with ``mix_pass`` (from 1) and ``mix_position``.

    Read in the order of ``mix_position`` (0 to 1), the rows have the target
    weights throughout. Every pass over a source has its own order; only rows with the same
    doc_id share a position. NULL is a source like any other. Rows with NULL or blank
    texts count no words and travel with their block. Repeated rows stay. A
    column of ``docs`` named like one of the two is replaced.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    blocks = stage(docs.groupBy("source", block.alias("block")).agg(F.sum(words).alias("words")), "mixing-blocks")
    turns = stage(_turns(blocks, max_passes, entropy), "mixing-turns").select(
        F.struct(F.col("source").alias("s"), F.col("block").alias("b"), "passes", "turns").alias("_mix")
    )
    mixed = docs.join(turns, docs["source"].eqNullSafe(F.col("_mix.s")) & (block == F.col("_mix.b")))
    mixed = mixed.select(*docs.columns, F.col("_mix.passes").alias("_passes"), F.explode("_mix.turns").alias("_turn"))
    within = F.shiftrightunsigned(F.xxhash64("doc_id", "_turn.pass"), 11) / F.lit(float(1 << 53))
    position: Column = (F.col("_turn.pass") - 1 + F.col("_turn.place") + F.col("_turn.part") * within) / F.col("_passes")
    return mixed.withColumns({"mix_pass": F.col("_turn.pass"), "mix_position": F.least(position, F.lit(1.0))}).drop("_passes", "_turn")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: which document stands where, and in which pass over its source."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "mix_pass", "mix_position")
