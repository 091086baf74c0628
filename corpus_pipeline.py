"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

Each stage takes the documents that its predecessor left, as a Parquet table,
and works on all of them. ``run`` applies the stages to the table
``documents``; the table ``labels`` beside it teaches the quality classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.llm import byte_bpe, lines, mixing, quality_model, simhash
from recinto.llm.columns import read_table
from recinto.session import stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.drop_low_quality(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; one that has nothing else leaves."""
    left = lines.drop_repeated_lines(docs).where("removed_lines = 0 OR trim(BOTH ' \\t\\n\\r' FROM text) != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources asks for, each at least once, written in the order of the mix.

    So every file holds all sources in their target weights, and so do the files of ids made from them.
    """
    return mixing.mix_sources(docs).orderBy("mix_position").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
