"""Category classifier: predict a venue's canonical category from its name and place.

Canonical categories are all comparable category forms (see
``category_variants``), rare ones included. Records whose category is
missing are the ones to predict.

Features are the word tokens of the name, locality and province, hashed
into a fixed-width vector (no vocabulary to collect) and weighted by IDF;
the model is multinomial Naive Bayes, which trains in one distributed
aggregation pass, so training cost grows linearly with the records.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions.text import comparable_text, null_if_missing
from recinto.sources.tables import KINDS, read_records
from recinto.session import stage

FEATURE_BITS = 18


def labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, file_id, src_row, categoria, category_key, text) for every record."""
    parts = []
    for kind in KINDS:
        recs = read_records(spark, tables_dir, kind)
        text = F.concat_ws(" ", *[null_if_missing(c) for c in ("nombre", "localidad", "provincia")])
        parts.append(
            recs.select(
                F.lit(kind).alias("kind"),
                "file_id",
                "src_row",
                null_if_missing("categoria").alias("categoria"),
                F.lower(text).alias("text"),
            )
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.withColumn("category_key", comparable_text("categoria"))


def canonical_categories(rows: DataFrame) -> list[str]:
    """All category forms; spellings that differ only in case or blanks share one. Rare ones count like others."""
    return sorted(r["category_key"] for r in rows.where(F.col("category_key").isNotNull()).select("category_key").distinct().collect())


def build_pipeline() -> Pipeline:
    """Label indexer, tokenizer, hashed term counts, IDF and Naive Bayes."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category_key", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << FEATURE_BITS),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial"),
        ]
    )


def train(rows: DataFrame, canonical: list[str]) -> PipelineModel:
    """Fit the pipeline on the records whose category is canonical."""
    train_rows = rows.where(F.col("category_key").isin(*canonical))
    return build_pipeline().fit(train_rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted category name and its probability for each row."""
    labels = model.stages[0].labels
    # The label indexer is only needed for training; scoring runs the feature stages and the model.
    scored = PipelineModel(stages=model.stages[1:]).transform(rows)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_name.transform(scored).withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted canonical category for each record whose category is missing or not canonical."""
    rows = stage(labelled_records(spark, tables_dir), "classifier-rows")
    canonical = canonical_categories(rows)
    model = train(rows, canonical)
    odd = rows.where(F.col("category_key").isNull() | ~F.col("category_key").isin(*canonical))
    out = predict(model, odd.select("kind", "file_id", "src_row", "categoria", "text"))
    return out.select("kind", "file_id", "src_row", "categoria", "predicted_category", F.col("confidence").cast("double"))


def held_out_accuracy(spark: SparkSession, tables_dir: str, seed: int = 7) -> float:
    """Accuracy on a 20% split of the categorised records that the model did not see."""
    rows = labelled_records(spark, tables_dir)
    canonical = canonical_categories(rows)
    known = rows.where(F.col("category_key").isin(*canonical))
    train_rows, test_rows = known.randomSplit([0.8, 0.2], seed=seed)
    model = build_pipeline().fit(train_rows)
    labels = model.stages[0].labels
    scored = model.transform(test_rows)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    r = to_name.transform(scored).agg(F.avg((F.col("predicted_category") == F.col("category_key")).cast("double")).alias("acc"))
    return float(r.collect()[0]["acc"])
