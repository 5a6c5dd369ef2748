"""Turning raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``; labels come from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import near_duplicates, packing, personal_data, quality_classifier, toxicity
from cardwatch.session import data_path, materialize


def _with_label(spark: SparkSession, docs: DataFrame, data_dir: str, label: str) -> DataFrame:
    labels = (spark.read.parquet(data_path(data_dir, "labels")).groupBy("doc_id").agg(F.max(label).alias("_label")))
    return docs.select("doc_id", "text").join(labels, "doc_id", "left")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose id is not rejected; rows without an id stay."""
    return docs.join(materialize(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(
        *docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.5."""
    labelled = _with_label(spark, docs, data_dir, "quality")
    model = quality_classifier.learn_quality(labelled, F.col("_label") == 1)
    return _without(docs, quality_classifier.quality_scores(docs, model).where("score < 0.5"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores 0.5 or more."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(data_path(data_dir, "labels")))
    return _without(docs, toxicity.toxicity_scores(docs, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    redacted = personal_data.with_redacted_text(docs, personal_data.learn_spans(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in sequences of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences' places."""
    docs = spark.read.parquet(data_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
