"""From landed documents to token ids, in five stages.

``run(spark, data_dir)`` applies ``STAGES`` in order. Every stage is written as Parquet below the
shared checkpoint folder, and the next one starts from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontaminate, jaccard, pieces, quality, secrets
from tidepool.llm.tables import landed, saved


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not among ``dropped``; rows without an id stay."""
    return docs.join(saved(dropped.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality.fit_quality(docs, landed(spark, data_dir, "labels"))
    return quality.judge_quality(docs, model).where("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    return without(docs, jaccard.similar_groups(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return without(docs, decontaminate.find_leaks(docs, landed(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in each text and correct its length."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each text."""
    return pieces.encode_texts(docs, pieces.read_pieces(pieces.default_model()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the landed documents that pass all stages."""
    docs = landed(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
