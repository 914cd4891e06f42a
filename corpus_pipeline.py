"""From raw documents to token ids for training a language model.

Each stage takes what the one before kept. Stages are written as Parquet in the shared
checkpoint folder, so a stage that was finished is never computed again when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.byte_bpe import default_ranks, encode_text
from estately.llm.decontaminate import find_leaks
from estately.llm.jaccard_join import similar_documents
from estately.llm.quality import GOOD_FROM, fit_quality, score_quality
from estately.llm.secrets import mask_secrets
from estately.session import checkpoint_dir
from estately.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the ``labels`` table."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= GOOD_FROM).drop("_quality")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are alike, directly or through others, the one with the smallest id.

    Documents without an id or without words stay.
    """
    copies = similar_documents(spark, docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    leaks = find_leaks(spark, docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked and ``n_chars`` brought up to date."""
    masked = mask_secrets(spark, docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed, with their number in place of the text."""
    coded = encode_text(spark, docs, default_ranks()).drop("text", "n_chars")
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_live_secrets),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
