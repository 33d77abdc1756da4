"""Prepare the documents table for training, stage by stage.

Each stage takes a session, the documents that the stage before it kept and the
folder of the stored tables.  ``run`` writes every stage's result as Parquet in
the shared folder and reads it again, so that a lost executor never sends the
work back beyond the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm import language, packing, pii, quality, simhash
from statusflow.session import configure, work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents in a language that the labelled ones are in."""
    return language.keep_known_languages(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = docs.withColumn("text", pii.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("language identification", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages in order over the documents table; returns the packed pieces."""
    configure(spark)
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
