"""From raw documents to packed training sequences, in five stages.

Each stage works on all rows that the one before it kept; ``run`` applies them
to the ``documents`` table, keeping every stage's result as Parquet in the
cluster's shared folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import exact_dedup, language, ngram_join, packing, pii
from storepulse.llm.common import read_documents
from storepulse.session import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, and name the language of every other text."""
    return language.keep_determined(docs, language.train_on(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar five-word n-grams."""
    return ngram_join.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by the name of its kind."""
    return pii.redact(docs, pii.train_on(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of a fixed length and of one language, each piece with its token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), with_ids=True,
                        lang_col="lang")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents under ``sf_dir``: one row for each piece of a document.

    A sequence is the token_ids of its pieces in the order of their offsets.
    """
    docs = read_documents(spark, sf_dir)
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
