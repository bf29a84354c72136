"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it wrote and returns those
that go on, with the columns of ``documents``; the last returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.exact_dedup import drop_exact_copies
from reelsense.llm.mixing import LANGUAGE_WEIGHTS, mix, reviewed_languages
from reelsense.llm.near_dedup import drop_near_copies
from reelsense.llm.packing import pack, token_pieces
from reelsense.llm.quality_classifier import is_held_out, keep_good
from reelsense.session import new_run_dir
from reelsense.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; labels of the held-out quarter are not learnt from."""
    return keep_good(docs, read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id"))))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the wanted shares of languages; scarce languages repeat some."""
    return mix(docs, reviewed_languages(docs, read_table(spark, sf_dir, "labels")), LANGUAGE_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, writing each result to the shared folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
