"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns what it keeps; its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.llm import exact_dedup, jobs, mixing, packing, simhash, tokens, toxicity
from clickmart.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text scores below the toxicity threshold."""
    model = jobs.toxicity_model(spark, root, docs)
    return toxicity.drop_toxic(docs, model, jobs.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that large sources weigh less and small ones more."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = jobs.table(spark, root, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root))
    return docs
