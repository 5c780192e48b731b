"""A corpus made ready for training: each stage drops or converts documents and hands the rest on."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from playlog.llm import bpe, decontaminate, dedup, jaccard, language, tokens
from playlog.llm.queries import RANKS_FILE, table
from playlog.session import scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified."""
    return language.has_language(docs, language.train(docs.where(~language.held_out())))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return dedup.drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return jaccard.drop_similar(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with the digests of ids and decoded text."""
    return bpe.bpe_round_trip(docs, bpe.Ranks(tokens.read_file(RANKS_FILE)), keep_ids=True)


STAGES = [
    ("language", keep_identified),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("benchmark passages", keep_uncontaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
