"""The text operators over the tables of one folder, each with production settings."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import bpe, collocations, decontaminate, dedup, jaccard, language, licenses, scoring, surrogates, token_store, tokens, warc
from playlog.session import prepare, scratch_path

LIBRARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
SURROGATE_KEY = "spark.playlog.surrogateKey"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return tokens.token_counts(table(spark, tables_dir, "documents"), tokens.LibraryTokenizer(tokens.read_file(LIBRARY_FILE)))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and which one of each stays."""
    return dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_scan(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labels."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", language.held_out())
    found = language.identify(docs, language.train(docs.where("not held_out")))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back."""
    path = scratch_path(spark, "token-files")
    token_store.write_tokens(table(spark, tables_dir, "documents"), path, tokens.LibraryTokenizer(tokens.read_file(LIBRARY_FILE)), END_ID)
    return token_store.read_tokens(spark, path)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte-pair ranks and decode it again."""
    return bpe.bpe_round_trip(table(spark, tables_dir, "documents"), bpe.Ranks(tokens.read_file(RANKS_FILE)))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where documents repeat benchmark items."""
    return decontaminate.benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into WARC archives and read the records back."""
    found = warc.archive_round_trip(spark, table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))
    return found.drop("url")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.85 or more."""
    return jaccard.similar_documents(table(spark, tables_dir, "documents"))


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The session setting `spark.playlog.surrogateKey` holds the secret key. Without
    one, a new key is drawn, and no later run gives the same surrogates.
    """
    key = spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(table(spark, tables_dir, "documents"), key)


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of word pairs that six sevenths of them teach."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = scoring.score_texts(table(spark, tables_dir, "documents"), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together more often than by chance."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
