"""The text operators over whole tables, as jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketframe.llm import (
    collocations, decontaminate, hidden_markov, jaccard_join, language_id, mixing, personal_data, quality, secret_scan, sharding,
    token_alignment, token_counts, url_filter,
)
from marketframe.llm.labelled_urls import labelled_urls
from marketframe.llm.url_filter import Rule

TOKENIZER_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

SHARDS = 8

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: One document in this many is held out when the language model is learned.
HELD_OUT_ONE_IN = 5


#: The likelihood model is trained on the documents whose id's checksum leaves another remainder.
LIKELIHOOD_PARTS, LIKELIHOOD_HELD_OUT = 7, 2


def _checksum(column: str) -> Column:
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, one row per document and item."""
    return decontaminate.find_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page. The classifier learns from URLs labelled by hand, so it
    also knows bad hosts that no rule covers."""
    labelled = spark.createDataFrame(labelled_urls(), "host string, path string, blocked boolean")
    return url_filter.judge_urls(
        _table(spark, tables_dir, "pages"), URL_RULES, url_filter.fit_urls(labelled)
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and in which order documents come when their sources are mixed to target
    weights: one row per document and pass through its source."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "mix.turn", "mix.place")


def shards_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", sharding.text_size().alias("bytes"), F.xxhash64("text").alias("spot"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, SHARDS, size=F.col("bytes"), spot=F.col("spot")).select(
        "doc_id", "placed.size", "text_crc32",
        F.lit("bytes").alias("law"), "placed.shard", "placed.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by entropy."""
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their runs of four words."""
    docs = _table(spark, tables_dir, "documents")
    found = jaccard_join.group_near_copies(docs, words=4, percent=85).checkpoint()
    least = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(least.where("root is not null"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document. The model learns from the documents whose id's
    checksum does not fall in the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _checksum("doc_id") % HELD_OUT_ONE_IN == 0
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the byte-level vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), path)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by trees fitted on the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    trees = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, trees)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def likelihoods_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the text of every document is under a language model of the corpus. The model
    learns from six sevenths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _checksum("doc_id") % LIKELIHOOD_PARTS == LIKELIHOOD_HELD_OUT
    scored = hidden_markov.score_texts(docs, hidden_markov.learn_language_model(docs.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def phrases_of_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.strongest_phrases(_table(spark, tables_dir, "documents"))


def token_matches_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of every document match between the two vocabularies in TOKENIZER_DIR."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER_FILE, PIECE_FILE)]
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"), *paths)
