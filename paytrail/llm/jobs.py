"""The named corpus jobs: each reads its tables under ``data_dir`` and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import (contamination, curriculum, fertility, host_rank, language, lattice, lz_dedup, phrases, run_index, simhash,
                         token_store, toxicity)

END_OF_TEXT = 2
#: Source weights, and each one's share in three phases of training: the light sources come early, the heavy ones late.
#: Together the three read the same number of words in every phase.
SOURCE_WEIGHTS = (1, 2, 3)
SOURCE_SCHEDULES = ((8, 5, 2), (5, 5, 5), (4, 5, 6))
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of 50 words that an earlier document already holds."""
    cleaned = lz_dedup.remove_duplicate_spans(table(spark, data_dir, "documents"), window=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"), "n_spans")


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes that occur more than once in the corpus."""
    cleaned = run_index.remove_repeated_bytes(table(spark, data_dir, "documents"), window=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes, and when training reads them."""
    return curriculum.plan_mix(table(spark, data_dir, "documents"), weights=SOURCE_WEIGHTS, most_repeats=3.0, schedules=SOURCE_SCHEDULES)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and tokenizer measures of every document, and whether it is kept."""
    return fertility.judge(table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=3)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and by what its host is linked with."""
    return host_rank.judge_pages(table(spark, data_dir, "pages"), URL_RULES)


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination.mark_benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                        "longest_match", "longest_start")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a subword lattice and under single-word counts."""
    return lattice.score_documents(table(spark, data_dir, "documents"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to ORC token files, and index the files."""
    return token_store.store_tokens(table(spark, data_dir, "documents"), END_OF_TEXT)


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, data_dir, "documents"), longest=3, least=10, covered_percent=50, top=2000)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that have one."""
    return language.identify_languages(table(spark, data_dir, "documents"))
