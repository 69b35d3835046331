"""The corpus pipeline: raw documents in, token files for training out.

Each stage reads what the one before it kept, as written to shared storage. ``run`` applies them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import contamination, curriculum, fertility, simhash, token_store
from paytrail.llm.jobs import END_OF_TEXT, SOURCE_SCHEDULES, SOURCE_WEIGHTS, table
from paytrail.session import shared_folder
from paytrail.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return fertility.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a sizeable share of benchmark text."""
    return contamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its weight, in training order."""
    return curriculum.mix_documents(docs, weights=SOURCE_WEIGHTS, schedules=SOURCE_SCHEDULES)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the stored order of ``docs``, which is that of training, and return their index.

    The files stay in the folder that the column ``folder`` names, under the cluster's shared folder.
    """
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    return token_store.store_tokens(docs, END_OF_TEXT, folder, order=token_store.stored_order()).withColumn("folder", F.lit(folder))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
