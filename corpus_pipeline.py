"""Preparing a document collection for training, stage by stage.

``STAGES`` names the steps in order. Each takes ``(spark, docs, root)``, where ``docs``
is what the step before kept and ``root`` the folder of input tables. All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.contamination import remove_contaminated
from headway.llm.languages import UNDETERMINED, fit_languages, identify_languages
from headway.llm.near_copies import near_copies
from headway.llm.packing import pack_documents
from headway.llm.secrets import mask_secrets
from headway.session import materialize, release


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents written in some language: others have no text or no letters."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: the first by ``doc_id``, missing ones last.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered, _ = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_copies(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row"))
    firsts = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)["row"].alias(row))
    further, _ = materialize(groups.select(row).join(firsts.select(row), row, "left_anti"))
    if further.count() <= SENT_IDS:
        further = F.broadcast(further)
    return numbered.join(further, row, "left_anti").select(*docs.columns)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in the place of every credential."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


#: Up to so many ids, 32 MB of them, go to every task; more are joined by shuffling.
SENT_IDS = 4_000_000

STAGES = [
    ("language", known_language),
    ("near_copies", distinct_texts),
    ("decontamination", free_of_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), None
    for _, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, root))
        release(before)
        before = docs
    return docs
