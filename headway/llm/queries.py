"""Jobs over whole text collections, each taking ``(spark, root)``.

``root`` holds one Parquet table per input: ``documents`` (doc_id, text, lang,
source), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.contamination import find_benchmark_passages
from headway.llm.exact_copies import exact_copies
from headway.llm.languages import fit_languages, identify_languages
from headway.llm.near_copies import near_copies
from headway.llm.nearest import nearest
from headway.llm.packing import pack_documents
from headway.llm.personal import find_personal_data
from headway.llm.phrases import collocations
from headway.llm.repeats import remove_repeats
from headway.llm.secrets import find_secrets
from headway.llm.sharding import assign_shards
from headway.llm.spans import count_of, listed, plain
from headway.llm.toxicity import learn_toxicity, score_toxicity
from headway.llm.vector_codes import encode_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by its id: one is held out when a model is fitted."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside fold 0 of 5."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_copies(_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    found = find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.concat_ws(",", F.array_sort("items"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the plain ones, and all places."""
    found = find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    return _span_report(found, "secrets", ["assign", "access", "hex"])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain ones, and all places."""
    found = find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    return _span_report(found, "personal", ["email", "ip", "card", "phone"])


def _span_report(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    return found.select("doc_id", *[count_of(plain(spans), kind).alias(f"n_{kind}") for kind in kinds],
                        F.sha2(listed(plain(spans)), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return pack_documents(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into shards of at most 64 MB of text."""
    return assign_shards(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product.

    Components are scaled by 64 and rounded down, so that scores are exact. An
    embedding that is null, or holds a null or a number that is not finite, takes no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = _table(spark, root, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    examples = learn_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    scored = score_toxicity(docs.withColumn("held_out", held_out), examples)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one also says, and a digest of the rest."""
    return remove_repeats(_table(spark, root, "documents")).drop("kept")


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one stays of those with the same text but for white space."""
    return exact_copies(_table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A code of four bytes for every embedding, its error, and a digest of the codebooks."""
    codes, books = encode_vectors(_table(spark, root, "embeddings"))
    entries = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    return codes.withColumn("codebooks_sha256", F.lit(hashlib.sha256(entries.encode()).hexdigest()))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 strongest phrases."""
    return collocations(_table(spark, root, "documents"))
