"""The corpus jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``benchmark``).

Each function takes a session and the folder, and returns one row per judged row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import (
    benchmarks, bpe, byte_ranks, documents, infilling, language, licenses, passages, resampling, secrets, tokens, urls, vectors,
)
from layerflow.llm.shared import stored
from layerflow.storage import scratch_dir

TOKENIZER, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    return bpe.encode_and_decode(_table(spark, folder, "documents"), _tokenizer())


def _held_out() -> Column:
    """A third of the documents, by a checksum of the id, takes no part in learning languages."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_held_out()))
    found = language.identify(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training window.

    Each call starts a new cache. Jobs that run regularly pass ``tokens.count_tokens`` a lasting one.
    """
    docs = _table(spark, folder, "documents")
    counts = tokens.count_tokens(docs, _tokenizer(), scratch_dir(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    docs = _table(spark, folder, "documents")
    return secrets.find_secrets(docs, secrets.learn_formats(docs))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return documents.near_copies(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document."""
    return benchmarks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier documents hold."""
    return passages.remove_repeated_passages(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 % of the documents drawn to resemble the benchmark's texts, among all with their weights."""
    return resampling.draw_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a training example, half of them with the middle moved to the end."""
    return infilling.fill_in_middle(stored(infilling.pack_texts(_table(spark, folder, "documents")), "text-frames"))


def ranked_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by a file of ranks, and the bytes they decode to, as digests."""
    return byte_ranks.encode_by_ranks(_table(spark, folder, "documents"), _tokenizer(RANKS))
