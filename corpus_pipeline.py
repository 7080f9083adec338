"""From raw documents to token ids: the stages a training corpus goes through, in order.

Each stage takes a session, the documents that the stage before it kept, and the folder of the
corpus tables. All but the last return documents with the columns they came with. Whatever Python
does to texts is stored within the stage, as only there it gets them in small batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import benchmarks, bpe, documents, language, secrets
from layerflow.llm.shared import rows_with_ids, stored

TOKENIZER = "byte_bpe_50k.json"


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters, and those unlike every language of the labelled documents."""
    found = language.identify(docs, language.fit(docs))
    return _without(docs, found.where("rejected"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; repeated rows stay once."""
    found = stored(documents.near_copies(docs), "corpus-near-copies")
    kept = _without(docs, found.where("not kept"))
    repeated = stored(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "corpus-repeated")
    if repeated.isEmpty():
        return kept
    return rows_with_ids(kept, repeated, found=False).unionByName(rows_with_ids(kept, repeated).dropDuplicates(["doc_id"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    found = benchmarks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where(F.size("item_ids") > 0))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts, and counts the characters anew."""
    cleaned = stored(secrets.remove_secrets(docs, secrets.learn_formats(docs)), "corpus-cleaned")
    kind = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    return cleaned.withColumn("n_chars", F.length("text").cast(kind)) if kind else cleaned


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids``: what a model is trained on."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return stored(bpe.encode_and_decode(docs, tokenizer, with_ids=True).drop("decoded"), "corpus-encoded")


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_group),
    ("benchmark leaks", without_benchmarks),
    ("credentials", without_secrets),
    ("token ids", token_ids),
]


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``found``; the judged text is not looked at again."""
    ids = stored(found.where("doc_id is not null").select("doc_id").distinct(), "corpus-dropped")
    return rows_with_ids(docs, ids, found=False).select(docs.columns)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
