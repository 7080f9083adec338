"""Token counts with a digest cache: a text is encoded only if no count is stored for it.

Counts are stored under two digests, of the text and of the tokenizer's version. A run joins its
texts to the stored counts, encodes each distinct missing text once, appends the new counts to
the cache, and reads all counts from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.shared import Recent, in_slices
from layerflow.llm.tokenizer_files import (
    WORD_BORDER, TokenizerFile, open_tokenizer, special_strings, splits_before_spaces,
)

CACHE_SCHEMA = "text_digest string, tokenizer_version string, n_tokens long"


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's own library gives them."""

    def __init__(self, file: TokenizerFile) -> None:
        tokenizer = open_tokenizer(file)
        if file.kind == "model":
            self._whole = lambda text: len(tokenizer.encode(text))
        else:
            self._whole = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
        self._by_word = file.kind == "json" and splits_before_spaces(file)
        self._special = special_strings(file) if self._by_word else []
        self._words_alone = Recent(self._whole)
        self._words = Recent(self._count_after_space)

    def _count_after_space(self, text: str) -> int:
        """Tokens of a space and ``text``. A full stop or comma after letters is a word of its own."""
        if text[-1:] in (".", ",") and text[:-1].isalpha():
            return self._words[text[:-1]] + self._words_alone[text[-1]]
        return self._whole(" " + text)

    def count(self, text: str) -> int:
        """Words cut off at spaces recur, so most of their counts are known already."""
        if not self._by_word or any(x in text for x in self._special):
            return self._whole(text)
        first, *words = WORD_BORDER.split(text)
        return self._whole(first) + sum(map(self._words.__getitem__, words))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs (doc_id, text)``.

    ``cache_path`` is a Parquet folder on shared storage that belongs to this cache; it is made
    on first use and only ever appended to. A null text counts as an empty one. Other columns of
    ``docs`` are ignored, and repeated rows are returned as often as they come.
    """
    spark = docs.sparkSession
    file = TokenizerFile.read(tokenizer_path)
    version, sent = file.version, spark.sparkContext.broadcast(file)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.sha2(text, 256).alias("text_digest"), F.octet_length(text).cast("long").alias("n_bytes"))

    def stored_counts() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer_version") == version)
        return cache.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One row stands for all copies of a text, so that copies are neither sent nor encoded.
    missing = (
        keyed.groupBy("text_digest").agg(F.min("doc_id").alias("copy"))
        .join(stored_counts(), "text_digest", "left_anti")
        .select(F.col("text_digest").alias("missing_digest"), "copy")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(sent.value)
        for batch in in_slices(batches):
            counts = [counter.count(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["text_digest", "tokenizer_version", "n_tokens"],
            )

    texts = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_digest")).join(
        missing, F.col("doc_id").eqNullSafe(F.col("copy")) & (F.col("text_digest") == F.col("missing_digest")), "left_semi"
    )
    texts.select("text_digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return keyed.join(stored_counts(), "text_digest").select("doc_id", "n_bytes", "n_tokens")
