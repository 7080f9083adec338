"""The corpus stages on a few made-up documents."""

import os

import pytest

import corpus_pipeline
from layerflow.storage import scratch_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def prose(start: int, count: int = 60) -> str:
    return " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100 % 6]}" for i in range(start, start + count))


def test_each_stage_takes_effect(spark):
    folder = scratch_dir(spark, "test-corpus")
    secret = "password=" + "0a1b2c3d4e"  # made up for this test
    rows = [
        (1, prose(0), "en"), (2, prose(0) + " end", "en"), (3, "12 34 !?", "en"), (4, None, None), (5, prose(100) + f"\n{secret} ok", None),
        (6, prose(200) + "\n" + prose(400, 30), "en"), (7, prose(300), "en"), (7, prose(300), "en"),
    ]
    docs = spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(400, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left == [[1, 2, 5, 6, 7, 7], [1, 5, 6, 7], [1, 5, 7], [1, 5, 7]]
    cleaned = docs.where("doc_id = 5").first()
    assert secret not in cleaned.text and cleaned.text.endswith(" ok") and cleaned.n_chars == len(cleaned.text)
    encoded = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in encoded.collect()) == [1, 5, 7] and encoded.where("n_tokens = size(ids)").count() == 3


def test_texts_that_python_changed_are_stored_by_their_stage(spark):
    """A plan with the Python step in it would run with the large batches of whoever reads it."""
    docs = spark.createDataFrame([(1, prose(0))], "doc_id long, text string")
    for stage in (corpus_pipeline.without_secrets, corpus_pipeline.token_ids):
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
        assert "FileScan parquet" in plan and "MapInArrow" not in plan
