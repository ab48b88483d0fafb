"""The corpus pipeline keeps clean documents, drops or cuts the others, and leaves other columns alone."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import PASSAGE, words_of


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    texts = [(1, " ".join(words_of(11, 50) + PASSAGE)), (2, " ".join(words_of(11, 50) + PASSAGE)), (3, None), (4, " ".join([*words_of(12, 40), *PASSAGE, "End."])), (5, "12 34")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"lang": F.lit("en"), "n_chars": F.length("text").cast("long"), "score": F.lit("mine")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    item = " ".join(words_of(12, 12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns and kept.where("score <> 'mine'").count() == 0
    left = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert left == {1: texts[0][1], 4: " " + " ".join(words_of(12, 40)[12:]) + "  End."}
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.size("token_ids") > 0).count() == 2


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_with_a_letter_stay_when_no_language_is_stated(spark, tmp_path, lang):
    texts = [(1, "plain words", lang), (2, "12 é", lang), (3, "日本", lang), (4, None, lang), (5, "", lang), (6, "12 — 34!", lang)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_language(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == texts[:3]
