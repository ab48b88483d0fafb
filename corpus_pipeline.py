"""Turn raw documents into token ids for language-model training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns what it keeps. ``run`` writes every
stage's result as Parquet and reads it again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirlens.llm import decontaminate, language_id, simhash, substrings, token_codec
from dirlens.llm.columns import BETWEEN_SPACES, LETTERS_DIGITS, remove_words
from dirlens.llm.queries import RANK_FILE, table, tokenizer_file
from dirlens.session import work_dir


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no language: null, or without a letter.

    Profiles come from the documents that state a language. Texts with a letter stay even if
    they are identified as ``und``: without any profile, or where documents state that.
    """
    profiles = language_id.learn_profiles(docs)
    has_language = (F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}")
    return _apart(docs, lambda inner: language_id.identify_languages(inner, profiles).where(has_language))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return _apart(docs, simhash.keep_one_of_each)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that a document with a smaller doc_id has too."""
    return _apart(docs, lambda inner: _cut(substrings.mark_repeats(inner), "removed_words", BETWEEN_SPACES))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of benchmark items."""
    items = table(spark, folder, "benchmark").select("item_id", "text")
    return _apart(docs, lambda inner: _cut(decontaminate.mark_passages(inner, items), "hit_words", LETTERS_DIGITS))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text; ``token_ids`` takes the place of ``text``."""
    return token_codec.encode_texts(docs, tokenizer_file(RANK_FILE), keep=[c for c in docs.columns if c != "text"])


def _apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to ``docs``, whose other columns keep their values even if operators add such names."""
    used = ("doc_id", "text", "lang", "n_chars")
    inner = [c if c in used else f"other_{i}" for i, c in enumerate(docs.columns)]
    changed = change(docs.toDF(*inner))
    return changed.select(*inner).toDF(*docs.columns)


def _cut(marked: DataFrame, places: str, is_word: np.ndarray) -> DataFrame:
    left = remove_words(marked, places, is_word)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in left.columns else left


STAGES = [
    ("language", with_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, work = table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
