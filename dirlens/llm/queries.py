"""The corpus operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirlens.llm import (
    decontaminate, divergence, exact_search, fingerprints, language_id, prefix_counts, quality, simhash, slot_shards, substrings,
    token_codec, token_files, token_links,
)
from dirlens.session import work_dir

#: Tokenizer files, in the folder that the environment variable TOKENIZER_DIR names.
LIBRARY_VOCABULARY = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language_id.in_fold("doc_id", 4, 2)
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), profiles, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version, with their likeness."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC files and return each document's place in them."""
    path = f"{work_dir(spark, 'token-files')}/orc"
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file(LIBRARY_VOCABULARY), path, end_id=2)
    return token_files.token_index(token_files.read_token_files(spark, path))


def document_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by a rank file, decode it again, and return digests of both."""
    return token_codec.codec_digests(table(spark, folder, "documents"), tokenizer_file(RANK_FILE))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes by a stored map of virtual slots."""
    slotted = slot_shards.with_slots(table(spark, folder, "documents"))
    path = f"{work_dir(spark, 'slot-map')}/map"
    slot_shards.save_map(slot_shards.first_map(slot_shards.slot_sizes(slotted), shards=8), path)
    placed = slot_shards.assign_shards(slotted, slot_shards.load_map(spark, path))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by a network fitted to four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = language_id.in_fold("doc_id", 5, 0)
    network = quality.learn_quality(docs, table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, network, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of every document, and whether it exceeds 1,024 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = prefix_counts.count_tokens(docs, tokenizer_file(LIBRARY_VOCABULARY), limit=1024, keep=["doc_id"])
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit", "limit_bytes")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in four bits or fewer, over any number of links."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of every document that stand in a passage of ten words of a benchmark item."""
    benchmark = table(spark, folder, "benchmark").select("item_id", "text")
    found = decontaminate.mark_passages(table(spark, folder, "documents").select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages of 13 words that an earlier document has, and digest the rest."""
    marked = substrings.mark_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    found = substrings.kept_digests(marked)
    return found.select("doc_id", "n_words", F.size("removed_words").cast("long").alias("n_removed"), "kept_sha256")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from each other, and which terms set each source apart."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two vocabularies in every document and rate their links by how common they are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = token_links.link_tokens(docs, tokenizer_file(LIBRARY_VOCABULARY), tokenizer_file(PIECE_MODEL), keep=["doc_id"], digests=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all vectors for every hundredth vec_id, by exact inner products."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return exact_search.nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)
