"""Whole-table corpus queries against plain versions, on small tables made up here."""

from __future__ import annotations

import hashlib
import re
import zlib

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from dirlens.llm import fingerprints, language_id, queries, substrings
from tests.llm.test_corpus_operators import PASSAGE, plain_fingerprint, plain_repeats, plain_words, same, words_of

TEXTS = [
    (1, " ".join(words_of(1, 40) + PASSAGE)), (2, " ".join(PASSAGE + words_of(2, 30))), (3, None), (4, ""), (5, " ".join(words_of(1, 40) + PASSAGE)),
    (6, "É 日本 12!"), (7, "w1 " * 400), (8, " ".join(words_of(3, 9))),
]
ITEMS = [("b", " ".join(PASSAGE[3:20])), ("a", " ".join(PASSAGE[:12])), ("c", "w1 w1"), ("d", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_contamination_counts_and_digests(spark, folder):
    windows: dict[tuple, set] = {}
    for name, text in ITEMS:
        own = plain_words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(name)
    expected = []
    for doc_id, text in TEXTS:
        own, hit, names = plain_words(text), set(), set()
        for window, items in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= items
        expected.append((doc_id, len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    same(queries.document_contamination(spark, folder), expected)


def test_repeats_groups_and_shards(spark, folder):
    same(queries.document_repeats(spark, folder), [(d, n, len(gone), kept) for d, n, gone, kept in plain_repeats(TEXTS)])
    found = {r["doc_id"]: r for r in queries.document_near_duplicates(spark, folder).collect()}
    assert {d: r["fingerprint"] for d, r in found.items()} == {d: f"{plain_fingerprint(t):016x}" for d, t in TEXTS}
    assert found[5]["component_id"] == 1 and found[4]["component_id"] == 3
    shards = queries.document_shards(spark, folder).select("doc_id", "size", "text_crc32")
    same(shards, [(d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in TEXTS])


def test_shards_of_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_shards(spark, str(tmp_path)).count() == 0


def plain_digest(text: bytes) -> tuple[int, list[int]]:
    counts = [0] * 256
    for i in range(len(text) - 2):
        counts[int.from_bytes(text[i : i + 3]) * 2654435761 % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[i] for i in (63, 127, 191)]
    return min(255, round(8 * np.log2(1 + len(text)))), [sum(c > q for q in quartiles) for c in counts]


def test_digests_and_likeness_equal_plain_counts():
    digests = []
    for _, text in TEXTS:
        data = (text or "").encode()
        length, steps = plain_digest(data)
        own = fingerprints.digest(data)
        assert int(own[:2], 16) == length and fingerprints.codes(own).tolist() == steps
        digests.append((own, length, steps))
    for a, length_a, steps_a in digests:
        for b, length_b, steps_b in digests:
            far = sum({3: 6}.get(abs(x - y), abs(x - y)) for x, y in zip(steps_a, steps_b, strict=True)) + min(8, abs(length_a - length_b))
            assert fingerprints.likeness(a, b) == pytest.approx(max(0, 1 - far / (1.5 * 256 + 8)))


def test_profile_distance_sums_how_far_each_gram_is_from_its_place():
    profiles = {"x": np.array([5, 9, 2, 7], np.uint32), "y": np.array([7, 2], np.uint32)}
    made, ranked = language_id.Profiles(profiles), np.array([2, 5, 11], np.uint32)
    for name, known in zip(made.names, made.sorted, strict=True):
        places = {int(c): i for i, c in enumerate(profiles[name])}
        far = sum(abs(places[c] - i) if c in places else language_id.PROFILE for i, c in enumerate(ranked.tolist()))
        assert made.distance(ranked, known) == pytest.approx(far / (len(ranked) * language_id.PROFILE))


ODD = {"none": [], "null": [None], "empty": ["", ""], "short": ["a b", "c"], "spaces": [" \t ", "\n"], "one word": ["x" * 100_000], "wide": ["a　b c"], "copies": ["a b c", "a b c"]}


@pytest.mark.parametrize("texts", ODD.values(), ids=ODD)
def test_tables_without_a_long_text(spark, tmp_path, folder, texts):
    docs = spark.createDataFrame([(1, t, "en", 7, 8, "kept") for t in texts], "doc_id long, text string, lang string, _place int, _CRC int, _spans string")
    marked = substrings.mark_repeats(docs)
    assert marked.columns == [*docs.columns, "n_words", "removed_words"]
    same(marked, [(1, t, "en", 7, 8, "kept", len(re.findall(r"[^ \t-\r]+", t or "")), []) for t in texts])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len({t for t in texts if t and re.search(r"[^\W\d_]", t)})
