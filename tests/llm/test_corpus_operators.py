"""Corpus operators against plain versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from dirlens.llm import decontaminate, fingerprints, fm_index, language_id, prefix_counts, quality, simhash, slot_shards, substrings, token_codec, token_files
from dirlens.llm.columns import BETWEEN_SPACES, remove_words, utf8
from dirlens.llm.tokens import library_tokenizer, rank_encoding, read_file

VOCABULARY = [f"w{i}" for i in range(40)]
SCHEMA = "doc_id long, text string, lang string, score string, n_tokens string, simhash string"


def words_of(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


PASSAGE = words_of(1, 30)


def rows() -> list[tuple]:
    """Repeated rows and ids, nulls, empty and very long texts, copies and shared passages."""
    texts = {
        0: " ".join(words_of(2, 60)), 1: " ".join(words_of(3, 20) + PASSAGE), 2: "\n".join(PASSAGE + words_of(4, 25)), 3: None, 4: "", 5: " \t\n",
        6: " ".join(words_of(2, 60)), 7: "W1 w2", 8: "é ü ß 日本 <|endoftext|> it's  12", 9: " ".join(words_of(5, 30_000)), 10: "12 !? 3",
        11: " ".join(words_of(3, 20) + words_of(6, 1) + PASSAGE),
    }
    made = [(i, t) for i, t in texts.items()] + [(0, texts[0]), (1, "another text with the same id"), (None, " ".join(PASSAGE))]
    return [(i, t, "xx", "kept", "kept", "kept") for i, t in made]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def key(row) -> tuple:
    return tuple("" if x is None else str(x) for x in row)


def same(frame, expected: list[tuple]) -> None:
    assert sorted(map(tuple, frame.collect()), key=key) == sorted(expected, key=key)


def test_suffix_array_and_search_equal_plain_search():
    for seed in range(20):
        made = np.random.default_rng(seed)
        symbols = made.integers(1, 4, made.integers(1, 200))
        text = [*symbols.tolist(), 0]
        assert fm_index.suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        index = fm_index.FMIndex(symbols, 4)
        patterns = made.integers(1, 4, (15, 3))
        low, high = index.search(patterns)
        for pattern, a, b in zip(patterns.tolist(), low, high, strict=True):
            found = sorted(index.locate(np.arange(a, max(a, b))).tolist())
            assert found == [i for i in range(len(symbols)) if text[i : i + 3] == pattern]


def test_languages_are_learned_and_odd_texts_have_none(spark, docs, none):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("la", None)], "text string, lang string")
    profiles = language_id.learn_profiles(known)
    assert set(profiles) == {"en", "de"}
    new = spark.createDataFrame([(1, "the hat"), (2, "und der Hut"), (3, None), (4, " 12!")], "doc_id long, text string")
    same(language_id.identify_languages(new, profiles).select("doc_id", "lang_pred"), [(1, "en"), (2, "de"), (3, "und"), (4, "und")])
    found = language_id.identify_languages(docs, profiles)
    assert found.count() == len(rows()) and found.where("score < 0 or score > 1").count() == 0 and dict(found.dtypes)["score"] == "double"
    assert language_id.learn_profiles(none) == {} and language_id.identify_languages(none, {}).count() == 0
    assert language_id.identify_languages(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_gram_counts_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(words_of(7, 400)) + " éé"
    whole = language_id.grams(text)
    monkeypatch.setattr(language_id, "BLOCK", 37)
    assert all((a == b).all() for a, b in zip(whole, language_id.grams(text), strict=True))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [16 << 20, 1])
def test_benchmark_passages_equal_a_search_at_every_word(spark, docs, none, block):
    items = [("a", " ".join(PASSAGE[5:17])), ("b", "W1, w2!"), ("c", None), ("d", ""), ("b", " ".join(PASSAGE[:10])), ("e", "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        own = plain_words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(name)
    expected = []
    for doc_id, text, *_ in rows():
        own, hit, names = plain_words(text), set(), set()
        for size in set(map(len, windows)):
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= found
        expected.append((doc_id, len(own), sorted(hit), sorted(names)))
    found = decontaminate.mark_passages(docs, benchmark, block_bytes=block)
    assert found.columns[:6] == docs.columns
    same(found.select("doc_id", "n_words", "hit_words", "hit_items"), expected)
    assert decontaminate.mark_passages(none, benchmark).count() == 0
    assert decontaminate.mark_passages(docs, benchmark.limit(0)).where(F.size("hit_words") > 0).count() == 0


def test_fingerprints_follow_the_next_document(spark, docs, none):
    order = sorted(rows(), key=lambda r: (-(2**63) if r[0] is None else r[0]), reverse=True)
    order = sorted(order, key=lambda r: (-(-(2**63) if r[0] is None else r[0]), r[1] or ""))
    expected = []
    for own, following in zip(order, [*order[1:], order[0]], strict=True):
        text, other = own[1] or "", following[1] or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + other[:n]
        expected.append((own[0], len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.digest(text.encode())))
    found = fingerprints.compare_with_edits(docs)
    same(found.select("doc_id", "n_chars", "edited_sha256", "fingerprint"), expected)
    assert found.where("near_edited not between 0 and 1 or near_next not between 0 and 1").count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0
    assert fingerprints.compare_with_edits(docs.where("doc_id = 9")).first()["near_next"] == 1
    a, b = fingerprints.digest(b"some text of a few words"), fingerprints.digest(b"some text of a few wards")
    assert fingerprints.likeness(a, a) == 1 > fingerprints.likeness(a, b) == fingerprints.likeness(b, a) > 0


def test_token_files_read_back_as_the_library_encodes(spark, docs, none, vocabulary, tmp_path):
    library = library_tokenizer(read_file(vocabulary))
    token_files.write_token_files(docs, vocabulary, str(tmp_path / "ids"), end_id=2)
    start, expected = 0, []
    for doc_id, text, *_ in sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    same(token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "ids"))), expected)
    token_files.write_token_files(none, vocabulary, str(tmp_path / "none"), end_id=2)
    assert token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0


def plain_fingerprint(text: str | None) -> int:
    own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_all_pairs(docs, none):
    made = [(r[0], plain_fingerprint(r[1])) for r in rows()]
    groups = [{i} for i in range(len(made))]
    for i in range(len(made)):
        for j in range(i):
            if (made[i][1] ^ made[j][1]).bit_count() <= 4:
                union = groups[i] | groups[j]
                for k in union:
                    groups[k] = union
    expected = [(d, f - (1 << 64) if f >> 63 else f, min(made[k][0] for k in g if made[k][0] is not None) if any(made[k][0] is not None for k in g) else None) for (d, f), g in zip(made, groups, strict=True)]
    same(simhash.near_duplicates(docs).select("doc_id", "simhash", "component_id"), expected)
    kept = simhash.keep_one_of_each(docs)
    assert kept.count() == len({min(g) for g in groups}) and kept.columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(4)
    made = random.Random(3)
    for _ in range(3000):
        difference = sum(1 << bit for bit in made.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


def test_links_of_large_buckets_and_long_chains(spark, monkeypatch):
    """A chain of values one bit apart, compared in blocks of eight, is one component."""
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [(1 << i) - 1 for i in range(60)] + [-1 << 40]
    frame = spark.createDataFrame([(v,) for v in values], "simhash long")
    parts = simhash.connected_components(simhash.link_fingerprints(frame, 1))
    assert {r["component"] for r in parts.collect()} == {0} and parts.count() == 60


def plain_repeats(rows: list[tuple]) -> list[tuple]:
    split = lambda text: (text or "").encode().split()
    first: dict[tuple, int] = {}
    place = lambda doc_id: 2**63 - 1 if doc_id is None else doc_id
    for doc_id, text, *_ in rows:
        own = split(text)
        for i in range(len(own) - 12):
            window = tuple(own[i : i + 13])
            first[window] = min(first.get(window, 2**63), place(doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        own = split(text)
        gone = sorted({i + k for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < place(doc_id) for k in range(13)})
        expected.append((doc_id, len(own), gone, hashlib.sha256(b" ".join(w for i, w in enumerate(own) if i not in set(gone))).hexdigest()))
    return expected


def test_repeated_passages_equal_a_search_at_every_word(docs, none):
    expected = plain_repeats(rows())
    marked = substrings.mark_repeats(docs)
    same(substrings.kept_digests(marked).select("doc_id", "n_words", "removed_words", "kept_sha256"), expected)
    assert sum(len(e[2]) for e in expected) > 100 and substrings.mark_repeats(none).count() == 0


def test_runs_of_one_word_are_found_without_meeting_in_one_shard(spark, monkeypatch):
    """Texts made up for the test: each has a run of the same word, of its own length."""
    texts = [(i, " ".join([*words_of(i, i % 7), *["0"] * (12 + i), *words_of(i + 100, i % 5), *["1"] * (i % 30)])) for i in range(80, 0, -1)]
    texts += [(None, "0 " * 40), (None, "1 " * 14), (2, "0 " * 50), (1, "0 " * 12), (81, "2 " * 30)]
    made, frames, map_pieces = spark.createDataFrame(texts, "doc_id long, text string"), [], substrings.map_pieces
    monkeypatch.setattr(substrings, "SHARD_WORDS", 640)
    monkeypatch.setattr(substrings, "map_pieces", lambda *a, **k: frames.append(map_pieces(*a, **k)) or frames[-1])
    found = substrings.kept_digests(substrings.mark_repeats(made))
    same(found.select("doc_id", "n_words", "removed_words", "kept_sha256"), plain_repeats(texts))
    sent: dict[int, int] = {}
    for row in frames[-1].where("length(known) = 0").collect():
        sent[row["shard"]] = sent.get(row["shard"], 0) + int(substrings.unsqueeze(row["sizes"], "<u4").sum())
    assert max(sent.values()) < sum(t.split().count("0") for _, t in texts) // 4


def test_removing_words_leaves_the_rest_as_it_was(spark):
    made = spark.createDataFrame([("a  b\nc d", [1, 2]), ("a b", [0, 1]), (None, None), ("x y", [])], "text string, places array<int>")
    same(remove_words(made, "places", BETWEEN_SPACES).select("text"), [("a   d",), ("",), (None,), ("x y",)])


def test_codec_gives_the_librarys_ids_and_the_texts_bytes(docs, none, ranks):
    encoding = rank_encoding(read_file(ranks))
    coded = token_codec.decode_texts(token_codec.encode_texts(docs, ranks), ranks)
    same(coded.select("doc_id", "token_ids", "decoded"), [(r[0], encoding.encode_ordinary(r[1] or ""), bytearray((r[1] or "").encode())) for r in rows()])
    assert token_codec.codec_digests(none, ranks).count() == 0
    text = rows()[8][1] * 40 + "   x"
    assert "".join(token_codec.parts(text, 7)) == text
    assert [i for part in token_codec.parts(text, 7) for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_shards_are_near_equal_and_growth_moves_rows_to_the_new_one_only(spark, docs, none, tmp_path):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text")).union(docs.select("doc_id", "text"))
    slotted = slot_shards.with_slots(many)
    sizes = slot_shards.slot_sizes(slotted)
    slot_shards.save_map(slot_shards.first_map(sizes, 4), str(tmp_path / "map"))
    first = slot_shards.load_map(spark, str(tmp_path / "map"))
    slot_shards.save_map(slot_shards.grown_map(first, sizes, 4), str(tmp_path / "map"))
    placed = slot_shards.assign_shards(slotted, slot_shards.load_map(spark, str(tmp_path / "map"), 1)).collect()
    loads = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(4)]
    assert len(placed) == 5000 + len(rows()) and max(loads) - min(loads) <= sizes.agg(F.max("bytes")).first()[0]
    assert all(sorted(r["slot"] for r in placed if r["shard"] == s) == list(range(sum(r["shard"] == s for r in placed))) for s in range(4))
    moves = first.alias("a").join(slot_shards.load_map(spark, str(tmp_path / "map")).alias("b"), "virtual_slot").where("a.shard <> b.shard")
    assert {r[0] for r in moves.select("b.shard").collect()} == {4}
    assert slot_shards.assign_shards(slot_shards.with_slots(none), first).count() == 0


def test_quality_network_learns_from_labels(spark, docs, none):
    """Texts made up for the test: words, or the same with symbols behind each."""
    texts = [(i, (" " if i % 2 else "%% ").join(words_of(i, 5 + i % 90))) for i in range(400)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    labels = made.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    network = quality.learn_quality(made, labels.where("doc_id < 300"))
    scored = quality.score_quality(made.where("doc_id >= 300"), network, threshold=0.5)
    assert scored.where("predicted = doc_id % 2").count() >= 97
    odd = quality.score_quality(docs, network)
    assert odd.count() == len(rows()) and odd.where("score is null or score not between 0 and 1").count() == 0
    assert quality.score_quality(none, quality.learn_quality(none, labels)).count() == 0


def test_quality_is_learned_from_all_of_a_long_text(spark, monkeypatch):
    """Texts made up for the test: a long one has one marked chunk, away from its ends."""
    marked = "plain " * 3000 + "%%%% " + "plain " * 3000
    made = spark.createDataFrame([(1, marked, 1), (2, "plain " * 6000, 0), (3, None, 1)], "doc_id long, text string, quality int")
    seen = []
    monkeypatch.setattr(quality, "train", lambda texts, labels: seen.append((texts, labels.tolist())))
    for limit in (quality.SAMPLE_BYTES, 1):
        monkeypatch.setattr(quality, "SAMPLE_BYTES", limit)
        quality.learn_quality(made.select("doc_id", "text"), made.select("doc_id", "quality"))
        texts = dict(zip(seen[-1][1], seen[-1][0], strict=True))
        whole = {label: np.append(x[:-1, : quality.STEP].ravel(), x[-1]) % 256 for label, x in texts.items()}
        assert {label: bytes(x.astype(np.uint8)).rstrip(b"\0").decode() for label, x in whole.items()} == {1: marked, 0: "plain " * 6000}


def test_a_texts_score_does_not_depend_on_its_neighbours():
    """Filters and texts are random, made up for the test."""
    draw = np.random.default_rng(3)
    shape = (quality.WIDTH, quality.SYMBOLS, quality.FILTERS)
    network = quality.Network(draw.normal(size=shape).astype(np.float32), np.zeros(quality.FILTERS, np.float32), draw.normal(size=quality.FILTERS).astype(np.float32), 0.0)
    texts = ["", "a", "b c", "", *(" ".join(words_of(i, i * 3)) for i in range(60)), "x" * 128, "y" * 256, "", ""]
    together = network.score(*utf8(pa.array(texts)))
    assert together.tolist() == [network.score(*utf8(pa.array([t])))[0] for t in texts]
    assert together[::-1].tolist() == network.score(*utf8(pa.array(texts[::-1]))).tolist()


def test_token_counts_hold_at_every_prefix(docs, none, vocabulary):
    library = library_tokenizer(read_file(vocabulary))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    found = prefix_counts.count_tokens(docs, vocabulary, limit=6)
    same(found.select("doc_id", "n_bytes", "n_tokens", "over_limit"), [(r[0], len((r[1] or "").encode()), count(r[1] or ""), count(r[1] or "") > 6) for r in rows()])
    for row in found.where("length(text) < 400").collect():
        text = row["text"] or ""
        longest = max((k for k in range(len(text) + 1) if count(text[:k]) <= 6), default=0)
        assert row["limit_bytes"] == len(text[:longest].encode())
    assert prefix_counts.count_tokens(none, vocabulary, limit=6).count() == 0
