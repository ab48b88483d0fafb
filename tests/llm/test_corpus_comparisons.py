"""Source divergence, token alignment and exact search against plain versions, on small rows made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dirlens.llm import divergence, exact_search, token_links
from dirlens.llm.tokens import library_tokenizer, read_file

WORDS = ["the", "Und", "été", "x", "日本", "a-b", "it's", "fox", "12"]


def texts() -> list[tuple]:
    made = random.Random(1)
    rows = [(" ".join(made.choices(WORDS, range(9, 0, -1), k=made.randint(0, 40))), made.choice(["en", "de"]), made.choice("abc")) for _ in range(60)]
    odd = [(None, "en", "a"), ("", None, None), ("the fox", None, "a"), ("the", "en", None), (" 12 !", "fr", "a"), (None, "fr", "b"), ("x " * 50_000, "en", "a")]
    return [(i, *r, "kept") for i, r in enumerate([*rows, *odd, rows[0], rows[0]])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), "doc_id long, text string, lang string, source string, n string").repartition(3).persist()


def plain_divergence(top: int) -> set[tuple]:
    counts, in_docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in texts():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        own = {s: c for (of, s), c in counts.items() if of == lang}

        def share(count: Counter) -> dict[str, int]:
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in own if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", t, -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])}
    return out


@pytest.mark.parametrize("top", [200, 2])
def test_source_divergence_equals_sums_over_all_terms(docs, top, monkeypatch):
    monkeypatch.setattr(divergence, "MERGED_ROWS", 3)
    found = [tuple(r) for r in divergence.source_divergence(docs, top_terms=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(top)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    assert divergence.shares(np.array([10**13]), 10**14, 7).tolist() == [1 + 10**9 * (10**13 + 1) // (10**14 + 7)]


ODD_TEXTS = [
    (1, "Hello  world, it's 12 o'clock"), (2, None), (3, ""), (4, " "), (5, "a "), (6, "▁ is changed"), (7, "<|endoftext|> </s> <0x41>"),
    (8, "日本 été\r\n\t\x00 x　y"), (9, "word " * 30_000), (10, "Hello  world"), (10, "Hello  world"), (None, "x" * 5000),
]


def plain_links(files: tuple[str, str]) -> list[tuple]:
    library, model = library_tokenizer(read_file(files[0]), plain=True), token_links.piece_processor(read_file(files[1]))
    known, sizes = token_links.piece_bytes(read_file(files[1])), token_links.id_sizes(read_file(files[0]))
    rows, totals = [], Counter()
    for doc_id, text in ODD_TEXTS:
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if b"".join(known[i] for i in b) != (" " + (text or "")).encode():
            a = b = []
        ends = [np.cumsum([0, *(size[i] for i in ids)]).tolist() for ids, size in ((a, sizes), (b, [len(k) for k in known]))]
        links, groups, i, j = [], [[[], []]], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            stop_a, stop_b = ends[0][i + 1], ends[1][j + 1]
            if stop_a <= stop_b:
                groups[-1][0].append(a[i])
                i += 1
            if stop_b <= stop_a:
                groups[-1][1].append(b[j])
                j += 1
            if stop_a == stop_b:
                groups.append([[], []])
        totals.update(links)
        rows.append((doc_id, a, b, groups[:-1], links))
    best = {b: max(n for (_, other), n in totals.items() if other == b) for _, b in totals}
    return [
        (doc_id, len(a), len(b), len(groups), len(links), sum(totals[x] == best[x[1]] for x in links), sum(totals[x] for x in links),
         ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
        for doc_id, a, b, groups, links in rows
    ]


@pytest.mark.parametrize("size", [2 << 20, 10])
def test_token_links_equal_a_walk_over_both_lists(spark, size, monkeypatch):
    monkeypatch.setattr(token_links, "ALIGNED_BYTES", size)
    files = tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    frame = spark.createDataFrame([(i, t, "kept", 0) for i, t in ODD_TEXTS], "doc_id long, text string, piece string, N_A int").repartition(2)
    found = token_links.link_tokens(frame, *files, keep=["doc_id", "piece"])
    assert found.columns == ["doc_id", "piece", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    rows = [tuple(r) for r in found.drop("piece").collect()]
    assert sorted(rows, key=str) == sorted(plain_links(files), key=str)
    assert token_links.link_tokens(frame.limit(0), *files).count() == 0


def vectors() -> list[tuple]:
    made = np.random.default_rng(3)
    rows = [(i, made.integers(-9, 9, 6).astype(float).tolist()) for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(300, 500)]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [], [1.0, 2.0], [3e5, -7e5, 0.1, 0.0, 1.0, 2.0]]
    return [*rows, *((500 + i, v) for i, v in enumerate(odd)), (None, [1.0] * 6), rows[7], (600, [5.0, 5.0])]


@pytest.mark.parametrize("tile", [(1024, 4096), (3, 16)])
def test_exact_search_equals_all_products(spark, tile, monkeypatch):
    monkeypatch.setattr(exact_search, "TILE", tile)
    monkeypatch.setattr(exact_search, "BLOCK", 20)
    rows = vectors()
    usable = [
        (i, [int(np.floor(x * 1024)) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and np.isfinite(x) and abs(x) < 1e9 for x in v)
    ]
    expected = []
    for i, v in dict(usable).items():
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in usable if j != i and len(w) == len(v))
            expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:10])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = exact_search.nearest_vectors(frame.where("vec_id % 10 = 0"), frame)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert exact_search.nearest_vectors(frame.limit(0), frame).count() == 0
    assert exact_search.nearest_vectors(frame, frame.limit(0)).count() == 0
