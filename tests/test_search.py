"""The word index and searches in it against scores computed tool by tool."""

from __future__ import annotations

import math
import re
from collections import Counter

from dirlens.operators import search as S

SCHEMA = "url string, name string, description string, full_description string, features array<string>"
# Made-up tools; one has no text at all.
TOOLS = [
    ("u1", "Quill", "Writes drafts, fast.", None, ["Drafts", "Outlines"]),
    ("u2", "QUILL-2", "writes", "Émile writes café reviews", None),
    ("u3", "Lens", None, "Finds photos and drafts", []),
    ("u4", None, None, None, None),
    ("u5", "Lens", None, "finds photos; drafts and", []),
]


def weights() -> dict[tuple[str, str], tuple[int, float]]:
    counts = {url: Counter(re.findall(r"[^\W_]+", " ".join([*(t or "" for t in texts), *(features or [])]).lower())) for url, *texts, features in TOOLS}
    having, mean = Counter(w for c in counts.values() for w in c), sum(c.total() for c in counts.values()) / len(TOOLS)
    return {
        (w, url): (n, math.log(1 + (len(TOOLS) - having[w] + 0.5) / (having[w] + 0.5)) * n * 2.2 / (n + 0.3 + 0.9 * c.total() / mean))
        for url, c in counts.items() for w, n in c.items()
    }


def test_index_and_searches(spark, tmp_path):
    want = weights()
    S.write_index(S.word_index(spark.createDataFrame(TOOLS, SCHEMA)), f"{tmp_path}/index")
    rows = spark.read.parquet(f"{tmp_path}/index").collect()
    assert len(rows) == len(want)
    for r in rows:
        n, weight = want[r["word"], r["url"]]
        assert r["count"] == n and math.isclose(r["weight"], weight, rel_tol=1e-9)
    for query in ("drafts", "Drafts, WRITES!", "writes drafts writes", "café lens", "unknown", "", "?!"):
        words = set(re.findall(r"[^\W_]+", query.lower()))
        scores = Counter()
        for (word, url), (_, weight) in want.items():
            if word in words:
                scores[url] += weight
        found = [(r["url"], r["score"]) for r in S.search(spark, f"{tmp_path}/index", query).collect()]
        assert [u for u, _ in found] == [u for u, s in sorted(scores.items(), key=lambda x: (-round(x[1], 12), x[0]))]
        assert all(math.isclose(s, scores[u]) for u, s in found)


def test_a_search_pushes_its_words_to_the_scan(spark, tmp_path, capsys):
    S.write_index(S.word_index(spark.createDataFrame(TOOLS, SCHEMA)), f"{tmp_path}/index")
    S.search(spark, f"{tmp_path}/index", "Drafts photos").explain()
    assert "In(word, [drafts,photos])" in capsys.readouterr().out


def test_an_empty_catalog_has_an_empty_index(spark, tmp_path):
    S.write_index(S.word_index(spark.createDataFrame([], SCHEMA)), f"{tmp_path}/index")
    assert S.search(spark, f"{tmp_path}/index", "drafts").count() == 0
