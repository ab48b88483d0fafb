"""The parser holds only a few pages as Python objects, however many a batch brings."""

from __future__ import annotations

import pyarrow as pa

from dirlens.sources.pages import _parse_batches


def test_parsed_pages_leave_in_small_pieces():
    page = "<p>" + "word " * 20_000  # 100,003 characters
    urls = [f"https://tooldex.example/tool/{i}" for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"url": urls, "html": [page] * 40})
    pieces = list(_parse_batches([batch], ["url"]))
    assert max(piece.num_rows for piece in pieces) <= 11
    assert [url for piece in pieces for url in piece.column("url").to_pylist()] == urls
    assert {text for piece in pieces for text in piece.column("text").to_pylist()} == {page[3:].encode()}
