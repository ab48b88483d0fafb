"""Parse captured pages into element arrays, one row per page, with Arrow batches.

``parse_pages`` is the single Python stage of the pipeline. It runs as ``mapInArrow`` so
pages move between the JVM and Python in columnar batches, and it keeps every input
column except ``html``. Each output row holds:

    text      binary: the page's text nodes concatenated in document order, as UTF-8
              (see ``html_tree``); ``ts``/``te`` of an element are byte offsets into it
    elements  array<struct> in document order; element i has node_id i
    parse_error  why a page couldn't be parsed, else null; such a page has no text and no elements,
              so that one page never ends a job

Filter and project captures before calling it: Parquet pushdown does not reach through a
Python stage, and parsing is the most expensive step of every job.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirlens.session import ship_package
from dirlens.sources.html_tree import parse_raw, start_patterns

ELEMENT_TYPE = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("end_id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("prev_id", T.IntegerType()),
        T.StructField("next_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ts", T.IntegerType()),
        T.StructField("te", T.IntegerType()),
        T.StructField("abs_url", T.StringType()),
    ]
)

_ARROW_ELEMENTS = pa.list_(
    pa.struct(
        [
            ("node_id", pa.int32()),
            ("end_id", pa.int32()),
            ("parent_id", pa.int32()),
            ("prev_id", pa.int32()),
            ("next_id", pa.int32()),
            ("depth", pa.int32()),
            ("tag", pa.string()),
            ("attrs", pa.map_(pa.string(), pa.string())),
            ("ts", pa.int32()),
            ("te", pa.int32()),
            ("abs_url", pa.string()),
        ]
    )
)


def _element_lists(pages: list[tuple[list, list]]) -> pa.Array:
    """The element arrays of a batch of pages, built column by column.

    ``pages`` holds ``(raw, abs_urls)`` per page (see ``html_tree.parse_raw``). Building
    each struct field as one flat array, with list and map offsets, avoids creating a
    Python object per element and per attribute.
    """
    names = ("node_id", "end_id", "parent_id", "prev_id", "next_id", "depth", "tag", "attrs", "ts", "te")
    cols = {name: [] for name in names}
    abs_url = []
    list_offsets = [0]
    for raw, urls in pages:
        if raw:
            for name, column in zip(names, zip(*raw)):
                cols[name].extend(column)
        abs_url.extend(urls)
        list_offsets.append(len(abs_url))
    keys, values, map_offsets = [], [], [0]
    for attrs in cols["attrs"]:
        keys.extend(attrs)
        values.extend(attrs.values())
        map_offsets.append(len(keys))
    struct_type = _ARROW_ELEMENTS.value_type
    arrays = []
    for field in struct_type:
        if field.name == "attrs":
            arrays.append(
                pa.MapArray.from_arrays(
                    pa.array(map_offsets, pa.int32()), pa.array(keys, pa.string()), pa.array(values, pa.string())
                )
            )
        elif field.name == "abs_url":
            arrays.append(pa.array(abs_url, pa.string()))
        else:
            arrays.append(pa.array(cols[field.name], field.type))
    structs = pa.StructArray.from_arrays(arrays, fields=list(struct_type))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), structs)


# Parsed pages go back to Spark whenever their HTML comes to this many characters. An element
# takes many times its HTML while it is a Python object, so this bounds a worker's memory.
OUTPUT_CHARS = 1 << 20


def _parse_batches(batches, keep: list[str]):
    for batch in batches:
        # One page's HTML at a time becomes a Python string, however many pages a batch holds.
        htmls = (html.as_py() for html in batch.column("html"))
        urls = batch.column("url").to_pylist()
        finals = (
            batch.column("final_url").to_pylist()
            if "final_url" in batch.schema.names
            else [None] * batch.num_rows
        )
        texts, errors, pages, size, start = [], [], [], 0, 0
        for end, (html, url, final) in enumerate(zip(htmls, urls, finals), 1):
            error = None
            try:
                text, raw, abs_urls = parse_raw(html, url, final)
            except Exception as reason:
                text, raw, abs_urls, error = b"", [], [], f"{type(reason).__name__}: {reason}"[:500]
            texts.append(text)
            errors.append(error)
            pages.append((raw, abs_urls))
            size += len(html or "")
            if size >= OUTPUT_CHARS or end == batch.num_rows:
                arrays = [batch.column(name).slice(start, end - start) for name in keep]
                arrays.append(pa.array(texts, pa.binary()))
                arrays.append(_element_lists(pages))
                arrays.append(pa.array(errors, pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=keep + ["text", "elements", "parse_error"])
                texts, errors, pages, size, start = [], [], [], 0, end


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``pages`` (needs ``url`` and ``html``; ``final_url`` is used when present)."""
    ship_package(pages.sparkSession)
    keep = [f.name for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(
        [f for f in pages.schema.fields if f.name != "html"]
        + [T.StructField("text", T.BinaryType()), T.StructField("elements", T.ArrayType(ELEMENT_TYPE)), T.StructField("parse_error", T.StringType())]
    )
    return pages.mapInArrow(lambda it: _parse_batches(it, keep), schema)


def _patterns_or_none(html: str) -> list[str]:
    try:
        return start_patterns(html)
    except Exception:  # a page that can't be read has no patterns, and never ends a job
        return []


def page_patterns(pages: DataFrame) -> DataFrame:
    """``pages`` with ``patterns``, the distinct start tags and classes of each page, in place of ``html``."""
    ship_package(pages.sparkSession)
    keep = [f for f in pages.schema.fields if f.name != "html"]

    def read(batches):
        for batch in batches:
            patterns = pa.array(map(_patterns_or_none, batch.column("html").to_pylist()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), patterns], names=[*(f.name for f in keep), "patterns"])

    return pages.mapInArrow(read, T.StructType([*keep, T.StructField("patterns", T.ArrayType(T.StringType()))]))


ELEMENT_COLUMNS = ["node_id", "end_id", "parent_id", "prev_id", "next_id", "depth", "tag", "attrs", "abs_url"]


def page_elements(parsed: DataFrame) -> DataFrame:
    """The element table: one row per element, with its own text content.

    Each element's text is cut out of its page's text inside the page row, before the
    array is exploded, so the page text is never copied onto every element row and no
    join back to the pages is needed.
    """
    text = F.col("text")
    with_text = F.transform(
        F.col("elements"),
        lambda e: F.struct(
            *[e[c].alias(c) for c in ELEMENT_COLUMNS],
            F.substring(text, e["ts"] + 1, e["te"] - e["ts"]).cast("string").alias("text"),
        ),
    )
    return parsed.select("page_id", "url", F.inline(with_text))
