"""Token ids in ORC files: run-length encoded stripes with row indexes and Bloom filters on document ids."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirlens.llm.columns import add_columns, utf8
from dirlens.llm.tokens import library_ids, read_file

#: Each stripe can be read on its own; each 10,000 rows of it have minimum, maximum and Bloom filter.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, text: str = "text") -> None:
    """Encode every text and write ``part, doc_id, before, ids`` as ORC in ascending doc_id order.

    ``ids`` are the tokenizers library's ids of the whole text, without added special tokens,
    and ``end_id``. Null and empty texts have the end id alone. Rows are dealt out by ranges
    of doc_id, null first; rows with the same doc_id are ordered by their text. ``part``
    numbers the ranges and ``before`` counts the ids ahead of the row in its part.
    """
    content = read_file(tokenizer)
    ordered = docs.select("doc_id", F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def make():
        encode, written = library_ids(content), 0

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            nonlocal written
            ids, starts = encode(*utf8(batch.column("text")))
            starts = starts + np.arange(len(starts))
            with_end = np.full(int(starts[-1]), end_id, np.int32)
            inner = np.ones(len(with_end), bool)
            inner[starts[1:] - 1] = False
            with_end[inner] = ids
            before = written + starts[:-1]
            written += len(with_end)
            return [pa.array(before), pa.ListArray.from_arrays(starts.astype(np.int32), with_end)]

        return work

    parted = ordered.withColumn("part", F.spark_partition_id())
    coded = add_columns(parted, "before long, ids array<int>", make, keep=["part", "doc_id"], piece_bytes=8 << 20)
    coded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files. A filter on doc_id skips stripes and row groups by their indexes."""
    return spark.read.orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Per document of token files: ``start`` (ids before it over all parts), ``n_tokens`` and ``ids_crc32``.

    The start of each part comes from one row per part.
    """

    def make():
        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            ids = batch.column("ids")
            flat, ends = np.ascontiguousarray(pc.list_flatten(ids).to_numpy(), "<u4"), np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            return [pa.array(np.diff(ends)), pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())]

        return work

    sized = add_columns(files, "n_tokens long, ids_crc32 long", make, "ids", keep=["part", "doc_id", "before"])
    parts = files.groupBy("part").agg(F.max(F.col("before") + F.size("ids")).alias("total"))
    starts = parts.select(
        F.col("part").alias("of_part"),
        F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"),
    )
    return sized.join(F.broadcast(starts), F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )

