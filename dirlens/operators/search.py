"""A word index of the catalog, and searches that read little more than their own words' rows of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirlens.operators.alternatives import split_words, tool_words

#: Bytes of a row group. The index is sorted by word, so a search skips all groups without its words.
ROW_GROUP_BYTES = 1 << 20


def word_index(catalog: DataFrame) -> DataFrame:
    """``word, url, count, weight`` for every tool and distinct word of its texts.

    The weight (BM25) grows with the word's count in the tool, less for each further one, and
    is higher for words that few tools have and for tools with short texts.
    """
    words = tool_words(catalog).checkpoint()
    tools = catalog.count()
    lengths = words.groupBy("url").agg(F.sum("n").alias("length"))
    total = words.agg(F.sum("n")).first()[0] or 0
    having = words.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log1p((F.lit(tools) - F.col("having") + 0.5) / (F.col("having") + 0.5))
    relative_length: Column = F.col("length") * F.lit(tools) / F.lit(max(total, 1))
    weight = rarity * F.col("n") * 2.2 / (F.col("n") + 0.3 + 0.9 * relative_length)
    return words.join(lengths, "url").join(having, "word").select("word", "url", F.col("n").alias("count"), weight.alias("weight"))


def write_index(index: DataFrame, path: str) -> None:
    """Store the index sorted by word; a word of very many tools is spread over several files."""
    index.orderBy("word", "url").write.option("parquet.block.size", ROW_GROUP_BYTES).mode("overwrite").parquet(path)


def search(spark: SparkSession, path: str, query: str) -> DataFrame:
    """``url, score`` of the tools with any word of ``query`` in the stored index, best first.

    The query is split like the tools' texts, so case, word order, repeats and punctuation change nothing.
    """
    words = spark.range(1).select(F.array_distinct(split_words(F.lit(query)))).first()[0]
    found = spark.read.parquet(path).filter(F.col("word").isin(words))
    return found.groupBy("url").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "url")
