"""Exact search for the nearest vectors: matrix products of blocks of queries and shards of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.session import ship_package

#: Results for each query, and what components are multiplied by before they are rounded down.
TOP, SCALE = 10, 1024
#: Queries of a block, bytes of a packed shard, and rows of the corpus that one task compares with a block.
BLOCK, SHARD_BYTES, SLOT_ROWS = 1 << 17, 8 << 20, 1 << 20
#: Queries and vectors of one matrix product, and top lists merged at once.
TILE, FAN_IN = (1024, 4096), 8
#: Stands for "no result yet": below every score, and an id behind all others.
NONE, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

PACKED = "width int, ids binary, vectors binary"
LISTS = "block int, slot int, width int, queries binary, ids binary, scores binary"


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of whole numbers, for each length of vectors; those that take no part are left out."""
    data = np.concatenate([vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), [0.0]])
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    ends = np.cumsum(lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        data = np.floor(data * scale)
        # Sums of products of two such vectors fit 64 bits.
        bad = np.concatenate([[0], np.cumsum(~(np.abs(data) < 2.0**31))])
    usable = (bad[ends] == bad[ends - lengths]) & ids.is_valid().to_numpy(False) & vectors.is_valid().to_numpy(False)
    for width in np.unique(lengths[usable]).tolist():
        rows = np.flatnonzero(usable & (lengths == width))
        found = data[(ends - lengths)[rows][:, None] + np.arange(width)]
        short = (found**2).sum(axis=1) < 2.0**62
        yield ids.take(pa.array(rows[short])).to_numpy().astype(np.int64), found[short]


def packed(width: int, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """One row with all ids and vectors; small components take two bytes each."""
    kind = np.int16 if not vectors.size or np.abs(vectors).max() < 2**15 else np.int64
    columns = [pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([vectors.astype(kind).tobytes()])]
    return pa.RecordBatch.from_arrays(columns, names=["width", "ids", "vectors"])


def unpacked(width: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    kind = np.int16 if len(vectors) == 2 * width * len(found) else np.int64
    return found, np.frombuffer(vectors, kind).reshape(len(found), width)


def pack_shards(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {}
    for batch in batches:
        for ids, vectors in whole_vectors(batch.column(0), batch.column(1), scale):
            width = vectors.shape[1]
            held.setdefault(width, []).append((ids, vectors))
            if sum(len(i) for i, _ in held[width]) * 2 * max(width, 1) >= SHARD_BYTES:
                yield packed(width, *map(np.concatenate, zip(*held.pop(width), strict=True)))
    for width, parts in held.items():
        yield packed(width, *map(np.concatenate, zip(*parts, strict=True)))


def pack_block(table: pa.Table, scale: int) -> pa.Table:
    """The queries of one block, sorted by id; of rows with the same id the first by value is the query."""
    found = []
    for ids, vectors in whole_vectors(table["vec_id"].combine_chunks(), table["embedding"].combine_chunks(), scale):
        order = np.argsort(ids, kind="stable")
        found.append(packed(vectors.shape[1], ids[order], vectors[order]))
    schema = pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
    made = pa.Table.from_batches(found, schema)
    return made.add_column(0, "block", pa.array([table["block"][0].as_py()] * made.num_rows, pa.int32()))


def scores_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact: floating point is used where it holds every partial sum."""
    bound = np.sqrt((a.astype(np.float64) ** 2).sum(axis=1).max()) * np.sqrt((b.astype(np.float64) ** 2).sum(axis=1).max())
    kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class TopLists:
    """The best results so far of each query of a block, best first, equal scores by id."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, top: int):
        self.queries, self.vectors = queries, vectors
        self.ids, self.scores = np.full((len(queries), top), LAST), np.full((len(queries), top), NONE)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        top = self.ids.shape[1]
        ids, scores = np.concatenate([self.ids[rows], ids], axis=1), np.concatenate([self.scores[rows], scores], axis=1)
        order = np.lexsort((ids, ~scores))[:, :top]  # ~x falls as x rises, without overflow
        self.ids[rows], self.scores[rows] = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with a shard, tile by tile; only a tile's best results are merged."""
        order = np.argsort(ids, kind="stable")
        ids, vectors, top = ids[order], vectors[order], self.ids.shape[1]
        for at in range(0, len(ids), TILE[1]):
            near = ids[at : at + TILE[1]]
            for start in range(0, len(self.queries), TILE[0]):
                own = self.queries[start : start + TILE[0]]
                scores = scores_of(self.vectors[start : start + TILE[0]], vectors[at : at + TILE[1]])
                lowest = NONE if scores.dtype == np.int64 else -np.inf
                same = np.minimum(np.searchsorted(own, near), len(own) - 1)
                itself = np.flatnonzero(own[same] == near)
                scores[same[itself], itself] = lowest
                least, last = self.scores[start : start + TILE[0], -1], self.ids[start : start + TILE[0], -1]
                best = scores.max(axis=1)
                floor = np.where(least == NONE, lowest, least.astype(scores.dtype))
                rows = np.flatnonzero((best > floor) | ((best == floor) & (best > lowest) & (near[0] < last)))
                if not len(rows):
                    continue
                found = scores[rows]
                if len(near) > top:
                    # All above the top-th score of the tile, then those equal to it with the smallest ids.
                    bound = np.partition(found, len(near) - top, axis=1)[:, len(near) - top, None]
                    above, equal = found > bound, found == bound
                    equal &= np.cumsum(equal, axis=1) <= top - above.sum(axis=1)[:, None]
                    places = np.nonzero(above | equal)[1].reshape(len(rows), top)
                else:
                    places = np.broadcast_to(np.arange(len(near)), found.shape)
                found = np.take_along_axis(found, places, 1)
                none = found == lowest
                self.add(rows + start, np.where(none, LAST, near[places]), np.where(none, NONE, np.where(none, 0, found).astype(np.int64)))

    def row(self, block: int, slot: int, width: int) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        values = (block, slot, width, self.queries.tobytes(), self.ids.tobytes(), self.scores.tobytes())
        names = ["block", "slot", "width", "queries", "ids", "scores"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)


def search_tiles(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """One row of top lists for each run of rows (block of queries, shard) with the same block."""
    now, lists = None, None
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i].as_py() for n in ("block", "slot", "width", "query_ids", "query_vectors", "ids", "vectors")}
            if now is None or now[::2] != (row["block"], row["width"]):
                if lists:
                    yield lists.row(*now)
                now = (row["block"], row["slot"], row["width"])
                lists = TopLists(*unpacked(row["width"], row["query_ids"], row["query_vectors"]), top)
            lists.search(*unpacked(row["width"], row["ids"], row["vectors"]))
    if lists:
        yield lists.row(*now)


def merge_lists(table: pa.Table, top: int) -> pa.Table:
    """Top lists of the same queries as one."""
    merged = None
    for row in table.to_pylist():
        queries, ids, scores = (np.frombuffer(row[n], np.int64) for n in ("queries", "ids", "scores"))
        if merged is None:
            merged = TopLists(queries, queries, top)
        merged.add(np.arange(len(queries)), ids.reshape(-1, top), scores.reshape(-1, top))
    return pa.Table.from_batches([merged.row(row["block"], row["slot"], row["width"])])


def list_rows(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            queries, ids, scores = (np.frombuffer(row[n], np.int64) for n in ("queries", "ids", "scores"))
            some = np.flatnonzero(ids != LAST)
            columns = [queries[some // top], (some % top + 1).astype(np.int32), ids[some], scores[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "rank", "vec_id", "score"])


def nearest_vectors(queries: DataFrame, corpus: DataFrame, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` rows of ``corpus`` with the highest inner products.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers). Components are multiplied by ``scale``
    and rounded down, so scores are exact whole numbers; ties go to the smaller vec_id. A query
    isn't compared with rows of its own vec_id, and only with vectors of its length. Vectors that are null, hold
    null or non-finite components or are longer than 2^31 after scaling take no part, nor do rows
    without vec_id. A repeated row of ``corpus`` is a result of its own; of queries with the same vec_id the first
    by value counts. Without queries or corpus there are no rows.

    Blocks of queries meet shards of the corpus in a join, each pair in one task; a query's lists from
    all shards are merged ``FAN_IN`` at a time, so nothing but a block or a shard is ever held whole.
    """
    ship_package(corpus.sparkSession)
    asked = queries.where("vec_id is not null and embedding is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows, cores = corpus.count(), corpus.sparkSession.sparkContext.defaultParallelism
    blocks = 1 + queries.count() // BLOCK
    slots = max(1 + rows // SLOT_ROWS, min(4 * cores, 1 + rows // TILE[1]))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    packs = asked.select(block.alias("block"), F.col("vec_id").cast("long"), "embedding").groupBy("block").applyInArrow(
        lambda table: pack_block(table, scale), f"block int, {PACKED}"
    ).select("block", "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    shards = corpus.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(lambda batches: pack_shards(batches, scale), PACKED)
    shards = shards.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))

    def numbers(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tiles = shards.withColumn("block", numbers(blocks)).join(packs.withColumn("slot", numbers(slots)), ["block", "slot", "width"])
    lists = tiles.mapInArrow(lambda batches: search_tiles(batches, top), LISTS)
    while True:
        slots = -(-slots // FAN_IN)
        lists = lists.withColumn("slot", F.expr(f"slot div {FAN_IN}").cast("int")).groupBy("block", "width", "slot").applyInArrow(
            lambda table: merge_lists(table, top), LISTS
        )
        if slots == 1:
            return lists.mapInArrow(lambda batches: list_rows(batches, top), "query_id long, rank int, vec_id long, score long")
