"""Document quality by a small byte-level convolutional network in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirlens.llm.columns import add_columns, spread, utf8

#: Learned filters, the bytes that each one sees, the bytes of a chunk and the step from chunk to chunk.
FILTERS, WIDTH, CHUNK, STEP = 12, 4, 256, 128
#: Labelled documents used for learning, and text bytes from which on no more are taken.
SAMPLE_ROWS, SAMPLE_BYTES = 4000, 32 << 20
#: Chunks whose filter sums are held at once in learning.
BLOCK = 2048
#: Inputs: the values of a byte.
SYMBOLS = 256


def chunks(text: str) -> np.ndarray:
    """Overlapping chunks that cover the text (one at least), each with the WIDTH - 1 symbols behind it."""
    data, rows = utf8(pa.array([text], pa.string()))
    count = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    found = np.zeros(STEP * (count - 1) + CHUNK + WIDTH - 1, np.int16)
    found[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(found, CHUNK + WIDTH - 1)[::STEP]


@dataclass
class Network:
    """filters: (WIDTH, SYMBOLS, FILTERS); a zero row stands for what is beyond a text's end."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, found: np.ndarray) -> np.ndarray:
        """Filter sums at each position of symbols that have WIDTH - 1 more behind them."""
        n = len(found) - WIDTH + 1
        total = self.filters[0].take(found[:n], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(found[k : k + n], axis=0)
        return total

    def score(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text: maxima of each chunk, averaged over all chunks."""
        # Zeros behind each text, so that no filter sees the next one; their own sums don't count.
        behind = WIDTH - 1
        moved = rows + behind * np.arange(len(rows))
        begins, ends = moved[:-1], moved[1:] - behind
        found = np.zeros(moved[-1], np.int16)
        found[spread(begins, ends - begins)] = data
        sums = self.responses(found)
        sums[spread(ends[:-1], np.full(len(ends) - 1, behind))] = -np.inf
        # Maxima of half chunks first; a chunk is two of them.
        halves = np.maximum(1, -(-np.diff(rows) // STEP))
        starts = np.repeat(begins, halves) + STEP * spread(np.zeros(len(halves), np.int64), halves)
        pooled = np.zeros((len(starts), FILTERS), np.float32)
        real = starts < np.repeat(ends, halves)
        if real.any():
            pooled[real] = np.maximum.reduceat(sums, starts[real], axis=0)
        pooled[real] = np.maximum(0, pooled[real] + self.offsets)
        last = np.cumsum(halves) - 1
        following = np.minimum(np.arange(len(starts)) + 1, np.repeat(last, halves))
        joined = np.maximum(pooled, pooled[following])
        used = np.ones(len(starts), bool)
        used[last[halves > 1]] = False  # the last half is in the chunk before it
        firsts = np.cumsum(halves) - halves
        joined[~used] = 0
        means = np.add.reduceat(joined, firsts, axis=0) / np.add.reduceat(used, firsts, dtype=np.int64)[:, None]
        return 1 / (1 + np.exp(-((means * self.weights).sum(axis=1) + self.bias)))


def strongest(filters: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in each chunk each filter's sum is largest, and that sum."""
    total = filters[0].take(x[:, :CHUNK], axis=0)
    for k in range(1, WIDTH):
        total += filters[k].take(x[:, k : k + CHUNK], axis=0)
    best = total.argmax(axis=1)
    return best, np.take_along_axis(total, best[:, None], 1)[:, 0]


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 7) -> Network:
    """Fit the network by Adam on chunks of symbols: ``texts[i]`` is (chunks, CHUNK + WIDTH - 1)."""
    random = np.random.default_rng(seed)
    share = min(max(float(labels.mean()), 0.01), 0.99) if len(labels) else 0.5
    values = [
        random.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        random.normal(0, 0.3, FILTERS).astype(np.float32), np.array(np.log(share / (1 - share)), np.float32),
    ]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs if len(set(labels.tolist())) > 1 else 0):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            counts = np.array([len(texts[i]) for i in rows])
            x = np.concatenate([texts[i] for i in rows])
            firsts, of = np.cumsum(counts) - counts, np.repeat(np.arange(len(rows)), counts)
            found = [strongest(values[0], x[i : i + BLOCK]) for i in range(0, len(x), BLOCK)]
            best, top = np.concatenate([b for b, _ in found]), np.concatenate([t for _, t in found]) + values[1]
            active = np.maximum(top, 0)
            means = np.add.reduceat(active, firsts, axis=0) / counts[:, None]
            error = (1 / (1 + np.exp(-(means @ values[2] + values[3]))) - labels[rows]) / len(rows)
            back = (error[:, None] * values[2] / counts[:, None])[of] * (top > 0)
            grads = [np.zeros_like(values[0]), back.sum(0), means.T @ error, np.array(error.sum())]
            column = np.broadcast_to(np.arange(FILTERS), best.shape)
            for k in range(WIDTH):
                np.add.at(grads[0][k], (np.take_along_axis(x, best + k, 1), column), back)
            step += 1
            for v, g, m, s in zip(values, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(values[0], values[1], values[2], float(values[3]))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network:
    """Fit a network to ``labels`` (doc_id, quality) of at most ``sample_rows`` documents.

    The sample is drawn by a hash of doc_id, and every text in it is used whole. Once the texts
    have ``SAMPLE_BYTES``, only the first one of a label not seen yet is added. Null labels, ids
    and texts are left out. Without two different labels every text gets the same score.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")

    texts, found, size = [], [], 0
    for row in rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "text").toLocalIterator():
        if size < SAMPLE_BYTES or row["quality"] not in found:
            texts.append(chunks(row["text"]))
            found.append(row["quality"])
            size += len(row["text"].encode())
    return train(texts, np.array(found, np.float32))


def score_quality(
    docs: DataFrame, network: Network, threshold: float = 0.3, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score`` (probability of good quality, whole text) and ``predicted`` (1 from ``threshold`` on).

    Null counts as the empty text, which gets a score too. Existing columns of these names are replaced.
    """

    def make():
        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            score = network.score(*utf8(batch.column(text))).astype(np.float64)
            return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

        return work

    return add_columns(docs, "score double, predicted int", make, text, keep, piece_bytes=1 << 20)
