"""Text quality from raw bytes: a small convolutional network in numpy.

A document is read as overlapping chunks that cover it whole.  Learned filters slide over the
bytes of each chunk and keep their strongest response.  The responses, averaged over the chunks,
go through one hidden layer to a probability.  No language, source or identifier enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.words import buffers, slices

CHUNK, STRIDE, WIDTH, FILTERS, HIDDEN = 256, 192, 4, 24, 16

#: Training reads this many labelled texts at most, none longer than so many characters; both only
#: bound the memory of training.  Scores always read whole texts.
SAMPLE_ROWS, SAMPLE_CHARS = 3000, 20_000


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start in ``data``, and the number of chunks before each text plus their total."""
    length = np.diff(offsets)
    count = np.maximum(1, -(-(length - (CHUNK - STRIDE)) // STRIDE))
    first = np.append(0, np.cumsum(count))
    start = np.repeat(offsets[:-1] - first[:-1] * STRIDE, count) + np.arange(first[-1]) * STRIDE
    return start, first


def windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of each chunk, with zeros where its text has ended."""
    at = start[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < end[:, None]
    return np.where(inside, np.append(data, 0).astype(np.uint8)[np.where(inside, at, len(data))], 0)


@dataclass
class ByteConvNet:
    """``filters[k, byte]`` is what a byte at place k adds to each filter's response."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 0, prior: float = 0.5) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        prior = min(max(prior, 0.01), 0.99)
        return cls(draw(0.3, WIDTH, 256, FILTERS), draw(0.3, FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32),
                   draw(0.3, HIDDEN), np.full(1, np.log(prior / (1 - prior)), np.float32))

    def responses(self, x: np.ndarray) -> np.ndarray:
        total = np.take(self.filters[0], x[:, :CHUNK], axis=0)
        for k in range(1, WIDTH):
            total += np.take(self.filters[k], x[:, k:k + CHUNK], axis=0)
        return total

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(active @ self.out + self.out_bias, -30, 30))), active

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality for each text, empty ones included."""
        data, offsets = buffers(texts)
        start, first = chunks(data, offsets)
        end = np.repeat(offsets[1:], np.diff(first))
        best = np.empty((len(start), FILTERS), np.float32)
        for i in range(0, len(start), 128):
            best[i:i + 128] = self.responses(windows(data, start[i:i + 128], end[i:i + 128])).max(axis=1)
        pooled = np.add.reduceat(best.astype(np.float64), first[:-1], axis=0) / np.diff(first)[:, None]
        return self.head(pooled)[0].astype(np.float64)


def fit(texts: pa.Array, good: np.ndarray, epochs: int = 14, batch: int = 64, rate: float = 0.01, per_text: int = 6, seed: int = 0) -> ByteConvNet:
    """Train on labelled texts with Adam; each epoch draws ``per_text`` chunks of every text.

    Without texts of both kinds the network answers with the share of good ones.
    """
    net = ByteConvNet.start(seed, float(np.mean(good)) if len(good) else 0.5)
    if len(set(good.tolist())) < 2:
        net.out[:] = 0
        return net
    rng = np.random.default_rng(seed)
    data, offsets = buffers(texts)
    start, first = chunks(data, offsets)
    params = [net.filters, net.hidden, net.hidden_bias, net.out, net.out_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(good))
        for i in range(0, len(order), batch):
            docs = order[i:i + batch]
            picked = [rng.choice(np.arange(first[d], first[d + 1]), min(per_text, first[d + 1] - first[d]), replace=False) for d in docs]
            owner = np.repeat(np.arange(len(docs)), [len(p) for p in picked])
            share = 1 / np.bincount(owner)[owner]
            x = windows(data, start[np.concatenate(picked)], offsets[1:][docs][owner])
            response = net.responses(x)
            where = response.argmax(axis=1)
            best = np.take_along_axis(response, where[:, None], axis=1)[:, 0]
            pooled = np.zeros((len(docs), FILTERS), np.float32)
            np.add.at(pooled, owner, best * share[:, None].astype(np.float32))
            p, active = net.head(pooled)
            d_out = ((p - good[docs]) / len(docs)).astype(np.float32)
            d_hidden = np.outer(d_out, net.out) * (active > 0)
            d_best = (d_hidden @ net.hidden.T)[owner] * share[:, None]
            d_filters = np.empty_like(net.filters)
            columns = np.arange(FILTERS)
            for k in range(WIDTH):
                byte = np.take_along_axis(x, where + k, axis=1).astype(np.int64)
                d_filters[k] = np.bincount((byte * FILTERS + columns).ravel(), d_best.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            step += 1
            grads = [d_filters, pooled.T @ d_hidden, d_hidden.sum(0), active.T @ d_out, d_out.sum(keepdims=True)]
            slow = rate * (1 - 0.9 * epoch / epochs)
            for param, grad, (m, v) in zip(params, grads, moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                param -= slow * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> ByteConvNet:
    """Fit on documents whose ``labels.quality`` is 0 or 1, at most ``rows`` of them, chosen by a hash of the id.

    Ids are chosen first, so only the texts of the sample leave their tasks.  Rows without an id have no label.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.length("text") <= chars)
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = short.select("doc_id").join(known, "doc_id").orderBy(*order).limit(rows).distinct()
    # ``rows`` bounds the broadcast.
    sample = short.join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").limit(rows).toArrow()
    return fit(sample.column("text").combine_chunks(), sample.column("quality").to_numpy().astype(np.float32))


def add_score(docs: DataFrame, net: ByteConvNet, column: str = "score") -> DataFrame:
    """Add the quality score of every row's whole ``text``; a column of that name is replaced."""
    kept = [c for c in docs.columns if c != column]
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.append_column(column, pa.array(shared.value.score(part.column("text"))))

    schema = docs.select(*kept).schema.add(column, "double")
    return docs.select(*kept).mapInArrow(run, schema)
