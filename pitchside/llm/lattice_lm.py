"""Document likelihood under a lattice of subwords.

A word can be spelled with the pieces of an existing vocabulary in many ways.  The forward recursion
over its bytes adds up, in log space, the probability of all of them.  Words seen in training have
their counts on top.  The lattice is the prior and weighs as much as there are distinct words, since
that is how often training met a new one; so unseen words are scored by their spelling.

Counts never travel to the driver and no task holds the whole vocabulary: documents are dealt into
blocks, every block asks for the counts of its own distinct words, and both meet again by block.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.words import Words, slices, words

#: Characters of text in a block, on average.
BLOCK_CHARS = 12_000_000

#: The share of the prior that falls to the end of a text.
END_SHARE = 0.01

#: Words are spelled in parts of about this many bytes, to bound a worker's memory; a longer word makes its own.
SPELL_BYTES = 1 << 18

_END = np.uint64(0)


@lru_cache(maxsize=2)
def load_pieces(ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary's pieces as a tree of bytes: the steps between its nodes and each node's log probability.

    Node 0 is the empty piece, and step k leads to node k + 1 from the node and byte in ``steps[k]``, which
    ascend.  A node that only begins longer pieces has probability 0.  A piece's weight is one over its place
    in the vocabulary, which is ordered by frequency.  Pieces that differ only in case or a leading blank are
    one.  Some probability is left for a word's end.
    """
    weights: dict[bytes, float] = {}
    with open(ranks_path, "rb") as lines:
        for token, rank in (line.split() for line in lines if line.strip()):
            piece = base64.b64decode(token).removeprefix(b" ").lower() or b" "
            weights[piece] = weights.get(piece, 0) + 1 / (int(rank) + 10)
    nodes = sorted({piece[:n] for piece in weights for n in range(len(piece) + 1)}, key=lambda x: (len(x), x))
    number = {node: i for i, node in enumerate(nodes)}
    steps = np.array([number[node[:-1]] << 8 | node[-1] for node in nodes[1:]], dtype=np.int64)
    values = np.array([weights.get(node, 0) for node in nodes])
    with np.errstate(divide="ignore"):
        return steps, np.log(0.75 * values / values.sum())


def _spelled(text: np.ndarray, steps: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Log sums over all segmentations of words of one length, which are the columns of ``text``."""
    size, count = text.shape
    text = text.ravel()
    # Follow the tree from every byte at once; whatever piece it passes leads from its first byte to the one after it.
    begin, node, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
    stop = begin
    while len(begin):
        key = node << 8 | text[stop]
        node = np.searchsorted(steps, key)
        known = steps[np.minimum(node, len(steps) - 1)] == key
        begin, stop, node = begin[known], stop[known] + count, node[known] + 1
        piece = scores[node] > -np.inf
        found.append((begin[piece], stop[piece], scores[node[piece]]))
        inside = stop < len(text)
        begin, stop, node = begin[inside], stop[inside], node[inside]
    begin, stop, score = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(begin, kind="stable")
    begin, stop, score = begin[order], stop[order], score[order]
    forward = np.full((size + 1) * count, -np.inf)
    forward[:count] = 0
    cuts = np.searchsorted(begin, np.arange(size + 1) * count).tolist()
    for a, b in zip(cuts, cuts[1:]):
        forward[stop[a:b]] = np.logaddexp(forward[stop[a:b]], forward[begin[a:b]] + score[a:b])
    return forward[-count:]


def spelling(data: np.ndarray, start: np.ndarray, end: np.ndarray, ranks_path: str) -> np.ndarray:
    """Natural log of each word's probability, summed over all its segmentations."""
    steps, scores = load_pieces(ranks_path)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    length, out = end - start, np.empty(len(start))
    order = np.argsort(length, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
        size = int(length[same[0]])
        count = max(1, SPELL_BYTES // size)
        for part in (same[i:i + count] for i in range(0, len(same), count)):
            out[part] = _spelled(data[start[part] + np.arange(size)[:, None]], steps, scores) + np.log(0.25)
    return out


def _tokens(rows: pa.Table) -> tuple[Words, np.ndarray]:
    """The words of a block's texts and the text of each; splitting takes a slice at a time, to bound memory."""
    parts = [words(part.column("text").combine_chunks(), lower=True) for part in slices(rows)]
    byte, word = (np.cumsum([0, *(len(x) for x in xs)]) for xs in ([p.data for p in parts], [p.hash for p in parts]))
    found = Words(np.concatenate([p.data for p in parts]), np.concatenate([p.start + b for p, b in zip(parts, byte)]), np.concatenate([p.end + b for p, b in zip(parts, byte)]),
                  np.concatenate([*(p.first[:-1] + w for p, w in zip(parts, word)), word[-1:]]), np.concatenate([p.hash for p in parts]))
    return found, found.text_of()


def score(docs: DataFrame, learn: Column, ranks_path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Score every row's whole text with counts from the rows where ``learn`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (add-half word counts alone) and ``score``, both as log10
    probabilities.  A null or empty text is only its end.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))

    def count(rows: pa.Table) -> pa.Table:
        found, owner = _tokens(rows)
        learned = rows.column("learn").to_numpy().astype(bool)
        order = np.argsort(found.hash)
        ordered = found.hash[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
        seen = np.add.reduceat(learned[owner][order].astype(np.int64), first) if len(first) else first
        return pa.table({"block": np.full(len(first) + 1, rows.column("block")[0].as_py(), np.int32),
                         "word": np.append(ordered[first], _END).view(np.int64), "n": np.append(seen, learned.sum()).astype(np.int64)})

    def rate(rows: pa.Table, counts: pa.Table) -> pa.Table:
        found, owner = _tokens(rows)
        word = counts.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, c = word[order], counts.column("c").to_numpy()[order].astype(np.float64)
        which = np.searchsorted(word, found.hash)
        example = np.zeros(len(word), np.int64)
        example[which] = np.arange(len(which))
        prior = np.full(len(word), np.log(END_SHARE))
        real = word != _END
        prior[real] = spelling(found.data, found.start[example[real]], found.end[example[real]], ranks_path) + np.log(1 - END_SHARE)
        base, full = np.log10(c + 0.5), np.log10(c + counts.column("v")[0].as_py() * np.exp(prior) + 1e-300)
        n, end = rows.num_rows, int(np.searchsorted(word, _END))
        total = lambda x: np.bincount(owner, x[which], n) + x[end]
        return pa.table({"doc_id": rows.column("doc_id"), "n_tokens": np.diff(found.first) + 1, "n_known": total((c > 0).astype(np.float64)).astype(np.int64), "base": total(base), "full": total(full)})

    counts = dealt.groupBy("block").applyInArrow(count, "block int, word long, n long")
    vocabulary = counts.groupBy("word").agg(F.sum("n").alias("c"))
    totals = vocabulary.agg(F.struct(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v")).alias("t")).scalar()
    answers = counts.select("block", "word").join(vocabulary, "word").select("block", "word", "c", F.greatest(totals.getField("v"), F.lit(1)).alias("v"))
    rated = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, "doc_id long, n_tokens long, n_known long, base double, full double")
    return (rated.withColumn("t", totals)
            .select("doc_id", "n_tokens", "n_known", F.col("t.n").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * F.log10(F.col("t.n") + 0.5 * (F.col("t.v") + 1))).alias("base_score"),
                    (F.col("full") - F.col("n_tokens") * F.log10(F.col("t.n") + F.greatest("t.v", F.lit(1)))).alias("score")))
