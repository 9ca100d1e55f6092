"""Which tokens of two tokenizers say the same, text by text and over a whole corpus.

Both tokenizers cut the bytes of a text.  A dictionary for each holds where its tokens end; the ends
found in both cut the two id lists into groups that cover the same bytes, and within a group every id
of one list is linked with every id of the other.  No token crosses from a word into the blank that
follows it, so each distinct word, with the blanks before it, is encoded and grouped once per batch.

How many documents link a pair of ids is counted over all documents.  The counts of all pairs may not
fit one machine: documents stay in blocks, every block asks for its own pairs, and both meet again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm import pieces
from pitchside.llm.graphs import stored
from pitchside.llm.pieces import load_tokenizer
from pitchside.llm.words import SPACE, buffers, give_back, slices

#: Bytes of text in a block; a block's pairs and their counts are held by one task.
BLOCK_BYTES = 16 << 20

#: Text that shares its distinct words; the more, the fewer are encoded again.
SLICE_BYTES = 16 << 20

#: Text whose rows are put together at a time; they take several times its size.
PART_BYTES = 1 << 19

#: Bytes of rows in a batch that leaves a worker; the JVM holds each batch whole.
BATCH_BYTES = 4 << 20

#: Distinct words that are encoded or grouped at the same time.
PORTION = 1 << 15

_COUNTS = "n_a long, n_b long, n_groups long, n_links long"


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> pa.Array:
    """The bytes of every id of a byte-level vocabulary.

    Its entries write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    tokenizer = load_tokenizer(path)
    entries = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array([bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else entry.encode() for entry in entries], pa.large_binary())


@lru_cache(maxsize=2)
def load_pieces(path: str):
    """A sentencepiece model and the bytes of each of its ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entry = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return model, pa.array([entry(i) for i in range(model.get_piece_size())], pa.large_binary())


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of both lists end together, as the number of tokens of each list up to there; both start at 0."""
    index_a, index_b = ({end: i for i, end in enumerate(ends.tolist(), 1)} for ends in (ends_a, ends_b))
    both = sorted(index_a.keys() & index_b.keys())
    return (np.array([0, *map(index.__getitem__, both)], np.int64) for index in (index_a, index_b))


def _spell(ids: np.ndarray, first: np.ndarray, token_bytes: pa.Array, words: pa.Array) -> np.ndarray:
    """Whether the ids of each word, which begin at ``first``, stand for its very bytes."""
    _, ends, data = token_bytes.take(pa.array(ids)).buffers()
    starts = np.frombuffer(ends, np.int64)[first] if len(ids) else np.zeros(len(first), np.int64)
    spelled = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(starts), data])
    return pc.equal(spelled, words.cast(pa.large_binary())).to_numpy(zero_copy_only=False)


def _counted(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group with the times they occur in it."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


@lru_cache(maxsize=2)
def _marked_ids(n: int) -> pa.Array:
    """The ids below ``n`` as text, each followed by a comma, then by a bar, then by a semicolon."""
    ids = pa.array(np.repeat(np.arange(n), 3)).cast(pa.large_string())
    return pc.binary_join_element_wise(ids, pa.array([",", "|", ";"] * n, pa.large_string()), pa.scalar("", pa.large_string()))


def _linked(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, first_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct id of A in a group with every distinct id of B in it, the times both meet there, and how many pairs each word has."""
    (group_a, id_a, times_a), (group_b, id_b, times_b) = _counted(a, of_a), _counted(b, of_b)
    begin_b = np.searchsorted(group_b, np.arange(first_group[-1] + 1))
    partners = np.diff(begin_b)[group_a]
    before = np.append(0, np.cumsum(partners))
    left = np.repeat(np.arange(len(id_a)), partners)
    right = np.repeat(begin_b[group_a] - before[:-1], partners) + np.arange(len(left))
    return id_a[left] << 32 | id_b[right], times_a[left] * times_b[right], np.diff(before[np.searchsorted(group_a, first_group)])


def _encode_pieces(model, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, each of which begins with a blank, and where each word's begin."""
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for i in range(0, len(words), PORTION):
        texts = words.slice(i, PORTION).to_pylist()
        # The model puts a blank before what it encodes, and nothing before an empty text.
        lists = [found if text != " " else [model.piece_to_id("▁")] for text, found in zip(texts, model.encode([x[1:] for x in texts], num_threads=1))]
        sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        ids.append(np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes[-1].sum())))
    return np.concatenate(ids), np.cumsum(np.concatenate(sizes))


def _group(words: pa.Array, a: np.ndarray, first_a: np.ndarray, b: np.ndarray, first_b: np.ndarray, bytes_a: pa.Array, bytes_b: pa.Array) -> tuple:
    """What ``_Words`` holds of some words with the ids ``a`` and ``b``: counts, the times of each word's linked
    pairs and their number, which of the distinct pairs they are, these, and the written groups."""
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    whole = _spell(a, first_a, bytes_a, words) & _spell(b, first_b, bytes_b, words)
    a, b, size_a, size_b = a[np.repeat(whole, size_a)], b[np.repeat(whole, size_b)], size_a * whole, size_b * whole
    length_a, length_b = (pc.binary_length(x).to_numpy() for x in (bytes_a, bytes_b))
    cut_a, cut_b = common_ends(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
    groups = np.arange(len(cut_a) - 1)
    of_a, of_b = np.repeat(groups, np.diff(cut_a)), np.repeat(groups, np.diff(cut_b))
    first_group = np.searchsorted(cut_a, np.append(0, np.cumsum(size_a)))
    links = np.append(0, np.cumsum(np.diff(cut_a) * np.diff(cut_b)))[first_group]
    counts = np.stack([size_a, size_b, np.diff(first_group), np.diff(links), ~whole], axis=1).astype(np.int64)

    # Written out: a group's ids of A, then those of B; each id is followed by the mark that closes it.
    marked = np.empty(len(a) + len(b), np.int64)
    marked[np.arange(len(a)) + cut_b[of_a]], marked[np.arange(len(b)) + cut_a[of_b + 1]] = a * 3, b * 3
    marked[cut_a[1:] + cut_b[:-1] - 1] += 1
    marked[cut_a[1:] + cut_b[1:] - 1] += 2
    _, ends, data = _marked_ids(max(len(bytes_a), len(bytes_b))).take(pa.array(marked)).buffers()
    starts = np.frombuffer(ends, np.int64)[(cut_a + cut_b)[first_group]] if len(marked) else np.zeros(len(words) + 1, np.int64)
    written = pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(starts), data])
    pairs, times, n_pairs = _linked(a, b, of_a, of_b, first_group)
    distinct, pair = np.unique(pairs, return_inverse=True)
    return counts, times, n_pairs, pair.astype(np.int32), distinct, written


class _Words:
    """Groups and links of distinct words, in arrays that texts gather theirs from."""

    def __init__(self, words: pa.Array, path_a: str, path_b: str):
        (model, bytes_b), bytes_a = load_pieces(path_b), byte_level_tokens(path_a)
        (a, first_a), (b, first_b) = pieces.encode(path_a, words), _encode_pieces(model, words)
        found = []
        # Grouping takes many times the memory of what it finds.  Both lists end together after every word, so few words suffice at a time.
        for i in range(0, len(words), PORTION):
            of_a, of_b = first_a[i:i + PORTION + 1], first_b[i:i + PORTION + 1]
            found.append(_group(words.slice(i, PORTION), a[of_a[0]:of_a[-1]].astype(np.int64), of_a - of_a[0],
                                b[of_b[0]:of_b[-1]].astype(np.int64), of_b - of_b[0], bytes_a, bytes_b))
        del a, b
        *columns, pair, distinct, written = zip(*found)
        self.counts, self.times, self.n_pairs = map(np.concatenate, columns)
        self.written = pa.concat_arrays(written)
        self.first_pair = np.cumsum(self.n_pairs) - self.n_pairs
        self.pairs = np.unique(np.concatenate(distinct))
        self.pair = np.concatenate([np.searchsorted(self.pairs, x).astype(np.int32)[i] for x, i in zip(distinct, pair)])

    def links(self, which: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked pairs of every text with the times each occurs there, and how many a text has.

        Text ``i`` has the next ``size[i]`` words of ``which``.
        """
        n = self.n_pairs[which]
        at = np.repeat(self.first_pair[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        owner = np.repeat(np.repeat(np.arange(len(size)), size), n)
        keys, key = np.unique(owner * max(1, len(self.pairs)) + self.pair[at], return_inverse=True)
        text, pair = np.divmod(keys, max(1, len(self.pairs)))
        return self.pairs[pair], np.bincount(key, self.times[at], len(keys)).astype(np.int64), np.bincount(text, minlength=len(size))

    def write(self, which: np.ndarray, first: np.ndarray) -> pa.Array:
        """The groups of every text, whose words are ``which``."""
        _, ends, data = self.written.take(pa.array(which)).buffers()
        starts = np.frombuffer(ends, np.int64)[first] if len(which) else np.zeros(len(first), np.int64)
        return pc.utf8_rtrim(pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(starts), data]), ";")


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with the blanks before them, and the number of words before each text plus their total.

    Every text gets a blank in front.  Only white space that begins with a blank starts a new word.
    """
    data, offsets = buffers(texts)
    sizes = np.diff(offsets)
    data = np.insert(data, offsets[:-1], 32)
    offsets = np.append(0, np.cumsum(sizes + 1))
    begins = data == 32
    begins[1:] &= ~SPACE[data[:-1]]
    begins[offsets[:-1]] = True
    start = np.append(np.flatnonzero(begins), len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(np.ascontiguousarray(data))])
    return words, np.searchsorted(start[:-1], offsets)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def align(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B) on every row's whole text.

    A encodes the text with a blank before it, as B adds one itself; strings of special tokens are plain text.
    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2,b3``, ids in
    order), and for ``add_counts`` the distinct linked ``pairs`` (A's id in the upper 32 bits), the ``times``
    each occurs, and the row's ``block``.  Texts that are null or empty, or that one of the tokenizers does not
    keep byte by byte, have no tokens: zeros and an empty ``groups``.  Ids may repeat or be null.
    """
    def known_words(texts: pa.Array) -> tuple[_Words, np.ndarray, np.ndarray]:
        words, first = _cut(texts)
        coded = words.dictionary_encode()
        del words
        return _Words(coded.dictionary, path_a, path_b), coded.indices.to_numpy(), first

    def aligned(part: pa.RecordBatch, known: _Words, which: np.ndarray, first: np.ndarray, block: int) -> pa.RecordBatch:
        size = np.diff(first)
        totals = np.diff(np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(known.counts[which], axis=0)])[first], axis=0)
        empty = (totals[:, 4] > 0) | (np.diff(buffers(part.column("text"))[1]) == 0)
        totals[empty] = 0
        groups = pc.if_else(pa.array(empty), "", known.write(which, first)).cast(pa.string())
        pairs, times, per_text = known.links(which[np.repeat(~empty, size)], np.where(empty, 0, size))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(totals[:, i]) for i in range(4)), groups,
             _lists(pairs, per_text), _lists(times, per_text), pa.array(np.full(len(size), block))],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId() << 24, 0
        for batch in batches:
            for shared in slices(batch, size=SLICE_BYTES):
                known, which, first = known_words(shared.column("text"))
                give_back()
                done = 0
                for part in slices(shared, size=PART_BYTES):
                    own = first[done:done + len(part) + 1]
                    rows = aligned(part, known, which[own[0]:own[-1]], own - own[0], block + seen // BLOCK_BYTES)
                    step = max(1, len(part) * BATCH_BYTES // max(1, rows.nbytes))
                    yield from (rows.slice(i, step) for i in range(0, len(part), step))
                    done += len(part)
                seen += shared.column("text").nbytes
                del known, which, first, rows
                give_back()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, {_COUNTS}, groups string, pairs array<long>, times array<long>, block long")


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of each block, and for each pair of the corpus the number of documents that link it
    (``documents``) and whether no other pair with the same id of A is linked in more (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                pairs, n = np.unique(batch.column("pairs").filter(pa.array(blocks == block)).flatten().to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), block)), pa.array(pairs), pa.array(n)], ["block", "pair", "n"])

    asked = stored(aligned.select("block", "pairs").mapInArrow(count, "block long, pair long, n long"), "pairs")
    counted = asked.groupBy("pair").agg(F.sum("n").alias("documents"))
    # One id of A has at most as many pairs as B has ids.
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return asked.select("block", "pair"), counted.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def add_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs``, ``times`` and ``block`` of stored rows of ``align`` by what the corpus says of their links.

    ``n_best`` counts the links that are among their A id's most frequent ones, ``count_sum`` adds up over all
    links how many documents have them.
    """
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times", "block")]

    def rate(rows: pa.Table, answers: pa.Table) -> pa.Table:
        pairs, times = rows.column("pairs").combine_chunks(), rows.column("times").combine_chunks().flatten().to_numpy()
        order = np.argsort(answers.column("pair").to_numpy())
        at = order[np.searchsorted(answers.column("pair").to_numpy(), pairs.flatten().to_numpy(), sorter=order)] if len(times) else order[:0]
        owner = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        documents, best = answers.column("documents").to_numpy()[at], answers.column("best").to_numpy()[at]
        total = np.zeros((2, len(pairs)), np.int64)
        np.add.at(total[0], owner, times * best)
        np.add.at(total[1], owner, times * documents)
        return rows.select([f.name for f in kept]).append_column("n_best", pa.array(total[0])).append_column("count_sum", pa.array(total[1]))

    asked, counted = pair_counts(aligned)
    answers = asked.join(counted, "pair").groupBy("block")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.groupBy("block").cogroup(answers).applyInArrow(rate, f"{schema}, n_best long, count_sum long")
