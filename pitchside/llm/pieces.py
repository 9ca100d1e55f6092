"""Fast exact encoding with the tokenizers library: every distinct piece of a batch is encoded once.

The pre-tokenisers used here always split where white space begins and between a letter and
ASCII punctuation.  Text cut at those points gives the same ids piece by piece as it gives
whole, and ordinary text repeats its pieces many times.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchside.llm.words import SPACE, buffers

#: Pieces that the library encodes at a time; its results are large until they are copied.
_GROUP = 4096

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file; strings of special tokens in a text are ordinary text to it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=4)
def _without_normalizer(path: str):
    """The tokenizer of a file for pieces that its normalizer would leave as they are; it shares the vocabulary."""
    from tokenizers import Tokenizer

    whole = load_tokenizer(path)
    tokenizer = Tokenizer(whole.model)
    tokenizer.pre_tokenizer = whole.pre_tokenizer
    tokenizer.add_tokens([token for token in whole.get_added_tokens_decoder().values() if not token.special])
    return tokenizer


def cut(texts: pa.Array, fold: bool) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in order, and the number of pieces before each text plus their total.

    ``fold`` is for tokenizers that lower-case and take any white space for one blank: it makes
    pieces equal that differ in nothing else.  A letter before a non-ASCII byte keeps its case,
    because a combining mark may follow.
    """
    data, offsets = buffers(texts)
    n = len(data)
    if n == 0:
        return pa.array([], pa.large_string()), np.zeros(len(offsets), np.int64)
    if fold:
        ascii_next = np.append(data[1:] < 128, True)
        data = np.where((data >= 65) & (data <= 90) & ascii_next, data + 32, data).astype(np.uint8)
        data[SPACE[data]] = 32
    space, begins = SPACE[data], np.zeros(n, dtype=bool)
    begins[1:] = (space[1:] & ~space[:-1]) | (_LETTER[data[:-1]] & _MARK[data[1:]])
    begins[offsets[:-1][offsets[:-1] < n]] = True
    start = np.append(np.flatnonzero(begins), n).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(start[:-1], offsets)


def encode(path: str, texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and each text's offset in it plus the end."""
    pieces, first = cut(texts, fold)
    if len(pieces) == 0:
        return np.zeros(0, np.uint32), np.zeros(len(first), np.int64)
    coded = pieces.dictionary_encode()
    distinct, lengths, flats = coded.dictionary, [], []
    # Folded printable ASCII has nothing left to normalize.
    plain = pc.match_substring_regex(distinct, r"^[ -@\[-~]*$").to_numpy(zero_copy_only=False) if fold else np.zeros(len(distinct), bool)
    for tokenizer, group in ((load_tokenizer(path), np.flatnonzero(~plain)), (_without_normalizer(path), np.flatnonzero(plain))):
        for i in range(0, len(group), _GROUP):
            ids = [x.ids for x in tokenizer.encode_batch_fast(distinct.take(pa.array(group[i:i + _GROUP])).to_pylist(), add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flats.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths[-1].sum())))
    place = np.where(plain, np.cumsum(plain) + np.count_nonzero(~plain), np.cumsum(~plain)) - 1
    return gather(np.concatenate(flats), np.concatenate(lengths), place[coded.indices.to_numpy()], first)


def gather(flat: np.ndarray, length: np.ndarray, which: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of the pieces ``which`` in a row; ``first`` has the pieces before each text.

    ``flat`` holds the ids of all distinct pieces.  Each piece's ids are copied as one run of bytes, not id by id.
    """
    if len(which) == 0:
        return flat[:0], np.zeros(len(first), np.int64)
    bounds = np.append(0, np.cumsum(length)) * flat.itemsize
    runs = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(flat)])
    _, ends, data = runs.take(pa.array(which)).buffers()
    ends = np.frombuffer(ends, np.int64, len(which) + 1) // flat.itemsize
    return np.frombuffer(data, flat.dtype, ends[-1]), ends[first]
