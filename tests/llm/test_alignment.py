"""Token alignment against a plain walk over both token lists.  All texts are made up; some are odd on purpose."""

import os
from collections import Counter
from types import SimpleNamespace
from unittest.mock import MagicMock

import pyarrow as pa

from pitchside.llm import alignment
from pitchside.llm.graphs import stored

TEXTS = [None, "", " ", "one", "It's  a dog's\n\nlife... isn't it?", "It's  a dog's\n\nlife... isn't it?", "x" * 3000, "word " * 500, " lead \t trail  ", "has ▁ inside",
         "Größenordnung, naïve H̱ello WÖRLD <|endoftext|> <s> <0x41>", "日本語のテキスト 🎉🎉", "a\0b"]
FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def by_hand(text, path_a, path_b):
    """The groups of one text, from the tokens of the whole text."""
    model, bytes_b = alignment.load_pieces(path_b)
    bytes_a, bytes_b = alignment.byte_level_tokens(path_a).to_pylist(), bytes_b.to_pylist()
    a, b = alignment.load_tokenizer(path_a).encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    if not text or b"".join(bytes_a[i] for i in a) != (" " + text).encode() or b"".join(bytes_b[i] for i in b) != (" " + text).encode():
        return []
    groups, at_a, at_b = [([], [])], 0, 0
    while a or b:
        if at_a <= at_b:
            at_a += len(bytes_a[a[0]])
            groups[-1][0].append(a.pop(0))
        while at_b < at_a:
            at_b += len(bytes_b[b[0]])
            groups[-1][1].append(b.pop(0))
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def test_groups_and_counts_match_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1000)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int")
    groups = [by_hand(t or "", *paths) for t in TEXTS]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = Counter((None if i == 3 else i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g),
                    sum(n for pair, n in found.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in found.items()))
                   for i, (g, found) in enumerate(zip(groups, links)))
    assert Counter(map(tuple, alignment.add_counts(stored(alignment.align(docs, *paths), "aligned")).collect())) == want
    assert groups[9] == [] and groups[4]


def test_workers_hand_over_small_batches(spark, monkeypatch):
    monkeypatch.setattr(alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    docs = MagicMock()
    docs.select.return_value = docs
    alignment.align(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES))
    run = docs.mapInArrow.call_args.args[0]
    found = list(run(iter([pa.RecordBatch.from_pydict({"doc_id": range(200), "text": ["some words " * 5000] * 200})])))
    assert [i for batch in found for i in batch.column("doc_id").to_pylist()] == list(range(200))
    assert max(batch.nbytes for batch in found) < 5 << 20


def test_memory_stays_near_the_size_of_the_text(spark, monkeypatch):
    monkeypatch.setattr(alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    docs = MagicMock()
    docs.select.return_value = docs
    alignment.align(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES))
    run = docs.mapInArrow.call_args.args[0]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(200), "text": ["some words " * 5000] * 200})
    usual = pa.default_memory_pool()
    counting = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(counting)
    try:
        assert sum(map(len, run(iter([batch])))) == 200
        assert counting.max_memory() < 2 * batch.nbytes
    finally:
        pa.set_memory_pool(usual)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    assert alignment.add_counts(stored(alignment.align(docs, *paths), "aligned")).count() == 0
