"""Group documents whose sets of word n-grams have a high Jaccard similarity.

Equal sets are taken together first.  The rest are indexed by short runs of neighbouring members in
the order of their hashes: two sets that differ in few members share many runs, while sets that have
only a passage in common share hardly any.

Every set is compared with the first document of its index lists, and these answers carry over.  What
links with a first document takes over its group, and needs no comparison within it.  Two sets whose
distances from the same first document differ by more than a link allows cannot link, since the Jaccard
distance obeys the triangle inequality.  For what is left, a list is cut into blocks by set size, and a set
skips all blocks outside the sizes it can link with.  Within a block, bit tables of the members give a least
number of differences for each two sets; those that may still link are compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.graphs import components, key_filter, may_hold, stored
from pitchside.llm.words import mix, slices, words

#: Neighbouring members in a run at most, and runs kept of a large set at least.
RUN, RUNS = 4, 64

#: The columns of a set's sketch, 64 bits each.
SKETCH = ["s1", "s2"]

#: The columns of a set's parities, 64 bits each.
PARITY = [f"p{i}" for i in range(8)]


def gram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct runs of ``size`` words; a shorter text is one run."""
    found = words(texts, lower=True)
    hashes, whole = found.windows(size)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(hashes[a:b - size + 1]))
        else:
            whole_text = np.full(int(b > a), b - a, dtype=np.uint64)
            for h in found.hash[a:b]:
                whole_text = mix(whole_text * np.uint64(31) + h)
            out.append(whole_text)
    return out


def run_sizes(percent: int) -> tuple[int, int]:
    """Members in a run, and runs kept of a large set, for sets that link at ``percent``.

    The members that only one of two sets has cut the circle of common ones into arcs.  Some arc is at least as
    long as there are common members for each other one, so two linked sets share a run of that length.  Of
    large sets, about 26 shared runs are kept on average even at the threshold.
    """
    length = RUN if percent >= 100 else min(RUN, -(-percent // (100 - percent)))
    return length, max(RUNS, int(np.ceil(26 / (percent / 100) ** length)))


def runs(members: np.ndarray, length: int = RUN, kept: int = RUNS) -> np.ndarray:
    """Hashes of the set's runs, taken in a circle.  Small sets keep all; of a larger one those with
    the smallest hashes stay, about ``kept`` of them, so that similar sets keep the same ones."""
    n = len(members)
    if n == 0:
        return members
    circle = np.resize(members, n + length - 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + circle[k:k + n])
    return np.unique(total if n <= kept else total[total < np.uint64(2**64 // n * kept)])


def sketch(members: np.ndarray) -> list[int]:
    """128 bits, each from the smallest member in its range of hashes.  Sets with similarity s differ in
    at most 64 * (1 - s) bits on average."""
    if len(members) == 0:
        return [0, 0]
    edges = np.searchsorted(members, np.arange(128, dtype=np.uint64) << np.uint64(57))
    some = edges < np.append(edges[1:], len(members))
    bits = np.where(some, mix(members[np.minimum(edges, len(members) - 1)]) & np.uint64(1), 0).astype(np.uint8)
    return np.packbits(bits).view(np.int64).tolist()


def parities(members: np.ndarray) -> list[int]:
    """512 bits: whether an odd number of members falls on each.  Two sets differ in at least as many members
    as their parities differ in bits."""
    odd = np.bincount((members & np.uint64(511)).astype(np.int64), minlength=512).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).tolist()


def sketch_limit(percent: int) -> int:
    """Bits in which sets that link hardly ever differ more: five deviations over the average.  It only tells
    which sets to compare with the first of a list; the others are left to the exact bounds."""
    mean = 64 * (1 - percent / 100)
    return int(np.ceil(mean + 5 * mean ** 0.5))


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    bits, (length, kept) = SKETCH + PARITY, run_sizes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = gram_sets(part.column("text"), size)
                key = pa.array([np.array([s.sum(), mix(s).sum()]).tobytes() if len(s) else None for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), key,
                                                  pa.array([runs(s, length, kept).view(np.int64) for s in sets], pa.list_(pa.int64())),
                                                  *(pa.array(x, pa.int64()) for x in np.array([sketch(s) + parities(s) for s in sets], np.int64).reshape(-1, len(bits)).T)],
                                                 ["doc_id", "n_shingles", "set_key", "runs", *bits])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, runs array<long>, " + ", ".join(f"{b} long" for b in bits))


def _members(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """The whole sets of documents that take part in a comparison."""
    table = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = may_hold(table.value, batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))
            for part in slices(batch.filter(pa.array(keep))):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in gram_sets(part.column("text"), size)], pa.binary())], ["doc_id", "members"])

    return docs.mapInArrow(run, "doc_id long, members binary")


def _compared(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Each pair's Jaccard distance, and whether 100 * intersection >= percent * union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance, linked = [], []
            for x, y in zip(batch.column("ma"), batch.column("mb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                distance.append(1 - common / (len(both) - common))
                linked.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(distance, pa.float64()), pa.array(linked, pa.bool_())], ["a", "b", "distance", "linked"])

    first = pairs.join(members.select(F.col("doc_id").alias("a"), F.col("members").alias("ma")), "a")
    return first.join(members.select(F.col("doc_id").alias("b"), F.col("members").alias("mb")), "b").select("a", "b", "ma", "mb").mapInArrow(run, "a long, b long, distance double, linked boolean")


def _may_link(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in one list, from different groups, that sizes, parities and known distances allow to link.

    One of the two is always outside the group of the list's first document, so only such sets look for others.
    Blocks span twice the sizes that one set can link with, and a second cut is shifted by half a block: two
    sets that can link share a block in one of the cuts.
    """
    step = F.log(F.col("n").cast("double")) / float(-np.log(percent / 100) + 1e-9)
    entries = entries.withColumns({"cut0": F.floor(step / 2), "cut1": F.floor((step + 1) / 2), "is_open": F.col("component") != F.col("first_component")})
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))

    differing = sum((F.bit_count(x(c).bitwiseXOR(y(c))) for c in PARITY), F.lit(0))
    apart = (x("seen.a") == y("seen.a")) & (F.abs(x("seen.distance") - y("seen.distance")) > 1 - percent / 100 + 1e-9)
    allowed = ((x("component") != y("component")) & (~y("is_open") | (x("a") < y("a")))
               & (100 * F.least(x("n"), y("n")) >= percent * F.greatest(x("n"), y("n")))
               & ((100 + percent) * differing <= (100 - percent) * (x("n") + y("n")))
               & ~F.coalesce(apart, F.lit(False)))
    cuts = [entries.filter("is_open").alias("x").join(entries.alias("y"), (x("run") == y("run")) & (x(cut) == y(cut)) & allowed)
            .select(F.least(x("a"), y("a")).alias("a"), F.greatest(x("a"), y("a")).alias("b")) for cut in ("cut0", "cut1")]
    return cuts[0].union(cuts[1]).distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    A-Z count as a-z.  Texts without words have empty sets and link with nothing, as do rows without
    an id.  Ids should be distinct.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = docs.filter(F.col("doc_id").isNotNull())
    sets = stored(_sets(docs, size, percent), "gram-sets")
    usable = sets.filter(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    same = usable.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    copies = usable.select("doc_id", "set_key").join(same.filter("copies > 1"), "set_key").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    alone = usable.join(same.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    entries = alone.select(F.explode("runs").alias("run"), F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"))

    # Lists of one set are of no use, and most are; the others are kept with their first document.
    lists = entries.groupBy("run").agg(F.min("a").alias("first"), F.count("*").alias("sets")).filter("sets > 1").drop("sets")
    shared = stored(entries.join(lists, "run"), "index-lists")

    # Sizes and sketches tell which sets are worth comparing with the first one.
    x, y = (alone.select(F.col("doc_id").alias(k), F.struct("n_shingles", *SKETCH).alias(f"of_{k}")) for k in "ab")
    of_a, of_b = F.col("of_a"), F.col("of_b")
    differ = sum((F.bit_count(of_a[s].bitwiseXOR(of_b[s])) for s in SKETCH), F.lit(0))
    near = (100 * F.least(of_a.n_shingles, of_b.n_shingles) >= percent * F.greatest(of_a.n_shingles, of_b.n_shingles)) & (differ <= sketch_limit(percent))
    firsts = shared.filter("first != a").select(F.col("first").alias("a"), F.col("a").alias("b")).distinct().join(x, "a").join(y, "b").filter(near).select("a", "b").distinct()
    wanted = key_filter(shared.select("a").distinct(), "a")
    members = stored(_members(named, size, wanted), "members")
    answers = stored(_compared(firsts, members, percent), "answers")
    groups = components(answers.filter("linked").select("a", "b").unionByName(copies))
    seen = answers.groupBy("b").agg(F.min(F.struct("a", "distance")).alias("seen"))
    known = (alone.select(F.col("doc_id").alias("a"), *PARITY).join(groups.withColumnRenamed("id", "a"), "a", "left")
             .join(seen.withColumnRenamed("b", "a"), "a", "left").withColumn("component", F.coalesce("component", "a")))

    heads = (shared.filter("a = first").select("run", "first").distinct().join(groups.withColumnRenamed("id", "first"), "first", "left")
             .select("run", F.coalesce("component", "first").alias("first_component")))
    placed = shared.join(known, "a").join(heads, "run")
    rest = _may_link(stored(placed.drop("first"), "placed-entries"), percent).join(answers.select("a", "b"), ["a", "b"], "left_anti")
    linked = _compared(rest, members, percent).filter("linked").select("a", "b")
    reached = components(linked.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    return (sets.select("doc_id", "n_shingles").join(reached, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
