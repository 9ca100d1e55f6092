"""Repair the structure of conversations with the fewest costly edits.

A well-formed conversation has an optional system message and then pairs of a user's and an assistant's
message.  What a conversation needs is a shortest path in a lattice: a node says how many messages are
dealt with and which role spoke last, an arc is an edit.  The path is found by auction.  Every node has a
price, never above what the rest of the way costs.  A path grows from its last node along the cheapest
arc; where no arc is worth the node's price, the price rises and the path shrinks by that node.  Nodes
take their turn from the end of the conversation to its start and keep their prices, so each auction is
short and all prices end exact.  Arcs that cost just the difference of their prices lie on cheapest ways,
and the one with the first edit in the alphabet is followed.

Only roles and faults, a few bytes a message, are gathered for a conversation; texts stay in rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.graphs import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}

#: Left in place, a message that breaks off costs this much.
TRUNCATED_COST = 1

#: Who may speak after whom, by initials; the empty one is the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_LAST = tuple(_NEXT)
_ROLES = {"u": "user", "a": "assistant"}

_WORD = r"[^\x20\x09-\x0D]"
_SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"


def find_faults(messages: DataFrame) -> DataFrame:
    """Every message with its ``place`` in the order of conversations and turns, and its first ``fault``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null turns come first, and equal turns are
    ordered by role and text.  A null role or text counts as one blank; rows without ``conv_id`` are one
    conversation.  Faults are ``blank`` (no word), ``duplicate`` (role and text as in an earlier message of the
    conversation) and ``truncated`` (not ended by a full stop, question or exclamation mark).
    """
    rows = messages.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Sorted by ranges, so a long conversation is spread over tasks; written, so that places stay the same.
    placed = stored(rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text").withColumn("place", F.monotonically_increasing_id()), "placed-messages")
    digest = F.sha2("text", 256).alias("digest")
    first = placed.groupBy("conv_id", "role", digest).agg(F.min("place").alias("place"), F.count("*").alias("n")).filter("n > 1")
    repeated = first.select(*[F.col(c).alias(f"first_{c}") for c in ("conv_id", "role", "digest", "place")])
    same = F.col("conv_id").eqNullSafe(F.col("first_conv_id")) & (F.col("role") == F.col("first_role")) & (F.sha2("text", 256) == F.col("first_digest"))
    fault = (F.when(~F.col("text").rlike(_WORD), "blank").when(F.col("place") > F.col("first_place"), "duplicate")
             .when(~F.col("text").rlike(_SENTENCE_END), "truncated"))
    return placed.join(repeated, same, "left").select(*placed.columns, fault.alias("fault"))


def _arcs(codes: str, done: int, last: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edits at a node in alphabetical order, each with its cost and the node it leads to.

    A message's code is the initial of its role (``x`` for unknown ones), in upper case if it is truncated, or ``-`` if
    it must go.
    """
    left, code = done < len(codes), codes[done:done + 1]
    if left:
        yield DELETE, COST[DELETE], (done + 1, last)
    reply = _NEXT[_LAST[last]][-1]
    yield INSERT, COST[INSERT], (done, _LAST.index(reply))
    if left and code != "-":
        extra = TRUNCATED_COST * code.isupper()
        if code.lower() in _NEXT[_LAST[last]]:
            yield KEEP, COST[KEEP] + extra, (done + 1, _LAST.index(code.lower()))
        yield REROLE, COST[REROLE] + extra, (done + 1, _LAST.index(reply))


@lru_cache(maxsize=4096)
def cheapest_edits(codes: str) -> tuple[int, str, str]:
    """The least cost, its edits, and for each edit the initial of the role that is then there (``-`` for none).

    Of several cheapest ways the first in the alphabet is taken.
    """
    goals = {(len(codes), 0), (len(codes), _LAST.index("a"))}
    price = [[0] * len(_LAST) for _ in range(len(codes) + 1)]
    exact = set(goals)
    for start in ((done, last) for done in range(len(codes), -1, -1) for last in range(len(_LAST))):
        if start[1] == 0 and start[0] < len(codes):
            # No edit costs less than nothing, so the next message's lowest price is a safe and near start.
            price[start[0]] = [min(price[start[0] + 1])] * len(_LAST)
        path = [start]
        while path[-1] not in exact:
            done, last = path[-1]
            worth, node = min((cost + price[to[0]][to[1]], to) for _, cost, to in _arcs(codes, done, last))
            if worth == price[done][last]:
                path.append(node)
            else:
                price[done][last] = worth
                if len(path) > 1:
                    path.pop()
        exact.update(path)
    node, edits, roles = (0, 0), [], []
    while node not in goals:
        edit, node = next((edit, to) for edit, cost, to in _arcs(codes, *node) if cost + price[to[0]][to[1]] == price[node[0]][node[1]])
        edits.append(edit)
        roles.append("-" if edit == DELETE else _LAST[node[1]])
    return price[0][0], "".join(edits), "".join(roles)


_PLAN = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "steps array<struct<place: long, edit: string, role: string>>")


def plan_repairs(messages: DataFrame) -> DataFrame:
    """For every conversation of ``find_faults``: what is wrong with it and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other; ``audit`` has the
    initials of the edits in order.  Blank and duplicate messages are deleted.  In ``steps``, an inserted message
    has no place, and ``role`` is null where a message keeps its own or goes.
    """
    initial = F.substring("role", 1, 1)
    code = F.struct("place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"), F.coalesce("fault", F.lit("")).alias("fault"))
    gathered = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(code)).alias("codes"))

    def plan(codes: pa.StructArray) -> dict:
        turns = codes.field("turn").drop_null().to_numpy()
        roles, faults = "".join(codes.field("role").to_pylist()), codes.field("fault").to_pylist()
        cost, audit, then = cheapest_edits("".join("-" if f in ("blank", "duplicate") else r.upper() if f else r for r, f in zip(roles, faults)))
        places = iter(codes.field("place").to_pylist())
        steps = [{"place": None if e == INSERT else next(places), "edit": e, "role": _ROLES[r] if e in (INSERT, REROLE) else None} for e, r in zip(audit, then)]
        return {"gaps": int(turns.max() - turns.min() + 1 - len(np.unique(turns))) if len(turns) else 0, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))), "cost": cost, "audit": audit, "steps": steps}

    step = pa.list_(pa.struct([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))
    plan_type = pa.struct([*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("steps", step)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                codes = part.column("codes")
                plans = pa.array([plan(codes.slice(k, 1).flatten()) for k in range(len(codes))], plan_type)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *plans.flatten()], ["conv_id", *plan_type.names])

    return gathered.mapInArrow(run, f"conv_id {dict(messages.dtypes)['conv_id']}, {_PLAN}")


def apply_repairs(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of the mended conversations: ``conv_id``, ``seq`` (their order), ``role``, ``text`` and ``edit``.

    Inserted messages have an empty text.
    """
    steps = plans.select("conv_id", F.posexplode("steps").alias("seq", "step")).select("conv_id", "seq", "step.*").filter(F.col("edit") != DELETE)
    texts = messages.select("place", F.col("role").alias("own_role"), "text")
    return steps.join(texts, "place", "left").select("conv_id", "seq", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
