"""Chat transcripts from event logs: fold each conversation's events into messages and render them.

Everything is made of built-in functions.  An event log has ``conv_id``, ``seq`` (the order of
events in a conversation), ``message_id``, ``kind``, ``role`` and ``text``:

* ``message`` opens a message with a first text,
* ``delta`` adds text to it, as a streamed answer arrives,
* ``edit`` replaces what the message says,
* ``regenerate`` drops what it says; the deltas that follow give the new answer.

A rendered turn is ``<|role|>``, a line break, its text, ``<|end|>`` and a line break.  Inside roles
and texts a backslash is written ``\\b`` and ``<`` is written ``\\l``, so no text can contain a
control string, and reading the rendered form back gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN_END = "<|end|>\n"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message_id``, ``seq`` (of its first event), ``role``, ``text``.

    Null texts are empty, a null or unknown kind counts as ``delta``, and events with equal ``seq``
    apply in the order of kind and text.  The role is that of the first event that names one.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    event = F.struct("seq", kind.alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")
    replaces = F.max(F.when(kind.isin("message", "edit", "regenerate"), event))
    folded = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_list(event)).alias("events"), replaces.alias("since"))
    # What is said since the last event that replaced the text; a regeneration itself says nothing.
    said = F.filter("events", lambda e: F.col("since").isNull() | (e >= F.col("since")))
    text = F.array_join(F.transform(said, lambda e: F.when(e.kind == "regenerate", "").otherwise(e.text)), "")
    role = F.get(F.filter("events", lambda e: e.role.isNotNull()), F.lit(0)).role
    return folded.select("conv_id", "message_id", F.get("events", F.lit(0)).seq.alias("seq"), role.alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Turns follow ``seq``, then ``message_id``.  ``loss_spans`` lists start and length, in characters
    of ``formatted``, of every text by the role ``learn``.  A null role is rendered as an empty one.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit("<|"), escape(role), F.lit("|>\n"))
    turn = F.struct("seq", "message_id", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"), (role == learn).alias("learn"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t.body, F.lit(_TURN_END))), "")
    sizes = F.transform("turns", lambda t: F.struct(F.length(t["head"]).alias("head"), F.length(t.body).alias("body"), t.learn.alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        span = F.array(F.struct((state.at + t["head"]).alias("start"), t.body.alias("length")))
        return F.struct((state.at + t["head"] + t.body + len(_TURN_END)).alias("at"),
                        F.when(t.learn, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return turns.select("conv_id", formatted.alias("formatted"), F.aggregate(sizes, start, step, lambda s: s.spans).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        cut = F.instr(part, "|>\n")
        return F.struct(unescape(F.substring(part, F.lit(3), cut - 3)).alias("role"), unescape(F.substring(part, cut + 3, F.length(part))).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>\n"), lambda part: part != ""), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, put together."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")
