"""Conversation repair against a plain search.  All conversations are made up; some are odd on purpose."""

import heapq
import itertools

import pytest

from pitchside.llm import chat_repair


def searched(codes):
    """The cheapest edits by a search over whole ways, in the order of cost and alphabet."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, done, last = heapq.heappop(heap)
        if done == len(codes) and last in ("", "a"):
            return cost, audit
        if (done, last) in seen:
            continue
        seen.add((done, last))
        reply = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", done, reply))
        if done < len(codes):
            code = codes[done]
            heapq.heappush(heap, (cost + 3, audit + "D", done + 1, last))
            if code != "-":
                if code.lower() == reply or (code.lower() == "s" and last == ""):
                    heapq.heappush(heap, (cost + code.isupper(), audit + "K", done + 1, code.lower()))
                heapq.heappush(heap, (cost + 2 + code.isupper(), audit + "R", done + 1, reply))


@pytest.mark.parametrize("length", range(6))
def test_auction_finds_the_cheapest_and_first_edits(length):
    for codes in map("".join, itertools.product("suaxUA-", repeat=length) if length < 5 else itertools.product("suaU-", repeat=length)):
        assert chat_repair.cheapest_edits(codes)[:2] == searched(codes), codes


def test_long_conversations_take_time_in_proportion():
    cost, audit, _ = chat_repair.cheapest_edits("ua" * 10_000 + "uu" * 5_000)
    assert (cost, len(audit)) == (10_000, 30_000)


def test_messages_are_mended(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", " \n"), (1, 5, "user", "Go on"), (2, None, None, None), (None, 3, "system", "Be brief."), (3, 0, "user", "Alone!")]
    found = chat_repair.stored(chat_repair.find_faults(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, place int")), "faults")
    plans = chat_repair.plan_repairs(found)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    # Deleting "Go on" costs as much as keeping it with a reply, and D comes first.
    assert got == {1: (2, 1, 1, 1, 2, 9, "KKDDD"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 2, "KI")}
    mended = sorted((r.conv_id, r.seq, r.role, r.text) for r in chat_repair.apply_repairs(found, plans).collect())
    assert mended == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (3, 0, "user", "Alone!"), (3, 1, "assistant", "")]


def test_empty_table(spark):
    none = chat_repair.find_faults(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert chat_repair.apply_repairs(none, chat_repair.plan_repairs(none)).count() == 0
