"""Conversation repair against a shortest-path search over made-up turns."""

import heapq
import random

import pytest

from paddock.llm import turn_alignment as A
from paddock.llm.conversations import repair_conversations
from paddock.llm.queries import conversation_audits

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _shortest(turns):
    """The cheapest edits by trying them in order of cost, then audit."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
        for role in NEXT[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 3, audit + "I", i, role))
            if i < len(turns) and turns[i] not in "wxyz":
                broken = 3 * turns[i].isupper()
                if turns[i].lower() == role:
                    heapq.heappush(heap, (cost + broken, audit + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(heap, (cost + broken + 3, audit + "R", i + 1, role))


@pytest.mark.parametrize("block", [2, 5, 32])
def test_edits_are_the_cheapest_and_least(block, monkeypatch):
    monkeypatch.setattr(A, "BLOCK", block)
    A._block.cache_clear()
    draw = random.Random(block)
    for _ in range(600):
        kinds = draw.choice(["suaoSUAOwxyz", "uauauauasUAx", "ua"])
        turns = "".join(draw.choice(kinds) for _ in range(draw.randrange(12)))
        cost, audit = A.cheapest_edits(turns)
        assert (cost, audit) == _shortest(turns), turns
        roles = "".join(role[0] if role else turns[at].lower() for at, role in A.repaired(turns, audit))
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"
    A._block.cache_clear()


def test_long_conversations_are_aligned_in_blocks():
    draw = random.Random(1)
    turns = "".join(draw.choice("suaoUAx") if draw.random() < 0.05 else "ua"[i % 2] for i in range(5000))
    assert A.cheapest_edits(turns) == _shortest(turns)


# Made-up chats with faults put in on purpose.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 2, "assistant", "Hi!"),
         (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 7, "user", "  "), (2, 8, "tool", "So."),
         (3, None, None, None), (4, 0, "assistant", "Yes."), (4, 600, "user", "Sure?"), (4, 900, "assistant", "Yes."),
         (None, 1, "user", "Lost?")]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")
    report, repaired = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    #      gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (0, 0, 0, 1, 0, 3, "KKK"), 2: (1, 1, 1, 0, 3, 11, "KDDR"), 3: (0, 1, 0, 0, 0, 4, "D"),
                   4: (898, 0, 1, 0, 0, 10, "IKKDI"), None: (0, 0, 0, 0, 0, 3, "KI")}
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts[1] == [("system", "Be kind."), ("user", "Hello there"), ("assistant", "Hi!")]
    assert texts[2] == [("user", "Why?"), ("assistant", "So.")]
    assert texts[None] == [("user", "Lost?"), ("assistant", "")] and 3 not in texts


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = conversation_audits(turns.where("conv_id = 1"), turns).collect()
    assert len(got) == 5
    assert {(r.cost, r.audit) for r in got if r.conv_id != 1} == {(0, "")}
    assert len({r.repaired_sha256 for r in got}) == 2
    assert conversation_audits(turns.where("false"), turns.where("false")).count() == 0
