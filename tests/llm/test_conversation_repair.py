"""Conversation repair: cheapest edits against a search of all of them, and repaired turns."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from ragspark.llm import conversation_repair
from ragspark.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations, repair_report

LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def every_way(turns: str) -> tuple[int, str]:
    """The cheapest edits, by growing all of them in order of cost and letters."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(ways)
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(ways, (cost + 5, letters + "I", at, due))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(ways, (cost + 2, letters + "D", at + 1, last))
            stays = cost + 5 * turn.isupper()
            if turn != "x":
                heapq.heappush(ways, (stays + 1, letters + "R", at + 1, due))
            if (last, turn.lower()) in LEGAL:
                heapq.heappush(ways, (stays, letters + "K", at + 1, turn.lower()))


@pytest.mark.parametrize("part", [64, 5, 1])
def test_edits_are_the_cheapest_and_ascii_least(monkeypatch, part):
    monkeypatch.setattr(conversation_repair, "PART", part)
    draw = random.Random(part)
    for _ in range(1500):
        turns = "".join(draw.choices("suaoSUAOxuauaua", k=draw.randrange(14)))
        assert cheapest_edits(turns) == every_way(turns), turns


def test_a_long_conversation():
    draw = random.Random(1)
    turns = "".join(t if draw.random() > 0.2 else draw.choice(["", "U", "x", "u"]) for t in "s" + "ua" * 1500)
    assert cheapest_edits(turns) == every_way(turns)


# Chat turns made up for the test.
CHATS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
    (2, 0, "system", "Be kind."), (2, 1, "user", " \t\n"), (2, 2, "user", "Why?"), (2, 5, "assistant", "So. \n"),
    (3, 0, "user", "A."), (3, 0, "user", "A."), (3, 1, "user", "B."),
    (4, None, None, None),
    (5, 3, "user", "Cut off"), (5, 4, "assistant", "Yes."), (5, 5, "", "x" * 100_000 + "."),
    (None, 1, "tool", "Done."), (None, 2, "assistant", "Good."),
]
SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def test_faults_and_repairs(spark):
    chats = spark.createDataFrame([(*row, "clash") for row in CHATS], SCHEMA)
    audits = audit_conversations(chats)
    got = {r[0]: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 1, 0, 0, 1, 2, "KDKK"),
        3: (0, 0, 1, 0, 2, 3, "KDR"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 1, 1, 4, "DRR"),
        None: (0, 0, 0, 0, 1, 1, "RK"),
    }
    turns = {}
    for r in sorted(repair_conversations(chats, audits).collect(), key=lambda r: r.step):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns == {1: ["user:Hi.", "assistant:Hello!"], 2: ["system:Be kind.", "user:Why?", "assistant:So. \n"],
                     3: ["user:A.", "assistant:B."],
                     5: ["user:Yes.", "assistant:" + "x" * 100_000 + "."], None: ["user:Done.", "assistant:Good."]}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(chats).collect()}
    assert digests == {i: sha256("\n".join(turns.get(i, [])).encode()).hexdigest() for i in got}


def test_inserted_turns_and_no_rows(spark):
    # Chat turns made up for the test: six sound ones after an answer without a question.
    roles = ["assistant", "assistant", "user", "assistant", "user", "assistant"]
    chats = spark.createDataFrame([(1, i, role, f"{i}.") for i, role in enumerate(roles)], "conv_id long, turn int, role string, text string")
    assert audit_conversations(chats).first().audit == "RKKKKK"
    assert [(r.edit, r.role, r.text) for r in repair_conversations(
        chats.where("turn = 1"), spark.createDataFrame([(1, "IK")], "conv_id long, audit string")).collect()] == [
            ("I", "user", ""), ("K", "assistant", "1.")]
    assert repair_report(chats.limit(0)).collect() == []
