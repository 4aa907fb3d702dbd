"""Repairs of conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from ridgeline.llm import turn_repair
from ridgeline.llm.turn_repair import START, conversation_reports, repair_conversations, cheapest_edits

TURNS = "conv_id long, turn long, role string, text string, chunk string, edits int, sign string, long string"


def cheapest(signs):
    """Cost and letters of the cheapest edits, by trying all in the order of cost and letters."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, letters, place, roles = heapq.heappop(waiting)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if place == len(signs) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if place < len(signs):
            sign = signs[place]
            extra = 3 if sign.isupper() else 0
            heapq.heappush(waiting, (cost + 4, letters + "D", place + 1, roles))
            if sign != "-":
                heapq.heappush(waiting, (cost + extra, letters + "K", place + 1, roles + sign.lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + extra + 3, letters + "R", place + 1, roles + role))
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, letters + "I", place, roles + role))


def test_all_short_conversations():
    for size in range(4):
        for signs in itertools.product("suaxSUA-", repeat=size):
            assert cheapest_edits("".join(signs), START, None) == cheapest("".join(signs)), signs


def test_some_longer_conversations():
    chance = random.Random(5)
    for _ in range(60):
        signs = "".join(chance.choices("suaUA-x", [1, 5, 5, 1, 1, 1, 1], k=chance.randrange(4, 9)))
        assert cheapest_edits(signs, START, None) == cheapest(signs), signs


def expected_report(turns):
    """Faults, cost, letters and digest of one conversation, turn by turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    signs, faults, seen = "", {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        sign = role[:1] if role[:1] in tuple("sua") else "x"
        signs += "-" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
        if fault:
            faults[fault] += 1
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(t[1] or "")[:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters = cheapest_edits(signs, START, None)
    lines, place = [], 0
    for letter in letters:
        if letter in "KRI" :
            due = "assistant" if lines and lines[-1][0] == "u" else "user"
            role, text = (due, "") if letter == "I" else (turns[place][1] if letter == "K" else due, turns[place][2] or "")
            lines.append(f"{role}:{text}")
        place += letter != "I"
    return (gaps, *faults.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("part, chunk", [(64, 4096), (3, 8), (1, 2)])
def test_reports_do_not_depend_on_the_parts(spark, monkeypatch, part, chunk):
    monkeypatch.setattr(turn_repair, "PART_TURNS", part)
    monkeypatch.setattr(turn_repair, "CHUNK_TURNS", chunk)
    chance = random.Random(9)
    conversations = {None: [(0, "user", "Who?"), (1, "assistant", "Me.")], -1: [(None, None, None)]}
    for conversation in range(60):
        turns = []
        for turn in range(chance.randrange(1, 24)):
            role = chance.choice(["user", "assistant"]) if chance.random() < 0.3 else ["user", "assistant"][turn % 2]
            role = chance.choice(["system", None, "tool"]) if chance.random() < 0.1 else role
            text = chance.choice(["", " \n", None, "Yes.", "No é", "And then"]) if chance.random() < 0.3 else f"Turn {turn}! \n"
            turns += [(None if chance.random() < 0.05 else turn, role, text)] * chance.choice([1] * 9 + [2])
        conversations[conversation] = turns
    rows = [(c, *turn, "clash", 0, "clash", "clash") for c, turns in conversations.items() for turn in turns]
    found = conversation_reports(repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5))).collect()
    assert {row.conv_id: tuple(row)[1:] for row in found} == {c: expected_report(turns) for c, turns in conversations.items()}
    assert len(found) == len(conversations)


def test_a_very_long_conversation_and_an_empty_table(spark):
    turns = [(1, i, ["user", "assistant"][i % 2 if i % 7 else 0], f"Turn {i}.") for i in range(3000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    report = conversation_reports(repair_conversations(table)).first()
    assert report.cost > 0 and report.gaps == 0 and len(report.audit) >= 3000
    assert conversation_reports(repair_conversations(table.limit(0))).count() == 0
