"""Repairs against an exhaustive search and a plain shortest-path search.  All chat turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from retainlift.llm import conversation_repair
from retainlift.llm.conversation_repair import cheapest_edits, conversation_digests, joined_plans, repair_conversations, repair_report, segment_plans

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(roles, faults, inserts=2):
    """All (cost, edits) that give a sound conversation with a few insertions, by trying them all."""
    found = []
    for gaps in itertools.product(range(inserts + 1), repeat=len(roles) + 1):
        if sum(gaps) > inserts:
            continue
        for edits in itertools.product("KRD", repeat=len(roles)):
            if any(f in "bd" and e != "D" for f, e in zip(faults, edits)):
                continue
            options, audit = [["u", "a"]] * gaps[0], "I" * gaps[0]
            for role, edit, gap in zip(roles, edits, gaps[1:]):
                options = options + ([] if edit == "D" else [[role]] if edit == "K" else [["u", "a"]]) + [["u", "a"]] * gap
                audit += edit + "I" * gap
            cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in audit)
            cost += 5 * sum(f == "t" and e != "D" for f, e in zip(faults, edits))
            if any(SOUND.fullmatch("".join(made)) for made in itertools.product(*options)):
                found.append((cost, audit))
    return found


def test_edits_match_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randrange(6)
        roles = "".join(rng.choices("sua?", [2, 5, 5, 1], k=n))
        faults = "".join(rng.choices("-btd", [6, 1, 1, 1], k=n))
        assert cheapest_edits(roles, faults) == min(every_repair(roles, faults)), (roles, faults)


def test_long_conversations_in_segments_match_one_search():
    rng = random.Random(2)
    for n in (1, 9, 40, 333):
        for _ in range(8):
            roles = "".join(rng.choices("sua", [1, 6, 6], k=n))
            faults = "".join(rng.choices("-btd", [8, 1, 1, 1], k=n))
            cuts = sorted({0, n, *(rng.randrange(n + 1) for _ in range(5))})
            parts = [segment_plans(roles[a:b], faults[a:b], a == 0, b == n) for a, b in zip(cuts, cuts[1:])]
            assert joined_plans(parts) == cheapest_edits(roles, faults)


def plain_report(turns):
    """The same report from plain loops, with an exhaustive search."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    seen, faults = set(), ""
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(role[:1] if role[:1] in ("s", "u", "a") else "?" for _, role, _ in turns)
    numbers = [turn for turn, _, _ in turns if turn is not None]
    cost, audit = min(every_repair(roles, faults))
    lines, rows = [], iter(turns)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            due = "assistant" if lines and lines[-1].startswith("u") else "user"
            lines.append(f"{role if edit == 'K' else due}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults.count("b"), faults.count("d"),
            faults.count("t"), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("segment_bits", [1, 8])
def test_reports_match_plain_loops(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", segment_bits)
    rng = random.Random(3)
    texts = ["Hello there.", "What now?", "cut off", "", None, " \t", "Yes!\n", "a.b", "Fine. \r\n"]
    held = {i: [(rng.choice([None, *range(7)]), rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
                 rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for i in range(60)}
    rows = [(i, *t, "x") for i, turns in held.items() for t in turns] + [(None, 1, "user", "Hi.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string").repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table).collect()}
    assert found == {i: plain_report(turns) for i, turns in held.items()}


def test_very_long_and_no_conversations(spark):
    schema = "conv_id string, turn int, role string, text string"
    turns = [("long", i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3_000)]
    report, repaired = repair_conversations(spark.createDataFrame(turns, schema).repartition(4))
    assert [tuple(r) for r in report.collect()] == [("long", 0, 0, 0, 0, 0, 0, "K" * 3_000)]
    text = "\n".join(f"{role}:{text}" for _, _, role, text in turns)
    assert conversation_digests(repaired).first().sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repair_report(spark.createDataFrame([], schema)).count() == 0
