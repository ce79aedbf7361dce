"""Repairs of conversations against all possible edits; the conversations are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from cohortlab.llm import conversation_repair
from cohortlab.llm.conversation_repair import lightest_repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit int, part string"


def edited(turns, audit):
    """Roles and texts after the edits, or None if no roles make the result whole."""
    left, out = iter(turns), []
    for edit in audit:
        role, text = ("?", "") if edit == "I" else next(left)
        if edit != "D":
            out.append([role if edit == "K" else "?", text])
    start = 1 if out and out[0][0] == "system" else 0
    for i, turn in enumerate(out[start:]):
        turn[0] = ("user", "assistant")[i % 2] if turn[0] == "?" else turn[0]
    whole = re.fullmatch("(s?(ua)+)?", "".join((role or " ")[0] for role, _ in out))
    return out if whole else None


def cheapest(turns, faults):
    """Tries all edits with up to two inserted turns in each place."""
    best = (0, "") if not turns else (99, "")
    options = [("D",) if fault in ("blank", "duplicate") else ("D", "K", "R") for fault in faults]
    for edits in itertools.product(*options):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            if sum(inserts) > 3:
                continue
            audit = "I" * inserts[0] + "".join(e + "I" * n for e, n in zip(edits, inserts[1:]))
            cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in audit)
            cost += sum(5 for e, fault in zip(edits, faults) if e != "D" and fault == "truncated")
            if (cost, audit) < best and edited(turns, audit) is not None:
                best = cost, audit
    return best


def test_repairs_are_the_cheapest_of_all_edits(monkeypatch):
    picks = random.Random(4)
    for block in (1024, 2):  # long conversations are settled in blocks
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
        for _ in range(150):
            turns = [(picks.choice(["system", "user", "assistant", "tool", ""]), "x") for _ in range(picks.randint(0, 4))]
            faults = [picks.choice(["", "", "", "blank", "truncated"]) for _ in turns]
            assert lightest_repair([(role[:1], fault) for (role, _), fault in zip(turns, faults)]) == cheapest(turns, faults)


def test_a_very_long_conversation_is_repaired_whole():
    turns = [("s", "")] + [("u", ""), ("a", ""), ("a", "duplicate")] * 20_000
    assert lightest_repair(turns) == (40_000, "K" + "KKD" * 20_000)


def test_reports_equal_hand_made_ones(spark):
    told = {
        1: [(0, "system", "Be kind."), (1, "user", "Why?"), (2, "assistant", "So."), (2, "assistant", "So."), (5, "user", "And")],
        2: [(None, None, None), (3, "user", " \n")],
        3: [(0, "assistant", "Hello."), (1, "user", "Hi! \t"), (1, "user", "hi."), (2, "user", "Hi! \t")],
        None: [(0, "user", "A?"), (1, "assistant", "B.")],
    }
    rows = [(conv, *turn, 1, "x") for conv, turns in told.items() for turn in turns]
    known = spark.createDataFrame([(4,), (4,), (1,)], "conv_id long")
    found = {r[0]: r[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4), known).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (2, 0, 1, 1, 1, 4, "KKKDD", digest("system:Be kind.", "user:Why?", "assistant:So."))
    assert found[2] == (0, 2, 0, 0, 1, 4, "DD", digest())
    assert found[3] == (0, 0, 1, 0, 2, 5, "DKRD", digest("user:Hi! \t", "assistant:hi."))
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:A?", "assistant:B."))
    assert found[4] == (0, 0, 0, 0, 0, 0, "", digest())
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text", ["word " * 200_000 + ".", "?" * 300_000])
def test_very_long_texts(spark, text):
    rows = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    (found,) = repair_report(rows).collect()
    assert found.audit == "KK" and found.repaired_sha256 == hashlib.sha256(f"user:{text}\nassistant:Yes.".encode()).hexdigest()
