"""Repair the order of turns in damaged conversations at the least cost.

A whole conversation has perhaps a system turn and then pairs of a user's turn and
an answer.  Repairs are deductions: from a repaired end of a conversation and one
edit of the turn before it follows a longer repaired end.  An agenda holds what was
deduced and always settles the lightest item first, as Knuth's algorithm does for
weighted grammars.  Every deduction costs something or takes in one more turn, so an
item is settled for good, and the search stops when the whole conversation is.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What the edits of a turn cost, and what a truncated turn costs that is not deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns searched at once; longer conversations are settled in blocks from their end.
BLOCK_TURNS = 1024

# What the rest of a conversation must be: anything whole, pairs, an answer first, or pairs or nothing.
WHOLE, PAIRS, ANSWER, MORE = range(4)
# By the rest that follows a turn: the turn's role, and what the rest was before it.
_BEFORE = {WHOLE: (), PAIRS: (("s", WHOLE),), ANSWER: (("u", WHOLE), ("u", PAIRS), ("u", MORE)), MORE: (("a", ANSWER),)}
_AFTER = {"s": PAIRS, "u": ANSWER, "a": MORE}
_ROLES = {"u": "user", "a": "assistant"}
_SPACES = " \t\n\x0b\x0c\r"
_ORDER = ("turn", "role", "text")


def settle_block(turns: list[tuple[str, str]], ends: dict[int, int], goals: set[int]) -> tuple[dict[int, int], bytearray]:
    """The cost of each goal over ``turns`` (role's initial, fault), and the first edit of every settled item.

    An item is a number of turns taken from the end and what they were repaired to; ``ends`` has the costs
    of what follows the block.  An item's first edit also says which item it was deduced from, so among
    equal costs the edits that come first in the alphabet are found by comparing first edits alone.
    """
    agenda = [(cost, 0, 1, rest) for rest, cost in sorted(ends.items())]
    first, costs = bytearray(4 * (len(turns) + 1)), {}
    while len(costs) < len(goals):
        cost, taken, edit, rest = heappop(agenda)
        if first[4 * taken + rest]:
            continue
        first[4 * taken + rest] = edit
        if taken < len(turns):
            role, fault = turns[-1 - taken]
            heappush(agenda, (cost + DELETE, taken + 1, ord("D"), rest))
            if fault not in ("blank", "duplicate"):
                kept = cost + (TRUNCATED if fault else 0)
                for needed, before in _BEFORE[rest]:
                    if role == needed:
                        heappush(agenda, (kept + KEEP, taken + 1, ord("K"), before))
                    elif needed != "s":
                        heappush(agenda, (kept + REROLE, taken + 1, ord("R"), before))
        elif rest in goals:
            costs[rest] = cost
        for needed, before in _BEFORE[rest]:
            if needed != "s":
                heappush(agenda, (cost + INSERT, taken, ord("I"), before))
    return costs, first


def lightest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits (K, R, D and I in order) of the cheapest repair of ``turns`` (role's initial, fault)."""
    costs, blocks = {WHOLE: 0, MORE: 0}, []
    for high in range(len(turns), 0, -BLOCK_TURNS):
        block = turns[max(0, high - BLOCK_TURNS) : high]
        costs, first = settle_block(block, costs, {WHOLE} if high <= BLOCK_TURNS else {WHOLE, PAIRS, ANSWER, MORE})
        blocks.append((block, first))
    edits, rest = [], WHOLE
    for block, first in reversed(blocks):
        left = len(block)
        while (edit := chr(first[4 * left + rest])) != "\x01":
            edits.append(edit)
            if edit != "D":
                rest = _AFTER[block[-left][0] if edit == "K" else "a" if rest == ANSWER else "u"]
            left -= edit != "I"
    return costs[WHOLE], "".join(edits)


def _turns(conversations: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))


def repair_plans(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``conversations`` (conv_id, turn, role, text), and its repair.

    Returns conv_id; gaps (turn numbers missing between the first and the last); the turns whose first fault
    is to be blank, a duplicate (role and text seen earlier) or truncated (no closing mark at the end);
    illegal (neighbours in an order that no whole conversation has); and the cheapest repair's cost and
    audit, its edits in order: K keeps a turn, R gives it the other role, D deletes it, I inserts an empty one.

    Turns are taken by turn (nulls first), then role, then text; null roles and texts count as empty and a
    null conv_id as an id.  ``known`` (conv_id) names conversations to report even if they have no turns.
    A conversation passes through one task in order, which keeps about a hundred bytes of each turn.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def plan(conversation: int | None, numbers: set[int], turns: list[tuple[str, str]]) -> tuple:
        faults = [sum(fault == name for _, fault in turns) for name in ("blank", "duplicate", "truncated")]
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        return conversation, gaps, *faults, illegal, *lightest_repair(turns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, numbers, turns, seen = None, set(), [], set()
        for batch in batches:
            done = []
            for conversation, turn, initial, ending, *content in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (conversation,):
                    done += [plan(*now, numbers, turns)] if now else []
                    now, numbers, turns, seen = (conversation,), set(), [], set()
                if initial is None:
                    continue  # a conversation known by its id
                if turn is not None:
                    numbers.add(turn)
                key = tuple(content)
                fault = "blank" if not ending else "duplicate" if key in seen else "" if ending in ".!?" else "truncated"
                seen.add(key)
                turns.append((initial, fault))
            yield table(done)
        if now:
            yield table([plan(*now, numbers, turns)])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, columns)], names=names)

    rows = _turns(conversations)
    if known is not None:
        rows = rows.unionByName(known.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
    ending = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    facts = ordered.select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), ending.alias("ending"),
        F.xxhash64("role", "text").alias("content"), F.xxhash64(F.lit(1), "text", "role").alias("content_rest"),
    )
    return facts.mapInArrow(read, ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in names))


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of ``conversations`` after the repairs of ``plans`` (conv_id, audit).

    Returns conv_id, turn (from 0, without gaps), role and text, each conversation in order in one task.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, rest, written, done = iter(()), WHOLE, 0, []

        def inserted(conversation: int | None) -> str | None:
            """Write the empty turns due here; returns the edit of the next turn."""
            for edit in edits:
                if edit != "I":
                    return edit
                write(conversation, _ROLES["a" if rest == ANSWER else "u"], "")

        def write(conversation: int | None, role: str, text: str) -> None:
            nonlocal rest, written
            done.append((conversation, written, role, text))
            rest, written = _AFTER[role[0]], written + 1

        for batch in batches:
            for conversation, audit, last, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    edits, rest, written = iter(audit), WHOLE, 0
                elif last:
                    inserted(conversation)
                elif (edit := inserted(conversation)) != "D":
                    write(conversation, role if edit == "K" else _ROLES["a" if rest == ANSWER else "u"], text)
            columns = list(zip(*done)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            done.clear()

    # A conversation's edits come before its turns, and a last row writes what they insert at the end.
    first = plans.select("conv_id", F.lit(0).alias("part"), "audit")
    last = plans.select("conv_id", F.lit(2).alias("part"))
    turns = _turns(conversations).withColumn("part", F.lit(1))
    rows = turns.unionByName(first, allowMissingColumns=True).unionByName(last, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *_ORDER)
    return ordered.select("conv_id", "audit", (F.col("part") == 2).alias("last"), "role", "text").mapInArrow(
        repair, "conv_id long, turn long, role string, text string"
    )


def repair_report(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` with repaired_sha256, the digest of each repaired conversation's lines ``role:text``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, lines = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conversation, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turn == 0:
                    done += [(*now, lines.hexdigest())] if now else []
                    now, lines = (conversation,), hashlib.sha256()
                lines.update(f"{chr(10) * (turn > 0)}{role}:{text}".encode("utf-8", "replace"))
            yield table(done)
        if now:
            yield table([(*now, lines.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        ids, digests = list(zip(*rows)) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["id", "repaired_sha256"])

    plans = stage(repair_plans(conversations, known), "repair-plans")
    digests = repaired_turns(conversations, plans).mapInArrow(digest, "id long, repaired_sha256 string")
    whole = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(*plans.columns, whole)
