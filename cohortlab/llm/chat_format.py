"""Format conversations as training windows of a token budget.

Turns are written between control marks, with marks inside texts escaped
reversibly.  Running token totals cut a conversation at turn borders into windows
that fit the budget.  Later windows start with the system turn and repeat a
little of the history; the loss mask covers every assistant text once, in the
window where it is new.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import tokens
from cohortlab.llm.tokens import WordIds, vocabulary_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(tokens)

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 512
#: Tokens that a turn's marks cost besides its role and text.
MARK_TOKENS = 3
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(text: str) -> str:
    """Take control marks apart: a backslash becomes two, and ``<|`` gets one in between."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_window(text: str, n_repeated: int = 0) -> list[tuple[str, str, int]]:
    """The turns of a formatted window after the repeated ones: role, text and where the escaped text starts."""
    turns, at = [], 0
    while at < len(text):
        middle = text.index(TEXT, at)
        start = middle + len(TEXT)
        end = text.index(END, start)
        turns.append((unescape(text[at + len(TURN) : middle]), unescape(text[start:end]), start))
        at = end + len(END)
    return turns[n_repeated:]


class _Window:
    """The window being filled for the current conversation."""

    def __init__(self, conversation: int | None, budget: int, history: int):
        self.conversation, self.budget, self.history = conversation, budget, history
        self.number, self.turns, self.used, self.repeated = 0, [], 0, 0
        self.system: tuple[str, str, int] | None = None
        self.recent: deque[tuple[str, str, int]] = deque()

    def add(self, role: str, text: str, cost: int) -> dict | None:
        """Take the next turn; returns the finished window if this turn starts a new one."""
        full = None
        if len(self.turns) > self.repeated and self.used + cost > self.budget:
            full = self.close()
            self.begin(cost)
        if role == "system" and not self.turns and not self.number:
            self.system = (role, text, cost)
        else:
            self.recent.append((role, text, cost))
            while len(self.recent) > 1 and sum(t[2] for t in self.recent) > self.history:
                self.recent.popleft()
        self.turns.append((role, text))
        self.used += cost
        return full

    def begin(self, cost: int) -> None:
        kept = [self.system] if self.system and self.system[2] + cost <= self.budget else []
        room = min(self.history, self.budget - cost - sum(t[2] for t in kept))
        again: list[tuple[str, str, int]] = []
        for turn in reversed(self.recent):
            room -= turn[2]
            if room < 0:
                break
            again.insert(0, turn)
        self.turns = [turn[:2] for turn in kept + again]
        self.used, self.repeated = sum(t[2] for t in kept + again), len(kept + again)

    def close(self) -> dict:
        parts, loss, at = [], [], 0
        for i, (role, text) in enumerate(self.turns):
            head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
            if role == "assistant" and i >= self.repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}{END}")
            at += len(parts[-1])
        window = {"conv_id": self.conversation, "window": self.number, "text": "".join(parts), "loss": loss, "n_repeated": self.repeated}
        self.number += 1
        return window


def chat_windows(
    conversations: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS, vocabulary_path: str | None = None
) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text), one row per window.

    Returns conv_id, window, text, loss (spans of characters under the loss mask) and n_repeated (leading
    turns that an earlier window held).  Turns are taken by turn, then role, then text; null roles and texts
    count as empty.  A single turn over the budget gets a window of its own.  A conversation passes through
    one task in order, of which only the current window is in memory.
    """
    vocabulary = vocabulary_text(vocabulary_path)
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss", _SPANS), ("n_repeated", pa.int64())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, window = WordIds(vocabulary), None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if window is None or window.conversation != conversation:
                    done += [window.close()] if window else []
                    window = _Window(conversation, budget, history)
                cost = MARK_TOKENS + len(words.of(role)) // 4 + len(words.of(text)) // 4
                full = window.add(role, text, cost)
                done += [full] if full else []
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if window:
            yield pa.RecordBatch.from_pylist([window.close()], schema=schema)

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    ordered = conversations.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        fill, "conv_id long, window long, text string, loss array<struct<start: long, end: long>>, n_repeated long"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted windows hold when read back, per conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars and
    loss_sha256 (of the unescaped text under the loss mask), formatted_chars and n_windows.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts, turns, loss = None, None, None, None
        finished = lambda: (now[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2], counts[3])
        for batch in batches:
            rows = []
            for conversation, text, spans, repeated in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "n_repeated"))):
                if now != (conversation,):
                    rows += [finished()] if now else []
                    now, counts, turns, loss = (conversation,), [0, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, said, _ in read_window(text, repeated):
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                    counts[0] += 1
                for span in spans:
                    learnt = unescape(text[span["start"] : span["end"]])
                    loss.update(learnt.encode("utf-8", "replace"))
                    counts[1] += len(learnt)
                counts[2] += len(text)
                counts[3] += 1
            yield table(rows)
        if now:
            yield table([finished()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string() if "sha256" in n else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(names), kinds)], names=names)

    return chat_windows(conversations).mapInArrow(read, ", ".join(f"{n} {'string' if 'sha256' in n else 'long'}" for n in names))
