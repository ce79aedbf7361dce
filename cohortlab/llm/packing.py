"""Pack documents into fixed-length training sequences by a cutting-stock plan.

Every document is cut into full sequences and a rest.  The rests are counted
by length; a linear program over patterns (which lengths share a sequence)
finds the fewest sequences for that histogram, and new patterns come from a
knapsack that prices each length by the program's dual values.  The rounded
patterns are then handed out to the documents by their rank within their
length class.  The plan depends only on the histogram, whose size is bounded by
the sequence length, not by the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.staging import running_total, stage
from cohortlab.llm.tokens import document_pieces, vocabulary_text
from cohortlab.plans.tables import read_table

SEQUENCE_TOKENS = 2048
#: The linear program stops when its value is proven to be within this share of the optimum.
GAP = 0.001
#: Calls of the knapsack at most; the plan places every item whenever it stops.
MOST_PRICINGS = 40


def _knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, list[np.ndarray]]:
    """Fill one sequence as valuably as possible, by dynamic programming over the room used.

    Returns the best value, and the best pattern that holds each size at least once.
    """
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)  # the size placed last
    used = np.zeros(capacity + 1, dtype=np.int64)  # the room that the best filling takes up
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        totals = value[room - sizes[: fitting[room]]] + prices[: fitting[room]]
        best = int(totals.argmax())
        if totals[best] > value[room - 1]:
            value[room], last[room], used[room] = totals[best], best, room
        else:
            value[room], used[room] = value[room - 1], used[room - 1]
    patterns = []
    for first, size in enumerate(sizes.tolist()):
        pattern = np.zeros(len(sizes))
        pattern[first], room = 1, used[capacity - size]
        while room:
            pattern[last[room]] += 1
            room = used[room - sizes[last[room]]]
        patterns.append(pattern)
    return float(value[capacity]), patterns


def _largest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Patterns that place the items ``left`` of each size, always taking the largest that fits."""
    left, found = left.copy(), []
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), dtype=np.int64)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= int(pattern[i] * sizes[i])
        held = pattern > 0
        count = int((left[held] // pattern[held]).min())
        left -= count * pattern
        found.append((count, pattern))
    return found


def cutting_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern so that ``counts[size]`` items of each size find room.

    Returns (number of sequences, {size: items in each}) with every item placed exactly once.  A simplex
    method solves the linear program over the patterns known so far; when none of them improves it, the
    knapsack finds new ones, until the program's value is within ``GAP`` of a proven bound.
    """
    whole = [(counts[capacity], {capacity: 1})] if counts.get(capacity) else []
    sizes = np.array(sorted(s for s, n in counts.items() if n and s < capacity), dtype=np.int64)
    if not len(sizes):
        return whole
    demand = np.array([counts[int(s)] for s in sizes], dtype=np.int64)
    known = np.array([pattern for _, pattern in _largest_first(sizes, demand, capacity)], dtype=np.float64)
    basis = np.diag((capacity // sizes).astype(np.float64))
    inverse = np.diag(1.0 / np.diag(basis))
    bound, rounds = float(sizes @ demand) / capacity, 0
    while rounds < MOST_PRICINGS:
        prices = inverse.sum(axis=0)
        gains = known @ prices
        entering, sequences = int(gains.argmax()), float((inverse @ demand).sum())
        if sequences <= bound * (1 + GAP):
            break
        if gains[entering] <= 1 + 1e-7:
            rounds += 1
            prices = np.maximum(prices, 0.0)
            value, patterns = _knapsack(sizes, prices, capacity)
            bound = max(bound, float(prices @ demand) / max(value, 1.0))
            better = [p for p in patterns if p @ prices > 1 + 1e-7]
            if not better:
                break
            known = np.vstack([known, better])
            continue
        column, filled = inverse @ known[entering], inverse @ demand
        ratios = np.where(column > 1e-9, filled / np.where(column > 1e-9, column, 1.0), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = known[entering]
        row = inverse[leaving] / column[leaving]
        inverse -= np.outer(column, row)
        inverse[leaving] = row
    left, plan = demand.copy(), []
    for times, pattern in zip(np.floor(inverse @ demand + 1e-6).astype(np.int64).tolist(), basis.T.astype(np.int64)):
        held = pattern > 0
        times = min(times, int((left[held] // pattern[held]).min()))
        if times > 0:
            left -= times * pattern
            plan.append((times, pattern))
    plan += _largest_first(sizes, left, capacity)
    return whole + [(n, {int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}) for n, p in plan]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place ``pieces`` (doc_id, start, length of 1 to ``capacity``, any further columns) into sequences.

    Adds sequence_id and offset; the pieces of a sequence lie gapless from offset 0 and never exceed
    ``capacity``.  Lengths up to 128 are planned exactly, longer ones rounded up by less than a 64th.
    Repeated rows and null ids are placed like any others; an empty table gives an empty result.  ``pieces``
    is read several times, so pass a stored table.
    """
    spark = pieces.sparkSession
    step = F.expr("shiftleft(1L, greatest(0, length(bin(length - 1)) - 7))")
    sized = pieces.withColumn("size_class", F.least(F.ceil(F.col("length") / step) * step, F.lit(capacity)).cast("long"))
    counts = {r["size_class"]: r["count"] for r in sized.groupBy("size_class").count().collect()}
    slots, sequences, taken = [], 0, dict.fromkeys(counts, 0)
    for count, pattern in cutting_plan(counts, capacity):
        for size, each in pattern.items():
            slots.append((size, taken[size], taken[size] + count * each, count, sequences))
            taken[size] += count * each
        sequences += count
    plan = spark.createDataFrame(slots, "size_class long, first long, last long, sequences long, base long")
    ranked = running_total(
        sized.withColumn("rank_hash", F.xxhash64("doc_id", "start")),
        order="rank_hash", value=F.lit(1), out="rank", groups=["size_class"], ties=["doc_id", "start", "ids_crc32"],
    )
    placed = ranked.join(F.broadcast(plan), "size_class").where("rank >= first AND rank < last")
    before = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"), "doc_id", "start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        placed.withColumn("sequence_id", F.expr("base + (rank - first) % sequences"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack all of their ids into sequences of ``capacity``.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.  A null or empty
    text is a document of one id; other columns are not read.
    """
    pieces = document_pieces(documents, capacity, vocabulary_text(vocabulary_path))
    return pack_pieces(stage(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus, packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
