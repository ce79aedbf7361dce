"""Remove passages that an earlier document already has.

Every line, and within longer lines every sentence, is normalised and hashed;
over the whole corpus the earliest occurrence of a hash stays.  Where later ones
follow each other and together are long enough to be a passage, they are cut out of
their text, with their original positions kept on record; a single sentence that
occurs elsewhere stays.  Sentences catch passages that stand inside a paragraph or in
a copy with small changes.  Short lines, as in code, verse, lists and tables, are
compared in groups.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Units of fewer words stay: they repeat by chance and mean little.
LEAST_WORDS = 5
#: Repeats that follow each other are cut from this number of words on.
PASSAGE_WORDS = 20
#: A group of short lines ends at this many words at the latest.
MOST_GROUPED_WORDS = 20
#: Letters that count as one word in scripts without spaces between words.
LETTERS_PER_WORD = 2
_ENDS = re.compile(r"\n\s*|[.!?]+[\"')\]]*\s+|[。！？｡]+[\"'」』）”’]*\s*|\Z")
# Thai to Tibetan, Burmese, Khmer, Japanese and Chinese letters.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def text_units(text: str) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, end, words and 96-bit digest (a long and an int) of every unit that is long enough to compare.

    Units end with the line or, in a longer line, with the first sentence that completes ``LEAST_WORDS``.
    Consecutive lines that are shorter form groups of at least as many words.  Which line ends a group
    depends on that line's own words, so groups soon fall into step in copies with different lines before them.
    """
    import xxhash

    def unit(start: int, end: int, words: list[str], length: int) -> tuple[int, int, int, int, int]:
        digest = xxhash.xxh3_128_intdigest(" ".join(words).encode("utf-8", "replace"))
        return start, end, length, (digest & (2**64 - 1)) - 2**63, (digest >> 64 & (2**32 - 1)) - 2**31

    unspaced = _UNSPACED.search(text) is not None
    start = 0
    short: list[tuple[int, int, list[str], int]] = []  # the short lines right before ``start``
    for mark in _ENDS.finditer(text):
        end = mark.end()
        words = text[start:end].lower().split()
        length = len(words)
        if unspaced:
            length = max(length, len(_UNSPACED.findall(text, start, end)) // LETTERS_PER_WORD)
        if length >= LEAST_WORDS:
            yield from (unit(*group) for group in line_groups(short))
            yield unit(start, end, words, length)
            short = []
        elif "\n" not in mark.group() and end < len(text):
            continue
        elif words:
            short.append((start, end, words, length))
        start = end
    yield from (unit(*group) for group in line_groups(short))


def line_groups(lines: list[tuple[int, int, list[str], int]]) -> list[tuple[int, int, list[str], int]]:
    """Start, end, words and length of the groups of consecutive short ``lines`` (start, end, words, length).

    What is too short at the end joins the last group; lines that are too short together form none.
    """
    import xxhash

    groups: list[tuple[int, int, list[str], int]] = []
    start, words, length = None, [], 0
    for line_start, end, line, line_length in lines:
        start = line_start if start is None else start
        words, length = words + line, length + line_length
        ends_group = xxhash.xxh32_intdigest(" ".join(line).encode("utf-8", "replace")) % 2 == 0
        if length >= LEAST_WORDS and ends_group or length >= MOST_GROUPED_WORDS:
            groups.append((start, end, words, length))
            start, words, length = None, [], 0
    if length >= LEAST_WORDS:
        groups.append((start, lines[-1][1], words, length))
    elif words and groups:
        first, _, before, length_before = groups.pop()
        groups.append((first, lines[-1][1], before + words, length_before + length))
    return groups


def long_passages(repeats: list[dict], least_words: int) -> list[dict]:
    """Those of a text's repeated units, in order, that stand in a row of at least ``least_words`` words."""
    rows: list[list[dict]] = []
    for unit in repeats:
        if rows and rows[-1][-1]["place"] + 1 == unit["place"]:
            rows[-1].append(unit)
        else:
            rows.append([unit])
    return [unit for row in rows if sum(u["words"] for u in row) >= least_words for unit in row]


def remove_repeated_passages(documents: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``documents`` (doc_id, text) without the passages that occur earlier, by doc_id and position.

    Units are compared without regard to case and white space.  Returns per row doc_id, text, n_removed and
    removed: start and end in the original text, in characters, and first_doc_id, where the passage stays.  A
    null text is empty.  Rows that share a doc_id count as one place; rows without one lose nothing.
    """
    names = ("doc_id", "place", "start", "end", "words", "digest", "digest_rest")
    kinds = pa.schema([(n, pa.int64() if n in ("doc_id", "digest") else pa.int32()) for n in names])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column(0).to_pylist(), batch.column(1))
            rows = [(doc_id, place, *unit) for doc_id, text in texts for place, unit in enumerate(text_units(text.as_py() or ""))]
            columns = [pa.array(c, field.type) for c, field in zip(list(zip(*rows)) or [()] * len(names), kinds)]
            yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                text, kept, at = text.as_py() or "", [], 0
                removed = long_passages(repeats.as_py() or [], least_words)
                for unit in removed:
                    kept.append(text[at : unit["start"]])
                    at = unit["end"]
                texts.append("".join([*kept, text[at:]]))
                spans.append([{name: unit[name] for name in ("start", "end", "first_doc_id")} for unit in removed])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(spans, span)], names=["doc_id", "text", "removed"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    units = texts.mapInArrow(digest, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'int'}" for f in kinds))
    units = stage(units, "text-units")
    key, place = ["digest", "digest_rest"], F.struct("doc_id", "start")
    first = units.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    first = stage(first.select(*key, "first"), "repeated-units")  # a join of two tables lets Spark split frequent units
    repeats = (
        units.join(first, key)
        .where(place != F.col("first"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("place", "start", "end", "words", F.col("first.doc_id").alias("first_doc_id")))).alias("repeats"))
    )
    return (
        texts.join(repeats, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, text string, removed array<struct<start: int, end: int, first_doc_id: long>>")
        .select("doc_id", "text", F.size("removed").cast("long").alias("n_removed"), "removed")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus without the passages that an earlier one has."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
