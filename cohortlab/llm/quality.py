"""Quality rules whose cutoffs provably spare good documents.

Each document gets measures of symbols, capitals, exclamation marks, repeated
words and lines, and words typical of toxic texts.  A document's badness is its
largest measure relative to what good training documents show.  On labelled
documents held out from training, the cutoff of every language is lowered only
as long as an exact binomial bound keeps the share of good documents that it
rejects under a limit; languages with few labels are judged together.  The error is
shared out over the languages, and within one the cutoffs are tested in a fixed
order, so the guarantee holds for all of them together.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.distributions import regularized_beta
from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents at most from which the word list and the measures' scales are learned.
TRAINING_DOCUMENTS = 10_000
#: Words and word beginnings kept at most for each language as typical of toxic texts, the share of its toxic
#: documents that must hold one, and the letters of a word beginning.
LISTED_WORDS, LISTED_SHARE, BEGINNING = 100, 0.1, 4
#: Good documents that a language's cutoff may reject, and the chance that any cutoff breaks this.
REJECTED_SHARE, ERROR = 0.05, 0.05
#: A cutoff must catch this many bad held-out documents for each good one that it rejects.
WORTH = 20
STEPS_PER_UNIT, LAST_STEP = 20, 400

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("symbols", "capitals", "exclamations", "repeats", "dup_lines", "toxic")
#: What a measure has to exceed to count as unusual at all, however clean the training documents are.
FLOORS = (0.02, 0.25, 0.02, 0.25, 0.25, 3.0)

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>"
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(words) < 4:
        return 0
    x = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (x[:-2] * np.uint64(0x9E3779B97F4A7C15) + x[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + x[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= found
    return int(covered.sum())


def word_marks(text: str) -> set[str]:
    """The distinct lower-case words of a text and, with a star behind them, the beginnings of longer ones."""
    words = set(text.encode("utf-8", "replace").translate(_PLAIN).decode().lower().split())
    return words | {word[:BEGINNING] + "*" for word in words if len(word) > BEGINNING}


def measure_text(text: str | None, weights: dict[str, float]) -> tuple[float, ...]:
    """The values of ``COUNTS`` and ``MEASURES`` for one whole text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS) + (0.0,) * len(MEASURES)
    packed = b"".join(words)
    chars = len(packed.decode("utf-8", "replace"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    symbols = len(packed) - len(packed.translate(None, _SYMBOLS))
    repeats = repeated_words(words)
    toxic = sum((weights[mark] for mark in weights.keys() & word_marks(text)), 0.0) if weights else 0.0
    return (
        len(words), chars, symbols, dup_lines, repeats,
        symbols / chars, (len(packed) - len(packed.translate(None, _CAPITALS))) / chars, packed.count(b"!") / chars,
        repeats / len(words), dup_lines / len(lines), toxic,
    )


def measure_documents(documents: DataFrame, weights: dict[str, dict[str, float]]) -> DataFrame:
    """``COUNTS`` and ``MEASURES`` of every document, with its doc_id and lang."""
    names = ["doc_id", "lang", *COUNTS, *MEASURES]
    kinds = [pa.int64(), pa.string()] + [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column(1).to_pylist(), batch.column(2))
            values = list(zip(*(measure_text(text.as_py(), weights.get(lang, {})) for lang, text in texts)))
            values = values or [()] * (len(names) - 2)
            made = [pa.array(v, k) for v, k in zip(values, kinds[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=names)

    schema = ", ".join(f"{n} {'string' if k == pa.string() else 'long' if k == pa.int64() else 'double'}" for n, k in zip(names, kinds))
    return documents.select("doc_id", "lang", "text").mapInArrow(measure, schema)


def toxic_words(documents: DataFrame, training: DataFrame) -> dict[str, dict[str, float]]:
    """Per language, words and beginnings far more frequent in toxic training documents, with their log odds.

    ``training`` (doc_id, toxic) holds at most ``TRAINING_DOCUMENTS`` rows, and a word needs three toxic ones,
    so a third as many languages at most have a list.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))
            found = [(lang, toxic, mark) for lang, toxic, text in rows for mark in ["", *word_marks(text.as_py() or "")]]
            yield pa.RecordBatch.from_pylist([{"lang": lang, "toxic": toxic, "mark": m} for lang, toxic, m in found], schema=kinds)

    kinds = pa.schema([("lang", pa.string()), ("toxic", pa.int32()), ("mark", pa.string())])
    counts = (
        documents.join(F.broadcast(training), "doc_id")
        .select("lang", "toxic", "text")
        .mapInArrow(marks, "lang string, toxic int, mark string")
        .groupBy("lang", "mark")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_other"))
    )
    counts = stage(counts, "word-marks")
    sizes = counts.where("mark = ''").select("lang", F.col("in_toxic").alias("toxic"), F.col("in_other").alias("other"))
    odds = F.log((F.col("in_toxic") + 0.5) / (F.col("toxic") + 1)) - F.log((F.col("in_other") + 0.5) / (F.col("other") + 1))
    listed = (
        counts.where("mark <> '' AND in_toxic >= 3")
        .join(F.broadcast(sizes), "lang")
        .where(F.col("in_toxic") >= LISTED_SHARE * F.col("toxic"))
        .select("lang", "mark", odds.alias("weight"))
        .where("weight > 3")
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "mark")))
        .where(F.col("place") <= LISTED_WORDS)
    )
    weights: dict[str, dict[str, float]] = {}
    for row in listed.collect():
        weights.setdefault(row["lang"], {})[row["mark"]] = float(row["weight"])
    return weights


def choose_cutoff(good: np.ndarray, bad: np.ndarray, error: float) -> int | None:
    """The step from which on to reject, given good and bad held-out documents by step of badness.

    Steps are tested from the worst downwards, and testing ends at the first one where the binomial bound
    on the share of rejected good documents is over ``REJECTED_SHARE``; so each tested step holds at level
    ``error``.  Among those, the one that catches most bad documents for the good ones it costs is chosen.
    """
    total, best, chosen = int(good.sum()), 0, None
    rejected_good = np.cumsum(good[::-1])[::-1]
    rejected_bad = np.cumsum(bad[::-1])[::-1]
    for step in range(len(good) - 1, 0, -1):
        k = int(rejected_good[step])
        if k >= total or regularized_beta(total - k, k + 1, 1 - REJECTED_SHARE) > error:
            break
        worth = int(rejected_bad[step]) - WORTH * k
        if worth > best:
            best, chosen = worth, step
    return chosen


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document; one row per row of ``documents`` (doc_id, text, lang).

    ``labels`` (doc_id, quality, toxic) name good documents (quality 1, toxic 0) and bad ones.  Returns
    doc_id, the ``COUNTS``, base_failed (under 50 words, or more than half of them repeated), kept, lang and
    badness.  Languages with too few labelled documents to prove a cutoff of their own share one; if they have
    too few together, they reject nothing beyond the base rules.  A null text has no words; a null language is
    one of its own; labels with nulls are not used.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), F.col("toxic").cast("int"))
    labels = labels.dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    training = (
        labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    training = stage(training, "quality-training")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    texts = documents.select(F.col("doc_id").cast("long"), lang, F.col("text").cast("string"))
    weights = toxic_words(texts, training.select("doc_id", F.greatest("toxic", F.lit(0)).alias("toxic")))
    measured = stage(measure_documents(texts, weights), "quality-measures")

    good = F.broadcast(training.where("quality = 1 AND toxic = 0").select("doc_id"))
    usual = measured.join(good, "doc_id").agg(*(F.percentile(m, 0.99).alias(m) for m in MEASURES)).first()
    scales = [max(floor, usual[m] or 0.0) for m, floor in zip(MEASURES, FLOORS)]
    badness = F.greatest(*(F.col(m) / s for m, s in zip(MEASURES, scales)))
    step = F.least(F.floor(badness * STEPS_PER_UNIT), F.lit(LAST_STEP)).cast("int")

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.select("doc_id", "lang", *COUNTS, badness.alias("badness"), step.alias("step"), base_failed.alias("base_failed"))
    held_out = labels.join(F.broadcast(training.select("doc_id")), "doc_id", "left_anti")
    is_good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("long")
    steps = (
        judged.where(~F.col("base_failed"))
        .select("doc_id", "lang", "step")
        .join(held_out, "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum(is_good).alias("good"), F.sum(1 - is_good).alias("bad"))
    )
    steps = stage(steps, "quality-steps")
    per_language = stage(steps.groupBy("lang").agg(F.sum("good").alias("good")), "quality-languages")
    error = ERROR / max(1, per_language.count())
    # With fewer good documents than this, the bound is over the limit even if none of them is rejected.
    needed = math.ceil(math.log(error) / math.log(1 - REJECTED_SHARE))
    own = per_language.where(F.col("good") >= needed).select("lang", F.col("lang").alias("stratum"))

    def cutoff(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2, LAST_STEP + 1), dtype=np.int64)
        np.add.at(counts, (slice(None), rows["step"]), rows[["good", "bad"]].to_numpy().T)
        chosen = choose_cutoff(counts[0], counts[1], error)
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "cutoff": [LAST_STEP + 1 if chosen is None else chosen]})

    strata = steps.join(own, "lang", "left").groupBy("stratum", "step").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    cutoffs = stage(strata.groupBy("stratum").applyInPandas(cutoff, "stratum string, cutoff int"), "quality-cutoffs")
    shared = cutoffs.where("stratum IS NULL").first()
    passed = F.col("step") < F.coalesce("cutoff", F.lit(shared["cutoff"] if shared else LAST_STEP + 1))
    return (
        judged.join(cutoffs.withColumnRenamed("stratum", "lang"), "lang", "left")
        .withColumn("kept", ~F.col("base_failed") & passed)
        .select("doc_id", *COUNTS, "base_failed", "kept", "lang", "badness")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
