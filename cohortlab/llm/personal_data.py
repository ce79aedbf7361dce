"""Find personal data with labelers that vote and a classifier trained on their votes.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers;
what they find always counts.  Around them stand candidates that no pattern settles:
names, numbers that may be phone numbers, and written-out addresses.  Patterns, word
lists and the context vote on every candidate of the corpus, for, against or not at
all.  Expectation-maximisation learns from the counts of all vote patterns how far
each labeler can be trusted.  The resulting probabilities train a classifier on what
the labelers do not see, the exact shape of a candidate and the words beside it, and
the classifier decides which candidates count.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage
from cohortlab.plans.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds that a pattern settles, and kinds that the classifier decides.
SETTLED = ("email", "ip", "card", "phone")
OPEN = ("number", "address", "name")
KINDS = SETTLED + OPEN
#: Candidates of the open kinds count from this probability on.
LEAST_PROBABILITY = 0.9
#: Features are counted in so many places of one table.
FEATURES = 4096
CANDIDATE_FEATURES = 4
#: Characters before and after a candidate that are its context.
CONTEXT = 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z+.,/-])\(?[0-9]{1,8}\)?(?:[ ./-]{1,2}\(?[0-9]{1,8}\)?){0,6}(?![0-9A-Za-z])")
_WRITTEN_AT = re.compile(r" ?[\[(] ?at ?[\])] ?([A-Za-z0-9-]+(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z0-9-]+)+)| at ([A-Za-z0-9-]+(?: dot [A-Za-z0-9-]+)+)")
_WORDS = re.compile(r"[^\W\d_]+")
_OTHER_NUMBERS = re.compile(r"(?:1[0-9]|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:1[0-9]|20)?[0-9]{2}|[0-9]{1,3}(?:[ .][0-9]{3})+|[0-9]+[.-][0-9]+|[0-9]+")

#: Frequent given names in the languages of the corpus.
GIVEN_NAMES = frozenset(
    "Alexander Alice Andrea Andrew Angela Antonio Barbara Camille Carlos Carmen Charles Charlotte Christian Christine "
    "Claudia Daniel David Elena Elizabeth Emily Emma Felix Fernando Francisco Hannah Helena Isabel James Javier Jennifer "
    "Jessica John Jonas Joseph Juan Julia Karen Laura Linda Louis Lucas Manuel Marco Maria Marie Martin Mary Matthew Michael "
    "Miguel Monika Nicolas Oliver Olivia Pablo Patricia Paul Peter Philippe Pierre Richard Robert Sabine Samuel Sarah Sofia "
    "Sophie Stefan Susan Thomas Ursula Victoria Walter William Wolfgang".split()
)
#: Last parts of addresses that people use.
DOMAINS = frozenset("com de edu es eu fr gov info io mx net org uk us".split())
#: Words before personal data, and words before or after what only looks like it.
TELLING = frozenset(
    "call called cell contact contacto correo email fax frau handy herr kontakt mail mobile mobil monsieur madame mr mrs ms name "
    "nombre nom number phone reach señor señora signed sincerely tel telefon teléfono telephone téléphone text whatsapp".split()
)
UNTELLING = frozenset(
    "avenue article bridge chapter college dollars edition euros figure hospital id invoice isbn issue item km meters order page "
    "pages park part people price prize section street score table total university version volume years".split()
)
_NAME = re.compile(rf"\b(?:{'|'.join(sorted(GIVEN_NAMES))})(?: [A-Z]\.)?(?: (?:da|de|del|la|van|von))?(?: [A-Z][^\W\d_A-Z]+){{1,2}}\b")


def _addresses(text: str, ends: Iterable[re.Match[str]]) -> Iterator[tuple[int, int]]:
    """Spans of addresses whose part from the @ on is one of ``ends``: each reaches as far left as it can."""
    free = 0
    for end in ends:
        before = text[free : end.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            yield end.start() - local, end.end()
        free = end.end() if local else end.start() + 1


def _passes_luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def settled_spans(text: str) -> list[tuple[int, int, int]]:
    """Place in ``SETTLED``, start and end of everything that the fixed patterns find, by kind and start."""
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    small = lambda part: len(part) <= 3 and int(part or 0) <= 255
    found = [(0, *span) for span in _addresses(text, _AT.finditer(text))] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(small(part.lstrip("0")) for part in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(digits(m)) <= 19 and _passes_luhn(digits(m))]
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def _open_spans(text: str, settled: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that no fixed pattern settles, outside what these found."""
    found = [(4, *m.span()) for m in _NUMBER.finditer(text) if 7 <= sum(map(str.isdigit, m[0])) <= 15]
    found += [(5, *span) for span in _addresses(text, _WRITTEN_AT.finditer(text))]
    found += [(6, *m.span()) for m in _NAME.finditer(text)]
    taken = sorted(span[1:] for span in settled)
    starts = np.array([start for start, _ in taken], np.int64)
    free = []
    for kind, start, end in found:
        before = int(np.searchsorted(starts, end)) - 1  # the last settled span that starts before the end
        if before < 0 or taken[before][1] <= start:
            free.append((kind, start, end))
    return free


def candidates(text: str) -> Iterator[tuple[int, int, int, str, list[int]]]:
    """Kind, start, end, votes and features of every candidate, the settled ones first.

    The six votes are of patterns (form, other forms), word lists (names and domains, words that tell against)
    and context (telling words before, other personal data close by): + for, - against, 0 no opinion.
    """
    settled = settled_spans(text)
    spans = settled + _open_spans(text, settled)
    places = sorted(start for _, start, _ in spans)
    close = {a for a, b in pairwise(places) if b - a < 3 * CONTEXT} | {b for a, b in pairwise(places) if b - a < 3 * CONTEXT}
    for kind, start, end in spans:
        value = text[start:end]
        before = _WORDS.findall(text[max(0, start - CONTEXT) : start].lower())[-3:]
        after = _WORDS.findall(text[end : end + CONTEXT].lower())[:1]
        groups = re.findall("[0-9]+", value)
        form = kind < 4 or kind == 5 and "at" in value or kind == 4 and len(groups) > 2 and len(groups[-1]) >= 3
        other = kind == 4 and _OTHER_NUMBERS.fullmatch(value)
        words = _WORDS.findall(value)
        known = kind == 6 or kind in (0, 5) and words[-1].lower() in DOMAINS if words else value.startswith(("+", "0", "("))
        against = not UNTELLING.isdisjoint([*before, *after, *(w.lower() for w in words[1:])])
        votes = (
            "0+"[form], "0-"[bool(other)], "0+"[bool(known)], "0-"[against], "0+"[not TELLING.isdisjoint(before)], "0+"[start in close],
        )
        shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: str(min(9, len(m[0]))), value))[:40] if kind != 6 else str(len(words))
        features = [f"{kind}", f"{kind} {shape}", f"before {' '.join(before[-1:])}", f"after {' '.join(after)}"]
        yield kind, start, end, "".join(votes), [zlib.crc32(f.encode()) % FEATURES for f in features]


def trust_labelers(patterns: list[tuple[int, str, int]], rounds: int = 100) -> dict[tuple[int, str], float]:
    """The probability of personal data for each (kind, votes), given how often each occurs.

    Expectation-maximisation over two hidden classes: every kind has a share of personal data, and every
    labeler a distribution of its votes in each class.  Small prior counts say that labelers are better
    than chance, and that open kinds are rather not personal.
    """
    if not patterns:
        return {}
    kinds = np.array([kind for kind, _, _ in patterns])
    votes = np.array([["+-0".index(v) for v in votes] for _, votes, _ in patterns])
    counts = np.array([count for *_, count in patterns], float)
    one_hot = np.eye(3)[votes]  # pattern, labeler, vote
    prior = np.array([[[2.0, 0.5, 1.0]], [[0.5, 2.0, 1.0]]])  # class, any labeler, vote
    chance = 1 / (1 + np.exp(1.5 - 1.5 * ((votes == 0).sum(1) - 2.0 * (votes == 1).sum(1))))
    for _ in range(rounds):
        weight = np.stack([counts * chance, counts * (1 - chance)])
        tables = np.einsum("cp,plv->clv", weight, one_hot) + prior
        tables /= tables.sum(2, keepdims=True)
        share = np.array([(weight[0, kinds == k].sum() + (3 if k < 4 else 1)) / (counts[kinds == k].sum() + 4) for k in range(len(KINDS))])
        likelihood = np.einsum("clv,plv->cp", np.log(tables), one_hot)
        odds = likelihood[0] - likelihood[1] + np.log(share / (1 - share))[kinds]
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return {(kind, votes): float(p) for (kind, votes, _), p in zip(patterns, chance)}


def train_classifier(sums: Iterable[tuple[int, float, float]]) -> np.ndarray:
    """Log odds per feature, and last those of any candidate, for a naive Bayes classifier.

    ``sums`` has (feature, personal, other): the probabilities summed over all candidates with the feature.
    """
    table = np.zeros((FEATURES, 2))
    for feature, *both in sums:
        table[feature] = both
    total = table.sum(0) / CANDIDATE_FEATURES + 0.5
    return np.append(*(np.log(x) @ np.array([1.0, -1.0]) for x in (table / total + 1 / total.sum(), total)))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every row's whole ``text``.

    Returns doc_id and spans, an array of (kind, start, end, probability) by kind as in ``KINDS`` and then
    start, positions in characters; settled kinds have probability 1.  A null or empty text has none;
    rows that share an id are searched one by one.
    """
    found_type = "array<struct<kind: int, start: int, end: int, votes: string, features: array<int>>>"
    item = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("features", pa.list_(pa.int32()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(item.names, c)) for c in candidates(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    searched = stage(texts.mapInArrow(search, f"doc_id long, found {found_type}"), "personal-candidates")
    each = searched.select(F.explode("found").alias("c")).select("c.*")
    patterns = [tuple(row) for row in each.groupBy("kind", "votes").count().orderBy("kind", "votes").collect()]  # at most 3**6 per kind
    chances = trust_labelers(patterns)
    weights = np.zeros(FEATURES + 1)
    if chances:
        known = documents.sparkSession.createDataFrame([(*key, p) for key, p in chances.items()], "kind int, votes string, chance double")
        per_feature = each.join(F.broadcast(known), ["kind", "votes"]).select(F.explode("features").alias("feature"), "chance")
        sums = per_feature.groupBy("feature").agg(F.sum("chance"), F.sum(1 - F.col("chance")))
        weights = train_classifier(sums.collect())  # at most FEATURES rows
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for found in batch.column(1).to_pylist():
                odds = [30.0 if c["kind"] < len(SETTLED) else float(np.clip(weights[[*c["features"], FEATURES]].sum(), -30, 30)) for c in found]
                chance = [1.0 if o == 30 else 1 / (1 + np.exp(-o)) for o in odds]
                kept = [(c, p) for c, p in zip(found, chance) if p >= LEAST_PROBABILITY]
                spans.append([{"kind": KINDS[c["kind"]], "start": c["start"], "end": c["end"], "probability": p} for c, p in kept])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return searched.mapInArrow(judge, "doc_id long, spans array<struct<kind: string, start: int, end: int, probability: double>>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document of the corpus."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in SETTLED),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*SETTLED))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
