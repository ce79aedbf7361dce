"""Personal data against plain patterns and on texts whose personal data is known; all of it is made up."""

import random
import re

import pytest

from cohortlab.llm.personal_data import SETTLED, candidates, find_personal_data, settled_spans, trust_labelers

SCHEMA = "doc_id long, text string, spans string, kind int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_fixed_patterns_equal_plain_ones():
    picks = random.Random(8)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "1", "12", "255", "256", "0300", "4111111111111111", "4111 1111-1111 1111", "(", ")", "é", "_", "5500-0000-0000-0004 "]
    for _ in range(20_000):
        text = "".join(picks.choices(parts, k=picks.randint(0, 14)))
        want = [(i, *m.span()) for i, kind in enumerate(SETTLED) for m in re.finditer(PATTERNS[kind], text) if holds(kind, m[0])]
        assert settled_spans(text) == want, text


def made_up_text(picks):
    """A text with prose, one thing that may look personal, and the span of it if it is."""
    word = lambda: "".join(picks.choices("aeinorst", k=picks.randint(3, 8)))
    digits = lambda n: "".join(picks.choices("123456789", k=n))
    name = f"{picks.choice(['Maria', 'Peter', 'Laura', 'Thomas'])} {word().title()}"
    number = f"({digits(3)}) {digits(3)}-{digits(4)}"
    personal = [("call", number), ("mobile", number), (word(), number), ("contact", name), ("signed", name), ("mail", f"{word()} (at) {word()} (dot) com")]
    other = [("page", f"{digits(3)}.{digits(4)}"), ("total", f"{digits(1)} {digits(3)} {digits(3)}"), ("isbn", digits(10)), ("street", f"Victoria {word().title()} Bridge"), ("on", "2024-10-12"), ("order", digits(8))]
    is_personal = picks.random() < 0.5
    lead, value = picks.choice(personal if is_personal else other)
    before = " ".join(word() for _ in range(12)) + f" {lead} "
    return f"{before}{value} " + " ".join(word() for _ in range(12)), (len(before), len(before) + len(value)) if is_personal else None


def test_the_classifier_finds_what_labelers_only_hint_at(spark):
    picks = random.Random(3)
    texts = [made_up_text(picks) for _ in range(3000)]
    table = spark.createDataFrame([(i, text, "x", 1) for i, (text, _) in enumerate(texts)], SCHEMA).repartition(6)
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in find_personal_data(table).collect()}
    right = sum(span in found[i] for i, (_, span) in enumerate(texts) if span)
    wrong = sum(len(found[i]) for i, (_, span) in enumerate(texts) if not span)
    assert right >= 0.9 * sum(span is not None for _, span in texts) and wrong <= 0.02 * len(texts)


def test_settled_data_counts_and_odd_rows_have_none(spark):
    texts = [None, "", " ", "é write to a.b@c.org or +1 (212) 555-0199", "x" * 3_000_000 + " a@b.de " + "1" * 500_000, "Version 4.0 of 12 pages"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    found = find_personal_data(spark.createDataFrame([*rows, rows[3], (None, "to a@b.de", None, None)], SCHEMA)).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    assert len(found) == 8 and spans[3] == [("email", 11, 20), ("phone", 24, 41)] and spans[None] == [("email", 3, 9)]
    assert spans[4] == [("email", 3_000_001, 3_000_007)] and not (spans[0] or spans[1] or spans[2] or spans[5])
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labelers_that_agree_are_trusted():
    patterns = [(4, "++00++", 50), (4, "0-0-00", 80), (4, "+00000", 20), (4, "000000", 40)]
    chance = trust_labelers(patterns)
    assert chance[4, "++00++"] > 0.95 and chance[4, "0-0-00"] < 0.05 and chance[4, "+00000"] > chance[4, "000000"]
    assert trust_labelers([]) == {}


@pytest.mark.parametrize("text", ["", "no data here", "Licensed under CC BY-NC 4.0. GNU General Public License, version 3."])
def test_plain_texts_offer_no_candidates(text):
    assert list(candidates(text)) == []
