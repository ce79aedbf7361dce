"""Accounts of one person, on made-up names and phones, against all pairs."""

import random
import unicodedata

from cohortlab.operators import privacy
from cohortlab.operators.accounts import _phones_to_compare, duplicate_consumers, smallest_linked

SCHEMA = "customer_id string, customer_name string, customer_phone_area string, customer_phone_number string, note int"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return " ".join("".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if not unicodedata.combining(c)).split())


def brute_force(rows):
    records = {r[0]: (plain(r[1]), (r[2] + r[3]) if r[2] and r[3] and r[2].strip() and r[3].strip() else "") for r in rows}
    person = {i: i for i in records}
    for i, (name, phone) in records.items():
        for j, (other, number) in records.items():
            if i < j and name and other and phone and number and edits(phone, number) <= 1 and edits(name, other) <= 2:
                old, new = sorted((person[i], person[j]), reverse=True)
                person = {k: new if p == old else p for k, p in person.items()}
    people = list(person.values())
    return {i: (p, people.count(p)) for i, p in person.items()}


def test_people_equal_those_of_all_pairs(spark):
    picks = random.Random(7)
    rows = [("n1", None, "11", "5", 0), ("n2", None, "11", "5", 0), ("n3", "Ana", None, "5", 0), ("n4", "Ana", " ", "5", 0), ("n5", " ́ ", "11", "5", 0)]
    for i in range(260):
        name = "".join(picks.choices("abé", k=picks.choice([1, 2, 4, 6, 7, 8, 12])))
        name = picks.choice([name, name.upper(), f"  {name[:3]}  {name[3:]} ", unicodedata.normalize("NFD", name)])
        number = picks.choice(["0000", "0000", "000", "0001", "1230", "1203", "12300", "99"])  # a few numbers that many gave
        rows.append((f"{picks.randrange(10**6):06}{i}", name, picks.choice(["1", "11"]), number, i))
    found = duplicate_consumers(spark.createDataFrame(rows + rows[-3:], SCHEMA).repartition(3)).collect()
    want = brute_force(rows)
    assert len(found) == len(want) and {r.customer_id: (r.person_id, r.accounts) for r in found} == want
    assert 20 < len({p for p, _ in want.values()}) < 250


def test_no_accounts_are_nobody(spark):
    assert duplicate_consumers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_chain_has_one_smallest_node(spark):
    order = random.Random(1).sample(range(1000, 1300), 300)
    links = [*zip(order, order[1:]), (5, 5), (7, 6), (6, 7)]
    found = {r.node: r.smallest for r in smallest_linked(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(order, 1000), 6: 6, 7: 6}


def test_only_phones_with_a_partner_are_compared(spark):
    rows = [("11900", "ana"), ("11900", "rui"), ("11901", "eva"), ("22777", "leo"), ("33555", "ivo"), ("3355", "ivo")]
    pairs = _phones_to_compare(spark.createDataFrame(rows, "phone string, name string")).collect()
    assert sorted(map(tuple, pairs)) == [("11900", "11900"), ("11900", "11901"), ("3355", "33555")]


def test_rows_of_open_accounts_are_not_shuffled(spark, monkeypatch):
    orders = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4), ("c", 5)], "customer_id string, n int")
    closed = spark.createDataFrame([("a",), ("z",)], "customer_id string")
    monkeypatch.setattr(privacy, "SLOTS", 1)  # every id shares a slot with a closed account
    want = [(None, 1), (None, 3), (None, 4), ("b", 2), ("c", 5)]
    by_text = lambda df: sorted(map(tuple, df.collect()), key=lambda r: (r[0] or "", r[1]))
    assert by_text(privacy.erase_customers(orders, closed)) == want
    monkeypatch.undo()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erased, kept = privacy.erase_customers(orders, closed), privacy.without_accounts(orders, closed)
        assert by_text(erased) == want and by_text(kept) == [(None, 3), ("b", 2), ("c", 5)]
        for df in (erased, kept):
            others = df._jdf.queryExecution().sparkPlan().children().head().toString()
            assert "BroadcastHashJoin" in others and "SortMergeJoin" not in others
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
