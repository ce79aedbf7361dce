"""Validation: rule counts and quarantined rows against a brute-force reading of the same rows."""

from collections import Counter

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from cohortlab.operators import quality

# Invented assignment rows: repeats, nulls, an unknown arm and a customer under two arms.
ROWS = [
    ("a", "target"), ("a", "target"), ("a", "target"), ("a", "target"), ("a", "target"),
    ("b", "control"),
    ("c", "target"), ("c", "control"), ("c", None),
    (None, "target"), (None, "target"),
    ("d", "Target "),
    ("e", None),
]


def brute_force(rows):
    arms = {}
    for cid, arm in rows:
        if cid is not None and arm is not None:
            arms.setdefault(cid, set()).add(arm)
    seen = Counter()
    flagged = []
    for cid, arm in rows:
        rules = []
        if cid is None:
            rules.append("null_customer")
        if arm is None:
            rules.append("null_arm")
        if arm is not None and arm not in ("target", "control"):
            rules.append("unknown_arm")
        if cid is not None and len(arms.get(cid, ())) >= 2:
            rules.append("both_arms")
        seen[(cid, arm)] += 1
        if seen[(cid, arm)] > 1:
            rules.append("repeated_row")
        if rules:
            flagged.append((cid, arm, tuple(sorted(rules))))
    return flagged


@pytest.mark.parametrize("chunk", [2, 4096])
def test_assignment_quarantine_and_counts(spark, chunk):
    df = spark.createDataFrame(ROWS, "customer_id string, is_target string").repartition(3)
    quarantined = quality.quarantined_assignments(df, chunk=chunk).collect()
    got = Counter((r.customer_id, r.is_target, tuple(sorted(r.failed_rules))) for r in quarantined)
    want = Counter(brute_force(ROWS))
    assert got == want
    counts = {r.rule: (r.failed_rows, r.total_rows) for r in quality.validate_assignments(df).collect()}
    for rule in quality.ASSIGNMENT_RULES:
        assert counts[rule] == (sum(1 for *_, rules in brute_force(ROWS) if rule in rules), len(ROWS))


def test_assignment_rules_reported_when_nothing_fails(spark):
    df = spark.createDataFrame([("a", "target"), ("b", "control")], "customer_id string, is_target string")
    assert {r.rule: r.failed_rows for r in quality.validate_assignments(df).collect()} == dict.fromkeys(
        quality.ASSIGNMENT_RULES, 0
    )
    assert quality.quarantined_assignments(df).count() == 0


def test_order_quarantine_and_clean_split(spark, scratch):
    from cohortlab.plans import jobs
    from cohortlab.plans.tables import read_table

    folder = data_dir("sf0.01")
    report = {r.rule: r.failed_rows for r in jobs.validate_orders(spark, folder, f"{scratch}/checked").collect()}
    written = spark.read.parquet(f"{scratch}/checked")
    total = read_table(spark, folder, "food_orders").count()
    assert written.count() == total
    quarantine = written.where(F.col("status") == "quarantine")
    assert quarantine.where(F.size("failed_rules") == 0).count() == 0
    assert written.where((F.col("status") == "clean") & (F.size("failed_rules") > 0)).count() == 0
    exploded = {r.rule: r.n for r in quarantine.select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("n")).collect()}
    for rule, n in report.items():
        assert exploded.get(rule, 0) == n
