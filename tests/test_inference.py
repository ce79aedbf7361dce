"""Statistical tests, percentiles, sketches and the uplift model against brute force."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from cohortlab.functions import distributions as D
from cohortlab.operators import breakdowns, inference, kpis, profiling, uplift


@pytest.mark.parametrize(
    "fn,args,want",
    [
        (D.normal_two_sided, (1.959963984540054,), 0.05),
        (D.normal_two_sided, (0.0,), 1.0),
        (D.student_t_two_sided, (2.228138851986273, 10.0), 0.05),
        (D.student_t_two_sided, (12.706204736174698, 1.0), 0.05),
        (D.student_t_two_sided, (1.6448536269514722, 1e6), 0.10000031),
        (D.chi_square_upper, (3.841458820694124, 1.0), 0.05),
        (D.chi_square_upper, (5.991464547107979, 2.0), 0.05),
        (D.chi_square_upper, (18.307038053275146, 10.0), 0.05),
        (D.chi_square_upper, (0.0, 3.0), 1.0),
    ],
)
def test_tail_probabilities(fn, args, want):
    assert fn(*args) == pytest.approx(want, rel=1e-5, abs=1e-12)


def _welch(a, b):
    na, nb = len(a), len(b)
    va, vb = np.var(a, ddof=1), np.var(b, ddof=1)
    se2 = va / na + vb / nb
    t = (np.mean(a) - np.mean(b)) / math.sqrt(se2)
    df = se2**2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1))
    return t, df


def test_welch_t_test_brute_force(spark):
    rng = random.Random(7)
    rows = [("target", rng.gauss(52, 20)) for _ in range(300)] + [("control", rng.gauss(50, 15)) for _ in range(250)]
    rows += [("target", None), ("other", 1.0)]
    df = spark.createDataFrame(rows, "arm string, amount double")
    r = inference.ticket_ttest(df).collect()[0]
    a = [v for arm, v in rows if arm == "target" and v is not None]
    b = [v for arm, v in rows if arm == "control"]
    t, dof = _welch(a, b)
    assert (r.n_target, r.n_control) == (300, 250)
    assert r.t_stat == pytest.approx(t, rel=1e-9)
    assert r.df == pytest.approx(dof, rel=1e-9)
    assert r.p_value == pytest.approx(D.student_t_two_sided(t, dof), rel=1e-9)
    assert 0 < r.p_value < 1


def test_t_test_degenerate(spark):
    df = spark.createDataFrame([("target", 1.0), ("control", 2.0), ("control", 3.0)], "arm string, amount double")
    r = inference.ticket_ttest(df).collect()[0]
    assert (r.t_stat, r.df, r.p_value) == (None, None, None)


def test_repeat_rate_ztest(spark):
    rows = [("t", "target", 1)] * 30 + [("t", "target", 0)] * 70 + [("c", "control", 1)] * 20 + [("c", "control", 0)] * 80
    df = spark.createDataFrame(rows, "customer_id string, arm string, is_repeat int")
    r = inference.repeat_rate_ztest(df).collect()[0]
    p = 50 / 200
    z = (0.3 - 0.2) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 100))
    assert (r.n_target, r.n_control, r.repeat_target, r.repeat_control) == (100, 100, 30, 20)
    assert r.rate_diff == pytest.approx(0.1)
    assert r.z_stat == pytest.approx(z)
    assert r.p_value == pytest.approx(math.erfc(z / math.sqrt(2)))


def test_sample_ratio_check(spark):
    rows = [(f"a{i}", "target") for i in range(60)] + [(f"b{i}", "control") for i in range(40)] + [("a1", "target")]
    got = {r.arm: r for r in inference.sample_ratio_check(spark.createDataFrame(rows, "customer_id string, is_target string")).collect()}
    assert got["target"].expected_customers == 50.0
    assert got["target"].chi_square == pytest.approx(4.0)
    assert got["control"].p_value == pytest.approx(D.chi_square_upper(4.0, 1.0))


def _rank_ok(values, q, got):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    allowed = math.ceil(n / 10000)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - target) <= allowed for r in ranks)


def test_percentiles_rank_error(spark):
    folder = data_dir("sf0.01")
    from cohortlab.plans.tables import experiment_orders_table

    xo = experiment_orders_table(spark, folder)
    amounts = {}
    for r in xo.select("arm", "amount").where(F.col("amount").isNotNull()).collect():
        amounts.setdefault(r.arm, []).append(r.amount)
    for r in profiling.amount_percentiles_by_arm(xo).collect():
        vals = amounts[r.arm]
        assert r.n == len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _rank_ok(vals, q, got), (r.arm, q, got)
    s = profiling.amount_summary(xo).collect()[0]
    everything = [v for vs in amounts.values() for v in vs]
    assert _rank_ok(everything, 0.5, s.p50) and _rank_ok(everything, 0.95, s.p95)
    assert (s["min"], s["max"]) == (min(everything), max(everything))
    assert s.mean == pytest.approx(sum(everything) / len(everything), rel=1e-12)


def test_approx_distinct_within_tolerance(spark):
    from cohortlab.plans.tables import experiment_orders_table

    xo = experiment_orders_table(spark, data_dir("sf0.01"))
    approx = {(r.day, r.arm): (r.customers, r.orders) for r in breakdowns.approx_daily_customers_by_arm(xo).collect()}
    exact = {
        (r.day, r.arm): (r.c, r.o)
        for r in xo.groupBy(F.to_date("ordered_at").alias("day"), "arm")
        .agg(F.count_distinct("customer_id").alias("c"), F.count("order_id").alias("o"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, (c, o) in exact.items():
        assert approx[k][1] == o
        assert abs(approx[k][0] - c) <= max(2, 0.1 * c)


def test_bootstrap_interval(spark):
    rng = np.random.default_rng(3)
    t = rng.gamma(2.0, 60.0, 400)
    c = rng.gamma(2.0, 50.0, 400)
    rows = [(f"t{i}", "target", 2, float(round(v, 2)), 1) for i, v in enumerate(t)]
    rows += [(f"c{i}", "control", 2, float(round(v, 2)), 1) for i, v in enumerate(c)]
    rollup = spark.createDataFrame(rows, "customer_id string, arm string, orders long, revenue double, is_repeat int")
    r = inference.bootstrap_lift_ci(rollup, replicates=400).collect()[0]
    tv = np.array([x[3] for x in rows if x[1] == "target"])
    cv = np.array([x[3] for x in rows if x[1] == "control"])
    diff = tv.mean() - cv.mean()
    se = math.sqrt(tv.var(ddof=1) / len(tv) + cv.var(ddof=1) / len(cv))
    assert r.replicates == 400
    assert r.diff == pytest.approx(diff, rel=1e-9)
    assert r.ci_low < diff < r.ci_high
    assert r.std_error == pytest.approx(se, rel=0.15)
    again = inference.bootstrap_lift_ci(rollup, replicates=400).collect()[0]
    assert (again.ci_low, again.ci_high) == (r.ci_low, r.ci_high)


def test_uplift_recovers_planted_effect(spark):
    # Invented customers: the coupon adds 30 to spend for 'pt-br' speakers only.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(4000):
        lang = "pt-br" if i % 2 else "es-ar"
        arm = "target" if (i // 2) % 2 else "control"
        base = 100.0 if lang == "pt-br" else 60.0
        lift = 30.0 if (lang == "pt-br" and arm == "target") else 0.0
        rows.append((f"u{i}", arm, lang, True, 2020, 2, float(base + lift + rng.normal(0, 5))))
    profiles = spark.createDataFrame(
        rows, "customer_id string, arm string, language string, active boolean, signup_year int, price_range int, spend double"
    )
    scored = uplift.coupon_uplift_model(profiles, shrinkage=5.0)
    by_lang = {r.language: r.u for r in scored.where("holdout").groupBy("language").agg(F.avg("uplift").alias("u")).collect()}
    assert by_lang["pt-br"] == pytest.approx(30.0, abs=1.5)
    assert by_lang["es-ar"] == pytest.approx(0.0, abs=1.5)
    report = {r.arm: r for r in uplift.uplift_holdout_report(scored).collect()}
    for arm in ("target", "control"):
        assert report[arm].model_mae < report[arm].mean_only_mae


def test_customer_rollup_feeds_ttest(spark):
    from cohortlab.plans.tables import experiment_orders_table

    rollup = kpis.customer_rollup(experiment_orders_table(spark, data_dir("sf0.01")))
    r = inference.revenue_per_customer_ttest(rollup).collect()[0]
    rows = rollup.where(F.col("revenue").isNotNull()).collect()
    a = [x.revenue for x in rows if x.arm == "target"]
    b = [x.revenue for x in rows if x.arm == "control"]
    t, dof = _welch(a, b)
    assert r.t_stat == pytest.approx(t, rel=1e-9) and r.df == pytest.approx(dof, rel=1e-9)


def test_conversion_ztest(spark):
    conv = spark.createDataFrame([("target", 200, 120), ("control", 200, 100)], "arm string, sampled long, buyers long")
    r = inference.conversion_ztest(conv).collect()[0]
    p = 220 / 400
    z = (0.6 - 0.5) / math.sqrt(p * (1 - p) * (2 / 200))
    assert (r.n_target, r.buyers_target, r.n_control, r.buyers_control) == (200, 120, 200, 100)
    assert r.z_stat == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(z / math.sqrt(2)))


def test_profile_balance_chi_square_brute_force(spark):
    # Invented sample: language 'xx' only occurs in the target arm, and one customer has no consumer row.
    sample = [(f"c{i}", "control") for i in range(30)] + [(f"t{i}", "target") for i in range(40)]
    langs = {f"c{i}": ("pt-br" if i < 20 else "es-ar") for i in range(30)}
    langs.update({f"t{i}": ("pt-br" if i < 22 else "es-ar" if i < 35 else "xx") for i in range(39)})
    people = [(k, v) for k, v in langs.items()] + [("c0", "pt-br")]
    s = spark.createDataFrame(sample, "customer_id string, arm string")
    c = spark.createDataFrame(people, "customer_id string, language string")
    got = inference.profile_balance(s, c).collect()
    values = ["pt-br", "es-ar", "xx", None]
    table = np.array([[sum(1 for cid, a in sample if a == arm and langs.get(cid) == v) for v in values]
                      for arm in ("control", "target")], dtype=float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi = float(((table - expected) ** 2 / expected).sum())
    assert all(r.chi_square == pytest.approx(chi) for r in got)
    assert got[0].p_value == pytest.approx(D.chi_square_upper(chi, 3.0))
    shares = {(r.language, r.arm): r.share_of_arm for r in got}
    assert shares[("xx", "target")] == pytest.approx(4 / 40)
    assert ("xx", "control") not in shares


def test_sampled_spend_counts_non_buyers_as_zero(spark):
    sample = spark.createDataFrame(
        [("a", "target"), ("b", "target"), ("c", "target"), ("d", "control"), ("e", "control")],
        "customer_id string, arm string",
    )
    xo = spark.createDataFrame(
        [("a", "target", 10.0), ("a", "target", 5.0), ("b", "target", 20.0), ("d", "control", 7.0), ("z", "control", 99.0)],
        "customer_id string, arm string, amount double",
    )
    r = inference.sampled_spend_ttest(sample, xo).collect()[0]
    t, dof = _welch([15.0, 20.0, 0.0], [7.0, 0.0])
    assert (r.n_target, r.n_control) == (3, 2)
    assert r.mean_target == pytest.approx(35 / 3) and r.t_stat == pytest.approx(t) and r.df == pytest.approx(dof)


def test_segment_scan_adjusts_over_all_dimensions(spark):
    """Made-up customers: means, unknown segments and the Benjamini-Hochberg adjustment against a direct count."""
    rng = random.Random(4)
    people = [(f"c{i}", "target" if i % 2 else "control", f"l{i % 5}", f"p{i % 3}", f"d{i % 7}") for i in range(400)]
    sample = spark.createDataFrame([p[:2] for p in people], "customer_id string, arm string")
    spent = [(c, arm, round(rng.uniform(5, 50) + (30 if lang == "l1" and arm == "target" else 0), 2)) for c, arm, lang, *_ in people[:350]]
    xo = spark.createDataFrame(spent, "customer_id string, arm string, amount double")
    consumers = spark.createDataFrame([(p[0], p[2]) for p in people[:390]] * 2, "customer_id string, language string")
    before, after = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 2, 1)
    past = [(n, p[0], before, p[3], p[4]) for n, p in enumerate(people)]
    past += [(-1 - n, p[0], before, "older", "older") for n, p in enumerate(people)]
    past += [(1000, "c0", after, "later", "later"), (1001, "c1", None, "later", "later"), (1002, None, before, "x", "x")]
    past = spark.createDataFrame(past, "order_no long, customer_id string, ordered_at timestamp, origin_platform string, delivery_address_district string")
    rows = inference.segment_lift_scan(sample, xo, consumers, past).collect()

    assert {(r.dimension, r.segment) for r in rows} == (
        {("language", f"l{i}") for i in range(5)} | {("language", None)} | {("platform", f"p{i}") for i in range(3)} | {("district", f"d{i}") for i in range(7)}
    )
    spend = {(c, arm): x for c, arm, x in spent}
    for r in rows:
        if r.dimension == "district":
            of = [spend.get(p[:2], 0.0) for p in people if p[4] == r.segment and p[1] == "target"]
            assert r.n_target == len(of) and r.mean_target == pytest.approx(sum(of) / len(of))
    ranked = sorted(r.p_value for r in rows if r.p_value is not None)
    for r in rows:
        want = None if r.p_value is None else min(1.0, *(p * len(ranked) / j for j, p in enumerate(ranked, 1) if p >= r.p_value))
        assert r.q_value == (want if want is None else pytest.approx(want))
    assert [(r.dimension, r.segment) for r in rows if r.q_value is not None and r.q_value < 0.01] == [("language", "l1")]
