"""Edge cases of the analysis semantics, each on a few rows built here."""

import datetime as dt

import fixture
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlab.operators import breakdowns, kpis, orders, population, profiling
from cohortlab.schemas import RAW_ORDERS


def raw_orders(spark, rows):
    """Raw feed rows from (order_id, customer_id, created_text, amount)."""
    base = [None] * len(RAW_ORDERS.fields)
    names = [f.name for f in RAW_ORDERS.fields]
    out = []
    for oid, cid, text, amount in rows:
        r = list(base)
        r[names.index("order_id")] = oid
        r[names.index("customer_id")] = cid
        r[names.index("order_created_at")] = text
        r[names.index("order_total_amount")] = amount
        r[names.index("merchant_id")] = "m1"
        r[names.index("received_at")] = dt.datetime(2026, 3, 5, 12, 0)
        out.append(tuple(r))
    return spark.createDataFrame(out, RAW_ORDERS)


def test_order_time_text_shapes(spark):
    texts = [
        ("a", "2026-03-05T19:42:07.000Z", dt.datetime(2026, 3, 5, 19, 42, 7)),
        ("b", "2026-03-05 19:42:07", dt.datetime(2026, 3, 5, 19, 42, 7)),
        ("c", "2026-03-05T16:42:07-03:00", dt.datetime(2026, 3, 5, 19, 42, 7)),
        ("d", "2026-03-05T19:42:07.123456Z", dt.datetime(2026, 3, 5, 19, 42, 7, 123456)),
        ("e", "2026-02-30T10:00:00Z", None),
        ("f", "yesterday", None),
        ("g", "", None),
        ("h", None, None),
        ("i", "2026-03-05", None),
        ("j", "2026-03-05T19:42:07Z\n", None),
        ("k", " 2026-03-05T19:42:07Z", None),
    ]
    df = orders.normalize_orders(raw_orders(spark, [(k, "c", t, 1.0) for k, t, _ in texts]))
    got = {r.order_id: r.ordered_at for r in df.collect()}
    assert got == {k: want for k, _, want in texts}


def test_date_parts_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = orders.normalize_orders(raw_orders(spark, [("o", "c", "2024-01-05T01:30:00.000Z", 10.0)]))
        xo = df.withColumn("arm", F.lit("target"))
        assert breakdowns.ticket_by_weekday(xo).collect()[0].weekday == "Fri"
        assert breakdowns.ticket_by_hour_band(xo).collect()[0].band_start == 0
        assert breakdowns.daily_revenue(xo).collect()[0].day == dt.date(2024, 1, 5)
        assert kpis.arm_weekend_share(xo).collect()[0].weekend_orders == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sample_ignores_order_duplicates_and_nulls(spark):
    schema = "customer_id string, is_target string"
    base = [(f"c{i:03d}", "control") for i in range(40)] + [(f"t{i:03d}", "target") for i in range(60)]
    base.append(("c001", "target"))
    noisy = base + base[:10] + [(None, "target"), ("z1", None)]
    clean = population.balanced_sample(spark.createDataFrame(base, schema))
    shuffled = spark.createDataFrame(list(reversed(noisy)), schema).repartition(7)
    got = sorted(tuple(r) for r in population.balanced_sample(shuffled).collect())
    assert got == sorted(tuple(r) for r in clean.collect())
    sizes = {}
    for _, arm in got:
        sizes[arm] = sizes.get(arm, 0) + 1
    assert sizes == {"control": 40, "target": 40}


def test_sample_equals_plain_ranking(spark):
    import hashlib

    rows = [(f"{i:06x}", "target" if i % 3 else "control") for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id string, is_target string")
    got = sorted(tuple(r) for r in population.balanced_sample(df, prefix_len=2).collect())
    n = min(sum(1 for _, a in rows if a == arm) for arm in ("target", "control"))
    want = []
    for arm in ("control", "target"):
        ids = sorted((hashlib.md5(f"25:{c}".encode()).hexdigest(), c) for c, a in rows if a == arm)
        want += [(c, arm) for _, c in ids[:n]]
    assert got == sorted(want)


def test_repeats_and_customers_in_both_arms(spark):
    rows = fixture.ORDER_ROWS + [fixture.ORDER_ROWS[0]]
    xo = population.experiment_orders(
        fixture.orders(spark, rows), fixture.arms(spark, fixture.ASSIGNMENT_ROWS + [("c1", "target")])
    )
    k = {r.arm: (r.customers, r.orders) for r in kpis.arm_order_kpis(xo).collect()}
    assert k == {"control": (2, 5), "target": (4, 9)}


def test_gap_mean_is_pooled(spark):
    rows = [("a1", "a", dt.datetime(2024, 1, d), 1.0, "IOS", "X") for d in (1, 2, 3, 4)]
    rows += [("b1", "b", dt.datetime(2024, 1, 1), 1.0, "IOS", "X"), ("b2", "b", dt.datetime(2024, 1, 10), 1.0, "IOS", "X")]
    rows = [(f"{r[0]}-{i}",) + r[1:] for i, r in enumerate(rows)]
    xo = population.experiment_orders(fixture.orders(spark, rows), fixture.arms(spark, [("a", "t"), ("b", "t")]))
    assert kpis.arm_order_gap(kpis.order_gaps(xo)).collect()[0].mean_gap_days == 3.0
    assert kpis.arm_scorecard(xo).collect()[0].mean_gap_days == 3.0


def test_scorecard_equals_separate_reports_with_two_arm_customer(spark):
    rows = fixture.ORDER_ROWS + [("o12", "c1", None, 5.0, "IOS", "SUL"), ("o13", "c1", fixture.ts(4, 23, 59), 7.0, "IOS", "SUL")]
    xo = population.experiment_orders(
        fixture.orders(spark, rows), fixture.arms(spark, fixture.ASSIGNMENT_ROWS + [("c1", "target"), ("t1", "zeta")])
    )
    card = {r.arm: r for r in kpis.arm_scorecard(xo).collect()}
    gaps = {r.arm: r.mean_gap_days for r in kpis.arm_order_gap(kpis.order_gaps(xo)).collect()}
    cust = {r.arm: r for r in kpis.arm_customer_kpis(kpis.customer_rollup(xo)).collect()}
    order = {r.arm: r for r in kpis.arm_order_kpis(xo).collect()}
    week = {r.arm: r for r in kpis.arm_weekend_share(xo).collect()}
    assert set(card) == {"control", "target", "zeta"}
    for arm, r in card.items():
        assert r.mean_gap_days == gaps[arm]
        assert (r.repeat_pct, r.orders_per_customer, r.revenue_per_customer) == (
            cust[arm].repeat_pct, cust[arm].orders_per_customer, cust[arm].revenue_per_customer)
        assert (r.customers, r.orders, r.revenue, r.revenue_per_order) == (
            order[arm].customers, order[arm].orders, order[arm].revenue, order[arm].revenue_per_order)
        assert (r.weekend_orders, r.weekend_pct) == (week[arm].weekend_orders, week[arm].weekend_pct)


def test_negative_amount_bucket(spark):
    xo = fixture.orders(spark, [("o1", "c", fixture.ts(1, 1), -5.0, "IOS", "X")]).withColumn("arm", F.lit("t"))
    r = profiling.amount_histogram(xo).collect()[0]
    assert (r.bucket_start, r.bucket) == (-100, "-100–-1")


def test_null_arm_kept_in_order_kpis_dropped_from_scorecard(spark):
    xo = fixture.experiment_orders(spark).withColumn(
        "arm", F.when(F.col("customer_id") == "t3", F.lit(None)).otherwise(F.col("arm"))
    )
    assert None in {r.arm for r in kpis.arm_order_kpis(xo).collect()}
    assert None not in {r.arm for r in kpis.arm_scorecard(xo).collect()}


def test_null_report_any_schema(spark):
    df = spark.createDataFrame(
        [(None, "x", {"f": None}, float("nan"), "", []), (1, None, None, 1.0, None, None)],
        "`a b` int, `c.d` string, s struct<f:int>, n double, e string, l array<int>",
    )
    got = {r.column: (r.nulls, r.null_pct, r.total_rows) for r in profiling.null_report(df).collect()}
    assert got == {"a b": (1, 50.0, 2), "c.d": (1, 50.0, 2), "s": (1, 50.0, 2), "n": (0, 0.0, 2),
                   "e": (1, 50.0, 2), "l": (1, 50.0, 2)}
    empty = profiling.null_report(df.limit(0)).collect()
    assert {(r.nulls, r.total_rows, r.null_pct) for r in empty} == {(0, 0, None)}


def test_top_k_tie_break(spark):
    rows = [(f"o{i}", "c", fixture.ts(1, 1), 10.0, "IOS", f"D{i:02d}") for i in range(12)]
    xo = fixture.orders(spark, rows).withColumn("arm", F.lit("t"))
    top = breakdowns.top_districts_by_orders(breakdowns.district_kpis(xo)).collect()
    assert [r.district for r in top] == [f"D{i:02d}" for i in range(10)]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_all_null_order_ids_give_null_ratio(spark):
    rows = [(None, "c", fixture.ts(1, 1), 10.0, "IOS", "X")]
    xo = fixture.orders(spark, rows).withColumn("arm", F.lit("t"))
    r = kpis.arm_order_kpis(xo).collect()[0]
    assert (r.orders, r.revenue_per_order) == (0, None)
    assert kpis.arm_weekend_share(xo).collect()[0].weekend_pct is None


def test_half_up_rounding_is_exact(spark):
    from cohortlab.functions.columns import round_ratio

    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None]


@pytest.mark.parametrize("arm", [None])
def test_arm_sizes_null_arm_row(spark, arm):
    df = spark.createDataFrame([("a", "t"), ("a", "t"), (None, "t"), ("b", arm)], "customer_id string, is_target string")
    got = {r.arm: r.customers for r in population.arm_sizes(df).collect()}
    assert got == {"t": 1, None: 1}
    assert population.smallest_arm(df).collect()[0].customers == 1
    assert population.smallest_arm(df.limit(0)).collect()[0].customers == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_gaps_by_day_equal_one_window_per_customer(spark, sf):
    from helpers import data_dir

    from cohortlab.plans.tables import experiment_orders_table

    xo = experiment_orders_table(spark, data_dir(sf))
    in_order = Window.partitionBy("customer_id").orderBy(*[F.asc_nulls_first(c) for c in kpis.GAP_ORDER])
    plain = xo.withColumn("previous_ordered_at", F.lag("ordered_at").over(in_order))
    split = kpis.order_gaps(xo).drop("gap_days")
    assert split.count() == plain.count()
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_mean_gap_without_window_equals_window(spark, sf):
    from helpers import data_dir

    from cohortlab.plans.tables import experiment_orders_table

    xo = experiment_orders_table(spark, data_dir(sf))
    want = sorted(map(tuple, kpis.arm_order_gap(kpis.order_gaps(xo)).collect()))
    assert sorted(map(tuple, kpis.arm_order_gap_from_orders(xo).collect())) == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_breakdowns_add_up_to_arm_totals(spark, sf):
    from helpers import data_dir

    from cohortlab.plans.tables import experiment_orders_table

    xo = experiment_orders_table(spark, data_dir(sf))
    totals = {r.arm: (r.orders, r.revenue) for r in kpis.arm_order_kpis(xo).collect()}
    daily = breakdowns.daily_ticket_by_arm(xo).groupBy("arm").agg(F.sum("orders").alias("o"), F.sum("revenue").alias("r"))
    for r in daily.collect():
        assert r.o == totals[r.arm][0]
        assert r.r == pytest.approx(totals[r.arm][1], rel=1e-12)
    pooled = {r.district: (r.orders, r.revenue) for r in breakdowns.district_kpis(xo).collect()}
    by_arm = breakdowns.district_kpis_by_arm(xo).groupBy("district").agg(F.sum("orders").alias("o"), F.sum("revenue").alias("r"))
    for r in by_arm.collect():
        assert r.o == pooled[r.district][0]
        assert (r.r is None and pooled[r.district][1] is None) or r.r == pytest.approx(pooled[r.district][1], rel=1e-12)
    hist = profiling.amount_histogram(xo).agg(F.sum("rows").alias("n")).collect()[0].n
    assert hist == xo.count()
    last = breakdowns.cumulative_daily_kpis_by_arm(xo)
    final = {r.arm: r.cum_orders for r in last.where(F.col("day") == last.agg(F.max("day")).collect()[0][0]).collect()}
    dated = {r.arm: r.o for r in xo.where(F.col("ordered_at").isNotNull()).groupBy("arm").agg(F.count("order_id").alias("o")).collect()}
    assert final == dated
