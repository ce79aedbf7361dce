"""Expected values on the small fixture, worked out by hand."""

import datetime as dt

import fixture
import pytest

from cohortlab.operators import breakdowns, kpis, orders, population, profiling
from cohortlab.schemas import ORDERS, RAW_ORDERS


def rows(df, *cols):
    def key(t):
        return tuple((v is None, v if v is not None else 0) for v in t)

    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)


@pytest.fixture(scope="module")
def xo(spark):
    return fixture.experiment_orders(spark).cache()


def test_join_keeps_assigned_buyers_only(xo):
    assert xo.count() == 9
    assert {r.customer_id for r in xo.collect()} == {"c1", "c2", "t1", "t2", "t3"}


def test_balanced_sample_seed_25(spark):
    got = rows(population.balanced_sample(fixture.assignments(spark)), "arm", "customer_id")
    assert got == [("control", "c1"), ("control", "c2"), ("control", "c3"),
                   ("target", "t1"), ("target", "t3"), ("target", "t4")]


def test_scorecard(xo):
    got = {r.arm: r.asDict() for r in kpis.arm_scorecard(xo).collect()}
    assert got["control"] == dict(arm="control", customers=2, orders=4, revenue=259.5, revenue_per_order=64.88,
                                  repeat_pct=50.0, orders_per_customer=2.0, revenue_per_customer=129.75,
                                  mean_gap_days=2.0, weekend_orders=2, weekend_pct=50.0)
    assert got["target"] == dict(arm="target", customers=3, orders=5, revenue=1400.0, revenue_per_order=280.0,
                                 repeat_pct=66.67, orders_per_customer=1.67, revenue_per_customer=466.67,
                                 mean_gap_days=3.0, weekend_orders=2, weekend_pct=40.0)


def test_amount_summary(xo):
    r = profiling.amount_summary(xo).collect()[0]
    assert (r["min"], r["mean"], r["p50"], r["p95"], r["max"]) == (20.0, 207.4375, 50.0, 1250.0, 1250.0)


def test_amount_histogram(xo):
    got = rows(profiling.amount_histogram(xo), "bucket_start", "bucket", "rows")
    assert got == [
        (0, "0–99", 6), (100, "100–199", 1), (1200, "1200–1299", 1), (None, "", 1)]


def test_mean_amount_differs_from_revenue_per_order(xo):
    got = {r.arm: r.mean_amount for r in kpis.arm_shares(xo).collect()}
    assert got == {"control": 64.875, "target": 350.0}
    shares = kpis.arm_shares(xo).collect()
    assert sum(r.customers_pct for r in shares) == pytest.approx(100.0, abs=0.02)


def test_platform_kpis(xo):
    got = rows(breakdowns.platform_kpis(xo), "platform", "arm", "customers", "orders", "mean_amount")
    assert got == [("ANDROID", "control", 1, 2, 59.75), ("ANDROID", "target", 1, 2, 40.0),
                   ("DESKTOP", "target", 1, 1, 1250.0), ("IOS", "control", 2, 2, 70.0),
                   ("IOS", "target", 2, 2, 70.0)]


def test_district_kpis_and_top_k(xo):
    d = breakdowns.district_kpis(xo)
    got = {r.district: (r.orders, r.revenue, r.revenue_per_order) for r in d.collect()}
    assert got == {"CENTRO": (3, 149.5, 49.83), "LESTE": (1, 1250.0, 1250.0), "NORTE": (2, 100.0, 50.0),
                   "SUL": (2, 110.0, 55.0), None: (1, 50.0, 50.0)}
    top = [(r["rank"], r.district) for r in breakdowns.top_districts_by_ticket(d).collect()]
    assert top == [(1, "LESTE"), (2, "SUL"), (3, "NORTE"), (4, None), (5, "CENTRO")]
    by_orders = [(r["rank"], r.district) for r in breakdowns.top_districts_by_orders(d).collect()]
    assert by_orders == [(1, "CENTRO"), (2, "NORTE"), (3, "SUL"), (4, "LESTE"), (5, None)]


def test_ticket_by_weekday(xo):
    got = [(r.weekday, r.weekday_index, r.mean_amount) for r in breakdowns.ticket_by_weekday(xo).collect()]
    assert got == [("Mon", 0, 635.0), ("Tue", 1, 40.0), ("Thu", 3, 99.5), ("Fri", 4, 85.0),
                   ("Sat", 5, 40.0), ("Sun", 6, None)]


def test_ticket_by_hour_band(xo):
    got = [(r.band_start, r.band, r.mean_amount) for r in breakdowns.ticket_by_hour_band(xo).collect()]
    assert got == [(0, "0–3", 100.0), (3, "3–6", 30.0), (9, "9–12", 20.0), (12, "12–15", 40.0),
                   (18, "18–21", 60.0), (21, "21–24", 674.75)]


def test_daily_by_arm(xo):
    got = rows(breakdowns.daily_metrics(xo, ["arm"], ("revenue", "orders")), "arm", "day", "revenue", "orders")
    def d(n):
        return dt.date(2024, 1, n)

    assert got == [("control", d(1), 20.0, 1), ("control", d(4), 99.5, 1), ("control", d(5), 100.0, 1),
                   ("control", d(6), 40.0, 1), ("target", d(1), 1250.0, 1), ("target", d(2), 80.0, 2),
                   ("target", d(5), 70.0, 1), ("target", d(7), None, 1)]


def test_weekend_split(xo):
    got = rows(kpis.weekend_split(kpis.arm_weekend_share(xo), kpis.arm_order_kpis(xo)),
               "arm", "weekend_orders", "orders", "weekday_orders", "weekend_pct", "weekday_pct")
    assert got == [("control", 2, 4, 2, 50.0, 50.0), ("target", 2, 5, 3, 40.0, 60.0)]


def test_cumulative_kpis_fill_gaps(xo):
    got = breakdowns.cumulative_daily_kpis_by_arm(xo).collect()
    assert len(got) == 14  # days 1..7 for both arms
    last = {r.arm: (r.cum_orders, r.cum_revenue, r.cum_customers) for r in got if r.day == dt.date(2024, 1, 7)}
    assert last == {"control": (4, 259.5, 2), "target": (5, 1400.0, 3)}
    for arm in ("control", "target"):
        seq = [r.cum_customers for r in sorted(got, key=lambda r: r.day) if r.arm == arm]
        assert seq == sorted(seq)


def test_order_features(xo):
    f = {r.order_id: r for r in profiling.order_features(xo).collect()}
    assert (f["o3"].is_weekend, f["o3"].band, f["o3"].bucket, f["o3"].is_repeat) == (1, "0–3", "100–199", 1)
    assert (f["o4"].is_weekend, f["o4"].is_repeat) == (1, 0)
    assert (f["o8"].bucket_start, f["o8"].bucket) == (None, "")


def test_merchant_and_price_range_kpis(spark, xo):
    restaurants = spark.createDataFrame([("m0", 1), ("m1", 3), ("m9", 3)], "id string, price_range int")
    merchants = [tuple(r) for r in breakdowns.merchant_kpis_by_arm(xo, restaurants).collect()]
    assert merchants == [("m0", "control", 2, 2, 60.0, True), ("m1", "target", 2, 2, 30.0, True),
                         ("m2", "target", 2, 2, 120.0, False), ("m0", "target", 1, 1, 1250.0, True),
                         ("m1", "control", 1, 1, 99.5, True), ("m2", "control", 1, 1, 100.0, False)]
    ranges = [tuple(r) for r in breakdowns.price_range_kpis_by_arm(xo, restaurants).collect()]
    assert ranges == [(1, "control", 2, 60.0, 30.0), (1, "target", 1, 1250.0, 1250.0), (3, "control", 1, 99.5, 99.5),
                      (3, "target", 2, 30.0, 15.0), (None, "control", 1, 100.0, 100.0), (None, "target", 2, 120.0, 60.0)]


def test_language_kpis(spark, xo):
    consumers = spark.createDataFrame([("c1", "en"), ("c2", "pt"), ("t1", "en"), ("t2", "pt"), ("t2", "pt")], "customer_id string, language string")
    got = rows(breakdowns.language_kpis_by_arm(xo, consumers), "language", "arm", "customers", "orders", "revenue", "revenue_per_order")
    assert got == [("en", "control", 1, 3, 219.5, 73.17), ("en", "target", 1, 2, 80.0, 40.0), ("pt", "control", 1, 1, 40.0, 40.0),
                   ("pt", "target", 1, 2, 1250.0, 625.0), (None, "target", 1, 1, 70.0, 70.0)]


def test_order_population_funnel(spark):
    sample = fixture.arms(spark).where("customer_id <> 't3'")
    got = [tuple(r) for r in population.order_population_funnel(fixture.orders(spark), fixture.assignments(spark), sample).collect()]
    assert got == [("null_customer", 1, 0), ("not_assigned", 1, 1), ("not_sampled", 1, 1), ("sampled", 8, 4)]


def test_arrival_delay_report(spark):
    def order(order_id, ordered_at, delay):
        received = fixture.ts(9, 0) if ordered_at is None else ordered_at + dt.timedelta(seconds=delay)
        return (order_id, "c1", "m1", None, None, 1.0, ordered_at, received)

    first, second = fixture.ts(1, 23, 30), fixture.ts(2, 8)
    made = [order("a", first, 0), order("b", first, 3600), order("c", first, 3601.5), order("d", second, 73 * 3600), order("e", None, 0)]
    got = [tuple(r) for r in orders.arrival_delay_report(spark.createDataFrame(made, ORDERS)).collect()]
    assert got == [(dt.date(2024, 1, 1), 3, 1, 0, 3601), (dt.date(2024, 1, 2), 1, 1, 1, 262800), (None, 1, 0, 0, None)]


def test_basket_size(spark):
    def order(order_id, customer_id, basket):
        lines = None if basket is None else [{"quantity": quantity, "total_value": value} for quantity, value in basket]
        return {"order_id": order_id, "customer_id": customer_id, "items": lines}

    made = [order("a", "c1", [(2, 10.1), (1, 5.0)]), order("b", "c2", None), order("c", "c2", [(None, 4.9)]),
            order("d", "t1", []), order("e", "x9", [(9, 9.0)])]
    got = [tuple(r) for r in breakdowns.basket_size_by_arm(spark.createDataFrame(made, RAW_ORDERS), fixture.arms(spark)).collect()]
    assert got == [("control", 3, 2, 1.5, 1.5, 10.0), ("target", 1, 1, 0.0, 0.0, 0.0)]
