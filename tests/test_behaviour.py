"""Sessions, dishes bought together, expected orders, earlier prices and erased accounts on small made-up rows."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from helpers import data_dir

from cohortlab.operators.baskets import items_bought_together, price_in_force
from cohortlab.operators.behaviour import expected_orders, fit_order_rates, order_sessions
from cohortlab.plans import jobs


def at(hour, minute=0, second=0, micro=0):
    return dt.datetime(2026, 3, 2, hour, minute, second, micro)


def test_a_session_ends_after_more_than_two_hours(spark):
    rows = [
        ("a", at(1), 1.5), ("b", at(3), 2.0), ("c", at(5, 0, 0, 1), 4.0),  # exactly two hours, then a moment more
        ("d", at(22), None), ("e", at(23, 30), None), ("x", None, 9.0),
        ("e", at(23, 30), None),
    ]
    xo = spark.createDataFrame([("c1", "target", o, t, a, at(23)) for o, t, a in rows], "customer_id string, arm string, order_id string, ordered_at timestamp, amount double, received_at timestamp")
    found = sorted(tuple(r)[2:] for r in order_sessions(xo).collect())
    assert found == [(at(1), at(3), 2, 3.5), (at(5, 0, 0, 1), at(5, 0, 0, 1), 1, 4.0), (at(22), at(23, 30), 2, 0.0)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sets_of_dishes_equal_all_combinations(spark, sf):
    orders = spark.read.parquet(f"{data_dir(sf)}/food_orders.parquet")
    baskets = {}
    for order_id, names in orders.selectExpr("order_id", "items.name").collect():
        baskets.setdefault(order_id, set()).update(n for n in names or () if n is not None)
    counts = Counter(c for names in baskets.values() for size in range(1, len(names) + 1) for c in combinations(sorted(names, key=str.encode), size))
    total = len(baskets)
    want = {c: n for c, n in counts.items() if len(c) > 1 and n >= 2 and n * 20_000 >= total}
    found = {tuple(r["items"]): (r.baskets, r.lift) for r in items_bought_together(orders).collect()}
    assert {c: n for c, (n, _) in found.items()} == want and len(want) > 100
    for names, (n, lift) in found.items():
        assert math.isclose(lift, n / total / math.prod(counts[name,] / total for name in names), rel_tol=1e-9)


def test_no_orders_have_no_sets(spark):
    empty = spark.read.parquet(f"{data_dir('sf0.001')}/food_orders.parquet").limit(0)
    assert items_bought_together(empty).count() == 0 and price_in_force(empty).count() == 0


def test_the_last_earlier_price_counts(spark):
    def message(order_id, time, *prices):
        return order_id, "m", time, [{"name": "Taco", "unit_price": p} if p else None for p in prices]

    rows = [
        message("a", "2026-03-02T10:00:00Z", 5.0, None, 6.0),
        message("b", "2026-03-02T12:00:00Z", 7.0),
        message("b", "2026-03-02T12:00:00Z", 7.0),
        message("c", "2026-03-09T01:00:00Z", 4.0),
        message("d", "soon", 1.0),
    ]
    orders = spark.createDataFrame(rows, "order_id string, merchant_id string, order_created_at string, items array<struct<name string, unit_price double>>")
    found = sorted((r.order_id, r.line_no, r.previous_price, r.price_change) for r in price_in_force(orders).collect())
    assert found == [("a", 1, None, None), ("a", 3, None, None), ("b", 1, 6.0, 1.0), ("b", 1, 6.0, 1.0), ("c", 1, 7.0, -3.0), ("d", 1, None, None)]


def log_likelihood(r, a, k, t):
    return sum(math.lgamma(r + x) - math.lgamma(r) + r * math.log(a) - (r + x) * math.log(a + d) for x, d in zip(k, t))


def grouped(k, t):
    by_orders = [(x, n) for x, n in Counter(k).items()]
    return np.array(by_orders), np.array([(d, t.count(d), sum(x for x, e in zip(k, t) if e == d)) for d in set(t)])


def test_fitted_rates_are_the_most_likely_ones():
    draws = np.random.default_rng(5)
    t = [int(d) for d in draws.integers(1, 112, 4000)]
    k = [int(draws.poisson(rate * d)) for rate, d in zip(draws.gamma(1.7, 1 / 40, 4000), t)]
    r, a = fit_order_rates(*grouped(k, t))
    assert abs(r - 1.7) < 0.2 and abs(a - 40) < 6
    best = log_likelihood(r, a, k, t)
    for by_r in (0.999, 1, 1.001):
        for by_a in (0.999, 1, 1.001):
            assert log_likelihood(r * by_r, a * by_a, k, t) <= best + 1e-9
    assert fit_order_rates(*grouped([1, 1, 1], [10, 10, 10])) is None  # no customer differs from another


def test_expected_orders_count_each_order_once(spark):
    consumers = spark.createDataFrame([("a", at(3)), ("a", at(3)), ("b", None), ("c", dt.datetime(2026, 4, 27))], "customer_id string, created_at timestamp")
    orders = spark.createDataFrame([("a", "1", "2026-03-05T00:00:00Z"), ("a", "1", "2026-02-25T00:00:00Z"), ("a", "2", None), (None, "3", None)], "customer_id string, order_id string, order_created_at string")
    past = spark.createDataFrame([("a", dt.datetime(2026, 2, 20)), ("x", None)], "customer_id string, ordered_at timestamp")
    found = {r.customer_id: (r.orders, r.days) for r in expected_orders(consumers, orders, past).collect()}
    assert found == {"a": (3, 66), "b": (0, 112), "c": (0, 1)}
    assert expected_orders(consumers, orders.limit(0), past.limit(0)).where("expected_orders = 0").count() == 3


def test_no_written_table_names_a_closed_account(spark, scratch):
    folder = data_dir("sf0.01")
    closed = {r[0] for r in spark.read.parquet(f"{folder}/consumers.parquet").where("active = false").select("customer_id").collect()}
    jobs.erase_closed_accounts(spark, folder, f"{scratch}/out")
    for name in ("food_orders", "consumers", "ab_assignments", "past_orders"):
        before = spark.read.parquet(f"{folder}/{name}.parquet")
        after = spark.read.parquet(f"{scratch}/out/{name}.parquet")
        ids = [r[0] for r in after.select("customer_id").collect()]
        assert closed and closed.isdisjoint(ids) and after.columns == before.columns
        gone = sum(r[0] in closed for r in before.select("customer_id").collect()) if name in ("consumers", "ab_assignments") else 0
        assert len(ids) == before.count() - gone
