"""How single customers order: sessions of orders, and how many orders to expect next."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import cents, money, parse_instant, utc_date
from cohortlab.functions.sql import EXPERIMENT_ORDERS_CTE, cents_sql

#: Orders further apart than this belong to different sessions.
SESSION_HOURS = 2
#: The days that are counted from, the end of the test, and the days to predict.
COUNTED_FROM, TEST_END, NEXT_DAYS = "2026-01-05", "2026-04-27", 28


def order_sessions(xo: DataFrame, hours: int = SESSION_HOURS) -> DataFrame:
    """Experiment orders joined into sessions: a session ends when its customer orders nothing for ``hours``.

    Each order counts once per customer and arm, in its latest version.  Orders exactly ``hours`` apart still
    share a session, so a session may last longer than that.
    """
    latest = xo.groupBy("customer_id", "arm", "order_id").agg(F.max(F.struct("received_at", "ordered_at", "amount")).alias("_latest"))
    session = F.session_window("ordered_at", f"{hours} hours")
    return (
        latest.select("customer_id", "arm", "_latest.ordered_at", "_latest.amount")
        .where("ordered_at IS NOT NULL")
        .groupBy("customer_id", "arm", session.alias("_session"))
        .agg(
            F.min("ordered_at").alias("started_at"),
            F.max("ordered_at").alias("ended_at"),
            F.count(F.lit(1)).alias("orders"),
            money(F.coalesce(F.sum(cents("amount")), F.lit(0))).alias("amount"),
        )
        .drop("_session")
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log gamma function, by its recurrence and asymptotic series."""
    shifted = sum(1 / (x + i) for i in range(16))
    x = x + 16
    return np.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6) + 1 / (240 * x**8) - shifted


def _root(falling, low: float, high: float) -> float:
    """Where a falling function crosses zero, by halving the interval of logarithms."""
    low, high = math.log(low), math.log(high)
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (middle, high) if falling(math.exp(middle)) > 0 else (low, middle)
    return math.exp(low)


def fit_order_rates(by_orders: np.ndarray, by_days: np.ndarray) -> tuple[float, float] | None:
    """Shape and inverse scale of the gamma distribution of customers' daily order rates.

    ``by_orders`` has rows of (orders, customers), ``by_days`` of (days, customers, their orders).  Returns
    None if orders vary no more between customers than chance explains, as no finite values are then best.
    """
    k, n_k = by_orders.T.astype(float)
    t, n_t, k_t = by_days.T.astype(float)
    total = k_t.sum()
    mean = total / max((n_t * t).sum(), 1)
    if (n_k * k**2).sum() - 2 * mean * (k_t * t).sum() + mean**2 * (n_t * t**2).sum() <= total:
        return None

    def scale(r: float) -> float:
        """The best inverse scale for a shape."""
        return _root(lambda a: r * n_t.sum() - ((n_t * r + k_t) * a / (a + t)).sum(), 1e-12, 1e15)

    def slope(r: float) -> float:
        return (n_k * (_digamma(r + k) - _digamma(np.array(r)))).sum() - (n_t * np.log1p(t / scale(r))).sum()

    r = _root(slope, 1e-9, 1e9)
    return r, scale(r)


def expected_orders(consumers: DataFrame, food_orders: DataFrame, past_orders: DataFrame, next_days: int = NEXT_DAYS) -> DataFrame:
    """Each consumer's orders so far and how many to expect in the ``next_days`` after the test.

    Customers order at constant rates of their own, which follow one gamma distribution; it is fitted to two
    small tables, of customers by number of orders and by days observed.  If no such distribution fits best,
    all customers share one rate.
    """
    people = consumers.groupBy("customer_id").agg(F.min(utc_date("created_at")).alias("_day"))
    placed = food_orders.select("customer_id", "order_id", utc_date(parse_instant("order_created_at")).alias("_day"))
    placed = placed.groupBy("customer_id", "order_id").agg(F.min("_day").alias("_day"))
    placed = placed.select("customer_id", "_day").unionByName(past_orders.select("customer_id", utc_date("ordered_at").alias("_day")))
    counted = placed.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.min("_day").alias("_first"))
    start = F.greatest(F.least("_day", "_first"), F.lit(COUNTED_FROM).cast("date"))
    days = F.greatest(F.datediff(F.lit(TEST_END).cast("date"), start), F.lit(1))
    rows = people.join(counted, "customer_id", "left").select("customer_id", F.coalesce("orders", F.lit(0)).alias("orders"), days.alias("days"))

    groups = rows.groupBy("orders", "days").agg(F.count(F.lit(1)).alias("customers"))
    tables = [
        np.array(table.collect(), dtype=float).reshape(-1, width)
        for table, width in (
            (groups.groupBy("orders").agg(F.sum("customers")), 2),
            (groups.groupBy("days").agg(F.sum("customers"), F.sum(F.col("customers") * F.col("orders"))), 3),
        )
    ]
    fitted = fit_order_rates(*tables)
    if fitted:
        shape, scale = fitted
        rate = (F.lit(shape) + F.col("orders")) / (F.lit(scale) + F.col("days"))
    else:
        by_days = tables[1]
        rate = F.lit(float(by_days[:, 2].sum() / max((by_days[:, 0] * by_days[:, 1]).sum(), 1)))
    return rows.withColumn("expected_orders", F.lit(next_days) * rate)


# Reference SQL (DuckDB).
ORDER_SESSIONS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
latest AS (
  SELECT customer_id, arm, ordered_at, amount FROM xo
  QUALIFY row_number() OVER (PARTITION BY customer_id, arm, order_id
    ORDER BY received_at DESC NULLS LAST, ordered_at DESC NULLS LAST, amount DESC NULLS LAST) = 1
),
starts AS (
  SELECT *, coalesce(ordered_at - lag(ordered_at) OVER w > INTERVAL {SESSION_HOURS} HOUR, true) AS first
  FROM latest WHERE ordered_at IS NOT NULL WINDOW w AS (PARTITION BY customer_id, arm ORDER BY ordered_at)
),
numbered AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY customer_id, arm ORDER BY ordered_at ROWS UNBOUNDED PRECEDING) AS session FROM starts)
SELECT customer_id, arm, min(ordered_at) AS started_at, max(ordered_at) AS ended_at, count(*) AS orders,
       coalesce(sum({cents_sql('amount')}), 0) / 100.0 AS amount
FROM numbered GROUP BY customer_id, arm, session
"""
