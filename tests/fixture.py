"""A small hand-checkable experiment: seven customers, eleven orders.

2024-01-01 is a Monday; times are UTC.  c3 and t4 never order; x9 is not
assigned and one order has no customer.
"""

from __future__ import annotations

import datetime as dt

from cohortlab.schemas import ORDERS


def ts(day: int, hh: int, mm: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hh, mm)


ORDER_ROWS = [
    ("o1", "c1", ts(1, 9, 15), 20.00, "ANDROID", "CENTRO"),
    ("o2", "c1", ts(4, 23, 59), 99.50, "ANDROID", "CENTRO"),
    ("o3", "c1", ts(5, 0, 1), 100.00, "IOS", "NORTE"),
    ("o4", "c2", ts(6, 12), 40.00, "IOS", "SUL"),
    ("o5", "t1", ts(2, 3), 30.00, "ANDROID", "CENTRO"),
    ("o6", "t1", ts(2, 20), 50.00, "ANDROID", None),
    ("o7", "t2", ts(1, 21, 30), 1250.00, "DESKTOP", "LESTE"),
    ("o8", "t2", ts(7, 13), None, "IOS", "NORTE"),
    ("o9", "t3", ts(5, 19), 70.00, "IOS", "SUL"),
    ("o10", "x9", ts(3, 10), 10.00, "IOS", "SUL"),
    ("o11", None, ts(3, 11), 15.00, "IOS", "SUL"),
]

ASSIGNMENT_ROWS = [
    ("c1", "control"),
    ("c2", "control"),
    ("c3", "control"),
    ("t1", "target"),
    ("t2", "target"),
    ("t3", "target"),
    ("t4", "target"),
]


def orders(spark, rows=ORDER_ROWS):
    full = [
        (oid, cid, f"m{i % 3}", platform, district, amount, when, when)
        for i, (oid, cid, when, amount, platform, district) in enumerate(rows)
    ]
    return spark.createDataFrame(full, ORDERS)


def assignments(spark, rows=ASSIGNMENT_ROWS):
    return spark.createDataFrame(rows, "customer_id string, is_target string")


def arms(spark, rows=ASSIGNMENT_ROWS):
    return spark.createDataFrame(rows, "customer_id string, arm string")


def experiment_orders(spark):
    from cohortlab.operators.population import experiment_orders as tag

    return tag(orders(spark), arms(spark))
