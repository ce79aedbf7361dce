"""Order-feed operators: typing, deduplication and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import (
    MICROS_PER_HOUR,
    floor_div,
    parse_instant,
    utc_date,
)
from cohortlab.functions.sql import NORMALIZED_ORDERS_CTE, utc_day_sql


def normalize_orders(food_orders: DataFrame) -> DataFrame:
    """Name and type the order columns the analysis uses.

    Values are kept exactly (no trimming or case change); only the order-time
    text is read as an instant, UTC when it carries no zone.
    """
    return food_orders.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.col("merchant_id"),
        F.col("origin_platform").alias("platform"),
        F.col("delivery_address_district").alias("district"),
        F.col("order_total_amount").cast("double").alias("amount"),
        parse_instant(F.col("order_created_at")).alias("ordered_at"),
        F.col("received_at"),
    )


def order_dedup(food_orders: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest received_at.

    Spark keeps only the latest version of each order in every task before it shuffles them, so an order
    delivered many times costs one row per task.  Versions that tie on received_at but differ elsewhere are
    told apart by their other scalar columns, so the pick is repeatable.
    """
    ties = [c for c in food_orders.columns if c not in ("order_id", "received_at", "items")]
    latest_first = Window.partitionBy("order_id").orderBy(*[F.desc_nulls_last(c) for c in ("received_at", *ties)])
    return food_orders.withColumn("_version", F.row_number().over(latest_first)).where("_version = 1").drop("_version")


def arrival_delay_report(orders: DataFrame) -> DataFrame:
    """Per UTC order day: messages, how many arrived over 1 h and 72 h late, and
    the longest delay in whole seconds (rounded down)."""
    delay = F.unix_micros("received_at") - F.unix_micros("ordered_at")
    return (
        orders.select(utc_date("ordered_at").alias("day"), delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_delay") > F.lit(MICROS_PER_HOUR)).alias("delayed_1h"),
            F.count_if(F.col("_delay") > F.lit(72 * MICROS_PER_HOUR)).alias("late_72h"),
            floor_div(F.max("_delay"), 1_000_000).alias("max_delay_seconds"),
        )
        .orderBy(F.asc_nulls_last("day"))
    )


# Reference SQL (DuckDB).
_TIE_COLUMNS = (
    "customer_id", "order_created_at", "order_total_amount", "origin_platform", "merchant_id", "merchant_timezone",
    "delivery_address_district", "delivery_address_city", "delivery_address_state", "delivery_address_zip_code",
    "delivery_address_latitude", "delivery_address_longitude", "delivery_address_external_id", "order_scheduled",
    "order_scheduled_date",
)
_TIES_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _TIE_COLUMNS)

ORDER_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, {_TIES_DESC}) AS rn
  FROM food_orders
) WHERE rn = 1
"""

ARRIVAL_DELAY_REPORT_SQL = f"""
WITH {NORMALIZED_ORDERS_CTE},
d AS (SELECT {utc_day_sql('ordered_at')} AS day, epoch_us(received_at) - epoch_us(ordered_at) AS delay FROM orders)
SELECT day, count(*) AS messages,
       count(*) FILTER (WHERE delay > CAST(3600 AS BIGINT) * 1000000) AS delayed_1h,
       count(*) FILTER (WHERE delay > CAST(72 AS BIGINT) * 3600 * 1000000) AS late_72h,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""
