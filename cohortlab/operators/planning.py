"""Planning the next coupon test: how large a lift it can detect, and who goes into which arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import cents, floor_div, money
from cohortlab.functions.sql import BALANCED_SAMPLE_CTE, cents_sql
from cohortlab.operators.inference import TEST_START
from cohortlab.operators.population import DEFAULT_SEED

MICROS_PER_WEEK = 7 * 86_400_000_000
#: Standard errors that a true difference must span for 80% power in a two-sided 5% test.
DETECTABLE_ERRORS = 2.801585


def minimum_detectable_lift(sample: DataFrame, past_orders: DataFrame, test_start: str = TEST_START, longest: int = 8) -> DataFrame:
    """For tests of 1 to ``longest`` weeks: the smallest lift in spend per customer that they can detect.

    The spread of spend comes from the sampled customers' orders in as many weeks before ``test_start``,
    customers without any counting as 0.  One aggregation per customer serves all lengths.
    """
    lengths = range(1, longest + 1)
    before = F.unix_micros(F.lit(test_start).cast("timestamp")) - F.unix_micros("ordered_at")
    weeks_back = floor_div(before + F.lit(MICROS_PER_WEEK - 1), MICROS_PER_WEEK)
    spent = (
        past_orders.select("customer_id", weeks_back.alias("_back"), cents("order_total_amount").alias("_cents"))
        .where(F.col("_back").between(1, longest))
        .groupBy("customer_id")
        .agg(*[F.sum(F.when(F.col("_back") <= w, F.col("_cents"))).alias(f"_{w}") for w in lengths])
    )
    customers = sample.select("customer_id").distinct().join(spent, "customer_id", "left")
    spend = {w: money(F.coalesce(F.col(f"_{w}"), F.lit(0))) for w in lengths}
    moments = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.array(*[F.struct(F.lit(w).alias("weeks"), F.avg(x).alias("mean_spend"), F.stddev_samp(x).alias("sd_spend")) for w, x in spend.items()]).alias("_by_weeks"),
    )
    min_lift = F.lit(DETECTABLE_ERRORS) * F.col("sd_spend") * F.sqrt(F.try_divide(F.lit(4), F.col("customers")))
    return (
        moments.select("customers", F.inline("_by_weeks"))
        .withColumn("min_lift", min_lift)
        .select(
            "weeks", "customers", "mean_spend", "sd_spend", "min_lift",
            F.try_divide(100 * F.col("min_lift"), F.col("mean_spend")).alias("min_lift_pct"),
        )
    )


def next_test_assignment(
    consumers: DataFrame, food_orders: DataFrame, past_orders: DataFrame, seed: int = DEFAULT_SEED, prefix_len: int = 4
) -> DataFrame:
    """Every active consumer's arm in the next test, paired with the consumer next in number of orders.

    Customers are numbered by orders, most first, and among equals by a seeded hash.  Their numbers come from
    a histogram over (orders, hash prefix), so each task ranks one small bucket and none sorts all customers.
    """
    recent = food_orders.select("customer_id", "order_id").distinct().groupBy("customer_id").agg(F.count("order_id").alias("_n"))
    counts = recent.unionByName(past_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")))
    key = F.md5(F.concat(F.lit(f"{seed}:"), "customer_id"))
    customers = (
        consumers.where("active")
        .select("customer_id")
        .distinct()
        .join(counts.groupBy("customer_id").agg(F.sum("_n").alias("_n")), "customer_id", "left")
        .select("customer_id", F.coalesce("_n", F.lit(0)).alias("orders"), key.alias("_key"))
        .withColumn("_prefix", F.coalesce(F.substring("_key", 1, prefix_len), F.lit("")))
    )
    buckets = customers.groupBy("orders", "_prefix").agg(F.count(F.lit(1)).alias("_rows"))
    fewer = Window.orderBy(F.desc("orders")).rowsBetween(Window.unboundedPreceding, -1)
    levels = buckets.groupBy("orders").agg(F.sum("_rows").alias("_level")).select("orders", F.coalesce(F.sum("_level").over(fewer), F.lit(0)).alias("_start"))
    earlier = Window.partitionBy("orders").orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    placed = buckets.join(levels, "orders").select(
        "orders", "_prefix", (F.col("_start") + F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_before")
    )
    in_bucket = Window.partitionBy("orders", "_prefix").orderBy("_key", "customer_id")
    number = F.col("_before") + F.row_number().over(in_bucket)
    draw = F.md5(F.concat(F.lit(f"arm:{seed}:"), "customer_id"))
    return (
        customers.join(placed, ["orders", "_prefix"])
        .select("customer_id", "orders", floor_div(number + 1, 2).alias("pair_no"), draw.alias("_draw"))
        .withColumn("_least", F.min("_draw").over(Window.partitionBy("pair_no")))
        .select("customer_id", "orders", "pair_no", F.when(F.col("_draw") == F.col("_least"), "target").otherwise("control").alias("arm"))
    )


# Reference SQL (DuckDB).
MINIMUM_DETECTABLE_LIFT_SQL = f"""
WITH {BALANCED_SAMPLE_CTE},
customers AS (SELECT DISTINCT customer_id FROM sample),
spend AS (
  SELECT w.weeks, c.customer_id, coalesce(sum({cents_sql('p.order_total_amount')}), 0) / 100.0 AS x
  FROM customers c CROSS JOIN (SELECT unnest(range(1, 9)) AS weeks) w
  LEFT JOIN past_orders p ON p.customer_id = c.customer_id AND p.ordered_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'
       AND p.ordered_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - to_days(CAST(7 * w.weeks AS INTEGER))
  GROUP BY w.weeks, c.customer_id
),
moments AS (SELECT weeks, count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM spend GROUP BY weeks)
SELECT CAST(weeks AS INTEGER) AS weeks, n AS customers, m AS mean_spend, sd AS sd_spend,
       2.801585 * sd * sqrt(4.0 / n) AS min_lift, 100 * 2.801585 * sd * sqrt(4.0 / n) / nullif(m, 0) AS min_lift_pct
FROM moments
"""

NEXT_TEST_ASSIGNMENT_SQL = """
WITH active AS (SELECT DISTINCT customer_id FROM consumers WHERE active),
counted AS (
  SELECT a.customer_id,
         (SELECT count(DISTINCT order_id) FROM food_orders f WHERE f.customer_id = a.customer_id)
         + (SELECT count(*) FROM past_orders p WHERE p.customer_id = a.customer_id) AS orders
  FROM active a
),
numbered AS (
  SELECT *, (row_number() OVER (ORDER BY orders DESC, md5('25:' || customer_id), customer_id) + 1) // 2 AS pair_no FROM counted
)
SELECT customer_id, orders, pair_no,
       CASE WHEN row_number() OVER (PARTITION BY pair_no ORDER BY md5('arm:25:' || customer_id)) = 1
            THEN 'target' ELSE 'control' END AS arm
FROM numbered
"""
