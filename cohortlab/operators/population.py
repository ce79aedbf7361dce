"""Who is in the experiment: arm sizes, the balanced sample and the tagged orders.

The balanced sample keeps, in every arm, the n customers with the smallest
seeded MD5 key, where n is the smallest arm's size.  A plain
``row_number() over (partition by arm)`` would sort each arm in one task, so
the draw is done on a histogram of key prefixes instead: whole prefixes below
the cut are kept by an equi-join, and only the one prefix per arm that straddles
the cut is ranked.  The result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import round_ratio
from cohortlab.functions.sql import BALANCED_SAMPLE_CTE, EXPERIMENT_ORDERS_CTE, NORMALIZED_ORDERS_CTE, r_sql

DEFAULT_SEED = 25


def arm_sizes(assignments: DataFrame) -> DataFrame:
    """Distinct customers per arm value as written, a null arm included."""
    return (
        assignments.groupBy(F.col("is_target").alias("arm"))
        .agg(F.count_distinct("customer_id").alias("customers"))
        .orderBy(F.asc_nulls_last("arm"))
    )


def assignment_pairs(assignments: DataFrame) -> DataFrame:
    """Distinct (customer_id, arm) pairs with neither side null."""
    return (
        assignments.where(F.col("customer_id").isNotNull() & F.col("is_target").isNotNull())
        .select("customer_id", F.col("is_target").alias("arm"))
        .distinct()
    )


def smallest_arm(assignments: DataFrame) -> DataFrame:
    """The size every arm is cut to: the smallest arm's distinct customers, 0 if none."""
    per_arm = assignment_pairs(assignments).groupBy("arm").agg(F.count(F.lit(1)).alias("customers"))
    return per_arm.agg(F.coalesce(F.min("customers"), F.lit(0)).cast("bigint").alias("customers"))


def sample_key(customer_id, seed: int = DEFAULT_SEED):
    """Lower-case hex MD5 of the UTF-8 text '<seed>:<customer_id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), customer_id))


def balanced_sample(assignments: DataFrame, seed: int = DEFAULT_SEED, prefix_len: int = 4) -> DataFrame:
    """Exactly n customers per arm, the n with the smallest seeded key.

    ``prefix_len`` hex characters of the key split each arm into 16**prefix_len
    buckets.  The bucket histogram (arms x buckets rows, whatever the data
    size) gives every bucket the number of pairs before it; buckets that start
    past the cut are dropped by the join, and the remaining pairs are ranked
    only within their own bucket, so no task ever sorts a whole arm.
    """
    key = sample_key(F.col("customer_id"), seed)
    pairs = assignment_pairs(assignments).select(
        "customer_id",
        "arm",
        key.alias("_key"),
        # coalesce keeps the join key non-nullable, so both uses of the pairs share one shuffle
        F.coalesce(F.substring(key, 1, prefix_len), F.lit("")).alias("_prefix"),
    )
    buckets = pairs.groupBy("arm", "_prefix").agg(F.count(F.lit(1)).alias("_rows"))
    by_arm = Window.partitionBy("arm")
    running = by_arm.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        buckets.select(
            "arm",
            "_prefix",
            (F.sum("_rows").over(running) - F.col("_rows")).alias("_before"),
            F.sum("_rows").over(by_arm).alias("_arm_rows"),
        )
        .withColumn("_n", F.min("_arm_rows").over(Window.partitionBy()))
        .where(F.col("_before") < F.col("_n"))
        .select("arm", "_prefix", "_before", "_n")
    )
    in_bucket = Window.partitionBy("arm", "_prefix").orderBy("_key", "customer_id")
    return (
        pairs.join(placed, ["arm", "_prefix"])
        .withColumn("_rank", F.row_number().over(in_bucket))
        .where(F.col("_before") + F.col("_rank") <= F.col("_n"))
        .select("customer_id", "arm")
    )


def experiment_orders(orders: DataFrame, sample: DataFrame) -> DataFrame:
    """Tag each order with its buyer's sampled arm; orders of others drop out.

    A customer kept in two arms gives each order once per arm.  The join
    strategy is left to adaptive execution: the sample grows with customers.
    """
    return orders.join(sample.select("customer_id", "arm"), "customer_id", "inner").select(
        *orders.columns, "arm"
    )


def arm_sizes_after_join(xo: DataFrame) -> DataFrame:
    """Sampled customers with at least one order, per arm."""
    return (
        xo.groupBy("arm")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .orderBy(F.asc_nulls_last("arm"))
    )


def customers_in_both_arms(assignments: DataFrame) -> DataFrame:
    """Customers listed under two or more distinct arms, with their arms and row count."""
    return (
        assignments.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.array_sort(F.collect_set("is_target")).alias("arms"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("arms") >= 2)
    )


def arm_conversion(sample: DataFrame, xo: DataFrame) -> DataFrame:
    """Share of each arm's sampled customers who placed at least one order."""
    sampled = sample.groupBy("arm").agg(F.count_distinct("customer_id").alias("sampled"))
    buyers = xo.groupBy("arm").agg(F.count_distinct("customer_id").alias("buyers"))
    return (
        sampled.join(buyers, sampled["arm"].eqNullSafe(buyers["arm"]), "left")
        .select(
            sampled["arm"],
            F.col("sampled"),
            F.coalesce(F.col("buyers"), F.lit(0)).alias("buyers"),
        )
        .withColumn("conversion_pct", round_ratio(F.col("buyers") * 100, F.col("sampled")))
        .orderBy(F.asc_nulls_last("arm"))
    )


def with_consumers(xo: DataFrame, consumers: DataFrame) -> DataFrame:
    """Add the buyer's consumer attributes; orders without a consumer keep nulls.

    Consumer copies are collapsed first, so no order is multiplied.
    """
    people = consumers.dropDuplicates(["customer_id"]).withColumnRenamed("created_at", "consumer_created_at")
    extra = [c for c in people.columns if c != "customer_id"]
    return xo.join(people, "customer_id", "left").select(*xo.columns, *extra)


def with_restaurants(xo: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the merchant's registry attributes by merchant_id = id; unknown merchants keep nulls.

    Orders are skewed across merchants (one chain may hold a tenth of them);
    adaptive execution splits the hot partition of the join.
    """
    r = restaurants.alias("r")
    extra = [c for c in restaurants.columns if c != "id"]
    return (
        xo.alias("o")
        .join(r, F.col("o.merchant_id") == F.col("r.id"), "left")
        .select(*[F.col(f"o.{c}") for c in xo.columns], *[F.col(f"r.{c}") for c in extra])
    )


FUNNEL_STAGES = ("null_customer", "not_assigned", "not_sampled", "sampled")


def order_population_funnel(food_orders: DataFrame, assignments: DataFrame, sample: DataFrame) -> DataFrame:
    """Every order message in exactly one stage: why it does or does not reach the analysis.

    Messages are first counted per customer, so the joins see one row per
    customer instead of one per message.
    """
    spark = food_orders.sparkSession
    per_customer = food_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_messages"))
    assigned = assignment_pairs(assignments).select("customer_id").distinct().withColumn("_assigned", F.lit(True))
    sampled = sample.select("customer_id").distinct().withColumn("_sampled", F.lit(True))
    staged = (
        per_customer.join(assigned, "customer_id", "left")
        .join(sampled, "customer_id", "left")
        .select(
            "customer_id",
            "_messages",
            F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
            .when(F.col("_assigned").isNull(), F.lit("not_assigned"))
            .when(F.col("_sampled").isNull(), F.lit("not_sampled"))
            .otherwise(F.lit("sampled"))
            .alias("stage"),
        )
        .groupBy("stage")
        .agg(F.sum("_messages").alias("messages"), F.count("customer_id").alias("customers"))
    )
    stages = spark.range(1).select(F.posexplode(F.array(*map(F.lit, FUNNEL_STAGES))).alias("_order", "stage"))
    return (
        stages.join(staged, "stage", "left")
        .select(
            "stage",
            F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


# Reference SQL (DuckDB) for the operators above, over the raw tables.
ARM_SIZES_SQL = """
SELECT is_target AS arm, count(DISTINCT customer_id) AS customers
FROM ab_assignments GROUP BY is_target
"""

SMALLEST_ARM_SQL = f"""
WITH {BALANCED_SAMPLE_CTE}
SELECT CAST(coalesce(min(c), 0) AS BIGINT) AS customers FROM arm_pairs
"""

BALANCED_SAMPLE_SQL = f"""
WITH {BALANCED_SAMPLE_CTE}
SELECT customer_id, arm FROM sample
"""

EXPERIMENT_ORDERS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT * FROM xo
"""

ARM_SIZES_AFTER_JOIN_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT arm, count(DISTINCT customer_id) AS customers FROM xo GROUP BY arm
"""

CUSTOMERS_IN_BOTH_ARMS_SQL = """
SELECT customer_id, list_sort(list_distinct(list(is_target))) AS arms, count(*) AS rows
FROM ab_assignments WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT is_target) >= 2
"""

ORDER_POPULATION_FUNNEL_SQL = f"""
WITH {BALANCED_SAMPLE_CTE},
assigned AS (SELECT DISTINCT customer_id FROM pairs),
sampled AS (SELECT DISTINCT customer_id FROM sample),
staged AS (
  SELECT o.customer_id,
         CASE WHEN o.customer_id IS NULL THEN 'null_customer'
              WHEN a.customer_id IS NULL THEN 'not_assigned'
              WHEN s.customer_id IS NULL THEN 'not_sampled'
              ELSE 'sampled' END AS stage
  FROM food_orders o
  LEFT JOIN assigned a ON o.customer_id = a.customer_id
  LEFT JOIN sampled s ON o.customer_id = s.customer_id
),
stages AS (SELECT * FROM (VALUES ('null_customer'), ('not_assigned'), ('not_sampled'), ('sampled')) t(stage))
SELECT st.stage, CAST(count(x.stage) AS BIGINT) AS messages, CAST(count(DISTINCT x.customer_id) AS BIGINT) AS customers
FROM stages st LEFT JOIN staged x ON st.stage = x.stage
GROUP BY st.stage
"""

ARM_CONVERSION_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
s AS (SELECT arm, count(DISTINCT customer_id) AS sampled FROM sample GROUP BY arm),
b AS (SELECT arm, count(DISTINCT customer_id) AS buyers FROM xo GROUP BY arm)
SELECT s.arm, s.sampled, CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers,
       {r_sql('100 * coalesce(b.buyers, 0)', 's.sampled')} AS conversion_pct
FROM s LEFT JOIN b ON s.arm = b.arm
"""

ORDERS_WITH_CONSUMERS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
c AS (SELECT DISTINCT * FROM consumers)
SELECT xo.*, c.language, c.created_at AS consumer_created_at, c.active, c.customer_name,
       c.customer_phone_area, c.customer_phone_number
FROM xo LEFT JOIN c ON xo.customer_id = c.customer_id
"""

ORDERS_WITH_RESTAURANTS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT xo.*, r.created_at, r.enabled, r.price_range, r.average_ticket, r.takeout_time, r.delivery_time,
       r.minimum_order_value, r.merchant_zip_code, r.merchant_city, r.merchant_state, r.merchant_country
FROM xo LEFT JOIN restaurants r ON xo.merchant_id = r.id
"""

NORMALIZE_ORDERS_SQL = f"""
WITH {NORMALIZED_ORDERS_CTE}
SELECT * FROM orders
"""
