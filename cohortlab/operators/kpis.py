"""Per-arm and per-customer KPIs of the experiment orders.

Money is summed as whole cents (exact, and the same on any partitioning) and
ratios that are shown rounded are rounded exactly on integers.

The scorecard needs no window.  Within a customer, orders sorted by time have
calendar gaps that telescope: their sum is last date minus first date and
there is one gap fewer than dated orders.  A customer kept in several arms has
every order once per arm, sorted by arm within the same order, so all
between-order gaps land in the customer's first arm and the other arms get
zero gaps.  Aggregating per (customer, arm) therefore gives the exact pooled
gap mean of ``order_gaps`` without sorting any order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import (
    cents,
    is_weekend,
    money,
    round_ratio,
    safe_ratio,
    utc_date,
)
from cohortlab.functions.sql import EXPERIMENT_ORDERS_CTE, cents_sql, is_weekend_sql, r_sql, utc_day_sql


def customer_stats(xo: DataFrame) -> DataFrame:
    """Per (customer_id, arm): the additive pieces every per-arm KPI is made of."""
    day = utc_date("ordered_at")
    return xo.groupBy("customer_id", "arm").agg(
        F.count("order_id").alias("orders"),
        F.sum(cents("amount")).alias("cents"),
        F.count(cents("amount")).alias("priced"),
        F.count("ordered_at").alias("dated"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.sum(is_weekend("ordered_at")).alias("weekend_orders"),
    )


def merged_stats(stats: DataFrame) -> DataFrame:
    """``customer_stats`` over all orders, from those over parts of them."""
    sums = ("orders", "cents", "priced", "dated", "weekend_orders")
    merged = stats.groupBy("customer_id", "arm").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    return merged.select(*stats.columns)


def customer_rollup(xo: DataFrame) -> DataFrame:
    """Per buyer and arm: orders, total spend and whether the buyer ordered twice or more."""
    return customer_stats(xo).select(
        "customer_id",
        "arm",
        "orders",
        money("cents").alias("revenue"),
        F.when(F.col("orders") >= 2, F.lit(1)).otherwise(F.lit(0)).alias("is_repeat"),
    )


GAP_ORDER = ("ordered_at", "order_id", "arm", "received_at", "amount", "merchant_id", "platform", "district")


def order_gaps(xo: DataFrame) -> DataFrame:
    """Each order with the same customer's previous order time and the calendar days between.

    Rows of a customer, across arms, are ordered by time (nulls first), order_id,
    arm and received_at; the remaining columns only break ties between rows
    that are not exact copies, so the output is deterministic.

    The lag runs within each customer's day, and a day's first row takes the
    last time of the customer's day before it, so no task sorts a customer's
    whole history.
    """
    days = xo.withColumn("_day", F.coalesce(F.unix_date(utc_date("ordered_at")), F.lit(-(2**31))))
    in_day = Window.partitionBy("customer_id", "_day").orderBy(*[F.asc_nulls_first(c) for c in GAP_ORDER])
    rows = days.select("*", F.lag("ordered_at").over(in_day).alias("_prev"), F.row_number().over(in_day).alias("_pos"))
    day_before = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_day"))
    carried = (
        days.groupBy("customer_id", "_day")
        .agg(F.max("ordered_at").alias("_last"))
        .select("customer_id", "_day", day_before.alias("_carried"))
    )
    previous = F.when(F.col("_pos") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    return (
        rows.join(carried, ["customer_id", "_day"], "left")
        .select(*xo.columns, previous.alias("previous_ordered_at"))
        .withColumn("gap_days", F.datediff(utc_date("ordered_at"), utc_date("previous_ordered_at")))
    )


def time_to_reorder_by_arm(xo: DataFrame) -> DataFrame:
    """Per arm and days waited: buyers still waiting, those who reordered then, and the share that waits on.

    Buyers who have not returned by the last day count as waiting until then (Kaplan-Meier).  An order counts
    once per arm, at its earliest time.
    """
    orders = xo.where(F.col("ordered_at").isNotNull()).groupBy("customer_id", "arm", "order_id").agg(F.min("ordered_at").alias("_at"))
    place = F.row_number().over(Window.partitionBy("customer_id", "arm").orderBy("_at", "order_id"))
    first_two = orders.withColumn("_place", place).where(F.col("_place") <= 2)
    end = xo.agg(F.max(utc_date("ordered_at")).alias("_end"))
    buyers = (
        first_two.groupBy("customer_id", "arm")
        .agg(F.min(utc_date("_at")).alias("_first"), F.max(utc_date("_at")).alias("_second"), (F.count("*") == 2).alias("_back"))
        .crossJoin(F.broadcast(end))
        .withColumn("wait_days", F.datediff(F.when(F.col("_back"), F.col("_second")).otherwise(F.col("_end")), F.col("_first")))
    )
    longer = Window.partitionBy("arm").orderBy(F.desc("wait_days"))
    return (
        buyers.groupBy("arm", "wait_days")
        .agg(F.count_if("_back").alias("reordered"), F.count_if(~F.col("_back")).alias("unreturned"))
        .withColumn("at_risk", F.sum(F.col("reordered") + F.col("unreturned")).over(longer))
        .withColumn(
            "waiting_share",
            F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.partitionBy("arm").orderBy("wait_days")),
        )
        .select("arm", "wait_days", "at_risk", "reordered", "unreturned", "waiting_share")
    )


def arm_gap_pieces(xo: DataFrame) -> DataFrame:
    """Per (customer, arm) gap sum and count, without sorting orders (see the module note)."""
    stats = customer_stats(xo)
    leads = F.col("arm") == F.min("arm").over(Window.partitionBy("customer_id"))
    dated = F.col("dated") > 0
    return stats.select(
        "customer_id",
        "arm",
        F.when(leads & dated, F.datediff("last_day", "first_day")).otherwise(F.lit(0)).alias("_gap_sum"),
        (F.col("dated") - F.when(leads & dated, F.lit(1)).otherwise(F.lit(0))).alias("_gap_n"),
    )


def arm_order_gap_from_orders(xo: DataFrame) -> DataFrame:
    """``arm_order_gap(order_gaps(xo))`` for experiment orders, computed by aggregation alone."""
    return (
        arm_gap_pieces(xo.where(F.col("arm").isNotNull()))
        .groupBy("arm")
        .agg(F.sum("_gap_sum").alias("_sum"), F.sum("_gap_n").alias("_n"))
        .select("arm", round_ratio(F.col("_sum"), F.col("_n")).alias("mean_gap_days"))
        .orderBy("arm")
    )


def arm_order_kpis(xo: DataFrame) -> DataFrame:
    """Per arm: distinct buyers, orders, revenue and revenue per order."""
    return (
        customer_stats(xo)
        .groupBy("arm")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("cents").alias("_cents"),
        )
        .select(
            "arm",
            "customers",
            "orders",
            money("_cents").alias("revenue"),
            round_ratio(F.col("_cents"), F.col("orders") * 100).alias("revenue_per_order"),
        )
        .orderBy(F.asc_nulls_last("arm"))
    )


def arm_customer_kpis(rollup: DataFrame) -> DataFrame:
    """Per arm over buyers: repeat share, mean orders and mean spend per buyer."""
    return (
        rollup.groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("_buyers"),
            F.sum("is_repeat").alias("_repeat"),
            F.sum("orders").alias("_orders"),
            F.sum(cents("revenue")).alias("_cents"),
            F.count("revenue").alias("_priced"),
        )
        .select(
            "arm",
            round_ratio(F.col("_repeat") * 100, F.col("_buyers")).alias("repeat_pct"),
            round_ratio(F.col("_orders"), F.col("_buyers")).alias("orders_per_customer"),
            round_ratio(F.col("_cents"), F.col("_priced") * 100).alias("revenue_per_customer"),
        )
        .orderBy(F.asc_nulls_last("arm"))
    )


def arm_order_gap(gaps: DataFrame) -> DataFrame:
    """Per arm: pooled mean of the calendar days between consecutive orders."""
    return (
        gaps.groupBy("arm")
        .agg(F.sum("gap_days").alias("_sum"), F.count("gap_days").alias("_n"))
        .select("arm", round_ratio(F.col("_sum"), F.col("_n")).alias("mean_gap_days"))
        .orderBy(F.asc_nulls_last("arm"))
    )


def arm_weekend_share(xo: DataFrame) -> DataFrame:
    """Per arm: orders on Friday to Sunday (UTC) and their share of all orders."""
    return (
        xo.groupBy("arm")
        .agg(F.sum(is_weekend("ordered_at")).alias("weekend_orders"), F.count("order_id").alias("_orders"))
        .select(
            "arm",
            F.col("weekend_orders").cast("bigint").alias("weekend_orders"),
            round_ratio(F.col("weekend_orders") * 100, F.col("_orders")).alias("weekend_pct"),
        )
        .orderBy(F.asc_nulls_last("arm"))
    )


def arm_scorecard(xo: DataFrame) -> DataFrame:
    """Headline per-arm comparison in one aggregation pass (rows with a null arm excluded).

    ``xo`` must be experiment orders as ``experiment_orders`` builds them, so
    that a customer kept in several arms carries all of their orders in each.
    """
    return scorecard_from_stats(customer_stats(xo.where(F.col("arm").isNotNull())))


def scorecard_from_stats(stats: DataFrame) -> DataFrame:
    """The scorecard from per-(customer, arm) statistics as ``customer_stats`` returns them."""
    return scorecard_from_totals(arm_totals(stats))


def arm_totals(stats: DataFrame) -> DataFrame:
    """Per arm the sums over customers that the scorecard is made of; those of disjoint customers add up."""
    first_arm = F.min("arm").over(Window.partitionBy("customer_id"))
    leads = F.col("arm") == F.col("_first_arm")
    per_customer = stats.withColumn("_first_arm", first_arm).select(
        "*",
        F.when(leads & (F.col("dated") > 0), F.datediff("last_day", "first_day"))
        .otherwise(F.lit(0))
        .alias("_gap_sum"),
        (F.col("dated") - F.when(leads & (F.col("dated") > 0), F.lit(1)).otherwise(F.lit(0))).alias("_gap_n"),
    )
    return per_customer.groupBy("arm").agg(
        F.count("customer_id").alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("cents").alias("_cents"),
        F.count_if(F.col("orders") >= 2).alias("_repeat"),
        F.count("cents").alias("_priced_buyers"),
        F.sum("_gap_sum").alias("_gap_sum"),
        F.sum("_gap_n").alias("_gap_n"),
        F.sum("weekend_orders").alias("weekend_orders"),
    )


def scorecard_from_totals(totals: DataFrame) -> DataFrame:
    """The scorecard from the sums that ``arm_totals`` returns."""
    return totals.select(
        "arm",
        "customers",
        "orders",
        money("_cents").alias("revenue"),
        round_ratio(F.col("_cents"), F.col("orders") * 100).alias("revenue_per_order"),
        round_ratio(F.col("_repeat") * 100, F.col("customers")).alias("repeat_pct"),
        round_ratio(F.col("orders"), F.col("customers")).alias("orders_per_customer"),
        round_ratio(F.col("_cents"), F.col("_priced_buyers") * 100).alias("revenue_per_customer"),
        round_ratio(F.col("_gap_sum"), F.col("_gap_n")).alias("mean_gap_days"),
        F.col("weekend_orders").cast("bigint").alias("weekend_orders"),
        round_ratio(F.col("weekend_orders") * 100, F.col("orders")).alias("weekend_pct"),
    ).orderBy("arm")


def experiment_totals(arm_kpis: DataFrame) -> DataFrame:
    """Sums over arms of buyers and orders (a customer in two arms counts twice)."""
    return arm_kpis.agg(
        F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )


def arm_shares(xo: DataFrame) -> DataFrame:
    """Per arm: buyers and orders with their share of the experiment totals, mean amount and revenue."""
    everyone = Window.partitionBy()
    per_arm = (
        customer_stats(xo)
        .groupBy("arm")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("cents").alias("_cents"),
            F.sum("priced").alias("_priced"),
        )
    )
    return (
        per_arm.withColumn("_all_customers", F.sum("customers").over(everyone))
        .withColumn("_all_orders", F.sum("orders").over(everyone))
        .select(
            "arm",
            "customers",
            round_ratio(F.col("customers") * 100, F.col("_all_customers")).alias("customers_pct"),
            "orders",
            round_ratio(F.col("orders") * 100, F.col("_all_orders")).alias("orders_pct"),
            safe_ratio(money("_cents"), F.col("_priced")).alias("mean_amount"),
            money("_cents").alias("revenue"),
        )
        .orderBy(F.asc_nulls_last("arm"))
    )


def weekend_split(weekend_share: DataFrame, arm_kpis: DataFrame) -> DataFrame:
    """Per arm: weekend and weekday orders and their shares to one decimal."""
    w = weekend_share.alias("w")
    k = arm_kpis.alias("k")
    joined = w.join(k, F.col("w.arm").eqNullSafe(F.col("k.arm"))).select(
        F.col("w.arm").alias("arm"),
        F.col("w.weekend_orders").alias("weekend_orders"),
        F.col("k.orders").alias("orders"),
    )
    return (
        joined.withColumn("weekday_orders", F.col("orders") - F.col("weekend_orders"))
        .withColumn("weekend_pct", round_ratio(F.col("weekend_orders") * 100, F.col("orders"), 1))
        .withColumn("weekday_pct", round_ratio(F.col("weekday_orders") * 100, F.col("orders"), 1))
        .orderBy(F.asc_nulls_last("arm"))
    )


# Reference SQL (DuckDB).  Gaps are computed with a window here, the obvious
# way, so that the window-free scorecard is checked against it.
_GAPS_CTE = f"""
g AS (
  SELECT *, lag(ordered_at) OVER (
      PARTITION BY customer_id ORDER BY ordered_at ASC NULLS FIRST, order_id ASC NULLS FIRST, arm ASC NULLS FIRST,
        received_at ASC NULLS FIRST, amount ASC NULLS FIRST, merchant_id ASC NULLS FIRST, platform ASC NULLS FIRST,
        district ASC NULLS FIRST
    ) AS previous_ordered_at
  FROM xo
),
gaps AS (
  SELECT *, CAST(datediff('day', {utc_day_sql('previous_ordered_at')}, {utc_day_sql('ordered_at')}) AS INTEGER) AS gap_days
  FROM g
)"""

_ROLLUP_CTE = f"""
rollup AS (
  SELECT customer_id, arm, count(order_id) AS orders, sum({cents_sql('amount')}) AS cents,
         CASE WHEN count(order_id) >= 2 THEN 1 ELSE 0 END AS is_repeat
  FROM xo GROUP BY customer_id, arm
)"""

CUSTOMER_ROLLUP_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}, {_ROLLUP_CTE}
SELECT customer_id, arm, orders, cents / 100.0 AS revenue, is_repeat FROM rollup
"""

ORDER_GAPS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}, {_GAPS_CTE}
SELECT * FROM gaps
"""

ARM_ORDER_KPIS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       sum({cents_sql('amount')}) / 100.0 AS revenue,
       {r_sql(f"sum({cents_sql('amount')})", '100 * count(order_id)')} AS revenue_per_order
FROM xo GROUP BY arm
"""

ARM_CUSTOMER_KPIS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}, {_ROLLUP_CTE}
SELECT arm,
       {r_sql('100 * sum(is_repeat)', 'count(*)')} AS repeat_pct,
       {r_sql('sum(orders)', 'count(*)')} AS orders_per_customer,
       {r_sql('sum(cents)', '100 * count(cents)')} AS revenue_per_customer
FROM rollup GROUP BY arm
"""

ARM_ORDER_GAP_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}, {_GAPS_CTE}
SELECT arm, {r_sql('sum(gap_days)', 'count(gap_days)')} AS mean_gap_days FROM gaps GROUP BY arm
"""

ARM_WEEKEND_SHARE_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT arm, CAST(sum({is_weekend_sql('ordered_at')}) AS BIGINT) AS weekend_orders,
       {r_sql(f"100 * sum({is_weekend_sql('ordered_at')})", 'count(order_id)')} AS weekend_pct
FROM xo GROUP BY arm
"""

ARM_SCORECARD_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}, {_ROLLUP_CTE}, {_GAPS_CTE},
k AS (
  SELECT arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
         sum({cents_sql('amount')}) AS cents,
         CAST(sum({is_weekend_sql('ordered_at')}) AS BIGINT) AS weekend_orders
  FROM xo WHERE arm IS NOT NULL GROUP BY arm
),
c AS (
  SELECT arm, sum(is_repeat) AS rep, count(*) AS buyers, sum(orders) AS o, sum(cents) AS cents, count(cents) AS priced
  FROM rollup GROUP BY arm
),
gp AS (SELECT arm, sum(gap_days) AS s, count(gap_days) AS n FROM gaps GROUP BY arm)
SELECT k.arm, k.customers, k.orders, k.cents / 100.0 AS revenue,
       {r_sql('k.cents', '100 * k.orders')} AS revenue_per_order,
       {r_sql('100 * c.rep', 'c.buyers')} AS repeat_pct,
       {r_sql('c.o', 'c.buyers')} AS orders_per_customer,
       {r_sql('c.cents', '100 * c.priced')} AS revenue_per_customer,
       {r_sql('gp.s', 'gp.n')} AS mean_gap_days,
       k.weekend_orders,
       {r_sql('100 * k.weekend_orders', 'k.orders')} AS weekend_pct
FROM k JOIN c ON k.arm = c.arm JOIN gp ON k.arm = gp.arm
"""

EXPERIMENT_TOTALS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
k AS (SELECT arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders FROM xo GROUP BY arm)
SELECT CAST(coalesce(sum(customers), 0) AS BIGINT) AS customers, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders FROM k
"""

ARM_SHARES_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
k AS (
  SELECT arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
         sum({cents_sql('amount')}) AS cents, count(amount) AS priced
  FROM xo GROUP BY arm
),
t AS (SELECT sum(customers) AS tc, sum(orders) AS tor FROM k)
SELECT arm, customers, {r_sql('100 * customers', 'tc')} AS customers_pct,
       orders, {r_sql('100 * orders', 'tor')} AS orders_pct,
       CASE WHEN priced > 0 THEN cents / 100.0 / priced END AS mean_amount,
       cents / 100.0 AS revenue
FROM k, t
"""

WEEKEND_SPLIT_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
k AS (
  SELECT arm, CAST(sum({is_weekend_sql('ordered_at')}) AS BIGINT) AS weekend_orders, count(order_id) AS orders
  FROM xo GROUP BY arm
)
SELECT arm, weekend_orders, orders, orders - weekend_orders AS weekday_orders,
       {r_sql('100 * weekend_orders', 'orders', 1)} AS weekend_pct,
       {r_sql('100 * (orders - weekend_orders)', 'orders', 1)} AS weekday_pct
FROM k
"""
