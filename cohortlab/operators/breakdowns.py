"""Breakdowns of the experiment orders by segment and by time.

All are grouped aggregations that Spark combines map-side before shuffling,
so skewed groups (a hot district, a chain with a tenth of the orders) cost one
partial row per task.  Joins with dimension tables happen after aggregating,
on one row per group instead of one per order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import (
    cents,
    hour_band_label,
    hour_band_start,
    money,
    round_ratio,
    safe_ratio,
    utc_date,
    weekday_index,
)
from cohortlab.functions.columns import WEEKDAY_NAMES
from cohortlab.functions.sql import (
    EXPERIMENT_ORDERS_CTE,
    cents_sql,
    r_sql,
    utc_day_sql,
    utc_hour_sql,
)

def _cents_sum():
    return F.sum(cents("amount"))


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null as a value (null arms and days are groups too)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def platform_kpis(xo: DataFrame) -> DataFrame:
    """Per platform as written and arm: buyers, orders, orders per buyer, mean amount."""
    return (
        xo.groupBy("platform", "arm")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("order_id").alias("orders"),
            _cents_sum().alias("_cents"),
            F.count("amount").alias("_priced"),
        )
        .select(
            "platform",
            "arm",
            "customers",
            "orders",
            round_ratio(F.col("orders"), F.col("customers")).alias("orders_per_customer"),
            safe_ratio(money("_cents"), F.col("_priced")).alias("mean_amount"),
        )
        .orderBy(F.asc_nulls_last("platform"), F.asc_nulls_last("arm"))
    )


def _orders_revenue(df: DataFrame, keys: Sequence[str], with_customers: bool = False) -> DataFrame:
    aggs = [F.count("order_id").alias("orders"), _cents_sum().alias("_cents")]
    if with_customers:
        aggs.insert(0, F.count_distinct("customer_id").alias("customers"))
    out = [*keys, *(["customers"] if with_customers else []), "orders"]
    return (
        df.groupBy(*keys)
        .agg(*aggs)
        .select(
            *out,
            money("_cents").alias("revenue"),
            round_ratio(F.col("_cents"), F.col("orders") * 100).alias("revenue_per_order"),
        )
        .orderBy(*[F.asc_nulls_last(k) for k in keys])
    )


def district_kpis(xo: DataFrame) -> DataFrame:
    """Per district (exact text, null included), arms pooled: orders, revenue, revenue per order."""
    return _orders_revenue(xo, ["district"])


def district_kpis_by_arm(xo: DataFrame) -> DataFrame:
    """Per district and arm: buyers, orders, revenue and revenue per order."""
    return _orders_revenue(xo, ["district", "arm"], with_customers=True)


def _top_districts(kpis: DataFrame, by: str, k: int) -> DataFrame:
    order = [F.desc_nulls_last(by), F.asc_nulls_last("district")]
    top = kpis.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "district",
        "orders",
        "revenue",
        "revenue_per_order",
    )


def top_districts_by_ticket(district_kpis_df: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the highest rounded revenue per order; ties by name, null last."""
    return _top_districts(district_kpis_df, "revenue_per_order", k)


def top_districts_by_orders(district_kpis_df: DataFrame, k: int = 10) -> DataFrame:
    """The k districts with the most orders; ties by name, null last."""
    return _top_districts(district_kpis_df, "orders", k)


def ticket_by_weekday(xo: DataFrame) -> DataFrame:
    """Mean order amount per UTC weekday, Monday first, null time last."""
    return (
        xo.groupBy(weekday_index("ordered_at").alias("weekday_index"))
        .agg(_cents_sum().alias("_cents"), F.count("amount").alias("_priced"))
        .select(
            F.when(
                F.col("weekday_index").isNotNull(),
                F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday_index") + 1),
            ).alias("weekday"),
            "weekday_index",
            safe_ratio(money("_cents"), F.col("_priced")).alias("mean_amount"),
        )
        .orderBy(F.asc_nulls_last("weekday_index"))
    )


def ticket_by_hour_band(xo: DataFrame, hours: int = 3) -> DataFrame:
    """Mean order amount per UTC hour band of ``hours`` hours, in band order."""
    return (
        xo.groupBy(hour_band_start("ordered_at", hours).alias("band_start"))
        .agg(_cents_sum().alias("_cents"), F.count("amount").alias("_priced"))
        .select(
            "band_start",
            hour_band_label("band_start", hours).alias("band"),
            safe_ratio(money("_cents"), F.col("_priced")).alias("mean_amount"),
        )
        .orderBy(F.asc_nulls_last("band_start"))
    )


def daily_metrics(xo: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = ("revenue",)) -> DataFrame:
    """Per UTC day (and ``by``): any of revenue, orders and revenue_per_order (unrounded)."""
    keys = [utc_date("ordered_at").alias("day"), *by]
    agg = xo.groupBy(*keys).agg(_cents_sum().alias("_cents"), F.count("order_id").alias("orders"))
    made = {
        "revenue": money("_cents").alias("revenue"),
        "orders": F.col("orders"),
        "revenue_per_order": safe_ratio(money("_cents"), F.col("orders")).alias("revenue_per_order"),
    }
    return agg.select("day", *by, *[made[m] for m in metrics]).orderBy(
        F.asc_nulls_last("day"), *[F.asc_nulls_last(b) for b in by]
    )


def daily_revenue(xo: DataFrame) -> DataFrame:
    return daily_metrics(xo)


def daily_revenue_by_arm(xo: DataFrame) -> DataFrame:
    return daily_metrics(xo, ["arm"])


def daily_ticket(xo: DataFrame) -> DataFrame:
    return daily_metrics(xo, (), ("revenue", "orders", "revenue_per_order"))


def daily_ticket_by_arm(xo: DataFrame) -> DataFrame:
    return daily_metrics(xo, ["arm"], ("revenue", "orders", "revenue_per_order"))


def daily_orders_by_arm(xo: DataFrame) -> DataFrame:
    return daily_metrics(xo, ["arm"], ("orders",))


def daily_revenue_revisions(xo: DataFrame) -> DataFrame:
    """Per day and arm: orders and revenue in the day's first nightly report and in the final one.

    A report counts an order once, in the latest version received so far, on the day which that version names.
    A version is in its day's first report when it had arrived by then and the next version had not, so one
    look ahead within each order settles both reports.
    """
    day, received = utc_date("ordered_at"), utc_date("received_at")
    versions = Window.partitionBy("arm", "order_id").orderBy("received_at", "ordered_at", "amount")
    seen = xo.where(F.col("ordered_at").isNotNull()).select(
        "arm",
        day.alias("day"),
        cents("amount").alias("_cents"),
        received.alias("_received"),
        F.lead(F.struct(received.alias("day"))).over(versions).alias("_next"),
    )
    is_final = F.col("_next").isNull()
    is_first = (F.col("_received") <= F.col("day")) & (is_final | (F.col("_next.day") > F.col("day")))
    booked = seen.select("day", "arm", "_cents", F.coalesce(is_first, F.lit(False)).alias("_first"), is_final.alias("_final"))
    totals = (
        booked.where("_first OR _final")
        .groupBy("day", "arm")
        .agg(*[
            total
            for name in ("first", "final")
            for total in (
                F.count_if(f"_{name}").alias(f"{name}_orders"),
                F.coalesce(F.sum(F.when(F.col(f"_{name}"), F.col("_cents"))), F.lit(0)).alias(f"_{name}_cents"),
            )
        ])
    )
    return totals.select(
        "day",
        "arm",
        "first_orders",
        money("_first_cents").alias("first_revenue"),
        "final_orders",
        money("_final_cents").alias("final_revenue"),
        round_ratio((F.col("_final_cents") - F.col("_first_cents")) * 100, F.col("_first_cents")).alias("revision_pct"),
    )


def approx_daily_customers_by_arm(xo: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day and arm: HyperLogLog++ estimate of distinct buyers, exact orders.

    The sketch merges map-side and never shuffles customer ids, so it stays
    cheap over the full order history.  A relative standard deviation of 2%
    keeps estimates well inside 10% of the exact count while each partial
    sketch stays about 3 KB per (day, arm) and task.
    """
    return (
        xo.groupBy(utc_date("ordered_at").alias("day"), "arm")
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("customers"),
            F.count("order_id").alias("orders"),
        )
        .orderBy(F.asc_nulls_last("day"), F.asc_nulls_last("arm"))
    )


def cumulative_daily_kpis_by_arm(xo: DataFrame) -> DataFrame:
    """Running totals per arm over every day from the first to the last order day.

    Buyers are counted on the day of their first order in the arm, so the
    running distinct count is a running sum over one row per (day, arm).
    """
    dated = xo.where(F.col("ordered_at").isNotNull()).withColumn("day", utc_date("ordered_at"))
    daily = dated.groupBy("day", "arm").agg(F.count("order_id").alias("_orders"), _cents_sum().alias("_cents"))
    newcomers = (
        dated.groupBy("customer_id", "arm")
        .agg(F.min("day").alias("day"))
        .where(F.col("customer_id").isNotNull())
        .groupBy("day", "arm")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    everyone = Window.partitionBy()
    spine = (
        daily.groupBy("arm")
        .agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
        .select("arm", F.min("_lo").over(everyone).alias("_lo"), F.max("_hi").over(everyone).alias("_hi"))
        .select("arm", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    )
    filled = _join_on(_join_on(spine, daily, ["day", "arm"]), newcomers, ["day", "arm"])
    running = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        filled.select(
            "day",
            "arm",
            F.sum(F.coalesce("_orders", F.lit(0))).over(running).alias("cum_orders"),
            F.sum(F.coalesce("_cents", F.lit(0))).over(running).alias("_cum_cents"),
            F.sum(F.coalesce("_new", F.lit(0))).over(running).alias("cum_customers"),
        )
        .select(
            "day",
            "arm",
            F.col("cum_orders").cast("bigint").alias("cum_orders"),
            money("_cum_cents").alias("cum_revenue"),
            F.col("cum_customers").cast("bigint").alias("cum_customers"),
            safe_ratio(money("_cum_cents"), F.col("cum_customers")).alias("cum_revenue_per_customer"),
        )
        .orderBy("day", F.asc_nulls_last("arm"))
    )


def weekly_kpis_by_arm(xo: DataFrame, sample: DataFrame) -> DataFrame:
    """Per ISO week (Monday start, UTC) and arm: buyers, orders, revenue and revenue per sampled customer.

    Dividing by the arm's sampled customers (not its buyers) keeps the weeks
    comparable, so a fading coupon effect shows as a shrinking gap.
    """
    sampled = sample.groupBy("arm").agg(F.count_distinct("customer_id").alias("_sampled"))
    weekly = (
        xo.where(F.col("ordered_at").isNotNull())
        .groupBy(F.date_trunc("week", utc_date("ordered_at").cast("timestamp")).cast("date").alias("week"), "arm")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("order_id").alias("orders"),
            _cents_sum().alias("_cents"),
        )
    )
    return (
        _join_on(weekly, sampled, ["arm"])
        .select(
            "week",
            "arm",
            "customers",
            "orders",
            money("_cents").alias("revenue"),
            safe_ratio(money("_cents"), F.col("_sampled")).alias("revenue_per_sampled_customer"),
        )
        .orderBy("week", F.asc_nulls_last("arm"))
    )


def merchant_kpis_by_arm(xo: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per merchant and arm: buyers, orders, revenue, and whether the registry knows it.

    Aggregating first turns the hot chain into one row per arm before the
    registry join.
    """
    per_merchant = xo.groupBy("merchant_id", "arm").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count("order_id").alias("orders"),
        _cents_sum().alias("_cents"),
    )
    known = restaurants.select(F.col("id").alias("merchant_id")).distinct().withColumn("registered", F.lit(True))
    return (
        per_merchant.join(known, "merchant_id", "left")
        .select(
            "merchant_id",
            "arm",
            "customers",
            "orders",
            money("_cents").alias("revenue"),
            F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        )
        .orderBy(F.desc("orders"), "merchant_id", "arm")
    )


def price_range_kpis_by_arm(xo: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per merchant price range and arm: orders, revenue and revenue per order.

    Equal to grouping orders joined with the registry, but orders are summed
    per merchant first so the join sees one row per (merchant, arm).
    """
    per_merchant = xo.groupBy("merchant_id", "arm").agg(
        F.count("order_id").alias("_orders"), _cents_sum().alias("_cents")
    )
    ranges = restaurants.select(F.col("id").alias("merchant_id"), "price_range").dropDuplicates(["merchant_id"])
    return (
        per_merchant.join(ranges, "merchant_id", "left")
        .groupBy("price_range", "arm")
        .agg(F.sum("_orders").alias("orders"), F.sum("_cents").alias("_cents"))
        .select(
            "price_range",
            "arm",
            "orders",
            money("_cents").alias("revenue"),
            round_ratio(F.col("_cents"), F.col("orders") * 100).alias("revenue_per_order"),
        )
        .orderBy(F.asc_nulls_last("price_range"), F.asc_nulls_last("arm"))
    )


def language_kpis_by_arm(xo: DataFrame, consumers: DataFrame) -> DataFrame:
    """Per consumer language and arm: buyers, orders, revenue and revenue per order.

    Orders are rolled up per (customer, arm) before the consumer join; a
    customer has one language, so rollup rows count distinct buyers.
    """
    per_buyer = xo.groupBy("customer_id", "arm").agg(
        F.count("order_id").alias("_orders"), _cents_sum().alias("_cents")
    )
    langs = consumers.select("customer_id", "language").dropDuplicates(["customer_id"])
    return (
        per_buyer.join(langs, "customer_id", "left")
        .groupBy("language", "arm")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("_orders").alias("orders"),
            F.sum("_cents").alias("_cents"),
        )
        .select(
            "language",
            "arm",
            "customers",
            "orders",
            money("_cents").alias("revenue"),
            round_ratio(F.col("_cents"), F.col("orders") * 100).alias("revenue_per_order"),
        )
        .orderBy(F.asc_nulls_last("language"), F.asc_nulls_last("arm"))
    )


def basket_size_by_arm(food_orders: DataFrame, sample: DataFrame) -> DataFrame:
    """Per arm: mean basket lines, units and line value per order with a basket.

    Basket figures are computed per message before the join, so the nested
    items never travel through the shuffle.
    """
    items = F.col("items")
    baskets = food_orders.select(
        "customer_id",
        items.isNotNull().alias("_has_basket"),
        F.when(items.isNotNull(), F.size(items)).alias("_lines"),
        F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0))).alias(
            "_units"
        ),
        F.aggregate(
            items, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(cents(x["total_value"]), F.lit(0))
        ).alias("_value_cents"),
    )
    matched = baskets.join(sample.select("customer_id", "arm"), "customer_id", "inner")
    return (
        matched.groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("_has_basket").alias("basket_orders"),
            F.sum("_lines").alias("_lines"),
            F.sum("_units").alias("_units"),
            F.sum("_value_cents").alias("_value_cents"),
        )
        .select(
            "arm",
            "orders",
            "basket_orders",
            safe_ratio(F.col("_lines"), F.col("basket_orders")).alias("lines_per_order"),
            safe_ratio(F.col("_units"), F.col("basket_orders")).alias("units_per_order"),
            safe_ratio(money("_value_cents"), F.col("basket_orders")).alias("value_per_order"),
        )
        .orderBy(F.asc_nulls_last("arm"))
    )


# Reference SQL (DuckDB).
def _orders_revenue_sql(keys: str, customers: bool = False) -> str:
    cust = "count(DISTINCT customer_id) AS customers, " if customers else ""
    return f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT {keys}, {cust}count(order_id) AS orders, sum({cents_sql('amount')}) / 100.0 AS revenue,
       {r_sql(f"sum({cents_sql('amount')})", '100 * count(order_id)')} AS revenue_per_order
FROM xo GROUP BY {keys}
"""


PLATFORM_KPIS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT platform, arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       {r_sql('count(order_id)', 'count(DISTINCT customer_id)')} AS orders_per_customer,
       avg(amount) AS mean_amount
FROM xo GROUP BY platform, arm
"""

DISTRICT_KPIS_SQL = _orders_revenue_sql("district")
DISTRICT_KPIS_BY_ARM_SQL = _orders_revenue_sql("district, arm", customers=True)


def _top_sql(metric: str) -> str:
    return f"""
WITH {EXPERIMENT_ORDERS_CTE},
d AS (
  SELECT district, count(order_id) AS orders, sum({cents_sql('amount')}) / 100.0 AS revenue,
         {r_sql(f"sum({cents_sql('amount')})", '100 * count(order_id)')} AS revenue_per_order
  FROM xo GROUP BY district
),
r AS (SELECT CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, district ASC NULLS LAST) AS INTEGER) AS rank, * FROM d)
SELECT rank, district, orders, revenue, revenue_per_order FROM r WHERE rank <= 10
"""


TOP_DISTRICTS_BY_TICKET_SQL = _top_sql("revenue_per_order")
TOP_DISTRICTS_BY_ORDERS_SQL = _top_sql("orders")

TICKET_BY_WEEKDAY_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT strftime({utc_day_sql('ordered_at')}, '%a') AS weekday,
       CAST(isodow({utc_day_sql('ordered_at')}) - 1 AS INTEGER) AS weekday_index,
       avg(amount) AS mean_amount
FROM xo GROUP BY 1, 2
"""

TICKET_BY_HOUR_BAND_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
b AS (SELECT CAST(({utc_hour_sql('ordered_at')} // 3) * 3 AS BIGINT) AS band_start, amount FROM xo)
SELECT band_start, coalesce(CAST(band_start AS VARCHAR) || '–' || CAST(band_start + 3 AS VARCHAR), '') AS band,
       avg(amount) AS mean_amount
FROM b GROUP BY band_start
"""


def _daily_sql(by: str, cols: str) -> str:
    keys = "day" + (f", {by}" if by else "")
    return f"""
WITH {EXPERIMENT_ORDERS_CTE},
d AS (SELECT {utc_day_sql('ordered_at')} AS day, * FROM xo)
SELECT {keys}, {cols} FROM d GROUP BY {keys}
"""


_REV = f"sum({cents_sql('amount')}) / 100.0 AS revenue"
_TICKET = (
    f"{_REV}, count(order_id) AS orders, "
    f"CASE WHEN count(order_id) > 0 THEN sum({cents_sql('amount')}) / 100.0 / count(order_id) END AS revenue_per_order"
)
DAILY_REVENUE_SQL = _daily_sql("", _REV)
DAILY_REVENUE_BY_ARM_SQL = _daily_sql("arm", _REV)
DAILY_TICKET_SQL = _daily_sql("", _TICKET)
DAILY_TICKET_BY_ARM_SQL = _daily_sql("arm", _TICKET)
DAILY_ORDERS_BY_ARM_SQL = _daily_sql("arm", "count(order_id) AS orders")

CUMULATIVE_DAILY_KPIS_BY_ARM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
d AS (SELECT {utc_day_sql('ordered_at')} AS day, * FROM xo WHERE ordered_at IS NOT NULL),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
arms AS (SELECT DISTINCT arm FROM d),
grid AS (SELECT days.day, arms.arm FROM days, arms)
SELECT g.day, g.arm,
  (SELECT count(order_id) FROM d WHERE d.arm IS NOT DISTINCT FROM g.arm AND d.day <= g.day) AS cum_orders,
  coalesce((SELECT sum({cents_sql('amount')}) FROM d WHERE d.arm IS NOT DISTINCT FROM g.arm AND d.day <= g.day), 0) / 100.0
    AS cum_revenue,
  (SELECT count(DISTINCT customer_id) FROM d WHERE d.arm IS NOT DISTINCT FROM g.arm AND d.day <= g.day) AS cum_customers,
  CASE WHEN (SELECT count(DISTINCT customer_id) FROM d WHERE d.arm IS NOT DISTINCT FROM g.arm AND d.day <= g.day) > 0
       THEN coalesce((SELECT sum({cents_sql('amount')}) FROM d WHERE d.arm IS NOT DISTINCT FROM g.arm AND d.day <= g.day), 0)
            / 100.0 / (SELECT count(DISTINCT customer_id) FROM d WHERE d.arm IS NOT DISTINCT FROM g.arm AND d.day <= g.day)
  END AS cum_revenue_per_customer
FROM grid g
"""

MERCHANT_KPIS_BY_ARM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT merchant_id, arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       sum({cents_sql('amount')}) / 100.0 AS revenue,
       merchant_id IN (SELECT id FROM restaurants) AS registered
FROM xo GROUP BY merchant_id, arm
"""

PRICE_RANGE_KPIS_BY_ARM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
j AS (SELECT xo.*, r.price_range FROM xo LEFT JOIN restaurants r ON xo.merchant_id = r.id)
SELECT price_range, arm, count(order_id) AS orders, sum({cents_sql('amount')}) / 100.0 AS revenue,
       {r_sql(f"sum({cents_sql('amount')})", '100 * count(order_id)')} AS revenue_per_order
FROM j GROUP BY price_range, arm
"""

LANGUAGE_KPIS_BY_ARM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
c AS (SELECT DISTINCT customer_id, language FROM consumers),
j AS (SELECT xo.*, c.language FROM xo LEFT JOIN c ON xo.customer_id = c.customer_id)
SELECT language, arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
       sum({cents_sql('amount')}) / 100.0 AS revenue,
       {r_sql(f"sum({cents_sql('amount')})", '100 * count(order_id)')} AS revenue_per_order
FROM j GROUP BY language, arm
"""

BASKET_SIZE_BY_ARM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
b AS (
  SELECT s.arm, o.items,
         CASE WHEN o.items IS NOT NULL THEN len(o.items) END AS lines,
         CASE WHEN o.items IS NOT NULL THEN coalesce(list_sum(list_transform(o.items, lambda x: coalesce(x.quantity, 0))), 0) END AS units,
         CASE WHEN o.items IS NOT NULL THEN coalesce(list_sum(list_transform(o.items, lambda x: coalesce({cents_sql('x.total_value')}, 0))), 0) END AS vc
  FROM food_orders o JOIN sample s ON o.customer_id = s.customer_id
)
SELECT arm, count(*) AS orders, count(items) AS basket_orders,
       CASE WHEN count(items) > 0 THEN sum(lines) / count(items) END AS lines_per_order,
       CASE WHEN count(items) > 0 THEN sum(units) / count(items) END AS units_per_order,
       CASE WHEN count(items) > 0 THEN sum(vc) / 100.0 / count(items) END AS value_per_order
FROM b GROUP BY arm
"""

WEEKLY_KPIS_BY_ARM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
s AS (SELECT arm, count(DISTINCT customer_id) AS sampled FROM sample GROUP BY arm),
w AS (
  SELECT CAST(date_trunc('week', {utc_day_sql('ordered_at')}) AS DATE) AS week, arm,
         count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
         sum({cents_sql('amount')}) AS cents
  FROM xo WHERE ordered_at IS NOT NULL GROUP BY 1, 2
)
SELECT w.week, w.arm, w.customers, w.orders, w.cents / 100.0 AS revenue,
       w.cents / 100.0 / s.sampled AS revenue_per_sampled_customer
FROM w LEFT JOIN s ON w.arm = s.arm
"""

APPROX_DAILY_CUSTOMERS_BY_ARM_EXACT_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT {utc_day_sql('ordered_at')} AS day, arm, count(DISTINCT customer_id) AS customers, count(order_id) AS orders
FROM xo GROUP BY 1, 2
"""

_VERSION_ORDER = "received_at DESC NULLS LAST, ordered_at DESC, amount DESC NULLS LAST"

DAILY_REVENUE_REVISIONS_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
dated AS (SELECT *, {utc_day_sql('ordered_at')} AS day FROM xo WHERE ordered_at IS NOT NULL),
days AS (SELECT DISTINCT arm, order_id, day FROM dated),
first_seen AS (
  SELECT r.day AS report, v.* EXCLUDE (day), v.day,
         row_number() OVER (PARTITION BY r.day, v.arm, v.order_id ORDER BY {_VERSION_ORDER}) AS rn
  FROM days r JOIN dated v ON v.arm = r.arm AND v.order_id = r.order_id AND {utc_day_sql('v.received_at')} <= r.day
),
final_seen AS (
  SELECT *, row_number() OVER (PARTITION BY arm, order_id ORDER BY {_VERSION_ORDER}) AS rn FROM dated
),
booked AS (
  SELECT day, arm, {cents_sql('amount')} AS c, 1 AS f, 0 AS l FROM first_seen WHERE rn = 1 AND day = report
  UNION ALL
  SELECT day, arm, {cents_sql('amount')}, 0, 1 FROM final_seen WHERE rn = 1
),
totals AS (
  SELECT day, arm, CAST(sum(f) AS BIGINT) AS fo, coalesce(sum(c * f), 0) AS fc,
         CAST(sum(l) AS BIGINT) AS lo, coalesce(sum(c * l), 0) AS lc
  FROM booked GROUP BY day, arm
)
SELECT day, arm, fo AS first_orders, fc / 100.0 AS first_revenue, lo AS final_orders, lc / 100.0 AS final_revenue,
       {r_sql('(lc - fc) * 100', 'fc')} AS revision_pct
FROM totals
"""
