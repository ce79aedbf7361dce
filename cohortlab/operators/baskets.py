"""What customers put into their baskets: dishes that go together, and how prices moved.

Both operators read the nested basket lines of the raw order feed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import MICROS_PER_DAY, floor_div, parse_instant
from cohortlab.functions.sql import parse_instant_sql

#: A set of dishes counts from so many baskets on, and from one in so many of all baskets.
LEAST_BASKETS, ONE_IN = 2, 20_000


def items_bought_together(food_orders: DataFrame, least_baskets: int = LEAST_BASKETS, one_in: int = ONE_IN) -> DataFrame:
    """Sets of two or more dishes that many orders contain, with the lift over buying them independently.

    An order is one basket of distinct dish names, however often its message arrived.  Spark's FP-growth
    splits the search by dish, so no task sees all baskets.  A frequent dish is in one of ``one_in``
    baskets at least, so the table of single dishes stays small whatever the number of orders.
    """
    names = F.array_distinct(F.filter(F.col("items.name"), lambda name: name.isNotNull()))
    dishes = food_orders.select("order_id", F.explode_outer(names).alias("name"))
    baskets = dishes.groupBy("order_id").agg(F.collect_set("name").alias("items")).select("items")
    total = food_orders.select("order_id").distinct().count()
    needed = max(least_baskets, -(-total // one_in))
    # Half a basket less, so that rounding cannot raise the least number of baskets.
    support = min(1.0, (needed - 0.5) / max(total, 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= needed)
    sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("name"), (F.col("baskets") / F.lit(total)).alias("share"))
    several = sets.where(F.size("items") > 1)
    by_chance = several.select("items", F.explode("items").alias("name")).join(F.broadcast(single), "name").groupBy("items").agg(F.product("share").alias("chance"))
    return several.join(by_chance, "items").select("items", "baskets", (F.col("baskets") / F.lit(total) / F.col("chance")).alias("lift"))


def price_in_force(food_orders: DataFrame) -> DataFrame:
    """Every basket line with the same dish's last earlier price at the same merchant.

    The last price within the line's day comes from a window over that day's lines; the last one of earlier
    days comes from a small table with one row per merchant, dish and day.  So even a dish that a large
    chain sells all the time is split by day and never sorted in one task.  Lines without a time or a name have no
    earlier price; the highest price counts where several share a time.
    """
    micros = F.unix_micros("ordered_at")
    lines = (
        food_orders.select("order_id", "merchant_id", parse_instant("order_created_at").alias("ordered_at"), F.posexplode("items").alias("_at", "_item"))
        .where("_item IS NOT NULL")
        .select(
            "order_id", (F.col("_at") + 1).alias("line_no"), "merchant_id", F.col("_item.name").alias("name"), "ordered_at",
            F.col("_item.unit_price").alias("unit_price"), floor_div(micros, MICROS_PER_DAY).alias("_day"),
        )
    )
    price = F.when(F.col("unit_price").isNotNull(), F.struct("ordered_at", "unit_price"))
    earlier_today = Window.partitionBy("merchant_id", "name", "_day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("merchant_id", "name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        lines.where("ordered_at IS NOT NULL AND name IS NOT NULL")
        .groupBy("merchant_id", "name", "_day")
        .agg(F.max(price).alias("_last"))
        .select("merchant_id", "name", "_day", F.max("_last").over(earlier_days).alias("_before"))
    )
    known = F.col("ordered_at").isNotNull() & F.col("name").isNotNull()
    last = F.when(known, F.coalesce("_today", "_before"))
    return (
        lines.withColumn("_today", F.max(price).over(earlier_today))
        .join(days, ["merchant_id", "name", "_day"], "left")
        .select(
            "order_id", "line_no", "merchant_id", "name", "ordered_at", "unit_price",
            last["ordered_at"].alias("previous_at"), last["unit_price"].alias("previous_price"),
            (F.col("unit_price") - last["unit_price"]).alias("price_change"),
        )
    )


# Reference SQL (DuckDB).
PRICE_IN_FORCE_SQL = f"""
WITH lines AS (
  SELECT order_id, CAST(i AS INTEGER) AS line_no, merchant_id, items[i].name AS name, {parse_instant_sql('order_created_at')} AS ordered_at,
         items[i].unit_price AS unit_price
  FROM (SELECT *, unnest(range(1, len(items) + 1)) AS i FROM food_orders) WHERE items[i] IS NOT NULL
),
prices AS (
  SELECT merchant_id, name, ordered_at, max(unit_price) AS price FROM lines
  WHERE unit_price IS NOT NULL AND ordered_at IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT l.order_id, l.line_no, l.merchant_id, l.name, l.ordered_at, l.unit_price, p.ordered_at AS previous_at,
       p.price AS previous_price, l.unit_price - p.price AS price_change
FROM lines l ASOF LEFT JOIN prices p ON l.merchant_id = p.merchant_id AND l.name = p.name AND l.ordered_at > p.ordered_at
"""
