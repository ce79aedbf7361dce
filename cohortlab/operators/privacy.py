"""Take the personal data of closed accounts out of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Order columns that say who ordered or where exactly they live.
PERSONAL_COLUMNS = (
    "customer_id",
    "delivery_address_zip_code",
    "delivery_address_latitude",
    "delivery_address_longitude",
    "delivery_address_external_id",
)

SLOTS = 2**22


def closed_accounts(consumers: DataFrame) -> DataFrame:
    """The ids of accounts that are not active any more; an unknown state does not count as closed."""
    return consumers.where("active = false").select("customer_id").distinct()


def _apart(table: DataFrame, closed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` that may belong to a closed account, and those that surely don't.

    Ids fall into a fixed number of slots by their hash, and every task gets the slots of closed accounts.  So
    only few rows must be shuffled to compare ids, and what is sent stays small however many accounts there are.
    """
    slot = F.pmod(F.xxhash64("customer_id"), F.lit(SLOTS)).alias("_slot")
    taken = F.broadcast(closed.select(slot).distinct())
    return tuple(table.select("*", slot).join(taken, "_slot", how).select(table.columns) for how in ("left_semi", "left_anti"))


def without_accounts(table: DataFrame, closed: DataFrame) -> DataFrame:
    """``table`` without the rows of closed accounts; rows without a customer stay."""
    suspects, others = _apart(table, closed)
    return others.unionByName(suspects.join(closed, "customer_id", "left_anti").select(table.columns))


def erase_customers(orders: DataFrame, closed: DataFrame) -> DataFrame:
    """``orders`` with every row, but nothing in a closed account's rows that leads back to the person.

    Time, amount, district, platform and merchant stay, so no total changes.  Notes inside the basket go too.
    """
    suspects, others = _apart(orders, closed)
    marked = suspects.join(closed.withColumn("_closed", F.lit(True)), "customer_id", "left")
    closed_row = F.coalesce("_closed", F.lit(False))
    erased = {c: F.when(~closed_row, F.col(c)) for c in PERSONAL_COLUMNS if c in orders.columns}
    if "items" in orders.columns:
        no_note = F.transform("items", lambda item: item.withField("customer_note", F.lit(None).cast("string")))
        erased["items"] = F.when(closed_row, no_note).otherwise(F.col("items"))
    return others.unionByName(marked.select(*(erased.get(c, F.col(c)).alias(c) for c in orders.columns)))


# Reference SQL (DuckDB).
ERASE_CLOSED_ACCOUNTS_SQL = f"""
WITH closed AS (SELECT DISTINCT customer_id FROM consumers WHERE NOT active)
SELECT f.* REPLACE (
  {", ".join(f"CASE WHEN c.customer_id IS NULL THEN f.{name} END AS {name}" for name in PERSONAL_COLUMNS)},
  CASE WHEN c.customer_id IS NULL THEN f.items ELSE list_transform(f.items, lambda i: CASE WHEN i IS NOT NULL THEN
    struct_pack(name := i.name, quantity := i.quantity, unit_price := i.unit_price, discount := i.discount, addition := i.addition,
                total_value := i.total_value, external_id := i.external_id, customer_note := CAST(NULL AS VARCHAR)) END) END AS items)
FROM food_orders f LEFT JOIN closed c ON f.customer_id = c.customer_id
"""
