"""Text builders for the DuckDB reference SQL kept beside each operator.

The reference SQL states, independently of the DataFrame code, what a query
returns; tests run it in DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

# Same shapes as INSTANT_PATTERN in columns.py, for a whole-text match.
INSTANT_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
ZONE_SUFFIX_RE = r"(Z|[+-]\d{2}:\d{2})$"


def parse_instant_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{INSTANT_RE}') THEN "
        f"try_cast(CASE WHEN regexp_matches({text}, '{ZONE_SUFFIX_RE}') THEN {text} "
        f"ELSE {text} || 'Z' END AS TIMESTAMPTZ) END"
    )


def utc_day_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def utc_hour_sql(ts: str) -> str:
    return f"hour(timezone('UTC', {ts}))"


def cents_sql(amount: str) -> str:
    return f"CAST(round({amount} * 100) AS BIGINT)"


def r_sql(num: str, den: str, digits: int = 2) -> str:
    """Exact half-up rounding of the integer ratio num / den."""
    p = 10**digits
    x = f"(CAST({num} AS HUGEINT) * {p})"
    y = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({x}) + abs({y})) // (2 * abs({y})))"
    return (
        f"CASE WHEN {y} <> 0 THEN CAST(CASE WHEN ({x} < 0) <> ({y} < 0) THEN -{q} ELSE {q} END AS DOUBLE) / {p} END"
    )


def is_weekend_sql(ts: str) -> str:
    return f"CASE WHEN isodow({utc_day_sql(ts)}) IN (5, 6, 7) THEN 1 ELSE 0 END"


# Normalized orders, the balanced sample (seed 25) and experiment orders, as
# common table expressions that every reference query starts from.
NORMALIZED_ORDERS_CTE = f"""
orders AS (
  SELECT order_id, customer_id, merchant_id,
         origin_platform AS platform,
         delivery_address_district AS district,
         order_total_amount AS amount,
         {parse_instant_sql('order_created_at')} AS ordered_at,
         received_at
  FROM food_orders
)"""

BALANCED_SAMPLE_CTE = """
pairs AS (
  SELECT DISTINCT customer_id, is_target AS arm FROM ab_assignments
  WHERE customer_id IS NOT NULL AND is_target IS NOT NULL
),
arm_pairs AS (SELECT arm, count(*) AS c FROM pairs GROUP BY arm),
cut AS (SELECT min(c) AS n FROM arm_pairs),
ranked AS (
  SELECT customer_id, arm,
         row_number() OVER (PARTITION BY arm ORDER BY md5('25:' || customer_id), customer_id) AS rn
  FROM pairs
),
sample AS (SELECT customer_id, arm FROM ranked, cut WHERE rn <= n)"""

EXPERIMENT_ORDERS_CTE = f"""
{NORMALIZED_ORDERS_CTE},
{BALANCED_SAMPLE_CTE},
xo AS (
  SELECT o.order_id, o.customer_id, o.merchant_id, o.platform, o.district, o.amount,
         o.ordered_at, o.received_at, s.arm
  FROM orders o JOIN sample s ON o.customer_id = s.customer_id
)"""
