"""Validation of the raw feeds: rule counts, quarantined rows and clean rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import floor_div, parse_instant

ORDER_RULES = ("null_customer", "bad_time", "bad_amount", "unknown_merchant")
ASSIGNMENT_RULES = ("null_customer", "null_arm", "unknown_arm", "repeated_row", "both_arms")
KNOWN_ARMS = ("target", "control")


def _rule_list(checks: Sequence[tuple[str, object]]):
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(tagged, lambda x: x.isNotNull())


def flag_orders(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every order message with ``failed_rules``, the names of the rules it breaks.

    The merchant check is a left join against distinct registry ids; adaptive
    execution splits the hot chain's partition.
    """
    known = restaurants.select(F.col("id").alias("_known_id")).distinct()
    joined = food_orders.join(known, food_orders["merchant_id"] == known["_known_id"], "left")
    amount = F.col("order_total_amount")
    rules = _rule_list(
        [
            ("null_customer", F.col("customer_id").isNull()),
            ("bad_time", parse_instant(F.col("order_created_at")).isNull()),
            ("bad_amount", amount.isNull() | (amount < 0)),
            ("unknown_merchant", F.col("_known_id").isNull()),
        ]
    )
    return joined.select(*[food_orders[c] for c in food_orders.columns], rules.alias("failed_rules"))


def rule_report(flagged: DataFrame, rules: Sequence[str]) -> DataFrame:
    """One row per rule (also when nothing fails): failed_rows and total_rows, in one pass."""
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.array_contains("failed_rules", r)).alias(f"_r{i}") for i, r in enumerate(rules)],
    )
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"_r{i}").alias("failed_rows")) for i, r in enumerate(rules)])
    return counts.select(F.inline(pairs), F.col("_total").alias("total_rows")).select(
        "rule", F.col("failed_rows").cast("bigint"), F.col("total_rows").cast("bigint")
    )


def validate_orders(food_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Failures per order rule; a row breaking several rules counts under each."""
    return rule_report(flag_orders(food_orders, restaurants), ORDER_RULES)


def assignment_row_counts(assignments: DataFrame) -> DataFrame:
    """Distinct assignment rows with their copy count and the rules every copy breaks."""
    rows = assignments.groupBy("customer_id", "is_target").agg(F.count(F.lit(1)).alias("_copies"))
    arms = (
        assignments.where(F.col("customer_id").isNotNull() & F.col("is_target").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("is_target").alias("_arms"))
    )
    arm = F.col("is_target")
    base = _rule_list(
        [
            ("null_customer", F.col("customer_id").isNull()),
            ("null_arm", arm.isNull()),
            ("unknown_arm", arm.isNotNull() & ~arm.isin(*KNOWN_ARMS)),
            ("both_arms", F.coalesce(F.col("_arms"), F.lit(0)) >= 2),
        ]
    )
    return rows.join(arms, "customer_id", "left").select("customer_id", "is_target", "_copies", base.alias("_base"))


def validate_assignments(assignments: DataFrame) -> DataFrame:
    """Failures per assignment rule, counted on distinct rows times their copies."""
    counted = assignment_row_counts(assignments)
    aggs = [F.sum("_copies").alias("_total")]
    for i, r in enumerate(ASSIGNMENT_RULES):
        if r == "repeated_row":
            aggs.append(F.sum(F.col("_copies") - 1).alias(f"_r{i}"))
        else:
            aggs.append(F.sum(F.when(F.array_contains("_base", r), F.col("_copies")).otherwise(0)).alias(f"_r{i}"))
    counts = counted.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(f"_r{i}"), F.lit(0)).alias("failed_rows"))
            for i, r in enumerate(ASSIGNMENT_RULES)
        ]
    )
    return counts.select(F.inline(pairs), F.coalesce(F.col("_total"), F.lit(0)).alias("total_rows")).select(
        "rule", F.col("failed_rows").cast("bigint"), F.col("total_rows").cast("bigint")
    )


def quarantined_assignments(assignments: DataFrame, chunk: int = 4096) -> DataFrame:
    """The failing assignment rows with their rule names; later copies also get repeated_row.

    Copies are regenerated from counts in chunks of ``chunk`` rows that are
    spread over tasks, so a row repeated millions of times is not produced by
    a single task.
    """
    failing = assignment_row_counts(assignments).where((F.size("_base") > 0) | (F.col("_copies") > 1))
    chunks = failing.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), floor_div(F.col("_copies") - 1, chunk))).alias("_chunk")
    ).repartition("customer_id", "is_target", "_chunk")
    start = F.col("_chunk") * chunk + 1
    end = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    copies = chunks.select("*", F.explode(F.sequence(start, end)).alias("_copy"))
    rules = F.when(
        F.col("_copy") > 1, F.concat(F.col("_base"), F.array(F.lit("repeated_row")))
    ).otherwise(F.col("_base"))
    return copies.select("customer_id", "is_target", rules.alias("failed_rules")).where(F.size("failed_rules") > 0)


# Reference SQL (DuckDB).
VALIDATE_ORDERS_SQL = """
WITH f AS (
  SELECT o.customer_id IS NULL AS null_customer,
         (CASE WHEN regexp_full_match(o.order_created_at, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?')
               THEN try_cast(CASE WHEN regexp_matches(o.order_created_at, '(Z|[+-]\\d{2}:\\d{2})$') THEN o.order_created_at
                                  ELSE o.order_created_at || 'Z' END AS TIMESTAMPTZ) END) IS NULL AS bad_time,
         (o.order_total_amount IS NULL OR o.order_total_amount < 0) AS bad_amount,
         o.merchant_id NOT IN (SELECT id FROM restaurants) AS unknown_merchant
  FROM food_orders o
)
SELECT 'null_customer' AS rule, count(*) FILTER (WHERE null_customer) AS failed_rows, count(*) AS total_rows FROM f
UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE bad_time), count(*) FROM f
UNION ALL SELECT 'bad_amount', count(*) FILTER (WHERE bad_amount), count(*) FROM f
UNION ALL SELECT 'unknown_merchant', count(*) FILTER (WHERE unknown_merchant), count(*) FROM f
"""

VALIDATE_ASSIGNMENTS_SQL = """
WITH a AS (SELECT * FROM ab_assignments),
both_ids AS (
  SELECT customer_id FROM a WHERE customer_id IS NOT NULL AND is_target IS NOT NULL
  GROUP BY customer_id HAVING count(DISTINCT is_target) >= 2
),
copies AS (SELECT customer_id, is_target, count(*) AS c FROM a GROUP BY ALL)
SELECT 'null_customer' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failed_rows,
       CAST(count(*) AS BIGINT) AS total_rows FROM a
UNION ALL SELECT 'null_arm', count(*) FILTER (WHERE is_target IS NULL), count(*) FROM a
UNION ALL SELECT 'unknown_arm', count(*) FILTER (WHERE is_target NOT IN ('target', 'control')), count(*) FROM a
UNION ALL SELECT 'repeated_row', (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM copies), count(*) FROM a
UNION ALL SELECT 'both_arms', count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM both_ids)), count(*) FROM a
"""
