"""Data profiling: null counts, amount distribution and row-level features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import (
    cents,
    hour_band_label,
    hour_band_start,
    is_weekend,
    money,
    round_ratio,
    safe_ratio,
    value_bucket_label,
    value_bucket_start,
)
from cohortlab.functions.sql import (
    EXPERIMENT_ORDERS_CTE,
    cents_sql,
    is_weekend_sql,
    r_sql,
    utc_hour_sql,
)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_report(df: DataFrame) -> DataFrame:
    """One row per column: nulls, their share of rows (2 decimals) and the row count.

    Any column name (spaces, dots) and type work; only a null value counts,
    not NaN, empty text, an empty list or a struct of nulls.  All columns are
    counted in one aggregation; an empty input gives zero counts.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(_quoted(n)).isNull()).alias(f"_n{i}") for i, n in enumerate(names)],
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, n in enumerate(names)]
    )
    return (
        counts.select(F.col("_total").alias("total_rows"), F.inline(pairs))
        .select(
            "column",
            F.col("nulls").cast("bigint").alias("nulls"),
            round_ratio(F.col("nulls") * 100, F.col("total_rows")).alias("null_pct"),
            F.col("total_rows").cast("bigint").alias("total_rows"),
        )
        .orderBy(F.desc("nulls"), "column")
    )


def value_quantiles(df: DataFrame, value: str, qs: Sequence[float], keys: Sequence[str] = (), band: float = 10.0) -> DataFrame:
    """Per group of ``keys``: n (non-null values) and, for each q, the value of ascending rank ceil(q * n).

    Values are counted per distinct value first (map-side, so a value held by a third of the rows costs one
    partial row per task).  A running count over bands of width ``band`` tells which bands hold a wanted
    rank, and only the values inside those are ranked.  The quantiles are exact, and no task orders a whole
    group.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    values = values.withColumn("_band", F.floor(F.col(value) / band))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = values.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_held")).select(
        *keys, "_band", "_held", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"), F.sum("_held").over(group).alias("_n")
    )
    ranks = [F.ceil(F.lit(q) * F.col("_n")) for q in qs]
    holds_rank = reduce(or_, [(r > F.col("_before")) & (r <= F.col("_before") + F.col("_held")) for r in ranks])
    wanted = bands.where(holds_rank).select(*[F.col(k).alias(f"_key_{k}") for k in (*keys, "_band")], "_before", "_n")
    same_band = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in (*keys, "_band")])
    so_far = Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.join(wanted, same_band).withColumn("_rank", F.col("_before") + F.sum("_rows").over(so_far))
    picks = [F.min(F.when(F.col("_rank") >= r, F.col(value))).alias(f"_q{i}") for i, r in enumerate(ranks)]
    return ranked.groupBy(*keys).agg(F.max("_n").alias("n"), *picks)


def amount_summary(xo: DataFrame, percentiles: Sequence[float] = (0.5, 0.95)) -> DataFrame:
    """Minimum, exact mean, median and 95th percentile, maximum of amounts (outliers included)."""
    ends = xo.agg(
        F.min("amount").alias("min"), safe_ratio(money(F.sum(cents("amount"))), F.count("amount")).alias("mean"), F.max("amount").alias("max")
    )
    return ends.crossJoin(value_quantiles(xo, "amount", percentiles)).select(
        "min", "mean", F.col("_q0").alias("p50"), F.col("_q1").alias("p95"), "max"
    )


def amount_percentiles_by_arm(xo: DataFrame) -> DataFrame:
    """Per arm: non-null amounts and their quartiles and 95th percentile (exact, see ``value_quantiles``)."""
    arms = xo.groupBy("arm").agg(F.count("amount").alias("n"))
    q = value_quantiles(xo, "amount", (0.25, 0.5, 0.75, 0.95), ["arm"]).withColumnRenamed("arm", "_arm").drop("n")
    return (
        arms.join(q, arms["arm"].eqNullSafe(q["_arm"]), "left")
        .select(
            "arm",
            "n",
            *[F.col(f"_q{i}").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
        )
        .orderBy(F.asc_nulls_last("arm"))
    )


def amount_histogram(xo: DataFrame, width: int = 100) -> DataFrame:
    """Rows per order-value band of ``width`` in numeric order; empty bands are absent."""
    return (
        xo.groupBy(value_bucket_start("amount", width).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("bucket_start", value_bucket_label("bucket_start", width).alias("bucket"), "rows")
        .orderBy(F.asc_nulls_last("bucket_start"))
    )


def gap_days_histogram_by_arm(gaps: DataFrame) -> DataFrame:
    """Per arm and gap length in days: how many consecutive-order gaps have it."""
    return (
        gaps.where(F.col("gap_days").isNotNull())
        .groupBy("arm", "gap_days")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.asc_nulls_last("arm"), "gap_days")
    )


def order_features(xo: DataFrame, width: int = 100, hours: int = 3) -> DataFrame:
    """Row-level value band, hour band, weekend flag and repeat-buyer flag.

    The repeat flag comes from per-(customer, arm) counts joined back, which
    adaptive execution can split for a hot customer, rather than from a window
    that would hold a whole customer in one task.
    """
    repeaters = (
        xo.groupBy("customer_id", "arm")
        .agg(F.count("order_id").alias("_orders"))
        .where(F.col("_orders") >= 2)
        .select("customer_id", "arm", F.lit(1).alias("_repeat"))
    )
    bucket = value_bucket_start("amount", width)
    band = hour_band_start("ordered_at", hours)
    return (
        xo.join(repeaters, ["customer_id", "arm"], "left")
        .select(
            "order_id",
            "customer_id",
            "arm",
            "ordered_at",
            "amount",
            bucket.alias("bucket_start"),
            value_bucket_label(bucket, width).alias("bucket"),
            band.alias("band_start"),
            hour_band_label(band, hours).alias("band"),
            is_weekend("ordered_at").alias("is_weekend"),
            F.coalesce(F.col("_repeat"), F.lit(0)).alias("is_repeat"),
        )
    )


# Reference SQL (DuckDB).
AMOUNT_HISTOGRAM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
b AS (SELECT CAST(floor(amount / 100.0) * 100 AS BIGINT) AS bucket_start FROM xo)
SELECT bucket_start, coalesce(CAST(bucket_start AS VARCHAR) || '–' || CAST(bucket_start + 99 AS VARCHAR), '') AS bucket,
       count(*) AS rows
FROM b GROUP BY bucket_start
"""

GAP_DAYS_HISTOGRAM_BY_ARM_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
g AS (
  SELECT *, lag(ordered_at) OVER (
      PARTITION BY customer_id ORDER BY ordered_at ASC NULLS FIRST, order_id ASC NULLS FIRST, arm ASC NULLS FIRST,
        received_at ASC NULLS FIRST, amount ASC NULLS FIRST, merchant_id ASC NULLS FIRST, platform ASC NULLS FIRST,
        district ASC NULLS FIRST) AS previous_ordered_at
  FROM xo
),
gaps AS (
  SELECT arm, CAST(datediff('day', CAST(timezone('UTC', previous_ordered_at) AS DATE),
                          CAST(timezone('UTC', ordered_at) AS DATE)) AS INTEGER) AS gap_days
  FROM g
)
SELECT arm, gap_days, count(*) AS rows FROM gaps WHERE gap_days IS NOT NULL GROUP BY arm, gap_days
"""

ORDER_FEATURES_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE},
c AS (SELECT customer_id, arm, count(order_id) AS n FROM xo GROUP BY customer_id, arm),
f AS (
  SELECT xo.*, CAST(floor(amount / 100.0) * 100 AS BIGINT) AS bucket_start,
         CAST(({utc_hour_sql('ordered_at')} // 3) * 3 AS BIGINT) AS band_start,
         CASE WHEN c.n >= 2 THEN 1 ELSE 0 END AS is_repeat
  FROM xo JOIN c ON xo.customer_id = c.customer_id AND xo.arm = c.arm
)
SELECT order_id, customer_id, arm, ordered_at, amount, bucket_start,
       coalesce(CAST(bucket_start AS VARCHAR) || '–' || CAST(bucket_start + 99 AS VARCHAR), '') AS bucket,
       band_start,
       coalesce(CAST(band_start AS VARCHAR) || '–' || CAST(band_start + 3 AS VARCHAR), '') AS band,
       {is_weekend_sql('ordered_at')} AS is_weekend,
       is_repeat
FROM f
"""

AMOUNT_SUMMARY_EXACT_SQL = f"""
WITH {EXPERIMENT_ORDERS_CTE}
SELECT min(amount) AS min, sum({cents_sql('amount')}) / 100.0 / count(amount) AS mean,
       quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.95) AS p95, max(amount) AS max
FROM xo
"""

_NULL_COUNT_COLUMNS = ("order_id", "customer_id", "merchant_id", "platform", "district", "amount", "ordered_at",
                       "received_at", "arm")


def _null_report_sql(source_cte: str, source: str, columns: Sequence[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) AS BIGINT) AS total_rows FROM {source}"
        for c in columns
    )
    prefix = f"WITH {source_cte}, " if source_cte else "WITH "
    return f"""
{prefix}n AS ({parts})
SELECT "column", nulls, {r_sql('100 * nulls', 'total_rows')} AS null_pct, total_rows FROM n
"""


NULL_REPORT_SQL = _null_report_sql(EXPERIMENT_ORDERS_CTE, "xo", _NULL_COUNT_COLUMNS)

RAW_ORDERS_NULL_REPORT_SQL = _null_report_sql(
    "",
    "food_orders",
    (
        "order_id", "customer_id", "order_created_at", "order_total_amount", "origin_platform", "merchant_id",
        "merchant_timezone", "delivery_address_district", "delivery_address_city", "delivery_address_state",
        "delivery_address_zip_code", "delivery_address_latitude", "delivery_address_longitude",
        "delivery_address_external_id", "order_scheduled", "order_scheduled_date", "items", "received_at",
    ),
)
