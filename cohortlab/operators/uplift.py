"""Coupon uplift: each sampled customer's expected change in spend from the coupon.

A two-model (one per arm) estimate on profile cells.  Customers are grouped by
consumer profile (language, active flag, sign-up year) and their favourite
restaurant price range in the orders before the test; within each cell the mean test
spend of each arm, shrunk toward that arm's overall mean by ``shrinkage``
pseudo-customers, predicts the customer's spend with and without the coupon.
The uplift is the difference.  Fitting uses only customers outside the
hold-out share, so the hold-out rows measure out-of-sample accuracy.

Everything is grouped aggregation over per-customer rows, so it scales with
the number of customers and never gathers a cell in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import cents, money, utc_date
from cohortlab.operators.inference import CONTROL, TARGET, TEST_START

CELL = ("language", "active", "signup_year", "price_range")


def customer_profiles(
    sample: DataFrame, xo: DataFrame, consumers: DataFrame, restaurants: DataFrame, past_orders: DataFrame, test_start: str = TEST_START
) -> DataFrame:
    """Per sampled (customer, arm): spend in the test (0 without orders) and the cell features.

    No feature uses orders from the test itself, which would give away whether the customer bought.
    """
    spend = xo.groupBy("customer_id", "arm").agg(F.sum(cents("amount")).alias("_cents"))
    people = consumers.dropDuplicates(["customer_id"]).select(
        "customer_id", "language", "active", F.year(utc_date("created_at")).alias("signup_year")
    )
    ranges = restaurants.select(F.col("id").alias("merchant_id"), "price_range").dropDuplicates(["merchant_id"])
    favourite = (
        past_orders.where(F.col("ordered_at") < F.lit(test_start).cast("timestamp"))
        .groupBy("customer_id", "merchant_id")
        .agg(F.count(F.lit(1)).alias("_m"))
        .join(ranges, "merchant_id", "left")
        .groupBy("customer_id", "price_range")
        .agg(F.sum("_m").alias("_n"))
        .groupBy("customer_id")
        .agg(F.max_by("price_range", F.struct(F.col("_n"), F.coalesce(-F.col("price_range"), F.lit(-1_000_000)))).alias("price_range"))
    )
    return (
        sample.select("customer_id", "arm")
        .join(spend, ["customer_id", "arm"], "left")
        .join(people, "customer_id", "left")
        .join(favourite, "customer_id", "left")
        .select(
            "customer_id",
            "arm",
            *CELL,
            money(F.coalesce(F.col("_cents"), F.lit(0))).alias("spend"),
        )
    )


def coupon_uplift_model(
    profiles: DataFrame, shrinkage: float = 20.0, holdout_pct: int = 20, seed: int = 25
) -> DataFrame:
    """Per customer: expected spend with and without the coupon, and their difference.

    ``holdout`` marks customers left out of fitting (a repeatable hash split).
    A cell without training customers in an arm predicts that arm's mean.
    """
    rows = profiles.where(F.col("arm").isin(TARGET, CONTROL)).withColumn(
        "holdout", F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(100)) < F.lit(holdout_pct)
    )
    fit = ~F.col("holdout")
    by_arm = Window.partitionBy("arm")
    cells = (
        rows.groupBy(*CELL, "arm")
        .agg(F.count_if(fit).alias("_n"), F.coalesce(F.sum(F.when(fit, F.col("spend"))), F.lit(0.0)).alias("_sum"))
        .withColumn("_arm_mean", F.sum("_sum").over(by_arm) / F.sum("_n").over(by_arm))
        .withColumn(
            "_pred", (F.col("_sum") + F.lit(shrinkage) * F.col("_arm_mean")) / (F.col("_n") + F.lit(shrinkage))
        )
    )
    everyone = Window.partitionBy()
    per_cell = (
        cells.groupBy(*CELL)
        .agg(
            F.max(F.when(F.col("arm") == TARGET, F.col("_pred"))).alias("_t"),
            F.max(F.when(F.col("arm") == CONTROL, F.col("_pred"))).alias("_c"),
            F.max(F.when(F.col("arm") == TARGET, F.col("_arm_mean"))).alias("_mt"),
            F.max(F.when(F.col("arm") == CONTROL, F.col("_arm_mean"))).alias("_mc"),
        )
        .select(
            *[F.col(c).alias(f"_k_{c}") for c in CELL],
            F.coalesce(F.col("_t"), F.max("_mt").over(everyone)).alias("expected_spend_target"),
            F.coalesce(F.col("_c"), F.max("_mc").over(everyone)).alias("expected_spend_control"),
        )
    )
    keyed = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in CELL]
    return (
        rows.join(per_cell, keyed, "left")
        .select("customer_id", "arm", *CELL, "spend", "holdout", "expected_spend_target", "expected_spend_control")
        .withColumn("uplift", F.col("expected_spend_target") - F.col("expected_spend_control"))
    )


def uplift_holdout_report(scored: DataFrame) -> DataFrame:
    """Hold-out accuracy per arm: mean absolute error of the model and of the arm's mean alone."""
    own = F.when(F.col("arm") == TARGET, F.col("expected_spend_target")).otherwise(F.col("expected_spend_control"))
    base = scored.where(~F.col("holdout")).groupBy("arm").agg(F.avg("spend").alias("_mean"))
    return (
        scored.where(F.col("holdout"))
        .join(base, "arm", "left")
        .groupBy("arm")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.abs(F.col("spend") - own)).alias("model_mae"),
            F.avg(F.abs(F.col("spend") - F.col("_mean"))).alias("mean_only_mae"),
        )
        .orderBy("arm")
    )
