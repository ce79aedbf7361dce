"""Report jobs: each takes a session and a folder of tables and returns a DataFrame.

These are the entry points a scheduler runs.  They read the folder's Parquet
tables, reuse the written balanced sample and experiment orders, and apply one
operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import (
    baskets,
    behaviour,
    breakdowns,
    inference,
    kpis,
    orders,
    planning,
    population,
    privacy,
    profiling,
    quality,
    uplift,
)
from cohortlab.plans.tables import experiment_orders_table, read_table, sample_table
from cohortlab.plans.workspace import new_version, shared_dir, write_new_table


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.normalize_orders(read_table(spark, data_dir, "food_orders"))


def arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.arm_sizes(read_table(spark, data_dir, "ab_assignments"))


def smallest_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.smallest_arm(read_table(spark, data_dir, "ab_assignments"))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_table(spark, data_dir)


def experiment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_orders_table(spark, data_dir)


def arm_sizes_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.arm_sizes_after_join(experiment_orders_table(spark, data_dir))


def customers_in_both_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.customers_in_both_arms(read_table(spark, data_dir, "ab_assignments"))


def arm_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.arm_conversion(sample_table(spark, data_dir), experiment_orders_table(spark, data_dir))


def order_population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.order_population_funnel(
        read_table(spark, data_dir, "food_orders"),
        read_table(spark, data_dir, "ab_assignments"),
        sample_table(spark, data_dir),
    )


def orders_with_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.with_consumers(experiment_orders_table(spark, data_dir), read_table(spark, data_dir, "consumers"))


def orders_with_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.with_restaurants(
        experiment_orders_table(spark, data_dir), read_table(spark, data_dir, "restaurants")
    )


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.customer_rollup(experiment_orders_table(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.order_gaps(experiment_orders_table(spark, data_dir))


def arm_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.arm_order_kpis(experiment_orders_table(spark, data_dir))


def arm_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.arm_customer_kpis(kpis.customer_rollup(experiment_orders_table(spark, data_dir)))


def arm_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal to arm_order_gap over order_gaps, computed without sorting any order rows."""
    return kpis.arm_order_gap_from_orders(experiment_orders_table(spark, data_dir))


def arm_weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.arm_weekend_share(experiment_orders_table(spark, data_dir))


def arm_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.arm_scorecard(experiment_orders_table(spark, data_dir))


def experiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.experiment_totals(kpis.arm_order_kpis(experiment_orders_table(spark, data_dir)))


def arm_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.arm_shares(experiment_orders_table(spark, data_dir))


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    xo = experiment_orders_table(spark, data_dir)
    return kpis.weekend_split(kpis.arm_weekend_share(xo), kpis.arm_order_kpis(xo))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.platform_kpis(experiment_orders_table(spark, data_dir))


def district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.district_kpis(experiment_orders_table(spark, data_dir))


def district_kpis_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.district_kpis_by_arm(experiment_orders_table(spark, data_dir))


def top_districts_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_districts_by_ticket(breakdowns.district_kpis(experiment_orders_table(spark, data_dir)))


def top_districts_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_districts_by_orders(breakdowns.district_kpis(experiment_orders_table(spark, data_dir)))


def ticket_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.ticket_by_weekday(experiment_orders_table(spark, data_dir))


def ticket_by_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.ticket_by_hour_band(experiment_orders_table(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_revenue(experiment_orders_table(spark, data_dir))


def daily_revenue_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_revenue_by_arm(experiment_orders_table(spark, data_dir))


def daily_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_ticket(experiment_orders_table(spark, data_dir))


def daily_ticket_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_ticket_by_arm(experiment_orders_table(spark, data_dir))


def daily_orders_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_orders_by_arm(experiment_orders_table(spark, data_dir))


def approx_daily_customers_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.approx_daily_customers_by_arm(experiment_orders_table(spark, data_dir))


def cumulative_daily_kpis_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.cumulative_daily_kpis_by_arm(experiment_orders_table(spark, data_dir))


def merchant_kpis_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.merchant_kpis_by_arm(
        experiment_orders_table(spark, data_dir), read_table(spark, data_dir, "restaurants")
    )


def price_range_kpis_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.price_range_kpis_by_arm(
        experiment_orders_table(spark, data_dir), read_table(spark, data_dir, "restaurants")
    )


def language_kpis_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.language_kpis_by_arm(
        experiment_orders_table(spark, data_dir), read_table(spark, data_dir, "consumers")
    )


def basket_size_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.basket_size_by_arm(read_table(spark, data_dir, "food_orders"), sample_table(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_report(experiment_orders_table(spark, data_dir))


def raw_orders_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_report(read_table(spark, data_dir, "food_orders"))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_summary(experiment_orders_table(spark, data_dir))


def amount_percentiles_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_percentiles_by_arm(experiment_orders_table(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_histogram(experiment_orders_table(spark, data_dir))


def gap_days_histogram_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.gap_days_histogram_by_arm(kpis.order_gaps(experiment_orders_table(spark, data_dir)))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_features(experiment_orders_table(spark, data_dir))


def order_dedup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest version of every order, written to the new folder ``path`` or one under the shared folder."""
    path = path or f"{shared_dir(spark)}/cohortlab/order_dedup/{new_version()}"
    return write_new_table(orders.order_dedup(read_table(spark, data_dir, "food_orders")), path)


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.arrival_delay_report(orders.normalize_orders(read_table(spark, data_dir, "food_orders")))


def validate_orders(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rule counts of the order feed.

    Every message is written once, to the new folder ``path`` or one under the shared folder, partitioned by ``status``: ``status=quarantine``
    holds failing rows with their rule names, ``status=clean`` the others.
    """
    path = path or f"{shared_dir(spark)}/cohortlab/validate_orders/{new_version()}"
    flagged = quality.flag_orders(read_table(spark, data_dir, "food_orders"), read_table(spark, data_dir, "restaurants"))
    status = F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    flagged.withColumn("status", status).write.partitionBy("status").parquet(path)
    return quality.rule_report(spark.read.parquet(path), quality.ORDER_RULES)


def validate_assignments(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rule counts of the assignment list; failing rows go to ``quarantine`` in ``path`` or the shared folder."""
    assignments = read_table(spark, data_dir, "ab_assignments")
    base = path or f"{shared_dir(spark)}/cohortlab/validate_assignments/{new_version()}"
    quality.quarantined_assignments(assignments).write.parquet(f"{base}/quarantine")
    return quality.validate_assignments(assignments)


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.sample_ratio_check(read_table(spark, data_dir, "ab_assignments"))


def revenue_per_customer_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.revenue_per_customer_ttest(kpis.customer_rollup(experiment_orders_table(spark, data_dir)))


def revenue_per_customer_cuped(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup = kpis.customer_rollup(experiment_orders_table(spark, data_dir))
    return inference.revenue_per_customer_cuped(rollup, read_table(spark, data_dir, "past_orders"))


def daily_lift_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.daily_lift_sequential_test(sample_table(spark, data_dir), experiment_orders_table(spark, data_dir))


def time_to_reorder_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.time_to_reorder_by_arm(experiment_orders_table(spark, data_dir))


def ticket_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.ticket_ttest(experiment_orders_table(spark, data_dir))


def repeat_rate_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.repeat_rate_ztest(kpis.customer_rollup(experiment_orders_table(spark, data_dir)))


def bootstrap_lift_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.bootstrap_lift_ci(kpis.customer_rollup(experiment_orders_table(spark, data_dir)))


def coupon_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = uplift.customer_profiles(
        sample_table(spark, data_dir),
        experiment_orders_table(spark, data_dir),
        read_table(spark, data_dir, "consumers"),
        read_table(spark, data_dir, "restaurants"),
        read_table(spark, data_dir, "past_orders"),
    )
    return uplift.coupon_uplift_model(profiles)


def conversion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.conversion_ztest(
        population.arm_conversion(sample_table(spark, data_dir), experiment_orders_table(spark, data_dir))
    )


def coupon_uplift_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return uplift.uplift_holdout_report(coupon_uplift_model(spark, data_dir))


def sampled_spend_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.sampled_spend_ttest(sample_table(spark, data_dir), experiment_orders_table(spark, data_dir))


def weekly_kpis_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.weekly_kpis_by_arm(experiment_orders_table(spark, data_dir), sample_table(spark, data_dir))


def language_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.profile_balance(sample_table(spark, data_dir), read_table(spark, data_dir, "consumers"))


def segment_lift_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.segment_lift_scan(
        sample_table(spark, data_dir),
        experiment_orders_table(spark, data_dir),
        read_table(spark, data_dir, "consumers"),
        read_table(spark, data_dir, "past_orders"),
    )


def daily_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_revenue_revisions(experiment_orders_table(spark, data_dir))


def minimum_detectable_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.minimum_detectable_lift(sample_table(spark, data_dir), read_table(spark, data_dir, "past_orders"))


def next_test_assignment(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The next test's assignment list, written to the new folder ``path`` or one under the shared folder."""
    path = path or f"{shared_dir(spark)}/cohortlab/next_test_assignment/{new_version()}"
    consumers, food_orders, past_orders = (read_table(spark, data_dir, t) for t in ("consumers", "food_orders", "past_orders"))
    return write_new_table(planning.next_test_assignment(consumers, food_orders, past_orders), path)


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.price_in_force(read_table(spark, data_dir, "food_orders"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.items_bought_together(read_table(spark, data_dir, "food_orders"))


def order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.order_sessions(experiment_orders_table(spark, data_dir))


def expected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.expected_orders(*(read_table(spark, data_dir, t) for t in ("consumers", "food_orders", "past_orders")))


def erase_closed_accounts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all tables that name customers without those of closed accounts; returns the written orders.

    They go to the new folder ``path``, or one under the shared folder, as ``<name>.parquet``.
    """
    path = path or f"{shared_dir(spark)}/cohortlab/erased/{new_version()}"
    food_orders, consumers, assignments, past_orders = (
        read_table(spark, data_dir, t) for t in ("food_orders", "consumers", "ab_assignments", "past_orders")
    )
    closed = privacy.closed_accounts(consumers)
    write_new_table(privacy.without_accounts(consumers, closed), f"{path}/consumers.parquet")
    write_new_table(privacy.without_accounts(assignments, closed), f"{path}/ab_assignments.parquet")
    write_new_table(privacy.erase_customers(past_orders, closed), f"{path}/past_orders.parquet")
    return write_new_table(privacy.erase_customers(food_orders, closed), f"{path}/food_orders.parquet")
