"""Physical-plan checks: pruning, pushdown, no Python in report plans, top-k, one scan."""

import contextlib
import io
import re

import pytest
from helpers import data_dir

from cohortlab.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# One-row p-value evaluation is the only Python in these jobs.
P_VALUE_JOBS = {
    "sample_ratio_check", "revenue_per_customer_ttest", "ticket_ttest", "repeat_rate_ztest", "conversion_ztest",
    "sampled_spend_ttest", "language_balance", "segment_lift_scan",
}

REPORT_JOBS = [
    "arm_sizes", "smallest_arm", "balanced_sample", "experiment_orders", "arm_sizes_after_join",
    "customers_in_both_arms", "arm_conversion", "order_population_funnel", "orders_with_consumers",
    "orders_with_restaurants", "customer_rollup", "order_gaps", "arm_order_kpis", "arm_customer_kpis",
    "arm_order_gap", "arm_weekend_share", "arm_scorecard", "experiment_totals", "arm_shares", "weekend_split",
    "platform_kpis", "district_kpis", "district_kpis_by_arm", "top_districts_by_ticket", "top_districts_by_orders",
    "ticket_by_weekday", "ticket_by_hour_band", "daily_revenue", "daily_revenue_by_arm", "daily_ticket",
    "daily_ticket_by_arm", "daily_orders_by_arm", "approx_daily_customers_by_arm", "cumulative_daily_kpis_by_arm",
    "merchant_kpis_by_arm", "price_range_kpis_by_arm", "language_kpis_by_arm", "basket_size_by_arm",
    "null_report", "raw_orders_null_report", "amount_summary", "amount_percentiles_by_arm", "amount_histogram",
    "gap_days_histogram_by_arm", "order_features", "arrival_delay_report", "bootstrap_lift_ci",
    "daily_revenue_revisions", "minimum_detectable_lift", "segment_lift_scan",
    "coupon_uplift_model", "coupon_uplift_holdout", "weekly_kpis_by_arm",
] + sorted(P_VALUE_JOBS)


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_row_python_in_report_plans(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    found = [n for n in PYTHON_NODES if n in text]
    if name in P_VALUE_JOBS:
        assert found == ["ArrowEvalPython"] or not found
        assert "HashAggregate" in text
    else:
        assert not found, found


def test_scorecard_scans_orders_once_and_prunes_columns(spark):
    text = plan(jobs.arm_scorecard(spark, data_dir("sf0.01")))
    scans = set(re.findall(r"Scan parquet\s+\((\d+)\)", text))
    assert len(scans) == 1
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    for unused in ("merchant_id", "platform", "district", "received_at"):
        assert unused not in schema
    tree = text.split("\n\n")[0]
    # The only window runs over per-customer rows, above the first aggregation.
    assert tree.count("Window") == 1
    assert tree.index("Window") < tree.rindex("HashAggregate")


def test_order_scan_pushes_customer_filter(spark):
    from cohortlab.operators.orders import normalize_orders
    from cohortlab.operators.population import experiment_orders
    from cohortlab.plans.tables import read_table, sample_table

    folder = data_dir("sf0.01")
    xo = experiment_orders(normalize_orders(read_table(spark, folder, "food_orders")), sample_table(spark, folder))
    text = plan(xo.select("order_id", "arm"))
    assert "PushedFilters: [IsNotNull(customer_id)]" in text
    order_scan = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "order_id" in s][0]
    assert order_scan == "struct<order_id:string,customer_id:string>"


def test_top_k_needs_no_global_sort(spark):
    text = plan(jobs.top_districts_by_orders(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


def test_daily_reports_aggregate_map_side(spark):
    text = plan(jobs.daily_ticket_by_arm(spark, data_dir("sf0.01")))
    assert text.count("HashAggregate") >= 2  # partial before the shuffle, final after


def test_quantiles_rank_values_only_within_bands(spark):
    """The only ordering over a whole group is that of its bands."""
    text = plan(jobs.amount_summary(spark, data_dir("sf0.01")))
    assert re.search(r"Arguments: \[_band#\d+L ASC", text) and not re.search(r"Arguments: \[amount#\d+ ASC", text)


def test_latest_versions_are_picked_before_the_shuffle(spark):
    text = plan(jobs.orders.order_dedup(spark.read.parquet(f"{data_dir('sf0.01')}/food_orders.parquet")))
    tree = text.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2 and tree.count("Exchange") == 1
