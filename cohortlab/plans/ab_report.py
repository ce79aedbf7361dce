"""The whole coupon-test analysis, from the four compressed feeds to the scorecard.

Inputs are read with declared schemas; the assignment archives are unpacked
into a CSV copy; the balanced sample and the experiment orders are written
once and every report is computed from the written experiment orders.  Each
run writes into a new version folder inside the output folder and publishes
it when every table is written; readers take the last published run
(``latest_report``).  A rerun therefore replaces earlier outputs, and a run
that is stopped before publishing is never read, so no partial or doubled
table is seen.  Nothing earlier is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import breakdowns, kpis, profiling
from cohortlab.operators.orders import normalize_orders
from cohortlab.operators.population import DEFAULT_SEED, balanced_sample, experiment_orders
from cohortlab.plans.ingest import load_assignments_archive
from cohortlab.plans.workspace import latest_published, new_version, publish, write_new_table
from cohortlab.sources.files import read_consumers_csv, read_orders_json, read_restaurants_csv

REPORTS = (
    "null_report",
    "amount_histogram",
    "arm_shares",
    "platform_kpis",
    "daily_revenue",
    "daily_revenue_by_arm",
    "daily_ticket",
    "daily_ticket_by_arm",
    "daily_orders_by_arm",
    "top_districts_by_ticket",
    "top_districts_by_orders",
    "language_kpis_by_arm",
    "price_range_kpis_by_arm",
)


def _reports(xo: DataFrame, consumers: DataFrame, restaurants: DataFrame) -> dict[str, DataFrame]:
    districts = breakdowns.district_kpis(xo)
    return {
        "null_report": profiling.null_report(xo),
        "amount_histogram": profiling.amount_histogram(xo),
        "arm_shares": kpis.arm_shares(xo),
        "platform_kpis": breakdowns.platform_kpis(xo),
        "daily_revenue": breakdowns.daily_revenue(xo),
        "daily_revenue_by_arm": breakdowns.daily_revenue_by_arm(xo),
        "daily_ticket": breakdowns.daily_ticket(xo),
        "daily_ticket_by_arm": breakdowns.daily_ticket_by_arm(xo),
        "daily_orders_by_arm": breakdowns.daily_orders_by_arm(xo),
        "top_districts_by_ticket": breakdowns.top_districts_by_ticket(districts),
        "top_districts_by_orders": breakdowns.top_districts_by_orders(districts),
        "language_kpis_by_arm": breakdowns.language_kpis_by_arm(xo, consumers),
        "price_range_kpis_by_arm": breakdowns.price_range_kpis_by_arm(xo, restaurants),
    }


def run_ab_report(
    spark: SparkSession,
    orders_json: str,
    consumers_csv: str,
    restaurants_csv: str,
    assignment_archives: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the analysis and return the written per-arm scorecard."""
    root = output_dir.rstrip("/")
    version = new_version()
    out = f"{root}/{version}"
    orders = read_orders_json(spark, orders_json)
    consumers = read_consumers_csv(spark, consumers_csv)
    restaurants = read_restaurants_csv(spark, restaurants_csv)
    assignments = load_assignments_archive(spark, assignment_archives, f"{out}/assignments_csv")
    sample = write_new_table(balanced_sample(assignments, seed), f"{out}/balanced_sample")
    xo = write_new_table(experiment_orders(normalize_orders(orders), sample), f"{out}/experiment_orders")
    for name, report in _reports(xo, consumers, restaurants).items():
        report.write.mode("errorifexists").parquet(f"{out}/{name}")
    scorecard = write_new_table(kpis.arm_scorecard(xo), f"{out}/arm_scorecard")
    publish(spark, root, version, "\n".join(("arm_scorecard",) + REPORTS))
    return scorecard


def latest_report(spark: SparkSession, output_dir: str, table: str = "arm_scorecard") -> DataFrame:
    """A table of the last published run in ``output_dir``."""
    root = output_dir.rstrip("/")
    version = latest_published(spark, root)
    if version is None:
        raise FileNotFoundError(f"no finished run in {output_dir}")
    return spark.read.parquet(f"{root}/{version}/{table}")
