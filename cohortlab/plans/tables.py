"""Bindings of the operators to a folder of Parquet tables.

A data folder holds ``food_orders``, ``ab_assignments``, ``consumers`` and
``restaurants`` as ``<name>.parquet``.  The balanced sample and the experiment
orders are built once per state of their input files and seed, written under the shared folder and
reused by every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.orders import normalize_orders
from cohortlab.operators.population import DEFAULT_SEED, balanced_sample, experiment_orders
from cohortlab.plans.workspace import input_state, reuse_or_write, shared_dir, table_key


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _work_path(spark: SparkSession, kind: str, data_dir: str, seed: int, *inputs: str) -> str:
    """Where the table is kept: another place as soon as an input file changes."""
    state = input_state(spark, *(f"{data_dir.rstrip('/')}/{name}.parquet" for name in inputs))
    return f"{shared_dir(spark)}/cohortlab/{kind}/{table_key(state, seed)}"


def sample_table(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The balanced sample of the folder's assignments, written once and reused."""
    return reuse_or_write(
        spark,
        _work_path(spark, "balanced_sample", data_dir, seed, "ab_assignments"),
        lambda: balanced_sample(read_table(spark, data_dir, "ab_assignments"), seed),
    )


def experiment_orders_table(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Orders tagged with their buyer's sampled arm, written once and reused by every report."""
    return reuse_or_write(
        spark,
        _work_path(spark, "experiment_orders", data_dir, seed, "food_orders", "ab_assignments"),
        lambda: experiment_orders(
            normalize_orders(read_table(spark, data_dir, "food_orders")), sample_table(spark, data_dir, seed)
        ),
    )
