"""Intermediate tables and distributed running totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.plans.workspace import new_version, shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and return the written table.

    This cuts the lineage: what follows reads the table instead of repeating the work.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(
    df: DataFrame, order: str, value: Column, out: str, groups: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come earlier.

    ``order`` names a long column whose values spread evenly over all longs, such as a hash; ``ties`` names
    the columns that order rows of equal hash.  The rows are cut into ranges of the order, the ranges are
    totalled first and each range then only sums its own rows, so no task ever holds a whole group.  Group
    columns must not be null.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(6, math.ceil(math.log2(4 * partitions)))
    keys = [*groups, "order_range"]
    rows = df.select("*", F.shiftright(F.col(order), 64 - bits).alias("order_range"), value.alias("order_value"))
    earlier_ranges = Window.partitionBy(*groups).orderBy("order_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys)
        .agg(F.sum("order_value").alias("range_total"))
        .select(*keys, F.coalesce(F.sum("range_total").over(earlier_ranges), F.lit(0)).alias("range_start"))
    )
    earlier_rows = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumn(out, F.col("range_start") + F.coalesce(F.sum("order_value").over(earlier_rows), F.lit(0)))
        .drop("order_range", "order_value", "range_start")
    )
