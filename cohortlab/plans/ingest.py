"""Ingest jobs for delivered files: archive unpacking with a CSV copy, and CSV copies.

A copy replaces a folder's earlier contents without deleting anything: each
write goes to a new version folder inside it and is then published, and
readers take the last published version, so no earlier file contributes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlab.plans.workspace import latest_published, new_version, publish
from cohortlab.schemas import ASSIGNMENTS
from cohortlab.sources.archives import read_tar_csv
from cohortlab.sources.files import read_csv, write_csv


def copy_as_csv(spark: SparkSession, df: DataFrame, folder: str, schema: StructType, *, empty_is_null: bool = False) -> DataFrame:
    """Write ``df`` as the new contents of ``folder`` (CSV with headers) and read it back."""
    version = new_version()
    write_csv(df, f"{folder.rstrip('/')}/{version}")
    publish(spark, folder.rstrip("/"), version)
    return read_latest_csv(spark, folder, schema, empty_is_null=empty_is_null)


def read_latest_csv(spark: SparkSession, folder: str, schema: StructType, *, empty_is_null: bool = False) -> DataFrame:
    """The last published CSV contents of ``folder``."""
    version = latest_published(spark, folder.rstrip("/"))
    if version is None:
        raise FileNotFoundError(f"nothing published in {folder}")
    return read_csv(spark, f"{folder.rstrip('/')}/{version}", schema, empty_is_null=empty_is_null)


def load_assignments_archive(spark: SparkSession, archive_dir: str, copy_dir: str) -> DataFrame:
    """Assignments from the first CSV member of each archive, kept as a CSV copy in ``copy_dir``.

    The returned table is read from the copy, so later steps reuse the
    unpacked rows instead of opening the archives again.
    """
    rows = read_tar_csv(spark, archive_dir, ASSIGNMENTS)
    return copy_as_csv(spark, rows, copy_dir, ASSIGNMENTS, empty_is_null=True)
