"""Readers and writers for the delivered file formats.

Readers always take a declared schema, so no inference scan runs over the
compressed text and ids keep their leading zeros.  Gzip files cannot be split,
so each file is one task; deliveries of many files read in parallel.
CSV follows RFC 4180: fields are quoted with '"' and quotes inside are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlab.schemas import ASSIGNMENTS, CONSUMERS, RAW_ORDERS, RESTAURANTS

# ISO-8601 with microseconds and an offset ('Z' for UTC), as the feeds write times.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"

# A marker no delivered field holds, so that only an empty *unquoted* field is
# read as null and a quoted empty field stays empty text.
_NO_NULL_TEXT = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    empty_is_null: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV (plain or gzip) with a header line.

    With ``schema`` no inference runs.  An empty unquoted field is null; a
    quoted empty field is empty text unless ``empty_is_null``.  ``multiline``
    keeps quoted line breaks inside a field (each file is then one task).
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
    )
    if not empty_is_null:
        reader = reader.option("nullValue", _NO_NULL_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Read JSON lines (plain or gzip), one object per line."""
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, *, compression: str | None = None) -> None:
    """Write CSV files with a header line in every file into the new folder ``path``.

    Nulls are written as empty unquoted fields and empty text as '""', so a
    read with :func:`read_csv` gives back the same values.  ``path`` must not
    exist yet; see :func:`cohortlab.plans.ingest.copy_as_csv` for replacing a
    folder's contents.
    """
    writer = (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT.replace("[.SSSSSS][.SSS]", ".SSSSSS"))
        .option("timeZone", "UTC")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_json(df: DataFrame, path: str, *, compression: str | None = "gzip") -> None:
    """Write JSON lines with explicit nulls into the new folder ``path``."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timestampFormat", TIMESTAMP_FORMAT.replace("[.SSSSSS][.SSS]", ".SSSSSS"))
        .option("timeZone", "UTC")
        .option("compression", compression or "none")
        .json(path)
    )


def read_orders_json(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Order messages from gzip JSON lines, every row and value as delivered."""
    return read_json(spark, path, RAW_ORDERS)


def read_consumers_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The consumer export from gzip CSV with a header."""
    return read_csv(spark, path, CONSUMERS)


def read_restaurants_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The merchant registry from gzip CSV with a header."""
    return read_csv(spark, path, RESTAURANTS)


def read_assignments_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """An assignment list in CSV; an empty field is null."""
    return read_csv(spark, path, ASSIGNMENTS, empty_is_null=True)
