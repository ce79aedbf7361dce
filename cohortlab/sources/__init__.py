"""Sources and sinks: CSV, JSON lines, gzip tar archives and Parquet tables."""

from cohortlab.sources.archives import read_assignments_archive, read_tar_csv
from cohortlab.sources.files import (
    read_consumers_csv,
    read_csv,
    read_json,
    read_orders_json,
    read_restaurants_csv,
    write_csv,
    write_json,
)

__all__ = [
    "read_assignments_archive",
    "read_consumers_csv",
    "read_csv",
    "read_json",
    "read_orders_json",
    "read_restaurants_csv",
    "read_tar_csv",
    "write_csv",
    "write_json",
]
