"""Read the first CSV member of gzip tar archives, on the executors.

Each archive is read by one task: Spark's ``binaryFile`` source hands the
archive bytes to ``mapInPandas``, which walks the members in archive order
and streams the first qualifying member through Python's CSV reader in
chunks, so quoted commas and line breaks survive and nothing is extracted to
disk.  A member qualifies when its base name ends in ``.csv`` and does not
start with ``._`` (the sidecar files some archivers add).
"""

from __future__ import annotations

import csv
import io
import posixpath
import sys
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlab.schemas import ASSIGNMENTS

# The unpacking functions run on executors; ship their code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 50_000


def qualifies(member_name: str) -> bool:
    base = posixpath.basename(member_name)
    return base.endswith(".csv") and not base.startswith("._")


def _member_rows(archive_path: str, content: bytes, columns: list[str]) -> Iterator[pd.DataFrame]:
    with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
        member = next((m for m in tar if m.isfile() and qualifies(m.name)), None)
        if member is None:
            raise ValueError(f"archive {archive_path} holds no CSV member")
        handle = tar.extractfile(member)
        text = io.TextIOWrapper(handle, encoding="utf-8", newline="")
        csv.field_size_limit(sys.maxsize)
        reader = csv.reader(text)
        header = next(reader, None) or []
        position = {name: i for i, name in enumerate(header)}
        missing = [c for c in columns if c not in position]
        if missing:
            raise ValueError(f"archive {archive_path} member {member.name} lacks columns {missing}")
        picks = [position[c] for c in columns]
        chunk: list[list] = []
        for record in reader:
            if not record:  # a blank line
                continue
            chunk.append([(record[i] if i < len(record) and record[i] != "" else None) for i in picks])
            if len(chunk) >= CHUNK_ROWS:
                yield pd.DataFrame(chunk, columns=columns, dtype=object)
                chunk = []
        if chunk:
            yield pd.DataFrame(chunk, columns=columns, dtype=object)


def read_tar_csv(spark: SparkSession, path: str, schema: StructType = ASSIGNMENTS) -> DataFrame:
    """Rows of the first qualifying CSV member of every ``.tar.gz`` under ``path``.

    Values are read as text into the string columns of ``schema`` (an empty
    field is null); other column types are cast from that text.
    """
    columns = [f.name for f in schema.fields]
    text_schema = ", ".join(f"`{c}` string" for c in columns)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_path, content in zip(batch["path"], batch["content"]):
                yield from _member_rows(archive_path, content, columns)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.tar.gz")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    rows = archives.mapInPandas(unpack, text_schema)
    return rows.select(*[rows[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_assignments_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_tar_csv(spark, path, ASSIGNMENTS)
