"""Order table kept current by merging batches of order messages by order_id.

Each batch is written once, as delivered, as an immutable numbered partition;
a commit record published after the write makes it part of the table, so
applying a batch costs one write of the batch and no shuffle.  Reading the table merges the committed
partitions: per order_id the row with the greatest received_at wins, and on a
tie the earlier batch (the stored row) wins.  Writing a batch costs only the
batch, not the table; ``compact`` folds the committed batches into one
snapshot so that later reads start from it.

Re-applying a committed batch changes nothing, and a batch interrupted before
its commit record is written again into a new attempt folder, so a stopped run
resumes from the first batch that is not fully applied.  Nothing is ever
overwritten or deleted: readers only follow commit records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.workspace import latest_record, list_names, new_version, publish, read_marker, write_marker

_SEQ = "batch_seq"


def _commit_records(spark: SparkSession, table: str) -> dict[str, tuple[int, str]]:
    """batch id -> (sequence number, attempt folder) of every committed batch."""
    out = {}
    for name in list_names(spark, f"{table}/_commits"):
        text = read_marker(spark, f"{table}/_commits/{name}")
        if text:
            seq, attempt = text.split()
            out[name.rsplit("@", 1)[0]] = (int(seq), attempt)
    return out


def _commits(spark: SparkSession, table: str) -> dict[str, int]:
    return {k: seq for k, (seq, _) in _commit_records(spark, table).items()}


def _batch_path(table: str, seq: int, attempt: str) -> str:
    return f"{table}/batches/attempt={attempt}/{_SEQ}={seq}"


def _latest(df: DataFrame, columns: list[str], tie_break: str) -> DataFrame:
    """Per order_id the row with the greatest received_at; on a tie, the smallest ``tie_break``.

    Versions that still tie are told apart by their other columns, as in ``order_dedup``.
    """
    order = F.struct(
        F.col("received_at"),
        -F.col(tie_break),
        *[F.col(c) for c in columns if c not in ("received_at", "order_id", "items")],
    )
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), order)
    return df.groupBy("order_id").agg(latest.alias("_row")).select(*[F.col("_row")[c].alias(c) for c in columns])


def apply_batch(
    spark: SparkSession, table: str, batch_id: str, batch: DataFrame, commits: dict[str, int] | None = None
) -> bool:
    """Merge one batch into the order table; returns False when it was already applied.

    ``commits`` (batch id to sequence number) may be passed in to save a
    listing of the commit records; it is updated in place.
    """
    commits = _commits(spark, table) if commits is None else commits
    if batch_id in commits:
        return False
    seq = max(commits.values(), default=0) + 1
    attempt = new_version()
    batch.write.mode("errorifexists").parquet(_batch_path(table, seq, attempt))
    write_marker(spark, f"{table}/_commits/{batch_id}@{attempt}", f"{seq} {attempt}")
    commits[batch_id] = seq
    return True


def apply_batches(spark: SparkSession, table: str, batches: Iterable[tuple[str, DataFrame]]) -> list[str]:
    """Apply batches in the given order, skipping those already committed; returns the ids applied now.

    Pending batches are written together in one job, each into its own
    numbered partition, and then committed one by one in order; a stop before
    a batch's commit leaves it (and the ones after it) to be applied again.
    """
    commits = _commits(spark, table)
    pending = [(batch_id, df) for batch_id, df in batches if batch_id not in commits]
    if not pending:
        return []
    first = max(commits.values(), default=0) + 1
    attempt = new_version()
    tagged = [df.withColumn(_SEQ, F.lit(first + i)) for i, (_, df) in enumerate(pending)]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    folder = f"{table}/batches/attempt={attempt}"
    union.write.mode("errorifexists").partitionBy(_SEQ).parquet(folder)
    for i, (batch_id, _) in enumerate(pending):
        write_marker(spark, f"{table}/_commits/{batch_id}@{attempt}", f"{first + i} {attempt}")
    return [batch_id for batch_id, _ in pending]


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged order table: one row per order_id, latest received version."""
    records = _commit_records(spark, table)
    snapshot = latest_record(spark, f"{table}/snapshots")
    base_seq = int(snapshot[0].split("-")[0]) if snapshot else 0
    later = sorted((seq, attempt) for seq, attempt in records.values() if seq > base_seq)
    parts = []
    if snapshot and not later:
        return spark.read.parquet(snapshot[1])  # already one row per order
    if snapshot:
        parts.append(spark.read.parquet(snapshot[1]).withColumn(_SEQ, F.lit(base_seq)))
    if later:
        paths = [_batch_path(table, seq, attempt) for seq, attempt in later]
        parts.append(spark.read.option("basePath", f"{table}/batches").parquet(*paths).drop("attempt"))
    if not parts:
        raise FileNotFoundError(f"order table {table} has no committed batch")
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    columns = [c for c in merged.columns if c != _SEQ]
    return _latest(merged, columns, _SEQ)


def compact(spark: SparkSession, table: str) -> None:
    """Fold every committed batch into one snapshot that later reads start from."""
    commits = _commits(spark, table)
    if not commits:
        return
    upto = max(commits.values())
    current = latest_record(spark, f"{table}/snapshots")
    if current and int(current[0].split("-")[0]) >= upto:
        return
    path = f"{table}/snapshots/upto={upto}/attempt={new_version()}"
    read_order_table(spark, table).write.mode("errorifexists").parquet(path)
    publish(spark, f"{table}/snapshots", f"{upto:012d}-{new_version()}", path)
