"""Structured Streaming jobs over the order feed.

The feed is a folder of JSON-lines files (plain or gzip) that arrive in
received_at order; it is read with the declared raw schema.  Every job keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off without losing or double-counting a message:

* ``ingest_orders`` appends the first-received version of every order to an
  order table, once per order.
* ``daily_revenue_by_arm_stream`` keeps per-day, per-arm orders and revenue,
  sending messages more than 72 hours late to a side table.
* ``arm_scorecard_stream`` keeps the per-arm scorecard, ending equal to the
  batch scorecard.

None of them keeps streaming state: what a micro-batch needs of earlier ones
is read from the tables that those have written.

Result tables that are replaced after each micro-batch are written as new
snapshot folders and published with a record named after the batch, so a
reader never sees a half-written table and a replayed batch writes a fresh
folder rather than overwriting one; ``read_snapshot`` reads the last
published snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import MICROS_PER_HOUR, cents, money, utc_date
from cohortlab.operators.kpis import arm_totals, customer_stats, merged_stats, scorecard_from_totals
from cohortlab.operators.orders import normalize_orders
from cohortlab.plans.workspace import latest_published, latest_record, list_names, new_version, publish, read_marker
from cohortlab.schemas import ORDERS, RAW_ORDERS
from cohortlab.sources.files import TIMESTAMP_FORMAT

LATE_AFTER_HOURS = 72


def order_stream(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw order feed as a stream, with the declared schema."""
    reader = (
        spark.readStream.schema(RAW_ORDERS)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(feed_dir)


def _run(query_writer, available_now: bool = True):
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    query = writer.start()
    query.awaitTermination()
    return query


def publish_snapshot(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write ``df`` as a new snapshot folder for ``batch_id``, publish it and return its path."""
    attempt = new_version()
    path = f"{table_dir}/snapshot={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    publish(df.sparkSession, table_dir, f"{batch_id:012d}-{attempt}", path)
    return path


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    latest = latest_record(spark, table_dir)
    if latest is None:
        raise FileNotFoundError(f"no snapshot published in {table_dir}")
    return spark.read.parquet(latest[1])


def _published_batches(spark: SparkSession, folder: str, before: int | None = None) -> Iterator[tuple[int, list[str]]]:
    """Batch id and record (path first) of every micro-batch's last published attempt, latest batch first.

    Records are read only as far as the caller goes; ``before`` leaves out that batch and later ones.
    """
    found = None
    for name in reversed(list_names(spark, f"{folder}/_published")):
        batch_id = int(name.split("-")[0])
        if batch_id == found or (before is not None and batch_id >= before):
            continue
        text = read_marker(spark, f"{folder}/_published/{name}")
        if text:  # an empty record was left by a stopped run, whose batch is replayed
            found = batch_id
            yield batch_id, text.split("\n")


#: So many keys of a micro-batch are sent to every task at most.
SENT_KEYS = 1_000_000


def _rows_with_keys_of(table: DataFrame, key: str, batch: DataFrame, batch_key: str) -> DataFrame:
    """The rows of ``table`` whose key is in ``batch``, and a few more where hashes of keys collide.

    ``table`` grows with the stream, a micro-batch does not: so the hashes of the batch's keys go to the table's
    rows, which stay where they are.  For a very large batch Spark chooses how to join.
    """
    keys = batch.select(F.xxhash64(batch_key).alias("_key")).distinct()
    if batch.count() <= SENT_KEYS:
        keys = F.broadcast(keys)
    return table.withColumn("_key", F.xxhash64(key)).join(keys, "_key", "left_semi").drop("_key")


# -- ingest -------------------------------------------------------------------

def read_order_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested order table: the rows appended by every published micro-batch."""
    paths = [record[0] for _, record in _published_batches(spark, table_dir)]
    return spark.read.schema(ORDERS).parquet(*paths) if paths else spark.createDataFrame([], ORDERS)


def ingest_orders(
    spark: SparkSession, feed_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each order's first-received version, typed, to ``table_dir``; returns the table.

    The stream keeps no state.  Each micro-batch is cut to the first version of
    its orders, and orders that the table already holds are left out, so a
    re-send hours or days later adds nothing.  Of the table only the order ids
    are read for that, and they are not shuffled.  Each micro-batch's new rows
    are written to their own folder and published with the batch id, so a
    replayed batch never doubles rows.
    """
    # Messages tying on received_at are ordered by their other columns, so the pick is repeatable.
    version = F.struct("received_at", *[c for c in ORDERS.fieldNames() if c not in ("order_id", "received_at")])

    def append_new(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("order_id").agg(F.min(version).alias("_first")).select("order_id", "_first.*").select(*ORDERS.fieldNames())
        earlier = [record[0] for _, record in _published_batches(spark, table_dir, before=batch_id)]
        attempt = new_version()
        path = f"{table_dir}/batch={batch_id}/attempt={attempt}"
        firsts.persist()
        try:
            fresh = firsts
            if earlier:
                stored = spark.read.schema(ORDERS).parquet(*earlier).select(F.col("order_id").alias("_stored"))
                resent = _rows_with_keys_of(stored, "_stored", firsts, "order_id").persist()
                if resent.count() <= SENT_KEYS:
                    resent = F.broadcast(resent)
                fresh = firsts.join(resent, F.col("order_id").eqNullSafe(F.col("_stored")), "left_anti")
            fresh.write.mode("errorifexists").parquet(path)
        finally:
            firsts.unpersist()
            if earlier:
                resent.unpersist()
        publish(spark, table_dir, f"{batch_id:012d}-{attempt}", path)

    typed = normalize_orders(order_stream(spark, feed_dir, files_per_batch))
    _run(typed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append_new))
    return read_order_stream_table(spark, table_dir)


# -- daily revenue --------------------------------------------------------------


def _tag_with_arm(batch: DataFrame, sample: DataFrame) -> DataFrame:
    buyers = _rows_with_keys_of(sample.select("customer_id", "arm"), "customer_id", batch, "customer_id")
    return batch.join(buyers, "customer_id", "inner")


def is_late(hours: int = LATE_AFTER_HOURS):
    delay = F.unix_micros("received_at") - F.unix_micros("ordered_at")
    return F.coalesce(delay > F.lit(hours * MICROS_PER_HOUR), F.lit(False))


def read_late_rows(spark: SparkSession, late_dir: str, schema) -> DataFrame:
    """The late messages set aside by ``daily_revenue_by_arm_stream``."""
    paths = [record[0] for _, record in _published_batches(spark, late_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def daily_revenue_by_arm_stream(
    spark: SparkSession,
    feed_dir: str,
    sample: DataFrame,
    result_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per (UTC order day, arm): orders and revenue of messages at most 72 h late.

    One streaming query reads the feed once and keeps no streaming state: each
    micro-batch writes its late messages to ``late_dir`` and adds its own
    (day, arm) sums to the totals published by the previous batch, which are
    one row per day and arm.  Messages without an order time are not counted.
    A replayed batch starts again from the previous batch's totals, so nothing
    is counted twice.
    """
    typed = normalize_orders(order_stream(spark, feed_dir, files_per_batch))
    totals_dir = f"{result_dir}/totals"
    sums = ("orders", "_cents", "_priced")

    def apply(messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        batch = _tag_with_arm(messages, sample).persist()
        try:
            attempt = new_version()
            late_path = f"{late_dir}/batch={batch_id}/attempt={attempt}"
            batch.where(is_late()).write.mode("errorifexists").parquet(late_path)
            publish(spark, late_dir, f"{batch_id:012d}-{attempt}", late_path)
            change = (
                batch.where(~is_late() & F.col("ordered_at").isNotNull())
                .groupBy(utc_date("ordered_at").alias("day"), "arm")
                .agg(
                    F.count("order_id").alias("orders"),
                    F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("_cents"),
                    F.count(cents("amount")).alias("_priced"),
                )
            )
            _, earlier = next(_published_batches(spark, totals_dir, before=batch_id), (None, None))
            if earlier:
                before = spark.read.parquet(earlier[0])
                change = change.unionByName(before).groupBy("day", "arm").agg(*[F.sum(c).alias(c) for c in sums])
            totals_path = publish_snapshot(
                change.select("day", "arm", *[F.col(c).cast("bigint") for c in sums]), totals_dir, batch_id
            )
            totals = spark.read.parquet(totals_path)
            publish_snapshot(
                totals.select(
                    "day", "arm", "orders", F.when(F.col("_priced") > 0, money("_cents")).alias("revenue")
                ),
                result_dir,
                batch_id,
            )
        finally:
            batch.unpersist()
            messages.unpersist()

    _run(typed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply))
    if latest_published(spark, result_dir) is None:
        return spark.createDataFrame([], "day date, arm string, orders bigint, revenue double")
    return read_snapshot(spark, result_dir).orderBy("day", "arm")


# -- scorecard ------------------------------------------------------------------


def arm_scorecard_stream(
    spark: SparkSession,
    feed_dir: str,
    sample: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The per-arm scorecard, maintained as order messages arrive.

    Every message counts, whatever its delay, and repeats count again.  The
    stream keeps no state: each micro-batch writes its own per-(customer, arm)
    statistics, and the arms' totals change by what its customers add up to
    with and without it.  So a refresh shuffles the statistics of the batch's
    customers only, however many there are in all.
    """
    typed = normalize_orders(order_stream(spark, feed_dir, files_per_batch))
    stats_dir, totals_dir = f"{result_dir}/customers", f"{result_dir}/totals"

    def refresh(messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        try:
            stats = spark.read.parquet(
                publish_snapshot(customer_stats(_tag_with_arm(messages, sample)), stats_dir, batch_id)
            )
        finally:
            messages.unpersist()
        totals = arm_totals(stats)
        earlier = [record[0] for _, record in _published_batches(spark, stats_dir, before=batch_id)]
        if earlier:
            known = spark.read.schema(stats.schema).parquet(*earlier)
            before = merged_stats(_rows_with_keys_of(known, "customer_id", stats, "customer_id")).persist()
            _, published = next(_published_batches(spark, totals_dir, before=batch_id))
            sums = [c for c in totals.columns if c != "arm"]
            totals = (
                arm_totals(merged_stats(before.unionByName(stats)))
                .unionByName(arm_totals(before).select("arm", *[(-F.col(c)).alias(c) for c in sums]))
                .unionByName(spark.read.parquet(published[0]))
                .groupBy("arm")
                .agg(*[F.sum(c).alias(c) for c in sums])
            )
        totals_path = publish_snapshot(totals, totals_dir, batch_id)
        if earlier:
            before.unpersist()
        publish_snapshot(scorecard_from_totals(spark.read.parquet(totals_path)), result_dir, batch_id)

    _run(typed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(refresh))
    return read_snapshot(spark, result_dir).orderBy("arm")
