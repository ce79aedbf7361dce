"""Incremental jobs: batch upserts and streams, including restarts, against batch results."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import kpis, orders, population
from cohortlab.plans.upsert import apply_batch, apply_batches, compact, read_order_table
from cohortlab.schemas import RAW_ORDERS
from cohortlab.sources import write_json
from cohortlab.streaming import arm_scorecard_stream, daily_revenue_by_arm_stream, ingest_orders
from cohortlab.streaming.orders import read_late_rows


def feed_rows():
    """Invented messages: re-sends, exact copies, late and undated ones, over three days."""
    def msg(oid, cid, created, amount, received):
        r = [None] * len(RAW_ORDERS.fields)
        names = [f.name for f in RAW_ORDERS.fields]
        for k, v in dict(order_id=oid, customer_id=cid, order_created_at=created, order_total_amount=amount,
                         merchant_id="m1", received_at=received).items():
            r[names.index(k)] = v
        return tuple(r)

    def day(d, h=12):
        return dt.datetime(2026, 3, d, h)

    return [
        msg("o1", "c1", "2026-03-02T10:00:00Z", 10.0, day(2)),
        msg("o2", "c2", "2026-03-02T11:00:00Z", 20.0, day(2, 13)),
        msg("o2", "c2", "2026-03-02T11:00:00Z", 20.0, day(2, 13)),
        msg("o3", "c1", "2026-03-03T09:00:00Z", 30.0, day(3)),
        msg("o1", "c1", "2026-03-02T10:00:00Z", 12.0, day(3, 15)),
        msg("o4", "t1", "2026-02-20T09:00:00Z", 40.0, day(3, 16)),
        msg("o5", "t1", None, 50.0, day(4)),
        msg("o6", "t2", "2026-03-04T08:00:00Z", None, day(4, 9)),
        msg("o7", "x9", "2026-03-04T08:00:00Z", 70.0, day(4, 10)),
    ]


SAMPLE = [("c1", "control"), ("c2", "control"), ("t1", "target"), ("t2", "target"), ("c1", "target")]


@pytest.fixture()
def feed(spark, scratch):
    df = spark.createDataFrame(feed_rows(), RAW_ORDERS)
    return df, scratch


def _write_feed_files(spark, df, folder, days):
    os.makedirs(folder, exist_ok=True)
    for i, d in enumerate(days):
        part = df.where(F.to_date("received_at") == F.lit(d))
        tmp = f"{folder}-tmp-{d}"
        write_json(part.coalesce(1), tmp, compression=None)
        for name in os.listdir(tmp):
            if name.startswith("part-"):
                target = f"{folder}/{d}.json"
                shutil.copy(f"{tmp}/{name}", target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_upsert_latest_wins_and_reapply_is_noop(spark, feed):
    df, scratch = feed
    table = f"{scratch}/table"
    days = ["2026-03-02", "2026-03-03", "2026-03-04"]
    batches = [(d, df.where(F.to_date("received_at") == F.lit(d))) for d in days]
    assert apply_batches(spark, table, batches[:2]) == days[:2]
    # A batch that was written but not committed, as after a crash, is redone.
    batches[2][1].write.parquet(f"{table}/batches/attempt=v-interrupted/batch_seq=3")
    assert apply_batches(spark, table, batches) == days[2:]
    assert not apply_batch(spark, table, days[0], batches[0][1])
    got = {r.order_id: (r.order_total_amount, r.received_at) for r in read_order_table(spark, table).collect()}
    assert got["o1"] == (12.0, dt.datetime(2026, 3, 3, 15))
    assert len(got) == 7
    before = sorted(map(str, read_order_table(spark, table).collect()))
    compact(spark, table)
    assert sorted(map(str, read_order_table(spark, table).collect())) == before
    want = sorted(map(str, orders.order_dedup(df).collect()))
    assert before == want


def test_stream_ingest_first_version_survives_restart(spark, feed):
    df, scratch = feed
    src = f"{scratch}/feed"
    _write_feed_files(spark, df, src, ["2026-03-02", "2026-03-03"])
    ingest_orders(spark, src, f"{scratch}/t", f"{scratch}/ck", 1)
    _write_feed_files(spark, df, src, ["2026-03-04"])
    out = ingest_orders(spark, src, f"{scratch}/t", f"{scratch}/ck", 1)
    got = {r.order_id: (r.amount, r.received_at) for r in out.collect()}
    assert out.count() == 7
    assert got["o1"] == (10.0, dt.datetime(2026, 3, 2, 12))
    again = ingest_orders(spark, src, f"{scratch}/t", f"{scratch}/ck", 1)
    assert again.count() == 7


def test_stream_daily_revenue_and_scorecard_match_batch(spark, feed):
    df, scratch = feed
    src = f"{scratch}/feed"
    sample = spark.createDataFrame(SAMPLE, "customer_id string, arm string")
    _write_feed_files(spark, df, src, ["2026-03-02", "2026-03-03"])
    daily_revenue_by_arm_stream(spark, src, sample, f"{scratch}/r", f"{scratch}/late", f"{scratch}/ck1", 1)
    arm_scorecard_stream(spark, src, sample, f"{scratch}/s", f"{scratch}/ck2", 1)
    _write_feed_files(spark, df, src, ["2026-03-04"])
    daily = daily_revenue_by_arm_stream(spark, src, sample, f"{scratch}/r", f"{scratch}/late", f"{scratch}/ck1", 1)
    card = arm_scorecard_stream(spark, src, sample, f"{scratch}/s", f"{scratch}/ck2", 1)

    xo = population.experiment_orders(orders.normalize_orders(df), sample)
    assert sorted(map(tuple, card.collect())) == sorted(map(tuple, kpis.arm_scorecard(xo).collect()))
    got = {(r.day, r.arm): (r.orders, r.revenue) for r in daily.collect()}
    assert got == {
        (dt.date(2026, 3, 2), "control"): (4, 62.0),
        (dt.date(2026, 3, 2), "target"): (2, 22.0),
        (dt.date(2026, 3, 3), "control"): (1, 30.0),
        (dt.date(2026, 3, 3), "target"): (1, 30.0),
        (dt.date(2026, 3, 4), "target"): (1, None),
    }
    late = read_late_rows(spark, f"{scratch}/late", "order_id string").collect()
    assert [r.order_id for r in late] == ["o4"]


def test_ingest_of_several_batches_keeps_no_state(spark, feed):
    df, scratch = feed
    src, days = f"{scratch}/feed", ["2026-03-02", "2026-03-03", "2026-03-04"]
    _write_feed_files(spark, df, src, days)
    out = ingest_orders(spark, src, f"{scratch}/t", f"{scratch}/ck", 1)
    assert sorted(r.order_id for r in out.collect()) == [f"o{i}" for i in range(1, 8)]
    assert sorted(os.listdir(f"{scratch}/ck/offsets"))[-1] == "2" and not os.path.exists(f"{scratch}/ck/state")


def test_scorecard_refresh_writes_only_the_customers_of_its_batch(spark, feed):
    df, scratch = feed
    src, days = f"{scratch}/feed", ["2026-03-02", "2026-03-03", "2026-03-04"]
    _write_feed_files(spark, df, src, days)
    sample = spark.createDataFrame(SAMPLE, "customer_id string, arm string")
    card = arm_scorecard_stream(spark, src, sample, f"{scratch}/s", f"{scratch}/ck", 1)
    xo = population.experiment_orders(orders.normalize_orders(df), sample)
    assert sorted(map(tuple, card.collect())) == sorted(map(tuple, kpis.arm_scorecard(xo).collect()))
    touched = [{r.customer_id for r in spark.read.parquet(f"{scratch}/s/customers/snapshot={i}").collect()} for i in range(3)]
    assert touched == [{"c1", "c2"}, {"c1", "t1"}, {"t1", "t2"}]
    assert not os.path.exists(f"{scratch}/ck/state")
