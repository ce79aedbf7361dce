"""Changed inputs, interrupted writes, unusual text and huge amounts; newer analyses against brute force."""

import csv
import datetime as dt
import io
import math
import statistics
import tarfile
from collections import defaultdict

import pytest
from helpers import data_dir
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlab.operators import inference, kpis, uplift
from cohortlab.plans import jobs, upsert
from cohortlab.plans.ingest import copy_as_csv
from cohortlab.plans.tables import experiment_orders_table, sample_table
from cohortlab.plans.workspace import write_marker
from cohortlab.schemas import ASSIGNMENTS
from cohortlab.sources.archives import read_tar_csv


def test_reports_follow_changed_input_files(spark, scratch):
    source = data_dir("sf0.001")
    for name in ("food_orders", "ab_assignments"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    first = experiment_orders_table(spark, scratch)
    assert experiment_orders_table(spark, scratch).inputFiles() == first.inputFiles()
    before = first.count()
    spark.read.parquet(f"{source}/food_orders.parquet").write.mode("append").parquet(f"{scratch}/food_orders.parquet")
    assert experiment_orders_table(spark, scratch).count() == 2 * before > 0
    assert first.count() == before


def test_written_outputs_stay_readable_after_another_run(spark):
    first = jobs.order_dedup(spark, data_dir("sf0.001"))
    second = jobs.order_dedup(spark, data_dir("sf0.001"))
    assert first.count() == second.count() > 0


def test_an_empty_commit_record_is_applied_again(spark, scratch):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/food_orders.parquet")
    batches = [("a", orders.limit(20)), ("b", orders)]
    table = f"{scratch}/orders"
    upsert.apply_batches(spark, table, batches[:1])
    write_marker(spark, f"{table}/_commits/b", "")  # what a stopped run may leave
    write_marker(spark, f"{table}/snapshots/_published/000000000009-x", "")
    assert upsert.apply_batches(spark, table, batches) == ["b"]
    merged = upsert.read_order_table(spark, table)
    upsert.compact(spark, table)
    assert merged.count() == upsert.read_order_table(spark, table).count() == orders.select("order_id").distinct().count()


def test_text_survives_csv_and_archives(spark, scratch):
    texts = [" a ", "\tb\t", "", None, "x,\"y\"\nz", "long" * 50_000]
    table = spark.createDataFrame([(t, "target") for t in texts], ASSIGNMENTS)
    back = copy_as_csv(spark, table, f"{scratch}/copy", ASSIGNMENTS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    text = io.StringIO(newline="")
    rows = csv.writer(text)
    rows.writerows([["customer_id", "is_target"], [" a ", "target"]])
    text.write("\r\n")
    rows.writerow(["l" * 200_000, "control"])
    with tarfile.open(f"{scratch}/list.tar.gz", "w:gz") as archive:
        member = tarfile.TarInfo("list.csv")
        member.size = len(text.getvalue())
        archive.addfile(member, io.BytesIO(text.getvalue().encode()))
    assert [(len(r.customer_id), r.is_target) for r in read_tar_csv(spark, scratch).collect()] == [(3, "target"), (200_000, "control")]


def test_huge_amounts_fail_and_empty_arms_give_nulls(spark):
    orders = spark.createDataFrame([("a", "target", 1e18), ("b", "target", 5.0)], "customer_id string, arm string, amount double")
    with pytest.raises(PySparkException):
        inference.sampled_spend(orders, orders).collect()
    rollup = spark.createDataFrame([], "customer_id string, arm string, is_repeat int, revenue double")
    row = inference.repeat_rate_ztest(rollup).collect()[0]
    assert (row.n_target, row.n_control, row.z_stat, row.p_value) == (0, 0, None, None)


def test_cuped_equals_brute_force(spark):
    folder = data_dir("sf0.01")
    past = defaultdict(float)
    for r in spark.read.parquet(f"{folder}/past_orders.parquet").collect():
        if r.ordered_at and r.ordered_at < dt.datetime(2026, 3, 2) and r.order_total_amount is not None:
            past[r.customer_id] += r.order_total_amount
    rows = [r for r in kpis.customer_rollup(experiment_orders_table(spark, folder)).collect() if r.revenue is not None]
    x, y = [past[r.customer_id] for r in rows], [r.revenue for r in rows]
    theta, mean = statistics.covariance(x, y) / statistics.variance(x), statistics.mean(x)
    z = {arm: [b - theta * (a - mean) for a, b, r in zip(x, y, rows) if r.arm == arm] for arm in ("target", "control")}
    got = jobs.revenue_per_customer_cuped(spark, folder).collect()[0]
    se = math.sqrt(sum(statistics.variance(v) / len(v) for v in z.values()))
    diff = statistics.mean(z["target"]) - statistics.mean(z["control"])
    assert (got.n_target, got.n_control) == (len(z["target"]), len(z["control"]))
    assert [got.theta, got["diff"], got.se, got.t_stat] == pytest.approx([theta, diff, se, diff / se], rel=1e-8)
    assert got.se < got.se_raw


def test_sequential_lift_equals_brute_force(spark):
    folder = data_dir("sf0.01")
    arms = {arm: {r.customer_id: 0.0 for r in sample_table(spark, folder).where(F.col("arm") == arm).collect()} for arm in ("target", "control")}
    orders = [r for r in experiment_orders_table(spark, folder).collect() if r.ordered_at]
    got, best = jobs.daily_lift_sequential_test(spark, folder).orderBy("day").collect(), 1.0
    assert len(got) == (got[-1].day - got[0].day).days + 1
    for row in got:
        for r in orders:
            if r.ordered_at.date() == row.day:
                arms[r.arm][r.customer_id] += r.amount or 0.0
        spent = {arm: list(of.values()) for arm, of in arms.items()}
        v = 1 + sum(statistics.variance(s) / len(s) for s in spent.values())
        lift = statistics.mean(spent["target"]) - statistics.mean(spent["control"])
        best = min(best, math.sqrt(v) * math.exp(-(lift**2) / (2 * v)))
        reach = math.sqrt(v * math.log(v / 0.05**2))
        assert [row.lift, row.lift_low, row.lift_high, row.p_value] == pytest.approx([lift, lift - reach, lift + reach, best], rel=1e-6, abs=1e-8)
        assert row.stop == (best < 0.05)


def test_time_to_reorder_equals_brute_force(spark):
    xo = experiment_orders_table(spark, data_dir("sf0.01"))
    first = defaultdict(dict)
    for r in xo.where("ordered_at IS NOT NULL").collect():
        seen = first[r.arm, r.customer_id]
        seen[r.order_id] = min(r.ordered_at, seen.get(r.order_id, r.ordered_at))
    end = max(t for of in first.values() for t in of.values()).date()
    waits = defaultdict(list)
    for (arm, _), of in first.items():
        days = sorted(t.date() for t in of.values())
        waits[arm].append(((days[1] if len(days) > 1 else end) - days[0], len(days) > 1))
    want = []
    for arm, of in waits.items():
        share = 1.0
        for wait in sorted({w for w, _ in of}):
            risk, back = sum(w >= wait for w, _ in of), sum(w == wait and b for w, b in of)
            share *= 1 - back / risk
            want.append((arm, wait.days, risk, back, sum(w == wait for w, _ in of) - back, pytest.approx(share)))
    assert sorted(map(tuple, kpis.time_to_reorder_by_arm(xo).collect())) == sorted(want, key=lambda r: r[:2])


def test_uplift_is_near_zero_without_an_effect(spark):
    # Made-up customers whose spend does not depend on the coupon but on whether they order at all.
    ids = [(f"c{i}", ["target", "control"][i % 2]) for i in range(4000)]
    sample = spark.createDataFrame(ids, "customer_id string, arm string")
    bought = sample.where("pmod(xxhash64(customer_id), 3) = 0").withColumn("amount", F.lit(30.0)).withColumn("merchant_id", F.lit("m"))
    past = sample.where("pmod(xxhash64(customer_id, 1), 2) = 0").select(
        "customer_id", F.lit("m").alias("merchant_id"), F.lit("2026-02-01").cast("timestamp").alias("ordered_at")
    )
    people = sample.select("customer_id", F.lit("pt-br").alias("language"), F.lit(True).alias("active"), F.lit(None).cast("timestamp").alias("created_at"))
    restaurants = spark.createDataFrame([("m", 2)], "id string, price_range int")
    scored = uplift.coupon_uplift_model(uplift.customer_profiles(sample, bought, people, restaurants, past))
    assert scored.agg(F.max(F.abs("uplift"))).first()[0] < 2.5
    assert scored.select("price_range").distinct().count() == 2
