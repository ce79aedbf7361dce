"""Readers and writers: round trips on odd rows built here, and archive member rules."""

import datetime as dt
import io
import os
import tarfile

import pytest

from cohortlab.plans.ingest import copy_as_csv, load_assignments_archive
from cohortlab.schemas import ASSIGNMENTS, CONSUMERS, RAW_ORDERS
from cohortlab.sources import read_consumers_csv, read_orders_json, read_tar_csv, write_csv, write_json

# Invented consumer rows with the awkward values a CSV must carry.
CONSUMER_ROWS = [
    ("007", "pt-br", dt.datetime(2021, 5, 1, 12, 30, 0, 123456), True, "Ana Conceição", "011", "0123"),
    ("008", None, None, None, 'Jo "Quote", Jr.', None, "99"),
    ("009", "es-ar", dt.datetime(2020, 1, 1), False, "Line\nBreak", "", "1"),
]


def test_consumers_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(CONSUMER_ROWS, CONSUMERS)
    write_csv(df, f"{scratch}/c", compression="gzip")
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{scratch}/c") if name.startswith("part-"))
    back = read_consumers_csv(spark, f"{scratch}/c")
    assert sorted(back.collect()) == sorted(df.collect())


def test_orders_json_round_trip(spark, scratch):
    from pyspark.sql import Row

    line = Row(name="Pão 😀", quantity=2, unit_price=1.5, discount=None, addition=0.0, total_value=3.0,
               external_id="007", customer_note="x" * 5000)
    rows = [
        ("o1", "c1", "2026-03-05T19:42:07.000Z", 10.5, "IOS ", "m1", "America/Sao_Paulo", "Centro ", "São Paulo",
         "SP", "01001000", -23.5, -46.6, "0012", False, None, [line, None], dt.datetime(2026, 3, 5, 19, 42, 7, 654321)),
        ("o1", "c1", "yesterday", None, None, "m1", None, "Café", None, None, None, None, None, None, None,
         None, [], dt.datetime(2026, 3, 6, 1, 0)),
        ("o2", None, None, 0.0, "android", "m2", None, None, None, None, None, None, None, None, True,
         "2026-03-07 10:00", None, dt.datetime(2026, 3, 6, 2, 0)),
    ]
    df = spark.createDataFrame(rows, RAW_ORDERS)
    write_json(df.repartition(2), f"{scratch}/o")
    back = read_orders_json(spark, f"{scratch}/o")
    assert back.count() == 3
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def _tar(path, members):
    with tarfile.open(path, "w:gz") as tar:
        for name, text in members:
            data = text.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_archive_first_qualifying_member(spark, scratch):
    os.makedirs(f"{scratch}/arch")
    _tar(
        f"{scratch}/arch/a.tar.gz",
        [
            ("._a.csv", "junk"),
            ("dir/._b.csv", "junk"),
            ("dir/b.csv", 'customer_id,is_target\nx1,target\n"x,2",control\n"x\n3",\n,target\n'),
            ("c.csv", "customer_id,is_target\nnope,target\n"),
        ],
    )
    _tar(f"{scratch}/arch/b.tar.gz", [("notes.txt", "x"), ("z.csv", "is_target,customer_id\ncontrol,y1\n")])
    got = sorted(read_tar_csv(spark, f"{scratch}/arch", ASSIGNMENTS).collect(), key=str)
    assert [tuple(r) for r in got] == sorted(
        [("x1", "target"), ("x,2", "control"), ("x\n3", None), (None, "target"), ("y1", "control")], key=str
    )
    copied = load_assignments_archive(spark, f"{scratch}/arch", f"{scratch}/copy")
    assert sorted(map(tuple, copied.collect()), key=str) == sorted(map(tuple, got), key=str)


def test_archive_without_csv_fails_naming_it(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    _tar(f"{scratch}/bad/empty.tar.gz", [("._x.csv", "junk"), ("readme.txt", "none")])
    with pytest.raises(Exception, match="empty.tar.gz"):
        read_tar_csv(spark, f"{scratch}/bad", ASSIGNMENTS).collect()


def test_csv_copy_replaces_old_files(spark, scratch):
    folder = f"{scratch}/copy"
    os.makedirs(folder)
    # An earlier file that must not contribute rows; its row is made up.
    with open(f"{folder}/part-00000-old.csv", "w") as fh:
        fh.write("customer_id,is_target\nold,target\n")
    rows = [("a", "target"), ("a", "target"), (None, "control"), ("b", None)]
    df = spark.createDataFrame(rows, "customer_id string, is_target string").repartition(3)
    back = copy_as_csv(spark, df, folder, ASSIGNMENTS, empty_is_null=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    again = copy_as_csv(spark, df.limit(1), folder, ASSIGNMENTS, empty_is_null=True)
    assert again.count() == 1
    versions = sorted(d for d in os.listdir(folder) if d.startswith("v"))
    assert len(versions) == 2
    parts = [n for n in os.listdir(f"{folder}/{versions[0]}") if n.startswith("part-")]
    assert parts
    for name in parts:
        with open(f"{folder}/{versions[0]}/{name}") as fh:
            assert fh.readline().strip() == "customer_id,is_target"
