"""Bronze ingestion, manifests, sanitizing, upserts and versioned tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from citylake.plans.lake import (
    Dataset, bronze_ingest, ingestion_report_of, latest_version, manifest, read_bronze, sanitize, upsert,
    upsert_kpis, write_version,
)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bronze_ingest_twice_skips_and_keeps_data(spark):
    root = scratch()
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id int, v string")
    empty = spark.createDataFrame([], "id int")
    datasets = [(Dataset("a", "t"), a), (Dataset("e", "t"), empty), (Dataset("gone", "t"), None)]
    first = {r.dataset_id: (r.status, r.row_count, r.column_count)
             for r in bronze_ingest(spark, datasets, root, "2024-06-01").collect()}
    assert first == {"a": ("ok", 3, 2), "e": ("empty", 0, 1), "gone": ("absent", 0, 0)}
    second = bronze_ingest(spark, datasets, root, "2024-06-01")
    assert {r.dataset_id: r.status for r in second.collect()}["a"] == "skip"
    report = {r.status: (r.datasets, r.rows) for r in ingestion_report_of(second).collect()}
    assert report == {"skip": (1, 0), "empty": (1, 0), "absent": (1, 0)}
    back = read_bronze(spark, root, "a")
    assert back.count() == 3
    assert back.select("_dataset_id", "_ingested_at").distinct().collect()[0] == ("a", "2024-06-01")
    assert read_bronze(spark, root, "a", "2023-01-01") is None
    assert read_bronze(spark, root, "nothing") is None
    assert spark.read.json(f"{root}/_json/a/ingestion_date=2024-06-01").count() == 3


def test_manifest_and_sanitize(spark):
    df = spark.createDataFrame([(bytearray(b"\x01\xab"), 1.0, [1, 2]), (None, float("nan"), None)],
                               "key binary, v double, xs array<int>")
    m = {r.column_name: (r.column_type, r.row_count, r.null_count) for r in manifest(df).collect()}
    assert m == {"key": ("binary", 2, 1), "v": ("double", 2, 1), "xs": ("array<int>", 2, 1)}
    s = sanitize(df).collect()
    assert s[0].key_hex == "01ab" and s[0].xs == "[1,2]" and s[1].key_hex is None


def test_upsert_modes(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    b = spark.createDataFrame([("b", 20), ("b", 20), ("d", 40)], "k string, v int")
    keyed = sorted(tuple(r) for r in upsert(t, b, ["k"]).collect())
    assert keyed == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]
    assert sorted(tuple(r) for r in upsert(t, b, None).collect()) == [("b", 20), ("b", 20), ("d", 40)]
    empty = spark.createDataFrame([], "k string, v int")
    assert sorted(tuple(r) for r in upsert(t, empty, ["k"]).collect()) == [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(tuple(r) for r in upsert(t, empty, None).collect()) == [("a", 1), ("b", 2), ("c", 3)]
    # Applying the same batch again changes nothing.
    again = upsert(upsert(t, b, ["k"]), b, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == keyed


def test_kpi_upsert_adds_columns_and_versions(spark):
    root = scratch() + "/kpis"
    e = spark.createDataFrame([("z1", 2018, 1.0), ("z1", 2019, 2.0)], "zone_id string, year int, median_income double")
    n = spark.createDataFrame([("z1", 2019, 3.0, 9.0)], "zone_id string, year int, median_income double, d9 double")
    v1 = write_version(e, root)
    assert v1.count() == 2
    v2 = write_version(upsert_kpis(latest_version(spark, root), n, ["zone_id", "year"]), root)
    got = sorted(tuple(r) for r in v2.select("zone_id", "year", "median_income", "d9").collect())
    assert got == [("z1", 2018, 1.0, None), ("z1", 2019, 3.0, 9.0)]
    assert latest_version(spark, root).where(F.col("year") == 2019).first().median_income == 3.0
