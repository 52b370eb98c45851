"""Loading silver nights into gold tables (all rows are made up)."""

from __future__ import annotations

from citylake.plans.gold_tables import GoldTable, amenity_tables, load_newest_night, read_gold
from citylake.session import fresh_dir

TABLES = [GoldTable("parks", "parks", "id"), GoldTable("stops", "stops"), *amenity_tables(["arbres", "musees"])]


def write(spark, root, night, parks=None, stops=None, amenities=None):
    for name, rows, schema in (("parks", parks, "id string, size int"), ("stops", stops, "id string"), ("amenities", amenities, "dataset_id string, record_id string")):
        if rows is not None:
            data = spark.createDataFrame(rows, schema).write
            (data.partitionBy("dataset_id") if name == "amenities" else data).parquet(f"{root}/{name}/ingestion_date={night}")


def loaded(spark, silver, gold):
    report = {r["dataset"]: (r["status"], r["rows"]) for r in load_newest_night(spark, silver, gold, TABLES).collect()}
    tables = {t.name: read_gold(spark, gold, t.name) for t in TABLES}
    return report, {n: t and sorted(map(tuple, t.collect()), key=str) for n, t in tables.items()}


def test_nights_are_merged_by_key_or_replaced(spark):
    silver, gold = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    assert loaded(spark, silver, gold)[0]["parks"] == ("absent", 0)
    write(spark, silver, "2024-01-01", [("a", 1), ("a", 1), ("b", 1), (None, 1), (None, 1)], [("x",), ("x",)], [("arbres", "1"), ("musees", "2"), ("musees", "2")])
    report, tables = loaded(spark, silver, gold)
    assert report == {"parks": ("loaded", 4), "stops": ("loaded", 2), "arbres": ("loaded", 1), "musees": ("loaded", 2)}
    write(spark, silver, "2024-01-02", [("b", 2), ("c", 2), (None, 2)], [("y",)], [("arbres", "3")])
    report, tables = loaded(spark, silver, gold)
    assert report == {"parks": ("loaded", 4), "stops": ("loaded", 1), "arbres": ("loaded", 2), "musees": ("absent", 2)}
    assert tables["parks"] == sorted([("a", 1), ("b", 2), ("c", 2), (None, 2)], key=str)
    assert tables["stops"] == [("y",)] and len(tables["musees"]) == 2


def test_a_loaded_night_is_left_alone(spark):
    silver, gold = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    write(spark, silver, "2024-01-01", [("a", 1)], [("x",)])
    loaded(spark, silver, gold)
    before = read_gold(spark, gold, "parks").inputFiles()
    report, _ = loaded(spark, silver, gold)
    assert report["parks"] == ("unchanged", 1) and report["arbres"] == ("absent", 0)
    assert read_gold(spark, gold, "parks").inputFiles() == before


def test_one_failure_keeps_its_reason_and_stops_nothing(spark):
    silver, gold = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    spark.createDataFrame([(1,)], "other int").write.parquet(f"{silver}/parks/ingestion_date=2024-01-01")
    write(spark, silver, "2024-01-01", stops=[("x",)])
    report = {r["dataset"]: r for r in load_newest_night(spark, silver, gold, TABLES).collect()}
    assert report["parks"]["status"] == "error" and "id" in report["parks"]["message"]
    assert (report["stops"]["status"], report["stops"]["rows"]) == ("loaded", 1)
