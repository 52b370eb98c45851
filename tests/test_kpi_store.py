"""Lookups, timelines and comparisons from stored KPI tables (all rows are made up)."""

from __future__ import annotations

import pytest

from citylake.plans import kpi_store
from citylake.session import fresh_dir

MARKS = [f"{s}_{m}" for s, m in kpi_store.SECTIONS.items()]


@pytest.fixture(scope="module")
def store(spark):
    columns = [*kpi_store.KEYS, *MARKS, "housing_flats", "quality_no2", "global_score"]
    rows = [("district", "1", 2022, 10.0, 5, 1, 1, 1, 3, 7.0, 50.0), ("district", "1", 2023, 11.0, 6, None, 1, 1, None, 8.0, 51.0),
            ("district", "1", 2024, None, 7, None, 1, 1, 0, 9.0, 52.0), ("district", "2", 2024, 9.0, 7, 2, 1, None, 4, 9.5, None),
            ("district", "2", 2024, 9.0, 7, 2, 1, None, 4, 9.5, None), ("block", "1", 2021, 1.0, 1, 1, 1, 1, 1, 1.0, 1.0)]
    types = "level string, zone_id string, year int, " + ", ".join(f"{c} {'double' if c in ('housing_median_price', 'quality_no2', 'global_score') else 'long'}" for c in columns[3:])
    return kpi_store.write_store(spark.createDataFrame(rows, types), fresh_dir(spark, "store"))


def test_lookup_fills_missing_sections(spark, store):
    asked = spark.createDataFrame([("district", "1", None), ("district", "1", 2024), ("district", "2", None), ("block", "1", None),
                                   ("district", "2", 2022), ("district", "9", None), ("street", "1", None)], "level string, zone_id string, year int")
    found = {(r["level"], r["zone_id"], r["year"]): r for r in kpi_store.lookup(spark, store, asked).collect()}
    assert sorted(found) == [("block", "1", 2021), ("district", "1", 2024), ("district", "2", 2024)]
    one = found[("district", "1", 2024)]
    assert (one["housing_median_price"], one["housing_year"], one["housing_flats"]) == (11.0, 2023, 0)
    assert (one["transport_rail_stations"], one["transport_year"], one["quality_year"], one["global_score"]) == (1, 2022, 2024, 52.0)
    assert found[("district", "2", 2024)]["services_year"] == 2024


def test_lookup_reads_only_requested_partitions(spark, store, capsys):
    asked = spark.createDataFrame([("district", "1", 2023)], "level string, zone_id string, year int")
    kpi_store.lookup(spark, store, asked).explain("formatted")
    assert "dynamicpruning" in capsys.readouterr().out.lower()


def test_timeline_numbers_years(spark, store):
    zones = spark.createDataFrame([("district", "1", "Centre")], "level string, zone_id string, name string")
    rows = kpi_store.timeline(spark, fake_measures(spark, store), zones, zones).orderBy("year").collect()
    assert [(r["name"], r["year"], r["position"], r["global_score"]) for r in rows] == [("Centre", 2022, 1, 50.0), ("Centre", 2023, 2, 51.0), ("Centre", 2024, 3, 52.0)]


def fake_measures(spark, store):
    """The same store with the measures that a timeline shows."""
    rows = kpi_store.stored(spark, store)
    for name in set(kpi_store.TIMELINE) - set(rows.columns):
        rows = rows.selectExpr("*", f"1.0D as {name}")
    return kpi_store.write_store(rows, fresh_dir(spark, "store"))


def test_compare_names_a_winner(spark, store):
    pairs = spark.createDataFrame([("district", "1", "2", None), ("district", "1", "1", None), ("district", "1", "7", 2024)], "level string, zone_a string, zone_b string, year int")
    found = {r["measure"]: r["winner"] for r in kpi_store.compare(spark, store, pairs, ["quality_trees", "quality_no2", "housing_flats", "global_score"]).collect()}
    assert found == {"quality_trees": None, "quality_no2": "a", "housing_flats": "b", "global_score": None}
