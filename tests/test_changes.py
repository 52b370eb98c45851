"""The nightly run that rebuilds only what changed, compared with building everything anew."""

from __future__ import annotations

import os

import pytest

from citylake.plans import changes
from citylake.plans.common import load
from citylake.session import fresh_dir

TABLES = ("mutations", "incomes", "buildings", "green_spaces", "amenities", "rail_stations", "bus_stops", "flow_counts", "air_quality",
          "stream_messages", "zone_shapes")
SECTIONS = ["housing", "quality", "transport", "leisure", "services", "global"]


def rebuilt(report):
    return {r["name"] for r in report.collect() if r["rebuilt"]}


def contents(spark, root, name):
    rows = changes.read_table(spark, root, name)
    return sorted(map(repr, rows.select(sorted(rows.columns)).collect()))


@pytest.fixture(scope="module")
def nights(spark, data_root):
    """A first night with all tables, and the tables of a second: libraries twice, stops in another order, no incomes."""
    first = {name: load(spark, os.path.join(data_root, "sf0.001"), name) for name in TABLES}
    root = fresh_dir(spark, "changes")
    assert rebuilt(changes.update_changed(spark, root, first)) >= {*SECTIONS, "mutations", "arbres"}
    amenities = first["amenities"]
    second = first | {"amenities": amenities.unionByName(amenities.where("dataset_id = 'bibliotheques'")), "bus_stops": first["bus_stops"].orderBy("arrname")}
    return root, first, {name: df for name, df in second.items() if name != "incomes"}


def test_only_what_changed_is_built_and_equals_a_full_build(spark, nights):
    root, first, second = nights
    assert rebuilt(changes.update_changed(spark, root, second)) == {"bibliotheques", "services", "global"}
    whole = fresh_dir(spark, "changes")
    changes.update_changed(spark, whole, second | {"incomes": first["incomes"]})
    for name in [*SECTIONS, "bibliotheques", "bus_stops", "incomes"]:
        assert contents(spark, root, name) == contents(spark, whole, name), name
    catalog = spark.read.parquet(f"{root}/catalog").inputFiles()
    broken = second | {"air_quality": second["air_quality"].select("station"), "rail_stations": spark.createDataFrame([("x",)], "nom string")}
    report = {r["name"]: r for r in changes.update_changed(spark, root, second).collect()}
    assert not any(r["rebuilt"] or r["message"] for r in report.values())
    assert spark.read.parquet(f"{root}/catalog").inputFiles() == catalog
    report = {r["name"]: r for r in changes.update_changed(spark, root, broken).collect()}
    assert "latitude" in report["rail_stations"]["message"] and not report["rail_stations"]["rebuilt"]
    assert report["air_quality"]["rebuilt"] and "annee" in report["quality"]["message"]
    assert contents(spark, root, "quality") == contents(spark, whole, "quality")


def test_fingerprints_ignore_order_but_not_repeats_or_nulls(spark):
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c")]

    def mark(values):
        return changes.fingerprints(spark.createDataFrame(values, "x string, y string"), changes.F.lit("t"))["t"][0]

    assert mark(rows) == mark(rows[::-1])
    assert len({mark(rows), mark(rows[:3]), mark([*rows, rows[0]]), mark([rows[0], rows[0], *rows[2:]])}) == 4


def test_scores_are_computed_from_stored_counts(spark, nights):
    root, first, _ = nights
    assert changes.NightlyBuild(spark, root, first).section_table("transport").inputFiles() == []
