"""KPI tables from separate arrivals, compared with a full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from citylake.plans import increments, kpis
from citylake.plans.common import load, zones_of
from citylake.session import fresh_dir

GROWING = ("mutations", "buildings", "green_spaces", "amenities", "rail_stations", "bus_stops", "flow_counts", "stream_messages")


def test_arrivals_add_up_to_a_full_rebuild(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = increments.KpiStore(spark, fresh_dir(spark, "kpi-parts"), load(spark, folder, "zone_shapes"), *zones_of(spark, folder))
    tables = {name: load(spark, folder, name) for name in GROWING}
    late = {name: F.col("source_year") >= 2023 if name == "mutations" else F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0 for name, df in tables.items()}
    store.add("a", {name: df.where(~late[name]) for name, df in tables.items()} | {n: load(spark, folder, n) for n in ("incomes", "air_quality")})
    for _ in range(2):  # the second time changes nothing
        store.add("b", {name: df.where(late[name]) for name, df in tables.items()})
    want = kpis.zone_kpis(spark, folder, kpis.LEVELS, 2025)
    columns = want.columns

    def rows(table):
        return {(r["level"], r["zone_id"], r["year"]): tuple(r) for r in table.select(*columns).collect()}

    found, expected = rows(store.table(2025)), rows(want)
    assert found.keys() == expected.keys() and len(found) > 1000
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key
