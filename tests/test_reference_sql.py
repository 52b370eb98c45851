"""Jobs compared with the DuckDB SQL that states their result, on the sample
tables and on the small folder of odd rows (nulls, repeats, repeated keys)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from citylake.plans import columns, silver

TABLES = ["zone_shapes", "incomes", "air_quality", "mutations", "buildings", "green_spaces", "amenities",
          "rail_stations", "bus_stops", "flow_counts", "stream_messages", "zone_kpis"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_silver_sales_matches_reference_sql(spark, small_dir):
    """The cleaned sales table (written as a dated partition) against the SQL."""
    from citylake.plans.silver import clean_sales
    from citylake.plans.common import load, zones_of
    from citylake.plans.zoning import SILVER_SALES_SQL
    from citylake.plans.silver import SALES_COLUMNS
    _, index = zones_of(spark, small_dir)
    got = clean_sales(load(spark, small_dir, "mutations"), index).select(*SALES_COLUMNS).collect()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    assert rows_of(got) == rows_of(con.execute(SILVER_SALES_SQL).fetchall())
