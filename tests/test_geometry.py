"""Points, projection, hours and the grid-indexed point-in-polygon join."""

from __future__ import annotations

import json
import random
import struct

import pytest
from pyspark.sql import functions as F

from citylake.functions.labels import mode_flags, repair_mojibake, weekly_hours
from citylake.functions.points import point_from_json_array, point_from_text, point_from_wkb_hex
from citylake.operators.zones import ZoneIndex, zone_model, zone_rings


def wkb_hex(lon, lat, upper=False):
    h = (struct.pack("<bI", 1, 1) + struct.pack("<dd", lon, lat)).hex()
    return h.upper() if upper else h


def test_wkb_points(spark):
    rows = [(wkb_hex(2.35, 48.85),), (wkb_hex(-1.5, 47.2, upper=True),), (wkb_hex(0.0, 0.0),),
            (wkb_hex(200.0, 48.0),), ("zz",), ("0101",), (None,)]
    got = spark.createDataFrame(rows, "g string").select(point_from_wkb_hex("g").alias("p")).collect()
    assert (got[0].p.lon, got[0].p.lat) == (2.35, 48.85)
    assert (got[1].p.lon, got[1].p.lat) == (-1.5, 47.2)
    assert all(r.p is None for r in got[2:])


def test_text_and_json_points(spark):
    rows = [("48.85, 2.35", json.dumps([{"address_lat_lon": None}, {"address_lat_lon": {"lat": 48.1, "lon": 2.2}}])),
            ("48.85,2.35,1", "not json"), ("0, 0", json.dumps([{"address_lat_lon": {"lat": 0, "lon": 0}}])),
            ("abc, 2", None)]
    got = spark.createDataFrame(rows, "t string, j string").select(
        point_from_text("t").alias("a"), point_from_json_array("j").alias("b")).collect()
    assert (got[0].a.lat, got[0].a.lon) == (48.85, 2.35)
    assert (got[0].b.lat, got[0].b.lon) == (48.1, 2.2)
    assert got[1].a is None and got[1].b is None
    assert got[2].a is None and got[2].b is None
    assert got[3].a is None and got[3].b is None


def test_weekly_hours_examples(spark):
    days = [f"d{i}" for i in range(7)]
    rows = [("08h00 - 20h30", None, None, None, None, None, None),
            ("00h00 - 23h59", "22h00 - 02h00", "-", "9h00-12h00", "", None, "fermé"),
            (None, None, None, None, None, None, None), ("", " ", None, None, None, None, None)]
    got = [r[0] for r in spark.createDataFrame(rows, ", ".join(f"{d} string" for d in days))
           .select(weekly_hours(days)).collect()]
    assert got == [12.5, 27.0, None, None]


def test_mode_flags_overlap(spark):
    df = spark.createDataFrame([("Autobus", "Piste cyclable"), (" Vélos ", None), ("Tramway", "Voie"), (None, None)],
                               "m string, v string")
    f = mode_flags("m", "v")
    got = df.select(*[f[k].alias(k) for k in ("heavy", "cycle", "bus", "motorised", "cycle_lane")]).collect()
    assert tuple(got[0]) == (False, False, True, True, True)
    assert tuple(got[1]) == (False, True, False, False, False)
    assert tuple(got[2]) == (True, False, False, False, False)
    assert tuple(got[3]) == (False, False, False, False, False)


def test_repair_mojibake(spark):
    # Made-up double-encoded text for the test.
    rows = [("CafÃ© de la Gare",), ("Café",), ("plain",), (None,), ("Ã",), ("日本",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(repair_mojibake("s")).collect()]
    assert got == ["Café de la Gare", "Café", "plain", None, "Ã", "日本"]


# Zones made up for the test: a concave "U" district, a two-part district and a
# plain square sharing an edge with the U; one neighbourhood per district.
def poly(*rings):
    return json.dumps({"type": "Polygon", "coordinates": [list(r) for r in rings]})


def multi(*polys):
    return json.dumps({"type": "MultiPolygon", "coordinates": [[list(r)] for r in polys]})


U_RING = [[0, 0], [3, 0], [3, 3], [2, 3], [2, 1], [1, 1], [1, 3], [0, 3], [0, 0]]
SQUARE = [[3, 0], [4, 0], [4, 3], [3, 3], [3, 0]]
PART_A = [[1.2, 1.5], [1.8, 1.5], [1.8, 2.8], [1.2, 2.8], [1.2, 1.5]]
PART_B = [[5, 0], [6, 0], [6, 1], [5, 1], [5, 0]]
HOLE = [[0.2, 0.2], [0.5, 0.2], [0.5, 0.5], [0.2, 0.5], [0.2, 0.2]]
ZONES = [
    ("district:1", "district", "1", "75101", "U", None, None, 1, poly(U_RING, HOLE), None),
    ("district:2", "district", "2", "75102", "Sq", None, None, 2, poly(SQUARE), None),
    ("district:3", "district", "3", "75103", "Two", None, None, 3, multi(PART_A, PART_B), None),
    ("neighbourhood:Q1", "neighbourhood", "Q1", "1", "N1", None, "1", 1, poly(U_RING), None),
    ("block:B1", "block", "B1", "B1", "Blk 1", "A", None, 1, poly(SQUARE), {"lon": 3.5, "lat": 1.5}),
    ("block:B2", "block", "B2", "B2", "Blk 2", "A", None, 1, None, {"lon": 0.5, "lat": 0.5}),
]
SCHEMA = ("zone_key string, level string, zone_id string, code string, name string, zone_type string, "
          "parent_id string, district int, geometry string, centre struct<lon:double,lat:double>")


def ray_inside(x, y, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        xi, yi = ring[i]
        xj, yj = ring[(i + 1) % n]
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


def brute_force(x, y):
    """Lowest district id whose any outer ring contains the point."""
    rings = {"1": [U_RING], "2": [SQUARE], "3": [PART_A, PART_B]}
    hits = sorted(z for z, rs in rings.items() if any(ray_inside(x, y, r) for r in rs))
    return hits[0] if hits else None


@pytest.mark.parametrize("cell_size, limit", [(0.07, 64 << 20), (0.37, 64 << 20), (1.0, 0), (5.0, 64 << 20)])
def test_grid_join_equals_brute_force(spark, cell_size, limit):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-0.5, 6.5), rnd.uniform(-0.5, 3.5)) for _ in range(600)]
    pts += [(3.0, 1.5), (1.5, 1.0), (0.35, 0.35), (2.0, 2.0), (1.5, 2.0)]
    shapes = spark.createDataFrame(ZONES, SCHEMA)
    zones = zone_rings(shapes)
    index = ZoneIndex.build(zones.where(F.col("level") == "district"), levels=("district",), cell_size=cell_size,
                            broadcast_limit=limit)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "i int, x double, y double")
    got = {r.i: r.z for r in index.assign(df, F.struct(F.col("x").alias("lon"), F.col("y").alias("lat")),
                                          prefix="z_").select("i", F.col("z_district")["zone_id"].alias("z"))
           .collect()}
    assert len(got) == len(pts)
    for i, (x, y) in enumerate(pts):
        assert got[i] == brute_force(x, y), (x, y)


def test_covered_cells_need_no_ray_casting(spark):
    zones = zone_rings(spark.createDataFrame(ZONES, SCHEMA)).where(F.col("level") == "district")
    cells = ZoneIndex.build(zones, levels=("district",), cell_size=0.1).index.select(F.explode("district_cands").alias("c"))
    covered, touched = cells.where("c.edges IS NULL").count(), cells.where("c.edges IS NOT NULL").count()
    assert covered > touched > 0


def test_shared_edge_goes_to_lowest_id_and_holes_are_ignored(spark):
    shapes = spark.createDataFrame(ZONES, SCHEMA)
    _, index = zone_model(shapes, cell_size=0.5)
    df = spark.createDataFrame([(3.0, 1.5), (0.35, 0.35), (0.35, 0.35)], "x double, y double")
    out = index.assign(df, F.struct(F.col("x").alias("lon"), F.col("y").alias("lat")), levels=("district",),
                       prefix="z_").collect()
    assert len(out) == 3
    assert [r.z_district.zone_id for r in out] == ["2", "1", "1"]


def test_block_parent_from_centre_else_centroid(spark):
    from citylake.operators.zones import link_blocks_to_neighbourhoods
    zones = zone_rings(spark.createDataFrame(ZONES, SCHEMA))
    got = {r.zone_id: (r.parent_id, r.via) for r in link_blocks_to_neighbourhoods(zones, 0.5).collect()}
    # B1's centre (3.5, 1.5) lies outside the U; B2 has no geometry and no row.
    assert got == {"B1": (None, "centre")}
