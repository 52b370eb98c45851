"""GeoJSON polygon columns: rings, bounds and centroids as array expressions.

Polygon and MultiPolygon nest to different depths, so the type is read first
and the coordinates are parsed with the schema of that type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylake.functions.core import col_of

POLYGON_SCHEMA = "struct<coordinates:array<array<array<double>>>>"
MULTIPOLYGON_SCHEMA = "struct<coordinates:array<array<array<array<double>>>>>"
RING_TYPE = "array<array<double>>"


def geometry_type(g: Column | str) -> Column:
    return F.get_json_object(col_of(g), "$.type")


def _polygon(g: Column) -> Column:
    return F.from_json(g, POLYGON_SCHEMA)["coordinates"]


def _multipolygon(g: Column) -> Column:
    return F.from_json(g, MULTIPOLYGON_SCHEMA)["coordinates"]


def outer_rings(g: Column | str) -> Column:
    """Array of outer rings, one per polygon part; NULL for other types."""
    g = col_of(g)
    t = geometry_type(g)
    return (F.when(t == "Polygon", F.filter(F.array(F.get(_polygon(g), 0)), lambda r: r.isNotNull()))
            .when(t == "MultiPolygon",
                  F.filter(F.transform(_multipolygon(g), lambda p: F.get(p, 0)), lambda r: r.isNotNull())))


def all_rings(g: Column | str) -> Column:
    """Every ring (outer and holes) of every part; NULL for other types."""
    g = col_of(g)
    t = geometry_type(g)
    return (F.when(t == "Polygon", _polygon(g))
            .when(t == "MultiPolygon", F.flatten(_multipolygon(g))))


def ring_bounds(rings: Column) -> Column:
    """``struct(min_lon, min_lat, max_lon, max_lat)`` over every vertex."""
    v = F.flatten(rings)
    xs = F.transform(v, lambda p: F.get(p, 0))
    ys = F.transform(v, lambda p: F.get(p, 1))
    return F.struct(F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
                    F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"))


def largest_ring(rings: Column) -> Column:
    """The ring with the most vertices, the first one on ties."""
    ranked = F.transform(rings, lambda r, i: F.struct(F.size(r).alias("n"), (-i).alias("neg_pos"),
                                                      r.alias("ring")))
    return F.array_max(ranked)["ring"]


def ring_centroid(ring: Column, min_area2: float = 1e-12) -> Column:
    """Shoelace centroid of a ring; the vertex mean when ``|2A| < min_area2``.

    Edges wrap from the last vertex to the first, so a closing vertex adds a
    zero-length edge and an open ring is closed.
    """
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)

    def edge(i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, ((i + 1) % n) + 1)
        return F.struct(F.get(a, 0).alias("x0"), F.get(a, 1).alias("y0"),
                        F.get(b, 0).alias("x1"), F.get(b, 1).alias("y1"))

    edges = F.transform(idx, edge)
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def step(acc, e):
        cross = e["x0"] * e["y1"] - e["x1"] * e["y0"]
        return F.struct((acc["a2"] + cross).alias("a2"),
                        (acc["cx"] + (e["x0"] + e["x1"]) * cross).alias("cx"),
                        (acc["cy"] + (e["y0"] + e["y1"]) * cross).alias("cy"))

    s = F.aggregate(edges, zero, step)
    xs = F.transform(ring, lambda p: F.get(p, 0))
    ys = F.transform(ring, lambda p: F.get(p, 1))
    mean_x = F.aggregate(xs, F.lit(0.0), lambda a, x: a + x) / n
    mean_y = F.aggregate(ys, F.lit(0.0), lambda a, y: a + y) / n
    big = F.abs(s["a2"]) >= F.lit(min_area2)
    lon = F.when(big, s["cx"] / (F.lit(3.0) * s["a2"])).otherwise(mean_x)
    lat = F.when(big, s["cy"] / (F.lit(3.0) * s["a2"])).otherwise(mean_y)
    return F.when(n > 0, F.struct(lon.alias("lon"), lat.alias("lat")))


def ring_sides(ring: Column) -> Column:
    """The sides of a ring as ``struct(x1, y1, y2, dx, dy)``, NULL for fewer than three vertices.

    Sides wrap from the last vertex to the first (a closed ring adds a
    zero-length side).
    """
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)

    def side(i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, ((i + 1) % n) + 1)
        x1, y1 = F.get(a, 0), F.get(a, 1)
        x2, y2 = F.get(b, 0), F.get(b, 1)
        return F.struct(x1.alias("x1"), y1.alias("y1"), y2.alias("y2"), (x2 - x1).alias("dx"),
                        (y2 - y1).alias("dy"))

    return F.when(n >= 3, F.transform(idx, side))


def ring_edges(ring: Column) -> Column:
    """The sides of a ring that are not horizontal.

    Horizontal sides can never satisfy ``(yi > lat) != (yj > lat)``, so they are
    dropped and ``dy`` is never 0 in the ray-casting division.
    """
    return F.filter(ring_sides(ring), lambda e: e["dy"] != 0)


def ray_cast(edges: Column, lon: Column, lat: Column) -> Column:
    """True when a horizontal ray from the point crosses an odd number of edges.

    An edge counts when ``(yi > lat) != (yj > lat)`` and
    ``lon < (xj - xi) * (lat - yi) / (yj - yi) + xi``.
    """
    def step(acc, e):
        crosses = ((e["y1"] > lat) != (e["y2"] > lat)) & (lon < e["dx"] * (lat - e["y1"]) / e["dy"] + e["x1"])
        return acc != crosses

    return F.aggregate(edges, F.lit(False), step)
