"""Zone dimension and the grid-indexed point-in-polygon join.

Zones come in three nested levels (district, neighbourhood, block).  Every
zone ring is cut into square grid cells; each cell keeps, per level, the
candidate rings that overlap it, sorted by zone id, and only the edges that
can cross a horizontal ray from a point of that cell.  A cell that no side of a
ring touches lies wholly inside it or outside it: outside it is no candidate, and
inside it needs no edges.  A point then joins exactly one index row on its cell
(an equi-join, never a theta join) and its zone is the first candidate that
covers the cell or whose bounding box and ray casting contain the point, which
is the lowest zone id on shared edges.

The index depends only on the zones, not on the facts.  Its size is measured
before it is broadcast; past the limit the join falls back to a shuffle on the
cell key, where adaptive execution splits hot cells.  The fact side is never
grouped, so repeated rows and row order are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.core import col_of
from citylake.functions.geometry import (
    all_rings, largest_ring, outer_rings, ray_cast, ring_bounds, ring_centroid, ring_edges, ring_sides,
)
from citylake.functions.points import make_point
from citylake.session import materialize

LEVELS = ("district", "neighbourhood", "block")
# Default grid cell side in degrees (about 220 m by 150 m in the city): small enough
# for a cell to have few candidates with few edges.
DEFAULT_CELL_SIZE = 0.002
# Most candidates, and edges of each, tested one by one; a loop over an array costs many times as much for each of them.
_FEW_CANDIDATES, _FEW_EDGES = 3, 3
# Largest index broadcast to every task; bigger indexes are shuffle-joined.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes per stored edge and per cell row, for the broadcast size check.
_EDGE_BYTES, _CELL_BYTES = 48, 96
_CELL_OFFSET = 1 << 20


def zone_rings(shapes: DataFrame) -> DataFrame:
    """Zones with a parseable Polygon or MultiPolygon geometry and their rings.

    Adds ``rings`` (outer ring per part), ``bounds`` over every vertex of every
    ring and ``centroid`` of the ring with the most vertices.
    """
    rings = outer_rings("geometry")
    out = shapes.withColumn("rings", rings).where(F.col("rings").isNotNull() & (F.size("rings") > 0))
    return (out.withColumn("bounds", ring_bounds(all_rings("geometry")))
            .withColumn("centroid", ring_centroid(largest_ring(F.col("rings")))))


def cell_id(lon: Column, lat: Column, cell_size: float) -> Column:
    """One long per grid cell of side ``cell_size`` degrees."""
    cx = F.floor(lon / F.lit(cell_size)) + F.lit(_CELL_OFFSET)
    cy = F.floor(lat / F.lit(cell_size)) + F.lit(_CELL_OFFSET)
    return cx * F.lit(1 << 22) + cy


def _candidate_cells(rings: DataFrame, cell_size: float) -> DataFrame:
    """One row per (ring, cell) that the ring overlaps, with the ring's edges cut
    down to those that matter inside the cell, or NULL where it covers the cell."""
    cs = F.lit(cell_size)
    eps = cell_size * 1e-6
    r = (rings.select("level", "zone_id", "district", "parent_district", "part",
                      ring_bounds(F.array("ring")).alias("b"), ring_edges(F.col("ring")).alias("edges"),
                      ring_sides(F.col("ring")).alias("sides"))
         .where(F.col("edges").isNotNull()))
    r = (r.withColumn("cx", F.explode(F.sequence(F.floor(F.col("b.min_lon") / cs),
                                                 F.floor(F.col("b.max_lon") / cs))))
         .withColumn("cy", F.explode(F.sequence(F.floor(F.col("b.min_lat") / cs),
                                                F.floor(F.col("b.max_lat") / cs)))))
    y0 = F.col("cy") * cs - F.lit(eps)
    y1 = (F.col("cy") + 1) * cs + F.lit(eps)
    x0 = F.col("cx") * cs - F.lit(eps)
    x1 = (F.col("cx") + 1) * cs + F.lit(eps)
    touched = F.exists("sides", lambda e: (F.least(e["y1"], e["y2"]) <= y1) & (F.greatest(e["y1"], e["y2"]) >= y0)
                       & (F.least(e["x1"], e["x1"] + e["dx"]) <= x1) & (F.greatest(e["x1"], e["x1"] + e["dx"]) >= x0))
    centre_inside = ray_cast(F.col("edges"), (F.col("cx") + 0.5) * cs, (F.col("cy") + 0.5) * cs)
    r = r.withColumn("touched", touched).where(F.col("touched") | centre_inside)
    # An edge matters for points of the cell if its latitude range meets the
    # cell's band and it does not lie wholly west of the cell.
    kept = F.filter("edges", lambda e: (F.least(e["y1"], e["y2"]) <= y1) & (F.greatest(e["y1"], e["y2"]) >= y0)
                    & (F.greatest(e["x1"], e["x1"] + e["dx"]) >= x0))
    # Every ray from the cell crosses an edge that lies east of it and spans its band.
    always = lambda e: (F.least(e["y1"], e["y2"]) < y0) & (F.greatest(e["y1"], e["y2"]) > y1) & (F.least(e["x1"], e["x1"] + e["dx"]) > x1)
    r = r.withColumn("edges", kept)
    return r.select(
        "level",
        ((F.col("cx") + F.lit(_CELL_OFFSET)) * F.lit(1 << 22) + F.col("cy") + F.lit(_CELL_OFFSET)).alias("cell"),
        F.struct(F.col("zone_id"), F.col("part"), F.col("district"), F.col("parent_district"),
                 F.col("b.min_lon").alias("min_lon"), F.col("b.min_lat").alias("min_lat"),
                 F.col("b.max_lon").alias("max_lon"), F.col("b.max_lat").alias("max_lat"),
                 F.when(F.col("touched"), F.filter("edges", lambda e: ~always(e))).alias("edges"),
                 (F.size(F.filter("edges", always)) % 2 == 1).alias("odd")).alias("cand"))


def _first_containing(cands: str, lon: str, lat: str) -> Column:
    """The first candidate that covers the cell or contains the point.

    Written as SQL text, which Spark reads at once; as columns, its many terms
    would take seconds to put together."""
    def crosses(e: str) -> str:
        return f"(({e}.y1 > {lat}) != ({e}.y2 > {lat}) AND {lon} < {e}.dx * ({lat} - {e}.y1) / {e}.dy + {e}.x1)"

    def holds(c: str) -> str:
        few = f"{c}.odd"
        for i in range(_FEW_EDGES):
            few = f"({few} != CASE WHEN size({c}.edges) > {i} THEN {crosses(f'get({c}.edges, {i})')} ELSE false END)"
        inside = f"CASE WHEN size({c}.edges) <= {_FEW_EDGES} THEN {few} ELSE aggregate({c}.edges, {c}.odd, (odd, e) -> odd != {crosses('e')}) END"
        return (f"({c}.edges IS NULL OR ({lon} >= {c}.min_lon AND {lon} <= {c}.max_lon AND {lat} >= {c}.min_lat AND {lat} <= {c}.max_lat "
                f"AND {inside}))")

    tests = [f"WHEN {c} IS NOT NULL AND {holds(c)} THEN {c}" for c in (f"get({cands}, {i})" for i in range(_FEW_CANDIDATES))]
    return F.expr(f"CASE {' '.join(tests)} WHEN size({cands}) > {_FEW_CANDIDATES} THEN get(filter({cands}, c -> {holds('c')}), 0) END")


@dataclass
class ZoneIndex:
    """Grid index over the rings of some zone levels."""

    index: DataFrame
    levels: tuple[str, ...]
    cell_size: float
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES
    measured_bytes: int | None = None

    @classmethod
    def build(cls, zones: DataFrame, levels: tuple[str, ...] = LEVELS,
              cell_size: float = DEFAULT_CELL_SIZE,
              broadcast_limit: int = DEFAULT_BROADCAST_BYTES) -> "ZoneIndex":
        """Index the rings of ``zones`` (output of :func:`zone_rings`, with an
        optional ``parent_district`` column) for the given levels."""
        if "parent_district" not in zones.columns:
            zones = zones.withColumn("parent_district", F.lit(None).cast("int"))
        rings = (zones.where(F.col("level").isin(*levels))
                 .select("level", "zone_id", "district", "parent_district",
                         F.posexplode("rings").alias("part", "ring")))
        cells = _candidate_cells(rings, cell_size)
        grouped = cells.groupBy("cell").pivot("level", list(levels)).agg(
            F.array_sort(F.collect_list("cand")).alias("c"))
        index = grouped.select("cell", *[F.col(lv).alias(f"{lv}_cands") for lv in levels])
        return cls(index=index, levels=tuple(levels), cell_size=cell_size, broadcast_limit=broadcast_limit)

    def estimated_bytes(self) -> int:
        """Size of the index, measured once with one small aggregate over it."""
        if self.measured_bytes is not None:
            return self.measured_bytes
        edge_count = F.lit(0)
        for lv in self.levels:
            edge_count = edge_count + F.coalesce(
                F.aggregate(F.col(f"{lv}_cands"), F.lit(0), lambda a, c: a + F.coalesce(F.size(c["edges"]), F.lit(0))), F.lit(0))
        row = self.index.agg(F.count("*").alias("cells"), F.sum(edge_count).alias("edges")).first()
        self.measured_bytes = int(row["cells"] or 0) * _CELL_BYTES + int(row["edges"] or 0) * _EDGE_BYTES
        return self.measured_bytes

    def materialized(self) -> "ZoneIndex":
        """The same index written once to the shared checkpoint folder."""
        return ZoneIndex(index=materialize(self.index), levels=self.levels, cell_size=self.cell_size,
                         broadcast_limit=self.broadcast_limit)

    def joinable(self) -> DataFrame:
        """The index, broadcast when its measured size is under the limit."""
        if self.estimated_bytes() <= self.broadcast_limit:
            return F.broadcast(self.index)
        return self.index

    def assign(self, df: DataFrame, point: Column | str, levels: tuple[str, ...] | None = None,
               prefix: str = "zone_") -> DataFrame:
        """Left-join each row of ``df`` to its containing zone per level.

        Adds ``<prefix><level>`` as ``struct(zone_id, part, district,
        parent_district, ...)`` or NULL; every input row stays, repeats included.
        """
        levels = tuple(levels or self.levels)
        p = col_of(point)
        tmp = "__pt"
        with_cell = (df.withColumn(tmp, p)
                     .withColumn("__cell", cell_id(F.col(tmp)["lon"], F.col(tmp)["lat"], self.cell_size)))
        idx = self.joinable().select(F.col("cell").alias("__cell"), *[f"{lv}_cands" for lv in levels])
        joined = with_cell.join(idx, on="__cell", how="left")
        for lv in levels:
            joined = joined.withColumn(f"{prefix}{lv}", _first_containing(f"{lv}_cands", f"{tmp}.lon", f"{tmp}.lat"))
        return joined.drop(tmp, "__cell", *[f"{lv}_cands" for lv in levels])


def link_blocks_to_neighbourhoods(zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE,
                                  blocks: DataFrame | None = None) -> DataFrame:
    """Parent neighbourhood of each block: the one containing its published
    centre when both fields are valid, else its centroid.

    Returns ``(zone_id, parent_id, parent_district, via)`` for every block of
    ``blocks`` (``zone_id``, ``centre``, ``centroid``), by default those with a
    geometry.
    """
    hood_index = ZoneIndex.build(zones, levels=("neighbourhood",), cell_size=cell_size)
    blocks = zones.where(F.col("level") == "block") if blocks is None else blocks
    centre = make_point(F.col("centre")["lat"], F.col("centre")["lon"])
    blocks = (blocks.withColumn("via", F.when(centre.isNotNull(), F.lit("centre")).otherwise(F.lit("centroid")))
              .withColumn("test_point", F.coalesce(centre, F.col("centroid"))))
    linked = hood_index.assign(blocks.select("zone_id", "via", "test_point"), "test_point",
                               levels=("neighbourhood",), prefix="p_")
    return linked.select("zone_id", F.col("p_neighbourhood")["zone_id"].alias("parent_id"),
                         F.col("p_neighbourhood")["parent_district"].alias("parent_district"), "via")


def zone_model(shapes: DataFrame, cell_size: float = DEFAULT_CELL_SIZE,
               persist: bool = False) -> tuple[DataFrame, ZoneIndex]:
    """The located zones (with parents) and a three-level index over them.

    Neighbourhoods carry their given district as ``parent_district``; blocks
    carry the district of the neighbourhood that contains them.
    """
    zones = zone_rings(shapes)
    zones = zones.withColumn(
        "parent_district",
        F.when(F.col("level") == "neighbourhood",
               F.coalesce(F.trim(F.col("parent_id")).try_cast("int"), F.col("district"))))
    links = link_blocks_to_neighbourhoods(zones, cell_size)
    links = links.select("zone_id", F.col("parent_id").alias("block_parent"),
                         F.col("parent_district").alias("block_parent_district"), "via")
    zones = (zones.join(links.withColumn("level", F.lit("block")), on=["level", "zone_id"], how="left")
             .withColumn("parent_id", F.when(F.col("level") == "block", F.col("block_parent"))
                         .when(F.col("level") == "neighbourhood", F.col("parent_id")))
             .withColumn("parent_district", F.when(F.col("level") == "block", F.col("block_parent_district"))
                         .otherwise(F.col("parent_district")))
             .drop("block_parent", "block_parent_district"))
    if persist:
        zones = materialize(zones)
        return zones, ZoneIndex.build(zones, cell_size=cell_size).materialized()
    return zones, ZoneIndex.build(zones, cell_size=cell_size)
