"""Zone jobs: the zone dimension and assigning rows to zones.

All of them use the grid index of :mod:`citylake.operators.zones`: a point
joins the one index row of its grid cell (an equi-join on a long key), then
ray casting picks the lowest containing zone id.  Fact rows are never grouped
or shuffled for this; the index is broadcast when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.core import SQL_DISTRICT_FROM_CODE, SQL_NUM, district_from_code, parse_district, sql_round
from citylake.functions.geometry import all_rings, largest_ring, outer_rings, ring_bounds, ring_centroid
from citylake.functions.points import point_from_latlon
from citylake.operators.zones import link_blocks_to_neighbourhoods, zone_rings
from citylake.plans.common import load, zones_of
from citylake.plans.gold import feed_state
from citylake.session import fresh_dir
from citylake.streaming.envelopes import state_records


def spatial_join(spark: SparkSession, base_dir: str, level: str = "block") -> DataFrame:
    """Each flow-count row with the lowest block containing its point (a left
    join: every row stays, repeats included)."""
    _, index = zones_of(spark, base_dir)
    flows = load(spark, base_dir, "flow_counts").select(
        "id_site", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"),
        point_from_latlon("latitude", "longitude").alias("__p"))
    z = index.assign(flows, "__p", levels=(level,), prefix="z_")
    return z.select("id_site", "lon", "lat", F.col(f"z_{level}")["zone_id"].alias("zone_id"))


def enrich_zones(df, index, point, district=None):
    """Fill the district, neighbourhood and block of located rows.

    District priority: the given column (kept when not NULL), the containing
    district polygon, the containing neighbourhood's district, then the
    district of the block's parent neighbourhood.
    """
    z = index.assign(df, point, prefix="__z_")
    given = F.col(district) if district else F.lit(None).cast("int")
    return (z.withColumn("district", F.coalesce(given, F.col("__z_district")["district"],
                                                F.col("__z_neighbourhood")["parent_district"],
                                                F.col("__z_block")["parent_district"]))
            .withColumn("neighbourhood_id", F.col("__z_neighbourhood")["zone_id"])
            .withColumn("block_id", F.col("__z_block")["zone_id"])
            .drop("__z_district", "__z_neighbourhood", "__z_block"))


def enrich_admin_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenities with missing district, neighbourhood and block filled in."""
    _, index = zones_of(spark, base_dir)
    a = load(spark, base_dir, "amenities").select(
        "record_id", parse_district("arrondissement").alias("parsed"),
        point_from_latlon("latitude", "longitude").alias("__p"))
    out = enrich_zones(a, index, "__p", "parsed")
    return out.select("record_id", "district", "neighbourhood_id", "block_id")


ANOMALY_SCHEMA = "struct<object_id:string,arrondissement:string,geo_point_2d:struct<lon:string,lat:string>>"


def resolve_zone_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """District zone of each current street report: its stored code when the
    dimension knows that district, else the district containing its point;
    reports with neither are dropped."""
    zones, index = zones_of(spark, base_dir)
    known = (load(spark, base_dir, "zone_shapes").where(F.col("level") == "district")
             .select(F.col("zone_id").alias("stored")).distinct())
    rec = state_records(feed_state(spark, base_dir), "anomalies").withColumn(
        "r", F.from_json("record_json", ANOMALY_SCHEMA))
    rows = rec.select(F.coalesce(F.col("r.object_id"), F.col("state_key")).alias("object_id"),
                      district_from_code(F.col("r.arrondissement")).cast("string").alias("stored"),
                      point_from_latlon(F.col("r.geo_point_2d.lat"), F.col("r.geo_point_2d.lon")).alias("__p"))
    rows = rows.join(F.broadcast(known.withColumn("__known", F.lit(True))), "stored", "left")
    located = index.assign(rows, "__p", levels=("district",), prefix="z_")
    stored_ok = F.coalesce(F.col("__known"), F.lit(False))
    zone_id = F.when(stored_ok, F.col("stored")).otherwise(F.col("z_district")["zone_id"])
    method = F.when(stored_ok, F.lit("stored")).otherwise(F.lit("located"))
    return located.select("object_id", zone_id.alias("zone_id"), method.alias("method")).where(
        F.col("zone_id").isNotNull())


def link_zone_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent neighbourhood of each block with a geometry."""
    zones = zone_rings(load(spark, base_dir, "zone_shapes"))
    return link_blocks_to_neighbourhoods(zones).select("zone_id", "parent_id", "via")


DIMENSION_COLUMNS = ["level", "zone_id", "name", "district", "parent_id", "centroid_lon", "centroid_lat",
                     "min_lon", "min_lat", "max_lon", "max_lat"]


def zone_dimension(shapes: DataFrame) -> DataFrame:
    """The three-level zone dimension from boundary features.

    Features without an id, a name or a geometry are dropped.  Centroid of
    the largest outer ring, bounds over every vertex; neighbourhoods keep
    their given district as parent, blocks get the neighbourhood containing
    their published centre (else centroid), districts have none.
    """
    def filled(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")

    kept = shapes.where(filled("zone_id") & filled("name") & filled("geometry"))
    rings = outer_rings("geometry")
    z = kept.withColumn("rings", rings).withColumn("bounds", ring_bounds(all_rings("geometry"))).withColumn(
        "centroid", F.when(F.size("rings") > 0, ring_centroid(largest_ring(F.col("rings")))))
    links = link_blocks_to_neighbourhoods(zone_rings(kept)).select(
        "zone_id", F.col("parent_id").alias("__block_parent"), F.lit("block").alias("level"))
    z = z.join(links, ["level", "zone_id"], "left")
    parent = (F.when(F.col("level") == "neighbourhood", F.col("parent_id"))
              .when(F.col("level") == "block", F.col("__block_parent")))
    return z.select("level", "zone_id", "name", "district", parent.alias("parent_id"),
                    F.col("centroid")["lon"].alias("centroid_lon"), F.col("centroid")["lat"].alias("centroid_lat"),
                    F.col("bounds")["min_lon"].alias("min_lon"), F.col("bounds")["min_lat"].alias("min_lat"),
                    F.col("bounds")["max_lon"].alias("max_lon"), F.col("bounds")["max_lat"].alias("max_lat"))


def upsert_dimension(spark: SparkSession, new: DataFrame, table_dir: str, keys: list[str]) -> DataFrame:
    """Write ``new`` merged into the latest version under ``table_dir``: the
    old rows whose key is not in ``new``, plus all of ``new``.  Each call
    writes a fresh version folder, so a reader never sees a half-written table."""
    from citylake.plans.lake import latest_version, write_version
    current = latest_version(spark, table_dir)
    merged = new if current is None else current.join(new.select(*keys), keys, "left_anti").unionByName(new)
    return write_version(merged, table_dir)


def zone_dimension_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the zone dimension and upsert it into a dimension table."""
    dim = zone_dimension(load(spark, base_dir, "zone_shapes"))
    return upsert_dimension(spark, dim, fresh_dir(spark, "zone-dimension"), ["level", "zone_id"])


# Reference SQL (DuckDB) --------------------------------------------------------------
#
# Brute force, independent of the grid index: every outer ring of every zone of
# a level, a bounding-box range join, and ray casting with the same crossing test
# (an edge counts when (yi > lat) != (yj > lat) and lon < (xj - xi) * (lat - yi)
# / (yj - yi) + xi); the lowest containing zone id wins.

def zone_rings_sql(level: str) -> str:
    """Outer rings ``(zone_id, ring, x0, x1, y0, y1)`` of the zones of a level."""
    return f"""
SELECT zone_id, ring, list_min(list_transform(ring, lambda v: v[1])) AS x0,
       list_max(list_transform(ring, lambda v: v[1])) AS x1, list_min(list_transform(ring, lambda v: v[2])) AS y0,
       list_max(list_transform(ring, lambda v: v[2])) AS y1
FROM (SELECT zone_id, unnest(CASE json_extract_string(geometry, '$.type')
        WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE[][])]
        WHEN 'MultiPolygon' THEN list_transform(CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]),
                                                lambda q: q[1]) END) AS ring
      FROM zone_shapes WHERE level = '{level}' AND json_valid(geometry))
WHERE len(ring) >= 3"""


RAY_INSIDE_SQL = ("len(list_filter(range(1, len(ring) + 1), lambda i: ((ring[i][2] > {lat}) != "
                  "(ring[(i % len(ring)) + 1][2] > {lat})) AND ({lon} < (ring[(i % len(ring)) + 1][1] - ring[i][1]) "
                  "* ({lat} - ring[i][2]) / (ring[(i % len(ring)) + 1][2] - ring[i][2]) + ring[i][1]))) % 2 = 1")
VALID_POINT_SQL = ("coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} <> 0 OR {lon} <> 0), false)")


def containing_zone_sql(points: str, level: str, lon: str = "lon", lat: str = "lat") -> str:
    """``(rid, zone_id)``: the lowest zone of ``level`` containing each point of
    ``points`` (a query with columns rid, lon, lat)."""
    return f"""
SELECT p.rid, min(z.zone_id) AS zone_id
FROM ({points}) p JOIN ({zone_rings_sql(level)}) z
  ON {VALID_POINT_SQL.format(lat=f"p.{lat}", lon=f"p.{lon}")}
 AND p.{lon} BETWEEN z.x0 AND z.x1 AND p.{lat} BETWEEN z.y0 AND z.y1
WHERE {RAY_INSIDE_SQL.format(lat=f"p.{lat}", lon=f"p.{lon}")}
GROUP BY p.rid"""


_FLOW_POINTS = "SELECT row_number() OVER () AS rid, * , longitude AS lon, latitude AS lat FROM flow_counts"

SPATIAL_JOIN_SQL = f"""
WITH p AS ({_FLOW_POINTS}), h AS ({containing_zone_sql("SELECT rid, lon, lat FROM p", "block")})
SELECT p.id_site, p.lon, p.lat, h.zone_id FROM p LEFT JOIN h ON p.rid = h.rid
"""

_TREE_POINTS = ("SELECT row_number() OVER () AS rid, longitude AS lon, latitude AS lat FROM amenities "
                "WHERE dataset_id = 'arbres'")
COUNT_BY_ZONE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{lv}' AS level, zone_id, count(*) AS n FROM ({containing_zone_sql(_TREE_POINTS, lv)}) GROUP BY zone_id"
    for lv in ("district", "neighbourhood", "block"))


TOP_BOTTOM_BLOCKS_SQL = f"""
WITH c AS (SELECT zone_id, count(*) AS value FROM ({containing_zone_sql(_TREE_POINTS, "block")}) GROUP BY zone_id)
SELECT * FROM (SELECT 'top' AS list, CAST(row_number() OVER (ORDER BY value DESC, zone_id) AS INTEGER) AS rank,
                      zone_id, value FROM c) WHERE rank <= 5
UNION ALL
SELECT * FROM (SELECT 'bottom' AS list, CAST(row_number() OVER (ORDER BY value ASC, zone_id) AS INTEGER) AS rank,
                      zone_id, value FROM c) WHERE rank <= 5
"""

_SALES = "SELECT row_number() OVER () AS rid, *, longitude AS lon, latitude AS lat FROM mutations"
_SALES_POINTS = "SELECT rid, lon, lat FROM p"
SILVER_SALES_SQL = f"""
WITH p AS ({_SALES}),
d AS (SELECT h.rid, z.district FROM ({containing_zone_sql(_SALES_POINTS, "district")}) h
      JOIN (SELECT zone_id, district FROM zone_shapes WHERE level = 'district') z ON z.zone_id = h.zone_id),
n AS ({containing_zone_sql(_SALES_POINTS, "neighbourhood")}),
b AS ({containing_zone_sql(_SALES_POINTS, "block")})
SELECT p.id_mutation, CAST(year(try_strptime(p.date_mutation, '%Y-%m-%d')) AS INTEGER) AS year,
       coalesce({SQL_DISTRICT_FROM_CODE.format(c="p.code_commune")}, d.district) AS district,
       n.zone_id AS neighbourhood_id, b.zone_id AS block_id,
       CASE WHEN {SQL_NUM.format(c="p.surface_reelle_bati")} > 0 AND {SQL_NUM.format(c="p.valeur_fonciere")} IS NOT NULL
            THEN p.valeur_fonciere / p.surface_reelle_bati END AS price_m2,
       p.type_local, p.nature_mutation, p.surface_reelle_bati, p.valeur_fonciere
FROM p LEFT JOIN d ON d.rid = p.rid LEFT JOIN n ON n.rid = p.rid LEFT JOIN b ON b.rid = p.rid
"""

FINE_MEDIAN_PRICE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, {SQL_DISTRICT_FROM_CODE.format(c="code_commune")} AS district,
                  CAST(source_year AS INTEGER) AS year, longitude AS lon, latitude AS lat,
                  valeur_fonciere / surface_reelle_bati AS price
           FROM mutations WHERE nature_mutation = 'Vente' AND type_local = 'Appartement'
             AND {SQL_NUM.format(c="surface_reelle_bati")} > 0 AND {SQL_NUM.format(c="valeur_fonciere")} IS NOT NULL),
f AS (SELECT * FROM p WHERE price BETWEEN 500 AND 50000),
own AS (SELECT h.zone_id, f.year, median(f.price) AS own
        FROM f JOIN ({containing_zone_sql("SELECT rid, lon, lat FROM f", "neighbourhood")}) h ON h.rid = f.rid
        GROUP BY h.zone_id, f.year),
dist AS (SELECT district, year, median(price) AS dp FROM f WHERE district IS NOT NULL GROUP BY district, year),
hoods AS (SELECT zone_id, TRY_CAST(trim(parent_id) AS INTEGER) AS district FROM zone_shapes
          WHERE level = 'neighbourhood')
SELECT hoods.zone_id, dist.year, {sql_round("coalesce(own.own, dist.dp)", 2)} AS price,
       CASE WHEN own.own IS NOT NULL THEN 'own' ELSE 'district' END AS source
FROM hoods JOIN dist ON dist.district = hoods.district
LEFT JOIN own ON own.zone_id = hoods.zone_id AND own.year = dist.year
"""


def _link_sql() -> str:
    from citylake.plans.columns import POLYGON_CENTROIDS_SQL
    centre_ok = VALID_POINT_SQL.format(lat="z.centre.lat", lon="z.centre.lon")
    return f"""
WITH c AS ({POLYGON_CENTROIDS_SQL}),
p AS (SELECT row_number() OVER () AS rid, z.zone_id,
             CASE WHEN {centre_ok} THEN 'centre' ELSE 'centroid' END AS via,
             CASE WHEN {centre_ok} THEN z.centre.lon ELSE c.lon END AS lon,
             CASE WHEN {centre_ok} THEN z.centre.lat ELSE c.lat END AS lat
      FROM zone_shapes z JOIN c ON c.zone_key = z.zone_key WHERE z.level = 'block'),
h AS ({containing_zone_sql("SELECT rid, lon, lat FROM p", "neighbourhood")})
SELECT p.zone_id, h.zone_id AS parent_id, p.via FROM p LEFT JOIN h ON h.rid = p.rid
"""


LINK_ZONE_HIERARCHY_SQL = _link_sql()


def _enrich_sql() -> str:
    from citylake.functions.core import SQL_PARSE_DISTRICT
    pts = "SELECT rid, lon, lat FROM p"
    return f"""
WITH p AS (SELECT row_number() OVER () AS rid, record_id, {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS parsed,
                  longitude AS lon, latitude AS lat FROM amenities),
pd AS ({containing_zone_sql(pts, "district")}),
pn AS ({containing_zone_sql(pts, "neighbourhood")}),
pb AS ({containing_zone_sql(pts, "block")}),
dz AS (SELECT zone_id, district FROM zone_shapes WHERE level = 'district'),
hoods AS (SELECT zone_id, coalesce(TRY_CAST(trim(parent_id) AS INTEGER), district) AS pdist FROM zone_shapes
          WHERE level = 'neighbourhood'),
links AS ({LINK_ZONE_HIERARCHY_SQL})
SELECT p.record_id, coalesce(p.parsed, dz.district, hn.pdist, hb.pdist) AS district, pn.zone_id AS neighbourhood_id,
       pb.zone_id AS block_id
FROM p LEFT JOIN pd ON pd.rid = p.rid LEFT JOIN dz ON dz.zone_id = pd.zone_id
LEFT JOIN pn ON pn.rid = p.rid LEFT JOIN hoods hn ON hn.zone_id = pn.zone_id
LEFT JOIN pb ON pb.rid = p.rid LEFT JOIN links l ON l.zone_id = pb.zone_id LEFT JOIN hoods hb ON hb.zone_id = l.parent_id
"""


ENRICH_ADMIN_AREAS_SQL = _enrich_sql()


def _silver_amenities_sql() -> str:
    from citylake.plans.columns import RESOLVE_LOCATION_SQL
    pts = "SELECT rid, lon, lat FROM p"
    in_box = ("coalesce(lon BETWEEN 2.22 AND 2.47 AND lat BETWEEN 48.81 AND 48.91 "
              "AND NOT (lon = 0 AND lat = 0), false)")
    return f"""
WITH r AS ({RESOLVE_LOCATION_SQL}),
p AS (SELECT row_number() OVER () AS rid, a.dataset_id, a.label, r.record_id, r.lon, r.lat, r.district AS parsed
      FROM r JOIN (SELECT DISTINCT record_id, dataset_id, label FROM amenities) a ON a.record_id = r.record_id),
pd AS ({containing_zone_sql(pts, "district")}),
pn AS ({containing_zone_sql(pts, "neighbourhood")}),
pb AS ({containing_zone_sql(pts, "block")}),
dz AS (SELECT zone_id, district FROM zone_shapes WHERE level = 'district'),
b AS (SELECT p.*, coalesce(p.parsed, dz.district) AS district, pn.zone_id AS neighbourhood_id,
             pb.zone_id AS block_id
      FROM p LEFT JOIN pd ON pd.rid = p.rid LEFT JOIN dz ON dz.zone_id = pd.zone_id
      LEFT JOIN pn ON pn.rid = p.rid LEFT JOIN pb ON pb.rid = p.rid),
c AS (SELECT *, coalesce(district BETWEEN 1 AND 20, false) AS r1, {in_box} AS r2 FROM b),
f AS (SELECT dataset_id, bool_or(r1) AS a1, bool_or(r2) AS a2 FROM c GROUP BY dataset_id)
SELECT record_id, c.dataset_id, lon, lat, district, neighbourhood_id, block_id, label
FROM c JOIN f ON f.dataset_id = c.dataset_id
WHERE (a1 AND r1) OR (NOT a1 AND a2 AND r2) OR (NOT a1 AND NOT a2)
"""


SILVER_AMENITIES_SQL = _silver_amenities_sql()


def _silver_buildings_sql() -> str:
    from citylake.functions.projection import lambert93_sql
    lon, lat = lambert93_sql("imb_x", "imb_y")
    pts = "SELECT rid, lon, lat FROM p"
    addr = ("CASE WHEN regexp_full_match(substr(addr_code, 1, 5), '75[01][0-9]{{2}}') "
            "AND CAST(substr(addr_code, 4, 2) AS INTEGER) BETWEEN 1 AND 20 "
            "THEN CAST(substr(addr_code, 4, 2) AS INTEGER) END")
    return f"""
WITH p AS (SELECT row_number() OVER () AS rid, imb_id, {lon} AS lon, {lat} AS lat,
                  coalesce({addr.format()}, {SQL_DISTRICT_FROM_CODE.format(c="imb_code_insee")}) AS district
           FROM buildings),
pn AS ({containing_zone_sql(pts, "neighbourhood")}),
pb AS ({containing_zone_sql(pts, "block")})
SELECT p.imb_id, p.lon, p.lat, p.district, pn.zone_id AS neighbourhood_id, pb.zone_id AS block_id,
       'Déployé' AS status
FROM p LEFT JOIN pn ON pn.rid = p.rid LEFT JOIN pb ON pb.rid = p.rid
"""


SILVER_BUILDINGS_SQL = _silver_buildings_sql()


def _silver_green_sql() -> str:
    from citylake.functions.points import wkb_point_sql
    lon, lat = wkb_point_sql("geo_point_2d")
    pts = "SELECT rid, lon, lat FROM p"
    passthrough = ("ouvert_24h, proportion_vegetation_haute, p_vegetation_h, horaires_lundi, horaires_mardi, "
                   "horaires_mercredi, horaires_jeudi, horaires_vendredi, horaires_samedi, horaires_dimanche")
    in_box = ("coalesce(lon BETWEEN 2.22 AND 2.47 AND lat BETWEEN 48.81 AND 48.91 "
              "AND NOT (lon = 0 AND lat = 0), false)")
    return f"""
WITH p AS (SELECT row_number() OVER () AS rid, identifiant, nom, {lon} AS lon, {lat} AS lat,
                  {SQL_DISTRICT_FROM_CODE.format(c="arrondissement")} AS code_district, {passthrough}
           FROM green_spaces),
pd AS ({containing_zone_sql(pts, "district")}),
pn AS ({containing_zone_sql(pts, "neighbourhood")}),
pb AS ({containing_zone_sql(pts, "block")}),
dz AS (SELECT zone_id, district FROM zone_shapes WHERE level = 'district'),
b AS (SELECT p.*, coalesce(p.code_district, dz.district) AS district, pn.zone_id AS neighbourhood_id,
             pb.zone_id AS block_id
      FROM p LEFT JOIN pd ON pd.rid = p.rid LEFT JOIN dz ON dz.zone_id = pd.zone_id
      LEFT JOIN pn ON pn.rid = p.rid LEFT JOIN pb ON pb.rid = p.rid),
c AS (SELECT *, coalesce(district BETWEEN 1 AND 20, false) AS r1, {in_box} AS r2 FROM b),
f AS (SELECT bool_or(r1) AS a1, bool_or(r2) AS a2 FROM c)
SELECT identifiant, nom, lon, lat, district, neighbourhood_id, block_id, {passthrough}
FROM c, f WHERE (a1 AND r1) OR (NOT a1 AND a2 AND r2) OR (NOT a1 AND NOT a2)
"""


SILVER_GREEN_SPACES_SQL = _silver_green_sql()
