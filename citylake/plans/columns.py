"""Column jobs: each parsing, locating or projecting rule applied to a whole table.

These expose the column expressions of :mod:`citylake.functions` as jobs that
read one raw table of a data folder and return one row per input row (or per
distinct value), so every rule can be checked on the real data.  All of them
are narrow (map-only) plans except :func:`classify_modes`, which groups the
distinct mode labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from citylake.functions.core import (
    SQL_NUM, SQL_PARSE_DISTRICT, district_from_address, is_truthy, loose_float, parse_district,
)
from citylake.functions.geometry import all_rings, largest_ring, outer_rings, ring_bounds, ring_centroid
from citylake.functions.labels import DAY_COLUMNS, mode_flags, repair_mojibake, weekly_hours
from citylake.functions.points import (
    district_column, first_point, location_candidates, point_from_json_array, point_from_latlon,
    point_from_text, point_from_wkb_hex,
)
from citylake.functions.projection import lambert93_to_wgs84
from citylake.operators.filters import conform_schema, filter_region_cascade, filter_to_city, in_box
from citylake.plans.common import load


def _lonlat(point) -> list:
    return [point["lon"].alias("lon"), point["lat"].alias("lat")]


def normalize_district_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """District 1..20 parsed from each amenity's loose ``arrondissement`` text."""
    a = load(spark, base_dir, "amenities")
    return a.select("record_id", "arrondissement", parse_district("arrondissement").alias("district"))


def decode_wkb_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longitude and latitude of each green space's hex WKB point."""
    g = load(spark, base_dir, "green_spaces")
    p = point_from_wkb_hex("geo_point_2d")
    return g.select("identifiant", *_lonlat(p))


def points_from_latlon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validated point of each flow-count row."""
    f = load(spark, base_dir, "flow_counts")
    return f.select("id_site", *_lonlat(point_from_latlon("latitude", "longitude")))


def points_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The point of each amenity's ``"lat, lon"`` text."""
    a = load(spark, base_dir, "amenities")
    return a.select("record_id", *_lonlat(point_from_text("coordonnees_geo")))


def points_from_json_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first valid address point of each amenity's ``locations`` array."""
    a = load(spark, base_dir, "amenities")
    return a.select("record_id", *_lonlat(point_from_json_array("locations")))


def resolve_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first valid point among the amenity location forms, the form it
    came from, and the district of the first district column present."""
    a = load(spark, base_dir, "amenities")
    point, source = first_point(location_candidates(a))
    code = district_column(a)
    district = parse_district(code) if code else F.lit(None).cast("int")
    return a.select("record_id", *_lonlat(point), source.alias("source"), district.alias("district"))


def reproject_lambert93(spark: SparkSession, base_dir: str) -> DataFrame:
    """WGS84 longitude and latitude of each building's Lambert-93 metres."""
    b = load(spark, base_dir, "buildings")
    return b.select("imb_id", *_lonlat(lambert93_to_wgs84("imb_x", "imb_y")))


def polygon_outer_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per polygon part of each zone with its outer ring."""
    z = load(spark, base_dir, "zone_shapes")
    parts = z.select("zone_key", F.posexplode(outer_rings("geometry")).alias("part", "ring"))
    return parts.select("zone_key", "part", F.size("ring").alias("n_vertices"), "ring")


def polygon_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid of each zone's largest outer ring."""
    z = load(spark, base_dir, "zone_shapes").withColumn("rings", outer_rings("geometry"))
    c = ring_centroid(largest_ring(F.col("rings")))
    return (z.where(F.col("rings").isNotNull() & (F.size("rings") > 0))
            .select("zone_key", c.alias("c")).select("zone_key", "c.lon", "c.lat"))


def polygon_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of each zone over every vertex of every ring."""
    z = load(spark, base_dir, "zone_shapes").withColumn("rings", all_rings("geometry"))
    return (z.where(F.col("rings").isNotNull() & (F.size("rings") > 0))
            .select("zone_key", ring_bounds(F.col("rings")).alias("b"))
            .select("zone_key", "b.min_lon", "b.min_lat", "b.max_lon", "b.max_lat"))


def weekly_opening_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly opening hours of each green space from its seven day columns."""
    g = load(spark, base_dir, "green_spaces")
    return g.select("identifiant", weekly_hours().alias("weekly_hours"))


def classify_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five mode flags per distinct mode label of the flow counts.

    Labels are few, so the grouping is a partial aggregate that leaves a
    handful of rows per partition before the shuffle.
    """
    f = load(spark, base_dir, "flow_counts")
    flags = mode_flags("mode", "voie")
    return f.groupBy("mode").agg(
        F.bool_or(flags["heavy"]).alias("heavy"), F.bool_or(flags["cycle"]).alias("cycle"),
        F.bool_or(flags["bus"]).alias("bus"), F.bool_or(flags["motorised"]).alias("motorised"),
        F.bool_or(flags["cycle_lane"]).alias("cycle_lane"))


def coerce_loose_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loose booleans and numbers of the bus stops and rail stations."""
    bus = load(spark, base_dir, "bus_stops").select(
        F.lit("bus_stops").alias("table"), F.col("arrid").alias("id"),
        is_truthy("arraccessibility").alias("accessible"),
        F.lit(None).cast("boolean").alias("metro_flag"), F.lit(None).cast("double").alias("metro_value"))
    rail = load(spark, base_dir, "rail_stations").select(
        F.lit("rail_stations").alias("table"), F.col("identifiant").alias("id"),
        F.lit(None).cast("boolean").alias("accessible"),
        is_truthy("termetro").alias("metro_flag"), loose_float("termetro", 0.0).alias("metro_value"))
    return bus.unionByName(rail)


# Fields searched, in order, for "Paris N" when the district field is not a number.
ADDRESS_FIELDS = ["arrondissement", "label", "ville", "code_postal", "coordonnees_geo"]


def district_from_address_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """District of each amenity from its number field, else its address text."""
    a = load(spark, base_dir, "amenities")
    fields = [c for c in ADDRESS_FIELDS if c in a.columns]
    return a.select("record_id", district_from_address("arrondissement", fields).alias("district"))


def repair_text_columns(df: DataFrame) -> DataFrame:
    """Every string column with its mojibake undone; other columns unchanged."""
    return df.select(*[repair_mojibake(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def repair_mojibake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The amenities table with every text column repaired."""
    return repair_text_columns(load(spark, base_dir, "amenities"))


# Target columns of the station layout and the source names each may come from.
STATION_ALIASES = {"station_id": ["identifiant", "id", "code"], "name": ["nom", "nom_gare", "libelle"],
                   "line": ["ligne", "indice_lig"], "mode": ["mode_transport", "mode"]}
STATION_KEEP = ["station_id", "name", "line", "mode", "latitude", "longitude", "missing_col"]


def conform_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rail stations renamed and cut to the station layout."""
    return conform_schema(load(spark, base_dir, "rail_stations"), STATION_ALIASES, STATION_KEEP)


def filter_to_city_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenities kept by the per-dataset city cascade, with the rule used."""
    a = load(spark, base_dir, "amenities").withColumn("district", parse_district("arrondissement"))
    kept = filter_to_city(a, "district", point_from_latlon("latitude", "longitude"), group_cols=["dataset_id"])
    return kept.select("record_id", "dataset_id", "district", "rule")


def filter_region_cascade_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus stops kept by the region-to-city cascade, with the rule used."""
    stops = load(spark, base_dir, "bus_stops")
    point = point_from_latlon(F.col("arrgeopoint")["lat"], F.col("arrgeopoint")["lon"])
    rules = [F.trim(F.col("arrpostalregion")).startswith("75"),
             F.lower(F.trim(F.col("arrtown"))).contains("paris"),
             in_box(point)]
    return filter_region_cascade(stops, rules).select("arrid", "arrname", "rule")



def scan_sdmx_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """District median-income rows of the all-text statistical export."""
    from citylake.sources.readers import SDMX_COLUMNS, sdmx_district_rows
    return sdmx_district_rows(load(spark, base_dir, "incomes")).select(*SDMX_COLUMNS)


# Reference SQL (DuckDB) --------------------------------------------------------------

NORMALIZE_DISTRICT_CODES_SQL = f"""
SELECT record_id, arrondissement, {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district FROM amenities
"""

_LAT, _LON = SQL_NUM.format(c="latitude"), SQL_NUM.format(c="longitude")
POINTS_FROM_LATLON_SQL = f"""
SELECT id_site,
  CASE WHEN ok THEN lon END AS lon, CASE WHEN ok THEN lat END AS lat
FROM (SELECT id_site, {_LAT} AS lat, {_LON} AS lon,
             coalesce({_LAT} IS NOT NULL AND {_LON} IS NOT NULL AND NOT ({_LAT} = 0 AND {_LON} = 0)
                      AND abs({_LAT}) <= 90 AND abs({_LON}) <= 180, false) AS ok
      FROM flow_counts)
"""

SCAN_SDMX_FILTERED_SQL = """
SELECT GEO, GEO_OBJECT, FILOSOFI_MEASURE, TIME_PERIOD, OBS_VALUE FROM incomes
WHERE GEO_OBJECT = 'ARM' AND FILOSOFI_MEASURE = 'MED_SL' AND length(GEO) = 5 AND GEO >= '75101' AND GEO <= '75120'
"""

CONFORM_SCHEMA_SQL = """
SELECT identifiant AS station_id, nom AS name, ligne AS line, mode_transport AS mode, latitude, longitude
FROM rail_stations
"""

_TRUTHY = "coalesce(lower(trim({c})) IN ('1', 'true', 't', 'yes', 'oui', 'vrai'), false)"
COERCE_LOOSE_VALUES_SQL = f"""
SELECT 'bus_stops' AS "table", arrid AS id, {_TRUTHY.format(c="arraccessibility")} AS accessible,
       CAST(NULL AS BOOLEAN) AS metro_flag, CAST(NULL AS DOUBLE) AS metro_value FROM bus_stops
UNION ALL
SELECT 'rail_stations', identifiant, CAST(NULL AS BOOLEAN), {_TRUTHY.format(c="termetro")},
       coalesce(CASE WHEN isnan(TRY_CAST(trim(termetro) AS DOUBLE)) THEN NULL
                     ELSE TRY_CAST(trim(termetro) AS DOUBLE) END, 0.0) FROM rail_stations
"""

_HAS = "coalesce(contains(lower(trim({c})), '{n}'), false)"


def _any(c: str, needles: list[str]) -> str:
    return "(" + " OR ".join(_HAS.format(c=c, n=n) for n in needles) + ")"


CLASSIFY_MODES_SQL = f"""
SELECT mode, bool_or({_any("mode", ["metro", "rer", "tram", "train", "val"])}) AS heavy,
       bool_or({_any("mode", ["velo", "vélo", "trott", "cycl"])}) AS cycle,
       bool_or({_any("mode", ["bus"])}) AS bus,
       bool_or({_any("mode", ["motor", "moto", "veh", "véh", "auto", "voiture", "car", "camion"])}) AS motorised,
       bool_or({_any("voie", ["velo", "vélo", "trott", "cycl"])}) AS cycle_lane
FROM flow_counts GROUP BY mode
"""


_PARIS_N = ("(CASE WHEN TRY_CAST(regexp_extract({c}, '(?i)paris\\s+([0-9]+)', 1) AS INTEGER) BETWEEN 1 AND 20 "
            "THEN TRY_CAST(regexp_extract({c}, '(?i)paris\\s+([0-9]+)', 1) AS INTEGER) END)")
DISTRICT_FROM_ADDRESS_SQL = f"""
SELECT record_id, coalesce(
  CASE WHEN regexp_full_match(trim(arrondissement), '[0-9]+')
        AND TRY_CAST(trim(arrondissement) AS INTEGER) BETWEEN 1 AND 20
       THEN TRY_CAST(trim(arrondissement) AS INTEGER) END,
  {", ".join(_PARIS_N.format(c=c) for c in ADDRESS_FIELDS)}) AS district
FROM amenities
"""

_IN_BOX = ("coalesce({lon} BETWEEN 2.22 AND 2.47 AND {lat} BETWEEN 48.81 AND 48.91 "
           "AND NOT ({lon} = 0 AND {lat} = 0), false)")
FILTER_TO_CITY_SQL = f"""
WITH b AS (
  SELECT record_id, dataset_id, d AS district, coalesce(d BETWEEN 1 AND 20, false) AS r1,
         {_IN_BOX.format(lon="longitude", lat="latitude")} AS r2
  FROM (SELECT *, {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS d FROM amenities)),
f AS (SELECT dataset_id, bool_or(r1) AS a1, bool_or(r2) AS a2 FROM b GROUP BY dataset_id)
SELECT record_id, b.dataset_id, district, CASE WHEN a1 THEN 1 WHEN a2 THEN 2 ELSE 3 END AS rule
FROM b JOIN f ON b.dataset_id = f.dataset_id
WHERE (a1 AND r1) OR (NOT a1 AND a2 AND r2) OR (NOT a1 AND NOT a2)
"""

FILTER_REGION_CASCADE_SQL = f"""
WITH b AS (
  SELECT arrid, arrname, coalesce(starts_with(trim(arrpostalregion), '75'), false) AS r1,
         coalesce(contains(lower(trim(arrtown)), 'paris'), false) AS r2,
         {_IN_BOX.format(lon="arrgeopoint.lon", lat="arrgeopoint.lat")} AS r3
  FROM bus_stops),
f AS (SELECT bool_or(r1) AS a1, bool_or(r2) AS a2, bool_or(r3) AS a3 FROM b)
SELECT arrid, arrname, CASE WHEN a1 THEN 1 WHEN a2 THEN 2 WHEN a3 THEN 3 ELSE 4 END AS rule
FROM b, f
WHERE (a1 AND r1) OR (NOT a1 AND a2 AND r2) OR (NOT a1 AND NOT a2 AND a3 AND r3) OR (NOT a1 AND NOT a2 AND NOT a3)
"""

POINTS_FROM_TEXT_SQL = """
SELECT record_id, CASE WHEN ok THEN lon END AS lon, CASE WHEN ok THEN lat END AS lat
FROM (SELECT record_id, lat, lon,
             coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0), false) AS ok
      FROM (SELECT record_id,
                   CASE WHEN len(string_split(coordonnees_geo, ',')) = 2
                        THEN TRY_CAST(trim(string_split(coordonnees_geo, ',')[1]) AS DOUBLE) END AS lat,
                   CASE WHEN len(string_split(coordonnees_geo, ',')) = 2
                        THEN TRY_CAST(trim(string_split(coordonnees_geo, ',')[2]) AS DOUBLE) END AS lon
            FROM amenities))
"""

_HOURS_PATTERN = "([0-9]{{1,2}})h([0-9]{{2}})\\s*-\\s*([0-9]{{1,2}})h([0-9]{{2}})"
_DAY_PART = "TRY_CAST(regexp_extract({d}, '" + _HOURS_PATTERN + "', {i}) AS INTEGER)"


def _day_hours_sql(d: str) -> str:
    h1, m1, h2, m2 = (_DAY_PART.format(d=d, i=i) for i in range(1, 5))
    start, end = f"({h1} * 60 + {m1})", f"({h2} * 60 + {m2})"
    return (f"coalesce(CASE WHEN {start} = 0 AND {end} >= 1439 THEN 24.0 "
            f"ELSE greatest(CAST({end} - {start} AS DOUBLE) / 60.0, 0.0) END, 0.0)")


WEEKLY_OPENING_HOURS_SQL = f"""
SELECT identifiant,
  CASE WHEN greatest({", ".join(f"coalesce(length(trim({d})), 0)" for d in DAY_COLUMNS)}) > 0
       THEN {" + ".join(_day_hours_sql(d) for d in DAY_COLUMNS)} END AS weekly_hours
FROM green_spaces
"""


_OUTER_RINGS = """(CASE json_extract_string(geometry, '$.type')
  WHEN 'Polygon' THEN list_filter([CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])[1]],
                                  lambda r: r IS NOT NULL)
  WHEN 'MultiPolygon' THEN list_filter(list_transform(CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]),
                                                      lambda q: q[1]), lambda r: r IS NOT NULL) END)"""
_ALL_RINGS = """(CASE json_extract_string(geometry, '$.type')
  WHEN 'Polygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])
  WHEN 'MultiPolygon' THEN flatten(CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])) END)"""

POLYGON_OUTER_RINGS_SQL = f"""
SELECT zone_key, CAST(part AS INTEGER) AS part, CAST(len(ring) AS INTEGER) AS n_vertices, ring
FROM (SELECT zone_key, generate_subscripts(rings, 1) - 1 AS part, unnest(rings) AS ring
      FROM (SELECT zone_key, {_OUTER_RINGS} AS rings FROM zone_shapes WHERE json_valid(geometry)))
"""

POLYGON_BOUNDS_SQL = f"""
SELECT zone_key, list_min(list_transform(v, lambda p: p[1])) AS min_lon, list_min(list_transform(v, lambda p: p[2]))
       AS min_lat, list_max(list_transform(v, lambda p: p[1])) AS max_lon,
       list_max(list_transform(v, lambda p: p[2])) AS max_lat
FROM (SELECT zone_key, flatten(rings) AS v FROM (SELECT zone_key, {_ALL_RINGS} AS rings FROM zone_shapes
                                                 WHERE json_valid(geometry)) WHERE len(rings) > 0)
"""

_NEXT = "ring[(i % len(ring)) + 1]"
_CROSS = f"(ring[i][1] * {_NEXT}[2] - {_NEXT}[1] * ring[i][2])"
POLYGON_CENTROIDS_SQL = f"""
SELECT zone_key,
  CASE WHEN abs(a2) >= 1e-12 THEN cx / (3.0 * a2) ELSE mx / len(ring) END AS lon,
  CASE WHEN abs(a2) >= 1e-12 THEN cy / (3.0 * a2) ELSE my / len(ring) END AS lat
FROM (SELECT zone_key, ring,
        list_reduce(range(1, len(ring) + 1), lambda acc, i: acc + {_CROSS}, 0.0::DOUBLE) AS a2,
        list_reduce(range(1, len(ring) + 1), lambda acc, i: acc + (ring[i][1] + {_NEXT}[1]) * {_CROSS}, 0.0::DOUBLE)
          AS cx,
        list_reduce(range(1, len(ring) + 1), lambda acc, i: acc + (ring[i][2] + {_NEXT}[2]) * {_CROSS}, 0.0::DOUBLE)
          AS cy,
        list_reduce(ring, lambda acc, v: acc + v[1], 0.0::DOUBLE) AS mx,
        list_reduce(ring, lambda acc, v: acc + v[2], 0.0::DOUBLE) AS my
      FROM (SELECT zone_key, list_reduce(rings, lambda a, r: CASE WHEN len(r) > len(a) THEN r ELSE a END) AS ring
            FROM (SELECT zone_key, {_OUTER_RINGS} AS rings FROM zone_shapes WHERE json_valid(geometry))
            WHERE len(rings) > 0))
"""


_ARRAY_POINT = """list_filter(CASE WHEN json_valid(locations) AND json_type(locations) = 'ARRAY' THEN
    CAST(json_extract(locations, '$[*].address_lat_lon') AS STRUCT(lat DOUBLE, lon DOUBLE)[]) END,
  lambda q: coalesce(abs(q.lat) <= 90 AND abs(q.lon) <= 180 AND (q.lat <> 0 OR q.lon <> 0), false))[1]"""
POINTS_FROM_JSON_ARRAY_SQL = f"""
SELECT record_id, pt.lon AS lon, pt.lat AS lat FROM (SELECT record_id, {_ARRAY_POINT} AS pt FROM amenities)
"""

RESOLVE_LOCATION_SQL = f"""
WITH t AS (
  SELECT record_id, arrondissement, locations, latitude AS la, longitude AS lo,
         CASE WHEN len(string_split(coordonnees_geo, ',')) = 2
              THEN TRY_CAST(trim(string_split(coordonnees_geo, ',')[1]) AS DOUBLE) END AS tla,
         CASE WHEN len(string_split(coordonnees_geo, ',')) = 2
              THEN TRY_CAST(trim(string_split(coordonnees_geo, ',')[2]) AS DOUBLE) END AS tlo
  FROM amenities),
v AS (SELECT *, coalesce(abs(la) <= 90 AND abs(lo) <= 180 AND (la <> 0 OR lo <> 0), false) AS ok1,
             coalesce(abs(tla) <= 90 AND abs(tlo) <= 180 AND (tla <> 0 OR tlo <> 0), false) AS ok2,
             {_ARRAY_POINT} AS ap FROM t)
SELECT record_id,
  CASE WHEN ok1 THEN lo WHEN ok2 THEN tlo ELSE ap.lon END AS lon,
  CASE WHEN ok1 THEN la WHEN ok2 THEN tla ELSE ap.lat END AS lat,
  CASE WHEN ok1 THEN 'latlon' WHEN ok2 THEN 'text' WHEN ap IS NOT NULL THEN 'array' END AS source,
  {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district
FROM v
"""


def _reproject_sql() -> str:
    from citylake.functions.projection import lambert93_sql
    lon, lat = lambert93_sql("imb_x", "imb_y")
    return f"SELECT imb_id, {lon} AS lon, {lat} AS lat FROM buildings"


REPROJECT_LAMBERT93_SQL = _reproject_sql()


def _wkb_sql() -> str:
    from citylake.functions.points import wkb_point_sql
    lon, lat = wkb_point_sql("geo_point_2d")
    return f"SELECT identifiant, {lon} AS lon, {lat} AS lat FROM green_spaces"


DECODE_WKB_POINTS_SQL = _wkb_sql()
