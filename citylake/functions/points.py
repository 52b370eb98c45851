"""Point columns: every location form in the raw data to ``struct<lon, lat>``.

A point is valid when both coordinates are numbers, not both 0, latitude in
-90..90 and longitude in -180..180.  Invalid input gives a NULL point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylake.functions.core import col_of

POINT_TYPE = "struct<lon:double,lat:double>"
# Element of the ``locations`` JSON array of the events dataset.
LOCATIONS_SCHEMA = "array<struct<address_lat_lon:struct<lat:double,lon:double>>>"


def make_point(lat: Column, lon: Column) -> Column:
    """``struct(lon, lat)`` when valid, else NULL.

    Each coordinate is referenced three times only, so a costly coordinate
    expression (a WKB decode) is not copied into a large generated method:
    ``abs(NaN) <= 90`` is false and a NULL comparison fails the test, so NaN
    and NULL need no separate checks.
    """
    lat = lat.cast("double")
    lon = lon.cast("double")
    ok = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat")))


def point_from_latlon(lat: Column | str, lon: Column | str) -> Column:
    """Two loose columns (numbers or text) to a point."""
    return make_point(col_of(lat).try_cast("double"), col_of(lon).try_cast("double"))


# A number as people write it; the cast alone would also take "48.8d".
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def point_from_text(c: Column | str) -> Column:
    """``"lat, lon"`` text with exactly two numeric parts to a point."""
    parts = F.split(col_of(c), ",")
    two = (F.size(parts) == 2) & F.trim(F.get(parts, 0)).rlike(PLAIN_NUMBER) & F.trim(F.get(parts, 1)).rlike(PLAIN_NUMBER)
    lat = F.when(two, F.trim(F.get(parts, 0)).try_cast("double"))
    lon = F.when(two, F.trim(F.get(parts, 1)).try_cast("double"))
    return make_point(lat, lon)


def point_from_json_array(c: Column | str) -> Column:
    """First element of a JSON array whose ``address_lat_lon`` is a valid point.

    Elements are parsed one by one, so one that is not an object hides no other."""
    text = F.when(F.ltrim(col_of(c)).startswith("["), col_of(c))
    items = F.transform(F.from_json(text, "array<string>"), lambda e: F.get(F.from_json(F.concat(F.lit("["), e, F.lit("]")), LOCATIONS_SCHEMA), 0))
    pts = F.transform(items, lambda e: make_point(e["address_lat_lon"]["lat"],
                                                  e["address_lat_lon"]["lon"]))
    return F.get(F.filter(pts, lambda p: p.isNotNull()), 0)


def _hex_le_double(h: Column, byte_offset: int) -> Column:
    """IEEE-754 double stored little-endian at ``byte_offset`` of a hex string.

    Each step binds its result to a lambda variable, so the text is reversed and
    converted once however often the next step refers to it."""
    # Reverse the byte order to get the big-endian hex of the 64-bit pattern.
    be = F.regexp_replace(F.substring(h, 2 * byte_offset + 1, 16), "(..)(..)(..)(..)(..)(..)(..)(..)",
                          "$8$7$6$5$4$3$2$1")

    def parts(b: Column) -> Column:
        return F.struct(F.conv(F.substring(b, 1, 3), 16, 10).cast("int").alias("sign_exp"),
                        F.conv(F.substring(b, 4, 13), 16, 10).cast("double").alias("mant"))

    def value(p: Column) -> Column:
        exp = p["sign_exp"] % 2048
        scale = F.pow(F.lit(2.0), (F.greatest(exp, F.lit(1)) - 1075).cast("double"))
        # Normal numbers carry the implicit leading 1; subnormals (exponent 0) do not.
        magnitude = (F.when(exp > 0, p["mant"] + F.lit(float(2 ** 52))).otherwise(p["mant"])) * scale
        return F.when(exp < 2047, F.when(p["sign_exp"] >= 2048, -magnitude).otherwise(magnitude))

    return F.get(F.transform(F.transform(F.array(be), parts), value), 0)


def point_from_wkb_hex(c: Column | str) -> Column:
    """Hex WKB point (either case): lon at bytes 5..12, lat at 13..20, little-endian."""
    h = F.lower(F.trim(col_of(c)))
    ok = h.rlike(r"^([0-9a-f]{2})+$") & (F.length(h) >= 42)
    pair = F.array(F.struct(_hex_le_double(h, 5).alias("lon"), _hex_le_double(h, 13).alias("lat")))
    return F.when(ok, F.get(F.transform(pair, lambda p: make_point(p["lat"], p["lon"])), 0))


# Latitude/longitude column pairs tried in order when locating a row.
LATLON_PAIRS = [("lat", "lon"), ("latitude", "longitude"), ("ylatitude", "xlongitude")]
# Struct columns holding ``lat`` and ``lon`` fields, tried after the pairs.
POINT_STRUCTS = ["arrgeopoint", "coordonnees_geo", "coordonnees", "geo", "geolocalisation",
                 "position", "geo_point_2d", "lat_lon"]
# Columns that carry a district code, tried in order; the first that exists wins.
DISTRICT_COLUMNS = ["arrondissement", "cp_arrondissement", "code_postal", "arr_insee", "arr_libelle",
                    "nom_arrondissement", "arrtown", "arrpostalregion", "code_insee_commune",
                    "code_insee", "nom_arrondissement_communes"]


def _struct_fields(schema, name):
    for f in schema.fields:
        if f.name == name and f.dataType.typeName() == "struct":
            return {s.name for s in f.dataType.fields}
    return set()


def location_candidates(df) -> list[tuple[str, Column]]:
    """(form, point) candidates present in ``df``, in priority order.

    The plan branches on the schema while it is built, so absent forms cost
    nothing at run time.
    """
    cols = set(df.columns)
    out: list[tuple[str, Column]] = []
    if "geo_point_2d" in cols and df.schema["geo_point_2d"].dataType.typeName() == "string":
        out.append(("wkb", point_from_wkb_hex("geo_point_2d")))
    for lat, lon in LATLON_PAIRS:
        if lat in cols and lon in cols:
            out.append(("latlon", point_from_latlon(lat, lon)))
    for s in POINT_STRUCTS:
        if {"lat", "lon"} <= _struct_fields(df.schema, s):
            out.append(("latlon", point_from_latlon(F.col(s)["lat"], F.col(s)["lon"])))
    if "coordonnees_geo" in cols and df.schema["coordonnees_geo"].dataType.typeName() == "string":
        out.append(("text", point_from_text("coordonnees_geo")))
    if "locations" in cols:
        out.append(("array", point_from_json_array("locations")))
    return out


def first_point(candidates: list[tuple[str, Column]]) -> tuple[Column, Column]:
    """The first non-NULL candidate and the name of its form."""
    if not candidates:
        return F.lit(None).cast(POINT_TYPE), F.lit(None).cast("string")
    point = F.coalesce(*[c for _, c in candidates])
    source = F.lit(None).cast("string")
    for name, c in reversed(candidates):
        source = F.when(c.isNotNull(), F.lit(name)).otherwise(source)
    return point, source


def district_column(df) -> str | None:
    """The first district code column that exists in ``df`` (even if all NULL)."""
    for c in DISTRICT_COLUMNS:
        if c in df.columns:
            return c
    return None


def _wkb_double_sql(h: str, byte_offset: int) -> str:
    be = (f"regexp_replace(substr({h}, {2 * byte_offset + 1}, 16), '(..)(..)(..)(..)(..)(..)(..)(..)', "
          "'\\8\\7\\6\\5\\4\\3\\2\\1')")
    sign_exp = f"CAST('0x' || substr({be}, 1, 3) AS INTEGER)"
    mant = f"CAST(CAST('0x' || substr({be}, 4, 13) AS BIGINT) AS DOUBLE)"
    exp = f"({sign_exp} % 2048)"
    mag = (f"((CASE WHEN {exp} > 0 THEN {mant} + {float(2 ** 52)!r} ELSE {mant} END) "
           f"* pow(2.0, CAST(greatest({exp}, 1) - 1075 AS DOUBLE)))")
    return f"(CASE WHEN {exp} < 2047 THEN (CASE WHEN {sign_exp} >= 2048 THEN -{mag} ELSE {mag} END) END)"


def wkb_point_sql(column: str) -> tuple[str, str]:
    """DuckDB spelling of :func:`point_from_wkb_hex` as (lon, lat) expressions
    (NULL both when invalid)."""
    h = f"lower(trim({column}))"
    ok_hex = f"coalesce(regexp_full_match({h}, '([0-9a-f][0-9a-f])+') AND length({h}) >= 42, false)"
    lon = f"(CASE WHEN {ok_hex} THEN {_wkb_double_sql(h, 5)} END)"
    lat = f"(CASE WHEN {ok_hex} THEN {_wkb_double_sql(h, 13)} END)"
    ok = f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} <> 0 OR {lon} <> 0), false)"
    return f"(CASE WHEN {ok} THEN {lon} END)", f"(CASE WHEN {ok} THEN {lat} END)"
