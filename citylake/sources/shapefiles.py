"""Shapefile sets (``.shp`` + ``.dbf``, optional ``.cpg``) to attribute rows with WKT.

The files are listed and read by a ``binaryFile`` scan; the members of one
set are grouped on their common path stem, so each set is parsed by one task
with ``applyInPandas`` and many sets are parsed in parallel.  Geometry and
attributes are paired by record number, so a deleted attribute record never
shifts the geometries after it.
"""

from __future__ import annotations

import json
import struct
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "source string, record int, geometry_type string, wkt string, attributes string"
# Text encoding of attribute files without a ``.cpg`` companion.
DEFAULT_ENCODING = "cp1252"
# Shape type codes (plain, Z and M variants read as 2-D).
POINT_TYPES, MULTIPOINT_TYPES, LINE_TYPES, POLYGON_TYPES = {1, 11, 21}, {8, 18, 28}, {3, 13, 23}, {5, 15, 25}


def _fmt(x: float, y: float) -> str:
    return f"{x!r} {y!r}"


def _parts(content: bytes) -> list[list[tuple[float, float]]]:
    n_parts, n_points = struct.unpack_from("<ii", content, 36)
    starts = list(struct.unpack_from(f"<{n_parts}i", content, 44))
    base = 44 + 4 * n_parts
    pts = [struct.unpack_from("<dd", content, base + 16 * i) for i in range(n_points)]
    ends = starts[1:] + [n_points]
    return [pts[s:e] for s, e in zip(starts, ends)]


def _signed_area(ring: list[tuple[float, float]]) -> float:
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1])) / 2.0


def shape_to_wkt(content: bytes) -> tuple[str | None, str | None]:
    """(geometry type, WKT) of one shape record's content."""
    if len(content) < 4:
        return None, None
    (kind,) = struct.unpack_from("<i", content, 0)
    if kind in POINT_TYPES:
        x, y = struct.unpack_from("<dd", content, 4)
        return "Point", f"POINT ({_fmt(x, y)})"
    if kind in MULTIPOINT_TYPES:
        (n,) = struct.unpack_from("<i", content, 36)
        pts = [struct.unpack_from("<dd", content, 40 + 16 * i) for i in range(n)]
        return "MultiPoint", "MULTIPOINT (" + ", ".join(f"({_fmt(x, y)})" for x, y in pts) + ")"
    if kind in LINE_TYPES:
        parts = _parts(content)
        lines = ["(" + ", ".join(_fmt(x, y) for x, y in p) + ")" for p in parts]
        if len(lines) == 1:
            return "LineString", f"LINESTRING {lines[0]}"
        return "MultiLineString", "MULTILINESTRING (" + ", ".join(lines) + ")"
    if kind in POLYGON_TYPES:
        # Clockwise rings are outer rings; counter-clockwise rings are holes of the last outer ring.
        polys: list[list[list[tuple[float, float]]]] = []
        for ring in _parts(content):
            if _signed_area(ring) <= 0 or not polys:
                polys.append([ring])
            else:
                polys[-1].append(ring)
        texts = ["(" + ", ".join("(" + ", ".join(_fmt(x, y) for x, y in r) + ")" for r in p) + ")" for p in polys]
        if len(texts) == 1:
            return "Polygon", f"POLYGON {texts[0]}"
        return "MultiPolygon", "MULTIPOLYGON (" + ", ".join(texts) + ")"
    return None, None


def shp_records(data: bytes) -> dict[int, bytes]:
    """Record number -> shape content of a ``.shp`` file."""
    out, pos = {}, 100
    while pos + 8 <= len(data):
        number, words = struct.unpack_from(">ii", data, pos)
        out[number] = data[pos + 8: pos + 8 + 2 * words]
        pos += 8 + 2 * words
    return out


def _field_value(raw: bytes, kind: str, decimals: int, encoding: str):
    text = raw.decode(encoding, errors="replace").strip()
    if kind in "NF":
        if not text or set(text) <= {"*"}:
            return None
        try:
            return int(text) if kind == "N" and decimals == 0 else float(text)
        except ValueError:
            return None
    if kind == "D":
        if len(text) != 8 or not text.isdigit():
            return None
        try:
            return date(int(text[:4]), int(text[4:6]), int(text[6:])).isoformat()
        except ValueError:
            return None
    if kind == "L":
        return True if text[:1] in "TtYy" and text else (False if text[:1] in "FfNn" and text else None)
    return text


def dbf_records(data: bytes, encoding: str) -> dict[int, dict]:
    """Record number (from 1) -> attributes of the live records of a ``.dbf``
    file; repeated field names get ``_2``, ``_3``, ... suffixes."""
    n_records, header_len, record_len = struct.unpack_from("<IHH", data, 4)
    fields, seen, pos = [], {}, 32
    while pos < header_len - 1 and data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00", 1)[0].decode(encoding, errors="replace").strip()
        kind = chr(data[pos + 11])
        length, decimals = data[pos + 16], data[pos + 17]
        seen[name] = seen.get(name, 0) + 1
        fields.append((name if seen[name] == 1 else f"{name}_{seen[name]}", kind, length, decimals))
        pos += 32
    out = {}
    for i in range(n_records):
        start = header_len + i * record_len
        rec = data[start:start + record_len]
        if len(rec) < record_len or rec[:1] == b"*":
            continue
        values, off = {}, 1
        for name, kind, length, decimals in fields:
            values[name] = _field_value(rec[off:off + length], kind, decimals, encoding)
            off += length
        out[i + 1] = values
    return out


def parse_set(group: pd.DataFrame) -> pd.DataFrame:
    """All records of one shapefile set (rows of ``stem, ext, content``)."""
    files = {e: bytes(c) for e, c in zip(group["ext"], group["content"])}
    stem = group["stem"].iloc[0]
    source = stem.rsplit("/", 1)[-1]
    encoding = files["cpg"].decode("ascii", errors="ignore").strip() if "cpg" in files else DEFAULT_ENCODING
    try:
        "".encode(encoding)
    except LookupError:
        encoding = DEFAULT_ENCODING
    shapes = shp_records(files["shp"]) if "shp" in files else {}
    attrs = dbf_records(files["dbf"], encoding) if "dbf" in files else {}
    numbers = sorted(attrs) if "dbf" in files else sorted(shapes)
    rows = []
    for n in numbers:
        kind, wkt = shape_to_wkt(shapes[n]) if n in shapes else (None, None)
        rows.append((source, n, kind, wkt, json.dumps(attrs.get(n, {}), ensure_ascii=False, sort_keys=True)))
    return pd.DataFrame(rows, columns=["source", "record", "geometry_type", "wkt", "attributes"])


def read_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every shapefile set under ``folder``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{shp,dbf,cpg,SHP,DBF,CPG}").load(folder))
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    stem = F.regexp_replace("path", r"\.[^./]+$", "")
    members = files.select(stem.alias("stem"), ext.alias("ext"), "content")
    return members.groupBy("stem").applyInPandas(parse_set, OUTPUT_SCHEMA)
