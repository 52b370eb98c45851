"""Readers for landed raw files.

Every reader returns a DataFrame and leaves the file reading to Spark's own
sources, so splits, pushdown and parallelism come for free.  The driver only
looks at metadata: a file listing, or the first line of a CSV to choose its
separator.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.session import materialize

# Readers by file extension (lower case).
READERS = {"parquet": "parquet", "csv": "csv", "json": "json", "geojson": "json"}
# Extensions a catalogue of data files keeps.
DATA_EXTENSIONS = ("csv", "json", "geojson", "parquet", "xlsx", "zip")


def extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def read_by_extension(spark: SparkSession, path: str) -> DataFrame:
    """Load a file with the reader its extension names; CSV values stay text
    (header row, ',' separator) and JSON may be an array of objects.

    Raises ``ValueError`` naming the extension when no reader is registered.
    """
    ext = extension(path)
    fmt = READERS.get(ext)
    if fmt is None:
        raise ValueError(f"no reader for extension '.{ext}' ({path})")
    if fmt == "csv":
        return spark.read.option("header", "true").option("sep", ",").csv(path)
    if fmt == "json":
        return spark.read.option("multiLine", "true").json(path)
    return spark.read.parquet(path)


def sniff_separator(spark: SparkSession, path: str) -> str:
    """';' when the header line has more ';' than ',', else ','.

    Only the first line is read: a text scan limited to one row."""
    first = spark.read.text(path).limit(1).collect()
    header = first[0][0] if first else ""
    return ";" if header.count(";") > header.count(",") else ","


def read_csv_sniffed(spark: SparkSession, path: str) -> DataFrame:
    """A delimited UTF-8 text file with a header, every column as text.

    Invalid bytes are decoded as U+FFFD by the UTF-8 reader."""
    sep = sniff_separator(spark, path)
    return (spark.read.option("header", "true").option("sep", sep).option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"').option("multiLine", "false").csv(path))


# Statistical export: district median income rows.
SDMX_GEO_OBJECT = "ARM"
SDMX_MEASURE = "MED_SL"
SDMX_COLUMNS = ["GEO", "GEO_OBJECT", "FILOSOFI_MEASURE", "TIME_PERIOD", "OBS_VALUE"]


def sdmx_district_rows(df: DataFrame, first_code: str = "75101", last_code: str = "75120",
                       measure: str = SDMX_MEASURE) -> DataFrame:
    """Rows of district level (``ARM``) for one measure whose five-character
    area code lies in ``first_code..last_code``; all values stay text.

    The comparisons are plain column predicates, so they are pushed into the
    file scan."""
    geo = F.col("GEO")
    return df.where((F.col("GEO_OBJECT") == SDMX_GEO_OBJECT) & (F.col("FILOSOFI_MEASURE") == measure)
                    & (F.length(geo) == len(first_code)) & (geo >= first_code) & (geo <= last_code))


def read_sdmx_csv(spark: SparkSession, path: str) -> DataFrame:
    """The all-text ';' export read as text columns, district median-income rows only."""
    df = spark.read.option("header", "true").option("sep", ";").csv(path)
    return sdmx_district_rows(df).select(*SDMX_COLUMNS)


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """``(path, size_bytes)`` of every file under a folder.

    A ``binaryFile`` scan whose content column is never selected only lists
    the files; nothing is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
            .select(F.col("path"), F.col("length").alias("size_bytes")))


def slug(name: Column) -> Column:
    """Lower case, every character other than a-z and 0-9 replaced by an underscore."""
    return F.regexp_replace(F.lower(name), r"[^a-z0-9]", "_")


def discover(spark: SparkSession, folder: str, extensions: tuple[str, ...] = DATA_EXTENSIONS) -> DataFrame:
    """Catalogue the data files of a folder tree: path, lower-case format,
    size and a slug id made from the file name without its extension."""
    files = list_files(spark, folder)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1))
    stem = F.regexp_replace(name, r"\.[^.]+$", "")
    return (files.select("path", ext.alias("format"), "size_bytes", slug(stem).alias("dataset_id"))
            .where(F.col("format").isin(*extensions)))


# What the decompressors say about a file that is cut short or not compressed at all.
DAMAGED = ("EOFException", "Unexpected end of", "not a gzip file", "incorrect header check", "incorrect data check",
           "invalid stored block", "invalid distance", "invalid code", "invalid block type", "ZipException", "DataFormatException")


def _archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", "true").option("sep", ",").option("ignoreCorruptFiles", "false").csv(path)


def yearly_archive_status(spark: SparkSession, folder: str, pattern: str = r"(\d{4})") -> DataFrame:
    """``(path, source_year, rows, status)`` of every yearly file: ``read``, ``empty`` or ``damaged``.

    Each file is read to its end.  Any other failure, such as a store that does
    not answer, is raised, so that it never passes for a missing year.
    """
    found = []
    for path in sorted(r["path"] for r in list_files(spark, folder, recursive=False).select("path").collect()):
        year = re.search(pattern, path.rsplit("/", 1)[-1])
        if not year:
            continue
        try:
            table = _archive(spark, path)
            rows = table.count() if table.columns else 0
            found.append((path, int(year.group(1)), rows, "read" if rows else "empty"))
        except Exception as error:
            if not any(sign in str(error) for sign in DAMAGED):
                raise
            found.append((path, int(year.group(1)), None, "damaged"))
    return spark.createDataFrame(found, "path string, source_year long, rows long, status string")


def read_yearly_archives(spark: SparkSession, folder: str, pattern: str = r"(\d{4})") -> DataFrame:
    """Stack yearly compressed CSV files, adding ``source_year`` from each
    file name; columns missing from some years are NULL there.

    Files are read one year at a time (years are few) so differing headers
    unite by name.  Only years that :func:`yearly_archive_status` finds whole are
    used: a damaged file contributes nothing rather than a part of its rows.
    """
    out = None
    for row in yearly_archive_status(spark, folder, pattern).where("status = 'read'").orderBy("path").collect():
        df = _archive(spark, row["path"]).withColumn("source_year", F.lit(row["source_year"]))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], "source_year bigint")
    return out


def read_paged_export(spark: SparkSession, folder: str, dataset: str | None = None, order: str | None = None,
                      cap: int = 0) -> DataFrame:
    """Rows of landed API result pages, in either page shape
    (``{results: [row]}`` or ``{records: [{fields: row}]}``), optionally
    filtered on ``dataset_id``, ordered, and capped at ``cap`` rows
    (``cap <= 0`` keeps all).  Every occurrence of a row in a page is kept.

    Rows to be ordered are first written to the session's shared folder: sorting
    reads its input twice, and so the pages are not parsed again."""
    pages = spark.read.option("multiLine", "true").json(folder)
    parts = []
    if "results" in pages.columns:
        parts.append(pages.select(F.explode("results").alias("row")).select("row.*"))
    if "records" in pages.columns:
        parts.append(pages.select(F.explode("records").alias("rec")).select("rec.fields.*"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    if dataset is not None:
        rows = rows.where(F.col("dataset_id") == dataset)
    if order:
        rows = materialize(rows).orderBy(order)
    if cap and cap > 0:
        rows = rows.limit(cap)
    return rows


def flatten_columns(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested objects (structs) become top-level columns named with their
    dotted path; lists stay as they are."""
    from pyspark.sql.types import StructType

    def walk(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                yield from walk(f.dataType, path)
            else:
                yield path

    cols = [F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)) for path in walk(df.schema, [])]
    return df.select(*cols)


def read_json_flatten(spark: SparkSession, path: str) -> DataFrame:
    """A JSON file holding an array of objects (or one object per file) as
    rows, nested objects flattened to dotted column names."""
    return flatten_columns(spark.read.option("multiLine", "true").json(path))


# Property names a boundary feature may use for each zone field, in order of preference.
BOUNDARY_ALIASES = {
    "zone_id": ["zone_id", "id", "code", "c_ar", "c_qu", "code_iris"],
    "name": ["name", "nom", "l_ar", "l_qu", "nom_iris"],
    "code": ["code", "c_arinsee", "c_quinsee", "code_iris"],
    "parent_id": ["parent_id", "c_ar", "arrondissement"],
    "district": ["district", "c_ar", "arrondissement"],
}


def read_boundaries(spark: SparkSession, path: str, level: str,
                    aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """GeoJSON FeatureCollection files to zone rows of one level.

    Each zone field takes the first property alias that is present and not
    blank; features without an id, a name or a geometry are dropped.  The
    geometry stays as GeoJSON text (read as a string field, so Polygon and
    MultiPolygon need no common schema).
    """
    aliases = aliases or BOUNDARY_ALIASES
    raw = spark.read.option("multiLine", "true").json(path)
    names = sorted({a for v in aliases.values() for a in v})
    prop_type = "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"
    schema = f"features array<struct<properties:{prop_type},geometry:string>>"
    features = (spark.read.option("multiLine", "true").schema(schema).json(path) if "features" in raw.columns
                else None)
    if features is None:
        return spark.createDataFrame([], "level string, zone_id string, name string, code string, parent_id string, "
                                         "district int, geometry string")
    f = features.select(F.explode("features").alias("f")).select("f.properties", "f.geometry")

    def first(field):
        vals = [F.nullif(F.trim(F.col("properties")[a]), F.lit("")) for a in aliases[field]]
        return F.coalesce(*vals)

    rows = f.select(F.lit(level).alias("level"), first("zone_id").alias("zone_id"), first("name").alias("name"),
                    first("code").alias("code"),
                    (first("parent_id") if level != "district" else F.lit(None).cast("string")).alias("parent_id"),
                    first("district").try_cast("int").alias("district"),
                    F.nullif(F.trim("geometry"), F.lit("")).alias("geometry"))
    return rows.where(F.col("zone_id").isNotNull() & F.col("name").isNotNull() & F.col("geometry").isNotNull()
                      & (F.col("geometry") != "null"))
