"""The lake: bronze partitions, manifests, reports and versioned gold tables.

Bronze keeps each raw dataset as one dated partition with lineage columns,
written once: a partition that already committed (it has ``_SUCCESS``) is
skipped, an empty dataset is never written, and each dataset's failure is
isolated and reported.  Gold tables are versioned folders: an upsert reads the
latest version and writes a new one, so a reader never sees a half-written
table and a replayed run finds its version already there.

Folders are always passed in; jobs over a data folder write under a fresh
folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, MapType, StructType

from citylake.plans.common import load
from citylake.session import fresh_dir

# Datasets with at most this many rows also get a JSON-records copy.
JSON_COPY_MAX_ROWS = 50000


# File system helpers (metadata only, on the driver) -------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


# Versioned tables -------------------------------------------------------------------

def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in list_dirs(spark, table_dir):
        m = re.fullmatch(r"v=(\d+)", name)
        if m and committed(spark, f"{table_dir}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    v = _versions(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/v={v[-1]:08d}") if v else None


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    """Where the table's next version goes."""
    v = _versions(spark, table_dir)
    return f"{table_dir}/v={(v[-1] + 1) if v else 1:08d}"


def write_version(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next version of the table and return it read back."""
    spark = df.sparkSession
    path = next_version_path(spark, table_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert(current: DataFrame, batch: DataFrame, keys: list[str] | None) -> DataFrame:
    """Merge a batch into a table.

    Keyed: the current rows whose key is not in the batch, plus one row per
    distinct batch key.  Unkeyed: the batch replaces the table.  An empty batch
    leaves the table unchanged in both modes.  The "is the batch empty" test is
    a one-row anti join, so nothing is counted on the driver and table size
    never changes the result.
    """
    batch = batch.select(*current.columns)
    probe = batch.limit(1).select(F.lit(1).alias("__any"))
    if keys:
        merged = current.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(
            batch.dropDuplicates(keys))
    else:
        merged = batch
    unchanged = current.join(probe, how="left_anti")
    kept = merged.join(F.broadcast(probe), how="left_semi")
    return kept.unionByName(unchanged)


def upsert_kpis(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows on ``keys``, keep all others; columns only the new rows
    have are NULL in the old ones."""
    old = existing.join(new.select(*keys).distinct(), keys, "left_anti")
    return old.unionByName(new, allowMissingColumns=True)


# Lineage, sanitizing, manifest --------------------------------------------------------

@dataclass(frozen=True)
class Dataset:
    """Descriptor of one raw dataset."""

    dataset_id: str
    theme: str
    sign: str = "positif"
    source: str = "open_data"
    format: str = "parquet"
    key: str | None = None


def add_lineage(df: DataFrame, ds: Dataset, ingestion_date: str) -> DataFrame:
    """Every row unchanged plus six constant lineage columns."""
    return df.withColumns({"_ingested_at": F.lit(ingestion_date), "_dataset_id": F.lit(ds.dataset_id),
                           "_indicateur": F.lit(ds.theme), "_signe": F.lit(ds.sign),
                           "_source": F.lit(ds.source), "_format": F.lit(ds.format)})


def sanitize(df: DataFrame) -> DataFrame:
    """Make every column storable as plain values: binary to lower-case hex
    (a binary ``key`` becomes ``key_hex``), structs, lists and maps to compact
    JSON text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, BinaryType):
            cols.append(F.lower(F.hex(c)).alias(f"{f.name}_hex" if f.name == "key" else f.name))
        elif isinstance(f.dataType, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def manifest(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type, table rows and NULL (or NaN) cells.

    One aggregate over the table, then the one-row result is unpivoted."""
    aggs = [F.count("*").alias("__rows")] + [F.count_if(_missing(df, c)).alias(f"__n{i}")
                                             for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString())
                                 .alias("column_type"), F.col(f"__n{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)])
    return one.select(F.col("__rows").alias("row_count"), F.explode(entries).alias("e")).select(
        "e.column_name", "e.column_type", "row_count", "e.null_count")


def write_with_json_copy(df: DataFrame, path: str, json_path: str,
                         max_rows: int = JSON_COPY_MAX_ROWS) -> tuple[int, bool]:
    """Write ``df`` as Parquet, counting its rows during that same write, and
    also as JSON records when it has at most ``max_rows`` rows."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(obs.get["rows"])
    copied = 0 <= rows <= max_rows
    if copied:
        df.sparkSession.read.parquet(path).write.mode("overwrite").option("ignoreNullFields", "false").json(json_path)
    return rows, copied


# Bronze ingestion ---------------------------------------------------------------------

# Raw datasets of the data folder: table -> descriptor (amenities is split by dataset id).
RAW_DATASETS = {
    "mutations": Dataset("mutations", "immobilier"), "incomes": Dataset("incomes", "revenus"),
    "buildings": Dataset("buildings", "qualite_vie", key="imb_id"),
    "green_spaces": Dataset("green_spaces", "qualite_vie", key="identifiant"),
    "rail_stations": Dataset("rail_stations", "transport"), "bus_stops": Dataset("bus_stops", "transport"),
    "flow_counts": Dataset("flow_counts", "transport"), "air_quality": Dataset("air_quality", "qualite_vie",
                                                                            key="annee"),
    "zone_shapes": Dataset("zone_shapes", "zones"),
}
STATUS_SCHEMA = "dataset_id string, status string, row_count bigint, column_count int"


def partition_path(root: str, dataset_id: str, ingestion_date: str) -> str:
    return f"{root}/{dataset_id}/ingestion_date={ingestion_date}"


def ingest_one(df: DataFrame, ds: Dataset, root: str, ingestion_date: str) -> tuple[str, int]:
    """Land one dataset; returns (status, rows written).

    The row count and the manifest's NULL counts are observed during the
    Parquet write itself, so the dataset is scanned once; the JSON copy reads
    the written partition back, never the source.
    """
    spark = df.sparkSession
    path = partition_path(root, ds.dataset_id, ingestion_date)
    if committed(spark, path):
        return "skip", 0
    if df.isEmpty():
        return "empty", 0
    out = sanitize(add_lineage(df, ds, ingestion_date))
    stored = {f.name: (f"{f.name}_hex" if f.name == "key" and isinstance(f.dataType, BinaryType) else f.name)
              for f in df.schema.fields}
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")] + [F.count_if(_missing(out, stored[c])).alias(f"n{i}")
                                                  for i, c in enumerate(df.columns)]
    out.observe(obs, *metrics).write.mode("overwrite").parquet(path)
    got = obs.get
    rows = int(got["rows"])
    if rows <= JSON_COPY_MAX_ROWS:
        (spark.read.parquet(path).write.mode("overwrite").option("ignoreNullFields", "false")
         .json(f"{root}/_json/{ds.dataset_id}/ingestion_date={ingestion_date}"))
    entries = [(c, df.schema[c].dataType.simpleString(), rows, int(got[f"n{i}"]), ds.dataset_id, ingestion_date)
               for i, c in enumerate(df.columns)]
    (spark.createDataFrame(entries, "column_name string, column_type string, row_count bigint, null_count bigint, "
                                    "dataset_id string, ingestion_date string")
     .coalesce(1).write.mode("overwrite").json(f"{root}/_manifests/{ds.dataset_id}/ingestion_date={ingestion_date}"))
    return "ok", rows


def bronze_ingest(spark: SparkSession, datasets: list[tuple[Dataset, DataFrame | None]], root: str,
                  ingestion_date: str) -> DataFrame:
    """Land every dataset as a dated partition; one status row per dataset.

    A dataset given as None is absent.  Failures are caught per dataset so
    the others still run.
    """
    rows = []
    for ds, df in datasets:
        if df is None:
            rows.append((ds.dataset_id, "absent", 0, 0))
            continue
        try:
            status, n = ingest_one(df, ds, root, ingestion_date)
            rows.append((ds.dataset_id, status, n, len(df.columns)))
        except Exception:  # one dataset's failure must not stop the run
            rows.append((ds.dataset_id, "error", 0, len(df.columns)))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def raw_datasets(spark: SparkSession, base_dir: str) -> list[tuple[Dataset, DataFrame | None]]:
    """The raw tables of a data folder as datasets; amenities split by dataset id."""
    out: list[tuple[Dataset, DataFrame | None]] = [(ds, load(spark, base_dir, t)) for t, ds in RAW_DATASETS.items()]
    amen = load(spark, base_dir, "amenities")
    themes = amen.groupBy("dataset_id").agg(F.first("theme").alias("theme")).collect()
    for r in sorted(themes, key=lambda r: r["dataset_id"]):
        out.append((Dataset(r["dataset_id"], r["theme"] or "autre", key="record_id"),
                    amen.where(F.col("dataset_id") == r["dataset_id"])))
    return out


# Run date used by the jobs over a data folder (a run date is passed in, never read from the clock).
RUN_DATE = "2024-06-01"


def bronze_ingest_datasets(spark: SparkSession, base_dir: str, ingestion_date: str = RUN_DATE) -> DataFrame:
    """Land the folder's raw tables under a fresh bronze root."""
    return bronze_ingest(spark, raw_datasets(spark, base_dir), fresh_dir(spark, "bronze"), ingestion_date)


def ingestion_report_of(statuses: DataFrame) -> DataFrame:
    """Datasets and rows written per status."""
    return statuses.groupBy("status").agg(F.count("*").alias("datasets"),
                                          F.sum(F.when(F.col("status") == "ok", F.col("row_count"))
                                                .otherwise(F.lit(0))).cast("long").alias("rows"))


def ingestion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of one bronze run over the folder's raw tables."""
    return ingestion_report_of(bronze_ingest_datasets(spark, base_dir))


def read_bronze(spark: SparkSession, root: str, dataset_id: str, ingestion_date: str | None = None) -> DataFrame | None:
    """One dataset at its newest committed ingestion date, or at the given
    date; None when the dataset or the date is absent."""
    base = f"{root}/{dataset_id}"
    whole = committed(spark, base)  # written in one job with partitionBy
    dates = [d.split("=", 1)[1] for d in list_dirs(spark, base)
             if d.startswith("ingestion_date=") and (whole or committed(spark, f"{base}/{d}"))]
    if not dates:
        return None
    pick = ingestion_date if ingestion_date is not None else max(dates)
    if pick not in dates:
        return None
    return (spark.read.option("basePath", base).parquet(f"{base}/ingestion_date={pick}")
            .withColumn("ingestion_date", F.to_date(F.lit(pick))))


# Small jobs over a data folder -----------------------------------------------------------

def add_lineage_job(spark: SparkSession, base_dir: str, ingestion_date: str = RUN_DATE) -> DataFrame:
    ds = Dataset("green_spaces", "qualite_vie", "positif", "open_data", "parquet")
    out = add_lineage(load(spark, base_dir, "green_spaces"), ds, ingestion_date)
    return out.select("identifiant", "_ingested_at", "_dataset_id", "_indicateur", "_signe", "_source", "_format")


def sanitize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return sanitize(load(spark, base_dir, "stream_messages")).select("topic", "partition", "offset", "key_hex")


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest(load(spark, base_dir, "mutations"))


def write_json_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rail-station and flow-count tables, each with a JSON copy
    when small enough; report rows and whether a copy was written."""
    root = fresh_dir(spark, "json-copy")
    rows = []
    for t in ("rail_stations", "flow_counts"):
        n, copied = write_with_json_copy(load(spark, base_dir, t), f"{root}/{t}/ingestion_date={RUN_DATE}",
                                         f"{root}/_json/{t}/ingestion_date={RUN_DATE}")
        rows.append((t, n, copied))
    return spark.createDataFrame(rows, "table string, rows bigint, copied boolean")


# Reference SQL (DuckDB) --------------------------------------------------------------

ADD_LINEAGE_SQL = f"""
SELECT identifiant, '{RUN_DATE}' AS _ingested_at, 'green_spaces' AS _dataset_id, 'qualite_vie' AS _indicateur,
       'positif' AS _signe, 'open_data' AS _source, 'parquet' AS _format
FROM green_spaces
"""

SANITIZE_COLUMNS_SQL = """
SELECT topic, "partition", "offset", lower(hex(key)) AS key_hex FROM stream_messages
"""
