"""The scheduled run: raw files to bronze, silver and gold in one call.

1. Bronze: every raw dataset lands as a dated partition (skipped when that
   partition already committed), with lineage, a manifest and a status row.
2. Silver: each dataset is read back from its bronze partition, its columns
   restored to their raw types from the manifest (bronze stores structs and
   lists as JSON text and binary as hex), cleaned, located and written as a
   dated silver partition.
3. Gold: the newest silver night is loaded into the gold tables, and the KPI
   table of all three zone levels is rebuilt and upserted.

A table that fails is reported with its reason, and the others still run.  A
second run with the same date skips every landed partition and every gold table
that holds it, and writes a new, identical KPI version, so re-running after a
failure is safe.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType, _parse_datatype_string

from citylake.operators.zones import zone_model
from citylake.plans import kpis, lake, silver
from citylake.plans.gold_tables import GoldTable, load_newest_night
from citylake.session import fresh_dir

LINEAGE = ["_ingested_at", "_dataset_id", "_indicateur", "_signe", "_source", "_format"]
SUMMARY_SCHEMA = "stage string, dataset string, status string, rows bigint, message string"
# The silver tables as gold tables: keyed records outlive the night that brought them.
GOLD_TABLES = [GoldTable("sales", "sales"), GoldTable("income", "income"), GoldTable("buildings", "buildings", "imb_id"),
               GoldTable("amenities", "amenities"), GoldTable("green_spaces", "green_spaces"), GoldTable("transit", "transit"),
               GoldTable("flow_counts", "flow_counts"), GoldTable("air_quality", "air_quality")]


def restore_types(spark: SparkSession, root: str, dataset_id: str, df: DataFrame, ingestion_date: str) -> DataFrame:
    """Undo the bronze sanitizing with the column types the manifest recorded."""
    types = {r["column_name"]: r["column_type"] for r in spark.read.json(
        f"{root}/_manifests/{dataset_id}/ingestion_date={ingestion_date}").select("column_name", "column_type")
        .collect()}
    cols = []
    for name, type_text in types.items():
        t = _parse_datatype_string(type_text)
        if isinstance(t, BinaryType):
            src = f"{name}_hex" if name == "key" else name
            cols.append(F.unhex(F.col(src)).alias(name))
        elif isinstance(t, (StructType, ArrayType, MapType)):
            cols.append(F.from_json(F.col(name), type_text).alias(name))
        else:
            cols.append(F.col(f"`{name}`").cast(t).alias(name))
    return df.select(*cols)


def bronze_table(spark: SparkSession, root: str, dataset_id: str, ingestion_date: str) -> DataFrame | None:
    df = lake.read_bronze(spark, root, dataset_id, ingestion_date)
    return None if df is None else restore_types(spark, root, dataset_id, df, ingestion_date)


def write_silver(df: DataFrame, root: str, name: str, ingestion_date: str) -> tuple[str, int]:
    path = f"{root}/{name}/ingestion_date={ingestion_date}"
    if lake.committed(df.sparkSession, path):
        return "skip", 0
    if df.isEmpty():
        return "empty", 0
    rows, _ = lake.write_with_json_copy(df, path, f"{root}/_json/{name}/ingestion_date={ingestion_date}", max_rows=-1)
    return "ok", rows


def nightly_run(spark: SparkSession, base_dir: str, root: str, ingestion_date: str,
                current_year: int = kpis.CURRENT_YEAR,
                transforms: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Run bronze, silver and gold for one date; one summary row per table written.

    ``transforms`` registers extra silver tables: bronze dataset id -> a
    ``DataFrame -> DataFrame`` transform (``lambda df: df`` passes a dataset
    through unchanged).  They run after the built-in cleaning jobs, with the
    same failure isolation.
    """
    bronze_root, silver_root = f"{root}/bronze", f"{root}/silver"
    statuses = lake.bronze_ingest(spark, lake.raw_datasets(spark, base_dir), bronze_root, ingestion_date)
    summary = [("bronze", r["dataset_id"], r["status"], r["row_count"], None) for r in statuses.collect()]
    landed = {r[1] for r in summary if r[2] in ("ok", "skip")}

    def table(name):
        if name not in landed:
            raise LookupError(f"{name} did not land")
        return bronze_table(spark, bronze_root, name, ingestion_date)

    @cache
    def index():
        return zone_model(table("zone_shapes"), persist=True)[1]

    amenity_ids = sorted(d for d in landed if d not in lake.RAW_DATASETS)
    amenities = None
    for d in amenity_ids:
        part = table(d)
        amenities = part if amenities is None else amenities.unionByName(part)
    jobs = {
        "sales": lambda: silver.clean_sales(table("mutations"), index()),
        "income": lambda: silver.clean_income(table("incomes")),
        "buildings": lambda: silver.clean_buildings(table("buildings"), index()),
        "amenities": lambda: silver.clean_amenities(amenities, index()),
        "green_spaces": lambda: silver.clean_green_spaces(table("green_spaces"), index()),
        "transit": lambda: silver.clean_transit(table("rail_stations"), table("bus_stops"), index()),
        "flow_counts": lambda: silver.clean_flow_counts(table("flow_counts"), index()),
        "air_quality": lambda: silver.clean_air_quality(table("air_quality")),
    }
    for dataset_id, fn in (transforms or {}).items():
        jobs[dataset_id] = (lambda d=dataset_id, f=fn: f(table(d)))
    for name, job in jobs.items():
        try:
            summary.append(("silver", name, *write_silver(job(), silver_root, name, ingestion_date), None))
        except Exception as problem:  # a failed table is reported; the others still run
            summary.append(("silver", name, "error", 0, f"{type(problem).__name__}: {problem}"[:1000]))
    for r in load_newest_night(spark, silver_root, f"{root}/gold", GOLD_TABLES).collect():
        summary.append(("gold", r["dataset"], {"loaded": "ok", "unchanged": "skip"}.get(r["status"], r["status"]), r["rows"], r["message"]))
    gold = kpis.build_kpi_table(spark, base_dir, kpis.LEVELS, f"{root}/gold/kpis", current_year)
    summary.append(("gold", "kpis", "ok", gold.count(), None))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def nightly_batch_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scheduled run over the folder's raw tables into a fresh lake."""
    return nightly_run(spark, base_dir, fresh_dir(spark, "lake"), lake.RUN_DATE)
