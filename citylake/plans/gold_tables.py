"""Gold tables kept up to date from the newest night of the silver layer.

A silver table is a folder of dated partitions, ``<table>/ingestion_date=<night>``,
which may be divided further by ``dataset_id``.  Each gold table is a versioned
folder.  The ledger beside them records which night and which files every version
was made from and how many rows it holds, so that

* a night that is already in a gold table is not loaded again,
* a dataset missing from a night keeps its gold table, and
* the report needs no count of tables that did not change.

A version is written before its ledger entry.  If a run ends between the two, the
next one repeats the load, which gives the same table again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citylake.plans.lake import committed, latest_version, list_dirs, next_version_path, path_exists

LEDGER_SCHEMA = "dataset string, night string, source bigint, mode string, rows bigint, version string, loaded_at timestamp"
REPORT_SCHEMA = "dataset string, mode string, status string, rows bigint, message string"


@dataclass(frozen=True)
class GoldTable:
    """One gold table: its silver table, the part of it if several share one, and its key if it has any."""

    name: str
    silver: str
    key: str | None = None
    part: str | None = None

    @property
    def mode(self) -> str:
        return "upsert" if self.key else "replace"


#: Gold tables with a silver table of their own; amenity datasets share one (see ``amenity_tables``).
TABLES = [GoldTable("buildings", "buildings", "imb_id"), GoldTable("green_spaces", "green_spaces", "identifiant"),
          GoldTable("air_quality", "air_quality", "annee"), GoldTable("rail_stations", "rail_stations"),
          GoldTable("bus_stops", "bus_stops"), GoldTable("mutations", "mutations")]
#: Amenity datasets whose records keep their id from night to night.
KEYED_AMENITIES = ("arbres", "equipements_frais")


def amenity_tables(datasets: list[str]) -> list[GoldTable]:
    """A gold table for each dataset of the amenities table."""
    return [GoldTable(d, "amenities", "record_id" if d in KEYED_AMENITIES else None, d) for d in sorted(datasets)]


def silver_nights(spark: SparkSession, silver_root: str, tables: list[GoldTable]) -> list[str]:
    """All nights of which any of the tables has a complete partition, oldest first."""
    nights = set()
    for silver in {t.silver for t in tables}:
        nights |= {d.removeprefix("ingestion_date=") for d in list_dirs(spark, f"{silver_root}/{silver}")
                   if d.startswith("ingestion_date=") and committed(spark, f"{silver_root}/{silver}/{d}")}
    return sorted(nights)


def read_night(spark: SparkSession, silver_root: str, table: GoldTable, night: str) -> DataFrame | None:
    """The table's silver rows of one night, or None when it has none."""
    folder = f"{silver_root}/{table.silver}/ingestion_date={night}"
    path = f"{folder}/dataset_id={table.part}" if table.part else folder
    if not (committed(spark, folder) and path_exists(spark, path)):
        return None
    return spark.read.option("basePath", folder).parquet(path)


def merged(current: DataFrame | None, night: DataFrame, key: str | None) -> DataFrame:
    """The gold table after loading one night.

    Without a key it is the night's rows.  With one it holds a single row per key,
    the night's where both have it, and the night's rows without a key.
    """
    if key is None:
        return night
    fresh = night.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(night.where(F.col(key).isNull()))
    if current is None:
        return fresh
    old = current.where(F.col(key).isNotNull()).join(night.select(key), key, "left_anti")
    return old.unionByName(fresh, allowMissingColumns=True)


def read_ledger(spark: SparkSession, gold_root: str) -> dict[str, dict]:
    """The last entry of each gold table (one small row per table)."""
    path = f"{gold_root}/_ledger"
    if not path_exists(spark, path):
        return {}
    last = spark.read.schema(LEDGER_SCHEMA).parquet(path).groupBy("dataset").agg(F.max_by(F.struct("*"), F.struct("loaded_at", "version")).alias("entry"))
    return {r["dataset"]: r["entry"].asDict() for r in last.collect()}


def source_mark(rows: DataFrame) -> int:
    """A mark of the files behind a night's rows, which changes when they are written anew."""
    files = rows.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(rows.inputFiles())
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def load_table(spark: SparkSession, silver_root: str, gold_root: str, table: GoldTable, night: str, last: dict | None) -> tuple[str, int, dict | None]:
    """Load one night into one gold table: status, rows of the gold table, and a new ledger entry if it was written."""
    held = last["rows"] if last else 0
    rows = read_night(spark, silver_root, table, night)
    if rows is None:
        return "absent", held, None
    mark = source_mark(rows)
    if last and (last["night"], last["source"]) == (night, mark):
        return "unchanged", held, None
    folder, seen = f"{gold_root}/{table.name}", Observation()
    path = next_version_path(spark, folder)
    new = merged(latest_version(spark, folder), rows, table.key)
    new.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    entry = {"dataset": table.name, "night": night, "source": mark, "mode": table.mode, "rows": int(seen.get["rows"]), "version": path.rsplit("/", 1)[1]}
    return "loaded", entry["rows"], entry


def load_newest_night(spark: SparkSession, silver_root: str, gold_root: str, tables: list[GoldTable]) -> DataFrame:
    """Bring every gold table up to the newest silver night; one report row per table.

    ``status`` is loaded, unchanged (the table holds this night already), absent
    (no such dataset that night) or error, with the reason in ``message``; ``rows``
    is the size of the gold table afterwards.  An error leaves its table as it was
    and doesn't stop the others.
    """
    nights, ledger, report, entries = silver_nights(spark, silver_root, tables), read_ledger(spark, gold_root), [], []
    for table in tables:
        last = ledger.get(table.name)
        try:
            status, rows, entry = load_table(spark, silver_root, gold_root, table, nights[-1], last) if nights else ("absent", 0, None)
            report.append((table.name, table.mode, status, rows, None))
            entries += [entry] if entry else []
        except Exception as problem:
            report.append((table.name, table.mode, "error", last["rows"] if last else 0, f"{type(problem).__name__}: {problem}"[:1000]))
    if entries:
        (spark.createDataFrame(entries, LEDGER_SCHEMA.rsplit(",", 1)[0]).withColumn("loaded_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(f"{gold_root}/_ledger"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def read_gold(spark: SparkSession, gold_root: str, name: str) -> DataFrame | None:
    """The newest version of a gold table."""
    return latest_version(spark, f"{gold_root}/{name}")
