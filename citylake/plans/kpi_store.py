"""The stored KPI tables of districts, neighbourhoods and blocks, and the questions asked of them.

The store is one table partitioned by level and year.  A lookup names zones and
years in a small table of requests, and Spark reads only the partitions that the
requests name.  A section (housing, quality, ...) that a zone lacks in a year is
answered from the latest year in which the zone has it.  Those rows are kept in a
second table, one row per zone, so that a lookup never reads the years between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.plans.common import load
from citylake.session import fresh_dir

KEYS = ["level", "zone_id", "year"]
#: Each section's column prefix and the measure that tells whether a year has the section.
SECTIONS = {"housing": "median_price", "quality": "trees", "transport": "rail_stations", "leisure": "cinemas", "services": "schools"}
#: What a timeline shows of every year.
TIMELINE = ["housing_median_price", "quality_score", "transport_score", "leisure_score", "services_score", "global_score", "housing_social_share"]
#: Measures of a comparison in which the lower value is better; in all others it is the higher one.
LOWER_IS_BETTER = {"housing_median_price", "housing_affordability_years", "quality_worksites", "quality_street_reports", "quality_no2",
                   "quality_pm25", "transport_flow_motorised", "transport_motorised_share"}


def section_columns(kpis: DataFrame, section: str) -> list[str]:
    return [c for c in kpis.columns if c.startswith(f"{section}_")]


def write_store(kpis: DataFrame, path: str) -> str:
    """Write KPI rows (``level``, ``zone_id``, ``year`` and measures) as a store; repeated rows are kept once."""
    rows = kpis.dropDuplicates(KEYS)
    rows.repartition("level", "year").write.partitionBy("level", "year").parquet(f"{path}/kpis")
    latest = [F.max_by(F.struct("year", *section_columns(kpis, s)), F.when(F.col(f"{s}_{mark}").isNotNull(), F.col("year"))).alias(s)
              for s, mark in SECTIONS.items()]
    rows.groupBy("level", "zone_id").agg(*latest).repartition("level").write.partitionBy("level").parquet(f"{path}/latest_sections")
    return path


def stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/kpis").withColumn("year", F.col("year").cast("int"))


def latest_years(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored year of each level, read from the partitions' names alone."""
    return stored(spark, path).select("level", "year").distinct().groupBy("level").agg(F.max("year").alias("latest"))


def lookup(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """All measures for requested zones (``level``, ``zone_id``, ``year``; a null year asks for the level's latest).

    Unknown zones and years give no row, and equal answers appear once.  Each
    section adds ``<section>_year``: the year that its measures are from.  Only
    measures that are null are filled from another year.
    """
    asked = (requests.join(F.broadcast(latest_years(spark, path)), "level")
             .select("level", "zone_id", F.coalesce("year", "latest").alias("year")).distinct().where("year between 1000 and 9999"))
    rows = stored(spark, path).join(asked, KEYS)
    donors = spark.read.parquet(f"{path}/latest_sections")
    filled = rows.join(donors, ["level", "zone_id"], "left")
    columns: list[Column] = [F.col(k) for k in KEYS]
    for section, mark in SECTIONS.items():
        lent = F.col(f"{section}_{mark}").isNull() & F.col(f"{section}.{section}_{mark}").isNotNull()
        columns += [F.when(lent, F.coalesce(c, f"{section}.{c}")).otherwise(F.col(c)).alias(c) for c in section_columns(rows, section)]
        columns.append(F.when(lent, F.col(f"{section}.year")).otherwise(F.col("year")).alias(f"{section}_year"))
    others = [c for c in rows.columns if c not in KEYS and not any(c.startswith(f"{s}_") for s in SECTIONS)]
    return filled.select(*columns, *others)


def timeline(spark: SparkSession, path: str, zones: DataFrame, names: DataFrame) -> DataFrame:
    """Price, share of social housing and all scores of the given ``zones`` (``level``, ``zone_id``), year by year.

    ``position`` numbers each zone's years from 1; ``names`` adds ``name`` by level and zone.
    """
    rows = stored(spark, path).join(zones.select("level", "zone_id").distinct(), ["level", "zone_id"])
    position = F.row_number().over(Window.partitionBy("level", "zone_id").orderBy("year")).alias("position")
    return rows.join(names.select("level", "zone_id", "name"), ["level", "zone_id"], "left").select("level", "zone_id", "name", "year", position, *TIMELINE)


def compare(spark: SparkSession, path: str, pairs: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Two zones of a level side by side for one year, one row per measure.

    ``pairs`` has ``level``, ``zone_a``, ``zone_b`` and ``year`` (null: the latest).  A
    pair of equal zones, or with a zone that has no row that year, gives nothing.
    ``winner`` is ``a`` or ``b``, and null on a tie or where a value is missing.
    """
    valid = (pairs.where("zone_a <> zone_b").join(F.broadcast(latest_years(spark, path)), "level")
             .select("level", "zone_a", "zone_b", F.coalesce("year", "latest").alias("year")).distinct().where("year between 1000 and 9999"))
    rows = stored(spark, path)
    measures = measures or [c for c in rows.columns if c not in KEYS]
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), F.lit(m in LOWER_IS_BETTER).alias("low")) for m in measures))
    held = rows.select(*KEYS, values.alias("values"))
    both = (valid.join(held.select("level", "year", F.col("zone_id").alias("zone_a"), F.col("values").alias("a")), ["level", "year", "zone_a"])
            .join(held.select("level", "year", F.col("zone_id").alias("zone_b"), F.col("values").alias("b")), ["level", "year", "zone_b"]))
    a, b = F.col("value_a"), F.col("value_b")
    return (both.select("level", "year", "zone_a", "zone_b", F.inline(F.arrays_zip("a", "b")))
            .select("level", "year", "zone_a", "zone_b", "a.measure", F.col("a.value").alias("value_a"), F.col("b.value").alias("value_b"), F.col("a.low").alias("low"))
            .withColumn("winner", F.when(a == b, None).when((a < b) == F.col("low"), "a").when(a.isNotNull() & b.isNotNull(), "b")).drop("low"))


# Jobs over a data folder ------------------------------------------------------------

def _store_of(spark: SparkSession, base_dir: str) -> str:
    return write_store(load(spark, base_dir, "zone_kpis"), fresh_dir(spark, "kpi-store"))


def zone_kpi_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measure of every current zone for its level's latest year, missing sections from earlier years."""
    zones = load(spark, base_dir, "zone_shapes").select("level", "zone_id", F.lit(None).cast("int").alias("year"))
    return lookup(spark, _store_of(spark, base_dir), zones)


def zone_kpi_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and scores over the years for every current zone of all three levels."""
    zones = load(spark, base_dir, "zone_shapes")
    return timeline(spark, _store_of(spark, base_dir), zones, zones)


def zone_kpi_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every neighbourhood compared with the next one of its district, in the latest year."""
    zones = load(spark, base_dir, "zone_shapes").where("level = 'neighbourhood'")
    following = F.lead("zone_id").over(Window.partitionBy("parent_id").orderBy("zone_id"))
    pairs = zones.select("level", F.col("zone_id").alias("zone_a"), following.alias("zone_b"), F.lit(None).cast("int").alias("year"))
    return compare(spark, _store_of(spark, base_dir), pairs)


# Reference SQL (DuckDB) --------------------------------------------------------------

ZONE_KPI_TIMELINE_SQL = f"""
SELECT k.level, k.zone_id, z.name, k.year, row_number() OVER (PARTITION BY k.level, k.zone_id ORDER BY k.year) AS position,
       {", ".join(f"k.{c}" for c in TIMELINE)}
FROM (SELECT DISTINCT * FROM zone_kpis) k JOIN zone_shapes z ON z.level = k.level AND z.zone_id = k.zone_id
"""


def _section_sql(section: str, mark: str) -> str:
    """The latest year in which a zone has a section, and the year used for it."""
    return f"""(SELECT max(o.year) FROM k o WHERE o.level = r.level AND o.zone_id = r.zone_id AND o.{section}_{mark} IS NOT NULL) AS {section}_latest"""


ZONE_KPI_LOOKUP_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM zone_kpis),
r AS (SELECT k.level, k.zone_id, k.year, {", ".join(f"k.{s}_{m} IS NOT NULL AS {s}_own" for s, m in SECTIONS.items())}
      FROM k JOIN zone_shapes z ON z.level = k.level AND z.zone_id = k.zone_id
      WHERE k.year = (SELECT max(year) FROM k o WHERE o.level = k.level)),
d AS (SELECT r.*, {", ".join(_section_sql(s, m) for s, m in SECTIONS.items())} FROM r)
SELECT level, zone_id, year, {", ".join(f"CASE WHEN {s}_own OR {s}_latest IS NULL THEN year ELSE {s}_latest END AS {s}_year" for s in SECTIONS)}
FROM d
"""
