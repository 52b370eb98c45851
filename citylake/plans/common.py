"""Shared plumbing for jobs: reading tables and the zone model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.core import parse_district
from citylake.functions.points import point_from_latlon
from citylake.operators.zones import ZoneIndex, zone_model
from citylake.session import table_path

_ZONE_CACHE: dict[tuple, tuple[DataFrame, ZoneIndex]] = {}


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw table of the data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def input_state(spark: SparkSession, base_dir: str, *names: str) -> tuple:
    """A mark of the named tables' files (names, sizes, times) that changes when they do."""
    paths = [table_path(base_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.select("path", "length", "modificationTime").agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def zones_of(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ZoneIndex]:
    """Located zones and their three-level grid index, built once per session
    for each state of the zone table (both are small dimension plans)."""
    key = (spark.sparkContext.applicationId, base_dir, input_state(spark, base_dir, "zone_shapes"))
    if key not in _ZONE_CACHE:
        _ZONE_CACHE[key] = zone_model(load(spark, base_dir, "zone_shapes"), persist=True)
    return _ZONE_CACHE[key]


def district_zone_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(district int, zone_id, name)`` of every district zone row."""
    shapes = load(spark, base_dir, "zone_shapes")
    return shapes.where(F.col("level") == "district").select("district", "zone_id", "name")


def all_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per district number of the zone table."""
    return district_zone_ids(spark, base_dir).select("district").distinct()


def latlon_point(df: DataFrame) -> Column:
    return point_from_latlon("latitude", "longitude")


def located_district(spark: SparkSession, base_dir: str, df: DataFrame, point: Column,
                     name: str = "geo_district") -> DataFrame:
    """Add the district number of the district polygon containing ``point``."""
    _, index = zones_of(spark, base_dir)
    out = index.assign(df, point, levels=("district",), prefix="__z_")
    return out.withColumn(name, F.col("__z_district")["district"]).drop("__z_district")


def trees_by_parsed_district(amenities: DataFrame, dataset: str = "arbres") -> DataFrame:
    """Rows of one amenity dataset counted by the district parsed from text."""
    return (amenities.where(F.col("dataset_id") == dataset)
            .select(parse_district("arrondissement").alias("district"))
            .where(F.col("district").isNotNull())
            .groupBy("district").count())
