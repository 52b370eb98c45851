"""Streams that keep small partial results per micro-batch and combine them when read.

A micro-batch is reduced to one row per key and written to a folder of its own,
which a replay overwrites with the same rows.  Sums and newest values combine in
any order, so neither restarts nor late rows change the result, and no batch
rewrites what earlier ones stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.core import in_district_range, nan_to_null
from citylake.functions.points import point_from_latlon
from citylake.operators import measures as M
from citylake.plans.common import load, zones_of
from citylake.plans.kpis import KEYS, LEVELS, every_zone, keyed
from citylake.plans.zone_maps import on_every_zone
from citylake.session import fresh_dir, table_path
from citylake.streaming.envelopes import MESSAGE_SCHEMA, merge_objects, object_updates, object_values, parse_envelopes
from citylake.streaming.jobs import read_log_stream

# Feed -> the record field that names one object.
OBJECT_KEYS = {"sanisettes": "geo_point_2d", "chantiers": "identifiant", "anomalies": "object_id"}
OBJECT_FIELDS = ["geo_point_2d", "arrondissement", "cp_arrondissement"]


def run_rollup(stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame], root: str) -> None:
    """Drain the stream into one folder of reduced rows per micro-batch under ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{root}/parts/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_rollup(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """The reduced rows of all micro-batches, with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(f"{root}/parts/batch=*")


# Hourly traffic -------------------------------------------------------------------

def hourly(counts: DataFrame) -> DataFrame:
    """Volume and number of readings per site, mode and UTC hour."""
    time = F.when(F.col("t").rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp("t"))
    volume = F.coalesce(nan_to_null("nb_usagers"), nan_to_null("q"), F.lit(1.0))
    rows = counts.select("id_site", F.lower(F.trim("mode")).alias("mode"),
                         F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600).alias("hour"), volume.alias("volume"))
    return rows.where(F.col("hour").isNotNull()).groupBy("id_site", "mode", "hour").agg(
        F.sum("volume").alias("volume"), F.count("*").alias("readings"))


def stream_hourly_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-hour traffic counts, read as a stream, rolled up to hours."""
    root = fresh_dir(spark, "hourly-flows")
    counts = load(spark, base_dir, "flow_counts")
    run_rollup(read_log_stream(spark, table_path(base_dir, "flow_counts"), schema=counts.schema), hourly, root)
    parts = read_rollup(spark, root, hourly(counts))
    return parts.groupBy("id_site", "mode", "hour").agg(F.sum("volume").alias("volume"), F.sum("readings").alias("readings"))


# City objects per zone ------------------------------------------------------------

def city_objects(messages: DataFrame) -> DataFrame:
    """Newest fields of each toilet, worksite and street report named in the messages."""
    return merge_objects(object_updates(parse_envelopes(messages), OBJECT_KEYS, OBJECT_FIELDS))


def objects_by_zone(spark: SparkSession, base_dir: str, objects: DataFrame) -> DataFrame:
    """Toilets, worksites and street reports on every zone of the zone table."""
    shapes = load(spark, base_dir, "zone_shapes")
    located, index = zones_of(spark, base_dir)
    place = F.from_json("geo_point_2d", "struct<lon:double,lat:double>")
    code = F.when(F.col("dataset_id") == "chantiers", F.col("cp_arrondissement")).otherwise(F.col("arrondissement"))
    district = in_district_range(F.regexp_extract(code, r"^\s*750(\d\d)\s*$", 1).try_cast("int"))
    rows = keyed(object_values(objects), index, point_from_latlon(place["lat"], place["lon"]), LEVELS,
                 every_zone(shapes, located), district)
    return on_every_zone(shapes, M.counts_by_dataset(
        rows, KEYS, {"toilets": "sanisettes", "worksites": "chantiers", "street_reports": "anomalies"}))


def stream_feed_counts_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current toilets, worksites and street reports per zone from the message log, read as a stream."""
    root = fresh_dir(spark, "city-objects")
    run_rollup(read_log_stream(spark, table_path(base_dir, "stream_messages")), city_objects, root)
    empty = city_objects(spark.createDataFrame([], MESSAGE_SCHEMA))
    return objects_by_zone(spark, base_dir, merge_objects(read_rollup(spark, root, empty)))
