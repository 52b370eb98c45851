"""What the feeds did over time: missed refreshes and how full bike stations were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.functions.core import to_double
from citylake.plans.common import load
from citylake.session import fresh_dir, table_path
from citylake.streaming.envelopes import MESSAGE_SCHEMA, parse_envelopes
from citylake.streaming.jobs import PARSEABLE_SQL, DATASET_SQL, REFRESH_SECONDS, read_log_stream
from citylake.streaming.rollups import read_rollup, run_rollup

# Missed refreshes -----------------------------------------------------------------

def fetch_times(messages: DataFrame) -> DataFrame:
    """The distinct ``(dataset_id, fetched_ts)`` of messages whose value is a JSON object."""
    kind = F.schema_of_variant(F.try_parse_json("value"))
    return (parse_envelopes(messages.where(kind.startswith("OBJECT"))).select("dataset_id", "fetched_ts")
            .where(F.col("fetched_ts").isNotNull()).distinct())


def outages(fetches: DataFrame, refresh_seconds: int = REFRESH_SECONDS) -> DataFrame:
    """One row per fetch that no other of its feed followed in time.

    The last fetch of a feed counts as missed once any feed has gone on for longer
    than the refresh time; ``resumed_at`` is then NULL.  Each feed's fetches are
    ordered within days, and the days among themselves, so no task orders all of them.
    """
    rows = fetches.distinct().withColumn("day", F.to_date("fetched_ts"))
    days = rows.groupBy("dataset_id", "day").agg(F.min("fetched_ts").alias("first"))
    next_day = F.lead("first").over(Window.partitionBy("dataset_id").orderBy("day"))
    next_fetch = F.lead("fetched_ts").over(Window.partitionBy("dataset_id", "day").orderBy("fetched_ts"))
    followed = (rows.withColumn("next", next_fetch)
                .join(days.select("dataset_id", "day", next_day.alias("next_day")), ["dataset_id", "day"])
                .withColumn("resumed_at", F.coalesce("next", "next_day")))
    due = F.col("fetched_ts") + F.make_interval(secs=F.lit(refresh_seconds))
    latest = fetches.agg(F.max("fetched_ts")).scalar()
    return followed.where(F.coalesce("resumed_at", latest) > due).select(
        "dataset_id", F.col("fetched_ts").alias("last_fetched_at"), due.alias("overdue_at"), "resumed_at")


def run_fetch_stream(spark: SparkSession, log_path: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the fetch times of each micro-batch of the log under ``root``."""
    run_rollup(read_log_stream(spark, log_path, max_files_per_trigger), fetch_times, root)


def read_outages(spark: SparkSession, root: str) -> DataFrame:
    """The outages in all fetch times kept so far; late ones split, shorten or remove what was found before."""
    return outages(read_rollup(spark, root, fetch_times(spark.createDataFrame([], MESSAGE_SCHEMA))))


def stream_feed_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time a feed missed its refresh, from the message log read as a stream."""
    root = fresh_dir(spark, "feed-fetches")
    run_fetch_stream(spark, table_path(base_dir, "stream_messages"), root)
    return read_outages(spark, root)


# Bike stations by hour ------------------------------------------------------------

READING_SCHEMA = "struct<stationcode:string,numbikesavailable:string,capacity:string>"


def station_readings(messages: DataFrame, dataset: str = "velib") -> DataFrame:
    """One reading per station and fetch time, the last by broker time, partition and offset."""
    rows = parse_envelopes(messages).where(F.col("parsed") & (F.col("dataset_id") == dataset) & F.col("fetched_ts").isNotNull())
    rows = rows.withColumn("record", F.from_json("record_json", READING_SCHEMA)).where("record.stationcode is not null")
    newest = F.max_by("record", F.struct("timestamp", "partition", "offset"))
    return rows.groupBy(F.col("record.stationcode").alias("station_code"), "fetched_ts").agg(newest.alias("record")).select(
        "station_code", "fetched_ts", to_double("record.numbikesavailable").alias("bikes"), to_double("record.capacity").alias("capacity"))


def availability(readings: DataFrame, time_zone: str = "Europe/Paris") -> DataFrame:
    """Mean bikes and how often a station was empty or full, per station and local hour of the day."""
    hour = F.hour(F.convert_timezone(None, F.lit(time_zone), F.col("fetched_ts").cast("timestamp_ntz")))
    sized = F.col("capacity") > 0
    return (readings.where("bikes is not null").groupBy("station_code", hour.alias("hour")).agg(
        F.count("*").alias("readings"), F.avg("bikes").alias("mean_bikes"),
        F.avg(F.when(F.col("bikes") == 0, 100.0).otherwise(0.0)).alias("empty_share"),
        F.avg(F.when(sized, F.when(F.col("bikes") >= F.col("capacity"), 100.0).otherwise(0.0))).alias("full_share")))


def bike_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each bike station is empty or full at each hour of the day."""
    return availability(station_readings(load(spark, base_dir, "stream_messages")))


# Reference SQL (DuckDB) -------------------------------------------------------------

_FETCHED_SQL = "CAST(timezone('UTC', TRY_CAST(json_extract_string(value, '$._fetched_at') AS TIMESTAMPTZ)) AS TIMESTAMP)"

STREAM_FEED_OUTAGES_SQL = f"""
WITH f AS (SELECT DISTINCT {DATASET_SQL} AS dataset_id, {_FETCHED_SQL} AS f FROM stream_messages
           WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
n AS (SELECT *, lead(f) OVER (PARTITION BY dataset_id ORDER BY f) AS resumed, max(f) OVER () AS latest FROM f WHERE f IS NOT NULL)
SELECT dataset_id, f AS last_fetched_at, f + INTERVAL 300 SECOND AS overdue_at, resumed AS resumed_at
FROM n WHERE coalesce(resumed, latest) > f + INTERVAL 300 SECOND
"""

BIKE_AVAILABILITY_SQL = f"""
WITH m AS (SELECT json_extract_string(value, '$.record.stationcode') AS s, {_FETCHED_SQL} AS f, "timestamp", "partition", "offset",
                  TRY_CAST(json_extract_string(value, '$.record.numbikesavailable') AS DOUBLE) AS bikes,
                  TRY_CAST(nullif(json_extract_string(value, '$.record.capacity'), 'NaN') AS DOUBLE) AS capacity
           FROM stream_messages WHERE {PARSEABLE_SQL} AND {DATASET_SQL} = 'velib'),
r AS (SELECT * FROM m WHERE s IS NOT NULL AND f IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY s, f ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT s AS station_code, CAST(hour(timezone('Europe/Paris', timezone('UTC', f))) AS INTEGER) AS hour, count(*) AS readings,
       avg(bikes) AS mean_bikes, 100.0 * count(*) FILTER (bikes = 0) / count(*) AS empty_share,
       100.0 * count(*) FILTER (capacity > 0 AND bikes >= capacity) / nullif(count(*) FILTER (capacity > 0), 0) AS full_share
FROM r WHERE bikes IS NOT NULL GROUP BY ALL
"""
