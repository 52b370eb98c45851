"""Facility counts, the KPI map, nearest stops and the streamed roll-ups on small made-up rows."""

from __future__ import annotations

import json
import math
import struct
from datetime import datetime

from pyspark.sql import functions as F
from citylake.plans.common import load
from citylake.streaming.rollups import hourly, read_rollup, run_rollup, stream_feed_counts_by_zone, stream_hourly_flows


def square(lon, lat, side):
    ring = [[lon, lat], [lon + side, lat], [lon + side, lat + side], [lon, lat + side], [lon, lat]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def wkb(lon, lat):
    return (b"\x01\x01\x00\x00\x00" + struct.pack("<dd", lon, lat)).hex().upper()


def write(spark, small_dir, folder, name, rows):
    """Rows given as dicts, with the columns of the sample table and null where a value is not given."""
    schema = load(spark, small_dir, name).schema
    filled = [tuple(row.get(c) for c in schema.names) for row in rows]
    spark.createDataFrame(filled, schema).write.parquet(f"{folder}/{name}.parquet")


ZONES = [
    {"zone_key": "a", "level": "district", "zone_id": "1", "district": 1, "name": "One", "geometry": square(2.30, 48.85, 0.02)},
    {"zone_key": "b", "level": "district", "zone_id": "2", "district": 2, "name": "Two"},
    {"zone_key": "c", "level": "neighbourhood", "zone_id": "N1", "district": 1, "parent_id": "1",
     "geometry": square(2.30, 48.85, 0.01)},
]


def test_hourly_rollup_resumes_and_counts_late_rows(spark, tmp_path):
    schema = "id_site string, t string, mode string, nb_usagers double, q double"

    def drop(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/log")
        run_rollup(stream, hourly, f"{tmp_path}/out")
        parts = read_rollup(spark, f"{tmp_path}/out", hourly(spark.createDataFrame([], schema)))
        totals = parts.groupBy("id_site", "mode", "hour").agg(F.sum("volume").alias("v"), F.sum("readings").alias("n"))
        return {(r.id_site, r["mode"], r.h): (r.v, r.n) for r in totals.withColumn("h", F.hour("hour")).collect()}

    drop([("s", "2024-01-01T10:15:00+01:00", " Vélos ", 3.0, 9.0), ("s", "2024-01-01T11:00:00+01:00", "vélos", None, 4.0)])
    assert run() == {("s", "vélos", 9): (3.0, 1), ("s", "vélos", 10): (4.0, 1)}
    drop([("s", "2024-01-01T09:59:00Z", "VÉLOS", float("nan"), None), ("s", "no time", "vélos", 5.0, None)])
    late = {("s", "vélos", 9): (4.0, 2), ("s", "vélos", 10): (4.0, 1)}
    assert run() == late
    assert run() == late


def test_streamed_volumes_add_up_to_the_table(spark, small_dir):
    table = load(spark, small_dir, "flow_counts").where(F.try_to_timestamp("t").isNotNull())
    volume = F.coalesce(F.nanvl("nb_usagers", F.lit(None)), F.nanvl("q", F.lit(None)), F.lit(1.0))
    want = table.agg(F.sum(volume), F.count("*")).first()
    assert tuple(stream_hourly_flows(spark, small_dir).agg(F.sum("volume"), F.sum("readings")).first()) == tuple(want)


def test_city_objects_count_once_where_they_are_now(spark, small_dir, tmp_path):
    def message(offset, feed, record):
        value = json.dumps({"_dataset_id": feed, "_fetched_at": f"2024-01-01T00:00:{offset:02d}+00:00", "record": record})
        return {"topic": "t", "partition": 0, "offset": offset, "value": value, "timestamp": datetime(2024, 1, 1)}

    here = {"lon": 2.305, "lat": 48.855}
    write(spark, small_dir, tmp_path, "zone_shapes", ZONES)
    write(spark, small_dir, tmp_path, "stream_messages", [
        message(1, "sanisettes", {"geo_point_2d": here}), message(2, "sanisettes", {"geo_point_2d": here}),
        message(3, "chantiers", {"identifiant": "w", "cp_arrondissement": "75001", "geo_point_2d": here}),
        message(4, "chantiers", {"identifiant": "w", "cp_arrondissement": "75002"}),
        message(5, "anomalies", {"object_id": 8, "arrondissement": "75102", "geo_point_2d": here}),
        message(6, "anomalies", {"geo_point_2d": here})])
    got = {r.zone_id: (r.toilets, r.worksites, r.street_reports) for r in stream_feed_counts_by_zone(spark, str(tmp_path)).collect()}
    assert got == {"1": (1, 0, 1), "2": (0, 1, 0), "N1": (1, 1, 1)}
