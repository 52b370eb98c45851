"""Current feed state: merge rules, batch/stream equality, restarts and freshness."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from citylake.streaming.envelopes import MESSAGE_SCHEMA, current_state, field_updates, parse_envelopes


def env(dataset, fetched, record, unique="id"):
    return json.dumps({"_dataset_id": dataset, "_unique_key": unique, "_fetched_at": fetched, "record": record})


def msg(offset, value, ts="2024-01-01 00:00:00", key=b"k", topic="feed.velib"):
    return (topic, 0, offset, bytearray(key) if key is not None else None, value,
            datetime.fromisoformat(ts))


# Made-up feed messages for the test, including a cut-short envelope.
MESSAGES = [
    msg(0, env("velib", "2024-01-01T00:00:00+00:00", {"id": "s1", "cap": 10, "name": "A"})),
    msg(1, env("velib", "2024-01-01T00:10:00+00:00", {"id": "s1", "cap": None})),
    msg(2, env("velib", "2024-01-01T00:05:00+00:00", {"id": "s1", "cap": 99, "name": "old"})),
    msg(3, env("velib", "2024-01-01T00:00:00+00:00", {"id": "s2", "geo": {"lon": 2.3, "lat": 48.8}})),
    msg(4, '{"_dataset_id": "velib", "record": {"id": "s3"'),
    msg(5, json.dumps({"_fetched_at": "2024-01-01T00:20:00+00:00", "_unique_key": None, "record": {"x": 1}}),
        key=b"kk", topic="feed.voies"),
]


def state_of(df):
    return {(r.dataset_id, r.state_key, r.field): r.value_json for r in df.collect()}


def test_field_merge_rules(spark):
    log = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    s = state_of(current_state(log))
    assert s[("velib", "s1", "cap")] == "null"
    assert s[("velib", "s1", "name")] == '"old"'
    assert s[("velib", "s2", "geo")] == '{"lon":2.3,"lat":48.8}'
    assert s[("voies", "kk", "x")] == "1"
    assert not any(k[1] == "s3" for k in s)


def test_records_are_taken_apart_once(spark):
    state = current_state(spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA))
    assert state._jdf.queryExecution().optimizedPlan().toString().count("map_zip_with") == 1
    fetched = {r.state_key: str(r.last_fetched_at) for r in state.where("dataset_id = 'velib'").collect()}
    assert fetched == {"s1": "2024-01-01 00:10:00", "s2": "2024-01-01 00:00:00"}


def test_messages_overwritten_in_full_are_not_taken_apart(spark):
    """The messages are made up for the test."""
    snapshots = [msg(i, env("velib", f"2024-01-01T00:{i:02d}:00+00:00", {"id": "s1", "cap": i})) for i in range(20)]
    partial = msg(20, env("velib", "2024-01-01T00:05:30+00:00", {"id": "s1", "name": "A"}))
    updates = field_updates(parse_envelopes(spark.createDataFrame([*snapshots, partial], MESSAGE_SCHEMA))).collect()
    assert sorted((r.field, r.value_json) for r in updates) == [("cap", "19"), ("id", '"s1"'), ("id", '"s1"'), ("name", '"A"')]


def write_log(spark, rows, folder, name):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def current_state_bad(log):
    from citylake.streaming.envelopes import parse_envelopes
    return parse_envelopes(log).where(~F.col("parsed")).count()
