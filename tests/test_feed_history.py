"""Missed refreshes and placed objects over logs that arrive in parts (all messages and zones are made up)."""

from __future__ import annotations

import json
from datetime import datetime

from citylake.operators.zones import zone_model
from citylake.streaming.envelopes import MESSAGE_SCHEMA
from citylake.streaming.feed_history import read_outages, run_fetch_stream


def message(offset, feed, minute, record=None):
    value = json.dumps({"_dataset_id": feed, "_fetched_at": f"2024-01-01T{minute // 60:02d}:{minute % 60:02d}:00+00:00", "record": record or {"a": 1}})
    return (f"feed.{feed}", 0, offset, None, value, datetime(2024, 1, 1))


def add(spark, log, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def test_outages_follow_late_messages_after_a_restart(spark, tmp_path):
    log, root = str(tmp_path / "log"), str(tmp_path / "fetches")

    def found():
        run_fetch_stream(spark, log, root)
        rows = read_outages(spark, root).collect()
        minute = lambda t: t and (t.day - 1) * 1440 + t.hour * 60 + t.minute
        return sorted((r.dataset_id, minute(r.last_fetched_at), minute(r.overdue_at), minute(r.resumed_at)) for r in rows)

    add(spark, log, [message(0, "velib", 0), message(1, "velib", 5), message(2, "velib", 30), message(3, "voies", 28)])
    assert found() == [("velib", 5, 10, 30)]
    assert found() == [("velib", 5, 10, 30)]
    # A late message splits the outage; a resent one changes nothing; the other feed has stopped.
    add(spark, log, [message(4, "velib", 15), message(5, "velib", 0), message(6, "velib", 35)])
    assert found() == [("velib", 5, 10, 15), ("velib", 15, 20, 30), ("voies", 28, 33, None)]
