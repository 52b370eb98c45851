"""Inputs that only look right, and tables that change (all rows are made up for the tests)."""

from __future__ import annotations

import gzip
import os
import shutil

from pyspark.sql import functions as F

from citylake.functions.core import district_from_address
from citylake.functions.points import point_from_json_array, point_from_text, point_from_wkb_hex
from citylake.plans import kpis, serve
from citylake.plans.common import input_state, load
from citylake.sources.readers import read_yearly_archives, yearly_archive_status
from citylake.streaming.envelopes import parse_envelopes


def _points(spark, rule, values):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string").select("i", rule("v").alias("p")).orderBy("i").collect()
    return [None if r["p"] is None else (r["p"]["lat"], r["p"]["lon"]) for r in rows]


def test_text_points_need_plain_numbers(spark):
    assert _points(spark, point_from_text, ["48.8d, 2.3f", " 48.8 , 2.3 ", "NaN, 2", "48.8"]) == [None, (48.8, 2.3), None, None]


def test_json_points_need_an_array_and_skip_bad_elements(spark):
    good = '{"address_lat_lon": {"lat": 48.8, "lon": 2.3}}'
    assert _points(spark, point_from_json_array, [good, f"[1, {good}]", f"[{good}]", "[]", "x"]) == [None, (48.8, 2.3), (48.8, 2.3), None, None]


def test_hex_points_need_whole_bytes(spark):
    import struct

    text = (b"\x01\x01\0\0\0" + struct.pack("<dd", 2.5, 48.5)).hex()
    assert _points(spark, point_from_wkb_hex, [text, text + "0", text + "00"]) == [(48.5, 2.5), None, (48.5, 2.5)]


def test_addresses_pass_over_postcodes(spark):
    rows = spark.createDataFrame([("Paris 75011, Paris 11",), ("paris 15",), ("Paris 21",)], "a string")
    assert [r[0] for r in rows.select(district_from_address(F.lit(None), ["a"])).collect()] == [11, 15, None]


def test_damaged_year_gives_no_rows(spark, tmp_path):
    whole = gzip.compress("a,b\n".encode() + b"".join(b"%d,%d\n" % (i, i * i) for i in range(200_000)))
    (tmp_path / "sales_2020.csv.gz").write_bytes(whole)
    (tmp_path / "sales_2021.csv.gz").write_bytes(whole[:len(whole) // 2])
    status = {r["source_year"]: (r["rows"], r["status"]) for r in yearly_archive_status(spark, str(tmp_path)).collect()}
    assert status == {2020: (200_000, "read"), 2021: (None, "damaged")}
    assert {r["source_year"]: r["count"] for r in read_yearly_archives(spark, str(tmp_path)).groupBy("source_year").count().collect()} == {2020: 200_000}


def test_only_json_objects_are_records(spark):
    values = ['{"record": {"a": 1}}', '{"record": "{not an object"}', '{"record": {"a": ', "[]", None]
    rows = spark.createDataFrame([("feed.x", None, v) for v in values], "topic string, key binary, value string")
    assert [r["parsed"] for r in parse_envelopes(rows).select("parsed").collect()] == [True, False, False, False, False]


def test_every_district_has_a_score_and_every_placed_block_a_parent(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert sorted(r["district"] for r in kpis.global_score(spark, odd).collect()) == list(range(1, 21))
    placed = load(spark, odd, "zone_shapes").where("level = 'block' and geometry is null and centre.lat is not null and centre.lon is not null").select("zone_id")
    assert placed.count() > 0
    assert placed.join(serve.zone_children(spark, odd), "zone_id", "left_anti").count() == 0


def test_changed_tables_are_noticed(spark, small_dir, tmp_path):
    (tmp_path / "data").mkdir()
    for name in ("incomes.parquet", "region.parquet"):
        shutil.copyfile(os.path.join(small_dir, name), tmp_path / "data" / name)
    before = input_state(spark, str(tmp_path / "data"), "incomes")
    assert before == input_state(spark, str(tmp_path / "data"), "incomes")
    spark.range(3).write.mode("overwrite").parquet(str(tmp_path / "data" / "other.parquet"))
    shutil.copyfile(tmp_path / "data" / "region.parquet", tmp_path / "data" / "incomes.parquet")
    assert before != input_state(spark, str(tmp_path / "data"), "incomes")
