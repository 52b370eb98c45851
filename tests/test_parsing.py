"""District parsing, sales cleaning and income cleaning on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citylake.functions.core import district_from_address, district_from_code, is_truthy, loose_float, parse_district
from citylake.operators.zones import zone_model
from citylake.plans.silver import clean_income, clean_sales


@pytest.mark.parametrize("text, expected", [
    ("75017", 17), ("75117", 17), ("PARIS 17E ARRDT", 17), ("17e", 17), ("75101", 1), ("5", 5),
    (" 75108 ", 8), ("Paris 20", 20), ("75121", None), ("21", None), ("0", None), ("", None), (None, None),
    ("NaN", None), ("175", None),
])
def test_parse_district(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_district("v")).first()[0] == expected


def test_district_from_code_is_strict(spark):
    df = spark.createDataFrame([("75107",), ("17e",), ("75020",), ("75120",)], "v string")
    got = [r[0] for r in df.select(district_from_code("v")).collect()]
    assert got == [7, None, 20, 20]


def test_district_from_address_reads_whole_number(spark):
    df = spark.createDataFrame([(None, "Mairie, Paris 15"), ("3", "Paris 15"), ("x", "PARIS 2 ok"), (None, "Lyon 3")],
                               "n string, label string")
    got = [r[0] for r in df.select(district_from_address("n", ["label"])).collect()]
    assert got == [15, 3, 2, None]


def test_truthy_and_loose_numbers(spark):
    df = spark.createDataFrame([(" Oui ",), ("VRAI",), ("t",), ("no",), (None,), ("1",), ("NaN",), ("2,5",)], "v string")
    rows = df.select(is_truthy("v").alias("b"), loose_float("v", -1.0).alias("x")).collect()
    assert [r.b for r in rows] == [True, True, True, False, False, True, False, False]
    assert [r.x for r in rows] == [-1.0, -1.0, -1.0, -1.0, -1.0, 1.0, -1.0, -1.0]


SALES_SCHEMA = ("id_mutation string, date_mutation string, nature_mutation string, valeur_fonciere double, "
                "surface_reelle_bati double, type_local string, code_commune string, latitude double, "
                "longitude double")

# Two square districts side by side (made up for the test).
SHAPES = [
    ("district:1", "district", "1", "75101", "A", None, None, 1,
     '{"type": "Polygon", "coordinates": [[[2.0, 48.0], [2.1, 48.0], [2.1, 48.1], [2.0, 48.1], [2.0, 48.0]]]}', None),
    ("district:2", "district", "2", "75102", "B", None, None, 2,
     '{"type": "Polygon", "coordinates": [[[2.1, 48.0], [2.2, 48.0], [2.2, 48.1], [2.1, 48.1], [2.1, 48.0]]]}', None),
]
SHAPES_SCHEMA = ("zone_key string, level string, zone_id string, code string, name string, zone_type string, "
                 "parent_id string, district int, geometry string, centre struct<lon:double,lat:double>")


def test_clean_sales(spark):
    _, index = zone_model(spark.createDataFrame(SHAPES, SHAPES_SCHEMA))
    rows = [
        ("a", "2023-05-02", "Vente", 500000.0, 50.0, "Appartement", "75107", None, None),
        ("b", "2022-01-01", "Vente", 300000.0, 0.0, "Maison", "75120", None, None),
        ("c", "bad", "Vente", None, 40.0, "Appartement", "99999", 48.05, 2.15),
        ("c", "bad", "Vente", None, 40.0, "Appartement", "99999", 48.05, 2.15),
        ("d", "2021-12-31", "Vente", 100.0, 10.0, None, " 75101 ", 0.0, 0.0),
    ]
    out = clean_sales(spark.createDataFrame(rows, SALES_SCHEMA), index).orderBy("id_mutation").collect()
    assert len(out) == 5
    assert out[0].price_m2 == 10000.0 and out[0].year == 2023 and out[0].district == 7
    assert out[1].price_m2 is None and out[1].district == 20
    assert out[2].year is None and out[2].district == 2 and out[2].price_m2 is None
    assert out[4].district == 1 and out[4].price_m2 == 10.0


def test_clean_income(spark):
    rows = [("1", "75101", "ARM", "MED_SL", "2019", " 25000 ", None),
            ("2", "75120", "ARM", "MED_SL", None, "30000", None),
            ("3", "75121", "ARM", "MED_SL", "2019", "1", None),
            ("4", "69381", "ARM", "MED_SL", "2019", "1", None),
            ("5", "75102", "ARM", "D9_SL", "2019", "1", None),
            ("6", "75103", "ARM", "MED_SL", "2019", "NaN", None),
            ("7", "75104", "COM", "MED_SL", "2019", "5", None)]
    df = spark.createDataFrame(rows, "obs_id string, GEO string, GEO_OBJECT string, FILOSOFI_MEASURE string, "
                                     "TIME_PERIOD string, OBS_VALUE string, OBS_STATUS string")
    out = {(r.district, r.year): r.median_income for r in clean_income(df).collect()}
    assert out == {(1, 2019): 25000.0, (20, 2021): 30000.0}


def test_clean_income_year_defaults(spark):
    df = spark.createDataFrame([("1", "75105", "ARM", "MED_SL", "abc", "10", None)],
                               "obs_id string, GEO string, GEO_OBJECT string, FILOSOFI_MEASURE string, "
                               "TIME_PERIOD string, OBS_VALUE string, OBS_STATUS string")
    assert clean_income(df).select("year").first()[0] == 2021
    assert clean_income(df).where(F.col("district") == 5).count() == 1
