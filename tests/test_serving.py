"""Year rules, section fallbacks, lookups, comparisons and rankings."""

from __future__ import annotations

from citylake.plans.serve import (
    available_years, compare_pairs, kpi_lookup_of, resolve_years, section_fallback, top_bottom, year_delta,
)


def test_year_rules(spark):
    years = available_years(spark.createDataFrame([(2020,), (2022,), (2022,)], "y int"), "y")
    req = spark.createDataFrame([(2019,), (2020,), (2021,), (2030,), (None,)], "requested int")
    got = {r.requested: (r.map_year, r.housing_year) for r in resolve_years(req, years).collect()}
    assert got == {2019: (2020, None), 2020: (2020, 2020), 2021: (2020, 2020), 2030: (2022, 2022),
                   None: (2022, None)}
    empty = available_years(spark.createDataFrame([], "y int"), "y")
    got = {r.requested: r.map_year for r in resolve_years(req, empty).collect()}
    assert got[2019] == 2019 and got[None] == 2024


def test_section_fallback_takes_latest_year_even_later(spark):
    t = spark.createDataFrame([(1, 2019, None, None), (1, 2020, 10.0, 3), (1, 2021, 12.0, None), (1, 2022, None, 5),
                               (2, 2020, None, None)], "district int, year int, median_price double, flats bigint")
    got = {(r.district, r.year): (r.median_price, r.flats, r.section_year)
           for r in section_fallback(t, "district", "year", "median_price", ["median_price", "flats"]).collect()}
    assert got[(1, 2019)] == (12.0, None, 2021)
    assert got[(1, 2020)] == (10.0, 3, 2020)
    assert got[(1, 2022)] == (12.0, 5, 2021)
    assert got[(2, 2020)] == (None, None, 2020)


def test_kpi_lookup_exact_or_latest(spark):
    k = spark.createDataFrame([(1, 2023, 5.0, 1), (1, 2024, 6.0, 2), (7, 2024, None, 0)],
                              "district int, year int, median_price double, flats bigint")
    req = spark.createDataFrame([(1, 2023), (1, None), (7, 2023), (7, None), (25, None)],
                                "district int, requested_year int")
    got = sorted(tuple(r) for r in kpi_lookup_of(k, req).select("district", "year", "median_price",
                                                                 "section_year").collect())
    assert got == [(1, 2023, 5.0, 2023), (1, 2024, 6.0, 2024), (7, 2024, None, 2024)]


def test_compare_pairs(spark):
    values = spark.createDataFrame([(1, 10.0, 100.0), (2, 10.0, 90.0), (3, None, 80.0)],
                                   "district int, trees double, price double")
    pairs = spark.createDataFrame([(1, 2), (3, 1), (2, 2)], "zone_a int, zone_b int")
    got = {(r.zone_a, r.zone_b, r.measure): r.winner
           for r in compare_pairs(values, pairs, {"trees": True, "price": False}).collect()}
    assert got == {(1, 2, "trees"): None, (1, 2, "price"): "b", (3, 1, "trees"): None, (3, 1, "price"): "a"}


def test_top_bottom_ties_by_zone(spark):
    v = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", None), ("e", 2)], "zone_id string, value long")
    got = [(r.list, r.rank, r.zone_id) for r in top_bottom(v, "zone_id", "value", 2).orderBy("list", "rank").collect()]
    assert got == [("bottom", 1, "c"), ("bottom", 2, "e"), ("top", 1, "a"), ("top", 2, "b")]


def test_year_delta_needs_both_years(spark):
    v = spark.createDataFrame([(1, 2022, 10.0), (1, 2024, 15.0), (2, 2024, 3.0)], "d int, y int, v double")
    got = {r.d: (r.earlier, r.later, r.delta) for r in year_delta(v, "d", "y", "v", 2022, 2024).collect()}
    assert got == {1: (10.0, 15.0, 5.0), 2: (None, 3.0, None)}
