"""The all-levels KPI plan against the per-theme district jobs."""

from __future__ import annotations

import os

from citylake.operators import measures
from citylake.plans import gold, kpis


def test_district_scores_agree_with_theme_jobs(spark, small_dir):
    a = {r.district: tuple(r)[1:] for r in gold.global_score(spark, small_dir).collect()}
    b = {r.district: tuple(r)[1:] for r in kpis.global_score(spark, small_dir).collect()}
    assert len(a) == 20 and a == b
    le = {r.district: (r.events, r.score) for r in gold.score_leisure(spark, small_dir).collect()}
    assert le == {r.district: (r.events, r.score) for r in kpis.score_leisure(spark, small_dir).collect()}


def test_scores_stay_in_range_at_every_level(spark, small_dir):
    t = kpis.subzone_kpis_build(spark, small_dir)
    cols = ["score_quality_of_life", "score_transport", "score_leisure", "score_services", "score_global"]
    for c in cols:
        lo, hi = t.selectExpr(f"min({c})", f"max({c})").first()
        assert 0.0 <= lo <= hi <= 100.0
    assert {r.level for r in t.select("level").distinct().collect()} == {"neighbourhood", "block"}
    # One row per zone and year.
    assert t.count() == t.select("level", "zone_id", "year").distinct().count()


def test_rebuild_is_idempotent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from citylake.session import fresh_dir
    table = fresh_dir(spark, "kpi-test")
    first = kpis.build_kpi_table(spark, folder, ("district",), table)
    second = kpis.build_kpi_table(spark, folder, ("district",), table)
    cols = ["level", "zone_id", "year", "median_price", "score_global"]
    assert sorted(map(tuple, first.select(*cols).collect())) == sorted(map(tuple, second.select(*cols).collect()))


def test_price_and_surface_medians_are_found_in_one_search(spark, monkeypatch):
    searches = []
    search = measures.exact_percentiles
    monkeypatch.setattr(measures, "exact_percentiles", lambda *args, **kw: searches.append(args) or search(*args, **kw))
    # Made-up sales: one flat is too large for the surface median, one too cheap for the price median.
    sales = [("Vente", "Appartement", v, s, 1) for v, s in ((200000.0, 20.0), (900000.0, 30.0), (6000000.0, 600.0), (100.0, 40.0))]
    rows = spark.createDataFrame([*sales, ("Vente", "Maison", 1000000.0, 100.0, 1), ("Vente", "Maison", 100.0, 900.0, None)],
                                 "nature_mutation string, type_local string, valeur_fonciere double, surface_reelle_bati double, district int")
    found = {r["district"]: (r["median_price"], r["median_surface"], r["flats"]) for r in measures.housing_measures(rows, ["district"]).collect()}
    assert found == {1: (10000.0, 35.0, 4), None: (None, None, 0)}
    assert len(searches) == 1
