"""Min-max scaling, weighted composites, bands, breaks and housing measures."""

from __future__ import annotations

from pyspark.sql import functions as F

from citylake.operators.measures import housing_measures, site_coolness
from citylake.operators.scoring import class_breaks, diverging_breaks, minmax_scores, score_bands, weighted_composite


def scaled(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "z int, v double")
    return [r.s for r in minmax_scores(df, {"s": F.col("v")}).orderBy("z").collect()]


def test_minmax_rules(spark):
    assert scaled(spark, [10.0, 20.0, 30.0, None]) == [0.0, 50.0, 100.0, 0.0]
    assert scaled(spark, [7.0, 7.0, None]) == [50.0, 50.0, 50.0]
    assert scaled(spark, [None, None]) == [0.0, 0.0]
    assert scaled(spark, [float("nan"), 1.0, 3.0]) == [0.0, 0.0, 100.0]


def test_minmax_per_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0)], "g string, v double")
    got = sorted(tuple(r) for r in minmax_scores(df, {"s": F.col("v")}, group_cols=["g"]).collect())
    assert got == [("a", 1.0, 0.0), ("a", 3.0, 100.0), ("b", 5.0, 50.0), ("b", 5.0, 50.0)]


def test_weighted_composite_skips_all_zero_inputs(spark):
    df = spark.createDataFrame([(1, 0.0, 40.0), (2, 0.0, 80.0)], "z int, a double, b double")
    got = [r.c for r in weighted_composite(df, {"a": 2.0, "b": 1.0}, "c").orderBy("z").collect()]
    assert got == [40.0, 80.0]
    none_kept = weighted_composite(df.withColumn("b", F.lit(0.0)), {"a": 2.0, "b": 1.0}, "c")
    assert [r.c for r in none_kept.collect()] == [0.0, 0.0]


def test_score_bands(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 10.0), (3, 80.0), (4, 100.0), (5, None), (6, 50.0)], "z int, v double")
    got = [(r.position, r.band) for r in score_bands(df, "v").orderBy("z").collect()]
    assert got == [(0.0, 0), (10.0, 1), (80.0, 4), (100.0, 4), (0.0, 0), (50.0, 3)]


def test_class_breaks(spark):
    df = spark.createDataFrame([("price", 0.0), ("price", 8.0), ("score_x", 1.0), ("score_x", 2.0), ("score_x", 3.0),
                                ("score_x", 4.0), ("flat", 5.0), ("flat", 5.0)], "ind string, v double")
    got = {}
    for r in class_breaks(df, "ind", "v").collect():
        got.setdefault(r.ind, []).append((r.position, r.break_value))
    assert [b for _, b in sorted(got["price"])] == [0.0, 2.0, 4.0, 6.0, 8.0]
    assert [b for _, b in sorted(got["score_x"])] == [1.0, 1.75, 2.5, 3.25, 4.0]
    assert [b for _, b in sorted(got["flat"])] == [5.0, 5.0 + 1e-6]
    d = spark.createDataFrame([(-5.0,), (2.0,)], "d double")
    assert [r.break_value for r in diverging_breaks(d, "d").orderBy("position").collect()] == [-5.0, -2.0, 0.0, 2.0, 5.0]
    z = spark.createDataFrame([(0.0,)], "d double")
    assert [r.break_value for r in diverging_breaks(z, "d").orderBy("position").collect()] == [-1.0, 0.0, 1.0]


def test_housing_measures(spark):
    rows = [(1, "Vente", "Appartement", 200000.0, 20.0), (1, "Vente", "Appartement", 300000.0, 30.0),
            (1, "Vente", "Appartement", 600000.0, 40.0), (1, "Vente", "Maison", 900000.0, 100.0),
            (1, "Vente", "Appartement", 100.0, 1.0), (1, "Echange", "Appartement", 1.0, 10.0),
            (1, "Vente", "Appartement", None, 50.0), (1, "Vente", "Dépendance", 1000.0, 10.0)]
    df = spark.createDataFrame(rows, "district int, nature_mutation string, type_local string, "
                                     "valeur_fonciere double, surface_reelle_bati double")
    r = housing_measures(df, ["district"]).first()
    # Flats priced 10,000, 10,000, 15,000 (the 100 per m² row is out of range).
    assert r.median_price == 10000.0
    assert r.flats == 4 and r.houses == 1
    assert r.median_surface == 35.0
    # Sized rows: 20, 30, 40 and 100 m².
    assert (r.band_1, r.band_2, r.band_3, r.band_4) == (1, 2, 0, 1)
    assert r.flat_share == 80.0


def test_site_coolness(spark):
    cols = ("identifiant string, proportion_vegetation_haute double, p_vegetation_h double, ouvert_24h string, "
            + ", ".join(f"{d} string" for d in ["horaires_lundi", "horaires_mardi", "horaires_mercredi",
                                                "horaires_jeudi", "horaires_vendredi", "horaires_samedi",
                                                "horaires_dimanche"]))
    rows = [("a", 60.0, None, " OUI ", "00h00 - 23h59", None, None, None, None, None, None),
            ("a", 60.0, None, " OUI ", "00h00 - 23h59", None, None, None, None, None, None),
            ("b", None, 0.3, "non", "08h00 - 20h00", None, None, None, None, None, None),
            ("c", None, None, "?", None, None, None, None, None, None, None),
            (None, 10.0, None, "oui", None, None, None, None, None, None, None)]
    got = {r.identifiant: r.score for r in site_coolness(spark.createDataFrame(rows, cols)).collect()}
    assert got == {"a": 2.0 + 1.0 + 1.0, "b": 1.0 + 0.5 + 0.0, "c": 0.0}


def test_exact_percentiles_match_percentile(spark):
    import random

    from citylake.operators.quantiles import exact_percentiles
    rnd = random.Random(11)
    # One hot group with many repeated values, small groups, a NULL group and NULL values.
    rows = [("hot", float(rnd.randint(0, 300))) for _ in range(30000)] + [("a", 1.0), ("a", 2.0), ("b", 5.0)]
    rows += [(None, 1.0), (None, 4.0), ("c", None)] + [("d", 7.0)] * 50
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}
    got = {r.g: tuple(r[n] for n in probs) for r in exact_percentiles(df, ["g"], "v", probs, accuracy=500).collect()}
    want = {r.g: tuple(r[n] for n in probs) for r in df.where(F.col("v").isNotNull()).groupBy("g").agg(
        *[F.percentile("v", p).alias(n) for n, p in probs.items()]).collect()}
    assert got == want and None in got and "c" not in got
