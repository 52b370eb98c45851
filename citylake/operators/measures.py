"""Per-zone measures, written once for any grouping key.

Every function takes located rows and the grouping columns (``["district"]``
or ``["level", "zone_id"]`` for all levels at once) and returns one row per
group.  All are plain ``groupBy().agg()`` plans: partial aggregation runs
before the shuffle, so a hot zone costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.core import (
    is_truthy, loose_float, nan_to_null, round_to, safe_share,
)
from citylake.functions.labels import CYCLE_MODES, HEAVY_MODES, contains_any, mode_flags, weekly_hours
from citylake.operators.quantiles import exact_percentiles
from citylake.operators.scoring import minmax_scores

# Sale filters of the housing measures.
SALE_NATURE = "Vente"
FLAT, HOUSE = "Appartement", "Maison"
PRICE_RANGE = (500.0, 50000.0)
SURFACE_RANGE = (5.0, 500.0)
# Upper surface (m²) of the first three size bands; the fourth is above.
SIZE_BANDS = (25.0, 45.0, 65.0)
# Rail flag columns and the heavy mode each one stands for.
RAIL_FLAGS = {"termetro": "metro", "terrer": "rer", "tertram": "tram", "tertrain": "train", "terval": "val"}


# A row of a reduced table stands for as many rows as this column says.
COPIES = "row_copies"


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Number of the rows of ``df`` for which ``condition`` holds, each counted as often as its ``COPIES`` say."""
    times = F.col(COPIES) if COPIES in df.columns else F.lit(1)
    return F.coalesce(F.sum(times if condition is None else F.when(condition, times)), F.lit(0)).cast("long")


def price_per_m2(value: Column | str = "valeur_fonciere", surface: Column | str = "surface_reelle_bati") -> Column:
    """Sale value / surface when the surface is positive and the value known."""
    v, s = nan_to_null(value), nan_to_null(surface)
    return F.when((s > 0) & v.isNotNull(), v / s)


def flat_price_rows(sales: DataFrame) -> DataFrame:
    """Flat sales (``Vente``, ``Appartement``) priced 500..50,000 per m², with ``price``."""
    p = price_per_m2()
    return (sales.where((F.col("nature_mutation") == SALE_NATURE) & (F.col("type_local") == FLAT))
            .withColumn("price", p).where(F.col("price").between(*PRICE_RANGE)))


def housing_measures(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Median flat price, median surface, type counts, flat share and size
    bands of sales rows (``Vente``, flat or house, with a price).

    Medians are exact (interpolated between the middle two) and NULL when a
    group has no qualifying rows; they are found without holding a group's
    values in one task (:mod:`citylake.operators.quantiles`).
    """
    p = price_per_m2()
    s = nan_to_null("surface_reelle_bati")
    base = (sales.where((F.col("nature_mutation") == SALE_NATURE) & F.col("type_local").isin(FLAT, HOUSE))
            .withColumn("__price", p).where(F.col("__price").isNotNull())
            .withColumn("__s", s))
    is_flat = F.col("type_local") == FLAT
    sized = F.col("__s").between(*SURFACE_RANGE)
    b1, b2, b3 = SIZE_BANDS
    # Both medians are found together, since each search reads the sales twice.
    measured = F.array(F.struct(F.lit("price").alias("of"), F.when(is_flat & F.col("__price").between(*PRICE_RANGE), F.col("__price")).alias("v")),
                       F.struct(F.lit("surface").alias("of"), F.when(sized, F.col("__s")).alias("v")))
    values = base.select(*keys, F.explode(measured).alias("__m")).select(*keys, F.col("__m.of").alias("__of"), F.col("__m.v").alias("__v"))
    medians = exact_percentiles(values, [*keys, "__of"], "__v", {"__median": 0.5})
    prices, surfaces = (medians.where(F.col("__of") == of).select(*keys, F.col("__median").alias(f"median_{of}")) for of in ("price", "surface"))
    agg = base.groupBy(*keys).agg(
        F.count_if(is_flat).alias("flats"),
        F.count_if(~is_flat).alias("houses"),
        F.count_if(sized & (F.col("__s") <= b1)).alias("band_1"),
        F.count_if(sized & (F.col("__s") > b1) & (F.col("__s") <= b2)).alias("band_2"),
        F.count_if(sized & (F.col("__s") > b2) & (F.col("__s") <= b3)).alias("band_3"),
        F.count_if(sized & (F.col("__s") > b3)).alias("band_4"))
    agg = agg.join(prices, keys, "left").join(surfaces, keys, "left")
    return agg.select(*keys, round_to("median_price", 2).alias("median_price"),
                      round_to("median_surface", 2).alias("median_surface"), "flats", "houses",
                      round_to(F.lit(100.0) * F.col("flats") / (F.col("flats") + F.col("houses")), 1).alias("flat_share"),
                      "band_1", "band_2", "band_3", "band_4")


def fibre_measures(buildings: DataFrame, keys: list[str], status: str = "imb_etat") -> DataFrame:
    """Buildings, those whose status reads as deployed (``d[ée]ploy`` in any
    case), and the deployed share with 1 decimal (0 without buildings)."""
    deployed = F.coalesce(F.lower(F.col(status)).rlike("d[ée]ploy"), F.lit(False))
    agg = buildings.groupBy(*keys).agg(count_rows(buildings).alias("buildings"), count_rows(buildings, deployed).alias("deployed"))
    return agg.withColumn("share", safe_share(F.col("deployed"), F.col("buildings"), 1))


def bike_measures(stations: DataFrame, keys: list[str]) -> DataFrame:
    """Station count and summed capacity (NULL, NaN or text capacity as 0)."""
    return stations.groupBy(*keys).agg(F.count("*").alias("stations"),
                                       F.sum(loose_float("capacity", 0.0)).cast("long").alias("capacity"))


def rail_measures(rail: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct stations (id, else name), distinct lines, lines per station
    with 2 decimals, and the number of distinct heavy modes.

    Heavy modes are the lower-cased labels that contain a heavy-mode word,
    plus the mode named by each true flag column, so ``tramway`` and a tram
    flag count as two.
    """
    station = F.coalesce(F.col("identifiant"), F.col("nom"))
    label = F.lower(F.trim("mode_transport"))
    tokens = [F.when(contains_any("mode_transport", HEAVY_MODES), label)]
    tokens += [F.when(is_truthy(c), F.lit(m)) for c, m in RAIL_FLAGS.items() if c in rail.columns]
    modes = F.filter(F.array(*tokens), lambda t: t.isNotNull())
    agg = rail.groupBy(*keys).agg(
        F.count_distinct(station).alias("stations"), F.count_distinct("ligne").alias("lines"),
        F.array_distinct(F.flatten(F.collect_set(modes))).alias("__modes"))
    return agg.select(*keys, "stations", "lines",
                      F.when(F.col("stations") > 0, round_to(F.col("lines") / F.col("stations"), 2))
                      .otherwise(F.lit(0.0)).alias("lines_per_station"),
                      F.size("__modes").alias("heavy_modes"))


def stop_measures(stops: DataFrame, keys: list[str], accessibility: str = "arraccessibility") -> DataFrame:
    """Stop count, accessible stops and the accessible share (2 decimals)."""
    agg = stops.groupBy(*keys).agg(count_rows(stops).alias("stops"),
                                   count_rows(stops, is_truthy(accessibility)).alias("accessible"))
    return agg.withColumn("share", safe_share(F.col("accessible"), F.col("stops"), 2))


def flow_volume(count: str = "nb_usagers", old_count: str = "q") -> Column:
    """Counted volume: the count, else the older count field, else 1."""
    return F.coalesce(nan_to_null(count), nan_to_null(old_count), F.lit(1.0))


def flow_measures(flows: DataFrame, keys: list[str], volume: Column | None = None) -> DataFrame:
    """Total, cycle, bus and motorised volumes (rounded to integers) and the
    cycle, motorised and cycle-lane shares of the unrounded total."""
    v = volume if volume is not None else flow_volume()
    f = mode_flags("mode", "voie")
    agg = flows.withColumn("__v", v).groupBy(*keys).agg(
        F.sum("__v").alias("__total"),
        F.sum(F.when(f["cycle"], F.col("__v")).otherwise(0.0)).alias("__cycle"),
        F.sum(F.when(f["bus"], F.col("__v")).otherwise(0.0)).alias("__bus"),
        F.sum(F.when(f["motorised"], F.col("__v")).otherwise(0.0)).alias("__motor"),
        F.sum(F.when(f["cycle_lane"], F.col("__v")).otherwise(0.0)).alias("__lane"))
    return agg.select(
        *keys,
        F.rint("__total").cast("long").alias("total"), F.rint("__cycle").cast("long").alias("cycle"),
        F.rint("__bus").cast("long").alias("bus"), F.rint("__motor").cast("long").alias("motorised"),
        safe_share(F.col("__cycle"), F.col("__total"), 2).alias("cycle_share"),
        safe_share(F.col("__motor"), F.col("__total"), 2).alias("motorised_share"),
        safe_share(F.col("__lane"), F.col("__total"), 2).alias("lane_share"))


# Canopy tiers: under 25 % scores 0.5, 25..50 % scores 1, above 50 % scores 2.
CANOPY_TIERS = (25.0, 50.0)
# Points for the 24-hour opening flag.
OPEN_24H_POINTS = {"oui": 1.0, "non": 0.5}


def site_coolness(green: DataFrame) -> DataFrame:
    """Coolness score of each green space with an id (one row per id).

    canopy tier + 24-hour points + an opening-hours bonus: weekly hours scaled
    0..100 over the sites with known hours, divided by 100 (0 without hours).
    """
    sites = green.where(F.col("identifiant").isNotNull()).dropDuplicates(["identifiant"])
    canopy = F.coalesce(nan_to_null("proportion_vegetation_haute"),
                        nan_to_null("p_vegetation_h") * F.lit(100.0))
    lo, hi = CANOPY_TIERS
    tier = (F.when(canopy.isNull(), 0.0).when(canopy < lo, 0.5).when(canopy <= hi, 1.0).otherwise(2.0))
    flag = F.lower(F.trim("ouvert_24h"))
    open24 = F.coalesce(F.when(flag == "oui", OPEN_24H_POINTS["oui"]).when(flag == "non", OPEN_24H_POINTS["non"]),
                        F.lit(0.0))
    scored = sites.withColumns({"tier": tier, "open24": open24, "hours": weekly_hours()})
    scored = minmax_scores(scored, {"__bonus": F.col("hours")})
    return (scored.withColumn("bonus", F.when(F.col("hours").isNotNull(), F.col("__bonus") / F.lit(100.0))
                              .otherwise(F.lit(0.0)))
            .withColumn("score", round_to(F.col("tier") + F.col("open24") + F.col("bonus"), 3))
            .drop("__bonus"))


def sum_scores(sites: DataFrame, keys: list[str], score: str = "score", out: str = "coolness") -> DataFrame:
    """Site scores summed per zone, 3 decimals."""
    return sites.groupBy(*keys).agg(round_to(F.sum(score), 3).alias(out))


def counts_by_dataset(rows: DataFrame, keys: list[str], datasets: dict[str, str],
                      dataset_col: str = "dataset_id") -> DataFrame:
    """One aggregation for many datasets: output column -> dataset id counts."""
    wanted = rows.where(F.col(dataset_col).isin(*datasets.values()))
    return wanted.groupBy(*keys).agg(*[count_rows(wanted, F.col(dataset_col) == d).alias(name)
                                       for name, d in datasets.items()])


def cycle_lane(lane: Column | str) -> Column:
    return contains_any(lane, CYCLE_MODES)
