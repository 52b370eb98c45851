"""KPI tables: every measure and score per zone and year, at any zone level.

One plan serves all levels.  Each fact table is located once: a single grid
join gives a row its district, neighbourhood and block, and the row is then
exploded to one ``(level, zone_id)`` key per level and aggregated with the
shared measure functions, so every measure is one grouped aggregation per
fact table whatever the number of levels.  Scores are min-max scaled and
combined within each level (an aggregate per level joined back), the zone
grid is densified from the zone dimension, and the year axis is joined last:
housing measures follow the housing year rule, the snapshot measures repeat
for every year.

Child zones (neighbourhoods, blocks) take their own median flat price when
they have sales, else their district's, and copy the district's income,
affordability and housing counts unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.core import parse_district, round_to
from citylake.functions.points import first_point, location_candidates, point_from_latlon, point_from_wkb_hex
from citylake.functions.projection import lambert93_to_wgs84
from citylake.operators import measures as M
from citylake.operators.quantiles import exact_percentiles
from citylake.operators.scoring import invert, minmax_scores, weighted_composites
from citylake.plans import gold
from citylake.plans.common import input_state, load, zones_of
from citylake.plans.lake import latest_version, upsert_kpis, write_version
from citylake.plans.serve import available_years, resolve_years
from citylake.session import fresh_dir, materialize

LEVELS = ("district", "neighbourhood", "block")
KEYS = ["level", "zone_id"]

# Amenity datasets counted per zone: output column -> dataset id.
AMENITY_COUNTS = {
    "trees": "arbres", "events": "evenements", "terraces": "terrasses", "cinemas": "cinemas", "museums": "musees",
    "schools": "ecoles_elementaires", "nursery_sectors": "maternelles_secteurs",
    "middle_school_sectors": "colleges_secteurs", "libraries": "bibliotheques", "post_offices": "bureaux_poste",
    "higher_education": "enseignement_superieur", "social_housing": "logements_sociaux",
}


def zone_grid(zones: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """``(level, zone_id, district)`` of every zone of the levels; a child
    zone's district is the one it lies in."""
    d = F.coalesce(F.col("parent_district"), F.col("district"))
    return zones.where(F.col("level").isin(*levels)).select("level", "zone_id", d.cast("int").alias("district"))


def every_zone(shapes: DataFrame, zones: DataFrame) -> DataFrame:
    """All zones of the zone table, also those without a geometry, with what is known of their parents."""
    known = zones.select("level", "zone_id", "parent_district").dropDuplicates(["level", "zone_id"])
    return (shapes.select("level", "zone_id", "district").where(F.col("zone_id").isNotNull()).dropDuplicates(["level", "zone_id"])
            .join(known, ["level", "zone_id"], "left"))


def district_zone_ids(zones: DataFrame) -> DataFrame:
    """District number -> district zone id (small, broadcast)."""
    return zones.where(F.col("level") == "district").groupBy("district").agg(
        F.min("zone_id").alias("__district_zone"))


def keyed(df: DataFrame, index, point: Column, levels: tuple[str, ...], zones: DataFrame,
          code_district: Column | None = None, district_polygon: bool = True) -> DataFrame:
    """Rows of ``df`` once per level with ``(level, zone_id)``; rows without
    a zone at a level are left out at that level.

    At district level a district read from a code (when given) wins over the
    district polygon; with ``district_polygon=False`` only the code counts.
    """
    base = df.withColumn("__p", point)
    if code_district is not None and "district" in levels:
        base = base.withColumn("__code_district", code_district).join(
            F.broadcast(district_zone_ids(zones).withColumnRenamed("district", "__code_district")),
            "__code_district", "left")
    located = index.assign(base, "__p", levels=levels, prefix="__z_")
    items = []
    for lv in levels:
        zid = F.col(f"__z_{lv}")["zone_id"]
        if lv == "district" and code_district is not None:
            polygon = F.when(F.col("__code_district").isNull(), zid) if district_polygon else F.lit(None)
            zid = F.coalesce(F.col("__district_zone"), polygon)
        items.append(F.struct(F.lit(lv).alias("level"), zid.alias("zone_id")))
    drop = [c for c in located.columns if c.startswith("__")]
    out = located.withColumn("__k", F.explode(F.array(*items))).drop(*[c for c in drop if c != "__k"])
    return out.select("*", "__k.level", "__k.zone_id").drop("__k").where(F.col("zone_id").isNotNull())


def snapshot_parts(table: Callable[[str], DataFrame], index, state: Callable[[], DataFrame], feed_index,
                   levels: tuple[str, ...], zones: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The non-housing measures by name, each a grouped aggregation of one fact table by ``KEYS``.

    ``index`` places the rows of the fact tables and ``feed_index`` those of the
    streamed feeds.  Only the parts that are called read their tables.
    """
    def amenities() -> DataFrame:
        amen = table("amenities")
        point, _ = first_point(location_candidates(amen))
        return M.counts_by_dataset(keyed(amen, index, point, levels, zones, parse_district("arrondissement")), KEYS, AMENITY_COUNTS)

    def parks() -> DataFrame:
        rows = keyed(table("green_spaces"), index, point_from_wkb_hex("geo_point_2d"), levels, zones, parse_district("arrondissement"))
        return rows.groupBy(*KEYS).agg(M.count_rows(rows).alias("green_spaces"))

    def coolness() -> DataFrame:
        sites = M.site_coolness(table("green_spaces"))
        return M.sum_scores(keyed(sites, index, point_from_wkb_hex("geo_point_2d"), levels, zones), KEYS)

    def fibre() -> DataFrame:
        return M.fibre_measures(keyed(table("buildings"), index, lambert93_to_wgs84("imb_x", "imb_y"), levels, zones,
                                      gold.building_district(), district_polygon=False), KEYS).select(
            *KEYS, F.col("share").alias("fibre_share"))

    def bikes() -> DataFrame:
        return M.bike_measures(keyed(gold.bike_stations(state()), feed_index, F.col("p"), levels, zones), KEYS).select(
            *KEYS, F.col("stations").alias("bike_stations"), F.col("capacity").alias("bike_capacity"))

    def feed(feed_name: str, name: str) -> Callable[[], DataFrame]:
        return lambda: (keyed(gold.feed_points(state(), feed_name), feed_index, F.col("p"), levels, zones, F.col("code_district"))
                        .groupBy(*KEYS).agg(F.count("*").alias(name)))

    def rail() -> DataFrame:
        return M.rail_measures(keyed(table("rail_stations"), index, point_from_latlon("latitude", "longitude"), levels, zones), KEYS).select(
            *KEYS, F.col("stations").alias("rail_stations"), F.col("lines").alias("rail_lines"), "lines_per_station", "heavy_modes")

    def bus() -> DataFrame:
        return M.stop_measures(keyed(table("bus_stops"), index, gold.bus_point(), levels, zones), KEYS).select(
            *KEYS, F.col("stops").alias("bus_stops"), F.col("share").alias("accessible_share"))

    def flows() -> DataFrame:
        return M.flow_measures(keyed(table("flow_counts"), index, point_from_latlon("latitude", "longitude"), levels, zones), KEYS).select(
            *KEYS, F.col("total").alias("flow_total"), F.col("cycle").alias("flow_cycle"), F.col("bus").alias("flow_bus"),
            F.col("motorised").alias("flow_motorised"), "cycle_share", "motorised_share", "lane_share")

    return {"amenities": amenities, "parks": parks, "coolness": coolness, "fibre": fibre, "bikes": bikes,
            "toilets": feed(gold.TOILET_FEED, "toilets"), "worksites": feed(gold.WORKSITE_FEED, "worksites"),
            "street_reports": feed(gold.REPORT_FEED, "street_reports"), "rail": rail, "bus": bus, "flows": flows}


def joined_counts(grid: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """All parts joined to the zones, 0 where a zone has none."""
    t = grid
    for part in parts:
        t = t.join(part, KEYS, "left")
    return t.fillna(0, subset=[c for c in t.columns if c not in ("level", "zone_id", "district")])


def snapshot_measures(spark: SparkSession, base_dir: str, levels: tuple[str, ...]) -> DataFrame:
    """All non-housing measures per zone (counts 0 when absent)."""
    located, index = zones_of(spark, base_dir)
    zones = every_zone(load(spark, base_dir, "zone_shapes"), located)
    parts = snapshot_parts(lambda name: load(spark, base_dir, name), index, lambda: gold.feed_state(spark, base_dir), index, levels, zones)
    t = joined_counts(zone_grid(zones, levels), [part() for part in parts.values()])
    air = gold.latest_air(load(spark, base_dir, "air_quality")).select("no2", "pm2_5", "air_score")
    return t.crossJoin(F.broadcast(air))


# The weighted scores of each theme; all inputs are scaled to 0..100 first, and these turned round.
THEMES = {
    "quality": {"score_quality_of_life": gold.QUALITY_WEIGHTS},
    "transport": {"score_supply": gold.SUPPLY_WEIGHTS, "score_intensity": gold.INTENSITY_WEIGHTS},
    "leisure": {"score_leisure": {k: w for k, (_, w) in gold.LEISURE_WEIGHTS.items()}},
    "services": {"score_services": {k: w for k, (_, w) in gold.SERVICES_WEIGHTS.items()}},
}
INVERTED = ("worksites", "street_reports", "motorised_share")
THEME_SCORES = ["score_quality_of_life", "score_transport", "score_leisure", "score_services"]


def mean_score() -> Column:
    """The mean of the four theme scores, null as 0."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in THEME_SCORES[1:]), F.coalesce(F.col(THEME_SCORES[0]), F.lit(0.0)))
    return round_to(total / F.lit(4.0), 2)


def with_scores(t: DataFrame, themes: tuple[str, ...] = tuple(THEMES)) -> DataFrame:
    """The scores of the given themes, scaled within each level, and the global score if all are given.

    Every input is min-max scaled in one aggregate and every composite is
    built in another, so the plan stays two joins deep whatever the number
    of scores.
    """
    composites = {name: weights for theme in themes for name, weights in THEMES[theme].items()}
    inputs = list(dict.fromkeys(k for weights in composites.values() for k in weights if k != "air"))
    t = minmax_scores(t, {f"s_{k}": F.col(k) for k in inputs}, group_cols=["level"])
    t = t.withColumns({f"s_{k}": invert(f"s_{k}") for k in INVERTED if k in inputs} | ({"s_air": F.col("air_score")} if "quality" in themes else {}))
    t = weighted_composites(t, {name: {f"s_{k}": w for k, w in weights.items()} for name, weights in composites.items()}, group_cols=["level"])
    if "transport" in themes:
        t = t.withColumn("score_transport", round_to(F.col("score_supply") * F.lit(gold.SUPPLY_SHARE)
                                                     + F.col("score_intensity") * F.lit(gold.INTENSITY_SHARE), 2))
    if set(themes) == set(THEMES):
        t = t.withColumn("score_global", mean_score())
    return t.drop(*[c for c in t.columns if c.startswith("s_")])


def housing_by_zone_year(mutations: DataFrame, zones: DataFrame, index, levels: tuple[str, ...]) -> DataFrame:
    """Housing measures per (level, zone_id, sales year).

    Districts: the full housing section from the sales with that district
    code.  Child zones: their own median flat price (sales located inside
    them) else the district's, plus the district's other housing measures.
    """
    sales = gold.sales_with_district(mutations)
    dist = M.housing_measures(sales.where(F.col("district").isNotNull()), ["district", "year"])
    out = []
    if "district" in levels:
        ids = district_zone_ids(zones).withColumnRenamed("__district_zone", "zone_id")
        out.append(dist.join(F.broadcast(ids), "district").withColumn("level", F.lit("district"))
                   .withColumn("price_source", F.lit("own")))
    child = tuple(lv for lv in levels if lv != "district")
    if child:
        flats = M.flat_price_rows(sales)
        own = exact_percentiles(keyed(flats, index, point_from_latlon("latitude", "longitude"), child, zones),
                                [*KEYS, "year"], "price", {"__own": 0.5})
        own = own.withColumn("__own", round_to("__own", 2))
        grid = zone_grid(zones, child).join(dist, "district", "inner")
        grid = grid.join(own, [*KEYS, "year"], "left")
        out.append(grid.withColumn("price_source", F.when(F.col("__own").isNotNull(), F.lit("own"))
                                   .otherwise(F.lit("district")))
                   .withColumn("median_price", F.coalesce(F.col("__own"), F.col("median_price"))).drop("__own"))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.drop("district")


def zone_kpis(spark: SparkSession, base_dir: str, levels: tuple[str, ...], current_year: int) -> DataFrame:
    """Every measure per (level, zone_id, year) for the given levels.

    Years are every sales year plus ``current_year``; housing for a year is
    that of the latest sales year at or before it.
    """
    if tuple(levels) == ("district",):
        snap = district_scores(spark, base_dir)
    else:
        snap = materialize(with_scores(materialize(snapshot_measures(spark, base_dir, levels))))
    sales = load(spark, base_dir, "mutations")
    return by_year(snap, sales, housing_by_zone_year(sales, *zones_of(spark, base_dir), levels), load(spark, base_dir, "incomes"), current_year)


def by_year(snap: DataFrame, sales_years: DataFrame, housing: DataFrame, incomes: DataFrame, current_year: int) -> DataFrame:
    """The snapshot measures with the housing measures of each year in ``sales_years`` (``source_year``) and the current one."""
    spark = snap.sparkSession
    years = (sales_years.select(F.col("source_year").cast("int").alias("requested")).distinct()
             .unionByName(spark.createDataFrame([(current_year,)], "requested int")).distinct())
    resolved = resolve_years(years, available_years(sales_years, "source_year")).select(
        F.col("requested").alias("year"), F.col("housing_year"))
    housing = housing.withColumnRenamed("year", "housing_year")
    income = gold.district_income(incomes)
    last_income = income.groupBy("district").agg(F.max_by("median_income", "year").alias("median_income"))
    grid = snap.crossJoin(F.broadcast(resolved))
    out = (grid.join(housing, [*KEYS, "housing_year"], "left")
           .join(F.broadcast(last_income), "district", "left"))
    afford = F.when(F.col("median_price").isNotNull() & (F.col("median_income") > 0),
                    round_to(F.col("median_price") * F.lit(gold.AFFORDABILITY_SURFACE) / F.col("median_income"), 2))
    return out.withColumn("affordability_years", afford)


# Year added to the sales years when a KPI table is built (passed in, never read from the clock).
CURRENT_YEAR = 2025


def build_kpi_table(spark: SparkSession, base_dir: str, levels: tuple[str, ...], table_dir: str,
                    current_year: int = CURRENT_YEAR) -> DataFrame:
    """Compute the KPIs of the levels and upsert them on (level, zone, year)
    into the versioned KPI table under ``table_dir``."""
    new = zone_kpis(spark, base_dir, levels, current_year)
    existing = latest_version(spark, table_dir)
    merged = new if existing is None else upsert_kpis(existing, new, [*KEYS, "year"])
    return write_version(merged, table_dir)


def district_kpis_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """District KPI table for every sales year and the current year."""
    return build_kpi_table(spark, base_dir, ("district",), fresh_dir(spark, "kpi-district"))


def subzone_kpis_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbourhood and block KPI table, scores scaled within each level."""
    return build_kpi_table(spark, base_dir, ("neighbourhood", "block"), fresh_dir(spark, "kpi-subzone"))


# The tables that the snapshot measures read.
SNAPSHOT_TABLES = ("zone_shapes", "amenities", "green_spaces", "buildings", "stream_messages", "rail_stations", "bus_stops",
                   "flow_counts", "air_quality")

_DISTRICT_SCORES: dict[tuple, DataFrame] = {}


def district_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and theme scores per district (the snapshot part of the
    district KPI table), computed once per session for each state of the tables."""
    key = (spark.sparkContext.applicationId, base_dir, input_state(spark, base_dir, *SNAPSHOT_TABLES))
    if key not in _DISTRICT_SCORES:
        _DISTRICT_SCORES[key] = materialize(with_scores(materialize(snapshot_measures(spark, base_dir,
                                                                                      ("district",)))))
    return _DISTRICT_SCORES[key]


def score_quality_of_life(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of life per district: coolness, trees, toilets, fibre share,
    worksites and street reports (both inverted) and air."""
    return district_scores(spark, base_dir).select(
        "district", "coolness", "trees", "toilets", "fibre_share", "worksites", "street_reports", "no2", "pm2_5",
        "air_score", "score_quality_of_life")


def score_transport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transport per district: 0.6 x supply + 0.4 x flow intensity."""
    return district_scores(spark, base_dir).select(
        "district", "bike_stations", "bike_capacity", "rail_stations", "rail_lines", "lines_per_station",
        "heavy_modes", "bus_stops", "accessible_share", "flow_total", "flow_cycle", "flow_bus", "flow_motorised",
        "cycle_share", "motorised_share", "lane_share", "score_supply", "score_intensity", "score_transport")


def score_leisure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leisure per district from events, terraces, cinemas and museums."""
    return district_scores(spark, base_dir).select(
        "district", *gold.LEISURE_WEIGHTS, F.col("score_leisure").alias("score"))


def score_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Public services per district from schools, school sectors, libraries,
    post offices and higher education (the other counts are in the KPI table)."""
    return district_scores(spark, base_dir).select(
        "district", "schools", F.col("score_services").alias("score"))


def global_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the four theme scores per district, NULL as 0, 2 decimals."""
    return district_scores(spark, base_dir).select(
        "district", "score_quality_of_life", "score_transport", "score_leisure", "score_services", "score_global")
