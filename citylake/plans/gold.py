"""Gold jobs: per-zone measures, theme scores and the KPI tables.

Measures are computed by the shared functions of
:mod:`citylake.operators.measures`, grouped by district here and by
``(level, zone_id)`` for every level in :mod:`citylake.plans.kpis`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.core import (
    SQL_DISTRICT_FROM_CODE, SQL_NUM, SQL_PARSE_DISTRICT, district_from_code, loose_float, nan_to_null,
    parse_district, round_to, sql_round, to_double,
)
from citylake.functions.points import first_point, location_candidates, point_from_latlon, point_from_wkb_hex
from citylake.operators import measures as M
from citylake.operators.quantiles import exact_percentiles
from citylake.operators.scoring import invert, minmax_scores, weighted_composite
from citylake.plans.common import all_districts, input_state, load, located_district, zones_of
from citylake.plans.silver import clean_income
from citylake.session import materialize
from citylake.streaming.envelopes import current_state, state_records

LEVELS = ("district", "neighbourhood", "block")

# Amenity datasets counted by the leisure score, with their weights.
LEISURE_WEIGHTS = {"events": ("evenements", 2.0), "terraces": ("terrasses", 1.0),
                   "cinemas": ("cinemas", 1.0), "museums": ("musees", 1.0)}
# Amenity datasets counted by the public-services score, with their weights.
SERVICES_WEIGHTS = {"schools": ("ecoles_elementaires", 2.0), "nursery_sectors": ("maternelles_secteurs", 2.0),
                    "middle_school_sectors": ("colleges_secteurs", 1.0), "libraries": ("bibliotheques", 2.0),
                    "post_offices": ("bureaux_poste", 1.0), "higher_education": ("enseignement_superieur", 1.0)}
# Quality-of-life inputs and weights; worksites and street reports are inverted.
QUALITY_WEIGHTS = {"coolness": 2.0, "trees": 1.0, "toilets": 1.0, "fibre_share": 1.0,
                   "worksites": 1.0, "street_reports": 1.0, "air": 1.0}
# Transport supply and flow-intensity inputs and weights.
SUPPLY_WEIGHTS = {"bike_stations": 1.0, "bike_capacity": 2.0, "rail_stations": 2.0, "lines_per_station": 2.0,
                  "heavy_modes": 1.0, "bus_stops": 2.0, "accessible_share": 1.0}
INTENSITY_WEIGHTS = {"flow_total": 2.0, "flow_cycle": 1.0, "flow_bus": 1.0, "lane_share": 1.0,
                     "motorised_share": 1.0}
# Transport score = supply share + flow-intensity share.
SUPPLY_SHARE, INTENSITY_SHARE = 0.6, 0.4
# Streamed feeds behind some measures.
BIKE_FEED, TOILET_FEED, WORKSITE_FEED, REPORT_FEED, FLOW_FEED = "velib", "sanisettes", "chantiers", "anomalies", "voies"
# Quality-of-life sentinel dataset of trees.
TREES = "arbres"


def _densify(values: DataFrame, districts: DataFrame, count_cols: list[str]) -> DataFrame:
    out = districts.join(values, on="district", how="left")
    return out.fillna(0, subset=count_cols)


# Counting ----------------------------------------------------------------------

def count_by_zone(spark: SparkSession, base_dir: str, levels: tuple[str, ...] = LEVELS,
                  dataset: str = TREES) -> DataFrame:
    """Rows of one amenity dataset with a valid lat/lon point, per containing
    zone of each level; zones without rows are absent."""
    _, index = zones_of(spark, base_dir)
    rows = load(spark, base_dir, "amenities").where(F.col("dataset_id") == dataset)
    z = index.assign(rows.select(point_from_latlon("latitude", "longitude").alias("p")), "p", levels=levels,
                     prefix="z_")
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"z_{lv}")["zone_id"].alias("zone_id"))
                      for lv in levels])
    return (z.select(F.explode(pairs).alias("k")).select("k.level", "k.zone_id")
            .where(F.col("zone_id").isNotNull()).groupBy("level", "zone_id").agg(F.count("*").alias("n")))


def count_by_postcode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenities whose postcode is exactly ``750NN`` (NN 01..20), per district."""
    code = F.col("code_postal")
    d = F.substring(code, 4, 2).try_cast("int")
    rows = load(spark, base_dir, "amenities").where(code.rlike(r"^750[0-2][0-9]$")).select(d.alias("district"))
    return rows.where(F.col("district").between(1, 20)).groupBy("district").agg(F.count("*").alias("n"))


def avg_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean counted volume per district polygon over non-NULL values."""
    flows = load(spark, base_dir, "flow_counts").select(
        nan_to_null("nb_usagers").alias("v"), point_from_latlon("latitude", "longitude").alias("p"))
    located = located_district(spark, base_dir, flows, F.col("p"), "district")
    return (located.where(F.col("district").isNotNull() & F.col("v").isNotNull())
            .groupBy("district").agg(F.avg("v").alias("mean_value"), F.count("v").alias("n_values")))


def building_district(addr: str = "addr_code", insee: str = "imb_code_insee"):
    return F.coalesce(district_from_code(F.substring(addr, 1, 5), trim=False), district_from_code(insee))


def fibre_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings, deployed buildings and deployed share per district."""
    b = load(spark, base_dir, "buildings").withColumn("district", building_district())
    return M.fibre_measures(b.where(F.col("district").isNotNull()), ["district"])


# Streamed state -----------------------------------------------------------------

VELIB_SCHEMA = ("struct<stationcode:string,name:string,capacity:string,numbikesavailable:string,"
                "nom_arrondissement_communes:string,coordonnees_geo:struct<lat:string,lon:string>>")
GEO_RECORD_SCHEMA = ("struct<arrondissement:string,cp_arrondissement:string,"
                     "geo_point_2d:struct<lon:string,lat:string>>")


_STATE_CACHE: dict[tuple, DataFrame] = {}


def feed_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current merged state of every streamed feed, computed over the whole log
    once per session for each state of the log and written to the shared checkpoint folder."""
    key = (spark.sparkContext.applicationId, base_dir, input_state(spark, base_dir, "stream_messages"))
    if key not in _STATE_CACHE:
        _STATE_CACHE[key] = materialize(current_state(load(spark, base_dir, "stream_messages")))
    return _STATE_CACHE[key]


def bike_stations(state: DataFrame) -> DataFrame:
    """Current bike stations: code, name, capacity text, bikes, point, town."""
    rec = state_records(state, BIKE_FEED).withColumn("r", F.from_json("record_json", VELIB_SCHEMA))
    return rec.select(F.coalesce(F.col("r.stationcode"), F.col("state_key")).alias("station_code"),
                      F.col("r.name").alias("name"), F.col("r.capacity").alias("capacity"),
                      F.col("r.numbikesavailable").alias("bikes"),
                      F.col("r.nom_arrondissement_communes").alias("town"),
                      point_from_latlon(F.col("r.coordonnees_geo.lat"), F.col("r.coordonnees_geo.lon")).alias("p"))


# Bike stations above this capacity are data errors.
MAX_STATION_CAPACITY = 500.0


def clean_bike_stations(state: DataFrame, town: str = "paris") -> DataFrame:
    """Stations in the city with a plausible capacity (NULL or NaN kept)."""
    st = bike_stations(state)
    cap = to_double("capacity")
    kept = st.where((F.lower(F.trim("town")) == town) & (cap.isNull() | (cap <= MAX_STATION_CAPACITY)))
    return kept.select("station_code", "name", loose_float("capacity", 0.0).cast("int").alias("capacity"),
                       to_double("bikes").cast("int").alias("bikes_available"),
                       F.col("p")["lon"].alias("lon"), F.col("p")["lat"].alias("lat"))


def clean_bike_stations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_bike_stations(feed_state(spark, base_dir))


def bike_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station count and capacity per district polygon, from the streamed state."""
    st = located_district(spark, base_dir, bike_stations(feed_state(spark, base_dir)), F.col("p"), "district")
    return M.bike_measures(st.where(F.col("district").isNotNull()), ["district"])


def feed_points(state: DataFrame, feed: str) -> DataFrame:
    """Current records of a feed with their text district and point."""
    rec = state_records(state, feed).withColumn("r", F.from_json("record_json", GEO_RECORD_SCHEMA))
    return rec.select("state_key", "record_json",
                      parse_district(F.coalesce(F.col("r.arrondissement"), F.col("r.cp_arrondissement"))).alias("code_district"),
                      F.col("r.arrondissement").alias("arrondissement"),
                      point_from_latlon(F.col("r.geo_point_2d.lat"), F.col("r.geo_point_2d.lon")).alias("p"))


# Transport -----------------------------------------------------------------------

def rail_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    rail = load(spark, base_dir, "rail_stations")
    located = located_district(spark, base_dir, rail, point_from_latlon("latitude", "longitude"), "district")
    return M.rail_measures(located.where(F.col("district").isNotNull()), ["district"])


def bus_point():
    return point_from_latlon(F.col("arrgeopoint")["lat"], F.col("arrgeopoint")["lon"])


def stop_accessibility(spark: SparkSession, base_dir: str) -> DataFrame:
    stops = load(spark, base_dir, "bus_stops")
    located = located_district(spark, base_dir, stops, bus_point(), "district")
    return M.stop_measures(located.where(F.col("district").isNotNull()), ["district"])


def modal_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    flows = load(spark, base_dir, "flow_counts")
    located = located_district(spark, base_dir, flows, point_from_latlon("latitude", "longitude"), "district")
    return M.flow_measures(located.where(F.col("district").isNotNull()), ["district"])


# Green spaces --------------------------------------------------------------------

SITE_COLUMNS = ["identifiant", "tier", "open24", "hours", "bonus", "score"]


def site_coolness(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.site_coolness(load(spark, base_dir, "green_spaces")).select(*SITE_COLUMNS)


def coolness_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    sites = M.site_coolness(load(spark, base_dir, "green_spaces"))
    located = located_district(spark, base_dir, sites, point_from_wkb_hex("geo_point_2d"), "district")
    return M.sum_scores(located.where(F.col("district").isNotNull()), ["district"])


# Housing -------------------------------------------------------------------------

def sales_with_district(mutations: DataFrame) -> DataFrame:
    """Sales with ``district`` from the commune code and ``year`` = file year."""
    return (mutations.withColumn("district", district_from_code("code_commune"))
            .withColumn("year", F.col("source_year").cast("int")))


def social_housing_counts(amenities: DataFrame) -> DataFrame:
    rows = amenities.where(F.col("dataset_id") == "logements_sociaux")
    return (rows.select(parse_district("arrondissement").alias("district")).where(F.col("district").isNotNull())
            .groupBy("district").agg(F.count("*").alias("social")))


def housing_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Housing measures per district and sales year, with social housing."""
    sales = sales_with_district(load(spark, base_dir, "mutations")).where(F.col("district").isNotNull())
    h = M.housing_measures(sales, ["district", "year"])
    social = social_housing_counts(load(spark, base_dir, "amenities"))
    return h.join(social, on="district", how="left").fillna(0, subset=["social"])


def flat_medians(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median flat price per m² per group, unrounded."""
    return exact_percentiles(M.flat_price_rows(sales), keys, "price", {"price": 0.5})


def district_income(incomes: DataFrame) -> DataFrame:
    """Median income per district and year, the mean of repeated rows."""
    return clean_income(incomes).groupBy("district", "year").agg(F.avg("median_income").alias("median_income"))


# Years of median income needed to buy this many square metres.
AFFORDABILITY_SURFACE = 50.0


def affordability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years of median income to buy 50 m² at the district's median flat price
    of the latest sales year."""
    sales = sales_with_district(load(spark, base_dir, "mutations"))
    latest = sales.agg(F.max("year").alias("year"))
    prices = flat_medians(sales.join(latest, on="year", how="inner").where(F.col("district").isNotNull()),
                          ["district"])
    inc = district_income(load(spark, base_dir, "incomes"))
    last_inc = inc.groupBy("district").agg(F.max_by("median_income", "year").alias("income"))
    out = all_districts(spark, base_dir).join(prices, "district", "left").join(last_inc, "district", "left")
    years = F.when(F.col("price").isNotNull() & (F.col("income") > 0),
                   round_to(F.col("price") * F.lit(AFFORDABILITY_SURFACE) / F.col("income"), 2))
    return out.select("district", "price", "income", years.alias("years"))


def fine_median_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median flat price per neighbourhood and year, else its district's."""
    zones, index = zones_of(spark, base_dir)
    sales = sales_with_district(load(spark, base_dir, "mutations"))
    flats = M.flat_price_rows(sales)
    located = index.assign(flats, point_from_latlon("latitude", "longitude"), levels=("neighbourhood",), prefix="z_")
    own = exact_percentiles(located.where(F.col("z_neighbourhood").isNotNull())
                            .withColumn("zone_id", F.col("z_neighbourhood")["zone_id"]),
                            ["zone_id", "year"], "price", {"own": 0.5})
    dist = exact_percentiles(flats.where(F.col("district").isNotNull()), ["district", "year"], "price",
                             {"district_price": 0.5})
    hoods = (load(spark, base_dir, "zone_shapes").where(F.col("level") == "neighbourhood")
             .select("zone_id", F.trim("parent_id").try_cast("int").alias("district"))
             .where(F.col("district").isNotNull()))
    grid = hoods.join(dist, on="district", how="inner")
    out = grid.join(own, on=["zone_id", "year"], how="left")
    return out.select("zone_id", "year",
                      round_to(F.coalesce(F.col("own"), F.col("district_price")), 2).alias("price"),
                      F.when(F.col("own").isNotNull(), F.lit("own")).otherwise(F.lit("district")).alias("source"))


def densify_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every district: tree count (0 when none) and median flat price (NULL when none)."""
    trees = (load(spark, base_dir, "amenities").where(F.col("dataset_id") == TREES)
             .select(parse_district("arrondissement").alias("district")).groupBy("district")
             .agg(F.count("*").alias("trees")))
    sales = sales_with_district(load(spark, base_dir, "mutations"))
    p = M.price_per_m2()
    med = exact_percentiles(sales.where(F.col("type_local") == M.FLAT).withColumn("__p", p),
                            ["district"], "__p", {"median_price": 0.5})
    med = med.withColumn("median_price", round_to("median_price", 2))
    out = all_districts(spark, base_dir).join(trees, "district", "left").join(med, "district", "left")
    return out.fillna(0, subset=["trees"]).select("district", "trees", "median_price")


def inherit_parent_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """District income per year copied unchanged to each child neighbourhood."""
    inc = district_income(load(spark, base_dir, "incomes"))
    hoods = (load(spark, base_dir, "zone_shapes").where(F.col("level") == "neighbourhood")
             .select("zone_id", F.trim("parent_id").try_cast("int").alias("district"))
             .where(F.col("district").isNotNull()))
    return hoods.join(inc, on="district", how="inner").select("zone_id", "district", "year", "median_income")


def latest_air(air: DataFrame) -> DataFrame:
    """One row: the latest year and its NO2 and PM2.5 (0 when missing), and
    the air score ``100 - min(NO2, 100)``."""
    last = air.agg(F.max("annee").alias("year"))
    vals = air.join(last, air["annee"] == last["year"], "inner").agg(
        F.max(nan_to_null("no2")).alias("no2"), F.max(nan_to_null("pm2_5")).alias("pm2_5"))
    one = last.crossJoin(F.broadcast(vals))
    no2 = F.coalesce(F.col("no2"), F.lit(0.0))
    return one.select("year", no2.alias("no2"), F.coalesce(F.col("pm2_5"), F.lit(0.0)).alias("pm2_5"),
                      (F.lit(100.0) - F.least(no2, F.lit(100.0))).alias("air_score"))


def attach_latest_air(spark: SparkSession, base_dir: str) -> DataFrame:
    air = latest_air(load(spark, base_dir, "air_quality"))
    return all_districts(spark, base_dir).crossJoin(F.broadcast(air)).select(
        "district", "year", "no2", "pm2_5", "air_score")


# Scores ----------------------------------------------------------------------------

def tree_counts_or_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trees per district (all districts), NULL where there are none."""
    trees = (load(spark, base_dir, "amenities").where(F.col("dataset_id") == TREES)
             .select(parse_district("arrondissement").alias("district")).where(F.col("district").isNotNull())
             .groupBy("district").agg(F.count("*").alias("value")))
    return all_districts(spark, base_dir).join(trees, "district", "left")


def minmax_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = minmax_scores(tree_counts_or_null(spark, base_dir), {"score": F.col("value")})
    return scored.select("district", "value", "score", invert("score").alias("inverted"))


def amenity_district(amenities: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    """Amenities with the text district, else the polygon of the resolved point."""
    point, _ = first_point(location_candidates(amenities))
    located = located_district(spark, base_dir, amenities.withColumn("__p", point), F.col("__p"))
    return located.withColumn("district", F.coalesce(parse_district("arrondissement"), F.col("geo_district")))


def _count_score(spark: SparkSession, base_dir: str, weights: dict[str, tuple[str, float]], located: DataFrame,
                 out: str = "score") -> DataFrame:
    counts = M.counts_by_dataset(located.where(F.col("district").isNotNull()), ["district"],
                                 {k: d for k, (d, _) in weights.items()})
    dense = _densify(counts, all_districts(spark, base_dir), list(weights))
    scored = minmax_scores(dense, {f"s_{k}": F.col(k) for k in weights})
    return weighted_composite(scored, {f"s_{k}": w for k, (_, w) in weights.items()}, out)


def weighted_composite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite of cinemas (1), museums (1) and tourist zones (2) per parsed district."""
    weights = {"cinemas": ("cinemas", 1.0), "museums": ("musees", 1.0), "tourism": ("zones_touristiques", 2.0)}
    rows = load(spark, base_dir, "amenities").withColumn("district", parse_district("arrondissement"))
    return _count_score(spark, base_dir, weights, rows, "composite").select("district", "composite")


def score_leisure(spark: SparkSession, base_dir: str) -> DataFrame:
    located = amenity_district(load(spark, base_dir, "amenities"), spark, base_dir)
    s = _count_score(spark, base_dir, LEISURE_WEIGHTS, located)
    return s.select("district", "events", "terraces", "cinemas", "museums", "score")


def score_services(spark: SparkSession, base_dir: str) -> DataFrame:
    located = amenity_district(load(spark, base_dir, "amenities"), spark, base_dir)
    s = _count_score(spark, base_dir, SERVICES_WEIGHTS, located)
    return s.select("district", *SERVICES_WEIGHTS.keys(), "score")


def _feed_counts(spark: SparkSession, base_dir: str, state: DataFrame, feed: str, name: str) -> DataFrame:
    pts = feed_points(state, feed)
    located = located_district(spark, base_dir, pts, F.col("p"))
    d = F.coalesce(F.col("code_district"), F.col("geo_district"))
    return located.select(d.alias("district")).where(F.col("district").isNotNull()).groupBy("district").agg(
        F.count("*").alias(name))


def score_quality_of_life(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of life per district: coolness, trees, toilets, fibre share,
    worksites (inverted), street reports (inverted) and air."""
    districts = all_districts(spark, base_dir)
    state = feed_state(spark, base_dir)
    cool = coolness_by_zone(spark, base_dir)
    trees = amenity_district(load(spark, base_dir, "amenities").where(F.col("dataset_id") == TREES),
                             spark, base_dir).where(F.col("district").isNotNull()).groupBy("district").agg(
        F.count("*").alias("trees"))
    fibre = fibre_coverage(spark, base_dir).select("district", F.col("share").alias("fibre_share"))
    toilets = _feed_counts(spark, base_dir, state, TOILET_FEED, "toilets")
    works = _feed_counts(spark, base_dir, state, WORKSITE_FEED, "worksites")
    reports = _feed_counts(spark, base_dir, state, REPORT_FEED, "street_reports")
    air = latest_air(load(spark, base_dir, "air_quality")).select("no2", "pm2_5", "air_score")
    t = districts
    for part in (cool, trees, fibre, toilets, works, reports):
        t = t.join(part, "district", "left")
    t = t.fillna(0, subset=["coolness", "trees", "fibre_share", "toilets", "worksites", "street_reports"])
    t = t.crossJoin(F.broadcast(air))
    t = t.fillna(0.0, subset=["no2", "pm2_5"]).fillna(100.0, subset=["air_score"])
    scored = minmax_scores(t, {"s_coolness": F.col("coolness"), "s_trees": F.col("trees"),
                               "s_toilets": F.col("toilets"), "s_fibre_share": F.col("fibre_share"),
                               "__w": F.col("worksites"), "__r": F.col("street_reports")})
    scored = (scored.withColumn("s_worksites", invert("__w")).withColumn("s_street_reports", invert("__r"))
              .withColumn("s_air", F.col("air_score")).drop("__w", "__r"))
    out = weighted_composite(scored, {f"s_{k}": w for k, w in QUALITY_WEIGHTS.items()}, "score_quality_of_life")
    return out.select("district", "coolness", "trees", "toilets", "fibre_share", "worksites", "street_reports",
                      "no2", "pm2_5", "air_score", "score_quality_of_life")


def score_transport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transport per district: 0.6 x supply + 0.4 x flow intensity."""
    districts = all_districts(spark, base_dir)
    bikes = bike_supply(spark, base_dir).select("district", F.col("stations").alias("bike_stations"),
                                                F.col("capacity").alias("bike_capacity"))
    rail = rail_supply(spark, base_dir).select("district", F.col("stations").alias("rail_stations"),
                                               F.col("lines").alias("rail_lines"), "lines_per_station", "heavy_modes")
    bus = stop_accessibility(spark, base_dir).select("district", F.col("stops").alias("bus_stops"),
                                                     F.col("share").alias("accessible_share"))
    flows = modal_flows(spark, base_dir).select(
        "district", F.col("total").alias("flow_total"), F.col("cycle").alias("flow_cycle"),
        F.col("bus").alias("flow_bus"), F.col("motorised").alias("flow_motorised"), "cycle_share",
        "motorised_share", "lane_share")
    t = districts
    for part in (bikes, rail, bus, flows):
        t = t.join(part, "district", "left")
    t = t.fillna(0)
    specs = {f"s_{k}": F.col(k) for k in list(SUPPLY_WEIGHTS) + list(INTENSITY_WEIGHTS)}
    scored = minmax_scores(t, specs)
    scored = scored.withColumn("s_motorised_share", invert("s_motorised_share"))
    scored = weighted_composite(scored, {f"s_{k}": w for k, w in SUPPLY_WEIGHTS.items()}, "score_supply")
    scored = weighted_composite(scored, {f"s_{k}": w for k, w in INTENSITY_WEIGHTS.items()}, "score_intensity")
    scored = scored.withColumn("score_transport", round_to(F.col("score_supply") * F.lit(SUPPLY_SHARE)
                                                           + F.col("score_intensity") * F.lit(INTENSITY_SHARE), 2))
    keep = ["district", "bike_stations", "bike_capacity", "rail_stations", "rail_lines", "lines_per_station",
            "heavy_modes", "bus_stops", "accessible_share", "flow_total", "flow_cycle", "flow_bus", "flow_motorised",
            "cycle_share", "motorised_share", "lane_share", "score_supply", "score_intensity", "score_transport"]
    return scored.select(*keep)


def global_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the four theme scores per district (NULL as 0), 2 decimals."""
    q = score_quality_of_life(spark, base_dir).select("district", "score_quality_of_life")
    t = score_transport(spark, base_dir).select("district", "score_transport")
    le = score_leisure(spark, base_dir).select("district", F.col("score").alias("score_leisure"))
    s = score_services(spark, base_dir).select("district", F.col("score").alias("score_services"))
    out = all_districts(spark, base_dir)
    for part in (q, t, le, s):
        out = out.join(part, "district", "left")
    parts = ["score_quality_of_life", "score_transport", "score_leisure", "score_services"]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0.0)))
    return out.withColumn("score_global", round_to(total / F.lit(4.0), 2)).select("district", *parts, "score_global")



# Reference SQL (DuckDB) --------------------------------------------------------------

_SALE_PRICE = ("(CASE WHEN {s} > 0 AND {v} IS NOT NULL THEN {v} / {s} END)"
               .format(s=SQL_NUM.format(c="surface_reelle_bati"), v=SQL_NUM.format(c="valeur_fonciere")))

HOUSING_STATS_SQL = f"""
WITH b AS (
  SELECT {SQL_DISTRICT_FROM_CODE.format(c="code_commune")} AS district, CAST(source_year AS INTEGER) AS year,
         type_local, {_SALE_PRICE} AS price, {SQL_NUM.format(c="surface_reelle_bati")} AS surf
  FROM mutations WHERE nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison')),
base AS (SELECT * FROM b WHERE price IS NOT NULL AND district IS NOT NULL),
soc AS (SELECT district, count(*) AS social FROM (
          SELECT {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district FROM amenities
          WHERE dataset_id = 'logements_sociaux') WHERE district IS NOT NULL GROUP BY district),
agg AS (
  SELECT district, year,
    median(price) FILTER (WHERE type_local = 'Appartement' AND price BETWEEN 500 AND 50000) AS mp,
    median(surf) FILTER (WHERE surf BETWEEN 5 AND 500) AS ms,
    count(*) FILTER (WHERE type_local = 'Appartement') AS flats,
    count(*) FILTER (WHERE type_local = 'Maison') AS houses,
    count(*) FILTER (WHERE surf BETWEEN 5 AND 500 AND surf <= 25) AS band_1,
    count(*) FILTER (WHERE surf BETWEEN 5 AND 500 AND surf > 25 AND surf <= 45) AS band_2,
    count(*) FILTER (WHERE surf BETWEEN 5 AND 500 AND surf > 45 AND surf <= 65) AS band_3,
    count(*) FILTER (WHERE surf BETWEEN 5 AND 500 AND surf > 65) AS band_4
  FROM base GROUP BY district, year)
SELECT agg.district, year, {sql_round("mp", 2)} AS median_price, {sql_round("ms", 2)} AS median_surface,
       flats, houses, {sql_round("100.0 * flats / (flats + houses)", 1)} AS flat_share,
       band_1, band_2, band_3, band_4, coalesce(soc.social, 0) AS social
FROM agg LEFT JOIN soc ON agg.district = soc.district
"""

COUNT_BY_POSTCODE_SQL = """
SELECT CAST(substr(code_postal, 4, 2) AS INTEGER) AS district, count(*) AS n FROM amenities
WHERE regexp_full_match(code_postal, '750[0-2][0-9]') AND CAST(substr(code_postal, 4, 2) AS INTEGER) BETWEEN 1 AND 20
GROUP BY 1
"""

FIBRE_COVERAGE_SQL = f"""
SELECT district, count(*) AS buildings,
       count(*) FILTER (WHERE regexp_matches(lower(imb_etat), 'd[ée]ploy')) AS deployed,
       {sql_round("100.0 * count(*) FILTER (WHERE regexp_matches(lower(imb_etat), 'd[ée]ploy')) / count(*)", 1)}
         AS share
FROM (SELECT coalesce(CASE WHEN regexp_full_match(substr(addr_code, 1, 5), '75[01][0-9]{{2}}')
                            AND CAST(substr(addr_code, 4, 2) AS INTEGER) BETWEEN 1 AND 20
                            THEN CAST(substr(addr_code, 4, 2) AS INTEGER) END,
                      {SQL_DISTRICT_FROM_CODE.format(c="imb_code_insee")}) AS district, imb_etat FROM buildings)
WHERE district IS NOT NULL GROUP BY district
"""

_TREES_BY_DISTRICT = f"""
SELECT district, count(*) AS trees FROM (
  SELECT {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district FROM amenities WHERE dataset_id = 'arbres')
WHERE district IS NOT NULL GROUP BY district"""

DENSIFY_ZONES_SQL = f"""
WITH d AS (SELECT DISTINCT district FROM zone_shapes WHERE level = 'district'),
t AS ({_TREES_BY_DISTRICT}),
m AS (SELECT district, {sql_round("median(p)", 2)} AS median_price FROM (
        SELECT {SQL_DISTRICT_FROM_CODE.format(c="code_commune")} AS district, {_SALE_PRICE} AS p FROM mutations
        WHERE type_local = 'Appartement') WHERE p IS NOT NULL GROUP BY district)
SELECT d.district, coalesce(t.trees, 0) AS trees, m.median_price
FROM d LEFT JOIN t ON d.district = t.district LEFT JOIN m ON d.district = m.district
"""

MINMAX_NORMALIZE_SQL = f"""
WITH d AS (SELECT DISTINCT district FROM zone_shapes WHERE level = 'district'),
v AS (SELECT d.district, t.trees AS value FROM d LEFT JOIN ({_TREES_BY_DISTRICT}) t ON d.district = t.district),
s AS (SELECT *, min(value) OVER () AS lo, max(value) OVER () AS hi FROM v),
r AS (SELECT district, value, CASE WHEN lo IS NULL THEN 0.0 WHEN lo = hi THEN 50.0 WHEN value IS NULL THEN 0.0
      ELSE {sql_round("(value - lo) / CAST(hi - lo AS DOUBLE) * 100.0", 2)} END AS score FROM s)
SELECT district, value, score, {sql_round("100.0 - score", 2)} AS inverted FROM r
"""

_DISTRICT_INCOME = """
SELECT CAST(substr(trim(GEO), 4, 2) AS INTEGER) AS district,
       coalesce(TRY_CAST(trim(TIME_PERIOD) AS INTEGER), 2021) AS year, avg(v) AS median_income
FROM (SELECT *, CASE WHEN isnan(TRY_CAST(trim(OBS_VALUE) AS DOUBLE)) THEN NULL
                     ELSE TRY_CAST(trim(OBS_VALUE) AS DOUBLE) END AS v FROM incomes)
WHERE GEO_OBJECT = 'ARM' AND FILOSOFI_MEASURE = 'MED_SL' AND regexp_full_match(trim(GEO), '751(0[1-9]|1[0-9]|20)')
  AND v IS NOT NULL
GROUP BY 1, 2"""

INHERIT_PARENT_METRICS_SQL = f"""
SELECT z.zone_id, i.district, i.year, i.median_income
FROM (SELECT zone_id, TRY_CAST(trim(parent_id) AS INTEGER) AS district FROM zone_shapes
      WHERE level = 'neighbourhood') z
JOIN ({_DISTRICT_INCOME}) i ON z.district = i.district
"""

ATTACH_LATEST_AIR_SQL = """
WITH y AS (SELECT max(annee) AS year FROM air_quality),
v AS (SELECT max(CASE WHEN isnan(no2) THEN NULL ELSE no2 END) AS no2,
             max(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS pm2_5
      FROM air_quality, y WHERE annee = y.year)
SELECT d.district, y.year, coalesce(v.no2, 0.0) AS no2, coalesce(v.pm2_5, 0.0) AS pm2_5,
       100.0 - least(coalesce(v.no2, 0.0), 100.0) AS air_score
FROM (SELECT DISTINCT district FROM zone_shapes WHERE level = 'district') d, y, v
"""

AFFORDABILITY_SQL = f"""
WITH s AS (SELECT {SQL_DISTRICT_FROM_CODE.format(c="code_commune")} AS district, source_year,
                  {_SALE_PRICE} AS p FROM mutations WHERE nature_mutation = 'Vente' AND type_local = 'Appartement'),
price AS (SELECT district, median(p) AS price FROM s
          WHERE source_year = (SELECT max(source_year) FROM mutations) AND district IS NOT NULL
            AND p BETWEEN 500 AND 50000 GROUP BY district),
inc AS (SELECT district, arg_max(median_income, year) AS income FROM ({_DISTRICT_INCOME}) GROUP BY district)
SELECT d.district, price.price, inc.income,
  CASE WHEN price.price IS NOT NULL AND inc.income > 0 THEN {sql_round("price.price * 50.0 / inc.income", 2)} END
    AS years
FROM (SELECT DISTINCT district FROM zone_shapes WHERE level = 'district') d
LEFT JOIN price ON price.district = d.district LEFT JOIN inc ON inc.district = d.district
"""

SCORE_BANDS_SQL = f"""
WITH v AS (SELECT d.district, CAST(t.trees AS DOUBLE) AS v
           FROM (SELECT DISTINCT district FROM zone_shapes WHERE level = 'district') d
           LEFT JOIN ({_TREES_BY_DISTRICT}) t ON t.district = d.district),
p AS (SELECT district, CASE WHEN v IS NULL THEN 0.0 WHEN lo = hi THEN 50.0
                            ELSE least(greatest((v - lo) / (hi - lo) * 100.0, 0.0), 100.0) END AS position
      FROM (SELECT *, min(v) OVER () AS lo, max(v) OVER () AS hi FROM v))
SELECT district, position, CAST(CASE WHEN position >= 75 THEN 4 WHEN position >= 50 THEN 3 WHEN position >= 25 THEN 2
                                     WHEN position > 0 THEN 1 ELSE 0 END AS INTEGER) AS band FROM p
"""


def _district_of(points: str) -> str:
    from citylake.plans.zoning import containing_zone_sql
    return (f"SELECT h.rid, d.district FROM ({containing_zone_sql(points, 'district')}) h "
            "JOIN (SELECT zone_id, district FROM zone_shapes WHERE level = 'district') d ON d.zone_id = h.zone_id")


_FLOWS = "SELECT row_number() OVER () AS rid, *, longitude AS lon, latitude AS lat FROM flow_counts"
AVG_BY_ZONE_SQL = f"""
WITH p AS ({_FLOWS}), h AS ({_district_of("SELECT rid, lon, lat FROM p")})
SELECT h.district, avg(v) AS mean_value, count(v) AS n_values
FROM (SELECT rid, {SQL_NUM.format(c="nb_usagers")} AS v FROM p) x JOIN h ON x.rid = h.rid
WHERE v IS NOT NULL GROUP BY h.district
"""

_TRUTHY = "coalesce(lower(trim({c})) IN ('1', 'true', 't', 'yes', 'oui', 'vrai'), false)"
STOP_ACCESSIBILITY_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, arraccessibility, arrgeopoint.lon AS lon, arrgeopoint.lat AS lat
           FROM bus_stops),
h AS ({_district_of("SELECT rid, lon, lat FROM p")})
SELECT h.district, count(*) AS stops, count(*) FILTER (WHERE {_TRUTHY.format(c="arraccessibility")}) AS accessible,
       {sql_round("100.0 * count(*) FILTER (WHERE " + _TRUTHY.format(c="arraccessibility") + ") / count(*)", 2)} AS share
FROM p JOIN h ON p.rid = h.rid GROUP BY h.district
"""

_HAS_ANY = "({})"


def _contains_sql(c: str, needles: list[str]) -> str:
    return "coalesce(" + " OR ".join(f"contains(lower(trim({c})), '{n}')" for n in needles) + ", false)"


def _share_sql(part: str) -> str:
    return f"CASE WHEN coalesce(t, 0) = 0 THEN 0.0 ELSE {sql_round(f'100.0 * {part} / t', 2)} END"


MODAL_FLOWS_SQL = f"""
WITH p AS ({_FLOWS}), h AS ({_district_of("SELECT rid, lon, lat FROM p")}),
v AS (SELECT h.district, coalesce({SQL_NUM.format(c="nb_usagers")}, {SQL_NUM.format(c="q")}, 1.0) AS vol,
             {_contains_sql("mode", ["velo", "vélo", "trott", "cycl"])} AS cyc,
             {_contains_sql("mode", ["bus"])} AS bus,
             {_contains_sql("mode", ["motor", "moto", "veh", "véh", "auto", "voiture", "car", "camion"])} AS mot,
             {_contains_sql("voie", ["velo", "vélo", "trott", "cycl"])} AS lane
      FROM p JOIN h ON p.rid = h.rid),
a AS (SELECT district, sum(vol) AS t, sum(CASE WHEN cyc THEN vol ELSE 0.0 END) AS c,
             sum(CASE WHEN bus THEN vol ELSE 0.0 END) AS b, sum(CASE WHEN mot THEN vol ELSE 0.0 END) AS m,
             sum(CASE WHEN lane THEN vol ELSE 0.0 END) AS l FROM v GROUP BY district)
SELECT district, CAST(round_even(t, 0) AS BIGINT) AS total, CAST(round_even(c, 0) AS BIGINT) AS cycle,
       CAST(round_even(b, 0) AS BIGINT) AS bus, CAST(round_even(m, 0) AS BIGINT) AS motorised,
       {_share_sql("c")} AS cycle_share, {_share_sql("m")} AS motorised_share, {_share_sql("l")} AS lane_share
FROM a
"""


_RAIL = "SELECT row_number() OVER () AS rid, *, longitude AS lon, latitude AS lat FROM rail_stations"
_HEAVY = ["metro", "rer", "tram", "train", "val"]
_RAIL_MODES = ("list_filter([CASE WHEN " + _contains_sql("mode_transport", _HEAVY) + " THEN lower(trim(mode_transport)) END, "
               + ", ".join(f"CASE WHEN {_TRUTHY.format(c=c)} THEN '{m}' END" for c, m in M.RAIL_FLAGS.items())
               + "], lambda x: x IS NOT NULL)")
RAIL_SUPPLY_SQL = f"""
WITH p AS ({_RAIL}), h AS ({_district_of("SELECT rid, lon, lat FROM p")}),
r AS (SELECT h.district, coalesce(p.identifiant, p.nom) AS station, p.ligne, {_RAIL_MODES} AS modes
      FROM p JOIN h ON p.rid = h.rid),
a AS (SELECT district, count(DISTINCT station) AS stations, count(DISTINCT ligne) AS lines FROM r GROUP BY district),
m AS (SELECT district, count(DISTINCT x) AS heavy FROM (SELECT district, unnest(modes) AS x FROM r) GROUP BY district)
SELECT a.district, stations, lines,
       CASE WHEN stations > 0 THEN {sql_round("CAST(lines AS DOUBLE) / stations", 2)} ELSE 0.0 END AS lines_per_station,
       CAST(coalesce(m.heavy, 0) AS INTEGER) AS heavy_modes
FROM a LEFT JOIN m ON a.district = m.district
"""


def _site_coolness_sql() -> str:
    from citylake.functions.labels import DAY_COLUMNS
    from citylake.plans.columns import _day_hours_sql
    any_day = "greatest(" + ", ".join(f"coalesce(length(trim({d})), 0)" for d in DAY_COLUMNS) + ") > 0"
    hours = f"CASE WHEN {any_day} THEN {' + '.join(_day_hours_sql(d) for d in DAY_COLUMNS)} END"
    canopy = (f"coalesce({SQL_NUM.format(c='proportion_vegetation_haute')}, "
              f"{SQL_NUM.format(c='p_vegetation_h')} * 100.0)")
    scaled = ("CASE WHEN lo IS NULL THEN 0.0 WHEN lo = hi THEN 50.0 WHEN hours IS NULL THEN 0.0 "
              f"ELSE {sql_round('(hours - lo) / (hi - lo) * 100.0', 2)} END")
    return f"""
WITH s AS (SELECT DISTINCT ON (identifiant) * FROM green_spaces WHERE identifiant IS NOT NULL),
t AS (SELECT identifiant, geo_point_2d,
        CASE WHEN {canopy} IS NULL THEN 0.0 WHEN {canopy} < 25 THEN 0.5 WHEN {canopy} <= 50 THEN 1.0 ELSE 2.0 END AS tier,
        coalesce(CASE lower(trim(ouvert_24h)) WHEN 'oui' THEN 1.0 WHEN 'non' THEN 0.5 END, 0.0) AS open24,
        {hours} AS hours FROM s),
m AS (SELECT *, min(hours) OVER () AS lo, max(hours) OVER () AS hi FROM t),
b AS (SELECT identifiant, geo_point_2d, tier, open24, hours,
             CASE WHEN hours IS NOT NULL THEN ({scaled}) / 100.0 ELSE 0.0 END AS bonus FROM m)
SELECT identifiant, geo_point_2d, tier, open24, hours, bonus, {sql_round("tier + open24 + bonus", 3)} AS score FROM b
"""


SITE_COOLNESS_SQL = ("SELECT identifiant, tier, open24, hours, bonus, score FROM ("
                     + _site_coolness_sql() + ")")


def _coolness_by_zone_sql() -> str:
    from citylake.functions.points import wkb_point_sql
    lon, lat = wkb_point_sql("geo_point_2d")
    return f"""
WITH s AS ({_site_coolness_sql()}),
p AS (SELECT row_number() OVER () AS rid, score, {lon} AS lon, {lat} AS lat FROM s),
h AS ({_district_of("SELECT rid, lon, lat FROM p")})
SELECT h.district, {sql_round("sum(p.score)", 3)} AS coolness FROM p JOIN h ON h.rid = p.rid GROUP BY h.district
"""


COOLNESS_BY_ZONE_SQL = _coolness_by_zone_sql()


def _weighted_composite_sql() -> str:
    weights = {"cinemas": ("cinemas", 1.0), "museums": ("musees", 1.0), "tourism": ("zones_touristiques", 2.0)}
    counts = ", ".join(f"count(*) FILTER (WHERE dataset_id = '{d}') AS {k}" for k, (d, _) in weights.items())
    dense = ", ".join(f"coalesce(c.{k}, 0) AS {k}" for k in weights)
    scaled = ", ".join(
        f"CASE WHEN min({k}) OVER () = max({k}) OVER () THEN 50.0 ELSE "
        f"{sql_round(f'({k} - min({k}) OVER ()) / CAST(max({k}) OVER () - min({k}) OVER () AS DOUBLE) * 100.0', 2)}"
        f" END AS s_{k}" for k in weights)
    keep = ", ".join(f"bool_or(coalesce(s_{k}, 0.0) <> 0) OVER () AS k_{k}" for k in weights)
    num = "0.0" + "".join(f" + CASE WHEN k_{k} THEN {w!r} * coalesce(s_{k}, 0.0) ELSE 0.0 END"
                          for k, (_, w) in weights.items())
    den = "0.0" + "".join(f" + CASE WHEN k_{k} THEN {w!r} ELSE 0.0 END" for k, (_, w) in weights.items())
    return f"""
WITH c AS (SELECT district, {counts} FROM (
             SELECT {SQL_PARSE_DISTRICT.format(c="arrondissement")} AS district, dataset_id FROM amenities
             WHERE dataset_id IN ({", ".join(f"'{d}'" for d, _ in weights.values())}))
           WHERE district IS NOT NULL GROUP BY district),
d AS (SELECT z.district, {dense} FROM (SELECT DISTINCT district FROM zone_shapes WHERE level = 'district') z
      LEFT JOIN c ON c.district = z.district),
s AS (SELECT district, {scaled} FROM d),
k AS (SELECT *, {keep} FROM s)
SELECT district, CASE WHEN ({den}) > 0 THEN {sql_round(f"({num}) / ({den})", 2)} ELSE 0.0 END AS composite FROM k
"""


WEIGHTED_COMPOSITE_SQL = _weighted_composite_sql()
