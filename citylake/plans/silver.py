"""Silver jobs: clean, locate and zone each raw dataset.

Every transform takes DataFrames and returns a DataFrame; the ``*_job``
functions read a data folder.  Each row is located once, and one grid-index
join gives all three zone levels, so a fact table is scanned once and never
shuffled for its zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from citylake.functions.core import (
    district_from_code, nan_to_null, parse_district, to_double,
)
from citylake.functions.points import (
    first_point, point_from_latlon, point_from_wkb_hex, location_candidates,
)
from citylake.functions.projection import lambert93_to_wgs84
from citylake.operators.filters import apply_cascade, filter_to_city, in_box
from citylake.operators.zones import ZoneIndex
from citylake.plans.common import load, zones_of
from citylake.session import fresh_dir

# Status the cleaning step gives every fibre building (the register lists only deployed ones).
DEPLOYED_STATUS = "Déployé"
# Year used when an income row has no readable year.
DEFAULT_INCOME_YEAR = 2021


def _zone_columns(df: DataFrame, index: ZoneIndex, point: str = "point") -> DataFrame:
    z = index.assign(df, F.col(point), prefix="__z_")
    return (z.withColumn("geo_district", F.col("__z_district")["district"])
            .withColumn("neighbourhood_id", F.col("__z_neighbourhood")["zone_id"])
            .withColumn("block_id", F.col("__z_block")["zone_id"])
            .withColumn("hood_district", F.col("__z_neighbourhood")["parent_district"])
            .withColumn("block_district", F.col("__z_block")["parent_district"])
            .drop("__z_district", "__z_neighbourhood", "__z_block"))


def clean_sales(mutations: DataFrame, index: ZoneIndex) -> DataFrame:
    """Property sales with year, district, zones and price per m²; no row dropped.

    The district comes from the commune code, else from the district polygon
    containing the sale.  Each lot divides the sale value by its own surface.
    """
    df = mutations.withColumn("point", point_from_latlon("latitude", "longitude"))
    df = _zone_columns(df, index)
    surface = nan_to_null("surface_reelle_bati")
    value = nan_to_null("valeur_fonciere")
    return (df.withColumn("year", F.year(F.try_to_timestamp(F.col("date_mutation"), F.lit("yyyy-MM-dd"))))
            .withColumn("district", F.coalesce(district_from_code("code_commune"), F.col("geo_district")))
            .withColumn("price_m2", F.when((surface > 0) & value.isNotNull(), value / surface))
            .drop("point", "geo_district", "hood_district", "block_district"))


SALES_COLUMNS = ["id_mutation", "year", "district", "neighbourhood_id", "block_id", "price_m2",
                 "type_local", "nature_mutation", "surface_reelle_bati", "valeur_fonciere"]


def clean_income(incomes: DataFrame, measure: str = "MED_SL") -> DataFrame:
    """Median income per district and year from the all-text statistical export."""
    geo = F.trim("GEO")
    value = to_double("OBS_VALUE")
    return (incomes.where((F.col("GEO_OBJECT") == "ARM") & (F.col("FILOSOFI_MEASURE") == measure)
                          & geo.rlike(r"^751(0[1-9]|1[0-9]|20)$"))
            .select(F.substring(geo, 4, 2).cast("int").alias("district"),
                    F.coalesce(F.trim("TIME_PERIOD").try_cast("int"), F.lit(DEFAULT_INCOME_YEAR)).alias("year"),
                    value.alias("median_income"))
            .where(F.col("median_income").isNotNull()))


def clean_buildings(buildings: DataFrame, index: ZoneIndex) -> DataFrame:
    """Fibre buildings located from Lambert-93 metres, with district and zones."""
    df = buildings.withColumn("point", lambert93_to_wgs84("imb_x", "imb_y"))
    df = _zone_columns(df, index)
    district = F.coalesce(district_from_code(F.substring("addr_code", 1, 5), trim=False),
                          district_from_code("imb_code_insee"))
    return df.select("imb_id", F.col("point")["lon"].alias("lon"), F.col("point")["lat"].alias("lat"),
                     district.alias("district"), "neighbourhood_id", "block_id",
                     F.lit(DEPLOYED_STATUS).alias("status"))


def clean_amenities(amenities: DataFrame, index: ZoneIndex) -> DataFrame:
    """Locate every amenity point, give it a district and zones, keep city rows.

    The city filter is decided per dataset: rows with a district if any has
    one, else rows inside the city box, else all rows.
    """
    point, _ = first_point(location_candidates(amenities))
    df = _zone_columns(amenities.withColumn("point", point), index)
    df = df.withColumn("district", F.coalesce(parse_district("arrondissement"), F.col("geo_district")))
    kept = filter_to_city(df, "district", "point", group_cols=["dataset_id"])
    return kept.select("record_id", "dataset_id", F.col("point")["lon"].alias("lon"),
                       F.col("point")["lat"].alias("lat"), "district", "neighbourhood_id", "block_id", "label")


GREEN_SPACE_PASS_THROUGH = ["ouvert_24h", "proportion_vegetation_haute", "p_vegetation_h",
                            "horaires_lundi", "horaires_mardi", "horaires_mercredi", "horaires_jeudi",
                            "horaires_vendredi", "horaires_samedi", "horaires_dimanche"]


def clean_green_spaces(green: DataFrame, index: ZoneIndex) -> DataFrame:
    """Green spaces with the decoded WKB point, district, zones and the
    columns coolness scoring needs, filtered to the city."""
    df = _zone_columns(green.withColumn("point", point_from_wkb_hex("geo_point_2d")), index)
    df = df.withColumn("district", F.coalesce(district_from_code("arrondissement"), F.col("geo_district")))
    kept = filter_to_city(df, "district", "point")
    present = [c for c in GREEN_SPACE_PASS_THROUGH if c in green.columns]
    return kept.select("identifiant", "nom", F.col("point")["lon"].alias("lon"), F.col("point")["lat"].alias("lat"),
                       "district", "neighbourhood_id", "block_id", *present)


def _transit_one(df: DataFrame, index: ZoneIndex, kind: str, point, postcode: str, town: str,
                 station_id: str, name: str, line: str | None, mode, accessible) -> DataFrame:
    df = df.withColumn("point", point)
    rules = [F.trim(F.col(postcode)).startswith("75"),
             F.lower(F.trim(F.col(town))).contains("paris"),
             in_box("point")]
    kept = apply_cascade(df, rules)
    kept = _zone_columns(kept, index).withColumnRenamed("geo_district", "district")
    # When no row has a polygon district, parse one from the first text field
    # that yields any district in the table.
    fallbacks = [town, postcode, name] + ([line] if line else [])
    parsed = {f: parse_district(f) for f in fallbacks}
    flags = kept.agg(F.bool_or(F.col("district").isNotNull()).alias("has_geo"),
                     *[F.bool_or(p.isNotNull()).alias(f"has_{i}") for i, p in enumerate(parsed.values())])
    chosen = F.lit(None).cast("int")
    for i, p in reversed(list(enumerate(parsed.values()))):
        chosen = F.when(F.col(f"has_{i}"), p).otherwise(chosen)
    joined = kept.crossJoin(F.broadcast(flags))
    district = F.when(F.coalesce(F.col("has_geo"), F.lit(False)), F.col("district")).otherwise(chosen)
    return joined.select(F.lit(kind).alias("kind"), F.col(station_id).alias("station_id"),
                         F.col(name).alias("name"),
                         (F.col(line) if line else F.lit(None).cast("string")).alias("line"),
                         mode.alias("mode"), accessible.alias("accessible"),
                         F.col("point")["lon"].alias("lon"), F.col("point")["lat"].alias("lat"),
                         district.alias("district"))


def clean_transit(rail: DataFrame, bus: DataFrame, index: ZoneIndex) -> DataFrame:
    """Rail stations and bus stops filtered to the city, unified, with district."""
    r = _transit_one(rail, index, "rail", point_from_latlon("latitude", "longitude"), "code_postal", "town",
                     "identifiant", "nom", "ligne", F.col("mode_transport"), F.lit(None).cast("string"))
    b = _transit_one(bus, index, "bus", point_from_latlon(F.col("arrgeopoint")["lat"], F.col("arrgeopoint")["lon"]),
                     "arrpostalregion", "arrtown", "arrid", "arrname", None, F.lit("bus"),
                     F.col("arraccessibility"))
    return r.unionByName(b)


def clean_flow_counts(flows: DataFrame, index: ZoneIndex) -> DataFrame:
    """Flow counts located, filtered to the city, with UTC time and volume."""
    df = _zone_columns(flows.withColumn("point", point_from_latlon("latitude", "longitude")), index)
    kept = filter_to_city(df, "geo_district", "point")
    volume = F.coalesce(nan_to_null("nb_usagers"), nan_to_null("q"), F.lit(1.0))
    ts = F.try_to_timestamp(F.col("t"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return kept.select("id_site", ts.alias("ts"), "mode", "voie", "sens", volume.alias("volume"),
                       F.col("geo_district").alias("district"), "neighbourhood_id", "block_id")


def clean_air_quality(air: DataFrame, year_col: str = "annee") -> DataFrame:
    """The year and every numeric measure; text columns dropped, NaN to NULL."""
    numeric = [f.name for f in air.schema.fields
               if isinstance(f.dataType, NumericType) and f.name != year_col]
    return air.select(F.col(year_col), *[nan_to_null(c).alias(c) for c in numeric])


# Jobs over a data folder.

# Ingestion date the jobs over a data folder stamp on their silver partitions.
RUN_DATE = "2024-06-01"


def write_dated(df: DataFrame, table_dir: str, ingestion_date: str) -> DataFrame:
    """Write a silver table as its ``ingestion_date`` partition (replacing only
    that partition) and return the partition read back."""
    (df.withColumn("ingestion_date", F.lit(ingestion_date)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingestion_date").parquet(table_dir))
    return (df.sparkSession.read.parquet(table_dir).where(F.col("ingestion_date") == ingestion_date)
            .drop("ingestion_date"))


def silver_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the sales, write them with all source columns as a dated silver partition, and return the main ones."""
    _, index = zones_of(spark, base_dir)
    sales = clean_sales(load(spark, base_dir, "mutations"), index)
    return write_dated(sales, fresh_dir(spark, "silver-sales"), RUN_DATE).select(*SALES_COLUMNS)


def silver_income_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_income(load(spark, base_dir, "incomes"))


def silver_buildings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, index = zones_of(spark, base_dir)
    return clean_buildings(load(spark, base_dir, "buildings"), index)


def silver_amenities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, index = zones_of(spark, base_dir)
    return clean_amenities(load(spark, base_dir, "amenities"), index)


def silver_green_spaces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, index = zones_of(spark, base_dir)
    return clean_green_spaces(load(spark, base_dir, "green_spaces"), index)


def silver_transit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, index = zones_of(spark, base_dir)
    return clean_transit(load(spark, base_dir, "rail_stations"), load(spark, base_dir, "bus_stops"), index)


def silver_flow_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, index = zones_of(spark, base_dir)
    return clean_flow_counts(load(spark, base_dir, "flow_counts"), index)


def silver_air_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_air_quality(load(spark, base_dir, "air_quality"))


# Price columns of the older pre-aggregated sales layout, by era.
AGGREGATED_PRICE_COLUMNS = ["prix_m2_moyen", "prix_moyen_m2", "prixm2"]


def clean_sales_aggregated(df: DataFrame) -> DataFrame:
    """The older pre-aggregated sales layout (no sale date): one price column
    from whichever era's name is filled, the district parsed from the commune
    code and the file year."""
    present = [c for c in AGGREGATED_PRICE_COLUMNS if c in df.columns]
    price = F.coalesce(*[nan_to_null(c) for c in present]) if present else F.lit(None).cast("double")
    return df.select(parse_district("code_commune").alias("district"),
                     F.col("source_year").cast("int").alias("year"), price.alias("price_m2"))


# Reference SQL (DuckDB) --------------------------------------------------------------

SILVER_INCOME_SQL = """
SELECT CAST(substr(trim(GEO), 4, 2) AS INTEGER) AS district,
       coalesce(TRY_CAST(trim(TIME_PERIOD) AS INTEGER), 2021) AS year, v AS median_income
FROM (SELECT *, CASE WHEN isnan(TRY_CAST(trim(OBS_VALUE) AS DOUBLE)) THEN NULL
                     ELSE TRY_CAST(trim(OBS_VALUE) AS DOUBLE) END AS v FROM incomes)
WHERE GEO_OBJECT = 'ARM' AND FILOSOFI_MEASURE = 'MED_SL' AND regexp_full_match(trim(GEO), '751(0[1-9]|1[0-9]|20)')
  AND v IS NOT NULL
"""

SILVER_AIR_QUALITY_SQL = """
SELECT annee, CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2, CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
       CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3
FROM air_quality
"""
