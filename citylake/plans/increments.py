"""KPI tables kept up to date from newly arrived rows alone.

Each arrival is reduced to what the measures need before it is stored: rows that
count alike become one row with their number, traffic volumes become sums, and
feed messages the newest value of each field.  Such parts can be merged in any
order, so the KPI tables are computed from the parts of all arrivals without
reading the rows behind them, and equal those of a full rebuild.

Exact medians need the prices themselves.  Sales are therefore kept by year, and
only the years that an arrival adds sales to are measured again.

An arrival that is added twice replaces its own parts.  Parts hold the zones that
their rows lie in, so a changed zone table needs a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators import measures as M
from citylake.operators.zones import ZoneIndex
from citylake.plans import gold, kpis
from citylake.plans.changes import StoredPlaces, points
from citylake.plans.lake import committed, list_dirs
from citylake.session import materialize
from citylake.streaming.envelopes import field_updates, finish_state, merge_state, parse_envelopes

#: The columns that the measures of each dataset tell rows apart by (None: all).  Tables that are not named are small and kept as they are.
KEPT = {
    "amenities": ["dataset_id", "arrondissement"],
    "green_spaces": None,
    "buildings": ["imb_etat", "addr_code", "imb_code_insee"],
    "rail_stations": ["identifiant", "nom", "ligne", "mode_transport", *M.RAIL_FLAGS],
    "bus_stops": ["arraccessibility"],
    "flow_counts": ["mode", "voie"],
}
SALES = ["code_commune", "nature_mutation", "type_local", "valeur_fonciere", "surface_reelle_bati", "source_year"]


class KpiStore:
    """The parts of all arrivals under ``root``; ``shapes`` is the zone table, ``located`` and ``index`` its zone model."""

    def __init__(self, spark: SparkSession, root: str, shapes: DataFrame, located: DataFrame, index: ZoneIndex):
        self.spark, self.root, self.located, self.index = spark, root, located, index
        self.zones = kpis.every_zone(shapes, located)

    def place(self, name: str, rows: DataFrame) -> DataFrame:
        where = points().get(name)
        return StoredPlaces.place(rows, where(rows), self.index) if where else rows

    def reduced(self, name: str, rows: DataFrame) -> DataFrame:
        """The mergeable part of one dataset's new rows."""
        if name == "stream_messages":
            return merge_state(field_updates(parse_envelopes(rows)))
        if name not in KEPT:
            return rows
        if name == "buildings":
            rows = rows.withColumn("addr_code", F.substring("addr_code", 1, 5))
        placed = self.place(name, rows)
        columns = [*(KEPT[name] or rows.columns), *(c for c in placed.columns if c not in rows.columns)]
        if name == "flow_counts":
            return placed.groupBy(*columns).agg(F.sum(M.flow_volume()).alias("nb_usagers"))
        return placed.groupBy(*columns).agg(F.count("*").alias(M.COPIES))

    def add(self, arrival: str, tables: dict[str, DataFrame]) -> None:
        """Store the new rows of the given raw tables (by name) as one arrival."""
        for name, rows in tables.items():
            if name == "mutations":
                continue
            self.reduced(name, rows).write.mode("overwrite").parquet(f"{self.root}/parts/{name}/arrival={arrival}")
        if "mutations" in tables:
            path = f"{self.root}/sales/arrival={arrival}"
            sales = self.place("mutations", tables["mutations"])
            places = [c for c in sales.columns if c not in tables["mutations"].columns]
            before = self.years(path)
            sales.select(*SALES, *places).withColumn("year", F.col("source_year")).write.mode("overwrite").partitionBy("year").parquet(path)
            self.measure_sales(before | self.years(path))

    def years(self, path: str) -> set[str]:
        return {name for name in list_dirs(self.spark, path) if name.startswith("year=")}

    def measure_sales(self, years: set[str]) -> None:
        """Measure all sales of some years again; reading takes the newest version of each year."""
        folder = f"{self.root}/sales"
        paths = [f"{folder}/{arrival}/{year}" for arrival in list_dirs(self.spark, folder) for year in self.years(f"{folder}/{arrival}") & years]
        if not paths:
            return
        sales = self.spark.read.parquet(*paths).withColumns(dict.fromkeys(("latitude", "longitude"), F.lit(None).cast("double")))
        housing = kpis.housing_by_zone_year(sales, self.located, StoredPlaces, kpis.LEVELS)
        number = len(list_dirs(self.spark, f"{self.root}/housing"))
        housing.write.parquet(f"{self.root}/housing/v={number:012d}")

    def part(self, name: str) -> DataFrame:
        """What all arrivals hold of a dataset, with the columns that say where rows lie left empty."""
        rows = self.spark.read.parquet(f"{self.root}/parts/{name}/*")
        empty = {"buildings": {"imb_x": "double", "imb_y": "double"}, "bus_stops": {"arrgeopoint": "struct<lat:double,lon:double>"},
                 "rail_stations": {"latitude": "double", "longitude": "double"},
                 "flow_counts": {"latitude": "double", "longitude": "double", "q": "double"}}
        return rows.withColumns({c: F.lit(None).cast(kind) for c, kind in empty.get(name, {}).items()}) if name in empty else rows

    def housing(self) -> DataFrame:
        folder = f"{self.root}/housing"
        done = [v for v in list_dirs(self.spark, folder) if committed(self.spark, f"{folder}/{v}")]
        rows = self.spark.read.option("basePath", folder).parquet(*(f"{folder}/{v}" for v in done))
        return rows.join(F.broadcast(rows.groupBy("year").agg(F.max("v").alias("v"))), ["year", "v"]).drop("v")

    def table(self, current_year: int = kpis.CURRENT_YEAR) -> DataFrame:
        """Every measure and score per level, zone and year, from the stored parts."""
        state = materialize(finish_state(merge_state(self.part("stream_messages"))))
        parts = kpis.snapshot_parts(self.part, StoredPlaces, lambda: state, self.index, kpis.LEVELS, self.zones)
        counts = kpis.joined_counts(kpis.zone_grid(self.zones, kpis.LEVELS), [measure() for measure in parts.values()])
        air = gold.latest_air(self.part("air_quality")).select("no2", "pm2_5", "air_score")
        snapshot = materialize(kpis.with_scores(materialize(counts.crossJoin(F.broadcast(air)))))
        housing = materialize(self.housing())
        return kpis.by_year(snapshot, housing.select(F.col("year").alias("source_year")), housing, self.part("incomes"), current_year)
