"""The nightly run that rebuilds only what changed.

Every table is a node of a small graph.  A dataset's silver table needs the raw
rows and, if its rows lie somewhere, the zones; a KPI section needs the silver
tables of its datasets; the global score needs the sections.  A node's key is a hash
of its own rows' fingerprint and the keys of all that it needs, so a table is out
of date exactly if its key differs from the one it was built with.

The catalog lists the key, rows and folder of every table.  It is written after the
tables, so a run that breaks off leaves the old tables in use, and the next run
builds what is still missing.  Old folders are never changed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.core import round_to
from citylake.functions.points import first_point, location_candidates, point_from_latlon, point_from_wkb_hex
from citylake.functions.projection import lambert93_to_wgs84
from citylake.operators.zones import ZoneIndex, zone_model
from citylake.plans import gold, kpis
from citylake.plans.lake import path_exists
from citylake.session import materialize
from citylake.streaming.envelopes import current_state

CATALOG_SCHEMA = "run bigint, kind string, name string, key string, rows bigint, path string"
REPORT_SCHEMA = "kind string, name string, rebuilt boolean, rows bigint, message string"

#: Datasets of the amenities table by the KPI section that they belong to; those of theme "services" make up that section.
SECTION_AMENITIES = {"housing": ["logements_sociaux"], "quality": ["arbres"], "leisure": ["evenements", "terrasses", "cinemas", "musees"]}
#: The other datasets of each section.  All sections also need the zones.
SECTION_DATASETS = {"housing": ["mutations", "incomes"], "quality": ["green_spaces", "buildings", "air_quality", "stream_messages"],
                    "transport": ["rail_stations", "bus_stops", "flow_counts", "stream_messages"], "leisure": [], "services": []}
SECTION_PARTS = {"quality": ["amenities", "parks", "coolness", "fibre", "toilets", "worksites", "street_reports"],
                 "transport": ["bikes", "rail", "bus", "flows"], "leisure": ["amenities"], "services": ["amenities"]}
THEME_COUNTS = {"quality": ["trees"], "leisure": list(gold.LEISURE_WEIGHTS), "services": list(gold.SERVICES_WEIGHTS)}
ZONES = "zone_shapes"


def points() -> dict[str, Callable[[DataFrame], Column]]:
    """Where the rows of each dataset lie; datasets without an entry are not placed."""
    latlon = lambda df: point_from_latlon("latitude", "longitude")
    return {"mutations": latlon, "rail_stations": latlon, "flow_counts": latlon, "bus_stops": lambda df: gold.bus_point(),
            "buildings": lambda df: lambert93_to_wgs84("imb_x", "imb_y"), "green_spaces": lambda df: point_from_wkb_hex("geo_point_2d"),
            "amenities": lambda df: first_point(location_candidates(df))[0]}


class StoredPlaces:
    """Takes the place of a zone index for silver rows, whose zones are stored with them."""

    @staticmethod
    def place(df: DataFrame, point: Column, index: ZoneIndex) -> DataFrame:
        located = index.assign(df, point, levels=kpis.LEVELS, prefix="__in_")
        return located.withColumns({f"zone_{lv}": F.col(f"__in_{lv}")["zone_id"] for lv in kpis.LEVELS}).drop(*(f"__in_{lv}" for lv in kpis.LEVELS))

    @staticmethod
    def assign(df: DataFrame, point: Column | str, levels: tuple[str, ...], prefix: str) -> DataFrame:
        return df.withColumns({f"{prefix}{lv}": F.struct(F.col(f"zone_{lv}").alias("zone_id")) for lv in levels})


def fingerprints(df: DataFrame, by: Column) -> dict[str, tuple[str, int]]:
    """A fingerprint of the rows and their number for each value of ``by``, the same for any order of rows.

    Sums of two row hashes tell repeated rows apart, which a set would not.  Each hash is
    summed in three parts of 22 bits, whose sums fit a long for any table of up to 2**41 rows.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    hashes = df.select(by.alias("name"), *(F.xxhash64(F.lit(seed), *(c.isNull() for c in columns), *columns).alias(f"hash_{seed}") for seed in (1, 2)))
    sums = [F.sum(F.shiftright(f"hash_{seed}", shift).bitwiseAND((1 << 22) - 1)).cast("string") for seed in (1, 2) for shift in (0, 22, 44)]
    found = hashes.groupBy("name").agg(F.concat_ws("/", *sums).alias("mark"), F.count("*").alias("rows"))
    return {r["name"]: (f"{r['mark']}/{r['rows']}/{df.schema.simpleString()}", r["rows"]) for r in found.collect()}


def joint_key(*keys: str) -> str:
    return hashlib.sha256("\n".join(keys).encode()).hexdigest()


def read_catalog(spark: SparkSession, root: str) -> dict[str, dict]:
    """The tables as the last complete run left them."""
    path = f"{root}/catalog"
    if not path_exists(spark, path):
        return {}
    rows = spark.read.schema(CATALOG_SCHEMA).parquet(path)
    return {r["name"]: r.asDict() for r in rows.join(rows.agg(F.max("run").alias("run")), "run").collect()}


class NightlyBuild:
    """One run over the raw tables; missing datasets keep the silver table they have."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame]):
        self.spark, self.root, self.raw = spark, root, tables
        self.before = read_catalog(spark, root)
        self.now, self.problems, self.stamp = dict(self.before), {}, uuid.uuid4().hex[:12]
        self.zone_model = cache(lambda: zone_model(self.table(ZONES), persist=True))

    def table(self, name: str) -> DataFrame:
        """A silver table; ``amenities`` stands for all datasets of that table."""
        if name == "amenities":
            paths = [e["path"] for e in self.now.values() if "/silver/amenities/" in e["path"]]
            return self.spark.read.option("basePath", f"{self.root}/silver/amenities").parquet(*paths)
        return self.spark.read.parquet(self.now[name]["path"])

    def attempt(self, names: list[str], job: Callable[[], dict[str, dict]]) -> None:
        """Run one job; if it fails, its tables stay as they were and the reason is kept."""
        try:
            self.now.update(job())
        except Exception as problem:
            self.problems.update(dict.fromkeys(names, f"{type(problem).__name__}: {problem}"[:1000]))

    def entry(self, kind: str, name: str, key: str, rows: int | None, path: str) -> dict[str, dict]:
        return {name: {"kind": kind, "name": name, "key": key, "rows": rows, "path": path}}

    def outdated(self, name: str, key: str) -> bool:
        return name not in self.now or self.now[name]["key"] != key

    def silver(self, name: str, df: DataFrame) -> None:
        """Bring the silver tables of one raw table up to date, all that changed in a single write."""
        split, place = name == "amenities", points().get(name)

        def build() -> dict[str, dict]:
            marks = fingerprints(df, F.col("dataset_id") if split else F.lit(name))
            keys = {n: joint_key(mark, self.now[ZONES]["key"] if place else "") for n, (mark, _) in marks.items()}
            changed = sorted(n for n, key in keys.items() if self.outdated(n, key))
            if not changed:
                return {}
            rows = df.where(F.col("dataset_id").isin(changed)) if split else df
            rows = current_state(rows) if name == "stream_messages" else rows
            rows = StoredPlaces.place(rows, place(rows), self.zone_model()[1]) if place else rows
            path = f"{self.root}/silver/{name}/run={self.stamp}"
            (rows.write.partitionBy("dataset_id") if split else rows.write).parquet(path)
            found: dict[str, dict] = {}
            for n in changed:
                found |= self.entry("dataset", n, keys[n], marks[n][1], f"{path}/dataset_id={n}" if split else path)
            return found

        self.attempt([name], build)

    def section_needs(self) -> dict[str, list[str]]:
        services = sorted(gold_id for gold_id, _ in gold.SERVICES_WEIGHTS.values())
        amenities = SECTION_AMENITIES | {"services": services}
        return {s: [*datasets, *amenities.get(s, []), ZONES] for s, datasets in SECTION_DATASETS.items()}

    def section_table(self, section: str) -> DataFrame:
        """The KPI table of one section for all zone levels."""
        located, index = self.zone_model()
        zones = kpis.every_zone(self.table(ZONES), located)
        grid = kpis.zone_grid(zones, kpis.LEVELS)
        parts = kpis.snapshot_parts(self.table, StoredPlaces, lambda: self.table("stream_messages"), index, kpis.LEVELS, zones)
        if section == "housing":
            housing = kpis.housing_by_zone_year(self.table("mutations"), located, StoredPlaces, kpis.LEVELS)
            income = gold.district_income(self.table("incomes")).groupBy("district").agg(F.max_by("median_income", "year").alias("median_income"))
            price = F.col("median_price") * F.lit(gold.AFFORDABILITY_SURFACE) / F.col("median_income")
            return (grid.join(housing, kpis.KEYS).join(income, "district", "left").join(parts["amenities"]().select(*kpis.KEYS, "social_housing"), kpis.KEYS, "left")
                    .fillna(0, ["social_housing"]).withColumn("affordability_years", F.when(F.col("median_income") > 0, round_to(price, 2))))
        found = {p: parts[p]() for p in SECTION_PARTS[section]}
        if "amenities" in found:
            found["amenities"] = found["amenities"].select(*kpis.KEYS, *THEME_COUNTS[section])
        table = kpis.joined_counts(grid, list(found.values()))
        if section == "quality":
            table = table.crossJoin(F.broadcast(gold.latest_air(self.table("air_quality")).select("no2", "pm2_5", "air_score")))
        return kpis.with_scores(materialize(table), (section,))  # the scores read the counts several times

    def global_table(self) -> DataFrame:
        table = None
        for section, score in zip(kpis.THEMES, kpis.THEME_SCORES, strict=True):
            scores = self.table(section).select(*kpis.KEYS, score)
            table = scores if table is None else table.join(scores, kpis.KEYS)
        return table.withColumn("score_global", kpis.mean_score())

    def section(self, name: str, needs: list[str], table: Callable[[], DataFrame]) -> None:
        def build() -> dict[str, dict]:
            key = joint_key(*(f"{n}={self.now[n]['key'] if n in self.now else ''}" for n in sorted(needs)))
            if not self.outdated(name, key):
                return {}
            path = f"{self.root}/kpis/{name}/run={self.stamp}"
            table().write.parquet(path)
            return self.entry("section", name, key, None, path)

        self.attempt([name], build)

    def run(self) -> DataFrame:
        """Update all tables and report on each: whether it was rebuilt, its raw rows, and what went wrong."""
        for name in sorted(self.raw, key=lambda n: n != ZONES):
            self.silver(name, self.raw[name])
        needs = self.section_needs()
        for section, datasets in needs.items():
            self.section(section, datasets, lambda section=section: self.section_table(section))
        self.section("global", list(kpis.THEMES), self.global_table)
        changed = {n for n, e in self.now.items() if e is not self.before.get(n)}
        if changed:
            number = 1 + max((e["run"] for e in self.before.values()), default=0)
            rows = [e | {"run": number} for e in self.now.values()]
            self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/catalog")
        report = [(e["kind"], n, n in changed, e["rows"], self.problems.pop(n, None)) for n, e in sorted(self.now.items())]
        sections = [*needs, "global"]
        report += [("section" if n in sections else "dataset", n, False, None, text) for n, text in self.problems.items()]
        return self.spark.createDataFrame(report, REPORT_SCHEMA)


def update_changed(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Bring the silver and KPI tables under ``root`` up to date with the raw ``tables`` (by name).

    Returns one row per dataset and KPI section: ``kind``, ``name``, ``rebuilt``, ``rows``
    (raw rows behind a dataset's table) and ``message`` (why it could not be built).
    A dataset missing from ``tables`` keeps its table.
    """
    return NightlyBuild(spark, root, tables).run()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A silver table or KPI section as the last run left it."""
    return spark.read.parquet(read_catalog(spark, root)[name]["path"])
