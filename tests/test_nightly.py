"""The scheduled run end to end, and running it twice."""

from __future__ import annotations

import os

from citylake.plans import nightly
from citylake.session import fresh_dir


def test_second_run_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = fresh_dir(spark, "nightly-test")
    first = {(r.stage, r.dataset): (r.status, r.rows) for r in nightly.nightly_run(
        spark, folder, root, "2024-06-01", transforms={"air_quality": lambda df: df}).collect()}
    assert all(s == "ok" for s, _ in first.values())
    assert first[("silver", "air_quality")][1] == spark.read.parquet(f"{folder}/air_quality.parquet").count()
    assert first[("bronze", "mutations")][1] == spark.read.parquet(f"{folder}/mutations.parquet").count()
    second = {(r.stage, r.dataset): (r.status, r.rows) for r in nightly.nightly_run(
        spark, folder, root, "2024-06-01").collect()}
    assert {s for (stage, _), (s, _) in second.items() if stage in ("bronze", "silver")} == {"skip"}
    assert second[("gold", "kpis")] == first[("gold", "kpis")]
    kpis = spark.read.parquet(f"{root}/gold/kpis/v=00000002")
    assert kpis.count() == kpis.select("level", "zone_id", "year").distinct().count()
