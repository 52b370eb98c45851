"""Table overviews on small made-up rows."""

from __future__ import annotations

from citylake.plans.profile import overview


def test_overview_tells_rows_apart_without_holding_them(spark):
    rows = [("a", None, 1.0), (None, "a", 1.0), (None, "a", 1.0), ("", "a", 1.0), (None, None, float("nan")), (None, None, None), ("a", None, 1.0)]
    found = overview(spark.createDataFrame(rows, "k string, t string, x double"), "t", "k")
    assert found.collect() == [("t", 7, 3, 47.62, 2, 4)]
    # Distinct counts side by side would keep every row of a task in memory, whole.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
