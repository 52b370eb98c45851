"""Reading landed API result pages."""

from __future__ import annotations

import json

from citylake.sources.readers import read_paged_export


def test_ordered_pages_are_parsed_once(spark, tmp_path):
    # Made-up rows in both page shapes, one of them repeated.
    rows = [{"record_id": i, "dataset_id": d} for i, d in (("3", "a"), ("1", "a"), ("2", "b"), ("1", "a"))]
    pages = [{"results": rows[:2]}, {"records": [{"fields": row} for row in rows[2:]]}]
    (tmp_path / "pages.json").write_text(json.dumps(pages))
    found = read_paged_export(spark, str(tmp_path), dataset="a", order="record_id")
    assert [r.record_id for r in found.collect()] == ["1", "1", "3"]
    assert found.inputFiles() == []
