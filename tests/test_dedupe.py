"""How copies of a key are told apart."""

from __future__ import annotations

import re

from quarry.operators.dedupe import dedupe_by_key


def test_copies_are_sorted_by_key_before_upload(spark):
    """An upload holds many rows, so sorting by it first would compare whole rows for nearly every pair."""
    rows = spark.createDataFrame([(1, 2, 7, "b"), (1, 3, 7, "a"), (2, 2, 7, "b"), (2, 3, None, "a"), (2, 4, None, "a")],
                                 "file_id long, sheet_row int, id int, v string")
    kept = dedupe_by_key(rows, "id", ["v"], "sheet_row")
    assert re.search(r"Sort \[id#", kept._jdf.queryExecution().executedPlan().toString())
    assert {(r.file_id, r.sheet_row) for r in kept.collect()} == {(1, 3), (2, 2), (2, 3), (2, 4)}
