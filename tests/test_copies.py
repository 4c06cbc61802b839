"""Verbatim copies in a log.  All rows are made up for this test."""

from __future__ import annotations

from adlens.operators.quality import row_copies


def test_only_rows_equal_in_every_column_are_copies(spark):
    # Hashes skip nulls, so the second and third row have one hash.
    log = spark.createDataFrame(
        [("2024-01-01", "a", "a"), ("2024-01-01", "a", None), ("2024-01-01", None, "a"), ("2024-01-01", None, "a"),
         ("2024-01-02", None, "a"), (None, None, None), (None, None, None)], "event_date string, x string, y string")
    found = {r.event_date: (r.rows, r.distinct_rows) for r in row_copies(log).collect()}
    assert found == {"2024-01-01": (4, 3), "2024-01-02": (1, 1), None: (2, 1)}
