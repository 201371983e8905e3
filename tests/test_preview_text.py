"""Cells of a preview as short text."""

from datetime import datetime, timezone

from wideprep.operators.columns import text_cells


def test_long_cells_are_cut_and_nulls_stay(spark):
    seen = datetime(2025, 1, 31, 23, 30, tzinfo=timezone.utc)
    rows = [("lot-25-017", 12345678901, seen), ("lot-25-017 ", 7, None), (None, None, None)]
    found = text_cells(spark.createDataFrame(rows, "a string, b long, c timestamp")).collect()
    assert [tuple(r) for r in found] == [("lot-25-017", "1234567...", "2025-01..."), ("lot-25-...", "7", None), (None, None, None)]
