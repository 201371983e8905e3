"""Profiling: column profile, nulls, zeros, kinds, classes and summary."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import csv_frame

from wideprep.operators import grouped as G
from wideprep.operators import profile as P
from wideprep.operators.columns import drop_null_columns

F1 = """
A,B,C
,1,2
3,,4
4,,6
1,2,3
"""

F2 = """
A,B,C
,1,2
3,,
4,,6
1,2,3
"""

F3 = """
A,B,C
0,1,2
3,0.0,4
4,0,6
1,0.0,0
"""


def by_name(df):
    return {r["column_name"]: r for r in df.collect()}


def test_null_counts_most_first_ties_in_table_order(spark):
    rows = P.null_counts(csv_frame(spark, F1)).collect()
    assert [(r.column_name, r.null_count, r.rank) for r in rows] == [("B", 2, 1), ("A", 1, 2), ("C", 0, 3)]


def test_drop_null_columns_keeps_only_null_free(spark):
    assert drop_null_columns(csv_frame(spark, F1)).columns == ["C"]


def test_no_surviving_column_is_a_clear_error(spark):
    with pytest.raises(ValueError, match="no column survives"):
        drop_null_columns(csv_frame(spark, F2))


def test_incomplete_rows(spark):
    assert P.incomplete_rows(csv_frame(spark, F2)).count() == 3


def test_zeros_per_column_total_fraction_and_kinds(spark):
    df = csv_frame(spark, F3)
    prof = by_name(P.column_profile(df))
    assert {k: v.zero_count for k, v in prof.items()} == {"A": 1, "B": 3, "C": 1}
    assert {k: v.kind for k, v in prof.items()} == {"A": "I", "B": "B", "C": "I"}
    frac = P.zero_fraction(df).first()
    assert (frac.zero_count, frac.cell_count) == (5, 12)
    assert frac.zero_fraction == pytest.approx(5 / 12)
    assert P.zero_count(df).first().zero_count == 5


def test_ranges_text_and_kinds_of_edge_columns(spark):
    df = spark.createDataFrame(
        [(0, -3.0, 0.0, 0.0, 0.0, 0.5, None), (100, 2.0, 1.0e7, 0.5, 0.0, 2.0, None), (50, 0.0, 5.0, 1.0, 0.0, 1.0, None)],
        "a int, b double, c double, d double, e double, f double, g double",
    )
    prof = by_name(P.column_profile(df))
    assert (prof["a"].kind, prof["a"].min_text, prof["a"].max_text) == ("I", "0", "100")
    assert (prof["b"].kind, prof["b"].min_text) == ("I", "-3")
    assert (prof["c"].kind, prof["c"].max_text) == ("I", "10000000")
    assert [prof[c].kind for c in "defg"] == ["B", "I", "R", "O"]


def test_nan_ranks_above_numbers_and_negative_zero_is_zero(spark):
    df = spark.createDataFrame([(float("nan"), -0.0), (1.5, 0.0), (-2.0, 3.0)], "x double, z double")
    prof = by_name(P.column_profile(df))
    assert math.isnan(prof["x"].max_value) and prof["x"].min_value == -2.0
    assert prof["x"].kind == "R"
    assert prof["z"].min_text == "0" and prof["z"].zero_count == 2


def test_integers_beyond_two_to_the_53_keep_every_digit(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(big,), (5,)], "n bigint")
    row = P.column_profile(df).first()
    assert row.max_text == str(big)


def test_mixed_types_profile_without_errors(spark):
    df = spark.createDataFrame(
        [
            (True, dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5), "0", [1.0], None),
            (False, None, dt.datetime(2025, 3, 1), "0.5", [], (None, 1)),
            (None, dt.date(2025, 2, 1), dt.datetime(2025, 2, 1), "abc", None, ("x", 2)),
            (True, dt.date(2025, 2, 1), dt.datetime(2025, 2, 1), "", [2.0], ("y", None)),
        ],
        "b boolean, d date, t timestamp, s string, arr array<double>, st struct<c:string,z:int>",
    )
    prof = by_name(P.column_profile(df))
    assert len(prof) == 6
    assert (prof["b"].kind, prof["b"].min_value, prof["b"].max_value, prof["b"].zero_count) == ("B", 0.0, 1.0, 1)
    assert (prof["d"].kind, prof["d"].min_text, prof["d"].max_text) == ("O", "2025-01-02", "2025-02-01")
    assert prof["t"].max_text == "2025-03-01 00:00:00"
    assert (prof["s"].zero_count, prof["s"].null_count, prof["s"].min_text) == (1, 0, "")
    assert (prof["arr"].null_count, prof["arr"].min_text) == (1, None)
    assert prof["st"].null_count == 1
    assert P.incomplete_rows(df).count() == 4


def test_text_zeros(spark):
    # Made-up text cells for the zero rule.
    df = spark.createDataFrame([("0",), ("0.5",), ("abc",), ("",), (" -0 ",), ("0e3",)], "s string")
    row = P.column_profile(df).first()
    assert (row.zero_count, row.null_count) == (3, 0)
    assert P.incomplete_rows(df).count() == 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "a int, s string")
    prof = P.column_profile(df).collect()
    assert [(r.column_name, r.null_count, r.zero_count, r.min_value, r.kind) for r in prof] == [
        ("a", 0, 0, None, "O"),
        ("s", 0, 0, None, "O"),
    ]
    frac = P.zero_fraction(df).first()
    assert (frac.zero_count, frac.cell_count, frac.zero_fraction) == (0, 0, None)
    summary = P.table_summary(df, "y").first()
    assert (summary.row_count, summary.zero_fraction) == (0, None)


def test_class_sizes_rank_and_null_group(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,), (3,)], "y bigint")
    rows = [(r.label, r.row_count, r.rank) for r in P.class_sizes(df).collect()]
    assert rows == [(2, 2, 1), (3, 2, 2), (1, 1, 3), (None, 1, 4)]
    cov = P.label_coverage(df).first()
    assert (cov.class_count, cov.labeled_rows, cov.unlabeled_rows, cov.row_count, cov.covered) == (3, 5, 1, 6, False)


def test_class_sizes_without_label(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert P.class_sizes(df).count() == 0
    cov = P.label_coverage(df).first()
    assert (cov.class_count, cov.labeled_rows, cov.unlabeled_rows) == (0, 0, 1)


def test_table_summary_matches_parts(spark):
    df = csv_frame(spark, "A,B,y\n0,1.5,1\n1,,2\n0,2.5,1\n")
    s = P.table_summary(df, "y").first().asDict()
    assert s == {
        "row_count": 3,
        "column_count": 3,
        "boolean_columns": 1,
        "integer_columns": 1,
        "real_columns": 1,
        "other_columns": 0,
        "columns_with_nulls": 1,
        "incomplete_rows": 1,
        "zero_count": 2,
        "class_count": 2,
        "labeled_rows": 3,
        "zero_fraction": pytest.approx(2 / 9),
    }


def test_kinds_always_four_rows(spark):
    df = csv_frame(spark, F3)
    rows = [(r.kind, r.column_count, r.columns) for r in P.column_kinds(df).collect()]
    assert rows == [("B", 1, ["B"]), ("I", 2, ["A", "C"]), ("R", 0, []), ("O", 0, [])]


def test_grouped_profile_equals_profile_of_each_group(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("a", 1, 0.5), ("A ", 3, None), ("b", 0, 2.0), ("b", None, 0.0)], "batch string, n int, v double"
    )
    key = F.lower(F.trim("batch"))
    grouped = {(r.batch, r.column_name): r for r in G.grouped_profile(df, key, "batch", ["n", "v"]).collect()}
    for b in ("a", "b"):
        part = df.filter(key == b)
        for r in P.column_profile(part, ["n", "v"]).collect():
            g = grouped[(b, r.column_name)]
            assert (g.min_value, g.max_value, g.null_count, g.zero_count, g.kind) == (
                r.min_value,
                r.max_value,
                r.null_count,
                r.zero_count,
                r.kind,
            )
    shares = G.grouped_class_sizes(df.withColumn("y", F.col("n") % 2), key, "batch").collect()
    for b in ("a", "b"):
        assert sum(r.share for r in shares if r.batch == b) == pytest.approx(1.0)


def test_results_do_not_depend_on_partitioning(spark):
    df = csv_frame(spark, F3)
    one = sorted(P.column_profile(df.coalesce(1)).collect())
    many = sorted(P.column_profile(df.repartition(7)).collect())
    assert one == many


def test_plans_hold_no_python_udf(spark):
    df = csv_frame(spark, F3)
    plan = P.table_summary(df, "y")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summaries_explode_each_column_once(spark):
    from pyspark.sql import functions as F

    df = csv_frame(spark, F3)
    for found in (P.table_summary(df, "y"), G.grouped_summary(df, F.col("A"), "a", "y")):
        assert found._jdf.queryExecution().executedPlan().toString().count("Generate posexplode") == 1


def test_grouped_summary_equals_summary_of_each_group(spark):
    schema = "g string, n int, v double, y int"
    rows = [("a", 1, 0.5, 1), ("a", 3, None, 2), (None, 0, 2.0, None), (None, 0, 0.0, 1), ("b", None, float("nan"), None)]
    grouped = {r.k: r.asDict() for r in G.grouped_summary(spark.createDataFrame(rows, schema), P.col("g"), "k").collect()}
    assert len(grouped) == 3
    for g, found in grouped.items():
        part = spark.createDataFrame([r for r in rows if r[0] == g], schema)
        assert {"k": g} | P.table_summary(part).first().asDict() == found
    assert (grouped[None]["row_count"], grouped[None]["labeled_rows"], grouped[None]["zero_count"]) == (2, 1, 3)


def test_many_classes_rank_in_several_tasks(spark):
    labels = [i // 2 if i % 5 else i for i in range(6000)] + [None]
    df = spark.createDataFrame([(x,) for x in labels], "y int")
    counts = {x: labels.count(x) for x in {*labels[:40], None}}
    rows = P.class_sizes(df).collect()
    assert [r["rank"] for r in rows] == list(range(1, len({*labels}) + 1))
    assert [(-r.row_count, r.label is None, r.label or 0) for r in rows] == sorted((-r.row_count, r.label is None, r.label or 0) for r in rows)
    assert all(r.row_count == counts[r.label] for r in rows if r.label in counts)


def test_cells_are_aggregated_before_columns_become_rows(spark):
    df = csv_frame(spark, F3)
    plan = P.column_partials(df)._jdf.queryExecution().sparkPlan().toString()
    assert 0 <= plan.find("Generate posexplode") < plan.find("HashAggregate")


def test_profiles_of_groups_aggregate_cells_before_columns_become_rows(spark):
    from pyspark.sql import functions as F

    found = G.grouped_profile(csv_frame(spark, F3), F.col("A"), "a")
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert 0 <= plan.find("Generate posexplode") < plan.find("HashAggregate")
