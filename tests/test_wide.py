"""A wide labelled table of 305 columns (made up from a row counter)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wideprep.operators import profile as P
from wideprep.plans import preprocess as PP


def wide_table(spark, n=100):
    j = F.col("id")
    cols = [F.when((j + k) % 10 == 0, 1).otherwise(0).cast("int").alias(f"x{k:03d}") for k in range(280)]
    cols += [((j + k) % 4).cast("int").alias(f"x{k:03d}") for k in range(280, 292)]
    cols += [(((j + k) % 50) + 0.25).cast("double").alias(f"x{k:03d}") for k in range(292, 302)]
    cols += [F.when(j % 20 == 0, None).otherwise(j).cast("int").alias(f"x{k:03d}") for k in (302, 303)]
    cols.append((j % 3).cast("int").alias("y"))
    return spark.range(n).select(*cols)


def test_wide_summary_kinds_and_classes(spark):
    df = wide_table(spark)
    s = P.table_summary(df, "y").first()
    assert (s.row_count, s.column_count) == (100, 305)
    assert (s.boolean_columns, s.integer_columns, s.real_columns, s.other_columns) == (280, 15, 10, 0)
    assert s.columns_with_nulls == 2 and s.incomplete_rows == 5
    sizes = P.class_sizes(df, "y").collect()
    assert sum(r.row_count for r in sizes) == 100


def test_wide_vector_stage_keeps_schema_order(spark):
    df = wide_table(spark)
    stages = PP.fit_stages(df, "y", [], True, False, 1)
    names = stages.input_columns()
    assert names == [f"x{k:03d}" for k in range(302)]
    row = stages.transform(df).filter(F.col("y") == 1).first()
    assert len(row.features) == 302


@pytest.mark.parametrize("width", [700])
def test_very_wide_profile_matches_direct_aggregates(spark, width):
    df = spark.range(50).select(*[((F.col("id") * (k + 1)) % 7).cast("int").alias(f"c{k}") for k in range(width)])
    prof = {r.column_name: r for r in P.column_profile(df).collect()}
    assert len(prof) == width
    for k in (0, 350, width - 1):
        lo, hi = df.agg(F.min(f"c{k}"), F.max(f"c{k}")).first()
        assert (prof[f"c{k}"].min_value, prof[f"c{k}"].max_value) == (lo, hi)


def test_row_tests_at_a_thousand_columns(spark):
    cell = F.when(F.col("id") == 3, None).otherwise((F.col("id") + 1).cast("double"))
    df = spark.range(20).select("id", *[cell.alias(f"c{k}") for k in range(1000)])
    assert [r.id for r in P.incomplete_rows(df).select("id").collect()] == [3]
    assert P.zero_count(df).first().zero_count == 1


def test_preparation_sets_rows_aside_at_305_columns(spark, scratch):
    wide_table(spark).write.parquet(f"{scratch}/wide")
    done = PP.preprocess(spark.read.parquet(f"{scratch}/wide"), remove_null_columns=False, scale=False)
    assert (done.points.count(), done.set_aside.count()) == (95, 5)
