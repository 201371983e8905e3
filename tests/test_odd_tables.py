"""Queries over the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from wideprep.plans import queries as Q


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def sql(folder, query):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW samples AS SELECT * FROM read_parquet('{folder}/samples.parquet')")
    return con.execute(query).fetchall()


def test_repeats_count_each_time(spark, odd):
    sizes = {r.label: r.row_count for r in Q.class_sizes(spark, odd).collect()}
    want = dict(sql(odd, "SELECT y, count(*) FROM samples GROUP BY y"))
    assert sizes == want
    shape = Q.table_shape(spark, odd).first()
    assert shape.row_count == sql(odd, "SELECT count(*) FROM samples")[0][0]


def test_incomplete_rows_match_brute_force(spark, odd):
    cols = [r[0] for r in sql(odd, "SELECT column_name FROM (DESCRIBE samples)")]
    cond = " OR ".join([f'"{c}" IS NULL' for c in cols] + ["batch = ''", "tag = ''", "note = ''"])
    want = sql(odd, f"SELECT count(*) FROM samples WHERE {cond}")[0][0]
    assert Q.incomplete_rows(spark, odd).count() == want


def test_profiles_run_and_cover_every_column(spark, odd):
    assert Q.column_ranges(spark, odd).count() == 95
    assert Q.profile_by_batch(spark, odd).select("batch").distinct().count() >= 1
    summary = Q.table_summary(spark, odd).first()
    assert summary.column_count == 95 and summary.labeled_rows <= summary.row_count


def test_preparation_fails_clearly_when_every_feature_has_nulls(spark, odd):
    nulls = {r.column_name: r.null_count for r in Q.null_counts(spark, odd).collect()}
    features = Q.sample_features(Q._samples(spark, odd))
    if all(nulls[c] > 0 for c in features):
        with pytest.raises(ValueError, match="no feature column"):
            Q.vector_prep(spark, odd).collect()
    else:
        assert Q.vector_prep(spark, odd).count() >= 0
