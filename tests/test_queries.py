"""Named queries on the sf0.01 tables against DuckDB SQL and brute force."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from wideprep.plans import queries as Q
from wideprep.plans.oracle import oracle_queries


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in ("samples", "unlabeled_samples", "mixed_records", "csv_lines"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, sf, con, name):
    got = sorted((tuple(norm(x) for x in r) for r in getattr(Q, name)(spark, sf).collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(oracle_queries()[name]).fetchall()), key=repr)
    assert got == want


def test_column_ranges_match_per_column_sql(spark, sf, con):
    rows = {r.column_name: r for r in Q.column_ranges(spark, sf).collect()}
    numeric = [c for c in rows if c[0] in "fkvn" and c[1:].isdigit()] + ["y", "sample_id"]
    for c in numeric:
        lo, hi = con.execute(f"SELECT min({c}), max({c}) FROM samples").fetchall()[0]
        if c == "v05":
            assert math.isnan(rows[c].max_value)
            continue
        assert rows[c].min_value == pytest.approx(float(lo)) and rows[c].max_value == pytest.approx(float(hi))
    assert rows["n02"].max_text == str(con.execute("SELECT max(n02) FROM samples").fetchall()[0][0])
    assert rows["tag"].min_text == con.execute("SELECT min(tag) FROM samples").fetchall()[0][0]


def test_null_counts_match_sql(spark, sf, con):
    rows = Q.null_counts(spark, sf).collect()
    for r in rows:
        want = con.execute(f'SELECT count(*) - count("{r.column_name}") FROM samples').fetchall()[0][0]
        assert r.null_count == want
    assert [r.rank for r in rows] == list(range(1, 96))


def test_csv_table_matches_lines(spark, sf, con):
    table = Q.csv_to_table(spark, sf)
    assert table.count() + Q.csv_quarantine(spark, sf).count() == con.execute(
        "SELECT count(*) FROM csv_lines WHERE trim(replace(line, chr(13), '')) <> '' "
        "AND replace(line, chr(13), '') <> (SELECT line FROM csv_lines WHERE line_no = 1 LIMIT 1)"
    ).fetchall()[0][0]
    assert [f.dataType.simpleString() for f in table.schema.fields][:5] == ["bigint", "string", "int", "int", "int"]


def test_train_classifier_beats_majority(spark, sf):
    r = Q.train_classifier(spark, sf).first()
    assert r.train_rows > 0 and r.test_rows > 0
    if r.test_rows >= 1000:
        assert r.accuracy >= r.majority_share + 0.05


def test_map_columns_applies_swap_drop_and_colon(spark, sf):
    out = Q.map_columns(spark, sf)
    cols = out.columns
    assert "v:07" in cols and "label" in cols and "note" not in cols and "tag" not in cols
    assert cols.index("v01") < cols.index("v00")
    src = Q._samples(spark, sf).select("sample_id", "v00", "v01").orderBy("sample_id").limit(5).collect()
    got = out.select("sample_id", "v01", "v00").orderBy("sample_id").limit(5).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in src]


def test_csv_sink_round_trip(spark, sf):
    back = Q.csv_sink(spark, sf)
    want = Q.select_columns(spark, sf)
    assert back.columns == want.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_pipeline_persist_equals_unsaved_stages(spark, sf):
    from wideprep.plans import preprocess as PP

    saved = sorted(tuple(r.features) for r in Q.pipeline_persist(spark, sf).collect())
    stages = PP.fit_stages(Q._samples(spark, sf), "y", ["sample_id"], False, False, 1)
    direct, _ = PP.score(stages, Q._unlabeled(spark, sf), "sample_id")
    assert saved == sorted(tuple(r.features.toArray()) for r in direct.collect())


def test_vector_to_columns_names(spark, sf):
    out = Q.vector_to_columns(spark, sf)
    assert out.columns[:2] == ["sample_id", "y"]
    assert len([c for c in out.columns if c.endswith("Indexed")]) == 88


@pytest.mark.parametrize(
    "name",
    ["profile_by_batch", "approx_distinct_counts", "scoring_range_drift", "csv_to_table", "assemble_features", "one_hot_encode"],
)
def test_query_plans_hold_no_python_udf(spark, sf, name):
    plan = getattr(Q, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_quantiles_close_to_exact(spark, sf, con):
    rows = {r.column_name: r.quantiles for r in Q.column_quantiles(spark, sf).collect()}
    assert len(rows) == 88
    for c in ("v00", "v06", "k07", "n01"):
        lo, hi = con.execute(f"SELECT min({c}), max({c}) FROM samples WHERE NOT isnan({c}::DOUBLE)").fetchall()[0]
        exact = con.execute(
            f"SELECT quantile_cont({c}::DOUBLE, [0.25, 0.5, 0.75]) FROM samples WHERE NOT isnan({c}::DOUBLE)"
        ).fetchall()[0][0]
        for got, want in zip(rows[c], exact):
            assert abs(got - want) <= 0.02 * (float(hi) - float(lo)) + 1e-9


def test_class_sizes_sum_to_row_count(spark, sf):
    total = sum(r.row_count for r in Q.class_sizes(spark, sf).collect())
    assert total == Q.table_shape(spark, sf).first().row_count


def test_new_samples_get_training_labels(spark, sf):
    labels = {float(r.label) for r in Q.class_sizes(spark, sf).collect() if r.label is not None}
    rows = Q.classify_new_samples(spark, sf).collect()
    assert rows and {r.predicted_label for r in rows} <= labels
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_json_sink_round_trip_equals_table(spark, sf):
    back = Q.json_sink(spark, sf)
    table = Q._mixed(spark, sf)
    assert back.schema == table.schema
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_libsvm_sink_round_trip_equals_prepared_rows(spark, sf):
    from collections import Counter

    back = Counter((r.label, tuple(r.features)) for r in Q.libsvm_sink(spark, sf).collect())
    prepared = Counter((r.label, tuple(r.features)) for r in Q.preprocess_samples(spark, sf).collect())
    assert back == prepared


def test_csv_from_lines_keeps_short_lines(spark, sf):
    kept = Q.csv_from_lines(spark, sf).count()
    assert kept == Q.csv_to_table(spark, sf).count() + Q.csv_quarantine(spark, sf).count()
