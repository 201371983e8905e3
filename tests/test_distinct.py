"""Distinct counts: approximate within tolerance, exact low-cardinality
detection checked against a brute-force count."""

from __future__ import annotations

import random

from wideprep.operators import distinct as D


def test_low_cardinality_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        rows.append((rng.choice([0, 1, 2]), rng.choice([-0.0, 0.0, 1.5, float("nan")]), i, rng.choice([None, 5, 6])))
    df = spark.createDataFrame(rows, "a int, b double, c int, d int")
    got = {r.column_name: r.distinct_count for r in D.distinct_counts_up_to(df, df.columns, 10).collect()}
    assert got == {"a": 3, "b": 3, "d": 2}
    sweep = {r.max_categories: (r.categorical_features, r.encoded_slots) for r in D.category_threshold_sweep(df, df.columns, [2, 3, 4]).collect()}
    assert sweep == {2: (1, 1), 3: (3, 5), 4: (3, 5)}


def test_approx_distinct_within_tolerance(spark):
    df = spark.range(20000).selectExpr("id", "id % 1000 AS m", "CAST(id % 7 AS string) AS s")
    got = {r.column_name: (r.non_null, r.approx_distinct) for r in D.approx_distinct_counts(df).collect()}
    assert got["id"][0] == 20000 and abs(got["id"][1] - 20000) <= 0.05 * 20000
    assert abs(got["m"][1] - 1000) <= 50
    assert abs(got["s"][1] - 7) <= 1
