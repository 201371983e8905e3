"""Column dependencies against a check of all pairs of rows."""

from __future__ import annotations

import math
import random
from itertools import combinations

from wideprep.plans import dependencies
from wideprep.plans.dependencies import column_dependencies


def test_dependencies_equal_trying_all_sets(spark):
    """Made-up rows: planted dependencies, near misses by a single row, nulls and NaN."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        a, b = rng.randrange(12), rng.choice([None, 1.5, math.nan, 0.0])
        shown = 7 if b is None else 8 if math.isnan(b) else int(b * 2)
        rows.append([i // 2, a, b, f"n{a % 5}", a * 100 + shown, 4, None, a % 5, rng.choice("xyz")])
    rows[17][7] = 9
    rows[30][2] = -0.0 if rows[30][2] == 0.0 else rows[30][2]
    names = ["id", "a", "b", "name", "of both", "four", "none", "near.miss", "free"]
    kinds = ["long", "int", "double", "string", "int", "int", "string", "int", "string"]
    table = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))

    def key(x):
        return "nan" if isinstance(x, float) and math.isnan(x) else x

    want = set()
    for size in range(3):
        for by in combinations(range(len(names)), size):
            for i in set(range(len(names))) - set(by):
                smaller = any(("+".join(names[k] for k in part), names[i]) in want for n in range(size) for part in combinations(by, n))
                held = {(*(key(r[k]) for k in by), key(r[i])) for r in rows}
                if not smaller and len(held) == len({h[:-1] for h in held}):
                    want.add(("+".join(names[k] for k in by), names[i]))
    found = [tuple(r) for r in column_dependencies(table.repartition(3), names).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert {("a", "name"), ("a+b", "of both"), ("", "four"), ("", "none")} <= want and ("a", "near.miss") not in want


def test_tables_without_rows_are_constant(spark):
    found = column_dependencies(spark.createDataFrame([], "a int, b string"), ["a", "b"]).collect()
    assert [tuple(r) for r in found] == [("", "a"), ("", "b")]


def test_few_groups_rule_out_most_before_all_rows_are_grouped(spark, monkeypatch):
    """``key`` determines ``name`` alone: ``near`` differs within one key in twenty."""
    asked_of_all, determined = [], dependencies._determined

    def seen(table, asked, one_in=1):
        if one_in == 1:
            asked_of_all.extend((sorted(s), i) for s, others in asked.items() for i in others)
        return determined(table, asked, one_in)

    monkeypatch.setattr(dependencies, "_determined", seen)
    rows = [(i // 2, f"n{i // 2 % 50}", i // 2 + i % 2 * (i // 2 % 20 == 0) * 10**6) for i in range(8000)]
    table = spark.createDataFrame(rows, "key long, name string, near long")
    found = {tuple(r) for r in column_dependencies(table, table.columns).collect()}
    assert ("key", "name") in found and ("key", "near") not in found
    assert ([0], 1) in asked_of_all and ([0], 2) not in asked_of_all


def test_columns_that_determine_each_other_are_paired_once(spark, monkeypatch):
    """``number`` and ``name`` say the same; each of them determines ``both`` with ``other``."""
    paired, determined = set(), dependencies._determined

    def seen(table, asked, one_in=1):
        paired.update(s for s in asked if len(s) == 2)
        return determined(table, asked, one_in)

    monkeypatch.setattr(dependencies, "_determined", seen)
    rows = [(i % 7, f"n{i % 7}", i // 7 % 5, i % 7 * 10 + i // 7 % 5, i * 7919 % 11) for i in range(3000)]
    table = spark.createDataFrame(rows, "number long, name string, other long, both long, free long")
    found = {tuple(r) for r in column_dependencies(table, table.columns).collect()}
    singles = {("number", "name"), ("name", "number"), ("both", "number"), ("both", "name"), ("both", "other")}
    assert found == singles | {("number+other", "both"), ("name+other", "both")}
    assert frozenset({0, 2}) in paired and frozenset({1, 2}) not in paired


def test_first_look_at_several_sets_reads_the_table_once(spark, scratch):
    """Null keys form a group like others; a set without a group that is looked at isn't denied."""
    columns = [f"{kind}{i}" for i in range(4) for kind in "vc"]
    rows = [tuple(x for i in range(4) for x in ((None, 0) if k % (i + 5) == 0 else (k % (i + 5), k % (i + 5)))) for k in range(2000)]
    spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns)).write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    asked = {frozenset({i, k}): [j for j in range(4) if j not in (i, k)] for i in range(4) for k in range(i)}
    found = dependencies._contradicted(table, asked, range(len(asked)), 2)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {r.number: sorted(r.denied) for r in found.collect()} == {k: others for k, others in enumerate(asked.values())}
    assert dependencies._determined(table, {frozenset({0}): [1]}, 10**9) == {(frozenset({0}), 1)}
