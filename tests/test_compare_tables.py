"""Drift between tables, equal columns, class-balanced splits and comparison of settings,
against plain Python on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from wideprep.operators import drift, equal, split


def test_distances_are_close_to_exact_ones(spark):
    rng = np.random.default_rng(2)
    old = np.column_stack([rng.normal(size=9000), rng.integers(0, 2, 9000), np.full(9000, 3.0), rng.normal(size=9000), np.zeros(9000)])
    new = np.column_stack([rng.normal(0.3, 2, 3000), rng.random(3000) < 0.8, rng.choice([3.0, 4.0], 3000), np.full(3000, np.nan), np.full(3000, -0.0)])
    names = ["a", "b", "c", "d", "e"]

    def frame(values):
        rows = [tuple(None if math.isnan(x) and i % 2 else float(x) for x in row) for i, row in enumerate(values)]
        return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(4)

    found = {r.column_name: r for r in drift.distribution_drift(frame(old), frame(new), names).collect()}
    assert found["d"].distance is None and (found["d"].train_rows, found["d"].scored_rows) == (9000, 0)
    for i in (0, 1, 2, 4):
        x, y, points = np.sort(old[:, i]), np.sort(new[:, i]), np.r_[old[:, i], new[:, i]]
        shares = [np.searchsorted(v, points, side="right") / len(v) for v in (x, y)]
        assert found[names[i]].distance == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.002)


def test_distances_never_turn_cells_into_rows(spark, monkeypatch):
    def refused(*args, **kwargs):
        raise AssertionError("one row per cell")

    monkeypatch.setattr(drift.LF, "long_form", refused)
    table = spark.createDataFrame([(i / 7, i % 3 == 0, None) for i in range(90)], "`a.b` double, c boolean, d int")
    found = drift.distribution_drift(table, table.where("`a.b` < 6"), table.columns).collect()
    assert [(r.column_name, r.train_rows, r.scored_rows) for r in found] == [("a.b", 90, 42), ("c", 90, 42), ("d", 0, 0)]
    assert found[0].distance == pytest.approx(1 - 42 / 90, abs=0.002) and found[2].distance is None


def test_equal_columns_are_found_once_and_near_ones_are_not(spark):
    big = 2**53
    rows = [(i, float(i), i % 2, i % 2 == 1, big + i % 2, float(big), None if i == 7 else i, math.nan if i == 7 else float(i), 0.5, i) for i in range(50)]
    rows.append((0, -0.0, 0, False, big, float(big), 0, 0.0, 0.5, 1))
    names = ["whole", "double", "bit", "flag", "big", "near_big", "null", "nan", "half", "last.off"]
    kinds = ["int", "double", "tinyint", "boolean", "long", "double", "int", "double", "float", "long"]
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))
    for parts in (1, 6):
        found = equal.equal_columns(table.repartition(parts), names).collect()
        assert sorted(map(tuple, found)) == [("double", "whole"), ("flag", "bit")]
    assert {r.equal_to for r in equal.equal_columns(table.limit(0), names).collect()} == {"whole"}


def test_splits_keep_classes_and_copies_together(spark):
    rng = random.Random(1)
    rows = [(i, None if i % 50 == 0 else rng.choice([0, 0, 0, 1, 2]), "x") for i in range(3000)]
    rows += rows[:200] + [(10**6, 5, "x"), (None, 6, "x")]
    table = spark.createDataFrame(rows, "sample_id long, y int, part string")
    found = split.stratified_split(table, "y", "sample_id").collect()
    assert Counter((r.sample_id, r.y) for r in found) == Counter(r[:2] for r in rows if r[1] is not None)
    parts = defaultdict(set)
    for r in found:
        parts[r.sample_id].add((r.y, r.part))
    sizes = Counter(next(iter(p)) for p in parts.values() if len(p) == 1)
    for label in (0, 1, 2, 5, 6):
        n = sum(sizes[label, p] for p in ("train", "validation", "test"))
        assert n == len({r[0] for r in rows if r[1] == label}) and sizes[label, "test"] == sizes[label, "validation"] == 3 * n // 20
    again = split.stratified_split(table.union(table).repartition(7), "y", "sample_id").distinct().collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in found}
