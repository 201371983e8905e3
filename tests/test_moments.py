"""Correlation and relevance against plain numpy, with gaps, constants and large offsets."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wideprep.operators import moments

NAMES = ["a", "b", "same", "flat", "far", "gaps", "whole", "flag", "none", "dotted.name"]


@pytest.fixture(scope="module")
def made_up():
    """Invented columns; NaN stands for a missing value."""
    rng = np.random.default_rng(4)
    n = 700
    label = rng.integers(0, 4, n).astype(float)
    label[::50] = np.nan
    a = rng.normal(size=n)
    gaps = np.where(rng.random(n) < 0.4, np.nan, a + rng.normal(size=n))
    flat = np.where(np.isnan(gaps), rng.normal(size=n), -0.0)
    flag = (np.nan_to_num(label) > 1).astype(float)
    columns = [a, a * 2 + rng.normal(size=n), a, flat, a + rng.normal(size=n) * 0.1 + 1e9, gaps, rng.integers(0, 9, n), flag, np.full(n, np.nan), label * 3 + a]
    return np.column_stack(columns), label


@pytest.fixture(scope="module")
def table(spark, made_up):
    values, label = made_up
    kinds = ["double"] * 6 + ["int", "boolean", "double", "double"]

    def cell(x: float, kind: str, i: int):
        if math.isnan(x):
            return None if i % 2 or kind != "double" else math.nan
        return {"int": int, "boolean": bool, "double": float}[kind](x)

    rows = [(*(cell(x, k, i) for x, k in zip(row, kinds, strict=True)), None if math.isnan(y) else int(y)) for i, (row, y) in enumerate(zip(values, label, strict=True))]
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(NAMES, kinds, strict=True)) + ", y int"
    return spark.createDataFrame(rows, schema).repartition(5).cache()


@pytest.mark.parametrize("block", [moments.BLOCK, 3])
def test_correlations_equal_numpy(table, made_up, block):
    values, _ = made_up
    found = {(r[0], r[1]): r for r in moments.feature_correlations(table, NAMES, block).collect()}
    assert len(found) == len(NAMES) * (len(NAMES) - 1) // 2
    for i, one in enumerate(NAMES):
        for j in range(i + 1, len(NAMES)):
            x, y = values[~np.isnan(values[:, i]) & ~np.isnan(values[:, j])][:, [i, j]].T
            row = found[one, NAMES[j]]
            assert row.pair_rows == len(x)
            if len({*x}) < 2 or len({*y}) < 2:
                assert row.correlation is None
            else:
                assert row.correlation == pytest.approx(np.corrcoef(x - x.mean(), y - y.mean())[0, 1], abs=1e-9)
    assert found["a", "same"].correlation == pytest.approx(1.0, abs=1e-12) and found["flat", "gaps"].correlation is None


def test_relevance_equals_numpy(table, made_up):
    values, label = made_up
    found = {r.column_name: r for r in moments.feature_relevance(table, "y", NAMES).collect()}
    assert list(found) and set(found) == set(NAMES)
    for i, name in enumerate(NAMES):
        used = ~np.isnan(values[:, i]) & ~np.isnan(label)
        x, y = values[used, i], label[used]
        assert found[name].used_rows == len(x)
        if len({*x}) < 2:
            assert found[name].relevance is None
            continue
        x = x - x.mean()
        between = sum((y == c).sum() * x[y == c].mean() ** 2 for c in {*y})
        assert found[name].relevance == pytest.approx(between / (x**2).sum(), abs=1e-9)


def test_relevance_aggregates_cells_before_columns_become_rows(table):
    plan = moments.feature_relevance(table, "y", NAMES)._jdf.queryExecution().sparkPlan().toString()
    assert 0 <= plan.find("Generate inline") < plan.rfind("HashAggregate")
    assert "posexplode" not in plan


def test_tables_without_rows(table):
    assert {(r.pair_rows, r.correlation) for r in moments.feature_correlations(table.limit(0), NAMES).collect()} <= {(0, None)}
    assert {(r.used_rows, r.relevance) for r in moments.feature_relevance(table.limit(0), "y", NAMES).collect()} == {(0, None)}
