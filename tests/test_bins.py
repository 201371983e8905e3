"""Feature bins against an exhaustive search for cuts."""

from __future__ import annotations

import math
import random

from wideprep.plans import bins
from wideprep.plans.bins import feature_bins


def searched(pairs: list[tuple[float, int]]) -> list[tuple[float, float, int]]:
    """Bins of (value, class) pairs, by trying every cut."""

    def spread(ys):
        return -sum(ys.count(c) / len(ys) * math.log2(ys.count(c) / len(ys)) for c in {*ys})

    pairs = sorted(pairs)
    ys, n = [y for _, y in pairs], len(pairs)
    cuts = [i for i in range(1, n) if pairs[i - 1][0] < pairs[i][0]]
    means = {i: (i * spread(ys[:i]) + (n - i) * spread(ys[i:])) / n for i in cuts}
    if cuts:
        i = min(i for i in cuts if means[i] <= min(means.values()) + 1e-9)
        sides = [(len({*p}), spread(p)) for p in (ys[:i], ys[i:])]
        k, whole = len({*ys}), spread(ys)
        if n * (whole - means[i]) > math.log2(n - 1) + math.log2(3**k - 2) - k * whole + sum(a * b for a, b in sides):
            return searched(pairs[:i]) + searched(pairs[i:])
    return [(pairs[0][0], pairs[-1][0], n)]


def test_cuts_equal_an_exhaustive_search(spark):
    """Made-up columns: several steps, ties, a constant, noise, gaps and negative zeros."""
    rng = random.Random(12)
    rows = []
    for i in range(900):
        y = None if i % 90 == 0 else rng.choice([3, 3, 5, 8])
        level = {3: 0, 5: 4, 8: 2, None: 9}[y]
        row = [round(level + rng.gauss(0, 1), 2), level + rng.random(), 1.0, rng.random(), rng.choice([None, math.nan, float(level > 1)]), rng.choice([0.0, -0.0]), None]
        rows.append((y, *row, y == 3))
    names = ["steps", "clear", "flat", "noise", "gaps", "zero", "none", "flag"]
    table = spark.createDataFrame(rows, "y int, " + ", ".join(f"{n} double" for n in names[:-1]) + ", flag boolean")
    found: dict[str, list] = {}
    for r in sorted(feature_bins(table.repartition(4), "y", names).collect()):
        assert r.bin == len(found.setdefault(r.column_name, []))
        found[r.column_name].append((r.min_value, r.max_value, r.row_count))
    for i, name in enumerate(names):
        used = [(float(r[i + 1]) + 0.0, r[0]) for r in rows if r[0] is not None and r[i + 1] is not None and not math.isnan(r[i + 1])]
        assert found.get(name, []) == (searched(used) if used else []), name
    assert len(found["steps"]) > 2 and len(found["noise"]) == 1 and "none" not in found


def test_table_without_labels_has_no_bins(spark):
    assert feature_bins(spark.createDataFrame([(1.0, None)], "a double, y int"), "y", ["a"]).collect() == []


def test_columns_without_further_cuts_are_not_read_again(spark, monkeypatch):
    """``steps`` has four levels of cuts at most, ``noise`` and ``flat`` have none."""
    read, cuts = [], bins._cuts

    def seen(rows, some):
        found = cuts(rows, some)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(pos" in plan or "PartitionFilters: [pos" in plan
        read.append({b.pos for b in some.values()})
        return found

    monkeypatch.setattr(bins, "_cuts", seen)
    table = spark.createDataFrame([(i // 200 % 2, float(i // 100), i * 7919 % 1000 / 1.0, 1.0) for i in range(1000)], "y int, steps double, noise double, flat double")
    found = sorted(tuple(r) for r in feature_bins(table, "y", ["steps", "noise", "flat"]).collect())
    assert found == [("flat", 0, 1.0, 1.0, 1000), ("noise", 0, 0.0, 999.0, 1000), *(("steps", i, 2.0 * i, 2.0 * i + 1, 200) for i in range(5))]
    assert read[0] == {0, 1, 2} and len(read) > 2 and all(some == {0} for some in read[1:])


def test_odd_rows(spark):
    """Null and NaN labels are nothing alike: rows without a label don't count, NaN is a class.
    Repeated rows count each time; infinite values are values."""
    rows = [(None, 5.0), (math.nan, -math.inf), (1.0, math.inf), (1.0, None), (1.0, math.nan)] * 20
    found = feature_bins(spark.createDataFrame(rows, "y double, a double"), "y", ["a"]).collect()
    assert sorted(tuple(r) for r in found) == [("a", 0, -math.inf, -math.inf, 20), ("a", 1, math.inf, math.inf, 20)]
