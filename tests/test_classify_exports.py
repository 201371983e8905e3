"""Classifying CSV exports: one result each, replaced by itself."""

from __future__ import annotations

import glob
import os

from wideprep.plans import classify


def test_exports_replace_only_their_own_result(spark, scratch):
    """The exports and their labels are made up for the test."""
    rows = [(f"in/run-{i % 3}.csv", i, None if i % 20 == 0 else i % 2, i % 2 + i / 1000, None if i == 5 else 1.0 * i) for i in range(120)]
    table = spark.createDataFrame(rows, "file_name string, id long, y int, a double, b double")
    path, results = os.path.join(scratch, "model"), os.path.join(scratch, "results")
    classify.train_on_exports(table.where("b is not null"), "y", "file_name", "id", path)
    found, set_aside = classify.classify_exports(table, path, "file_name", "id", results)
    got = {r.id: r for r in found.collect()}
    assert len(got) == 119 and [r.id for r in set_aside.collect()] == [5]
    assert all(r.predicted_label == i % 2 and 0.5 <= r.probability <= 1 and r.file_name == rows[i][0] for i, r in got.items())

    def files():
        return {d: sorted(glob.glob(f"{d}/*.csv")) for d in glob.glob(f"{results}/export=*")}

    before = files()
    assert sorted(spark.read.option("header", True).csv(results).select("export").distinct().collect()) == [(f"in/run-{k}.cla",) for k in range(3)]
    other = table.where("file_name = 'in/run-1.csv' and id < 50").drop("y")
    classify.classify_exports(other, path, "file_name", "id", results)
    after = files()
    changed = [d for d in before if before[d] != after[d]]
    assert len(before) == len(after) == 3 and len(changed) == 1 and "run-1.cla" in changed[0]
    assert spark.read.option("header", True).csv(results).where("export = 'in/run-1.cla'").count() == 17
