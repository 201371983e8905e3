"""Prepared points, previews and split vectors against values worked out in plain Python."""

from __future__ import annotations

import csv
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from wideprep.plans import preprocess
from wideprep.plans import queries as Q


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def prepared(columns: dict[str, list[float]], most: int = 10) -> list[list[float]]:
    """Columns of at most ``most`` values indexed (0 first, then ascending), then all scaled."""
    out = []
    for values in columns.values():
        if len({*values}) <= most:
            order = {v: i for i, v in enumerate(sorted({*values}, key=lambda v: (v != 0, v)))}
            values = [order[v] for v in values]
        low, high = min(values), max(values)
        out.append([0.5 if low == high else (v - low) / (high - low) for v in values])
    return [list(row) for row in zip(*out, strict=True)]


def rounded(rows) -> Counter:
    return Counter((key, label, tuple(round(x, 9) for x in features)) for key, label, features in rows)


def test_points_of_exports_follow_from_their_lines(spark, small, scratch):
    lines = defaultdict(list)
    for file, _, line in duckdb.sql(f"SELECT * FROM '{small}/csv_lines.parquet' ORDER BY file_name, line_no").fetchall():
        lines[file].append(line)
    kept = []
    for i, (_, text) in enumerate(sorted(lines.items())):
        with open(os.path.join(scratch, f"export-{i}.csv"), "w", newline="") as f:
            f.write("\n".join(text) + "\n")
        rows = list(csv.reader(x.rstrip("\r") for x in text if x.strip()))
        header = rows[0]
        kept += [dict(zip(header, r, strict=False)) for r in rows if r != header and len(r) >= len(header)]
    names = [n for n in header if n not in ("id", "y", "site", "remark") and all(r[n] != "" for r in kept)]
    used = [r for r in kept if r["y"] != ""]
    features = prepared({n: [float(r[n]) for r in used] for n in names})
    want = rounded((int(r["id"]), float(r["y"]), x) for r, x in zip(used, features, strict=True))

    options = {"remove_null_columns": True, "scale": True, "max_categories": 10}
    found = preprocess.preprocess_csv(spark, scratch, os.path.join(scratch, "out", "typed"), "y", "id", **options)
    assert len(used) > 50 and rounded((r.id, r.label, r.features.toArray()) for r in found.points.collect()) == want


def test_points_of_samples_follow_from_the_table(spark, small):
    table = duckdb.sql(f"SELECT * FROM '{small}/samples.parquet'")
    rows = [dict(zip(table.columns, r, strict=True)) for r in table.fetchall()]
    names = [c for c in Q.sample_features(Q._samples(spark, small)) if all(r[c] is not None for r in rows)]
    used = [r for r in rows if r["y"] is not None and not any(math.isnan(r[c]) for c in names)]
    features = prepared({c: [float(r[c]) for r in used] for c in names})
    want = rounded((r["sample_id"], float(r["y"]), x) for r, x in zip(used, features, strict=True))
    assert rounded((r.sample_id, r.label, r.features) for r in Q.preprocess_samples(spark, small).collect()) == want


def test_preview_holds_the_first_samples(spark, small):
    found = Q.preview(spark, small)
    table = duckdb.sql(f"SELECT * FROM '{small}/samples.parquet'").columns
    assert found.columns == ["y", *table[:20]]
    names = [c for c in found.columns if not c.endswith("_at")]
    want = duckdb.sql(f"SELECT {', '.join(names)} FROM '{small}/samples.parquet' ORDER BY sample_id LIMIT 10").fetchall()
    assert [tuple(r) for r in found.select(names).collect()] == want


def test_split_vectors_hold_indexed_values(spark, small):
    found = {r.sample_id: r for r in Q.vector_to_columns(spark, small).collect()}
    table = duckdb.sql(f"SELECT sample_id, k01, k03, k07, v12, n00 FROM '{small}/samples.parquet' WHERE sample_id IN {tuple(found)}").fetchall()
    distinct = [sorted({r[i] for r in table}, key=lambda v: (v != 0, v)) for i in range(6)]
    for row in table:
        for i, name in enumerate(("k01", "k03", "k07", "v12", "n00"), 1):
            want = distinct[i].index(row[i]) if name in ("k01", "k03", "v12") else row[i]
            assert found[row[0]][f"{name}Indexed"] == want
