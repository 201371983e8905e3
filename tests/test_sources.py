"""CSV parsing from lines and files, and the CSV/JSON/LIBSVM writers."""

from __future__ import annotations

import os

from pyspark.ml.linalg import Vectors
from pyspark.sql import types as T

from wideprep.sources import csv as CSV
from wideprep.sources import sinks

# Made-up export lines: a repeated header, a blank line, a carriage return,
# a surplus trailing comma, quoted fields and a short line.
LINES = [
    "id,name,y,score",
    '1,"a, b",0,1.5',
    "2,plain,1,2\r",
    "",
    "id,name,y,score",
    '3,"say ""hi""",1,0,',
    "4,short",
    "5,,2,",
]


def lines_frame(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, value string")


def test_parse_lines_rules(spark):
    parsed = CSV.parse_lines(lines_frame(spark, LINES), "value", carry=["n"])
    assert parsed.header == ["id", "name", "y", "score"]
    table = parsed.table
    assert [(f.name, f.dataType) for f in table.schema.fields][1:] == [
        ("id", T.IntegerType()),
        ("name", T.StringType()),
        ("y", T.IntegerType()),
        ("score", T.DoubleType()),
    ]
    rows = {r.id: r for r in table.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].name == "a, b" and rows[3].name == 'say "hi"'
    assert rows[2].score == 2.0 and rows[3].score == 0.0
    assert rows[4].y is None and rows[5].name is None


def test_quarantine_short_lines(spark):
    parsed = CSV.parse_lines(lines_frame(spark, LINES), "value", min_fields=4, carry=["n"])
    assert sorted(r.id for r in parsed.table.collect()) == [1, 2, 3, 5]
    bad = parsed.quarantine.collect()
    assert [(r.n, r.line, r.field_count) for r in bad] == [(6, "4,short", 2)]


def test_no_header_and_other_separator(spark, scratch):
    path = os.path.join(scratch, "semi")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("1;x\n2;y\n")
    table = CSV.csv_scan(spark, path, sep=";", header=False).table.drop("file_path")
    assert table.columns == ["_c0", "_c1"]
    assert sorted(tuple(r) for r in table.collect()) == [(1, "x"), (2, "y")]


def test_read_text_keeps_lines(spark, scratch):
    path = os.path.join(scratch, "t")
    os.makedirs(path)
    # Made-up lines, one ending in a carriage return, one empty, one non-ASCII.
    with open(os.path.join(path, "a.txt"), "w", newline="") as fh:
        fh.write("Alpha \r\n\nünï\nAlpha \n")
    values = sorted(r.value for r in CSV.read_text(spark, path).collect())
    assert values == ["", "Alpha ", "Alpha ", "ünï"]


def test_csv_sink_header_and_overwrite(spark, scratch):
    base = os.path.join(scratch, "out")
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    sinks.save(df, base, "csv")
    sinks.save(spark.createDataFrame([(2, "b")], "id int, s string"), base, "csv")
    back = CSV.csv_scan(spark, base + ".csv").table.drop("file_path")
    assert [tuple(r) for r in back.collect()] == [(2, "b")]


def test_json_round_trip_keeps_nested_and_nulls(spark, scratch):
    schema = "id bigint, tags array<string>, o struct<c:string,z:int>, amount decimal(12,2)"
    rows = [(1, [], None, None), (2, ["A "], (None, None), 1.25)]
    from decimal import Decimal

    df = spark.createDataFrame([(i, t, o, Decimal(str(a)) if a is not None else None) for i, t, o, a in rows], schema)
    out = sinks.save(df, os.path.join(scratch, "j"), "json")
    back = sinks.read_json(spark, out, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_libsvm_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1.0, Vectors.dense([0.0, 1.0, 2.0, 0.0])), (0.0, Vectors.sparse(4, {3: 5.0}))], ["label", "features"]
    )
    out = sinks.save(df, os.path.join(scratch, "s"), "libsvm")
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["0.0 4:5.0", "1.0 2:1.0 3:2.0"]
    back = sinks.read_libsvm(spark, out, 4)
    assert sorted((r.label, r.features.toArray().tolist()) for r in back.collect()) == [
        (0.0, [0.0, 0.0, 0.0, 5.0]),
        (1.0, [0.0, 1.0, 2.0, 0.0]),
    ]


def test_headers_with_any_name_go_through_the_jobs(spark, scratch):
    """Names of made-up exports hold a space, a dot, a colon and a hyphen."""
    from wideprep.plans import explore, preprocess

    header = "sample id,a.b,v:07,my-id,y"
    for k in range(3):
        lines = [header, *(f"{i},{i % 3},{i / 4},{i * i},{i % 2}" for i in range(k * 10, k * 10 + 10))]
        with open(os.path.join(scratch, f"part-{k}.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    table = CSV.csv_scan(spark, scratch).table.drop("file_path")
    assert table.columns == header.split(",") and table.count() == 30
    assert [t for _, t in table.dtypes] == ["int", "int", "double", "int", "int"]
    found = explore.explore_csv(spark, scratch, os.path.join(scratch, "out", "typed"))
    assert {r.column_name: r.max_value for r in found.profile.collect()} == {"sample id": 29, "a.b": 2, "v:07": 7.25, "my-id": 841, "y": 1}
    assert [r["sample id"] for r in found.preview.collect()] == list(range(10))
    prepared = preprocess.preprocess_csv(spark, os.path.join(scratch, "part-0.csv"), os.path.join(scratch, "out", "table"), key="sample id", scale=True)
    rows = {r["sample id"]: (r.label, r.features.toArray().tolist()) for r in prepared.points.collect()}
    assert len(rows) == 10 and rows[6] == (0.0, [0.0, 6 / 9, 36 / 81])


def test_quoted_line_breaks_equal_python_csv(spark, scratch):
    """A made-up file that many tasks read, with records over up to thousands of lines."""
    import csv
    import random

    rng = random.Random(6)
    texts = ["", "plain", 'say "hi"', "a,b", "one\ntwo", "\n", '"\n"\n\n"', "id,remark,n", " x "]
    rows = [[str(i), rng.choice(texts), str(i % 7)] for i in range(20_000)]
    rows[9000][1] = "long\n" * 9000 + '"end"'
    for k, part in enumerate((rows[:15_000], rows[15_000:])):
        with open(os.path.join(scratch, f"part-{k}.csv"), "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([["id", "remark", "n"], *part])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert CSV.read_text(spark, scratch).rdd.getNumPartitions() > 8
        found = CSV.csv_scan(spark, scratch, line_breaks=True).table.drop("file_path").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.id, r.remark, r.n) for r in found) == [(int(i), text or None, int(n)) for i, text, n in rows]
