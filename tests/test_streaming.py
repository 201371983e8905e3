"""Streams stopped and restarted between waves end equal to the batch result."""

from __future__ import annotations

import math
import os

from wideprep.operators import profile as P
from wideprep.streaming import append as A
from wideprep.streaming import incremental as I


def canon(rows):
    """Rows as sortable tuples with NaN made comparable."""
    return sorted(
        (tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr
    )


def test_running_profile_and_class_sizes_equal_batch(spark, scratch):
    schema = "k int, v double, s string, y int"
    waves = [
        [(1, 0.5, "a", 1), (2, None, "", 0)],
        [(3, -0.0, "0", 1), (3, -0.0, "0", 1)],
        [(4, float("nan"), None, None)],
    ]
    landing = os.path.join(scratch, "landing")
    tables = I.ProfileTables(os.path.join(scratch, "profile"))
    sizes = os.path.join(scratch, "sizes")
    for rows in waves:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        I.start_profile(stream, tables, os.path.join(scratch, "ck1"), "y").awaitTermination()
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        I.start_class_sizes(stream, sizes, os.path.join(scratch, "ck2"), "y").awaitTermination()
    full = spark.createDataFrame([r for w in waves for r in w], schema)
    assert canon(spark.read.parquet(tables.profile).collect()) == canon(P.column_profile(full).collect())
    assert spark.read.parquet(tables.summary).collect() == P.table_summary(full, "y").collect()
    assert canon(spark.read.parquet(sizes).collect()) == canon(P.class_sizes(full, "y").collect())
    assert canon(spark.read.parquet(tables.class_sizes).collect()) == canon(P.class_sizes(full, "y").collect())


def test_csv_ingest_reads_each_file_once(spark, scratch):
    from pyspark.sql import types as T

    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("x", T.StringType())])
    out, bad, ck = (os.path.join(scratch, n) for n in ("out", "bad", "ck"))
    for i, body in enumerate(["id,x\n1,a\n2\n", "id,x\n3,b\nid,x\n4,c\n"]):
        with open(os.path.join(landing, f"f{i}.csv"), "w") as fh:
            fh.write(body)
        A.start_csv_ingest(spark, landing, schema, "id,x", out, bad, ck, min_fields=2).awaitTermination()
    assert sorted(tuple(r) for r in A.read_appended(spark, out).collect()) == [(1, "a"), (3, "b"), (4, "c")]
    assert [r.line for r in A.read_appended(spark, bad).collect()] == ["2"]


def test_small_csv_files_share_a_micro_batch(spark, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    for i in range(6):
        with open(os.path.join(landing, f"f{i}.csv"), "w") as fh:
            fh.write(f"id,x\n{i},a\n")
    schema = spark.createDataFrame([], "id int, x string").schema
    for name, limit, batches in (("all", {}, 1), ("bytes", {"bytes_per_trigger": 20}, 3), ("files", {"files_per_trigger": 1}, 6)):
        out, bad, ck = (os.path.join(scratch, name, n) for n in ("out", "bad", "ck"))
        A.start_csv_ingest(spark, landing, schema, "id,x", out, bad, ck, min_fields=2, **limit).awaitTermination()
        assert sorted(r.id for r in A.read_appended(spark, out).collect()) == list(range(6))
        assert len([n for n in os.listdir(out) if n.startswith("batch=")]) == batches


def test_running_profile_keeps_no_copy_of_a_micro_batch(spark, scratch):
    df = spark.createDataFrame([(1, "a", 0), (None, "b", 1)], "k int, s string, y int")
    tables = I.ProfileTables(os.path.join(scratch, "profile"))
    kept = []
    df.persist = lambda *_: kept.append(1) or df
    I.profile_batch_handler(df.schema, tables, "y")(df, 0)
    assert not kept
    assert canon(spark.read.parquet(tables.profile).collect()) == canon(P.column_profile(df).collect())


def test_running_profile_reads_the_columns_of_a_micro_batch_once(spark):
    from decimal import Decimal

    nan = math.nan
    rows = [
        (1, nan, Decimal("1.50"), " 0.0", True, [1], 0),
        (None, -0.0, Decimal("-0.25"), "", False, None, 1),
        (2**60 + 1, 2.5, None, "\u00e9", None, [], None),
    ]
    schema = "k long, `v.x` double, d decimal(9,2), s string, b boolean, a array<int>, y int"
    df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "timestamp_micros(k) AS t", "date'2024-02-29' AS day", "CAST(NULL AS string) AS none"
    )
    cols, _ = I._batch_partials(df, "y")
    assert cols._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    expected = P.column_partials(df).join(P.text_extremes(df), "pos", "left")
    assert canon(I._merge_cols(cols).collect()) == canon(expected.select(cols.columns).collect())
