"""Column helpers: number text, zero text, UTC text and long form."""

from __future__ import annotations

from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions.longform import long_form
from wideprep.operators.profile import column_profile


def test_number_text(spark):
    values = [100.0, -3.0, 1.0e7, 4.99754937e7, 0.0001, 2.5, float("nan"), 1.0e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(cells.number_text(F.col("x"))).collect()]
    assert got == ["100", "-3", "10000000", "49975493.7", "1.0E-4", "2.5", "NaN", "1.0E22"]


def test_zero_text_pattern(spark):
    # Made-up text cells around the zero rule.
    texts = ["0", "-0", " 0.00 ", ".0", "0e5", "0.5", "1e3", "abc", "", " ", "00", "+0."]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.col("s").rlike(cells.ZERO_TEXT)).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, True, True]


def test_long_form_positions_across_chunks(spark):
    df = spark.range(3).select(*[(F.col("id") * 100 + k).alias(f"c{k}") for k in range(70)])
    lf = long_form(df, [F.col(f"c{k}") for k in range(70)], value_name="v", chunk=32)
    rows = lf.collect()
    assert len(rows) == 210
    assert all(r.v % 100 == r.pos for r in rows)


def test_long_form_starts_no_job(spark):
    grouped = spark.range(10).groupBy((F.col("id") % 3).alias("k")).count()
    spark.sparkContext.setJobGroup("plan only", "")
    long_form(grouped, [F.col("k"), F.col("count")])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan only")


def test_exact_text_of_decimals_and_times(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09T02:30:00Z", "12345678901234567890.1200")], "t string, d string")
        df = df.select(F.col("t").cast("timestamp").alias("t"), F.col("d").cast("decimal(38,4)").alias("d"))
        found = {r.column_name: r.max_text for r in column_profile(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {"t": "2025-03-09 02:30:00", "d": "12345678901234567890.12"}
