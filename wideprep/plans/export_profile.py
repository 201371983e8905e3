"""The column profile of a folder of CSV exports that changes: files are added, replaced and
withdrawn, and unchanged ones are never read again.

Each file is reduced once to a row per column that holds what any type of column needs:
counts of values that are whole, wide or decimal numbers, and extremes as numbers and as
text. These rows stay in a state table under the file's path, time and size. A profile adds
up the rows of the files that are there now. So what only a withdrawn or replaced file held
is gone, and a type may narrow again.

State rows of earlier versions of a file are left where they are, unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideprep.functions import cells
from wideprep.functions import longform as LF
from wideprep.sources import csv as CSV

#: What identifies a version of a file.
VERSION = ("file_path", "modified", "size")

_COUNTS = ("rows", "filled", "ints", "longs", "doubles", "zero_numbers", "zero_texts")
_ENDS = (("whole", "long"), ("number", "double"), ("text", "string"))

STATE = (
    "file_path string, modified timestamp, size long, pos int, "
    + ", ".join(f"{c} long" for c in _COUNTS)
    + ", "
    + ", ".join(f"min_{n} {t}, max_{n} {t}" for n, t in _ENDS)
)


def files_present(spark: SparkSession, path: str) -> DataFrame:
    """The versions of all files in a folder, and where to read them (``place``)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    about = ("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    return files.select(*[F.col(c).alias(v) for c, v in zip(about, VERSION, strict=True)], F.col("path").alias("place"))


def file_statistics(lines: DataFrame, header: str, sep: str = ",") -> DataFrame:
    """``(file_path, pos, counts and extremes)`` of each column in each file, from lines with
    their ``file_path``."""
    width = len(CSV.header_names(header, sep))
    texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    rows = CSV.parse_lines(lines, "value", sep, header_line=header, schema=texts, carry=["file_path"]).table
    fields = LF.long_form(rows, [F.col(f"c{i}") for i in range(width)], keys=[F.col("file_path")], value_name="v")
    is_number = F.col("v").rlike(CSV.DOUBLE)
    whole = F.when(F.col("v").rlike(CSV.WHOLE), F.col("v").try_cast("bigint"))
    number = F.when(is_number, cells.normalized_double(F.col("v").try_cast("double")))
    typed = fields.select("file_path", "pos", F.col("v").alias("text"), whole.alias("whole"), number.alias("number"))
    counts = {
        "rows": F.count("*"),
        "filled": F.count("text"),
        "ints": F.count_if(F.col("whole").between(-(2**31), 2**31 - 1)),
        "longs": F.count("whole"),
        "doubles": F.count("number"),
        "zero_numbers": F.count_if(F.col("number") == 0),
        "zero_texts": F.count_if(F.col("text").rlike(cells.ZERO_TEXT)),
    }
    ends = [f(n).alias(f"{k}_{n}") for n, _ in _ENDS for k, f in (("min", F.min), ("max", F.max))]
    return typed.groupBy("file_path", "pos").agg(*[c.alias(n) for n, c in counts.items()], *ends)


def merged_profile(statistics: DataFrame, names: list[str]) -> DataFrame:
    """The column profile of all files together, a row for each header column."""
    ends = [f(f"{k}_{n}").alias(f"{k}_{n}") for n, _ in _ENDS for k, f in (("min", F.min), ("max", F.max))]
    found = statistics.groupBy("pos").agg(*[F.sum(c).alias(c) for c in _COUNTS], *ends)
    found = statistics.sparkSession.createDataFrame(list(enumerate(names)), "pos int, column_name string").join(found, "pos", "left")
    filled = F.col("filled") > 0
    family = (
        F.when(filled & (F.col("longs") == F.col("filled")), cells.INTEGRAL)
        .when(filled & (F.col("doubles") == F.col("filled")), cells.FRACTIONAL)
        .otherwise(cells.STRING)
    )
    found = found.withColumn("family", family)
    integral, numeric = F.col("family") == cells.INTEGRAL, F.col("family") != cells.STRING
    low, high = (F.when(numeric, F.col(f"{k}_number")) for k in ("min", "max"))

    def text(end: str):
        number = F.when(integral, F.col(f"{end}_whole").cast("string")).when(numeric, cells.number_text(F.col(f"{end}_number")))
        return number.otherwise(F.col(f"{end}_text")).alias(f"{end}_text")

    zeros = F.when(numeric, F.col("zero_numbers")).otherwise(F.col("zero_texts"))
    return found.select(
        F.col("pos").alias("position"),
        "column_name",
        cells.kind(F.col("family"), low, high).alias("kind"),
        low.alias("min_value"),
        high.alias("max_value"),
        text("min"),
        text("max"),
        F.coalesce(F.col("rows") - F.col("filled"), F.lit(0)).alias("null_count"),
        F.coalesce(zeros, F.lit(0)).alias("zero_count"),
    )


def current_profile(spark: SparkSession, path: str, state: str, sep: str = ",") -> DataFrame:
    """The column profile of the CSV exports now in ``path``, which share a header, reading only
    files that ``state``, a folder of this function's own, doesn't know. An interrupted run
    leaves files unknown, and the next one reads them."""
    spark.createDataFrame([], STATE).write.mode("append").parquet(state)
    present = files_present(spark, path)
    changed = present.join(spark.read.schema(STATE).parquet(state), list(VERSION), "left_anti").collect()
    first = present.where("size > 0").orderBy("file_path").select("place").first()
    if first is None:
        raise ValueError("no file with a header")
    header = CSV.read_text(spark, first.place).where("trim(value) != ''").first().value
    if changed:
        read = CSV.read_text(spark, [r.place for r in changed], with_file=True)
        versions = spark.createDataFrame([r[:3] for r in changed], "file_path string, modified timestamp, size long")
        found = versions.join(file_statistics(read, header, sep), "file_path")
        # Files without rows are known too.
        seen = versions.withColumn("pos", F.lit(-1))
        found.unionByName(seen, allowMissingColumns=True).write.mode("append").parquet(state)
    known = spark.read.schema(STATE).parquet(state).dropDuplicates([*VERSION, "pos"])
    return merged_profile(known.join(present.drop("place"), list(VERSION), "left_semi"), CSV.header_names(header, sep))
