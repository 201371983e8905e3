"""Text and CSV readers that parse lines with built-in functions.

CSV exports are often concatenated files: a header repeated mid-file, blank
lines, lines ending in a carriage return, a surplus trailing separator, or a
line cut short. Reading them by path with the CSV reader turns a repeated
header into a data row and breaks type inference, so here the files are read
as text lines and each line is parsed with ``from_csv``:

1. strip one trailing carriage return; skip blank lines and lines equal to the
   header;
2. split each line into string fields with ``from_csv`` (double quotes
   enclose fields, a doubled quote is a quote, an empty field is null; fields
   past the header's width are ignored, missing ones are null);
3. infer each field's type - the narrowest of int, bigint, double, else
   string - with one aggregate (one row of flags reaches the driver);
4. cast every field with ``try_cast`` to its inferred type.

Everything runs in the JVM and in parallel; only the header line and the one
row of type flags come to the driver. With a given schema, step 3 is skipped,
which also makes the parser usable on a stream.
"""

from __future__ import annotations

import csv as _pycsv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text of whole numbers and of all numbers.
WHOLE = r"^[+-]?[0-9]+$"
DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"


@dataclass
class ParsedCsv:
    """A parsed CSV source: the typed ``table`` and the ``quarantine`` of lines
    set aside as malformed (fewer fields than the header), with their text,
    field count and whatever position columns the lines carried."""

    table: DataFrame
    quarantine: DataFrame
    header: list[str]


def header_names(header_line: str, sep: str = ",") -> list[str]:
    """Field names of one header line (a single short string)."""
    return next(_pycsv.reader([header_line.rstrip("\r")], delimiter=sep, quotechar='"'))


def clean_line(c: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(c, r"\r$", "")


def field_count(line: Column, sep: str = ",") -> Column:
    """Fields in a line: separators outside closed double-quoted runs, plus 1."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit("")))) / F.lit(len(sep)) + 1


def _options(sep: str) -> dict[str, str]:
    return {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def split_fields(line: Column, count: int, sep: str = ",") -> Column:
    """A struct of ``count`` string fields, named ``c0``, ``c1`` and so on, as header names
    may hold any character."""
    return F.from_csv(line, ", ".join(f"c{i} string" for i in range(count)), _options(sep))


def _field(i: int) -> Column:
    return F.col("f")[f"c{i}"]


def _int_like(v: Column) -> Column:
    return v.rlike(WHOLE)


def _is_int(v: Column) -> Column:
    return _int_like(v) & v.try_cast("int").isNotNull()


def _is_bigint(v: Column) -> Column:
    return _int_like(v) & v.try_cast("bigint").isNotNull()


def _is_double(v: Column) -> Column:
    return v.rlike(DOUBLE) & v.try_cast("double").isNotNull()


def infer_schema(fields: DataFrame, names: Sequence[str]) -> T.StructType:
    """Narrowest of int, bigint, double, else string holding every non-null
    value of each field, from one aggregate over the split fields. A field
    with no value at all is a string."""
    aggs = []
    for i in range(len(names)):
        v = _field(i)
        for tag, test in (("i", _is_int), ("l", _is_bigint), ("d", _is_double)):
            aggs.append(F.coalesce(F.bool_and(F.when(v.isNotNull(), test(v))), F.lit(True)).alias(f"{tag}{i}"))
        aggs.append(F.count(v).alias(f"n{i}"))
    flags = fields.agg(*aggs).first()
    out = []
    for i, n in enumerate(names):
        if flags[f"n{i}"] == 0:
            dt: T.DataType = T.StringType()
        elif flags[f"i{i}"]:
            dt = T.IntegerType()
        elif flags[f"l{i}"]:
            dt = T.LongType()
        elif flags[f"d{i}"]:
            dt = T.DoubleType()
        else:
            dt = T.StringType()
        out.append(T.StructField(n, dt))
    return T.StructType(out)


def _typed(fields: DataFrame, schema: T.StructType, carry: Sequence[str]) -> DataFrame:
    return fields.select(
        *carry,
        *[_field(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )


def parse_lines(
    lines: DataFrame,
    line_col: str = "value",
    sep: str = ",",
    header: bool = True,
    header_line: str | None = None,
    schema: T.StructType | None = None,
    min_fields: int | None = None,
    carry: Sequence[str] = (),
    whole_lines: bool = False,
) -> ParsedCsv:
    """Parse a column of CSV lines into a typed table.

    ``header_line`` defaults to the first line of ``lines``. With
    ``header=False`` the first line is data and fields are named ``_c0``,
    ``_c1``, ... With ``min_fields`` lines holding fewer fields go to the
    quarantine instead of the table; ``whole_lines`` asks for as many as the header
    has. ``carry`` columns (file, line number) are
    kept in the quarantine and, when ``carry_into_table`` is wanted, can be
    selected from ``table`` too.
    """
    cleaned = lines.select(*carry, clean_line(F.col(line_col)).alias("__line"))
    cleaned = cleaned.filter(~F.col("__line").rlike(r"^\s*$"))
    if header_line is None:
        first = cleaned.select("__line").first()
        if first is None:
            raise ValueError("no lines to parse")
        header_line = first[0]
    header_line = header_line.rstrip("\r")
    if schema is not None:
        names = schema.fieldNames()
    elif header:
        names = header_names(header_line, sep)
    else:
        names = [f"_c{i}" for i in range(len(header_names(header_line, sep)))]
    if header:
        cleaned = cleaned.filter(F.col("__line") != F.lit(header_line))
    if whole_lines:
        min_fields = len(names)
    counted = cleaned.withColumn("__fields", field_count(F.col("__line"), sep).cast("int"))
    if min_fields is not None:
        good = counted.filter(F.col("__fields") >= min_fields)
        bad = counted.filter(F.col("__fields") < min_fields)
    else:
        good = counted
        bad = counted.limit(0)
    quarantine = bad.select(*carry, F.col("__line").alias("line"), F.col("__fields").alias("field_count"))
    fields = good.select(*carry, split_fields(F.col("__line"), len(names), sep).alias("f"))
    if schema is None:
        schema = infer_schema(fields, names)
    return ParsedCsv(_typed(fields, schema, carry), quarantine, list(names))


#: Where a line stands: its file, the part of the file that one task reads, and its turn there.
PLACE = ("file_path", "file_part", "file_turn")


def read_text(spark: SparkSession, path: str | Sequence[str], with_file: bool = False, with_place: bool = False) -> DataFrame:
    """Text files as one row per line (``value``), nested folders included.
    A trailing carriage return is dropped; other text is kept byte for byte.
    With ``with_file`` a ``file_path`` column names each line's file; ``with_place`` adds
    all columns of ``PLACE``, which order the lines of all files."""
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.text(path if isinstance(path, str) else list(path))
    cols = [clean_line(F.col("value")).alias("value")]
    if with_file or with_place:
        cols.append(F.col("_metadata.file_path").alias("file_path"))
    if with_place:
        cols.append(F.col("_metadata.file_block_start").alias("file_part"))
        cols.append(F.monotonically_increasing_id().alias("file_turn"))
    return df.select(*cols)


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def read_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Text files as one row per CSV record (``value``, with the place of its first line):
    line feeds inside double quotes don't end a record. Quotes are expected around whole
    fields only, as CSV writers set them; a record still open at the end of its file is kept.

    A line continues a record if an odd number of quotes stands before it in its file. Files
    are cut into blocks of lines whose quotes are counted apart. Their running sums, a number
    a block, tell each block how it starts. So a large file is read by many tasks, and only
    the lines of records that span several are brought together.
    """
    file, part, turn = PLACE
    here, blocks = Window.partitionBy(file, part, "block"), Window.partitionBy(file).orderBy(part, "block")
    earlier = (Window.unboundedPreceding, -1)
    lines = read_text(spark, path, with_place=True)
    lines = lines.withColumn("block", F.shiftright(turn, 12)).withColumn("quotes", _quotes(F.col("value")))
    counts = lines.groupBy(file, part, "block").agg(F.sum("quotes").alias("inside"))
    counts = counts.withColumn("before", F.coalesce(F.sum("inside").over(blocks.rowsBetween(*earlier)), F.lit(0))).drop("inside")
    running = F.coalesce(F.sum("quotes").over(here.orderBy(turn).rowsBetween(*earlier)), F.lit(0))
    lines = lines.withColumn("running", running).join(counts, [file, part, "block"])
    lines = lines.withColumn("continues", (F.col("before") + F.col("running")) % 2 == 1)
    alone = ~F.col("continues") & (F.col("quotes") % 2 == 0)
    several = lines.where(~alone)
    start = F.when(~F.col("continues"), F.struct(part, turn))
    # A record may have begun blocks ago: each block passes its last beginning on.
    last = several.groupBy(file, part, "block").agg(F.max(start).alias("last"))
    last = last.withColumn("last", F.last("last", ignorenulls=True).over(blocks.rowsBetween(*earlier)))
    begun = F.last(start, ignorenulls=True).over(here.orderBy(turn))
    several = several.withColumn("begun", begun).join(last, [file, part, "block"])
    several = several.withColumn("begun", F.coalesce("begun", "last"))
    joined = several.groupBy(file, "begun").agg(F.array_sort(F.collect_list(F.struct(part, turn, "value"))).alias("lines"))
    joined = joined.select(F.array_join("lines.value", "\n").alias("value"), file, F.col(f"begun.{part}"), F.col(f"begun.{turn}"))
    return lines.where(alone).select("value", *PLACE).union(joined)


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = ",",
    header: bool = True,
    schema: T.StructType | None = None,
    min_fields: int | None = None,
    whole_lines: bool = False,
    with_place: bool = False,
    line_breaks: bool = False,
) -> ParsedCsv:
    """Read a folder of CSV files by path: header (on by default) and inferred
    types unless ``schema`` is given; the separator and header options are
    honoured. Repeated header lines and blank lines are skipped. The table also
    has ``file_path``, or all columns of ``PLACE`` with ``with_place``. With
    ``line_breaks`` quoted fields may hold line feeds (see :func:`read_records`)."""
    header_line = None
    if line_breaks:
        lines = read_records(spark, path)
        first = read_text(spark, path).where("trim(value) != ''").first()
        header_line = first and first[0]
    else:
        lines = read_text(spark, path, with_file=True, with_place=with_place)
    carry = PLACE if with_place else PLACE[:1]
    return parse_lines(lines, "value", sep, header, header_line, schema=schema, min_fields=min_fields, carry=carry, whole_lines=whole_lines)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a parsed table as Parquet at ``path`` (replacing it) and read it
    back. Later passes - type checks, fits, profiles - then read columnar
    data instead of re-parsing text, and the plan no longer carries the
    parsing expressions (whose constraints grow with every later filter)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
