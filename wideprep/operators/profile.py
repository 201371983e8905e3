"""Column and table profiling of wide tables.

Per-column statistics come from aggregates over a few columns each, which read
just these. Their results, one row per group, are then turned into one row per
column. The map side combines partially, so the shuffle carries at most one row
per group and task for each set of columns, whatever the table's size.  One extra
position past the last column carries the number of incomplete rows.

Text extremes (``min``/``max`` over strings) would force a sort-based
aggregate, so they are computed by another one over the text columns only.

Results are small DataFrames, sized by the number of columns (or columns x
groups); nothing large is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideprep.functions import cells
from wideprep.functions.cells import col
from wideprep.functions import longform as LF
from wideprep.plans.workspace import shared_dir

PROFILE_COLUMNS = [
    "position",
    "column_name",
    "kind",
    "min_value",
    "max_value",
    "min_text",
    "max_text",
    "null_count",
    "zero_count",
]

SUMMARY_COLUMNS = [
    "row_count",
    "column_count",
    "boolean_columns",
    "integer_columns",
    "real_columns",
    "other_columns",
    "columns_with_nulls",
    "incomplete_rows",
    "zero_count",
    "class_count",
    "labeled_rows",
    "zero_fraction",
]

KINDS = ("B", "I", "R", "O")

_TS_NTZ = "timestamp_ntz"


@dataclass(frozen=True)
class ColumnInfo:
    """Name, position and type family of one profiled column."""

    position: int
    name: str
    data_type: T.DataType
    family: str


def column_infos(df: DataFrame, columns: Sequence[str] | None = None) -> list[ColumnInfo]:
    """Profiled columns in table order (or in the order given)."""
    fields = {f.name: f for f in df.schema.fields}
    names = list(columns) if columns is not None else [f.name for f in df.schema.fields]
    missing = [n for n in names if n not in fields]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    out = []
    for i, n in enumerate(names):
        dt = fields[n].dataType
        fam = cells.family(dt)
        if isinstance(dt, T.TimestampNTZType):
            fam = _TS_NTZ
        out.append(ColumnInfo(i, n, dt, fam))
    return out


def _long_slot(c: Column, info: ColumnInfo) -> Column:
    """Exact 64-bit slot: integers as themselves, temporal values as epoch
    micros or days. Keeps integers beyond 2^53 exact for the text form."""
    if info.family == cells.INTEGRAL:
        return c.cast("long")
    if info.family == cells.TIMESTAMP:
        return F.unix_micros(c)
    if info.family == _TS_NTZ:
        return F.unix_micros(c.cast("timestamp"))
    if info.family == cells.DATE:
        return F.unix_date(c).cast("long")
    return F.lit(None).cast("long")


def incomplete_flag(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when any cell of the row is null or a text cell equals ''."""
    flags = []
    for info in column_infos(df, columns):
        c = cells.quote(info.name)
        flags.append(f"{c} IS NULL OR {c} = ''" if info.family == cells.STRING else f"{c} IS NULL")
    # The parser balances a long chain, so it doesn't nest with the width of a table.
    return F.expr(" OR ".join(flags) or "false")


_NUMBERS = (*cells.NUMERIC_FAMILIES, cells.BOOLEAN)
_TIMES = {
    cells.TIMESTAMP: "unix_micros({})",
    _TS_NTZ: "unix_micros(CAST({} AS timestamp))",
    cells.DATE: "CAST(unix_date({}) AS bigint)",
}


def _cell_totals(info: ColumnInfo) -> list[str]:
    """SQL of the aggregates over the cells of one column. (Text builds far faster than
    thousands of column objects.)"""
    c, i = cells.quote(info.name), info.position
    zero = {cells.BOOLEAN: f"NOT {c}", cells.STRING: f"{c} RLIKE r'{cells.ZERO_TEXT}'"}
    zero |= dict.fromkeys(cells.NUMERIC_FAMILIES, f"{c} = 0")
    found = [f"count({c}) AS _known{i}", f"count_if({zero.get(info.family, 'false')}) AS _zero{i}"]
    if info.family in _NUMBERS or info.family in _TIMES:
        found += [f"min({c}) AS _low{i}", f"max({c}) AS _high{i}"]
    return found


def _partial(info: ColumnInfo) -> str:
    """SQL of one column's statistics from the aggregates of :func:`_cell_totals`."""
    i, low, high = info.position, f"_low{info.position}", f"_high{info.position}"
    number, whole = "CAST(NULL AS double)", "CAST(NULL AS bigint)"
    if info.family in _NUMBERS:
        number = "CASE WHEN CAST({0} AS double) = 0 THEN 0D ELSE CAST({0} AS double) END"
    if info.family == cells.INTEGRAL:
        whole = "CAST({} AS bigint)"
    whole = _TIMES.get(info.family, whole)
    return (
        f"struct({i} AS pos, _rows AS rows, _rows - _known{i} AS null_count, _zero{i} AS zero_count, "
        f"{number.format(low)} AS min_num, {number.format(high)} AS max_num, "
        f"{whole.format(low)} AS min_lng, {whole.format(high)} AS max_lng)"
    )


def column_partials(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    group_by: Sequence[Column] = (),
) -> DataFrame:
    """Mergeable per-column statistics in one pass.

    Returns ``(*groups, pos, rows, null_count, zero_count, min_num, max_num,
    min_lng, max_lng)``. Position ``len(columns)`` is the row-level entry:
    its ``null_count`` is the number of incomplete rows. All fields merge by
    sum, min or max, so partials of micro-batches or partitions combine into
    the partials of their union. Tables without rows have none.
    """
    infos = column_infos(df, columns)
    group_names = [f"_g{i}" for i in range(len(group_by))]
    keyed = [g.alias(n) for g, n in zip(group_by, group_names)]
    parts = []
    for start in range(0, len(infos), LF.TOGETHER):
        some = infos[start : start + LF.TOGETHER]
        totals = [F.expr(total) for i in some for total in _cell_totals(i)]
        found = df.select(*keyed, *[col(i.name) for i in some]).groupBy(*group_names).agg(F.expr("count(1) AS _rows"), *totals)
        entries = F.expr(f"posexplode(array({', '.join(_partial(i) for i in some)})) AS (_slot, _entry)")
        parts.append(found.where("_rows > 0").select(*group_names, entries).select(*group_names, "_entry.*"))
    flagged = df.select(*keyed, incomplete_flag(df, columns).alias("_incomplete")).groupBy(*group_names)
    found = flagged.agg(F.expr("count(1) AS _rows"), F.expr("count_if(_incomplete) AS _incomplete")).where("_rows > 0")
    nothing = "CAST(NULL AS double), CAST(NULL AS double), CAST(NULL AS bigint), CAST(NULL AS bigint)"
    parts.append(found.selectExpr(*group_names, str(len(infos)), "_rows", "_incomplete", "0L", *nothing.split(", ")))
    return reduce(DataFrame.union, parts)


def null_partials(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(pos, null_count)`` per column: the cheapest pass that decides which
    columns hold nulls."""
    flags = [f"{cells.quote(i.name)} IS NULL" for i in column_infos(df, columns)]
    return LF.column_totals(df, flags, {"null_count": "count_if({0})"})


def text_extremes(
    df: DataFrame, columns: Sequence[str] | None = None, group_by: Sequence[Column] = ()
) -> DataFrame | None:
    """``(*groups, pos, min_str, max_str)`` for the text columns, by code point
    order, and for decimals, by value and with all their digits; None when there
    are neither. Reads only these columns."""
    infos = [i for i in column_infos(df, columns) if i.family in (cells.STRING, cells.DECIMAL)]
    if not infos:
        return None
    group_names = [f"_g{i}" for i in range(len(group_by))]
    aggs = []
    for i in infos:
        aggs += [F.min(col(i.name)).alias(f"_min{i.position}"), F.max(col(i.name)).alias(f"_max{i.position}")]
    keyed = [g.alias(n) for g, n in zip(group_by, group_names)]
    agg = df.select(*keyed, *[col(i.name) for i in infos]).groupBy(*group_names).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i.position).alias("pos"),
                F.col(f"_min{i.position}").cast("string").alias("min_str"),
                F.col(f"_max{i.position}").cast("string").alias("max_str"),
            )
            for i in infos
        ]
    )
    return agg.select(*group_names, F.inline(rows))


#: One column's entry in :func:`partials_in_one_pass`.
PARTIALS = (
    "pos int, rows long, null_count long, zero_count long, min_num double, max_num double, "
    "min_lng long, max_lng long, min_str string, max_str string"
)


def _as_sent(info: ColumnInfo) -> str:
    """SQL of a column as :func:`partials_in_one_pass` hands it to Arrow; of cells without
    an order only whether they are there."""
    c = cells.quote(info.name)
    if info.family in (cells.INTEGRAL, cells.DECIMAL, cells.BOOLEAN, cells.STRING):
        return c
    if info.family == cells.FRACTIONAL:
        return f"CAST({c} AS double)"
    return _TIMES.get(info.family, "CASE WHEN {} IS NOT NULL THEN true END").format(c)


def _entry(info: ColumnInfo, found: pa.Array, zeros: int) -> tuple:
    """The statistics of one column in a batch of rows, in the order of ``PARTIALS``."""
    counts = (info.position, len(found), found.null_count, zeros)
    if found.null_count == len(found) or info.family not in (*_NUMBERS, *_TIMES, cells.STRING):
        return (*counts, *[None] * 6)
    ends = [end.as_py() for end in pc.min_max(found).values()]
    if info.family == cells.STRING:
        return (*counts, *[None] * 4, *ends)
    if info.family == cells.FRACTIONAL and pc.any(pc.is_nan(found)).as_py():
        ends[1] = math.nan  # Above every number, while Arrow passes over it.
    numbers = [float(end) + 0.0 for end in ends] if info.family in _NUMBERS else [None, None]
    longs = ends if info.family == cells.INTEGRAL or info.family in _TIMES else [None, None]
    texts = [format(end, "f") for end in ends] if info.family == cells.DECIMAL else [None, None]
    return (*counts, *numbers, *longs, *texts)


def partials_in_one_pass(df: DataFrame) -> DataFrame:
    """The partials of :func:`column_partials` with those of :func:`text_extremes` beside
    them, several entries per column, still to be merged.

    For rows that can't be read column by column. A micro-batch hands out whole rows, so
    every aggregate over some of its columns would read all of them again."""
    infos = column_infos(df)
    texts = [i.position for i in infos if i.family == cells.STRING]
    zero_texts = [f"{cells.quote(infos[i].name)} RLIKE r'{cells.ZERO_TEXT}' AS _zero{i}" for i in texts]
    sent = df.select(
        *[F.expr(f"{_as_sent(i)} AS _cell{i.position}") for i in infos],
        *map(F.expr, zero_texts),
        incomplete_flag(df).alias("_incomplete"),
    )

    def zeros(info: ColumnInfo, batch: pa.RecordBatch) -> int:
        if info.family == cells.STRING:
            flags = batch[f"_zero{info.position}"]
        elif info.family == cells.BOOLEAN:
            flags = pc.invert(batch[info.position])
        elif info.family in cells.NUMERIC_FAMILIES:
            flags = pc.equal(batch[info.position], pa.scalar(0, batch[info.position].type))
        else:
            return 0
        return pc.sum(flags).as_py() or 0

    names = [part.split()[0] for part in PARTIALS.split(", ")]
    types = [pa.int32(), *[pa.int64()] * 3, *[pa.float64()] * 2, *[pa.int64()] * 2, *[pa.string()] * 2]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_entry(i, batch[i.position], zeros(i, batch)) for i in infos]
            incomplete = pc.sum(batch["_incomplete"]).as_py() or 0
            found.append((len(infos), batch.num_rows, incomplete, 0, *[None] * 6))
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names)

    return sent.mapInArrow(entries, PARTIALS)


def _lookup(values: Sequence, index: Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def _render(partials: DataFrame, infos: list[ColumnInfo]) -> DataFrame:
    """Turn merged partials into profile columns (keeps group columns)."""
    fam = _lookup([i.family for i in infos], F.col("pos"))
    name = _lookup([i.name for i in infos], F.col("pos"))
    numeric = fam.isin(*cells.NUMERIC_FAMILIES, cells.BOOLEAN)
    min_value = F.when(numeric, F.col("min_num"))
    max_value = F.when(numeric, F.col("max_num"))

    def text(num: str, lng: str, s: str) -> Column:
        micros = F.timestamp_micros(F.col(lng))
        return (
            F.when(fam == cells.INTEGRAL, F.col(lng).cast("string"))
            .when(fam == cells.FRACTIONAL, cells.number_text(F.col(num)))
            .when(fam == cells.DECIMAL, cells.decimal_text(F.col(s)))
            .when(fam == cells.BOOLEAN, F.when(F.col(num) == 1.0, "true").when(F.col(num) == 0.0, "false"))
            .when(fam == cells.STRING, F.col(s))
            .when(fam == cells.TIMESTAMP, cells.utc_text(F.col(lng)))
            .when(fam == _TS_NTZ, micros.cast("timestamp_ntz").cast("string"))
            .when(fam == cells.DATE, F.date_from_unix_date(F.col(lng).cast("int")).cast("string"))
        )

    return partials.select(
        "*",
        F.col("pos").cast("int").alias("position"),
        name.alias("column_name"),
        cells.kind(fam, min_value, max_value).alias("kind"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        text("min_num", "min_lng", "min_str").alias("min_text"),
        text("max_num", "max_lng", "max_str").alias("max_text"),
    )


def profile_from_partials(
    df: DataFrame,
    partials: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Column profile (one row per column, empty tables included) from the
    partials of :func:`column_partials` without groups."""
    infos = column_infos(df, columns)
    n = len(infos)
    # One row per column even when the table is empty: start from the column
    # positions (a range sized by the schema, not the data).
    positions = df.sparkSession.range(n).select(F.col("id").cast("int").alias("pos"))
    merged = positions.join(F.broadcast(partials.filter(F.col("pos") < n)), "pos", "left")
    extremes = text_extremes(df, columns)
    if extremes is not None:
        merged = merged.join(F.broadcast(extremes), "pos", "left")
    else:
        merged = merged.withColumn("min_str", F.lit(None).cast("string")).withColumn(
            "max_str", F.lit(None).cast("string")
        )
    out = _render(merged, infos)
    return out.select(
        "position",
        "column_name",
        "kind",
        "min_value",
        "max_value",
        "min_text",
        "max_text",
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("zero_count", F.lit(0)).cast("long").alias("zero_count"),
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: position, column_name, kind, min_value, max_value,
    min_text, max_text, null_count, zero_count.

    Extremes ignore nulls; booleans count as 0 and 1; NaN ranks above every
    number; -0.0 equals 0.0. Text and temporal columns have text extremes only;
    arrays, maps and structs have neither. A null struct is a null cell, an
    empty array is not. Zeros are numeric 0, ``false`` or text whose trimmed
    value parses to 0.
    """
    return profile_from_partials(df, column_partials(df, columns), columns)


def column_ranges(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Extremes of every column as numbers and as text."""
    return column_profile(df, columns).select("column_name", "min_value", "max_value", "min_text", "max_text")


def kinds_from_profile(profile: DataFrame) -> DataFrame:
    """Four rows, one per kind B, I, R, O: kind, column_count, columns (names in
    table order, empty when none)."""
    spark = profile.sparkSession
    all_kinds = spark.createDataFrame([(k, i) for i, k in enumerate(KINDS)], "kind string, _order int")
    grouped = profile.groupBy("kind").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_cols")
    )
    return (
        all_kinds.join(grouped, "kind", "left")
        .select(
            "kind",
            "_order",
            F.coalesce(F.size("_cols"), F.lit(0)).cast("long").alias("column_count"),
            F.coalesce(
                F.transform("_cols", lambda s: s["column_name"]), F.array().cast("array<string>")
            ).alias("columns"),
        )
        .orderBy("_order")
        .drop("_order")
    )


def column_kinds(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns of each kind; see :func:`kinds_from_profile`."""
    return kinds_from_profile(column_profile(df, columns))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column, most first: column_name, null_count, rank. Ties keep
    table order, so ranks run 1..n without gaps. NaN and '' are not null."""
    infos = column_infos(df, columns)
    partials = null_partials(df, columns)
    positions = df.sparkSession.range(len(infos)).select(F.col("id").cast("int").alias("pos"))
    merged = positions.join(F.broadcast(partials), "pos", "left")
    name = _lookup([i.name for i in infos], F.col("pos"))
    counted = merged.select(
        "pos", name.alias("column_name"), F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count")
    )
    # The window has one row per column: its size is bounded by the schema.
    rank = F.row_number().over(Window.orderBy(F.desc("null_count"), F.asc("pos")))
    return counted.select("column_name", "null_count", rank.alias("rank")).orderBy("rank")


def row_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: row_count, incomplete_rows, zero_count, column_count, from a
    single aggregate (no long form needed when only totals are wanted)."""
    infos = column_infos(df, columns)
    zero_terms = [cells.is_zero(col(i.name), i.data_type).cast("long") for i in infos]
    zeros_per_row = cells.total(zero_terms)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(incomplete_flag(df, columns)).alias("incomplete_rows"),
        F.coalesce(F.sum(zeros_per_row), F.lit(0)).cast("long").alias("zero_count"),
    ).withColumn("column_count", F.lit(len(infos)).cast("long"))


def zero_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the number of zero cells over all rows, label included."""
    return row_statistics(df, columns).select("zero_count")


def zero_fraction(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: zero_count, cell_count (rows x columns, nulls included) and
    zero_fraction, which is null for a table without rows."""
    stats = row_statistics(df, columns)
    cell_count = (F.col("row_count") * F.col("column_count")).cast("long")
    return stats.select(
        "zero_count",
        cell_count.alias("cell_count"),
        F.try_divide(F.col("zero_count").cast("double"), cell_count.cast("double")).alias("zero_fraction"),
    )


def incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows holding a null, or a text cell equal to '', in any column.
    White space, '0', NaN and ``false`` do not make a row incomplete."""
    return df.filter(incomplete_flag(df, columns))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count, column_count and column_names in table order."""
    names = F.array(*[F.lit(n) for n in df.columns]).cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("long").alias("column_count"), names.alias("column_names")
    )


def _label_type(df: DataFrame, label: str) -> T.DataType | None:
    for f in df.schema.fields:
        if f.name == label:
            return f.dataType
    return None


def class_counts(df: DataFrame, label: str = "y", group_by: Sequence[Column] = ()) -> DataFrame:
    """``(*groups, label, row_count)``: rows per label value, null label as its
    own group. Partial aggregation on the map side keeps the shuffle at
    classes x partitions rows, so a dominant class costs nothing extra."""
    group_names = [f"_g{i}" for i in range(len(group_by))]
    keyed = [g.alias(n) for g, n in zip(group_by, group_names)]
    return (
        df.select(*keyed, col(label).alias("label"))
        .groupBy(*group_names, "label")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def rank_classes(counts: DataFrame) -> DataFrame:
    """``(label, row_count, rank)`` from ``(label, row_count)``, largest
    first, ties by label ascending, null last.

    The classes are dealt over tasks in this order and checkpointed; each part
    is then ranked by itself, from where the parts before it end. So a label
    with nearly as many values as rows ranks in many tasks."""
    shared_dir(counts.sparkSession)
    order = [F.desc("row_count"), F.asc_nulls_last("label")]
    dealt = counts.select("label", F.col("row_count").cast("long")).repartitionByRange(*order)
    dealt = dealt.withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranked = dealt.withColumn("_inside", inside).join(F.broadcast(parts), "_part")
    return ranked.select("label", "row_count", (F.col("_before") + F.col("_inside")).cast("int").alias("rank")).orderBy("rank")


def class_sizes(df: DataFrame, label: str = "y") -> DataFrame:
    """Rows per label value, largest first: label, row_count, rank (ties by
    label ascending, null last). A table without the label gives no rows."""
    if _label_type(df, label) is None:
        return df.sparkSession.createDataFrame([], "label int, row_count bigint, rank int")
    return rank_classes(class_counts(df, label))


def label_statistics(df: DataFrame, label: str = "y") -> DataFrame:
    """One row: class_count (distinct non-null labels), labeled_rows,
    unlabeled_rows and row_count."""
    if _label_type(df, label) is None:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(0).cast("long").alias("class_count"),
            F.lit(0).cast("long").alias("labeled_rows"),
            F.col("row_count").alias("unlabeled_rows"),
            "row_count",
        )
    return label_statistics_from_counts(class_counts(df, label))


def label_statistics_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`label_statistics` from class counts ``(label, row_count)``."""
    return counts.agg(
        F.count_if(F.col("label").isNotNull()).alias("class_count"),
        F.coalesce(F.sum(F.when(F.col("label").isNotNull(), F.col("row_count"))), F.lit(0))
        .cast("long")
        .alias("labeled_rows"),
        F.coalesce(F.sum(F.when(F.col("label").isNull(), F.col("row_count"))), F.lit(0))
        .cast("long")
        .alias("unlabeled_rows"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"),
    )


def label_coverage(df: DataFrame, label: str = "y") -> DataFrame:
    """One row: class_count, labeled_rows, unlabeled_rows, row_count and
    covered (class sizes add up to the row count, so no row lacks a label)."""
    return label_statistics(df, label).withColumn("covered", F.col("labeled_rows") == F.col("row_count"))


def summary_fields(partials: DataFrame, infos: list[ColumnInfo], groups: Sequence[str] = ()) -> DataFrame:
    """The fields of :func:`table_summary` that don't depend on the label, from
    the partials of :func:`column_partials`: one row, or one per group.

    One aggregate reads the entries of the columns and that of the rows, so
    the pass behind the partials runs once."""
    n = len(infos)
    of_rows = F.col("pos") == n
    no_text = F.lit(None).cast("string")
    rendered = _render(partials.withColumns({"min_str": no_text, "max_str": no_text}), infos)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    kinds = {"boolean_columns": "B", "integer_columns": "I", "real_columns": "R"}
    found = rendered.groupBy(*groups).agg(
        total(F.when(of_rows, F.col("rows"))).alias("row_count"),
        total(F.when(of_rows, F.col("null_count"))).alias("incomplete_rows"),
        total(F.when(~of_rows, F.col("zero_count"))).alias("zero_count"),
        F.count_if(~of_rows & (F.col("null_count") > 0)).alias("columns_with_nulls"),
        *[F.count_if(~of_rows & (F.col("kind") == k)).alias(name) for name, k in kinds.items()],
    )
    others = F.lit(n) - F.col("boolean_columns") - F.col("integer_columns") - F.col("real_columns")
    cell_count = (F.col("row_count") * n).cast("double")
    return found.withColumns(
        {
            "column_count": F.lit(n).cast("long"),
            "other_columns": others.cast("long"),
            "zero_fraction": F.try_divide(F.col("zero_count").cast("double"), cell_count),
        }
    )


def summary_from_partials(partials: DataFrame, infos: list[ColumnInfo], labels: DataFrame) -> DataFrame:
    """:func:`table_summary` from partials and one-row label statistics."""
    return summary_fields(partials, infos).crossJoin(labels.select("class_count", "labeled_rows")).select(SUMMARY_COLUMNS)


def table_summary(df: DataFrame, label: str = "y", columns: Sequence[str] | None = None) -> DataFrame:
    """The whole-table profile in one row: row_count, column_count, the column
    count of each kind, columns_with_nulls, incomplete_rows, zero_count,
    class_count, labeled_rows and zero_fraction."""
    return summary_from_partials(column_partials(df, columns), column_infos(df, columns), label_statistics(df, label))


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of every numeric or boolean column: column_name
    and ``quantiles`` (one value per probability; rank error about
    ``1 / accuracy``). NaN and nulls are ignored. One long-form pass; each
    column's sketch is bounded by ``accuracy`` whatever the row count."""
    infos = [i for i in column_infos(df, columns) if i.family in cells.NUMERIC_FAMILIES + (cells.BOOLEAN,)]
    values = [F.when(~F.isnan(cells.as_double(col(i.name), i.data_type)), cells.as_double(col(i.name), i.data_type)) for i in infos]
    agg = (
        LF.long_form(df.select(*[col(i.name) for i in infos]), values, value_name="v")
        .groupBy("pos")
        .agg(F.percentile_approx("v", list(probabilities), accuracy).alias("quantiles"))
    )
    return agg.select(_lookup([i.name for i in infos], F.col("pos")).alias("column_name"), "quantiles")
