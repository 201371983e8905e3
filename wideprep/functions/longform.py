"""Statistics per column of a wide table, and its long form.

Where the aggregates of each column are known beforehand, :func:`column_totals`
computes them side by side: cells stay in their rows, and only the results
become one row per column.

The long form has one row per (row, column) cell, for statistics that group
by the cells' values too. It is built in chunks of
columns - one ``posexplode(array(...))`` per chunk, unioned - so the code
Spark generates per chunk stays small whatever the table's width (a single
array over hundreds of columns exceeds the JVM's method size limits and
falls back to interpreted evaluation). Each chunk's scan reads only its own
columns, so together the chunks still read every column once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 32
#: Columns that one aggregate covers. With up to six results each they stay below the 100
#: fields (``spark.sql.codegen.maxFields``) beyond which Spark doesn't compile an aggregate.
TOGETHER = 16


def long_form(
    df: DataFrame,
    cells: Sequence[Column],
    keys: Sequence[Column] = (),
    value_name: str = "cell",
    extra: Sequence[tuple[int, Column]] = (),
    chunk: int = CHUNK,
) -> DataFrame:
    """``(*keys, pos, <value_name>)`` with one row per input row and entry of
    ``cells`` (``pos`` is the entry's index), plus one row per input row for
    each ``(pos, expression)`` of ``extra``. Keys are aliased by the caller."""
    parts = []
    for start in range(0, len(cells), chunk):
        block = F.array(*cells[start : start + chunk])
        exploded = df.select(*keys, F.posexplode(block).alias("_slot", value_name))
        parts.append(
            exploded.select(
                *[k for k in exploded.columns if k not in ("_slot", value_name)],
                (F.col("_slot") + F.lit(start)).alias("pos"),
                value_name,
            )
        )
    for pos, expression in extra:
        parts.append(df.select(*keys, F.lit(pos).alias("pos"), expression.alias(value_name)))
    if not parts:
        raise ValueError("no column to put in long form")
    return reduce(lambda a, b: a.unionByName(b), parts)


def column_totals(df: DataFrame, cells: Sequence[str], totals: Mapping[str, str], keys: Sequence[Column] = ()) -> DataFrame:
    """``(*keys, pos, <totals>)``: aggregates over each entry of ``cells`` (``pos`` is the
    entry's index), for the whole table or per group of ``keys``. Keys are aliased by the caller.

    Cells and totals are SQL, as text builds far faster than thousands of column objects;
    ``{0}`` stands for the cell in a total."""
    parts = []
    for start in range(0, len(cells), TOGETHER):
        some = range(start, min(start + TOGETHER, len(cells)))
        values = df.select(*keys, *[F.expr(f"{cells[i]} AS _cell{i}") for i in some])
        names = values.columns[: len(keys)]
        found = [F.expr(f"{total.format(f'_cell{i}')} AS _{name}{i}") for i in some for name, total in totals.items()]
        entries = [f"struct({i} AS pos, {', '.join(f'_{name}{i} AS {name}' for name in totals)})" for i in some]
        parts.append(values.groupBy(*names).agg(*found).select(*names, F.expr(f"inline(array({', '.join(entries)}))")))
    if not parts:
        raise ValueError("no column to compute totals of")
    return reduce(DataFrame.union, parts)
