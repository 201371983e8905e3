"""How columns move together, and with the classes: correlation and relevance.

Both come from sums of values and of their products. A first pass finds each column's
mean and span; the second one sums ``(value - mean) / span``. So the sums stay small, can
be added up in any order, and keep their digits also where values lie far from zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions import longform as LF
from wideprep.functions.cells import col
from wideprep.operators import profile as P

#: Columns whose pairs one pass over the table correlates.
BLOCK = 512

_SUMS = ("pair_rows", "x", "y", "xx", "yy", "xy")


def centers(df: DataFrame, columns: Sequence[str]) -> list[tuple[float, float]]:
    """Mean and span of each column without nulls and NaN: no value is further than a span
    from the mean. Columns without a range have 0 and 1."""
    infos = P.column_infos(df, columns)
    values = [cells.known_number(i.name, i.data_type) for i in infos]
    rows = {r.pos: r for r in LF.column_totals(df, values, {"mean": "avg({0})", "low": "min({0})", "high": "max({0})"}).collect()}
    out = []
    for i in range(len(infos)):
        mean, low, high = rows[i].mean, rows[i].low, rows[i].high
        span = max(high - mean, mean - low) if mean is not None else 0.0
        out.append((mean, span) if 0.0 < span < float("inf") else (0.0, 1.0))
    return out


def _pair_sums(df: DataFrame, names: Sequence[str], around: Sequence[tuple[float, float]], first: Sequence[int], second: Sequence[int]) -> DataFrame:
    """Sums over the rows that hold both columns, from each task, for the pairs of a column
    at a place of ``first`` with a later one at a place of ``second``."""
    used = sorted({*first, *second})
    mean, span = np.array([around[i] for i in used]).T
    a, b = np.array([(used.index(i), used.index(j)) for i in first for j in second if i < j]).T

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(used)
        count, one, squares, products = (np.zeros((n, n)) for _ in range(4))
        low, high = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.column_stack([c.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False) for c in batch.columns])
            known = ~np.isnan(values)
            held, centered = known.astype("f8"), np.where(known, (values - mean) / span, 0.0)
            count += held.T @ held
            one += centered.T @ held
            squares += (centered * centered).T @ held
            products += centered.T @ centered
            least, most = np.where(known, values, np.inf), np.where(known, values, -np.inf)
            whole = known.all(axis=0)
            low[:, whole] = np.minimum(low[:, whole], least.min(axis=0)[:, None])
            high[:, whole] = np.maximum(high[:, whole], most.max(axis=0)[:, None])
            for j in np.flatnonzero(~whole & known.any(axis=0)):
                low[:, j] = np.minimum(low[:, j], least[known[:, j]].min(axis=0))
                high[:, j] = np.maximum(high[:, j], most[known[:, j]].max(axis=0))
        places = np.array(used)
        columns = [places[a], places[b], count[a, b], one[a, b], one[b, a], squares[a, b], squares[b, a], products[a, b]]
        columns += [low[a, b], high[a, b], low[b, a], high[b, a]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", *_SUMS, *ends])

    ends = ("x_low", "x_high", "y_low", "y_high")
    schema = "a long, b long, " + ", ".join(f"{c} double" for c in (*_SUMS, *ends))
    return df.select(*[col(names[i]).alias(f"c{i}") for i in used]).mapInArrow(add, schema)


def feature_correlations(df: DataFrame, columns: Sequence[str], block: int = BLOCK) -> DataFrame:
    """``(first_column, second_column, pair_rows, correlation)`` for every pair of numeric or
    boolean columns, the one earlier in ``columns`` first: Pearson's correlation over the
    rows where neither is null or NaN. It is null if there are none, or if one of the two
    has a single value in them.

    Tasks add up a matrix of sums and pass on that alone. Tables with more than ``block``
    columns are read once for each pair of blocks.
    """
    names = list(columns)
    spark = df.sparkSession
    if len(names) < 2:
        return spark.createDataFrame([], "first_column string, second_column string, pair_rows long, correlation double")
    around = centers(df, names)
    blocks = [range(i, min(i + block, len(names))) for i in range(0, len(names), block)]
    found = None
    for i, first in enumerate(blocks):
        for second in blocks[i:]:
            if len({*first, *second}) > 1:
                part = _pair_sums(df, names, around, first, second)
                found = part if found is None else found.union(part)
    sums = found.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[F.min(f"{c}_low").alias(f"{c}_low") for c in "xy"], *[F.max(f"{c}_high").alias(f"{c}_high") for c in "xy"]
    )
    n = F.col("pair_rows")
    deviations = F.sqrt(n * F.col("xx") - F.col("x") * F.col("x")) * F.sqrt(n * F.col("yy") - F.col("y") * F.col("y"))
    found = F.try_divide(n * F.col("xy") - F.col("x") * F.col("y"), deviations)
    pairs = spark.range(1, len(names)).select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("id") - 1)).alias("a"), F.col("id").alias("b"))
    varies = (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high")) & ~F.isnan(found)
    name = F.array(*[F.lit(c) for c in names])
    return pairs.join(sums, ["a", "b"], "left").select(
        name[F.col("a").cast("int")].alias("first_column"),
        name[F.col("b").cast("int")].alias("second_column"),
        F.coalesce(n, F.lit(0)).cast("long").alias("pair_rows"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))).alias("correlation"),
    )


def feature_relevance(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """``(column_name, used_rows, relevance)`` for numeric or boolean columns: the share of a
    column's variance that lies between the classes of ``label``, over the rows with a label
    and a value that is neither null nor NaN. It is null if these hold a single value or none.
    """
    infos = P.column_infos(df, columns)
    around = centers(df, columns)
    labelled = df.where(col(label).isNotNull())
    values = []
    for info, (mean, span) in zip(infos, around, strict=True):
        v = cells.known_number(info.name, info.data_type)
        values.append(f"named_struct('v', {v}, 'z', ({v} - {mean!r}D) / {span!r}D)")
    totals = {"n": "count({0}.v)", "total": "sum({0}.z)", "squares": "sum({0}.z * {0}.z)", "low": "min({0}.v)", "high": "max({0}.v)"}
    classes = LF.column_totals(labelled, values, totals, [col(label).alias("class")]).where("n > 0")
    n, total = F.sum("n"), F.sum("total")
    found = classes.groupBy("pos").agg(
        n.alias("used_rows"),
        (F.sum(F.col("total") * F.col("total") / F.col("n")) - total * total / n).alias("between"),
        (F.sum("squares") - total * total / n).alias("all"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    share = F.when(F.col("varies"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide("between", "all"))))
    names = df.sparkSession.createDataFrame([(i, info.name) for i, info in enumerate(infos)], "pos int, column_name string")
    return names.join(found, "pos", "left").select("column_name", F.coalesce("used_rows", F.lit(0)).cast("long").alias("used_rows"), share.alias("relevance"))
