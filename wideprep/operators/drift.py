"""Checks of a scoring table against the table the stages were fitted on.

Both checks reduce the training table to something sized by its columns
(ranges, or the values of low-cardinality columns) and then make one
long-form pass over the scoring table. Nothing grows with the data on the
driver or in a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions.cells import col
from wideprep.functions import longform as LF
from wideprep.operators import distinct as D
from wideprep.operators import profile as P


def _finite_or_null(c, data_type):
    v = cells.as_double(c, data_type)
    return F.when(~F.isnan(v), v)


def _values_long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(pos, v)``: each feature cell as a double, NaN as null."""
    infos = P.column_infos(df, columns)
    values = [_finite_or_null(col(i.name), i.data_type) for i in infos]
    return LF.long_form(df, values, value_name="v")


def _by_position(values: Sequence, pos: str = "pos"):
    return F.element_at(F.array(*[F.lit(v).cast("double") if not isinstance(v, str) else F.lit(v) for v in values]), F.col(pos) + 1)


def training_ranges(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(pos, column_name, train_min, train_max)`` ignoring nulls and NaN,
    from one long-form aggregate."""
    infos = P.column_infos(train, columns)
    agg = _values_long_form(train, columns).groupBy("pos").agg(
        F.min("v").alias("train_min"), F.max("v").alias("train_max")
    )
    positions = train.sparkSession.range(len(infos)).select(F.col("id").cast("int").alias("pos"))
    name = _by_position([i.name for i in infos])
    return positions.join(F.broadcast(agg), "pos", "left").select("pos", name.alias("column_name"), "train_min", "train_max")


def scoring_range_drift(train: DataFrame, score: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: column_name, train_min, train_max, scored_rows (scoring
    rows with a non-null, non-NaN value), below_count and above_count.

    The fitted ranges (one pair per column) are read to the driver and
    looked up by position from literal arrays, so the scoring pass needs no
    join and no per-column expression.
    """
    ranges = {r["pos"]: (r["train_min"], r["train_max"]) for r in training_ranges(train, columns).collect()}
    infos = P.column_infos(score, columns)
    lows = _by_position([ranges[i.position][0] for i in infos])
    highs = _by_position([ranges[i.position][1] for i in infos])
    agg = _values_long_form(score, columns).groupBy("pos").agg(
        F.count("v").alias("scored_rows"),
        F.count_if(F.col("v") < lows).alias("below_count"),
        F.count_if(F.col("v") > highs).alias("above_count"),
    )
    positions = score.sparkSession.range(len(infos)).select(F.col("id").cast("int").alias("pos"))
    return positions.join(F.broadcast(agg), "pos", "left").select(
        _by_position([i.name for i in infos]).alias("column_name"),
        lows.alias("train_min"),
        highs.alias("train_max"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("scored_rows", "below_count", "above_count")],
    )


def unseen_categories(train: DataFrame, score: DataFrame, columns: Sequence[str], max_categories: int) -> DataFrame:
    """Values of categorical columns (at most ``max_categories`` distinct
    non-null values in ``train``) that occur in ``score`` but never in
    ``train``: column_name, value, row_count (scoring rows holding it).

    The training values are read to the driver once: at most
    ``max_categories`` per column, a bound fixed by the schema and ``k``."""
    known_rows = D.low_cardinality_values(train, columns, max_categories).select("pos", "value").collect()
    positions = sorted({r["pos"] for r in known_rows})
    known = train.sparkSession.createDataFrame([(r["pos"], r["value"]) for r in known_rows], "pos int, value double")
    seen = D.value_counts(score, columns, positions)
    return seen.join(F.broadcast(known), ["pos", "value"], "left_anti").select("column_name", "value", "row_count")


#: Quantiles that stand for a distribution, and how closely each is estimated.
QUANTILES = 1000
QUANTILE_ACCURACY = 2000


def _quantiles(df: DataFrame, columns: Sequence[str]) -> list[tuple[int, list[float] | None]]:
    """For each column the number of its used values, and values that cut them into equal
    parts, from mergeable sketches of bounded size."""
    values = [cells.known_number(i.name, i.data_type) for i in P.column_infos(df, columns)]
    grid = F.lit((np.arange(QUANTILES) + 0.5) / QUANTILES)
    found = []
    # A few columns at a time: Spark writes out the whole grid for each column of a plan.
    for start in range(0, len(values), LF.TOGETHER):
        some = values[start : start + LF.TOGETHER]
        part = df.select(*[F.expr(f"{v} AS v{i}") for i, v in enumerate(some)])
        counts = [F.expr(f"count({v}) AS n_{v}") for v in part.columns]
        quantiles = [F.percentile_approx(v, grid, QUANTILE_ACCURACY).alias(f"q_{v}") for v in part.columns]
        row = part.agg(*counts, *quantiles).first()
        found += zip(row[: len(some)], row[len(some) :], strict=True)
    return found


def distribution_drift(train: DataFrame, score: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, train_rows, scored_rows, distance)``: how many values of each column
    are neither null nor NaN in either table, and the Kolmogorov-Smirnov distance of the two
    distributions, within 0.002. It is null if a table has no such value.

    A thousand quantiles of each column come to the driver.
    """
    found = []
    for name, (old_rows, old), (new_rows, new) in zip(columns, _quantiles(train, columns), _quantiles(score, columns), strict=True):
        distance = None
        if old_rows and new_rows:
            points = np.concatenate((old, new))
            shares = [np.searchsorted(np.sort(x), points, side="right") / QUANTILES for x in (old, new)]
            distance = float(np.abs(shares[0] - shares[1]).max())
        found.append((name, old_rows, new_rows, distance))
    return train.sparkSession.createDataFrame(found, "column_name string, train_rows long, scored_rows long, distance double")
