"""Cutting features into the value ranges that best tell the classes apart.

Every column is reduced to its distinct values with the rows of each class at it, and then to
the rows of each class up to it. With these running counts any cut of any bin is judged on
its own row: the counts left of it are the row's minus those before the bin. So each level of
cuts is a grouping over all columns and bins, however many values a column has. Only the
best cut of each bin comes back.

The running counts are stored by column. Most features of a wide table are cut rarely or never,
and a level reads only the columns that may still be cut.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions import longform as LF
from wideprep.functions.cells import col
from wideprep.operators import profile as P
from wideprep.plans.workspace import stored, stored_by

#: Cuts are equally good within this difference of entropy; the lowest one is taken.
TIE = 1e-9


class Bin(NamedTuple):
    """The values of a column above ``after`` up to ``upto``; ``before`` and ``counts`` are the
    rows of each class below the bin and in it. ``after`` is null for the lowest bin."""

    pos: int
    after: float | None
    upto: float
    before: tuple[int, ...]
    counts: tuple[int, ...]


def entropy(counts: Sequence[int]) -> float:
    """Of classes with so many rows, in bits."""
    total = sum(counts)
    return -sum(n / total * math.log2(n / total) for n in counts if n)


def _least_price(counts: Sequence[int]) -> float:
    """Bits that any cut of such a bin has to save, whatever its parts are."""
    classes = sum(n > 0 for n in counts)
    return math.log2(sum(counts) - 1) + math.log2(3**classes - 2) - classes * entropy(counts)


def worth_cutting(counts: Sequence[int], left: Sequence[int], right: Sequence[int]) -> bool:
    """Whether a cut tells more about the classes than it takes to describe it."""
    parts = [(sum(p), sum(n > 0 for n in p), entropy(p)) for p in (left, right)]
    gain = sum(counts) * entropy(counts) - sum(n * e for n, _, e in parts)
    return gain > _least_price(counts) + sum(k * e for _, k, e in parts)


def may_be_worth_cutting(counts: Sequence[int], mean: float) -> bool:
    """False if no cut whose parts have at least this mean entropy is worth it."""
    return sum(counts) * (entropy(counts) - mean + TIE) > _least_price(counts)


def running_counts(df: DataFrame, label: str, columns: Sequence[str]) -> tuple[DataFrame, list[Row]]:
    """``(pos, v, upto)``: each column's distinct values with the rows of each class up to the
    value; and ``(pos, last, counts)`` of each column: its largest value and its rows of each class.

    Values are dealt out in order, and each task adds up its own share from what all shares
    before it hold.
    """
    infos = P.column_infos(df, columns)
    values = [F.when(~F.isnan(v), v) for v in (cells.as_double(col(i.name), i.data_type) for i in infos)]
    labelled = df.where(col(label).isNotNull())
    classes = [r[0] for r in labelled.select(col(label)).distinct().collect()] or [None]
    used = LF.long_form(labelled, values, keys=[col(label).alias("class")], value_name="v").where("v is not null")
    names = [f"n{k}" for k in range(len(classes))]
    held = [F.count_if(F.col("class") == F.lit(c)).alias(n) for c, n in zip(classes, names, strict=True)]
    counts = used.groupBy("pos", "v").agg(*held)
    counts = stored(counts.repartitionByRange("pos", "v").withColumn("share", F.spark_partition_id()))
    earlier = (Window.unboundedPreceding, -1)
    shares = stored(counts.groupBy("pos", "share").agg(F.max("v").alias("last"), *[F.sum(n).alias(n) for n in names]))
    ends = shares.groupBy("pos").agg(F.max("last").alias("last"), F.array(*[F.sum(n) for n in names]).alias("counts")).collect()
    before = Window.partitionBy("pos").orderBy("share").rowsBetween(*earlier)
    shares = shares.select("pos", "share", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"before_{n}") for n in names])
    within = Window.partitionBy("pos", "share").orderBy("v")
    upto = [F.sum(n).over(within).alias(f"upto_{n}") for n in names]
    found = counts.select("pos", "share", "v", *upto).join(shares, ["pos", "share"])
    total = F.array(*[F.col(f"upto_{n}") + F.col(f"before_{n}") for n in names])
    return stored_by(found.select("pos", "v", total.alias("upto")), "pos"), ends


def _spread(counts: Column, classes: int) -> Column:
    """Entropy of an array of counts times its sum."""
    total = reduce(Column.__add__, [counts[k] for k in range(classes)])
    return -reduce(Column.__add__, [F.when(counts[k] > 0, counts[k] * F.log2(counts[k] / total)).otherwise(0.0) for k in range(classes)])


def _cuts(rows: DataFrame, bins: Mapping[int, Bin]) -> DataFrame:
    """``(bin, v, upto, mean)``: each value that can end the lower part of a numbered bin, and
    the mean entropy of both parts. Other columns than those of ``bins`` aren't read."""
    numbered = [(i, b.pos, b.after, b.upto, list(b.before), list(b.counts)) for i, b in bins.items()]
    schema = "bin int, _pos int, after double, last double, before array<long>, counts array<long>"
    found = F.broadcast(rows.sparkSession.createDataFrame(numbered, schema))
    inside = (F.col("after").isNull() | (F.col("v") > F.col("after"))) & (F.col("v") < F.col("last"))
    rows = rows.where(F.col("pos").isin(sorted({b.pos for b in bins.values()})))
    cut = rows.join(found, (F.col("pos") == F.col("_pos")) & inside)
    cut = cut.withColumn("left", F.zip_with("upto", "before", lambda a, b: a - b))
    cut = cut.withColumn("right", F.zip_with("counts", "left", lambda a, b: a - b))
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    classes = len(numbered[0][-1])
    return cut.select("bin", "v", "upto", ((_spread(F.col("left"), classes) + _spread(F.col("right"), classes)) / size).alias("mean"))


def best_cuts(rows: DataFrame, bins: Mapping[int, Bin], least: Mapping[int, float]) -> dict[int, tuple[float, tuple[int, ...]]]:
    """For each bin, the value that ends the lower part of its best cut, and the rows of each
    class up to there. ``least`` has the mean entropy that its best cut leaves."""
    if not bins:
        return {}
    known = F.broadcast(rows.sparkSession.createDataFrame([(i, least[i]) for i in bins], "bin int, least double"))
    good = _cuts(rows, bins).join(known, "bin").where(F.col("mean") <= F.col("least") + TIE)
    return {r.bin: (r.cut.v, tuple(r.cut.upto)) for r in good.groupBy("bin").agg(F.min(F.struct("v", "upto")).alias("cut")).collect()}


def feature_bins(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """``(column_name, bin, min_value, max_value, row_count)``: numeric or boolean columns cut
    where classes change, as long as a cut is worth its description (minimum description
    length). Rows count if they have a label and a value that is neither null nor NaN;
    columns without such rows have no bin. The label's classes, few as they are, and the bins
    come to the driver.
    """
    rows, ends = running_counts(df, label, columns)
    open_ = [Bin(r.pos, None, r.last, (0,) * len(r.counts), tuple(r.counts)) for r in ends]
    done: list[tuple[int, float, float, int]] = []
    while open_:
        bins, parts = dict(enumerate(open_)), []
        seen = _cuts(rows, bins).groupBy("bin").agg(F.min("v").alias("first"), F.min("mean").alias("least"))
        seen = {r.bin: r for r in seen.collect()}
        least = {i: r.least for i, r in seen.items() if may_be_worth_cutting(bins[i].counts, r.least)}
        cuts = best_cuts(rows, {i: bins[i] for i in least}, least)
        for i, b in bins.items():
            value, upto = cuts.get(i, (None, ()))
            left = tuple(x - y for x, y in zip(upto, b.before, strict=False))
            right = tuple(x - y for x, y in zip(b.counts, left, strict=False))
            if value is not None and worth_cutting(b.counts, left, right):
                parts += [Bin(b.pos, b.after, value, b.before, left), Bin(b.pos, value, b.upto, upto, right)]
            else:
                done.append((b.pos, seen[i].first if i in seen else b.upto, b.upto, sum(b.counts)))
        open_ = parts
    found = [(columns[pos], number, *rest) for _, some in groupby(sorted(done), lambda b: b[0]) for number, (pos, *rest) in enumerate(some)]
    return df.sparkSession.createDataFrame(found, "column_name string, bin int, min_value double, max_value double, row_count long")
