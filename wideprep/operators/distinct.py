"""Distinct-value statistics of wide tables, approximate and exact.

``approx_distinct_counts`` runs HyperLogLog++ over every column in one
long-form aggregate (HLL buffers are fixed-width, so the aggregate stays
hash-based with map-side combining).

``low_cardinality_values`` finds, exactly, every column with at most ``k``
distinct non-null values and lists those values, without shuffling the values
of high-cardinality columns:

1. One HLL++ pass. While zero registers remain, Spark's HLL++ returns the
   linear-counting estimate ``m * ln(m / V)``, where ``V`` (zero registers) is
   at least ``m - n`` for ``n`` distinct inputs. So a column with ``n <= k``
   distinct values has an estimate of at most ``-m * ln(1 - k / m)``; a larger
   estimate proves more than ``k`` values. Hash collisions only lower the
   estimate, never raise it, so the test never drops a true candidate.
2. An exact ``groupBy(pos, value)`` over the candidate columns only. Their
   values are few, so map-side combining shrinks the shuffle to about
   ``candidates x k x partitions`` rows.

Values are compared as doubles with -0.0 equal to 0.0 and NaN one value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideprep.functions import cells
from wideprep.functions.cells import col
from wideprep.functions import longform as LF
from wideprep.operators import profile as P

# HLL++ relative standard deviation for the candidate screen; 0.01 gives
# 2^14 registers, so the linear-counting bound stays tight up to thousands.
_SCREEN_RSD = 0.01
_SCREEN_REGISTERS = 2**14
# Spark switches from linear counting to the bias-corrected estimate above
# this value for 14-bit precision; beyond it the screen allows for its error.
_SCREEN_LINEAR_LIMIT = 11500


def _hash(c: Column, data_type) -> Column:
    """64-bit hash of a non-null value (null stays null); -0.0 hashes as 0.0
    and every NaN alike."""
    fam = cells.family(data_type)
    v = cells.normalized_double(c) if fam == cells.FRACTIONAL else c
    return F.when(c.isNotNull(), F.xxhash64(v))


def _hash_long_form(df: DataFrame, columns: Sequence[str] | None) -> tuple[list[P.ColumnInfo], DataFrame]:
    infos = P.column_infos(df, columns)
    entries = [_hash(col(i.name), i.data_type) for i in infos]
    return infos, LF.long_form(df, entries, value_name="h")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """One row per column: column_name, non_null (exact) and approx_distinct
    (HLL++ estimate of distinct non-null values, relative error about
    ``rsd``)."""
    infos, long_form = _hash_long_form(df, columns)
    agg = long_form.groupBy("pos").agg(
        F.count("h").alias("non_null"), F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct")
    )
    positions = df.sparkSession.range(len(infos)).select(F.col("id").cast("int").alias("pos"))
    name = F.element_at(F.array(*[F.lit(i.name) for i in infos]), F.col("pos") + 1)
    return positions.join(F.broadcast(agg), "pos", "left").select(
        name.alias("column_name"),
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"),
    )


def _screen_bound(k: int) -> float:
    """Largest HLL++ estimate that a column with at most ``k`` values gets:
    certain while the estimate counts linearly, beyond that ``k`` and ten
    standard errors."""
    m = _SCREEN_REGISTERS
    linear = 1.0 - m * math.log(1.0 - k / m) if k < m else math.inf
    return linear if linear < _SCREEN_LINEAR_LIMIT else k * (1 + 10 * _SCREEN_RSD)


def screen_candidates(df: DataFrame, columns: Sequence[str] | None, k: int) -> list[int]:
    """Positions of the columns that may have at most ``k`` distinct values.
    Every column with at most ``k`` values is among them (see module doc);
    only one row per column reaches the driver."""
    _, long_form = _hash_long_form(df, columns)
    bound = _screen_bound(k)
    est = long_form.groupBy("pos").agg(F.approx_count_distinct("h", _SCREEN_RSD).alias("est"))
    return sorted(r["pos"] for r in est.filter(F.col("est") <= bound).select("pos").collect())


def value_counts(df: DataFrame, columns: Sequence[str], positions: Sequence[int] | None = None) -> DataFrame:
    """``(pos, column_name, value, row_count)`` for the columns at
    ``positions`` (all when None): each distinct non-null value as a double
    (-0.0 as 0.0, NaN one value) and the rows holding it."""
    infos = P.column_infos(df, columns)
    chosen = [infos[p] for p in positions] if positions is not None else infos
    if not chosen:
        return df.sparkSession.createDataFrame([], "pos int, column_name string, value double, row_count bigint")
    values = [cells.as_double(col(i.name), i.data_type) for i in chosen]
    long_form = LF.long_form(df, values, value_name="value").filter(F.col("value").isNotNull())
    counts = long_form.groupBy(F.col("pos").alias("slot"), "value").agg(F.count(F.lit(1)).alias("row_count"))
    pos = F.element_at(F.array(*[F.lit(i.position) for i in chosen]), F.col("slot") + 1)
    name = F.element_at(F.array(*[F.lit(i.name) for i in chosen]), F.col("slot") + 1)
    return counts.select(pos.alias("pos"), name.alias("column_name"), "value", "row_count")


def low_cardinality_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """``(pos, column_name, value, row_count, distinct_count)`` for every
    column with at most ``k`` distinct non-null values (exact)."""
    counts = value_counts(df, columns, screen_candidates(df, columns, k))
    # The screen leaves columns with little more than k values, which bounds the window.
    values = F.count(F.lit(1)).over(Window.partitionBy("pos"))
    return counts.withColumn("distinct_count", values).filter(F.col("distinct_count") <= k)


def distinct_counts_up_to(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """``(pos, column_name, distinct_count)`` for the columns with at most
    ``k`` distinct non-null values."""
    counts = value_counts(df, columns, screen_candidates(df, columns, k))
    found = counts.groupBy("pos", "column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return found.filter(F.col("distinct_count") <= k)


def category_threshold_sweep(df: DataFrame, columns: Sequence[str], thresholds: Sequence[int]) -> DataFrame:
    """One row per threshold k: max_categories, categorical_features (columns
    with at most k distinct values) and encoded_slots (sum of their distinct
    counts minus one each)."""
    top = max(thresholds)
    counts = distinct_counts_up_to(df, columns, top)
    ks = df.sparkSession.createDataFrame([(int(k),) for k in thresholds], "max_categories int")
    joined = ks.join(F.broadcast(counts), F.col("distinct_count") <= F.col("max_categories"), "left")
    return (
        joined.groupBy("max_categories")
        .agg(
            F.count("distinct_count").alias("categorical_features"),
            F.coalesce(F.sum(F.col("distinct_count") - 1), F.lit(0)).cast("long").alias("encoded_slots"),
        )
        .orderBy("max_categories")
    )
