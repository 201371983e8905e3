"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideprep.plans.workspace import stored

#: A group is dealt over so many chunks; each is summed in a task of its own.
CHUNKS = 4096


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a unique row number ``name``. Numbers are fixed once written,
    also for equal rows and rows without a key."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


def running_total(df: DataFrame, group: list[str], row: str, value: Column, name: str, by: str | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group.

    The order within a group is arbitrary but fixed by ``row``, a column without
    repeats or nulls; with ``by`` it is fixed by that column, and by ``row`` only among
    equal values of it. ``group`` columns hold no nulls. A group is cut into
    chunks by the hash of ``row``: each chunk is summed by itself, then starts from
    the total of the chunks before it, so a group with most rows still spreads.
    """
    chunk, base, own = (f"_{x}_{uuid.uuid4().hex[:8]}" for x in ("chunk", "base", "own"))
    df = df.withColumn(chunk, F.pmod(F.xxhash64(by or row), F.lit(CHUNKS)).cast("int")).withColumn(own, value.cast("long"))
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*group, chunk).agg(F.sum(own).alias(base))
    totals = totals.withColumn(base, F.coalesce(F.sum(base).over(before), F.lit(0)))
    within = Window.partitionBy(*group, chunk).orderBy(*([by] if by else []), row).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn(name, F.coalesce(F.sum(own).over(within), F.lit(0)))
    return inner.join(totals, [*group, chunk]).withColumn(name, F.col(name) + F.col(base)).drop(chunk, base, own)


#: Most ranges that keys are cut into; a row for each is broadcast.
RANGES = 65_536


def with_following(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the next row by ascending integer ``key``, nulls first.
    The last row gets that of the first; among equal keys the order is open.

    Keys are cut into ranges, each ordered by itself. The first row of a range is
    also sent to the range before it, where it follows the last row.
    """
    part, first, copy, own = (f"_{x}_{uuid.uuid4().hex[:8]}" for x in ("part", "first", "copy", "own"))
    low, high, count = df.agg(F.min(key), F.max(key), F.count("*")).first()
    ranges = min(RANGES, count // 256 + 1)
    width = ((high or 0) - (low or 0)) // ranges + 1
    range_of = F.coalesce(F.floor((F.col(key) - F.lit(low or 0)) / F.lit(width)), F.lit(-1)).cast("int")
    df = df.withColumn(part, range_of).withColumn(own, value)
    starts = df.groupBy(part).agg(F.min(key).alias(first))
    around = Window.orderBy(part)
    previous = F.coalesce(F.lag(part).over(around), F.max(part).over(Window.partitionBy()))
    starts = F.broadcast(starts.select(previous.alias(copy), first))
    places = F.array(F.struct(F.lit(False).alias("copy"), F.col(part).alias("part")))
    copies = F.array(F.struct(F.lit(True).alias("copy"), F.col(copy).alias("part")))
    df = df.join(starts, F.col(key).eqNullSafe(F.col(first)), "left")
    df = df.withColumn(copy, F.explode(F.when(F.col(copy).isNull(), places).otherwise(F.concat(places, copies))))
    order = Window.partitionBy(f"{copy}.part").orderBy(f"{copy}.copy", F.asc_nulls_first(key))
    return df.withColumn(name, F.lead(own).over(order)).where(~F.col(f"{copy}.copy")).drop(part, first, copy, own)
