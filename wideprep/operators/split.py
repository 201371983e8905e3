"""Splitting labelled samples into parts that keep the class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideprep.functions.cells import col

#: A class is ordered in so many slices, each by itself, so that no task sorts a whole one.
SLICES = 4096
#: Test and validation each get so many of ``OF`` samples, rounded down.
HELD_OUT, OF = 3, 20


def stratified_split(df: DataFrame, label: str, key: str, seed: int = 7) -> DataFrame:
    """``df``'s rows with a label as ``(key, label, part)``, part being train, validation or test.

    Of each label's different keys, 15 % go to test and as many to validation, rounded down;
    which ones is decided by a hash of the key. So the same keys give the same parts on every
    run, copies of a row share a part, and parts don't depend on other columns. A key with
    several labels counts for the smallest. Rows with a null key are one sample.
    """
    rows = df.where(col(label).isNotNull()).select(col(key).alias("key"), col(label).alias("label"))
    luck = F.xxhash64(F.lit(seed), "key")
    samples = rows.groupBy("key").agg(F.min("label").alias("class"))
    samples = samples.withColumn("luck", luck).withColumn("slice", F.shiftrightunsigned("luck", 52).cast("int"))
    sizes = samples.groupBy("class", "slice").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("class")
    before = F.coalesce(F.sum("n").over(whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("class", "slice", before.alias("before"), F.sum("n").over(whole).alias("all"))
    turn = F.row_number().over(Window.partitionBy("class", "slice").orderBy("luck", "key"))
    placed = samples.withColumn("turn", turn).join(sizes, ["class", "slice"])
    place, share = F.col("before") + F.col("turn"), F.floor(F.col("all") * HELD_OUT / OF)
    part = F.when(place <= share, "test").when(place <= 2 * share, "validation").otherwise("train")
    parts = placed.select(F.col("key").alias("_key"), part.alias("part"))
    found = rows.join(parts, F.col("key").eqNullSafe(F.col("_key")))
    return found.select(F.col("key").alias(key), F.col("label").alias(label), "part")
