"""Columns that hold the same values as others, without comparing pairs of columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideprep.functions.cells import col

#: What null and NaN count as; other numbers count as themselves.
_NULL, _NAN = np.uint64(0x6E756C6C6E756C6C), np.uint64(0x6E616E6E616E6E61)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def value_codes(values: pa.Array) -> np.ndarray:
    """A 64-bit code for each value: the same for equal numbers of any type. Decimals count
    as the nearest double."""
    known = values.is_valid().to_numpy(zero_copy_only=False)
    if pa.types.is_boolean(values.type) or pa.types.is_integer(values.type):
        codes = _mixed(values.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).view("u8"))
    else:
        numbers = values.cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False) + 0.0
        whole = (np.floor(numbers) == numbers) & (np.abs(numbers) < 2.0**63)
        codes = np.where(whole, _mixed(np.where(whole, numbers, 0).astype("i8").view("u8")), _mixed(~numbers.view("u8")))
        codes = np.where(np.isnan(numbers), _NAN, codes)
    return np.where(known, codes, _NULL)


def column_fingerprints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(pos, fingerprint)`` for numeric and boolean columns: equal for equal columns, and
    otherwise different but for one case in 2 ** 64.

    Every row draws a random number, which is mixed with each of its values; the results
    are joined by exclusive or. So the order of rows doesn't matter, but their places do:
    swapping two values within a column changes its fingerprint.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        luck, found = np.random.default_rng(), np.zeros(len(columns), "u8")
        for batch in batches:
            rows = luck.integers(0, 2**64, batch.num_rows, dtype="u8")
            for i, values in enumerate(batch.columns):
                found[i] ^= np.bitwise_xor.reduce(_mixed(rows + value_codes(values)), initial=np.uint64(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(columns))), pa.array(found.view("i8"))], ["pos", "fingerprint"])

    read = df.select(*[col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    found = read.mapInArrow(add, "pos long, fingerprint long").groupBy("pos").agg(F.bit_xor("fingerprint").alias("fingerprint"))
    places = df.sparkSession.range(len(columns)).select(F.col("id").alias("pos"))
    return places.join(found, "pos", "left").select("pos", F.coalesce("fingerprint", F.lit(0)).alias("fingerprint"))


def equal_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, equal_to)`` for every column that equals an earlier one in all rows, with
    the earliest such column. Null equals only null, NaN only NaN; numbers compare by value,
    whatever their type. In a table without rows all columns are equal."""
    first = F.min("pos").over(Window.partitionBy("fingerprint"))
    name = F.array(*[F.lit(c) for c in columns])
    found = column_fingerprints(df, columns).withColumn("first", first).where("first < pos")
    return found.select(name[F.col("pos").cast("int")].alias("column_name"), name[F.col("first").cast("int")].alias("equal_to"))
