"""Token ids in a wavelet matrix per shard: one compressed file answers lookups.

A wavelet matrix stores a sequence of integers as one plane of bits per binary
digit, each plane sorted by the digits before it. Counting set bits then reads any
token, counts a token up to a position, or finds its n-th occurrence, without
unpacking the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideprep.llm.tokens import WORD_BPE, piece_ids, tokenizer_path
from wideprep.plans.workspace import run_path

#: Set bits are counted up to every block of so many bytes of a plane.
BLOCK = 64
#: A shard is closed after the document that brings it to so many tokens.
SHARD_TOKENS = 1 << 21
#: Pieces whose ids a worker keeps; writing shards has the memory for many.
KEPT_PIECES = 1_400_000


class WaveletMatrix:
    """A sequence of ``size`` integers below 2 ** ``digits``."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.size, self.zeros, self.planes, self.ranks = size, zeros, planes, ranks
        self.digits = len(zeros)

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(values.max(initial=0)).bit_length())
        values = values.astype("u2" if digits <= 16 else "u4")
        width = -(-len(values) // (8 * BLOCK)) * BLOCK
        planes, zeros = np.zeros((digits, width), "u1"), np.zeros(digits, "<i8")
        for level in range(digits):
            ones = (values & (1 << (digits - 1 - level))) != 0
            packed = np.packbits(ones)
            planes[level, : len(packed)] = packed
            low = values[~ones]
            zeros[level] = len(low)
            values = np.concatenate((low, values[ones]))
        sums = np.bitwise_count(planes).reshape(digits, -1, BLOCK).sum(axis=2, dtype="i8")
        return cls(len(values), zeros, planes, (np.cumsum(sums, axis=1) - sums).astype("<u4"))

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.digits, self.planes.shape[1]], "<i8")
        return b"".join(x.tobytes() for x in (head, self.zeros, self.ranks, self.planes))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, digits, width = (int(x) for x in np.frombuffer(data, "<i8", 3))
        blocks, at = width // BLOCK, 24 + 8 * digits
        ranks = np.frombuffer(data, "<u4", digits * blocks, at).reshape(digits, blocks)
        planes = np.frombuffer(data, "u1", digits * width, at + ranks.nbytes).reshape(digits, width)
        return cls(size, np.frombuffer(data, "<i8", digits, 24), planes, ranks)

    def ones_before(self, level: int, position: int) -> int:
        """Set bits of a plane before ``position``."""
        byte, bit = divmod(position, 8)
        block = byte // BLOCK
        if block == self.ranks.shape[1]:
            return self.size - int(self.zeros[level])
        row = self.planes[level]
        found = int(self.ranks[level, block]) + int(np.bitwise_count(row[block * BLOCK : byte]).sum())
        return found + (int(row[byte]) >> (8 - bit)).bit_count()

    def access(self, position: int) -> int:
        """The value at ``position``."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level in range(self.digits):
            one = int(self.planes[level, position // 8]) >> (7 - position % 8) & 1
            ones = self.ones_before(level, position)
            position = int(self.zeros[level]) + ones if one else position - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the values equal to ``value`` before ``end`` lie after the last plane."""
        first = 0
        for level in range(self.digits):
            a, b = self.ones_before(level, first), self.ones_before(level, end)
            if value >> (self.digits - 1 - level) & 1:
                first, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end``, or at all."""
        if value >> self.digits or value < 0:
            return 0
        first, last = self._range(value, self.size if end is None else end)
        return last - first

    def locate(self, value: int, n: int) -> int:
        """The position of the ``n``-th occurrence of ``value``, counted from 0."""
        if not 0 <= n < self.count(value):
            raise IndexError(n)
        position = self._range(value, self.size)[0] + n
        for level in reversed(range(self.digits)):
            one = value >> (self.digits - 1 - level) & 1
            wanted = position - int(self.zeros[level]) if one else position
            low, high = 0, self.size - 1
            while low < high:
                middle = (low + high) // 2
                ones = self.ones_before(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            position = low
        return position

    def values(self) -> np.ndarray:
        """The whole sequence."""
        found = np.zeros(self.size, "u2" if self.digits <= 16 else "u4")
        for level in reversed(range(self.digits)):
            ones = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            above, zeros = np.empty_like(found), int(self.zeros[level])
            above[~ones] = found[:zeros]
            above[ones] = found[zeros:] | found.dtype.type(1 << (self.digits - 1 - level))
            found = above
        return found


SHARD = "part int, shard int, n_tokens long, doc_ids array<{key}>, lengths array<long>, matrix binary"


def write_shards(
    docs: DataFrame, path: str, end_id: int = 1, name: str = WORD_BPE, folder: str | None = None, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Write the token ids of each text and ``end_id``, documents in ascending doc_id
    order (null first), as Parquet with one row per shard.

    Shards follow each other by ``part``, then ``shard``. A null text is the end id
    alone; documents with the same doc_id stand side by side.
    """
    end = np.array([end_id], "<u4").tobytes()

    # Arrow, not pandas, which turns whole numbers beside a null into floats.
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_ids(tokenizer_path(name, folder), KEPT_PIECES)
        shard, doc_ids, found, size = 0, [], [], 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(found), "<u4")).to_bytes()
            row = {"part": part, "shard": shard, "n_tokens": size, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in found], "matrix": matrix}
            types = {"part": pa.int32(), "shard": pa.int32(), "n_tokens": pa.int64(), "doc_ids": pa.list_(key_type), "lengths": pa.list_(pa.int64()), "matrix": pa.binary()}
            return pa.RecordBatch.from_pylist([row], pa.schema(types))

        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            for part, doc_id, text in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "text")), strict=True):
                found.append(cache.text_ids(text or "") + end)
                doc_ids.append(doc_id)
                size += len(found[-1]) // 4
                if size >= shard_tokens:
                    yield closed()
                    shard, doc_ids, found, size = shard + 1, [], [], 0
        if found:
            yield closed()

    key = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(encode, SHARD.format(key=key)).write.option("compression", "zstd").parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in shards read back:
    the ids before it in all shards, its own, and their checksum as little-endian
    unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, shard, matrix = (batch[c][i].as_py() for c in ("part", "shard", "matrix"))
                ids = WaveletMatrix.from_bytes(matrix).values().astype("<u4")
                doc_ids, lengths = batch["doc_ids"][i].values, batch["lengths"][i].values.to_numpy()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                place = (pa.array([x] * len(lengths), pa.int32()) for x in (part, shard))
                numbers = (pa.array(x, pa.int64()) for x in (starts, lengths, sums))
                yield pa.RecordBatch.from_arrays([*place, doc_ids, *numbers], ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    key = shards.schema["doc_ids"].dataType.elementType.simpleString()
    found = shards.mapInArrow(decode, f"part int, shard int, doc_id {key}, start long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_part"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("before_shard")).join(parts, "part")
    start = F.col("start") + F.col("before_part") + F.col("before_shard")
    return found.join(places, ["part", "shard"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all documents to shards in the shared folder and read them back."""
    path = run_path(docs.sparkSession, "token_shards")
    write_shards(docs, path, folder=folder)
    return read_documents(docs.sparkSession.read.parquet(path))
