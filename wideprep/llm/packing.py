"""Best-fit packing of tokenised documents into sequences of a fixed length.

The plan is made from the histogram of lengths, not from the documents: counts of
equal lengths go, longest first, into the fullest sequences that still have room.
That takes at most one histogram entry per length to the driver, whatever the
number of documents. Each document then takes the slot planned for its rank among
those of its length.

A null or empty text is the end id alone. Equal rows are packed each for itself.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideprep.llm.positions import numbered, running_total
from wideprep.llm.tokens import WORD_BPE, piece_ids, tokenizer_path

SEQUENCE_TOKENS = 2048


class Slots(NamedTuple):
    """``count`` pieces of ``length``, from rank ``rank`` on, go to the sequences from
    ``sequence`` on, one each, at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Best fit, longest first, over how many pieces there are of each length."""
    plan: list[Slots] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, how many)
    rooms: list[int] = []  # the keys of runs in order
    opened = 0

    def add(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} is not between 1 and {capacity}")
        rank, total = 0, histogram[length]
        while rank < total:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                more = -(-(total - rank) // (capacity // length))
                add(capacity, opened, more)
                opened += more
                continue
            room = rooms[at]
            first, free = runs[room].pop()
            if not runs[room]:
                del runs[room]
                rooms.pop(at)
            count = min(free, total - rank)
            plan.append(Slots(length, rank, count, first, capacity - room))
            add(room, first + count, free - count)
            add(room - length, first, count)
            rank += count
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a unique ``row`` and a
    ``length`` from 1 to ``capacity``. Offsets in a sequence leave no gap."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(plan_slots(counts, capacity) or np.empty((0, 5)), dtype="i8")
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = (plan[:, 0] << 48) | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        place = (length.to_numpy("i8") << 48) | rank.to_numpy("i8")
        found = plan[np.searchsorted(starts, place, "right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + rank.to_numpy() - found[:, 1], "offset": found[:, 4]})

    ranked = running_total(pieces, ["length"], "row", F.lit(1), "_rank")
    ranked = ranked.withColumn("_slot", slot("length", "_rank"))
    return ranked.select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def token_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, name: str = WORD_BPE, folder: str | None = None
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the token ids of each text and
    ``end_id``, cut every ``capacity`` ids. The checksum is over the ids as
    little-endian unsigned 32-bit integers."""
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    # Arrow, not pandas, which turns whole numbers beside a null into floats.
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_ids(tokenizer_path(name, folder))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = cache.text_ids(text or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append({"doc_id": doc_id, "piece": at // step, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)})
            numbers = [(c, pa.int64()) for c in ("start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field("doc_id"), ("piece", pa.int32()), *numbers]))

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def packed_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    pieces = numbered(token_pieces(docs, capacity, folder=folder), "row")
    return pack(pieces, capacity).drop("row")
