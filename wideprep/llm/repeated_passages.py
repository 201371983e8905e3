"""Passages that occur more than once in a corpus, found in corpus order.

Texts are read as UTF-8 bytes. A passage of ``LENGTH`` bytes that starts at two places, in
one text or in two, is repeated, and every byte that a repeated passage covers can go.

Prefix-free parsing keeps this in proportion. A rolling hash runs over the texts, and every
passage has a trigger: the place of the least hash among its first ``REACH`` places. The
passages of one trigger follow each other, so a text falls into phrases of passages. Equal
passages have equal bytes around their triggers, which sends them to the same task:

* Phrases that occur twice as a whole are repeated in all their passages. Most repeated
  text, such as copies, is settled by counting phrases.
* Different phrases with the same text from their triggers on (their core) may still share
  passages. There the passages are brought into corpus order: by the suffix of the phrase
  before the trigger (suffix order of the dictionary), then by what follows the core (suffix
  order of the parse). Equal passages are neighbours in it.
* In cores with very many different phrases, such as a license in front of which every text
  differs, passages are counted one by one instead, spread over all tasks.

A null text counts as empty. Texts shorter than ``LENGTH`` have no passage and stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.llm.positions import numbered, stored

LENGTH = 400
#: Bytes that the rolling hash covers.
ROLL = 8
#: A passage's trigger is among so many places; a power of two.
REACH = 256
#: Bytes that all passages of a trigger have in common from there on.
CORE = LENGTH - REACH
#: Passages that are parsed at a time; longer texts are parsed in pieces of so many.
PIECE = 1 << 20
#: A core with more different phrases than this is counted passage by passage.
CROWD = 20_000
#: Phrases brought into order at a time, besides the rest of their last core.
ORDERED = 20_000

SPOTS = "row long, trigger int, first short, last short, core long, phrase long"


def folded(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int, seed: np.ndarray) -> np.ndarray:
    """A hash of the bytes from ``starts`` to ``ends``, at most ``most`` each, at least 8.
    ``words`` holds the eight bytes from every place on as one number."""
    found = seed.astype("u8")
    for step in range(0, most, ROLL):
        found = (found ^ words[np.minimum(starts + step, ends - ROLL)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found.view("i8")


def phrases(pieces: Sequence[bytes]) -> list[np.ndarray]:
    """The phrases of byte strings, as arrays: piece, trigger, first, last, core, phrase.

    A phrase holds the passages that start ``first`` to ``last`` bytes before its trigger;
    ``core`` and ``phrase`` are hashes of what they have in common and of all they cover.
    """
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces) + bytes(ROLL), "u1")
    words = data[:-1].astype("u8") | data[1:].astype("u8") << np.uint64(8)
    words = words[:-2] | words[2:] << np.uint64(16)
    words = words[:-4] | words[4:] << np.uint64(32)

    low = np.uint64(0xFFFFFFFF)
    least = words * np.uint64(0xD1342543DE82EF95)
    least = (least ^ least >> np.uint64(29)) & ~low | np.arange(len(words), dtype="u8")
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2

    counts = np.maximum(sizes - LENGTH + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), counts)
    starts = np.arange(len(piece)) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    triggers = (least[starts] & low).astype("i8")
    new = np.flatnonzero(np.r_[True, (triggers[1:] != triggers[:-1]) | (piece[1:] != piece[:-1])][: len(piece)])
    if not len(new):
        return [np.empty(0, "i8")] * 6
    begin, end, at = starts[new], starts[np.r_[new[1:], len(piece)] - 1], triggers[new]
    first, last = at - end, at - begin
    core = folded(words, at, at + CORE, CORE, np.zeros(len(at)))
    phrase = folded(words, begin, end + LENGTH, LENGTH + REACH, first * REACH + last + 1)
    return [piece[new], at - begins[piece[new]], first, last, core, phrase]


def parsed(texts: DataFrame) -> DataFrame:
    """The phrases of all texts ``(row, text)`` as binary."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, bytes]] = []

        def done() -> pa.RecordBatch:
            rows, offsets = (np.array([w[i] for w in waiting], "i8") for i in (0, 1))
            piece, trigger, first, last, core, phrase = phrases([w[2] for w in waiting])
            piece = piece.astype("i8")
            columns = [rows[piece], (trigger + offsets[piece]).astype("i4"), first.astype("i2"), last.astype("i2"), core, phrase]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "trigger", "first", "last", "core", "phrase"])

        size = 0
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_py()
                for at in range(0, len(data) - LENGTH + 1, PIECE):
                    waiting.append((row.as_py(), at, data[at : at + PIECE + LENGTH - 1]))
                    size += len(waiting[-1][2])
                    if size >= PIECE:
                        yield done()
                        size = 0
        if waiting:
            yield done()

    return texts.select("row", "text").mapInArrow(parse, SPOTS)


def shared_passages(core: np.ndarray, first: np.ndarray, last: np.ndarray, before: Sequence[bytes], after: Sequence[bytes]) -> np.ndarray:
    """Which passages of phrases occur in several of them: a row for each phrase, a column
    for each number of bytes between a passage's start and its trigger.

    ``before`` are the bytes of a phrase up to its trigger, ``after`` those behind its core;
    phrases share passages only within a core.
    """
    n = len(core)
    parse = sorted(range(n), key=lambda i: (core[i], after[i].ljust(REACH, b"\0")))
    tails = np.frombuffer(b"".join(after[i].ljust(REACH, b"\0") for i in parse), "u1").reshape(n, REACH)
    differs = np.c_[tails[1:] != tails[:-1], np.ones(n - 1, bool)]
    common = np.where(core[parse][1:] == core[parse][:-1], differs.argmax(axis=1), -1)
    place = np.empty(n, "i8")
    place[parse] = np.arange(n)

    heads = np.frombuffer(b"".join(b.rjust(REACH, b"\0") for b in before), "u1").reshape(n, REACH)
    suffix = np.zeros(n, "i8")
    found = np.zeros((n, REACH), bool)
    for length in range(int(last.max(initial=-1)) + 1):
        if length:
            # Suffixes of this length in order: by their first byte, then as those one shorter.
            suffix = np.unique(heads[:, REACH - length] * np.int64(n) + suffix, return_inverse=True)[1]
        follows = np.r_[0, np.cumsum(common < REACH - length)][place]
        held = np.flatnonzero((first <= length) & (length <= last))
        _, group, size = np.unique(suffix[held] * n + follows[held], return_inverse=True, return_counts=True)
        found[held, length] = size[group] > 1
    return found


def stretches(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of true cells."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype("i1"), axis=1)
    rows, begin = np.nonzero(edges == 1)
    return rows, begin, np.nonzero(edges == -1)[1] - 1


def in_corpus_order(contexts: DataFrame) -> DataFrame:
    """Repeated passages ``(core, phrase, first, last)`` of phrases that share cores."""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def done(rows: pa.Table) -> pa.RecordBatch:
            core, phrase, first, last = (rows.column(c).to_numpy() for c in ("core", "phrase", "first", "last"))
            found = shared_passages(core, first, last, rows.column("before").to_pylist(), rows.column("after").to_pylist())
            row, begin, end = stretches(found)
            columns = [core[row], phrase[row], begin.astype("i2"), end.astype("i2")]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "phrase", "first", "last"])

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= ORDERED:
                rows = pa.Table.from_batches(waiting)
                core = rows.column("core").to_numpy()
                whole = int(np.searchsorted(core, core[-1]))
                if whole:
                    yield done(rows.slice(0, whole))
                    waiting = rows.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield done(pa.Table.from_batches(waiting))

    together = contexts.repartition("core").sortWithinPartitions("core")
    return together.select("core", "phrase", "first", "last", "before", "after").mapInArrow(order, "core long, phrase long, first short, last short")


def one_by_one(contexts: DataFrame) -> DataFrame:
    """What :func:`in_corpus_order` gives, by counting passages."""
    length = F.col("length")
    start = F.substring("before", F.length("before") - length + 1, length)
    passage = F.sha2(F.concat(start, F.substring("after", F.lit(1), REACH - length)), 256)
    single = contexts.withColumn("length", F.explode(F.sequence(F.col("first").cast("int"), F.col("last").cast("int"))))
    single = single.select("core", "phrase", "length", F.unhex(passage).alias("passage"))
    often = single.groupBy("core", "length", "passage").agg(F.count("*").alias("n")).where("n > 1")
    length = F.col("length").cast("short")
    return single.join(often, ["core", "length", "passage"], "left_semi").select("core", "phrase", length.alias("first"), length.alias("last"))


def contexts_of(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds the bytes ``before`` the trigger and ``after`` the core to phrases, each read
    from the text ``one.row`` that holds it."""
    wanted = phrases.groupBy(F.col("one.row").alias("row")).agg(F.collect_list(F.struct("core", "phrase", "kinds", "one")).alias("held"))

    def cut(held: Column) -> Column:
        trigger, last = held["one"]["trigger"], held["one"]["last"].cast("int")
        return F.struct(
            held["core"].alias("core"),
            held["phrase"].alias("phrase"),
            held["kinds"].alias("kinds"),
            held["one"]["first"].alias("first"),
            held["one"]["last"].alias("last"),
            F.substring("text", trigger - last + 1, last).alias("before"),
            F.substring("text", trigger + CORE + 1, REACH - held["one"]["first"].cast("int")).alias("after"),
        )

    return texts.join(wanted, "row").select(F.explode(F.transform("held", cut)).alias("c")).select("c.*")


def repeated_starts(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(row, starts, ends)`` for texts ``(row, text)``: where repeated passages start, as
    stretches of places, both ends included."""
    spots = stored(parsed(texts))
    one = F.min(F.struct("row", "trigger", "first", "last")).alias("one")
    kinds = stored(spots.groupBy("core", "phrase").agg(F.count("*").alias("n"), one))
    cores = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    contexts = stored(contexts_of(kinds.join(cores, "core"), texts))
    whole = kinds.where("n > 1").select("core", "phrase", "one.first", "one.last")
    parts = in_corpus_order(contexts.where(F.col("kinds") <= crowd)).union(one_by_one(contexts.where(F.col("kinds") > crowd)))
    once = kinds.where("n = 1").select("core", "phrase")
    found = stored(whole.union(parts.join(once, ["core", "phrase"], "left_semi")))
    found = found.select("core", "phrase", F.col("first").alias("low"), F.col("last").alias("high"))
    starts = spots.join(found, ["core", "phrase"]).select("row", (F.col("trigger") - F.col("high")).alias("start"), (F.col("trigger") - F.col("low")).alias("end"))
    return starts.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The maximal runs ``[from, to)`` of bytes that passages starting there cover."""
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], np.maximum.accumulate(ends[order]) + LENGTH
    new = np.r_[True, begin[1:] > end[:-1]]
    return np.c_[begin[new], end[np.r_[new[1:], True]]]


def without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """The runs of bytes that go, and the others joined; nulls for a null text."""
    removed, kept = [], []
    for data, begin, end in zip(text, starts, ends, strict=True):
        runs = None if data is None else covered(begin, end).tolist()
        places = [0, *(x for run in runs or () for x in run), len(data or b"")]
        removed.append(runs)
        kept.append(data and b"".join(data[a:b] for a, b in zip(places[::2], places[1::2], strict=True)))
    return pd.DataFrame({"removed": removed, "kept": kept})


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every document: the runs ``[from, to)`` of
    bytes that repeated passages cover, and the remaining bytes joined."""
    texts = numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")), "row")
    both = texts.join(repeated_starts(texts, crowd), "row", "left")
    remove = F.pandas_udf(without, "removed array<array<int>>, kept binary")
    cut = both.withColumn("cut", remove(F.when(F.col("starts").isNotNull(), F.col("text")), "starts", "ends"))
    return cut.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("cut.removed", F.array().cast("array<array<int>>")).alias("removed"),
        F.coalesce("cut.kept", "text").alias("kept"),
    )
