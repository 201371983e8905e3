"""Mixing sources to target weights: fixed-length blocks drawn by index.

The words of each source form one long stream, cut into blocks of equal length.
Every output shard draws how many blocks it takes from each source, the draws of a
source are numbered through, and each number is sent through a pseudorandom
permutation of the source's block numbers. So a source is read through once, in
random order, before any of its blocks comes a second time. Joining the drawn
numbers with the blocks gives the mix.

Null sources are a source of their own; null and wordless texts add no block and
are taken 0 times. Equal rows are rows like any others. The order in a stream follows from
what the documents hold, so the mix doesn't depend on how their table is cut into files.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideprep.llm.positions import numbered, running_total, stored
from wideprep.llm.texts import WORD, word_count

WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192


class Source(NamedTuple):
    number: int
    source: str | None
    source_size: int
    target: float


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, no share above ``most`` times its size: what is
    above goes to the others by weight, until nobody is above."""
    shares = [0.0] * len(sizes)
    left, open_ = total, [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            shares[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return shares


def source_targets(docs: DataFrame, share: float, most: float, weights: Sequence[float] = WEIGHTS) -> list[Source]:
    """Size and target of each source, sources in code point order, null last, with
    ``weights`` repeating. One row per source comes to the driver."""
    found = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.size for r in found]
    shares = share_out(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), most)
    return [Source(i, r.source, r.size, t) for i, (r, t) in enumerate(zip(found, shares, strict=True))]


def scrambled(x: np.ndarray) -> np.ndarray:
    """A fixed pseudorandom 64-bit value for each 64-bit value (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """For each key, a pseudorandom permutation of 0 to ``count`` - 1 at ``index``.

    A Feistel network permutes the next power of four; numbers outside the range
    go through it again until they fall inside.
    """
    half = np.array([max(1, (int(c - 1).bit_length() + 1) // 2) for c in np.unique(count)], "u8")
    half = half[np.searchsorted(np.unique(count), count)]
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype("u8"), np.arange(len(index))
    while len(todo):
        h, m, x = half[todo], low[todo], out[todo]
        left, right = x >> h, x & m
        for step in range(4):
            mixed = scrambled(scrambled(key[todo] + np.uint64(step)) ^ right) & m
            left, right = right, left ^ mixed
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= count[todo].astype("u8")]
    return out.astype("i8")


def drawn_blocks(
    spark: SparkSession, sources: list[Source], block_words: int, shard_blocks: int, most: float, seed: int
) -> DataFrame:
    """The mix as ``(shard, number, draw, block)``: block ``block`` of source
    ``number``, its ``draw``-th draw.

    A shard draws its counts from a multinomial: the whole part of each expected
    count is certain, the rest is drawn. Draws beyond ``most`` times a source's
    blocks are left out.
    """
    targets = np.array([s.target for s in sources]) / block_words
    blocks = np.array([-(-s.source_size // block_words) for s in sources])
    total = max(0, round(float(targets.sum()))) if sources else 0

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(i) for batch in batches for i in batch["id"]):
            slots = min(shard_blocks, total - shard * shard_blocks)
            expected = slots * targets / targets.sum()
            certain = np.floor(expected)
            rest = expected - certain
            drawn = np.random.default_rng([seed, shard]).multinomial(round(rest.sum()), rest / max(rest.sum(), 1e-300))
            yield pd.DataFrame({"shard": shard, "number": np.arange(len(targets)), "n": (certain + drawn).astype("i8")})

    shards = spark.range(math.ceil(total / shard_blocks)).mapInPandas(counts, "shard long, number int, n long")
    shards = running_total(stored(shards.where("n > 0")), ["number"], "shard", F.col("n"), "first")
    draws = shards.select("shard", "number", F.explode(F.sequence("first", F.expr("first + n - 1"))).alias("draw"))

    @F.pandas_udf("long")
    def block(number: pd.Series, draw: pd.Series) -> pd.Series:
        source, index = number.to_numpy(), draw.to_numpy()
        count = blocks[source]
        key = scrambled((np.uint64(seed) << np.uint64(40)) + source.astype("u8")) + (index // count).astype("u8")
        return pd.Series(permuted(index % count, count, scrambled(key)))

    limits = F.array(*[F.lit(int(most * b)) for b in blocks]) if sources else F.array(F.lit(0))
    return draws.where(F.col("draw") < limits[F.col("number")]).withColumn("block", block("number", "draw"))


class Mix(NamedTuple):
    """``documents``: row, the caller's columns, size, number, first_word (the place in
    the source's stream). ``cuts``: the same with first, last (words of the document
    in one block) and times. ``draws``: see :func:`drawn_blocks`. ``sources``: the targets."""

    documents: DataFrame
    cuts: DataFrame
    draws: DataFrame
    sources: DataFrame


def mix(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights: Sequence[float] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 7,
) -> Mix:
    """Mix documents with the columns ``row`` (unique), ``content`` (what the order of the
    documents depends on), ``source`` and ``size`` (words).

    ``share`` is the size of the mix in parts of all words, ``most`` how often a
    word may come at most. The same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    found = source_targets(docs, share, most, weights)
    sources = spark.createDataFrame(found, "number int, source string, source_size long, target double")
    named = docs.join(sources.select("number", F.col("source").alias("_s")), F.col("source").eqNullSafe(F.col("_s")))
    placed = running_total(named.drop("_s"), ["number"], "row", F.col("size"), "first_word", "content").drop("content")
    draws = drawn_blocks(spark, found, block_words, shard_blocks, most, seed)
    times = draws.groupBy("number", "block").agg(F.count("*").alias("times"))
    end = F.col("first_word") + F.col("size")
    length = F.lit(block_words)
    spans = F.sequence(F.floor(F.col("first_word") / length), F.floor((end - 1) / length))
    cuts = (
        placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, spans)))
        .join(times, ["number", "block"], "left")
        .withColumn("first", F.greatest(F.col("block") * length, "first_word") - F.col("first_word"))
        .withColumn("last", F.least((F.col("block") + 1) * length, end) - F.col("first_word"))
        .withColumn("times", F.coalesce("times", F.lit(0)))
    )
    return Mix(placed, cuts, draws, sources)


def taken_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for documents with the columns
    doc_id, source and text: how many of its words the mix takes, repeats counted."""
    content = F.xxhash64("doc_id", "source", "text").alias("content")
    sized = numbered(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), content), "row")
    found = mix(sized)
    taken = F.coalesce(F.sum((F.col("last") - F.col("first")) * F.col("times")), F.lit(0)).cast("long")
    rows = found.cuts.groupBy("row", "doc_id", "number", "size").agg(taken.alias("taken"))
    return rows.join(found.sources, "number").select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents with the columns of ``docs`` (doc_id, text, source, n_chars
    among them): one row for each time that words of a document are taken.

    A text taken whole stays as it is. Of others, each run of taken words keeps its
    own spacing, and runs are joined by a line feed. Wordless texts go.
    """
    kept = numbered(docs, "_row")
    content = F.xxhash64("doc_id", "source", "text").alias("content")
    sized = kept.select(F.col("_row").alias("row"), "source", word_count(F.col("text")).alias("size"), content)
    cuts = mix(stored(sized), **settings).cuts.where("times > 0")
    runs = cuts.groupBy("row", "size").agg(F.sort_array(F.collect_list(F.struct("first", "last", "times"))).alias("runs"))
    passes = F.sequence(F.lit(1), F.array_max("runs.times").cast("int"))
    runs = runs.select(F.col("row").alias("_row"), F.col("size").alias("_size"), F.col("runs").alias("_runs"), F.explode(passes).alias("_pass"))

    @F.pandas_udf("string")
    def text_taken(text: pd.Series, size: pd.Series, runs: pd.Series, turn: pd.Series) -> pd.Series:
        return pd.Series([cut_text(*x) for x in zip(text, size, runs, turn, strict=True)], dtype=object)

    taken = kept.join(runs, "_row").withColumn("text", text_taken("text", "_size", "_runs", "_pass"))
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_text(text: str, size: int, runs: Sequence[dict], turn: int) -> str:
    """The words of ``text`` in those runs that are taken ``turn`` times or more."""
    joined: list[list[int]] = []
    for run in runs:
        if run["times"] >= turn:
            if joined and joined[-1][1] == run["first"]:
                joined[-1][1] = run["last"]
            else:
                joined.append([run["first"], run["last"]])
    if joined == [[0, size]]:
        return text
    places = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[places[a][0] : places[b - 1][1]] for a, b in joined)
