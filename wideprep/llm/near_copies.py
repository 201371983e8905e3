"""Near-duplicate documents by order MinHash, verified by banded alignment.

The units are windows of five words, each labelled with how often it occurred
before in its text. A sketch takes the two smallest labelled windows under one hash
and keeps them in text order, so two texts share it only if they have the same
passages in the same order. Texts that share three sketches in a row are candidates, and
every text is in forty groups of such. A banded alignment then measures what they have in
common.

Copies count once: everything up to the classes works on different texts. Candidates
are compared in blocks of bounded size. First each text meets one block of its largest
group, with the group's most typical members in every block; this links most. Then
texts meet the blocks of other classes that they still share groups with, so that no
two candidates of different classes are left uncompared.

A null text counts as empty. Texts under five words are one window each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideprep.llm.graph import components
from wideprep.llm.linking import mixed, own_parts, several_classes
from wideprep.llm.mixing import scrambled
from wideprep.llm.positions import stored
from wideprep.llm.texts import content_key
from wideprep.plans.workspace import bucketed

WINDOW = 5
SIMILARITY = 0.8
#: Sketches that a group has in common, and how many groups a text is in: two texts just
#: similar enough miss all groups in about 1 of 200,000 cases, and few unlike ones meet.
JOINED, GROUPS = 3, 40
#: Words sketched at a time, to bound a task's memory.
BATCH_WORDS = 1 << 18
#: Texts that are compared in one place, and their windows, on average at most.
BLOCK_TEXTS, BLOCK_WINDOWS = 512, 100_000
#: Members of a large group that are compared with all others, and their windows at most.
TYPICAL, TYPICAL_WINDOWS = 32, 2000
#: Windows that are told apart when counting what all pairs in a place have in common.
COLUMNS = 8192


def sketches(texts: Sequence[list[str]], count: int, seed: int = 0) -> np.ndarray:
    """For each list of words, a row of ``count`` sketches under hashes from ``seed`` on."""
    lengths = np.array([max(len(t), WINDOW) for t in texts])
    words = np.array([w for t in texts for w in t + [""] * (WINDOW - len(t))], dtype=object)
    hashed = scrambled(pd.util.hash_array(words, categorize=False))
    joined = np.zeros(len(hashed) - WINDOW + 1, "u8")
    for i in range(WINDOW):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(joined)]
    windows = lengths - WINDOW + 1
    starts = np.cumsum(windows) - windows
    text = np.repeat(np.arange(len(texts)), windows)
    joined = joined[np.arange(len(text)) + text * (WINDOW - 1)]

    own = scrambled(joined + scrambled(text.astype("u8")))
    order = np.argsort(own, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(own[order]) != 0])
    earlier = np.empty(len(own), "u8")
    earlier[order] = np.arange(len(own)) - np.repeat(first, np.diff(np.r_[first, len(own)]))
    labelled = scrambled(joined + earlier * np.uint64(0xD1342543DE82EF95))

    low, last = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFFFFFFFFFF)
    places = np.arange(len(own), dtype="u8")
    found = np.empty((len(texts), count), "u8")
    for k in range(count):
        value = (labelled * (scrambled(np.uint64([seed + k])) | np.uint64(1))) & ~low | places
        one = np.minimum.reduceat(value, starts) & low
        value[one] = last
        two = np.minimum.reduceat(value, starts)
        two = np.where(two == last, one, two & low)
        before, after = np.minimum(one, two), np.maximum(one, two)
        found[:, k] = scrambled(scrambled(labelled[before] + np.uint64(k)) ^ labelled[after])
    return found.view("i8")


def joined_sketches(texts: Sequence[list[str]], each: int, count: int) -> np.ndarray:
    """``count`` sketches a text, each made of ``each`` others."""
    found = sketches(texts, each * count).view("u8").reshape(len(texts), count, each)
    joined = np.zeros((len(texts), count), "u8")
    for i in range(each):
        joined = scrambled(joined + found[:, :, i])
    return joined.view("i8")


def common_in_order(a: Sequence[Hashable], b: Sequence[Hashable], band: int) -> int:
    """Length of the longest common subsequence whose pairs lie at most ``band`` apart.

    A column of the alignment is an integer of ``2 * band + 1`` bits; a zero marks a
    row where the count rises. Each step moves the band down by one row.
    """
    places: dict[Hashable, list[int]] = defaultdict(list)
    for i, x in enumerate(a):
        places[x].append(i)
    full = (1 << (2 * band + 1)) - 1
    column, done = full, 0
    for j, x in enumerate(b):
        top = j - band
        match = 0
        for i in places.get(x, ()):
            if 0 <= i - top <= 2 * band:
                match |= 1 << (i - top)
        if match:
            used = column & match
            column = ((column + used) | (column & ~match)) & full
        done += ~column & 1
        column = column >> 1 | 1 << (2 * band)
    return done + (~column & full).bit_count()


def similarity(a: Sequence[Hashable], b: Sequence[Hashable], least: float) -> float:
    """Windows in common and in order, as a share of all; 0 if below ``least``.

    The texts can differ in so many windows only, which bounds the band.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    band = int(total * (1 - least) / (1 + least)) + 1
    same = start + end + common_in_order(a[start : len(a) - end], b[start : len(b) - end], band)
    found = same / (total - same)
    return found if found >= least else 0.0


def windows(text: str | None) -> list[tuple[str, ...]]:
    """The five-word windows of a text; a shorter text is one window."""
    words = (text or "").split()
    return list(zip(*(words[i:] for i in range(WINDOW)), strict=False)) or [tuple(words)]


def sketched(texts: DataFrame, each: int = JOINED, count: int = GROUPS) -> DataFrame:
    """Adds ``sketches`` to rows with a ``text``."""

    @F.pandas_udf("array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for text in batch:
                waiting.append(text.split())
                size += len(waiting[-1])
                if size > BATCH_WORDS:
                    found += list(joined_sketches(waiting, each, count))
                    waiting, size = [], 0
            if waiting:
                found += list(joined_sketches(waiting, each, count))
            yield pd.Series(found, dtype=object)

    return texts.withColumn("sketches", sketch("text"))


def n_windows(text: Column) -> Column:
    """How many windows ``windows`` gives for a text, at most one off at either end."""
    return F.greatest(F.size(F.split(text, r"\s+")) - WINDOW + 1, F.lit(1))


def word_windows(text: Column) -> Column:
    """Hashes of the five-word windows of a text; a shorter text is one window."""

    def hashed(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(1)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, WINDOW))))

    return F.transform(F.array(F.split(text, r"\s+")), hashed)[0]


def dealt(homes: DataFrame) -> DataFrame:
    """Adds ``blocks`` and ``block`` to rows ``(node, home, size)``: nodes with the same home
    are dealt by hash over as many blocks as keep each of bounded size."""
    needed = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_WINDOWS)
    blocks = homes.groupBy("home").agg(F.ceil(needed).alias("blocks"))
    return homes.join(blocks, "home").withColumn("block", block("home", F.pmod(F.xxhash64("node"), F.col("blocks"))))


def block(home: str, part: Column) -> Column:
    return F.xxhash64(home, part.cast("long"))


def first_places(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(place, node, label)``: where texts are compared first, from rows ``(node, sketch, n)``
    of groups with ``n`` members.

    Every text goes to one block of its largest group. The most typical members, in company
    with most others, go to all blocks of theirs, so that these don't stay apart.
    """
    homes = rows.groupBy("node").agg(F.max(F.struct("n", "sketch"))["sketch"].alias("home"), F.sum("n").alias("typical"))
    placed = stored(dealt(homes.join(sizes, "node")))
    order = Window.partitionBy("home").orderBy(F.desc("typical"), "node")
    several = placed.where((F.col("blocks") > 1) & (F.col("size") <= TYPICAL_WINDOWS))
    typical = several.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TYPICAL)
    typical = typical.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    places = placed.select(F.col("block").alias("place"), "node").union(typical.select(block("home", F.col("part")), "node"))
    return places.distinct().withColumn("label", F.col("node"))


def last_places(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(place, node, label)``: where texts meet all those of other classes that they share a
    group with, from rows ``(node, sketch, label, n)`` of groups with several classes.

    A place is a pair of blocks. The home of a text is its class, or its largest group if it
    is in no class yet. All texts at home in a group meet there, whatever other groups they
    share; only blocks of different homes are looked up group by group.
    """
    nodes = rows.groupBy("node", "label").agg(F.max(F.struct("n", "sketch"))["sketch"].alias("group"))
    classes = nodes.groupBy("label").agg((F.count("*") > 1).alias("linked"))
    homes = nodes.join(classes, "label").withColumn("home", F.when(F.col("linked"), F.xxhash64("label")).otherwise(F.col("group")))
    homes = stored(dealt(homes.select("node", "label", "linked", "home").join(sizes, "node")))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    inside = homes.where("not linked").withColumn("part", parts).select("node", "label", "block", block("home", F.col("part")).alias("other"))

    rows = rows.select("node", "sketch").join(homes.select("node", "label", "home", "block"), "node")
    met = rows.select("sketch", F.col("home").alias("_home"), F.col("block").alias("other")).distinct()
    across = rows.join(met, "sketch").where("home != _home").select("node", "label", "block", "other")
    place = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    return inside.union(across).select(place.alias("place"), "node", "label").distinct()


class ComparedTexts:
    """Texts that are compared with each other."""

    def __init__(self, least: float):
        self.least = least
        self.numbers: dict[tuple, int] = {}
        self.nodes: list[int] = []
        self.labels: list[int] = []
        self.texts: list[list[int]] = []
        #: The windows of each text with repeats numbered anew, so that none occurs twice.
        self.parts: list[list[int]] = []

    def add(self, node: int, label: int, text: str) -> None:
        found = [self.numbers.setdefault(w, len(self.numbers)) for w in windows(text)]
        parts = found
        if len(set(found)) < len(found):
            seen: Counter = Counter()
            parts = []
            for x in found:
                parts.append(self.numbers.setdefault((x, seen[x]), len(self.numbers)) if seen[x] else x)
                seen[x] += 1
        self.nodes.append(node)
        self.labels.append(label)
        self.texts.append(found)
        self.parts.append(parts)

    def most_in_common(self) -> np.ndarray:
        """For all pairs, no less than the windows they have in common in any order. Where many
        windows are shared, some are counted as if they were the same."""
        parts = np.array([x for p in self.parts for x in p], dtype="i8")
        text = np.repeat(np.arange(len(self.parts)), [len(p) for p in self.parts])
        shared = np.bincount(parts) > 1
        columns = min(int(shared.sum()), COLUMNS)
        if not columns:
            return np.zeros((len(self.parts),) * 2)
        column = (np.cumsum(shared) - 1) % columns
        cell = (text * columns + column[parts])[shared[parts]]
        held = np.bincount(cell, minlength=len(self.parts) * columns).astype("f4").reshape(-1, columns)
        return held @ held.T

    def links(self) -> Iterator[tuple[int, int]]:
        """Alike pairs of nodes, as many as it takes to connect the labels of all alike ones."""
        if len(set(self.labels)) < 2:
            return
        sizes, labels = np.array([len(t) for t in self.texts]), np.array(self.labels)
        near = self.most_in_common() * (1 + self.least) >= self.least * (sizes[:, None] + sizes) - 1e-3
        joined = {x: x for x in self.labels}

        def top(x: int) -> int:
            while joined[x] != x:
                joined[x] = x = joined[joined[x]]
            return x

        for i, j in np.argwhere(np.triu(near & (labels[:, None] != labels), 1)).tolist():
            a, b = top(self.labels[i]), top(self.labels[j])
            if a != b and similarity(self.texts[i], self.texts[j], self.least):
                joined[a] = b
                yield self.nodes[i], self.nodes[j]


def with_texts(rows: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds ``text`` to rows with a ``node``. ``nodes`` has the address of each text and
    ``texts`` lies dealt by it, so only ``rows`` are moved."""
    return rows.join(nodes.select("node", "content"), "node").join(texts.select("content", "text"), "content").drop("content")


def alike(rows: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` that connect all alike texts of different labels within each place,
    from rows ``(place, node, label, text)``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held = None, ComparedTexts(least)
        for batch in batches:
            found: list[tuple[int, int]] = []
            for here, node, label, text in zip(*(batch[c] for c in ("place", "node", "label", "text")), strict=True):
                if here != place:
                    found += held.links()
                    place, held = here, ComparedTexts(least)
                held.add(node, label, text)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="i8")
        yield pd.DataFrame(list(held.links()), columns=["a", "b"], dtype="i8")

    rows = rows.select("place", "node", "label", "text")
    return rows.repartition("place").sortWithinPartitions("place").mapInPandas(compare, "a long, b long")


def near_copy_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row: documents linked by copies or near
    copies share the smallest ``doc_id`` among them as ``class_id``. ``n_links`` counts the
    near copies with another text that this text was found linked with."""
    keyed = docs.select("doc_id", "text", content_key(F.col("text")).alias("content"))
    once = keyed.groupBy("content").agg(F.coalesce(F.first("text"), F.lit("")).alias("text"))
    once = sketched(once).withColumn("size", n_windows(F.col("text"))).withColumn("node", F.monotonically_increasing_id())
    with bucketed(once, "content") as texts:
        nodes = stored(texts.select("content", "node", "size"))
        links = all_links(texts, nodes, least)

    ends = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_links"))
    nodes = nodes.select("content", "node").join(components(links), "node", "left").join(ends, "node", "left")
    nodes = nodes.select("content", F.coalesce("label", "node").alias("label"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    found = stored(keyed.select("doc_id", "content").join(nodes, "content"))
    classes = found.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return found.join(classes, "label").select("doc_id", "class_id", "n_links")


def all_links(texts: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)``, stored, that connect all alike texts ``(content, text, node, sketches)``;
    ``nodes`` has their ``(content, node, size)``."""
    sizes = nodes.select("node", "size")
    groups = texts.select("node", F.explode("sketches").alias("sketch"))
    shared = groups.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    rows = stored(groups.join(shared, "sketch"))
    links = stored(alike(with_texts(stored(first_places(rows, sizes)), nodes, texts), least))

    # A text needs no more comparisons if too much of it is in no other text that is left.
    rest = mixed(rows.withColumn("label", F.col("node")), links)
    left = with_texts(rest.select("node").distinct(), nodes, texts)
    own = own_parts(left.select("node", F.explode_outer(word_windows(F.col("text"))).alias("part")))
    own = own.join(sizes, "node").where(F.col("size") - F.col("own") + 2 < least * (F.col("size") - 2))
    rest = stored(several_classes(rest.join(own, "node", "left_anti")))
    return stored(links.union(alike(with_texts(stored(last_places(rest, sizes)), nodes, texts), least)).distinct())
