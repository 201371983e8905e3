"""Ranked lexical search: the best documents for each item, by term weights.

Every document is folded into a small sketch: terms are hashed to coordinates, and a
coordinate keeps the largest impact among its terms. Looked up with an item's terms, a
sketch never gives less than the document's score. So a task looks up all items in the
sketches of many documents at once, and scores exactly, by descending bound, only until
no bound reaches the item's best scores so far.

A term is a run of ASCII letters and digits and of all characters beyond ASCII; A to Z
count as a to z. Null texts have no terms. Documents with equal scores rank by ascending
``doc_id``, null last; every row of the items is ranked for itself.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideprep.llm.positions import numbered

#: Coordinates of a sketch.
WIDTH = 1024
#: Documents looked up at a time.
BATCH = 256
#: Items that one pass over the documents ranks, about.
ITEMS = 2048

#: Bytes of terms, A to Z lowered; all others separate terms.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


class Item(NamedTuple):
    """The terms of one item with their weights."""

    number: int
    weights: dict[bytes, int]


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and the documents holding each term asked for."""

    documents: int
    terms: int
    holding: dict[bytes, int]


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def corpus_counts(docs: DataFrame, wanted: Sequence[bytes]) -> Corpus:
    """Counts over all texts; one row for each wanted term comes back."""
    places = {term: i for i, term in enumerate(wanted)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, length, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch.column(0):
                found = terms(text.as_py())
                documents += bool(found)
                length += len(found)
                holding.update(places.keys() & set(found))
        rows = [(-1, documents), (-2, length), *((places[t], n) for t, n in holding.items())]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r.term: r.n for r in found.collect()}
    return Corpus(totals.get(-1, 0), totals.get(-2, 0), {t: totals[i] for i, t in enumerate(wanted) if i in totals})


def impacts(times: np.ndarray, n_terms: int, corpus: Corpus) -> np.ndarray:
    """What terms that occur so many times add to a document's score, per unit of weight:
    more for each further time, but ever less, and less in long documents."""
    length = 10 + 90 * n_terms * corpus.documents // corpus.terms
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Document(NamedTuple):
    doc_id: object
    impacts: dict[bytes, int]


class Best:
    """The highest-scoring documents of an item so far."""

    def __init__(self, most: int):
        self.most, self.found = most, []

    @property
    def least(self) -> int:
        """A lower score can't get in."""
        return -self.found[-1][0] if len(self.found) == self.most else 1

    def add(self, score: int, doc_id: object) -> None:
        if score >= self.least:
            self.found = sorted([*self.found, (-score, doc_id is None, doc_id or 0)])[: self.most]


def looked_up(batch: list[Document], items: Sequence[Item], lookup: np.ndarray, best: list[Best]) -> None:
    """Put the documents of a batch among the best of each item."""
    sketches = np.zeros(len(batch) * WIDTH, "i8")
    sizes = [len(d.impacts) for d in batch]
    places = np.fromiter((crc32(t) for d in batch for t in d.impacts), "i8", sum(sizes)) % WIDTH
    values = np.fromiter((v for d in batch for v in d.impacts.values()), "i8", sum(sizes))
    np.maximum.at(sketches, places + np.repeat(np.arange(len(batch)), sizes) * WIDTH, values)
    # Whole numbers below 2 ** 53, so the sums are exact.
    bounds = sketches.reshape(len(batch), WIDTH).astype("f8") @ lookup
    least = np.array([b.least for b in best])
    for i in np.flatnonzero((bounds >= least).any(axis=0)):
        order = np.flatnonzero(bounds[:, i] >= least[i])
        for k in order[np.argsort(-bounds[order, i], kind="stable")]:
            if bounds[k, i] < best[i].least:
                break
            held = batch[k].impacts
            best[i].add(sum(w * held[t] for t, w in items[i].weights.items() if t in held), batch[k].doc_id)


def best_documents(docs: DataFrame, items: Sequence[Item], corpus: Corpus, most: int) -> DataFrame:
    """``(item, doc_id, score)``: for each item, the best documents of every task."""
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("doc_id", kind), T.StructField("score", T.LongType())])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, best, waiting = np.zeros((WIDTH, len(items))), [Best(most) for _ in items], []
        for i, item in enumerate(items):
            for term, weight in item.weights.items():
                lookup[crc32(term) % WIDTH, i] += weight
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                found = terms(text.as_py())
                if found:
                    counted = Counter(found)
                    values = impacts(np.fromiter(counted.values(), "i8", len(counted)), len(found), corpus)
                    waiting.append(Document(doc_id.as_py(), dict(zip(counted, values.tolist(), strict=True))))
                if len(waiting) == BATCH:
                    looked_up(waiting, items, lookup, best)
                    waiting = []
        if waiting:
            looked_up(waiting, items, lookup, best)
        rows = [(item.number, None if null else doc_id, -score) for item, b in zip(items, best, strict=True) for score, null, doc_id in b.found]
        if rows:
            number, ids, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(ids, id_type), pa.array(scores, pa.int64())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(rank, schema)


def ranked(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` highest-scoring documents of each item.

    Items are ranked in blocks, one pass over the documents for each, so that what the
    driver and the tasks hold of them stays bounded. Items without terms have no rows.
    """
    rows = numbered(items.select("item_id", "text"), "item")
    blocks = -(-rows.count() // ITEMS)
    found = []
    for block in range(blocks):
        chosen = rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        asked = {r.item: set(terms(r.text)) for r in chosen}
        corpus = corpus_counts(docs, sorted(set().union(*asked.values())))
        weight = {t: math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for t, n in corpus.holding.items()}
        weighted = [Item(number, {t: weight[t] for t in sorted(own) if t in weight}) for number, own in asked.items()]
        found.append(best_documents(docs, [i for i in weighted if i.weights], corpus, most))
    if not found:
        schema = T.StructType([items.schema["item_id"], T.StructField("rank", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])
        return docs.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(rows.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
