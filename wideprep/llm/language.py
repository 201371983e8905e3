"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on the executors; the driver gets one row of
``BUCKETS`` sums per language and turns them into log-probabilities. Scoring looks
up the n-grams that a text has, sums their rows and takes the best language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: The model is fitted on about so many different labelled texts of each language.
TRAINING_TEXTS = 4000
#: N-grams of a text overlap, so they count as evidence of at most so many.
EVIDENCE = 60.0
#: Characters scored at a time; longer texts are scored in parts that overlap.
CHARACTERS = 1 << 18
UNKNOWN = "und"


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character n-grams of a text in lower case, a space around it."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(codes), CHARACTERS):
        part = codes[at : at + CHARACTERS + max(ORDERS) - 1]
        mixed = np.zeros(len(part), "u4")
        for order in range(1, max(ORDERS) + 1):
            mixed = mixed[: len(part) - order + 1] * np.uint32(0x01000193) + part[order - 1 :] + np.uint32(order)
            if order in ORDERS:
                yield (mixed[:CHARACTERS] * np.uint32(0x9E3779B1)) >> np.uint32(16)


class Model(NamedTuple):
    """``log_p``: bucket by language."""

    languages: list[str]
    log_p: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its probability; ``und`` and 0 for a text without a
        letter, or if no language was learned."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for found in grams(text):
            total += self.log_p[found].sum(axis=0, dtype="f8")
            count += len(found)
        total *= min(1.0, EVIDENCE / count)
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def fit(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn from the non-null ``text`` and ``lang`` of labelled documents.

    Of each language about ``texts`` different ones are used, chosen by their hash,
    so the choice depends on nothing but the texts. All languages weigh the same.
    """
    labelled = docs.where("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("h"))
    part = F.pmod(F.xxhash64("h"), F.lit(1 << 20))
    shares = labelled.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()
    if not shares:
        return Model([], np.zeros((BUCKETS, 0)))
    limits = F.create_map(*[F.lit(x) for r in shares for x in (r.lang, min(1 << 20, int((1 << 20) * 0.9 * texts / max(r.n, 1)) + 1))])
    chosen = docs.where("text is not null and lang is not null").withColumn("h", F.xxhash64("text")).where(part < limits[F.col("lang")])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                own = counts.setdefault(lang, np.zeros(BUCKETS, "i8"))
                for found in grams(text):
                    own += np.bincount(found, minlength=BUCKETS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    texts_once = chosen.dropDuplicates(["lang", "h"]).select("lang", "text")
    found = texts_once.mapInPandas(sums, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(r.lang for r in shares)
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"], np.searchsorted(languages, found["lang"])] = found["n"]
    counts += 0.5
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype("f4"))


def predicted(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A struct ``(lang_pred, score)`` for each whole text, worked out once even if rows are
    then filtered by it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Spark repeats deterministic functions where their result is used more than once.
    return predict.asNondeterministic()(text)


def held_out(key: Column, parts: int = 4, part: int = 2) -> Column:
    """A fixed share of rows, by the CRC-32 of the key as text; false for null."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def identified(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``: the model learns from the documents that
    aren't held out and predicts all of them from their text alone."""
    docs = docs.withColumn("_held_out", held_out(F.col("doc_id")))
    model = fit(docs.where("not _held_out"))
    found = docs.select("doc_id", F.col("_held_out").alias("held_out"), predicted(docs, model).alias("_p"))
    return found.select("doc_id", "held_out", "_p.lang_pred", "_p.score")
