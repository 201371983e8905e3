"""Token counts of whole texts without encoding each of them in full.

Two tiers of known pieces (words with the space before them) stand in for the
tokenizer. The pieces that occur most often in the corpus go to every worker in a
table of bounded size; the others are encoded when met and kept in the worker's
own bounded cache. No piece is shuffled: tasks pass on only their summaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideprep.llm.tokens import BYTE_BPE, piece_ids, pieces, tokenizer_path

#: Pieces in the table that every worker gets.
FREQUENT = 50_000
#: Pieces that a task counts at a time; beyond it, the rarest go.
COUNTED = 400_000


def frequent_pieces(docs: DataFrame, most: int = FREQUENT) -> list[str]:
    """The pieces seen most often in all texts, at most ``most``.

    A task names its ``most`` / 5 most frequent ones; these summaries are added up.
    The choice affects speed alone, never a count.
    """

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(pieces(text))
                if len(seen) > COUNTED:
                    seen = Counter(dict(seen.most_common(COUNTED // 4)))
        yield pd.DataFrame(seen.most_common(most // 5), columns=["piece", "n"])

    found = docs.where("text is not null").select("text").mapInPandas(summaries, "piece string, n long")
    best = found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(most)
    return [r.piece for r in best.collect()]


class PieceLengths(dict):
    """Piece to its number of tokens: the frequent ones; others from the worker's cache."""

    def __init__(self, known: dict[str, int], path: str):
        super().__init__(known)
        self.others = piece_ids(path)

    def __missing__(self, piece: str) -> int:
        return len(self.others[piece]) >> 2


def token_counts(docs: DataFrame, limit: int = 512, name: str = BYTE_BPE, folder: str | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of each text: its UTF-8 bytes, its
    tokens without added ones, and whether these are more than ``limit``. A null
    text counts as empty: 0 bytes, 0 tokens."""
    cache = piece_ids(tokenizer_path(name, folder))
    known = {piece: len(cache[piece]) >> 2 for piece in frequent_pieces(docs)}
    table = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = PieceLengths(table.value, tokenizer_path(name, folder))
        for texts in batches:
            yield pd.Series([sum(map(lengths.__getitem__, pieces(t))) if t else 0 for t in texts], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
