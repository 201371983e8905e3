"""Fill-in-middle: texts cut into prefix, middle and suffix, reordered for training.

Cuts fall between lines, at two ranks drawn from the document's key. An indexable skip
list over the lines finds the places: its links carry how many lines and how many code
points they skip, so a descent adds up both until it stands at the rank.

A null text counts as empty. Empty texts, and texts that already hold one of the
markers, stay as they are. Rows with equal keys draw equal ranks; a null key draws
like an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.llm.mixing import scrambled

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
#: Begins what is hashed to draw a document's ranks and form.
SALT = "7:"


class SkipList:
    """Places in a sequence of units of different widths, found by rank.

    The lowest lane links each unit with the next. Every other lane keeps about a
    quarter of the nodes below it, and its links carry the sums of what they skip.
    """

    def __init__(self, widths: np.ndarray):
        units, chars, nodes = np.ones(len(widths), "i8"), widths.astype("i8"), np.arange(len(widths))
        self.lanes = [(units.tolist(), chars.tolist(), nodes.tolist())]
        luck = scrambled(nodes.astype("u8"))
        while len(units) > 4:
            luck = luck >> np.uint64(2)
            stays = (luck & np.uint64(3)) == 0
            stays[0] = True
            below = np.flatnonzero(stays)
            units, chars, luck = np.add.reduceat(units, below), np.add.reduceat(chars, below), luck[below]
            self.lanes.append((units.tolist(), chars.tolist(), below.tolist()))
            if len(self.lanes) == 31:
                break

    def chars_before(self, rank: int) -> int:
        """Width of the first ``rank`` units together."""
        node = done = width = 0
        for units, chars, below in reversed(self.lanes):
            while node < len(units) and done + units[node] <= rank:
                done += units[node]
                width += chars[node]
                node += 1
            if done == rank:
                break
            node = below[node]
        return width


def line_widths(text: str) -> np.ndarray:
    """Code points of each line, its line feed included."""
    widths = np.fromiter(map(len, text.split("\n")), "i8") + 1
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


def cuts(text: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    """Lines of a text, and the code points before its first and its second cut."""
    found = []
    for t, a, b in zip(text, one, two, strict=True):
        widths = line_widths(t)
        places, n = SkipList(widths), len(widths)
        a, b = sorted((a % (n + 1), b % (n + 1)))
        found.append((n, places.chars_before(a), places.chars_before(b)))
    return pd.DataFrame(found, columns=["n", "first", "last"])


def draw(key: Column, number: int) -> Column:
    """The ``number``-th of eight 32-bit numbers drawn from a key."""
    digits = F.sha2(F.concat(F.lit(SALT), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")


def reordered(docs: DataFrame, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``(doc_id, text, n, form, prefix_chars, middle_chars, output)`` for every document.

    ``rate`` percent of texts are reordered, ``suffix_first`` percent of them as ``spm``
    (suffix, prefix, middle) and the others as ``psm``; the rest is ``plain`` and has no
    prefix or middle. ``n`` counts lines, ``prefix_chars`` and ``middle_chars`` code points.
    """
    key = F.col("doc_id")
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut_at = F.pandas_udf(cuts, "n long, first long, last long")
    cut = text.withColumn("cut", cut_at("text", draw(key, 0), draw(key, 1)))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKERS) | (draw(key, 2) % 100 >= rate)
    form = F.when(plain, "plain").when(draw(key, 3) % 100 < suffix_first, "spm").otherwise("psm")
    first, length = F.col("cut.first").cast("int"), (F.col("cut.last") - F.col("cut.first")).cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, length))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", first + length + 1, F.length("text")))
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id",
        "text",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.last") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, MARKERS, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
