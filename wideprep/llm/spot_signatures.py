"""Document fingerprints from spot signatures.

A signature is a chain of content words behind an anchor: a very common word, a
table's column mark, or the start of a line. Running text is full of anchors while
menus and boilerplate have few, so a fingerprint describes the text proper. It is
the set of a text's signatures; two fingerprints are as alike as their sets.

A null text counts as empty. Empty texts have an empty fingerprint; two of these are
alike, and unlike any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.llm.graph import components
from wideprep.llm.linking import all_links
from wideprep.llm.positions import numbered, stored, with_following

# Frequent function words of English, German, French and Spanish; column mark, line feed.
ANCHORS = (
    "the of and to in is that it was for on are with as be at this have from or by an not but what all were when there can a "
    "der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch es werden aus er hat dass sie nach wird bei "
    "le la les des et est un une du que qui dans pour pas au sur par plus ce il ne se avec sont "
    "el los las de y en del se por con para una su al lo como más pero sus o este"
).split() + ["|", "\n"]
TOKEN = r"[\p{L}\p{N}]+|[|\n]"
SIMILARITY = 0.8


def signatures(text: Column) -> Column:
    """The sorted set of a text's signatures, as 32-bit hashes: an anchor and the two
    content words behind it, anchors between them left out."""
    tokens = F.regexp_extract_all(F.concat(F.lit("\n"), F.lower(text)), F.lit(TOKEN), F.lit(0))

    def content(found: Column) -> Column:
        marked = F.transform(
            found,
            lambda x, i: F.struct(x.alias("word"), F.when(F.get(found, i - 1).isin(ANCHORS), F.get(found, i - 1)).alias("anchor")),
        )
        return F.filter(marked, lambda x: ~x.word.isin(ANCHORS))

    def chained(words: Column) -> Column:
        chains = F.transform(words, lambda x, i: F.when(x.anchor.isNotNull(), F.hash(x.anchor, x.word, F.get(words, i + 1).word)))
        return F.sort_array(F.array_distinct(F.array_compact(chains)))

    words = F.transform(F.array(tokens), content)
    return F.coalesce(F.transform(words, chained)[0], F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; 1 for two empty ones."""
    same = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(same / (F.size(a) + F.size(b) - same))


def as_text(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature in turn."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def edited_texts(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of the text with its second half replaced by the start
    of the next document's, and how alike they are.

    Shows how a fingerprint reacts to a large edit, and to an unrelated text."""
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = whole.withColumn("found", signatures(F.col("text")))
    pairs = with_following(whole, "doc_id", F.struct("text", "found"), "next")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next.text", F.lit(1), half))
    pairs = pairs.select("doc_id", size.cast("long").alias("n_chars"), "found", F.col("next.found").alias("next"), edited.alias("edited"))
    pairs = pairs.withColumn("edited_found", signatures(F.col("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next")).alias("near_next"),
    )


def alike_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)``: documents linked by fingerprints at least ``least`` alike
    share the smallest doc_id among them.

    Sets are compared only within and next to their own length class, as sets of very
    different length can't be alike, and only if they share one of the few signatures
    that come first in hash order, as all pairs alike enough do. Documents with the
    same fingerprint are compared once. Sets that meet are compared until no two alike
    ones can be left in different classes, however many share a signature.
    """
    found = stored(docs.select("doc_id", signatures(F.coalesce("text", F.lit(""))).alias("found")))
    sets = numbered(found.select("found").distinct(), "node")
    size = F.size("found")
    length = F.floor(F.log(size.cast("double")) / math.log(1 / least)).cast("int")
    first = F.slice("found", 1, (size - F.ceil(size * least - 1e-9) + 1).cast("int"))
    keys = F.flatten(F.transform(first, lambda x: F.array(F.xxhash64(x, length), F.xxhash64(x, length + 1))))
    groups = sets.where(size > 0).select("node", F.explode(keys).alias("sketch")).distinct()
    one, two = (sets.select(F.col("node").alias(k), F.col("found").alias(f"set_{k}")) for k in "ab")

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = F.size("set_a"), F.size("set_b")
        near = pairs.join(one, "a").join(two, "b").where(F.least(a, b) >= least * F.greatest(a, b))
        return near.where(likeness(F.col("set_a"), F.col("set_b")) >= least)

    def parts(nodes: DataFrame) -> DataFrame:
        return sets.join(nodes, "node", "left_semi").select("node", F.explode("found").alias("part"))

    links = components(all_links(groups, sets.select("node", size.alias("size")), least, verified, parts))
    labels = sets.join(links, "node", "left").select("found", F.coalesce("label", "node").alias("label"))
    rows = stored(found.join(labels, "found").select("doc_id", "label"))
    return rows.join(rows.groupBy("label").agg(F.min("doc_id").alias("class_id")), "label").select("doc_id", "class_id")
