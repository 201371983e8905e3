"""Links between alike items that meet in groups of any size.

Items are compared only if they share a group, and only as long as no links connect
them already. So a group of many alike items needs few comparisons: its most typical
members, compared with all others, link most of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wideprep.llm.graph import components
from wideprep.llm.positions import stored

#: Members of a group that are compared with all others at a time.
LEADERS = 8


def first_pairs(rows: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each member of a group with the one in most company and with one
    chosen by hash, from rows ``(node, sketch)``. Groups with the same members choose the
    same ones, so their pairs are the same too."""
    shared = rows.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    rows = stored(rows.join(shared, "sketch"))
    links = rows.groupBy("node").agg(F.sum("n").alias("links"))
    leaders = rows.join(links, "node").groupBy("sketch").agg(
        F.max(F.struct("links", "node"))["node"].alias("central"), F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("other")
    )
    pairs = rows.join(leaders, "sketch").select("node", F.explode(F.array("central", "other")).alias("leader"))
    pairs = pairs.where("node != leader")
    return pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def mixed(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows ``(node, sketch, label)`` of groups that still hold several classes after new
    ``links`` merged some, with each node's class as ``label`` and the group's size as ``n``."""
    rows = rows.select("node", "sketch", "label")
    if not links.isEmpty():
        labels = rows.select("node", "label").distinct()
        between = links.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b")
        merged = components(between.select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))).toDF("label", "merged")
        rows = rows.join(merged, "label", "left").select("node", "sketch", F.coalesce("merged", "label").alias("label"))
    return stored(several_classes(rows))


def several_classes(rows: DataFrame) -> DataFrame:
    """The rows ``(node, sketch, label)`` of groups with several labels, and their size ``n``."""
    rows = rows.select("node", "sketch", "label")
    groups = rows.groupBy("sketch").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    return rows.join(groups.where("low < high").select("sketch", "n"), "sketch")


def own_parts(parts: DataFrame) -> DataFrame:
    """``(node, own)`` from rows ``(node, part)``: parts that no other node has, for nodes
    with any."""
    held = parts.groupBy("part", "node").agg(F.count("*").alias("n"))
    single = held.groupBy("part").agg(F.min("node").alias("node"), F.max("node").alias("last"), F.sum("n").alias("n")).where("node = last")
    return single.groupBy("node").agg(F.sum("n").alias("own"))


def all_links(
    rows: DataFrame,
    sizes: DataFrame,
    least: float,
    verified: Callable[[DataFrame], DataFrame],
    parts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes which pairwise comparison within the groups
    ``(node, sketch)`` would connect.

    ``verified`` keeps the alike pairs. ``parts`` lists what nodes consist of, and ``sizes``
    has how much that is, two more or less: nodes are alike if what they have in common is
    ``least`` of what both have. So a pair needs no comparison if the parts that other nodes
    have, too, are less than that already, as in texts around a common passage.

    Groups that still hold several classes are compared with their most typical members,
    those that share their groups with most others: the text that others were made from has
    more in common with them than they have with each other.
    """
    rows = stored(rows)
    tried = stored(first_pairs(rows))
    links = stored(verified(tried).select("a", "b"))
    leaders = LEADERS
    rows = mixed(rows.withColumn("label", F.col("node")), links)
    while not rows.isEmpty():
        ranks = rows.groupBy("node").agg(F.sum("n").alias("typical")).join(sizes, "node")
        ranks = ranks.join(own_parts(parts(rows.select("node").distinct())), "node", "left")
        ranks = ranks.withColumn("shared", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
        # Others have at least what is in common, so a node may be done before it meets any.
        ranks = stored(ranks.where(F.col("shared") + 2 >= least * (F.col("size") - 2)))
        order = Window.partitionBy("sketch").orderBy(F.desc("typical"), "node")
        ranked = rows.join(ranks, "node")
        first = stored(ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= leaders))
        other = {c: F.col(c).alias(f"_{c}") for c in ("label", "size", "shared")}
        pairs = ranked.join(first.select("sketch", F.col("node").alias("leader"), *other.values()), "sketch").where("label != _label")
        pairs = pairs.where((F.least("shared", "_shared") + 2) * (1 + least) >= least * (F.col("size") + F.col("_size") - 4))
        pairs = pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(pairs)
        new = stored(verified(pairs).select("a", "b"))
        links = links.union(new)
        # Groups no larger than the number of leaders are done; so are leaders in others.
        rest = ranked.where(F.col("n") > leaders)
        rest = rest.join(first.select("sketch", "node"), ["sketch", "node"], "left_anti")
        rows = mixed(rest, new)
        leaders *= 4
    return links
