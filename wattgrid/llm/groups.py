"""Groups of similar items from shared keys, without listing all pairs within a key.

Items that share a key are candidates. First each key compares its items with a few of them
only, its hubs, so a key with any number of items costs a few comparisons each. The links
found join items into groups, and a key whose items are all in one group is done. What is
then still apart is compared pair by pair between groups, so no candidate link is lost.

For items compared as sets, most of these pairs are ruled out before they are made: what no
other item holds can't be shared, so an item with many such elements has no room for a link.
The items with the fewest of them serve as further hubs first. For other items, those that share
their keys with the most others do: the original of many altered copies is one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.texts import stored

#: Sets whose sizes differ by no more than this factor are joined together.
SIZE_STEP = 1.05
#: Numbers of 64 bits in which a set's elements leave a mark each.
MARKS = 32
#: Each of these numbers puts hashes in another order, whose first item in a key is a hub.
HUB_ORDERS = (0, 0x5DEECE66D1CE4E5B, 0x2545F4914F6CDD1D)
#: Keys of each node by which a pair that shares several keys is made only once.
FIRST_KEYS = 8


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for both ends ``a`` and ``b`` of all links.

    Each pass points the neighbours of every node at the smallest of them, first the larger
    neighbours, then the smaller ones, until every group is a star around its root. The
    number of passes grows with the logarithm of the longest chain. Everything stays in
    tables; the driver only sees whether a pass changed anything.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(root).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _step(size: Column) -> Column:
    """Number of the range of sizes that a set belongs to."""
    return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")


def partner_bounds(apart: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``apart`` with the ``size`` of every node's set and ``most``, the largest size of a set similar to it.

    Two sets of Jaccard ``similarity`` s share at least s / (1 + s) of their added sizes, and
    only elements that a second node holds can be shared. Nodes without any possible partner
    are left out.
    """
    used = sets.join(apart.select("node").distinct(), "node")
    holders = (used.select("node", F.explode("content").alias("element")).groupBy("element")
               .agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1"))
    alone = holders.groupBy("node").agg(F.count("*").alias("alone"))
    size, shareable = F.col("size"), F.col("size") - F.coalesce("alone", F.lit(0))
    bounds = (used.select("node", F.size("content").alias("size")).join(alone, "node", "left")
              .select("node", "size", (shareable * (1 + similarity) / similarity - size + 1e-6).alias("most")))
    return apart.join(bounds.where(F.col("most") >= F.floor(similarity * size)), "node")


def _marks(elements: DataFrame, numbers: int, combine: Callable[[Column], Column]) -> DataFrame:
    element = F.col("element").cast("long")
    number = F.shiftright(element, 6).bitwiseAND(F.lit(numbers - 1))
    bits = elements.select("node", number.alias("number"), F.expr("shiftleft(1L, cast(element & 63 as int))").alias("bit"))
    marks = [F.coalesce(combine(F.when(F.col("number") == k, F.col("bit"))), F.lit(0)) for k in range(numbers)]
    return bits.groupBy("node").agg(F.array(*marks).alias("marks"))


def set_marks(sets: DataFrame, numbers: int = MARKS) -> DataFrame:
    """``node`` and ``marks``, bits set by the elements of its ``content``, which are hashes.

    Two sets differ in at least as many elements as their marks differ in bits.
    """
    return _marks(sets.select("node", F.explode("content").alias("element")), numbers, F.bit_or)


def odd_marks(elements: DataFrame, numbers: int) -> DataFrame:
    """``node`` and ``marks``, bits that each ``element`` of the node turns over. Elements are hashes and may recur.

    One element more or less changes one bit, so two bags differ in at least as many elements as their marks in bits.
    """
    return _marks(elements, numbers, F.bit_xor)


def possible_pairs(bounded: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``other`` of all pairs that share a key, are in different groups and can be similar.

    The smaller set of a pair is looked up by the range of its size. Sets of Jaccard
    ``similarity`` s differ in at most (1 - s) / (1 + s) of their added sizes.
    """
    differing = sum((F.bit_count(F.col("x.marks")[k].bitwiseXOR(F.col("y.marks")[k])) for k in range(MARKS)), F.lit(0))
    allowed = (F.col("x.size") + F.col("y.size")) * (1 - similarity) / (1 + similarity) + 1e-6
    least, most = F.greatest(F.floor(similarity * F.col("size")), F.lit(1)), F.least("size", "most")
    larger = bounded.withColumn("step", F.explode(F.sequence(_step(least), _step(F.greatest(least, most)))))
    smaller = bounded.where("most >= size").withColumn("step", _step(F.col("size")))
    return (larger.alias("x").join(smaller.alias("y"), ["key", "step"])
            .where("x.root <> y.root and y.size <= x.size and y.size <= x.most and x.size <= y.most")
            .where(differing <= allowed)
            .select("x.node", F.col("y.node").alias("other")))


def group_by_keys(members: DataFrame, contents: Callable[[DataFrame], DataFrame], similar: Column,
                  jaccard: float | None = None, brief: Callable[[DataFrame], DataFrame] | None = None,
                  near: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``node`` and ``root`` for every node that is linked to another one.

    ``members`` has a row for each ``node`` (a hash) and ``key``. ``contents`` gets the nodes
    that share a key and returns each with a ``content``; ``similar`` compares ``x`` and ``y``,
    the contents of two nodes. If contents are arrays of hashes that need at least a Jaccard
    similarity of ``jaccard`` for a link, fewer pairs are compared. So are they if
    ``near`` tells from the briefs of two contents whether a link is possible. ``brief`` gets nodes with
    their ``content`` and returns each with its ``brief``.
    """
    hubs = [F.min(F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)) for order in HUB_ORDERS]
    keys = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"),
                                      F.bit_xor(F.xxhash64("node")).alias("mixed"),
                                      F.array_distinct(F.array(*hubs)).alias("hubs")).where("low < high")
    # keys of the same nodes give the same pairs, so one of them is enough
    keys = keys.groupBy("low", "high", "n", "mixed", "hubs").agg(F.min("key").alias("key"))
    shared = stored(members.join(keys.select("key", "hubs"), "key"), "candidates")
    held = stored(contents(shared.select("node").distinct()), "candidate-contents")
    briefs = None if brief is None or near is None else stored(brief(held), "briefs")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        if briefs is not None:
            pairs = (pairs.join(briefs.select(F.col("node").alias("a"), F.col("brief").alias("x")), "a")
                     .join(briefs.select(F.col("node").alias("b"), F.col("brief").alias("y")), "b")
                     .where(near(F.col("x"), F.col("y"))).select("a", "b"))
        return stored(pairs.join(held.select(F.col("node").alias("a"), F.col("content").alias("x")), "a")
                      .join(held.select(F.col("node").alias("b"), F.col("content").alias("y")), "b")
                      .where(similar).select("a", "b"), "links")

    def still_apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """Rows of the keys whose nodes are in more than one group, with the ``root`` of each."""
        grouped = rows.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return stored(grouped.join(apart.select("key"), "key"), "candidates")

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        return groups if links.isEmpty() else connected_groups(
            groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))

    groups = connected_groups(verified(shared.select("node", F.explode("hubs").alias("other")).where("node <> other")))
    apart = still_apart(shared.select("node", "key"), groups)
    if jaccard is None:
        sizes = apart.groupBy("key").agg(F.count("*").alias("n"))
        met = apart.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("met"))
        central = apart.join(met, "node").groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("other"))
        groups = joined(groups, verified(apart.join(central, "key").where("node <> other")))
        apart = still_apart(apart.select("node", "key"), groups)
        first_keys = F.slice(F.sort_array(F.collect_set("key")), 1, FIRST_KEYS)
        apart = apart.join(apart.groupBy("node").agg(first_keys.alias("first_keys")), "node")
        common = F.array_min(F.array_intersect("x.first_keys", "y.first_keys"))
        possible = F.coalesce(common, F.col("x.key")) == F.col("x.key")
        if briefs is not None:
            apart = apart.join(briefs, "node")
            possible = near(F.col("x.brief"), F.col("y.brief")) & possible
        pairs = apart.alias("x").join(apart.alias("y"), "key").where("x.root < y.root").where(possible)
        return joined(groups, verified(pairs.select("x.node", F.col("y.node").alias("other"))))
    bounded = stored(partner_bounds(apart, held, jaccard).withColumn("step", _step(F.col("size"))), "candidates")
    central = bounded.groupBy("key", "step").agg(F.max_by("node", F.struct(F.col("most") / F.col("size"), "node")).alias("other"))
    groups = joined(groups, verified(bounded.join(central, ["key", "step"]).where("node <> other")))
    apart = still_apart(bounded.drop("root", "step"), groups)
    marks = stored(set_marks(held.join(apart.select("node").distinct(), "node")), "marks")
    return joined(groups, verified(possible_pairs(apart.join(marks, "node"), jaccard)))
