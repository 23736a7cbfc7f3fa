"""Join items into groups by links between them, at any number of items.

``components`` finds connected components by repeated star contraction.
``link_buckets`` decides which items that share a bucket are really alike. Most
members of a bucket join the group of one well-connected member at once. Those
left over are compared with the whole bucket inside tasks, block by block, so
that a large bucket is spread out and no list of its pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000     # members of a bucket on each side of a comparison
COLUMNS = 4096   # elements compared at a time


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge list (a, b) but the roots themselves.

    The root is the least node of the component. Each round links all
    neighbours of a node to the least of them, first the greater ones and then
    the lesser ones, until nothing changes; the number of rounds grows with the
    logarithm of the component's size, not with its longest path.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a != b").distinct().checkpoint()
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                    .first()):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        far = far.where("a != b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = near.select("e.*").where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _rooted(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("root"))


def alike_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets (node, held) have at least this Jaccard similarity."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("held").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("held").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _local_links(similarity: float):
    """Links that connect all alike members of a block pair, at most one for each member."""
    def links(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        held = table["held"].combine_chunks()
        size = np.diff(held.offsets.to_numpy())
        owner = np.repeat(np.arange(len(nodes)), size)
        _, element, count = np.unique(held.flatten().to_numpy(), return_inverse=True,
                                      return_counts=True)
        several = count[element] > 1  # others can't be shared
        owner, element = owner[several], np.unique(element[several], return_inverse=True)[1]
        shared = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
        for low in range(0, int(element.max(initial=-1)) + 1, COLUMNS):
            part = np.zeros((len(nodes), COLUMNS), dtype=np.float32)
            now = (element >= low) & (element < low + COLUMNS)
            part[owner[now], element[now] - low] = 1
            shared += part @ part.T
        alike = shared >= similarity * (size[:, None] + size[None, :] - shared)
        np.fill_diagonal(alike, True)
        label = np.arange(len(nodes))
        while True:  # the least member that each can reach
            new = np.where(alike, label[None, :], len(nodes)).min(axis=1, initial=len(nodes))
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})
    return links


def link_buckets(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(node, root) for all nodes that are alike, directly or through others.

    ``members`` has distinct (key, node) rows, and only keys with several
    nodes; ``sets`` has the elements ``held`` by each node, without repeats.
    Both are read several times and should be stored. Two alike nodes that
    share a key always end up in one group.
    """
    # A text that others were made from shares more buckets with them than they do.
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    shared = members.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("shared"))
    ranked = members.join(shared, "node").select("key", F.struct("shared", "node").alias("lead"))
    first = ranked.groupBy("key").agg(F.max("lead").alias("lead"))
    leads = members.join(first, "key").where("node != lead.node").groupBy(F.col("node").alias("a")).agg(
        F.max("lead").alias("lead"))
    links = alike_pairs(leads.select("a", F.col("lead.node").alias("b")), sets, similarity).checkpoint()

    rooted = members.join(components(links), "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("root")).checkpoint()
    # Of each bucket with several groups: its main group, and how many are in it and outside.
    split = (rooted.groupBy("key", "root").agg(F.count("*").alias("own"))
             .groupBy("key").agg(F.max(F.struct("own", "root")).alias("main"), F.sum("own").alias("n"))
             .where("n > main.own").select("key", F.col("main.root").alias("main"),
                                           F.ceil(F.col("main.own") / BLOCK).alias("inner"),
                                           F.ceil((F.col("n") - F.col("main.own")) / BLOCK).alias("outer")))
    inside = F.col("root") == F.col("main")
    block = F.when(inside, F.col("outer") + F.pmod(F.xxhash64("node"), "inner")).otherwise(
        F.pmod(F.xxhash64("node"), "outer"))
    last = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    blocks = (rooted.join(split, "key").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .select("key", "node", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    more = (blocks.join(sets, "node").groupBy("key", "low", "high")
            .applyInArrow(_local_links(similarity), "a long, b long"))
    return components(links.union(more))
