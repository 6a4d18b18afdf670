"""Connected components of links between documents or vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import saved


class LinkThinner:
    """Picks links that connect the same items as all links do.

    An item gets a link to each neighbour that no earlier item has reached, and to one of those
    that the same earlier item has reached. So the links of a dense group don't grow with the
    square of its size.
    """

    def __init__(self, size: int):
        self.reached = np.full(size, -1)

    def pick(self, item: int, neighbours: np.ndarray) -> np.ndarray:
        by = self.reached[neighbours]
        self.reached[neighbours[by < 0]] = item
        earlier, one_each = np.unique(by, return_index=True)
        return np.concatenate([neighbours[by < 0], neighbours[one_each[earlier >= 0]]])


def connected_components(links: DataFrame) -> DataFrame:
    """For pairs (``a``, ``b``) of linked numbers: each number as ``node`` with the smallest one
    that its links lead to as ``component``.

    Alternates two steps until nothing changes, in a number of rounds that grows with the
    logarithm of the longest chain: every node hands its smallest neighbour to its larger ones,
    then to its smaller ones. Minima are aggregated before they are joined back, so a node with
    many links stays a skewed join that adaptive execution can split. Each round ends in a
    checkpoint, so a lost executor costs one round at most. Null ends and links of a node to
    itself are ignored; repeated links are harmless.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = saved(edges.where("a is not null and b is not null and a != b").distinct())
    seen = None
    while (state := digest(edges)) != seen:
        seen = state
        edges = saved(hand_down(hand_up(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def hand_up(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def hand_down(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    smaller = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.union(lowest).distinct()


def digest(edges: DataFrame) -> tuple:
    """A number that changes with the set of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
