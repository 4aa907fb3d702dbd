"""Connected components of an undirected graph given as a table of links.

Alternates two rewriting steps until nothing changes: every node links its
larger neighbours to the smallest node it knows, then its smaller ones. Each
step is a grouped minimum and a join, so no task holds the neighbours of a hub
as one list, and no links or components reach Spark's driver. The number of
rounds grows with the logarithm of the longest path, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.common import stored


def _link_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One rewriting step over ``links(a, b)`` with a > b."""
    if larger:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = seen.join(lowest, "a")
    if larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    neighbours = joined.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return neighbours.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose first two
    columns name the ends of each link; ``component`` is the smallest node that
    can be reached, the node itself included.

    Repeated links, links in both directions and links of a node to itself are
    fine; links with a null end are ignored. No links give an empty result.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns[:2])
    known = links.where(first.isNotNull() & second.isNotNull())
    ends = stored(known.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct(), "all-links")
    alone = ends.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    current = ends.where("a > b")
    state = _fingerprint(current)
    while state[0]:
        current = stored(_link_to_smallest(_link_to_smallest(current, larger=True), larger=False), "links")
        previous, state = state, _fingerprint(current)
        if state == previous:
            break
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
