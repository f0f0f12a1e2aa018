"""Connected components of a graph given as a table of links.

Two steps alternate until nothing changes. The first connects every larger
neighbour of a node to the smallest node it can see; the second does the same
for the smaller neighbours and the node itself. Links only ever move towards
smaller nodes, and a component ends as a star around its smallest node. Chains
shorten by a factor each time, so the number of rounds grows with the logarithm
of their length. A node with very many links is reduced by grouped minimums,
which combine before the shuffle, and its joins are skewed joins that adaptive
execution splits. Each round is checkpointed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from starload.session import work_root

log = logging.getLogger(__name__)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links``, a table of two columns
    of one orderable type. The component is its smallest node. Repeated links,
    links to oneself and links with a null are allowed and change nothing, but
    a node linked only to itself is returned too."""
    work_root(links.sparkSession)
    a, b = links.columns
    both = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    pairs = _downward(both.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")))
    pairs = pairs.checkpoint()
    alone = both.filter("a = b").select(F.col("a").alias("node"))
    state = _state(pairs)
    rounds = 0
    while state["links"]:
        rounds += 1
        every = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = every.groupBy("node").agg(F.min("to").alias("least"))
        larger = _downward(every.join(least, "node").filter("to > node")
                           .select(F.col("to").alias("node"), F.least("node", "least").alias("to")))
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = (larger.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
                   .unionByName(least.select("node", F.col("least").alias("to"))))
        pairs = _downward(smaller).checkpoint()
        before, state = state, _state(pairs)
        log.info("component round %d: %d links", rounds, state["links"])
        if state == before:
            break
    roots = pairs.select(F.col("to").alias("node")).unionByName(alone).distinct()
    found = pairs.select("node", F.col("to").alias("component"))
    return found.unionByName(roots.join(pairs, "node", "left_anti").select("node", F.col("node").alias("component")))


def _downward(pairs: DataFrame) -> DataFrame:
    return pairs.filter("node > to").distinct()


def _state(pairs: DataFrame) -> dict:
    """What two equal tables of links have in common."""
    return pairs.agg(F.count("*").alias("links"), F.bit_xor(F.xxhash64("node", "to")).alias("hash")).first().asDict()
