"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't its component's smallest node.

    Each round links all neighbours of a node to the smallest one, first those
    above the node, then those below it. The link table never grows, and the
    number of rounds follows the logarithm of the largest component. A node with
    very many neighbours is never gathered: only its smallest neighbour is.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node <> root").distinct())
    state = _state(links)
    while state[0]:
        links = materialize(_lower(_upper(links)))
        state, before = _state(links), state
        if state == before:
            break
    return links


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _upper(links: DataFrame) -> DataFrame:
    """Link the neighbours above each node to the smallest of its neighbours and itself."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
    return both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _lower(links: DataFrame) -> DataFrame:
    """Link each node and the neighbours below it to the smallest of those."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    below = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return below.union(least).distinct()
