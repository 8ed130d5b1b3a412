"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``, both bigint).

    ``root`` is the smallest node of the component.  Edges alternately move
    from each node's larger neighbours and from its smaller ones to the
    smallest neighbour, which turns any component into a star around its root
    in a number of rounds that grows with the logarithm of its size.  A node's
    neighbours are only reduced to their minimum, never gathered, and the
    minima are stored, so that adaptive execution can split the join of a node
    with very many neighbours.  Self-links and repeated links change nothing; an empty input gives
    an empty result.
    """
    links = stored(_downward(edges))
    state = _digest(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)))
        before, state = state, _digest(links)
        if state == before:
            break
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = stored(links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")))
    moved = (links.join(lowest, links["b"] == lowest["hub"], "left")
             .select(links["a"], F.coalesce("low", links["b"]).alias("b")))
    return _downward(moved)


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = stored(links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")))
    moved = (links.join(lowest, links["a"] == lowest["hub"])
             .select(links["b"].alias("a"), F.col("low").alias("b")))
    return _downward(moved.unionByName(lowest.select(F.col("hub").alias("a"), F.col("low").alias("b"))))


def _digest(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
