import random

from carelake.llm.components import connected_components


def test_chains_stars_and_rings_get_their_smallest_node(spark):
    rng = random.Random(1)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(7, n) for n in range(8, 40)] + [(1, 2), (2, 3), (3, 1), (2, 1), (5, 5)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{n: 100 for n in chain}, **{n: 7 for n in range(7, 40)}, 1: 1, 2: 1, 3: 1}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
