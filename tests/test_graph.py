"""Connected components of graphs with known answers."""

import random

from flowlens.operators.graph import connected_components


def _components(spark, nodes, edges, kind="long"):
    frame = None if nodes is None else spark.createDataFrame([(n,) for n in nodes], f"id {kind}")
    return dict(map(tuple, connected_components(frame, spark.createDataFrame(edges, f"src {kind}, dst {kind}")).collect()))


def test_chain_hub_and_isolated_nodes(spark):
    chain = list(range(100, 400))
    random.Random(1).shuffle(chain)
    hub = [(5000, k) for k in range(1000, 1500)]
    got = _components(spark, [7, 7, None, 100], [*zip(chain, chain[1:]), *hub, (8, 8), (None, 9)])
    assert got == {7: 7} | dict.fromkeys(chain, 100) | dict.fromkeys([*range(1000, 1500), 5000], 1000)


def test_without_links(spark):
    assert _components(spark, ["b", "a"], [], "string") == {"a": "a", "b": "b"}
    assert _components(spark, None, [], "string") == {}
