"""Connected components against known groups."""

from tabstat.operators.components import connected_components


def _found(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    order = [(i * 37) % 501 for i in range(501)]
    assert set(_found(spark, list(zip(order, order[1:]))).values()) == {0}


def test_groups_self_links_and_repeats(spark):
    got = _found(spark, [(5, 3), (3, 5), (9, 9), (7, 5), (-1, 12), (None, 4)])
    assert got == {5: 3, 3: 3, 7: 3, 9: 9, -1: -1, 12: -1}


def test_no_edges(spark):
    assert _found(spark, []) == {}
