"""Long chains in the component search, and very long quoted catalog fields."""

from tastegraph.operators.graph import component_roots


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(2000).selectExpr("id * 7 % 2003 AS src", "(id + 1) * 7 % 2003 AS dst")
    roots = component_roots(chain).collect()
    assert len(roots) == 2001 and {r.component for r in roots} == {0}


def test_a_hub_and_separate_pairs(spark):
    edges = spark.createDataFrame([(9, n) for n in range(10, 60)] + [(1, 2), (3, 3), (None, 4)], "src long, dst long")
    roots = {r.node: r.component for r in component_roots(edges).collect()}
    assert roots == {n: 9 for n in range(9, 60)} | {1: 1, 2: 1}
