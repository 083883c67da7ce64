import random
from collections import defaultdict

from tests.rows import make_df, values
from tillhouse.operators.graph import find_terminal_nodes, connected_components


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(5)
    chain = [(node, node + 1) for node in range(300)]
    star = [(400, node) for node in range(401, 500)]
    sparse = [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    edges = [*chain, *star, *sparse, (350, 350), (1, 0)]
    expected = {node: frozenset([node]) for node in range(700)}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    labels = values(
        connected_components(
            spark.range(700).toDF("node"), make_df(spark, "a bigint, b bigint", edges)
        )
    )
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    assert len(labels) == 700
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_terminal_nodes_resolve_at_any_depth_and_are_null_for_cycles(spark):
    chain = {node: node - 1 for node in range(1, 38)} | {0: None}
    cycles = {50: 50, 60: 61, 61: 62, 62: 60, 63: 60}
    terminals_df = find_terminal_nodes(
        make_df(spark, "node bigint, next bigint", (chain | cycles).items())
    )
    assert values(terminals_df) == [(node, 0, node) for node in sorted(chain)] + [
        (node, None, None) for node in cycles
    ]
