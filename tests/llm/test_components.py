from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adfunnel.llm.components import connected_components


def plain(edges):
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            low = min(group[a], group[b])
            group = {n: low if g in (group[a], group[b]) else g for n, g in group.items()}
    return group


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-9, 25), st.integers(-9, 25)).filter(lambda e: e[0] != e[1]), max_size=25))
def test_components_of_random_graphs(spark, edges):
    found = connected_components(spark.createDataFrame([*edges, (None, 1), (99, 99)], "a bigint, b bigint"))
    assert {r["node"]: r["component"] for r in found.collect()} == plain(edges)


def test_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(200)}}
