from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.support import frame, collect_sorted_rows
from zonecast.relational.components import connected_components


@pytest.mark.parametrize("links_per_task", [10**6, 30])
def test_finds_chain_star_and_pair_components(spark, links_per_task):
    chain = Random(3).sample(range(-(2**62), 2**62 - 1), 300)
    star = list(range(200))
    pairs = [(1000 + i, 2000 + i) for i in range(20)]
    edges = [
        *zip(chain, chain[1:]),
        *((node, 0) for node in star),
        *pairs,
        *pairs,
        (5000, 5000),
    ]

    components_df = connected_components(
        frame(spark, "a bigint, b bigint", edges), links_per_task
    )

    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
