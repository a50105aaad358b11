import random
from collections import defaultdict

import pytest

from tests.checking import to_sorted_rows
from tests.llm.corpus import table
from wardcast.llm.execution import Workspace
from wardcast.llm.union_find import find_roots


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_find_roots_assigns_one_root_per_component(spark, links_per_task):
    nodes = [
        node_id.to_bytes(2) for node_id in random.Random(0).sample(range(5000), 700)
    ]
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = list(zip(nodes[600::2], nodes[601::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
        (b"alone", b"alone"),
    ]
    components = defaultdict(set)
    with Workspace(spark, "test") as workspace:
        for node, root in to_sorted_rows(
            find_roots(
                table(spark, edges, "a binary, b binary"), workspace, links_per_task
            )
        ):
            components[root].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(root in members for root, members in components.items())
