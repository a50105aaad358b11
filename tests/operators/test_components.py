from itertools import pairwise
from random import Random

from pyspark.sql.functions import collect_list

from tests.builders import make_df
from wardcast.operators.components import connected_components


def test_finds_chain_star_and_ring_components_spanning_multiple_batches(setting):
    rng = Random(5)
    chain, star, ring = (
        [f"{prefix}{n}" for n in rng.sample(range(300), 300)] for prefix in "csr"
    )
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone")]
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    nodes_df = connected_components(
        make_df("a string, b string", rng.sample(edges, len(edges)))
    )
    components = [
        sorted(members)
        for _, members in nodes_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(components) == [sorted(chain), sorted(ring), sorted(star), ["x", "y"]]
