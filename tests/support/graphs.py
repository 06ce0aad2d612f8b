"""Graph builders for the operator tests."""

import random

from hopweave.operators.construction import graph_of_edges
from hopweave.plans.scratch import small_table

EDGE_SCHEMA = "src bigint, dst bigint"
WEIGHTED_EDGE_SCHEMA = "src bigint, dst bigint, weight int"


def edge_table(spark, edges):
    return small_table(
        spark,
        edges,
        WEIGHTED_EDGE_SCHEMA if edges and len(edges[0]) == 3 else EDGE_SCHEMA,
    )


def graph_from(spark, edges):
    return graph_of_edges(edge_table(spark, edges))


def random_disjoint_graphs(seed, islands=25, weights=None):
    """Generate disjoint random multigraphs of varying density, so one Spark run covers many topologies."""
    rng, edges = random.Random(seed), []
    for graph_index in range(islands):
        ids = rng.sample(
            range(100 * graph_index, 100 * graph_index + 100), rng.randint(1, 14)
        )
        for _ in range(rng.randint(1, 3 * len(ids))):
            edges.append(
                (
                    rng.choice(ids),
                    rng.choice(ids),
                    *([rng.choice(weights)] if weights else []),
                )
            )
    return edges


def planted_partition_edges(seed, groups=4, size=60, intra_degree=4, noise_ratio=0.4):
    """Generate random edges that mostly stay within the communities defined by ``id // size``."""
    rng = random.Random(seed)
    num_vertices = groups * size
    edges = [
        (vertex, vertex // size * size + rng.randrange(size))
        for vertex in range(num_vertices)
        for _ in range(intra_degree)
    ]
    return edges + [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(int(noise_ratio * num_vertices))
    ]


def large_weighted_network(seed, num_vertices=1500):
    """Generate a network large enough to use block-based search.

    Includes ids across the signed 64-bit range, a hub at vertex 0, ties and extreme weights.
    """
    rng = random.Random(seed)
    ids = [
        0,
        1,
        2,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(num_vertices - 5)),
    ]
    weights = [0, *range(1, 40), 2**31 - 1]
    edges = [
        (rng.choice(ids), rng.choice(ids), rng.choice(weights)) for _ in range(20_000)
    ]
    return edges + [(0, rng.choice(ids), rng.randint(20, 60)) for _ in range(8000)]
