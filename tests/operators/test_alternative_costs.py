import heapq
import random
from collections import defaultdict

from hopweave.operators.route_variants import alternative_costs
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table
from tests.support.traffic import track_checkpoint_shuffles


def lowest_costs(edges, k):
    costs_by_vertex = defaultdict(list)
    heap = [(0, 0)]
    while heap:
        cost, vertex = heapq.heappop(heap)
        if len(costs_by_vertex[vertex]) < k and cost not in costs_by_vertex[vertex]:
            costs_by_vertex[vertex].append(cost)
            for src, dst, weight in edges:
                if src == vertex:
                    heapq.heappush(heap, (cost + weight, dst))
    return [
        (vertex, *entry)
        for vertex, costs in costs_by_vertex.items()
        for entry in enumerate(costs, 1)
    ]


def test_handles_parallel_edges_self_loops_and_zero_weight_cycles(spark):
    rng = random.Random(4)
    edges = [
        (rng.randrange(20), rng.randrange(1, 20), rng.choice([0, 0, 1, 2, 7]))
        for _ in range(60)
    ]
    edges += [(0, 1, 3), (0, 30, 1), (30, 30, 0), (0, 32, 1), (32, 32, 5)] + [
        (0, 31, weight) for weight in range(9)
    ]
    assert_rows(
        alternative_costs(edge_table(spark, edges), 0, 4), lowest_costs(edges, 4)
    )


def test_deduplicates_costs_that_round_to_same_double(spark):
    edges = [(0, 1, 0.3), (0, 1, 0.1 + 0.2), (1, 2, 10.0)]
    edges_df = small_table(spark, edges, "src bigint, dst bigint, weight double")
    assert_rows(alternative_costs(edges_df, 0, 2), lowest_costs(edges, 2))


def test_converged_costs_are_not_shuffled_during_chain_traversal(spark, monkeypatch):
    edges = [(0, leaf, 1) for leaf in range(1, 501)] + [
        (vertex, vertex + 1, 1) for vertex in range(500, 507)
    ]
    shuffle_records = track_checkpoint_shuffles(monkeypatch)
    assert_rows(
        alternative_costs(edge_table(spark, edges), 0, 3), lowest_costs(edges, 3)
    )
    assert 0 < sum(shuffle_records[1:]) < 500
