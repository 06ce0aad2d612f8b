from hopweave.operators import depots
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows, rows
from tests.support.graphs import edge_table
from tests.support.traffic import track_checkpoint_shuffles


def test_batched_depots_share_messages_and_respect_individual_budgets(
    spark, monkeypatch
):
    hub_edges = [(9, leaf, leaf % 10) for leaf in range(10, 200)]
    edges = edge_table(spark, [(depot, 9, depot) for depot in range(5)] + hub_edges)
    depot_budgets = small_table(
        spark,
        [(0, None), (1, 8), (2, 9), (3, -1), (4, 0), (5, 3)],
        "id bigint, budget int",
    )
    shuffle_counts = track_checkpoint_shuffles(monkeypatch)
    single_batch_areas = depots.service_areas(edges, depot_budgets)
    monkeypatch.setattr(depots, "DEPOTS_PER_RUN", 2)
    multi_batch_areas = depots.service_areas(edges, depot_budgets)
    assert single_batch_areas.dtypes == multi_batch_areas.dtypes
    assert_rows(single_batch_areas, rows(multi_batch_areas))
    assert 2 * shuffle_counts[0] < shuffle_counts[1]
