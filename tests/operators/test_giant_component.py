from hopweave.operators.route_upkeep import negative_cycles
from hopweave.plans.supersteps import Supersteps
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table


def test_giant_component_is_found_from_single_vertex(spark, monkeypatch):
    star = [edge for leaf in range(1, 3000) for edge in ((0, leaf, 2), (leaf, 0, 2))]
    edges = star + [
        (1, 2, -3),
        (5, -1, -9),
        (-1, -2, 1),
        (-2, -1, -2),
        (-3, 0, -1),
        (-3, -3, -1),
    ]
    initial_row_counts = []
    original_init = Supersteps.__init__

    def spy_init(self, state, *args, **kwargs):
        initial_row_counts.append(state.count())
        original_init(self, state, *args, **kwargs)

    monkeypatch.setattr(Supersteps, "__init__", spy_init)
    assert_rows(
        negative_cycles(edge_table(spark, edges)),
        [(0, 3000, 1, False), (-2, 2, 1, True), (-3, 1, 1, True)],
    )
    assert max(initial_row_counts) < 10
