from hopweave.operators.relaxation import Relaxation
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table


def test_unchanged_value_is_not_resent_when_another_improves(spark):
    seeds = small_table(
        spark, [(0, 0, None), (1, None, 0)], "id bigint, value_0 bigint, value_1 bigint"
    )
    with Adjacency(edge_table(spark, [(0, 1), (1, 2)])) as adjacency:
        search = Relaxation(adjacency, seeds, "value + 1").advance(1)
        assert_rows(search.values, [(0, 0, None), (1, 1, 0), (2, None, 1)])
        # Drop vertex 2's state so that its values come only from the next message.
        search.resume_from(search.state.filter("id <> 2"))
        assert_rows(search.advance(1).values.filter("id = 2"), [(2, 2, None)])
