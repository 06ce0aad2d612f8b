from hopweave.operators import sharding
from hopweave.plans.adjacency import Adjacency
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table


def test_only_reassigned_vertices_resend_messages(spark, monkeypatch):
    clique_edges = [
        (src, dst, 1) for dst in range(40) for src in range(dst // 20 * 20, dst)
    ]
    nodes = spark.range(40).selectExpr("id", "1L AS size")
    initial_shards = nodes.selectExpr("*", "if(id < 4, 1L, id div 20) AS group")
    sender_counts = []
    original_deliver = Adjacency.deliver

    def spy_deliver(adjacency, state, *args):
        sender_counts.append(state.select("id").distinct().count())
        return original_deliver(adjacency, state, *args)

    monkeypatch.setattr(Adjacency, "deliver", spy_deliver)
    monkeypatch.setattr(sharding, "MOVING_PERCENT", 100)
    with sharding._lay_out(nodes, edge_table(spark, clique_edges)) as adjacency:
        refined = sharding._refine_shards(
            sharding._BoundedLabelPropagation(40, 24),
            adjacency,
            initial_shards,
            len(clique_edges),
            min_gain=0.01,
        )
    assert_rows(
        refined.select("id", "group", "bond"),
        [(vertex, vertex // 20, 19) for vertex in range(40)],
    )
    assert sender_counts == [40, 4]
