from hopweave.operators.depots import propagate_amounts
from tests.support.checks import assert_rows
from tests.support.traffic import track_checkpoint_shuffles


def test_amount_is_shuffled_once_per_edge(spark, monkeypatch):
    edges = (
        spark.range(800)
        .filter("id % 8 < 7")
        .selectExpr("id % 16 div 8 AS depot_id", "id AS src", "id + 1 AS dst")
    )
    amounts = spark.range(0, 800, 8).selectExpr(
        "id % 16 div 8 AS depot_id", "id", "3L AS amount"
    )
    shuffle_counts = track_checkpoint_shuffles(monkeypatch)
    assert_rows(
        propagate_amounts(edges, amounts),
        [(vertex % 16 // 8, vertex, 3) for vertex in range(800) if vertex % 8],
    )
    assert sum(shuffle_counts) <= 1000
