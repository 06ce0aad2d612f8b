import pytest
from pyspark.sql import functions as F

from hopweave.plans.adjacency import Adjacency
from hopweave.plans.partitioning import SaltedPartitioner, fixed_partitioning
from tests.support.checks import assert_rows, executed_plan, rows

EDGE_COUNT = 6000


@pytest.fixture
def edges(spark):
    """Return skewed edges: a third start at vertex 0, many of them parallel. All other sources have out-degree 1."""
    return spark.range(EDGE_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id % 100 AS dst", "id % 7 AS weight"
    )


def rows_shuffled(plan):
    nodes = [plan]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += (
            [node.relation().cachedPlan()]
            if node.nodeName() == "InMemoryTableScan"
            else []
        )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def test_hubs_are_detected_without_shuffling_all_degree_counts(
    spark, edges, monkeypatch
):
    original_collect, plans = type(edges).collect, []

    def spy_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_collect(df)

    monkeypatch.setattr(type(edges), "collect", spy_collect)
    with fixed_partitioning(spark, 4):
        partitioner = SaltedPartitioner(edges, "src")
    assert (partitioner.edge_count, partitioner.hubs) == (EDGE_COUNT, {0: 8})
    assert 0 < sum(map(rows_shuffled, plans)) < EDGE_COUNT / 10


def test_hub_salting_does_not_reshuffle_non_hub_edges(spark, edges):
    with Adjacency(edges, weight=F.min("weight")) as adjacency, fixed_partitioning(
        spark, adjacency.partitions
    ):
        merged_edges = adjacency.edges
        assert sorted(merged_edges.collect()) == sorted(
            edges.groupBy("src", "dst").min("weight").collect()
        )
        assert (
            0
            < rows_shuffled(merged_edges._jdf.queryExecution().executedPlan())
            < EDGE_COUNT
        )


def test_sources_aggregate_edges_across_salt_buckets(edges):
    with Adjacency(edges, weight=F.sum("weight")) as adjacency:
        assert_rows(adjacency.sources, rows(edges.groupBy("src").sum("weight")))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"weight": "min(weight)"},
        {"kept": ["weight"]},
        {"layers": ["weight"], "copies": "count(1)"},
    ],
)
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_superstep_does_not_shuffle_or_sort_skewed_edges(spark, edges, options, kind):
    options = {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in options.items()
    }
    edges = edges.withColumns(
        {endpoint: F.col(endpoint).cast(kind) for endpoint in ("src", "dst")}
    )
    state = (
        edges.select(F.col("src").alias("id"), *options.get("layers", []))
        .distinct()
        .checkpoint()
    )
    with Adjacency(edges, **options) as adjacency, fixed_partitioning(
        spark, adjacency.partitions
    ):
        messages = adjacency.follow(state)
        plan_above_cache = executed_plan(messages).split("InMemoryRelation")[0]
        assert messages.count() == adjacency.edges.count()
    assert plan_above_cache.count("Exchange") == plan_above_cache.count("Sort [") == 1
