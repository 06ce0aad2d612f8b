"""Jobs that incrementally update stored tables from the edge change log."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs import inputs
from hopweave.jobs.inputs import DEFAULT_SOURCE
from hopweave.jobs.output import JobOutput
from hopweave.operators import changes, route_upkeep
from hopweave.operators.construction import graph_of_edges
from hopweave.operators.convergence import converged_pagerank
from hopweave.plans.scratch import materialize
from hopweave.sources.tables import read_table

# Table version that holds the baseline snapshot, taken before any changes are applied.
BEFORE_CHANGES = 0


def apply_edge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored edge table, and quarantine records with an unknown operation.

    The latest change per (src, dst) pair is also stored, including tombstones, so logs can arrive out of order across
    runs. That state is written first and applied in full, so the next run can recover from an interrupted one.
    """
    change_log = read_table(spark, data_dir, "edge_changes")
    output = JobOutput(spark, "apply_edge_changes", output_dir)
    output.table("quarantine").write(changes.rejected_changes(change_log))
    state_table = output.table("last_changes")
    edge_table = output.table("edges")
    states = state_table.write(
        changes.edge_states(
            change_log, state_table.read() if state_table.exists() else None
        )
    )
    current_edges = (
        edge_table.read()
        if edge_table.exists()
        else read_table(spark, data_dir, "weighted_edges")
    )
    return edge_table.write(changes.apply_states(current_edges, states))


def edge_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the change log into validity intervals (SCD Type 2) for point-in-time lookups of changed edges."""
    history = changes.edge_history(read_table(spark, data_dir, "edge_changes"))
    return JobOutput(spark, "edge_history", output_dir).table("history").write(history)


def refresh_shortest_costs(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored shortest-path costs from the change log, and return the costs that changed."""
    table = JobOutput(spark, "refresh_shortest_costs", output_dir).table(
        f"costs_from_{source}"
    )
    if not table.exists():
        table.write(
            route_upkeep.routing_table(inputs.roads(spark, data_dir), source),
            BEFORE_CHANGES,
        )
    edges = inputs.filter_non_negative_edges(_load_updated_edges(spark, data_dir))
    new_costs = table.write(
        route_upkeep.refresh_routing_table(table.read(), edges, source)
    )
    return route_upkeep.changed_costs(table.read(BEFORE_CHANGES), new_costs)


def refresh_pagerank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored PageRank table from the change log, and return each vertex's old and new rank."""
    table = JobOutput(spark, "refresh_pagerank", output_dir).table("ranks")
    if not table.exists():
        table.write(
            converged_pagerank(
                graph_of_edges(read_table(spark, data_dir, "weighted_edges"))
            ),
            BEFORE_CHANGES,
        )
    new_ranks = table.write(
        converged_pagerank(
            graph_of_edges(_load_updated_edges(spark, data_dir)), start=table.read()
        )
    )
    old_ranks = table.read(BEFORE_CHANGES).selectExpr("id", "pagerank AS old_rank")
    return old_ranks.join(
        new_ranks.selectExpr("id", "pagerank AS new_rank"), "id", "full"
    )


def negative_cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the change log before it goes live: find where the changed network has cycles of negative weight."""
    return route_upkeep.negative_cycles(_load_updated_edges(spark, data_dir))


def _load_updated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = read_table(spark, data_dir, "weighted_edges")
    change_log = read_table(spark, data_dir, "edge_changes")
    return materialize(changes.apply_changes(edges, change_log).drop("changed"))
