"""Jobs on the vertex values of the weighted network: message passing, state updates and max propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.sentences import format_maximum_line
from hopweave.jobs import inputs
from hopweave.jobs.output import JobOutput
from hopweave.operators import construction, maximum, messaging
from hopweave.plans.scratch import materialize
from hopweave.sources.tables import read_table


def valued_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex table, adding any missing edge endpoints with the default value."""
    return inputs.load_valued_network(spark, data_dir).vertices


def dominating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that would propagate a larger value to their destination, with the message each would send."""
    return messaging.dominating_edges(inputs.load_valued_network(spark, data_dir))


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each vertex's value along its outgoing edges, and compute the count, min, max and sum per destination."""
    aggregations = {
        f"msg_{name}": F.expr(f"{name}(msg)") for name in ("count", "min", "max", "sum")
    }
    graph = inputs.load_valued_network(spark, data_dir)
    return messaging.aggregate_messages(
        graph, F.col("src.value"), aggregations, reads_dst=False
    )


def update_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the message feed into the stored vertex state, which tracks each vertex's running maximum and minimum."""
    table = JobOutput(spark, "update_vertices", output_dir).table("vertex_state")
    if table.exists():
        state = table.read()
    else:
        vertices = construction.deduplicate_vertices(
            read_table(spark, data_dir, "valued_vertices")
        )
        state = vertices.selectExpr(
            "id", "value AS old_value", "value AS raised", "value AS lowered"
        )
    updated_state = messaging.update_vertices(
        state,
        read_table(spark, data_dir, "vertex_messages"),
        combine={"largest": F.max("msg"), "smallest": F.min("msg")},
        update={
            "raised": F.greatest("raised", "largest"),
            "lowered": F.least("lowered", "smallest"),
        },
    )
    return table.write(updated_state)


def graph_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with the maximum value, along with their labels."""
    max_vertices = maximum.max_value_vertices(
        inputs.load_valued_network(spark, data_dir)
    )
    labelled_vertices = construction.label_vertices(
        max_vertices, read_table(spark, data_dir, "vertex_labels")
    )
    return labelled_vertices.select("id", "label", "value")


def propagate_max(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate maximum values along directed edges until convergence, and report the global maximum."""
    graph = inputs.load_valued_network(spark, data_dir)
    graph = graph.with_vertices(materialize(graph.vertices))
    max_value = maximum.graph_max(graph)
    propagated_values = maximum.propagate_max(graph)
    JobOutput(spark, "propagate_max", output_dir).note(format_maximum_line(max_value))
    return propagated_values.withColumn("graph_max", F.lit(max_value).cast("int"))


def max_value_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin vertex and hop count of each propagated maximum."""
    return maximum.max_value_origin(inputs.load_valued_network(spark, data_dir))


def propagate(spark: SparkSession, data_dir: str, max_steps: int = 8) -> DataFrame:
    """Run a custom propagation: each step raises a vertex's value by half its largest gap to a higher in-neighbour."""
    graph = inputs.load_valued_network(spark, data_dir)
    return messaging.propagate(
        graph.bare().with_vertices(
            graph.vertices.selectExpr(
                "id", "bigint(value) AS value", "0L AS last_round"
            )
        ),
        send=F.expr(
            "CASE WHEN src.value - dst.value >= 2 THEN (src.value - dst.value) div 2 END"
        ),
        combine=F.max("msg"),
        update={"value": F.expr("value + msg"), "last_round": F.col("step")},
        max_steps=max_steps,
    )
