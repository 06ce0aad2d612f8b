"""Pregel-style message passing with user-defined rules.

The rules are column expressions, so they run inside Spark's generated code:

* ``send`` reads the structs ``src``, ``edge`` and ``dst`` of a triplet; null sends nothing.
* ``combine`` aggregates the column ``msg`` over the messages to one vertex.
* ``update`` reads the vertex's columns and the combined message.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.plans.joins import lookup
from hopweave.plans.scratch import save
from hopweave.plans.supersteps import Supersteps
from hopweave.plans.triplets import TripletView

# A checkpoint inherits Catalyst's size estimate, which is cubed by the joins in each superstep.
# Saving the table resets the estimate to the actual size before computing it noticeably slows down planning.
STEPS_PER_SAVE = 8


def triplets(graph: Graph) -> DataFrame:
    """Return one row per edge whose endpoints both exist, with the structs ``src``, ``edge`` and ``dst``."""
    return _join_endpoints(graph, ["src", "dst"]).select("src", "edge", "dst")


def send_messages(graph: Graph, send: Column, reads_dst: bool = True) -> DataFrame:
    """Return ``(src, dst, msg)`` for every edge where ``send`` is not null.

    If ``send`` does not read ``dst``, pass ``reads_dst=False`` to skip a join when ``graph.complete`` is true.
    """
    return _messages(
        _join_endpoints(
            graph, ["src"] if graph.complete and not reads_dst else ["src", "dst"]
        ),
        send,
    )


def aggregate_messages(
    graph: Graph, send: Column, combine: Mapping[str, Column], reads_dst: bool = True
) -> DataFrame:
    """Return one row per ``id`` that receives a message, with a column for each aggregate in ``combine``."""
    return _combine(
        send_messages(graph, send, reads_dst).withColumnRenamed("dst", "id"), combine
    )


def update_vertices(
    vertices: DataFrame,
    messages: DataFrame,
    combine: Mapping[str, Column],
    update: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``messages(id, msg)`` and update the columns of ``vertices`` named in ``update``.

    ``update`` can reference each aggregate in ``combine`` by name. A vertex without a non-null
    message is left unchanged, and messages to unknown ids are ignored.
    """
    combined = _combine(messages.filter("msg IS NOT NULL"), combine)
    return _apply_update(vertices, combined, update).drop("_received")


def dominating_edges(graph: Graph, column: str = "value") -> DataFrame:
    """Return ``(src, dst, msg)`` for edges whose source value exceeds the destination's or is the only non-null one."""
    src_value = F.col("src")[column]
    dst_value = F.col("dst")[column]
    return send_messages(
        graph, F.when(dst_value.isNull() | (src_value > dst_value), src_value)
    )


def propagate(
    graph: Graph,
    send: Column,
    combine: Column,
    update: Mapping[str, Column],
    max_steps: int | None = None,
    initial: Column | None = None,
) -> DataFrame:
    """Run the rules in synchronous supersteps and return the final vertex table.

    Every edge may send in the first superstep, and afterwards only edges whose source has just
    received a message. ``update`` reads the combined message as ``msg`` and the 1-based superstep
    number as ``step``. The run ends when nothing is sent, or after ``max_steps``. If ``initial`` is
    given, all vertices first receive it as the message of step 0.
    """
    vertices = graph.vertices
    if initial is not None:
        with_initial_msg = vertices.withColumns({"msg": initial, "step": F.lit(0)})
        vertices = with_initial_msg.withColumns(dict(update)).select(*vertices.columns)
    counter = itertools.count(1)

    with TripletView(graph.edges) as view:

        def step(state: DataFrame) -> DataFrame:
            vertex_df = state.drop("_received")
            senders = state.filter("_received").drop("_received")
            messages = _messages(
                view.between(senders, vertex_df), send
            ).withColumnRenamed("dst", "id")
            return _apply_update(
                vertex_df,
                _combine(messages, {"msg": combine, "step": F.lit(next(counter))}),
                update,
            )

        run = Supersteps(
            vertices.withColumn("_received", F.lit(True)), step, view.partitions
        )
        while (max_steps is None or run.steps < max_steps) and run.measured.get(
            "receivers"
        ) != 0:
            saved_state = save(run.state) if run.steps % STEPS_PER_SAVE == 0 else None
            run.state = saved_state.frame if saved_state else run.state
            run.advance(1, receivers=F.count_if("_received"))
            if saved_state:
                saved_state.discard()
    return run.state.drop("_received")


def _join_endpoints(graph: Graph, endpoints: Sequence[str]) -> DataFrame:
    df = graph.edges.selectExpr("src AS src_id", "dst AS dst_id", "struct(*) AS edge")
    for end in endpoints:
        df = lookup(
            df,
            graph.vertices.selectExpr(f"id AS {end}_id", f"struct(*) AS {end}"),
            f"{end}_id",
        )
    return df


def _messages(triplet_df: DataFrame, send: Column) -> DataFrame:
    messages = triplet_df.select(
        F.expr("src_id AS src"), F.expr("dst_id AS dst"), send.alias("msg")
    )
    return messages.filter("msg IS NOT NULL")


def _combine(messages: DataFrame, combine: Mapping[str, Column]) -> DataFrame:
    return messages.groupBy("id").agg(
        *(aggregate.alias(name) for name, aggregate in combine.items())
    )


def _apply_update(
    vertices: DataFrame, combined: DataFrame, update: Mapping[str, Column]
) -> DataFrame:
    invalid_cols = sorted(set(update) - (set(vertices.columns) - {"id"}))
    if invalid_cols:
        raise ValueError(
            f"only attributes of the vertices can be updated, not {invalid_cols}"
        )
    received = F.expr("_received IS NOT NULL")
    updated_cols = {
        name: F.when(received, rule).otherwise(F.col(name))
        for name, rule in update.items()
    }
    joined = vertices.join(combined.withColumn("_received", F.lit(True)), "id", "left")
    return joined.withColumns(updated_cols | {"_received": received}).select(
        *vertices.columns, "_received"
    )
