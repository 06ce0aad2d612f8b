"""Streaming jobs for the weighted network: edge changes, vertex values and route requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.calendar import utc_day
from hopweave.operators.changes import edge_states, latest_states
from hopweave.operators.relaxation import Relaxation
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.joins import lookup
from hopweave.plans.partitioning import fixed_partitioning, shuffle_partitions
from hopweave.plans.scratch import checkpoint, joins_saved, materialize
from hopweave.sources.partitioned import PartitionedTable
from hopweave.sources.store import AppendTable, VersionedTable
from hopweave.streaming.job import (
    StreamJob,
    bucket_of,
    deduplicate_stream,
    merge_batch,
    sum_by_keys,
    week_of,
)

ROUTE_KEYS = ["depot_id", "dst"]


class EdgeState(StreamJob):
    """Maintains the latest state of each changed edge from change events that may arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = PartitionedTable(
            spark, f"{folder}/edge_states", bucket_of("src", "dst"), latest_states
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.states.append(edge_states(batch), batch_id)

    def result(self) -> DataFrame:
        """Return ``(src, dst, live, weight, change_id, changed_at)`` for each changed vertex pair."""
        return self.states.read()


class SpreadMaximum(StreamJob):
    """Incrementally propagates maximum values over ``vertices(id, value)`` from a stream of ``(id, msg)`` messages.

    After the first batch, propagation starts only from vertices whose value a message increases.
    ``adjacency`` holds the graph's edges and must stay open while the job runs.
    """

    def __init__(self, vertices: DataFrame, adjacency: Adjacency, folder: str):
        super().__init__(vertices.sparkSession, folder)
        self._start = vertices.select("id", "value")
        self._adjacency = adjacency
        self.values = VersionedTable(self.spark, f"{folder}/values")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        max_messages = batch.groupBy("id").agg(F.expr("max(msg) AS msg"))

        def propagate_max(state: DataFrame | None) -> DataFrame:
            vertices, active_expr = (
                (self._start, "true")
                if state is None
                else (state, "value IS NULL OR msg > value")
            )
            # Keep the batch on the left side of the join so that propagation runs in the batch's session.
            seeds = max_messages.join(vertices, "id", "right").selectExpr(
                "id",
                "greatest(value, msg) AS value",
                f"({active_expr}) IS TRUE AS active",
            )
            converged = Relaxation(self._adjacency, seeds, best="max").settle()
            return vertices.select("id").join(converged.values, "id", "left")

        merge_batch(self.values, batch_id, propagate_max)

    def result(self) -> DataFrame:
        """Return the fully propagated ``(id, value)`` for each vertex."""
        return self.values.read()


class RouteQuotes(StreamJob):
    """Quotes each request from a depot once, using ``costs(depot_id, id, cost)``, and maintains daily totals."""

    def __init__(self, costs: DataFrame, folder: str):
        super().__init__(costs.sparkSession, folder)
        # Partition and sort the costs once so that each batch shuffles only its own requests.
        num_partitions = shuffle_partitions(self.spark)
        routes = costs.selectExpr("depot_id", "id AS dst", "cost")
        with joins_saved(routes) as route_costs, fixed_partitioning(
            self.spark, num_partitions
        ):
            self._costs = checkpoint(
                route_costs.repartition(num_partitions, *ROUTE_KEYS), ROUTE_KEYS
            ).frame
        self._depots = materialize(self._costs.select("depot_id").distinct())
        self.quotes = AppendTable(self.spark, f"{folder}/quotes")
        sum_daily = sum_by_keys("request_date", "depot_id")
        self.totals = PartitionedTable(
            self.spark, f"{folder}/daily_totals", week_of("request_date"), sum_daily
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        request_date = utc_day("requested_at").alias("request_date")
        requests = stream.select(
            "request_id", F.expr("src AS depot_id"), "dst", request_date
        )
        return deduplicate_stream(
            requests.join(self._depots, "depot_id", "left_semi").select(
                requests.columns
            )
        )

    def costs_of(self, requests: DataFrame) -> DataFrame:
        """Return ``(depot_id, dst, cost)`` per distinct route in ``requests(depot_id, dst)``, if the route exists."""
        return requests.select(*ROUTE_KEYS).distinct().join(self._costs, ROUTE_KEYS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        quotes = lookup(batch, self.costs_of(batch), ROUTE_KEYS, "left")
        self.quotes.append(quotes, batch_id)
        daily_totals = quotes.groupBy("request_date", "depot_id").agg(
            F.expr("count(1) AS request_count"),
            F.expr("count(cost) AS quoted_count"),
            F.expr("coalesce(sum(cost), 0) AS total_cost"),
        )
        self.totals.append(daily_totals, batch_id)

    def result(self) -> DataFrame:
        """Return ``(request_date, depot_id, request_count, quoted_count, total_cost)`` per UTC day and depot."""
        return self.totals.read()
