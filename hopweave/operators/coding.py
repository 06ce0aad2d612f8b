"""Integer surrogate keys for vertex ids."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hopweave.graph import Graph
from hopweave.operators.construction import graph_of_edges
from hopweave.operators.edges import undirected_pairs
from hopweave.plans.joins import upsert_columns, lookup, lookup_ends
from hopweave.plans.ordering import number_rows
from hopweave.plans.scratch import materialize

TARGETS_PER_CHUNK = 100_000


class EncodedGraph:
    """A materialized copy of a graph with its ids replaced by order-preserving 64-bit codes.

    Iterative algorithms shuffle ids many times. Codes are smaller than strings, and aggregates such as
    ``min`` over them need no sort. Ids that are already 64-bit integers are used as is. Edges with an
    unknown endpoint are dropped.
    """

    def __init__(self, graph: Graph):
        self._graph = graph
        id_fields = [
            graph.vertices.schema["id"],
            graph.edges.schema["src"],
            graph.edges.schema["dst"],
        ]
        self._is_identity = all(field.dataType == LongType() for field in id_fields)
        if self._is_identity and graph.complete:
            self.edges = graph.edges
        else:
            self.edges = materialize(self.encode(graph.edges, "src", "dst"))

    @cached_property
    def _vertices(self) -> DataFrame:
        if self._is_identity:
            return materialize(self._graph.vertices).withColumn("_code", F.col("id"))
        return number_rows(self._graph.vertices, ["id"], "_code")

    @property
    def ids(self) -> DataFrame:
        """The encoded ``id`` of every vertex."""
        return self._vertices.selectExpr("_code AS id")

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with their codes, dropping rows with an unknown vertex id."""
        return self._translate(df, columns, "id", "_code")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the non-null codes in ``columns`` with the original ids."""
        return df if self._is_identity else self._translate(df, columns, "_code", "id")

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join ``results``, which has one row per encoded ``id``, onto the original vertex rows."""
        return upsert_columns(
            self._vertices, results.withColumnRenamed("id", "_code"), "_code", how
        ).drop("_code")

    def _translate(
        self,
        df: DataFrame,
        columns: tuple[str, ...],
        key_column: str,
        value_column: str,
    ) -> DataFrame:
        for column in columns:
            id_mapping = self._vertices.selectExpr(
                f"{key_column} AS `{column}`", f"{value_column} AS _translation"
            )
            select_exprs = [
                f"_translation AS `{name}`" if name == column else f"`{name}`"
                for name in df.columns
            ]
            df = lookup(df, id_mapping, column).selectExpr(*select_exprs)
        return df


def simple_graph(edges: DataFrame) -> EncodedGraph:
    """Build an encoded simple graph with no isolated vertices and one edge per neighbour pair, ``src < dst``."""
    return EncodedGraph(graph_of_edges(materialize(undirected_pairs(edges))))


def dense_index(vertices: DataFrame) -> DataFrame:
    """Return an ``(id, idx)`` mapping that assigns contiguous zero-based indices in id order."""
    return number_rows(vertices.select("id"), ["id"], "idx", start=0)


def adjacency_lists(
    edges: DataFrame, id_mapping: DataFrame, piece_size: int = TARGETS_PER_CHUNK
) -> DataFrame:
    """Return ``(id, idx, targets)`` per vertex, listing each edge's destination idx, ascending and space-separated.

    Duplicate edges are pre-aggregated, and a high-degree vertex's list is sorted and formatted in chunks by
    separate tasks. Only the finished chunks are combined into the single row that the format requires.
    """
    edge_counts = lookup_ends(edges.groupBy("src", "dst").count(), id_mapping)
    chunks = (
        edge_counts.selectExpr(
            "src_idx AS idx",
            f"dst_idx div {piece_size} AS piece",
            "dst_idx",
            "rtrim(repeat(string(dst_idx) || ' ', int(count))) AS text",
        )
        .groupBy("idx", "piece")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(dst_idx, text))).text, ' ') AS text"
            )
        )
    )
    target_lists = chunks.groupBy("idx").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(piece, text))).text, ' ') AS targets"
        )
    )
    return id_mapping.join(target_lists, "idx", "left").selectExpr(
        "id", "idx", "coalesce(targets, '') AS targets"
    )
