"""Graph type backed by vertex and edge DataFrames."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from hopweave.errors import MissingColumnError
from hopweave.plans.joins import lookup_ends

PREVIEW_ROWS = 20


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnError`` if ``df`` lacks any of ``columns``, using ``table_name`` in the message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table_name} must have the columns {missing}, but has only {df.columns}"
        )


@dataclass(frozen=True)
class Graph:
    """A directed multigraph.

    ``vertices`` has one row per non-null ``id``, and ``edges`` one row per edge from ``src`` to
    ``dst``. Any other columns are attributes. Algorithms ignore dangling edges (those with an endpoint
    missing from ``vertices``); ``complete`` declares that there are none, so the check can be skipped.
    """

    vertices: DataFrame
    edges: DataFrame
    complete: bool = False

    def __post_init__(self) -> None:
        require_columns(self.vertices, ["id"], "the vertex table")
        require_columns(self.edges, ["src", "dst"], "the edge table")

    def with_vertices(self, vertices: DataFrame) -> "Graph":
        """Return a copy with a new vertex table, which must contain the same vertex ids."""
        return Graph(vertices, self.edges, self.complete)

    def with_edges(self, edges: DataFrame) -> "Graph":
        """Return a copy with a new edge table, which must contain the same edges or a subset of them."""
        return Graph(self.vertices, edges, self.complete)

    def resolved(self) -> "Graph":
        """Return the graph without edges that have a null or unknown endpoint."""
        if self.complete:
            return self
        return Graph(
            self.vertices,
            lookup_ends(self.edges, self.vertices.select("id")),
            complete=True,
        )

    def subgraph(
        self, vertices: Column | str | None = None, edges: Column | str | None = None
    ) -> "Graph":
        """Filter vertices and edges by the given predicates, then drop dangling edges."""
        filtered_edges = self.edges if edges is None else self.edges.filter(edges)
        if vertices is None:
            return self.with_edges(filtered_edges).resolved()
        return Graph(self.vertices.filter(vertices), filtered_edges).resolved()

    def bare(self) -> "Graph":
        """Return the graph without attribute columns."""
        return Graph(
            self.vertices.select("id"), self.edges.select("src", "dst"), self.complete
        )

    def describe(self) -> str:
        """Return the vertex and edge schemas on one line."""
        return f"vertices: {self.vertices.schema.simpleString()}, edges: {self.edges.schema.simpleString()}"

    def show(self, num_rows: int = PREVIEW_ROWS) -> None:
        """Print a preview of the edges and vertices."""
        self.edges.show(num_rows)
        self.vertices.show(num_rows)
