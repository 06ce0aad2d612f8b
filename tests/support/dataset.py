"""Access a directory of input tables as DuckDB views or plain Python values."""

from collections import defaultdict
from functools import cached_property

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hopweave.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def greatest_by_id(pairs):
    """Map each non-null id to its maximum non-null value, or None if all its values are null."""
    values_by_id = defaultdict(list)
    for key, value in pairs:
        if key is not None:
            values_by_id[key] += [] if value is None else [value]
    return {key: max(values, default=None) for key, values in values_by_id.items()}


def non_negative_edges(edges):
    return [
        (src, dst, weight)
        for src, dst, weight in edges
        if weight is not None and weight >= 0
    ]


class Dataset:
    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, tables):
        """Write each table's rows to Parquet. Omitted tables are written empty."""
        for name, ddl in SCHEMAS.items():
            schema = pa.schema(
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            )
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
            )
        return cls(folder)

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(query).to_arrow_table()

    def rows(self, name):
        return [
            tuple(row.values())
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def fields(self, name):
        return [
            tuple(line.split("\t", 1)) for (line,) in self.rows(name) if "\t" in line
        ]

    @cached_property
    def edges(self):
        return self.rows("weighted_edges")

    @cached_property
    def values(self):
        return {
            vertex: 1 for edge in self.edges for vertex in edge[:2]
        } | greatest_by_id(self.rows("valued_vertices"))

    @cached_property
    def roads(self):
        return non_negative_edges(self.edges)

    @cached_property
    def depots(self):
        return dict(self.rows("depots"))

    @cached_property
    def requests(self):
        return {
            request_id: (src, dst)
            for request_id, src, dst, _ in self.rows("route_requests")
        }

    @cached_property
    def changed_edges(self):
        weights_by_pair = defaultdict(list)
        for src, dst, weight in self.edges:
            weights_by_pair[src, dst].append(weight)
        for _, src, dst, op, weight, _ in sorted(
            self.rows("edge_changes"), key=lambda row: (row[5], row[0])
        ):
            if op in ("put", "delete"):
                weights_by_pair[src, dst] = [weight] if op == "put" else []
        return [
            (*pair, weight)
            for pair, weights in weights_by_pair.items()
            for weight in weights
        ]

    @cached_property
    def titles(self):
        return greatest_by_id(self.fields("article_lines"))

    @cached_property
    def links(self):
        return [
            (src, dst)
            for src, dst in self.fields("link_lines")
            if src in self.titles and dst in self.titles
        ]

    @cached_property
    def ages(self):
        return greatest_by_id(
            (person_id, age) for person_id, _, age in self.rows("people")
        )

    @cached_property
    def social(self):
        """Social edges, excluding self-loops and edges with a null endpoint."""
        return [
            row
            for row in self.rows("social_edges")
            if None not in row[:2] and row[0] != row[1]
        ]

    @cached_property
    def friendships(self):
        return [
            (src, dst)
            for src, dst, relationship, _ in self.social
            if relationship == "friend"
        ]
