"""Find every match of a small edge pattern (motif) in a property graph.

Matches are extended one vertex at a time. When several required edges lead to the next vertex, each partial match scans
the shortest of their adjacency lists and probes the others. This avoids generating all pairs of a hub's neighbours only
to filter them later, regardless of the order in which the edges of a triangle or other clique are written.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph, require_columns
from hopweave.plans.joins import block_join, lookup
from hopweave.plans.scratch import materialize


class PatternEdge(NamedTuple):
    """An edge from the variable ``src`` to the variable ``dst``. A ``relationship`` of None matches any type."""

    src: str
    relationship: str | None
    dst: str

    @property
    def ends(self) -> set[str]:
        """The edge's endpoint variables (only one for a self-loop)."""
        return {self.src, self.dst}


@dataclass(frozen=True)
class Pattern:
    """A pattern of ``required`` and ``absent`` edges between variables that bind to distinct vertices.

    The required edges must connect all variables. ``condition`` filters on their attributes, as in ``a.age > b.age``;
    a null result does not match.
    """

    required: Sequence[PatternEdge]
    absent: Sequence[PatternEdge] = ()
    condition: Column | str = "true"

    def __post_init__(self) -> None:
        if not self.required:
            raise ValueError("a pattern needs at least one required edge")
        names = {name for edge in (*self.required, *self.absent) for name in edge.ends}
        if invalid := sorted(
            name for name in names if not re.fullmatch(r"[a-z][a-z0-9_]*", name)
        ):
            raise ValueError(
                f"variables must be lower-case names that start with a letter, not {invalid}"
            )
        if disconnected := sorted(names - set(self.variables)):
            raise ValueError(
                f"no required edges connect {disconnected} to {self.variables}"
            )

    @property
    def variables(self) -> list[str]:
        """The variables in matching order, chosen greedily by most required edges to those already bound."""
        bound = [self.required[0].src]
        while frontier := [
            name
            for edge in self.required
            if edge.ends & {*bound}
            for name in edge.ends - {*bound}
        ]:
            bound.append(max(frontier, key=frontier.count))
        return bound


def match_pattern(graph: Graph, pattern: Pattern) -> DataFrame:
    """Return one row per match, with each variable's vertex in a struct column of the same name.

    Duplicate edges count once. A symmetric pattern matches once per symmetric assignment of its variables.
    """
    vertices = materialize(graph.vertices)
    relationships = {edge.relationship for edge in (*pattern.required, *pattern.absent)}
    pairs = {
        relationship: materialize(_distinct_pairs(graph.edges, relationship))
        for relationship in relationships
    }

    matches, bound = None, set()
    for name in pattern.variables:
        bound.add(name)
        required, absent = (
            [edge for edge in edges if name in edge.ends and edge.ends <= bound]
            for edges in (pattern.required, pattern.absent)
        )
        join_edges = [edge for edge in required if edge.src != edge.dst]
        candidates = vertices.select(
            F.col("id").alias(_id_column(name)), F.struct("*").alias(name)
        )
        matches = (
            _extend_matches(matches, name, join_edges, pairs)
            if join_edges
            else candidates
        )
        for other in sorted(bound - {name}):
            matches = matches.filter(f"{_id_column(name)} <> {_id_column(other)}")
        unchecked = [edge for edge in required if [edge] != join_edges]
        for edges, how in ((unchecked, "left_semi"), (absent, "left_anti")):
            for edge in edges:
                matches = _probe(matches, edge, pairs[edge.relationship], how)
        if join_edges:
            matches = lookup(matches, candidates, _id_column(name))
    # Catalyst pushes each predicate of the condition down to the first join where all its variables are bound.
    return matches.select(*pattern.variables).filter(pattern.condition)


def _id_column(variable: str) -> str:
    return f"_id_{variable}"


def _distinct_pairs(edges: DataFrame, relationship: str | None) -> DataFrame:
    if relationship is not None:
        require_columns(edges, ["relationship"], "the edge table")
        edges = edges.filter(F.col("relationship") == relationship)
    return edges.select("src", "dst").dropna().distinct()


def _extend_matches(
    matches: DataFrame,
    name: str,
    join_edges: Sequence[PatternEdge],
    pairs: dict[str | None, DataFrame],
) -> DataFrame:
    """Extend each partial match by binding ``name`` to every id in the shortest adjacency list among ``join_edges``."""
    adjacency_lists, choices = [], []
    for index, edge in enumerate(join_edges):
        bound, near, far = (
            (edge.src, "src", "dst") if edge.dst == name else (edge.dst, "dst", "src")
        )
        table = pairs[edge.relationship].selectExpr(
            f"{near} AS {_id_column(bound)}", f"{far} AS {_id_column(name)}"
        )
        if len(join_edges) == 1:
            return block_join(matches, table, _id_column(bound))
        join_key = f"struct({index} AS edge, {_id_column(bound)} AS owner) AS _list"
        adjacency_lists.append(table.selectExpr(join_key, _id_column(name)))
        matches = lookup(
            matches,
            table.groupBy(_id_column(bound)).agg(F.expr(f"count(1) AS _size_{index}")),
            _id_column(bound),
        )
        choices.append(f"struct(_size_{index} AS size, {join_key})")
    shortest = matches.withColumn("_list", F.expr(f"least({', '.join(choices)})._list"))
    shortest = shortest.drop(*(f"_size_{index}" for index in range(len(join_edges))))
    return block_join(shortest, reduce(DataFrame.union, adjacency_lists), "_list").drop(
        "_list"
    )


def _probe(
    matches: DataFrame, edge: PatternEdge, pairs: DataFrame, how: str
) -> DataFrame:
    if edge.src == edge.dst:
        return lookup(
            matches,
            pairs.filter("src = dst").selectExpr(f"src AS {_id_column(edge.src)}"),
            _id_column(edge.src),
            how,
        )
    join_keys = [_id_column(edge.src), _id_column(edge.dst)]
    return lookup(matches, pairs.toDF(*join_keys), join_keys, how)
