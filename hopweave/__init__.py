"""Graph analytics on Spark DataFrames.

The most commonly used APIs are re-exported here. The rest are in ``hopweave.operators``, ``hopweave.streaming`` and
``hopweave.jobs``.
"""

from hopweave.errors import (
    GraphError,
    MissingColumnError,
    NegativeCycleError,
    NotConvergedError,
    PredecessorCycleError,
)
from hopweave.graph import Graph
from hopweave.operators.bridges import bridges
from hopweave.operators.components import connected_components, strong_components
from hopweave.operators.construction import (
    graph_of_edges,
    label_vertices,
    property_graph,
    valued_graph,
)
from hopweave.operators.convergence import converged_pagerank
from hopweave.operators.edges import tag_edges
from hopweave.operators.maximum import graph_max, propagate_max
from hopweave.operators.messaging import (
    aggregate_messages,
    propagate,
    triplets,
    update_vertices,
)
from hopweave.operators.pagerank import pagerank, top_ranked
from hopweave.operators.paths import trace_paths
from hopweave.operators.patterns import Pattern, PatternEdge, match_pattern
from hopweave.operators.sharding import assign_shards
from hopweave.operators.shortest import (
    shortest_costs,
    shortest_path_tree,
    shortest_paths,
)
from hopweave.operators.stability import stable_pagerank, stable_ranking
from hopweave.plans.scratch import scratch_scope
from hopweave.session import build_session
from hopweave.sources.text import read_edges, read_vertices

__all__ = [
    "Graph",
    "GraphError",
    "MissingColumnError",
    "NegativeCycleError",
    "NotConvergedError",
    "Pattern",
    "PatternEdge",
    "PredecessorCycleError",
    "aggregate_messages",
    "assign_shards",
    "bridges",
    "build_session",
    "connected_components",
    "converged_pagerank",
    "graph_max",
    "graph_of_edges",
    "label_vertices",
    "match_pattern",
    "pagerank",
    "propagate",
    "propagate_max",
    "property_graph",
    "scratch_scope",
    "shortest_costs",
    "shortest_path_tree",
    "shortest_paths",
    "stable_pagerank",
    "stable_ranking",
    "top_ranked",
    "trace_paths",
    "triplets",
    "update_vertices",
    "valued_graph",
]
