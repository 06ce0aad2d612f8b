"""Bridge detection: find the edges whose removal disconnects a component.

Every bridge is in every spanning forest, and each forest edge cuts its component into two sides. Assign each edge a
random fingerprint and each vertex the XOR of its incident edges' fingerprints. XORing the vertices on one side cancels
the internal edges and leaves those that cross the cut, so an edge is a bridge if that XOR equals its own fingerprint.
There are no false negatives, and a false positive requires a 128-bit collision.

The forest is built level by level from shallow trees, each of which is contracted into one node of the next level. The
node count at least halves per level, so the number of passes is logarithmic in the graph size, regardless of path and
cycle lengths.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.coding import simple_graph
from hopweave.operators.edges import explode_endpoints
from hopweave.operators.paths import trace_paths
from hopweave.plans.joins import lookup, lookup_ends
from hopweave.plans.scratch import materialize, save, compute_and_save

# The two 64-bit halves of a fingerprint.
FINGERPRINT_COLUMNS = ("mark_0", "mark_1")


@dataclass(frozen=True)
class _ForestLevel:
    """The trees at one contraction level.

    For each ``id``, ``nodes`` holds its vertex count (``size``) and fingerprint, ``hooks`` the edge to its parent
    (``pred``), and ``paths`` its ancestors. An edge's ``src_trail`` and ``dst_trail`` list the node containing that
    endpoint at each level so far.
    """

    nodes: DataFrame
    hooks: DataFrame
    paths: DataFrame


def bridges(edges: DataFrame) -> DataFrame:
    """Return ``(low_id, high_id, low_side, high_side)`` for each edge that is not part of a cycle.

    Edges are treated as undirected and deduplicated; self-loops and edges with a null id are ignored. ``low_side`` and
    ``high_side`` count the vertices still connected to each endpoint once the edge is removed, including the endpoint.
    """
    return compute_and_save(_bridges, edges).frame


def _bridges(edges: DataFrame) -> DataFrame:
    encoded = simple_graph(edges)
    links = encoded.edges.selectExpr(
        "src", "dst", "array(src) AS src_trail", "array(dst) AS dst_trail"
    )
    fingerprinted_edges = encoded.edges.withColumns(
        {
            column: F.expr(_fingerprint(column, "src", "dst"))
            for column in FINGERPRINT_COLUMNS
        }
    )
    vertices = (
        explode_endpoints(fingerprinted_edges, *FINGERPRINT_COLUMNS)
        .groupBy("id")
        .agg(*(F.bit_xor(column).alias(column) for column in FINGERPRINT_COLUMNS))
    )
    levels = _build_forest_levels(
        vertices.selectExpr("id", "1L AS size", *FINGERPRINT_COLUMNS), links
    )

    zero_exprs = [
        f"0L AS {name}" for name in ("src_side", "dst_side", *FINGERPRINT_COLUMNS)
    ]
    cuts = links.selectExpr("src_trail", "dst_trail", *zero_exprs).limit(0)
    for level_index, level in reversed(list(enumerate(levels))):
        cuts = cuts.unionByName(
            materialize(_aggregate_cut_sides(level, level_index, cuts))
        )

    src_struct, dst_struct = (
        f"struct({endpoint}_trail[0] AS id, {endpoint}_side AS side)"
        for endpoint in ("src", "dst")
    )
    canonical_cuts = cuts.selectExpr(
        f"least({src_struct}, {dst_struct}) AS low",
        f"greatest({src_struct}, {dst_struct}) AS high",
        *FINGERPRINT_COLUMNS,
    )
    bridge_cuts = canonical_cuts.filter(
        " AND ".join(
            f"{column} = {_fingerprint(column, 'low.id', 'high.id')}"
            for column in FINGERPRINT_COLUMNS
        )
    )
    bridge_edges = bridge_cuts.selectExpr(
        "low.id AS low_id",
        "high.id AS high_id",
        "low.side AS low_side",
        "high.side AS high_side",
    )
    return encoded.decode(bridge_edges, "low_id", "high_id")


def _fingerprint(salt: str, low: str, high: str) -> str:
    return f"xxhash64('{salt}', {low}, {high})"


def _aggregate_nodes(nodes: DataFrame, *keys: str) -> DataFrame:
    return nodes.groupBy(*keys).agg(
        F.expr("sum(size) AS size"),
        *(F.bit_xor(column).alias(column) for column in FINGERPRINT_COLUMNS),
    )


def _build_forest_levels(nodes: DataFrame, links: DataFrame) -> list[_ForestLevel]:
    """Build the contraction levels bottom-up. Any single edge between two trees is enough for the next level."""
    levels, saved_edges = [], None
    while saved_edges is None or saved_edges.rows:
        parent_links = compute_and_save(_select_parent_links, links).frame
        level = _ForestLevel(
            materialize(nodes), parent_links, trace_paths(parent_links)
        )
        levels.append(level)
        roots = level.paths.select("id", "root_id")
        nodes = _aggregate_nodes(
            level.nodes.join(roots, "id"), "root_id"
        ).withColumnRenamed("root_id", "id")
        src_struct, dst_struct = (
            f"struct({endpoint}_root_id AS id, array_append({endpoint}_trail, {endpoint}_root_id) AS trail)"
            for endpoint in ("src", "dst")
        )
        contracted_edges = (
            lookup_ends(links, roots)
            .filter("src_root_id <> dst_root_id")
            .selectExpr(
                f"least({src_struct}, {dst_struct}) AS low",
                f"greatest({src_struct}, {dst_struct}) AS high",
            )
            .groupBy(F.expr("low.id AS src"), F.expr("high.id AS dst"))
            .agg(
                F.expr(
                    "min(struct(low.trail AS src_trail, high.trail AS dst_trail)) AS link"
                )
            )
        )
        previous_edges = saved_edges
        saved_edges = save(contracted_edges.select("src", "dst", "link.*"))
        if previous_edges:
            previous_edges.discard()
        links = saved_edges.frame
    return levels


def _select_parent_links(links: DataFrame) -> DataFrame:
    """Return ``(id, pred, src_trail, dst_trail)``, each node's edge to its neighbour with the lowest hash.

    The hash is a pseudo-random priority that decreases every two hops, which keeps the trees shallow. The only
    possible cycles are two nodes that select each other, in which case the smaller id becomes the root.
    """
    bidirectional_edges = links.selectExpr(
        "stack(2, src, dst, src_trail, dst_trail, dst, src, dst_trail, src_trail) AS (id, pred, src_trail, dst_trail)"
    )
    min_hash_edges = bidirectional_edges.groupBy("id").agg(
        F.expr("min_by(struct(pred, src_trail, dst_trail), xxhash64(pred)) AS link")
    )
    parent_links = materialize(min_hash_edges.select("id", "link.*"))
    return lookup(
        parent_links, parent_links.selectExpr("id AS pred", "pred AS onward"), "pred"
    ).selectExpr(
        "id",
        "if(onward = id AND id < pred, NULL, pred) AS pred",
        "src_trail",
        "dst_trail",
    )


def _aggregate_cut_sides(
    level: _ForestLevel, level_index: int, higher_cuts: DataFrame
) -> DataFrame:
    """Compute the side sizes and fingerprint of the cut at each parent edge, given the cuts from higher levels.

    The far side of a higher-level edge is attributed to the node containing its near endpoint. Aggregating a subtree
    then gives one side of its parent edge, and aggregating a whole tree gives its component.
    """
    far_sides = higher_cuts.selectExpr(
        f"stack(2, src_trail[{level_index}], dst_side, dst_trail[{level_index}], src_side) AS (id, size)",
        *FINGERPRINT_COLUMNS,
    )
    node_totals = _aggregate_nodes(level.nodes.unionByName(far_sides), "id").join(
        level.paths, "id"
    )
    subtrees = _aggregate_nodes(
        node_totals.selectExpr(
            "explode(path) AS id", "root_id", "size", *FINGERPRINT_COLUMNS
        ),
        "id",
        "root_id",
    )
    component_sizes = node_totals.groupBy("root_id").agg(F.expr("sum(size) AS total"))
    return (
        lookup(subtrees, component_sizes, "root_id")
        .join(level.hooks.filter("pred IS NOT NULL"), "id")
        .selectExpr(
            "src_trail",
            "dst_trail",
            "size AS src_side",
            "total - size AS dst_side",
            *FINGERPRINT_COLUMNS,
        )
    )
