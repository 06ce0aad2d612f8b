"""Suggest new neighbours, ranked by the number of mutual neighbours.

Candidate pairs are generated from the neighbours of each non-hub vertex. Doing the same for a hub would
produce far too many pairs. Instead, all vertices adjacent to the same hubs share shortlists of the
candidates with the most of those hubs in common. The result is exact in both cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.coding import simple_graph
from hopweave.operators.edges import to_bidirectional_edges
from hopweave.plans.joins import block_join, lookup
from hopweave.plans.ordering import number_within, top_per_group
from hopweave.plans.partitioning import shuffle_partitions
from hopweave.plans.scratch import materialize, save

# A vertex with more neighbours than this is a hub. The threshold only affects performance.
HUB_DEGREE = 500

# Number of a vertex's hubs, by descending degree, that get their own shortlist. The remaining hubs share one.
LEADING_HUBS = 8


def suggest_neighbours(
    edges: DataFrame, k: int = 5, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return ``(id, position, candidate, mutual)``: each id's ``k`` non-neighbours with the most mutual neighbours.

    Ties are broken by ascending candidate id. Edge direction, duplicate edges and self-loops are ignored.
    """
    encoded = simple_graph(edges)
    suggestions = rank_by_mutual_neighbours(encoded.edges, k, hub_degree)
    return encoded.decode(
        suggestions.select("id", "position", "candidate", "mutual"), "id", "candidate"
    )


def rank_by_mutual_neighbours(
    edges: DataFrame, k: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return ``(id, position, candidate, mutual, closeness)`` suggestions for the undirected ``edges(src, dst)``.

    ``mutual`` counts all mutual neighbours, and ``closeness`` sums 1 / degree over them.
    """
    return top_per_group(
        _mutual_counts(edges, k, hub_degree), ["id"], [F.desc("mutual"), "candidate"], k
    )


def generate_two_hop_pairs(neighbours: DataFrame, hub_degree: int) -> DataFrame:
    """Pair the ids of each non-hub ``via`` in ``neighbours(id, via, degree)`` as ``(id, candidate, mutual, closeness)``."""
    return (
        neighbours.filter(f"degree BETWEEN 2 AND {hub_degree}")
        # The output pairs far outnumber the input rows, so Spark must not coalesce these partitions by size.
        .repartition(shuffle_partitions(neighbours.sparkSession), "via")
        .groupBy("via")
        .agg(F.expr("collect_list(id) AS ids"), F.expr("1 / count(1) AS closeness"))
        .selectExpr("explode(ids) AS id", "ids", "closeness")
        .selectExpr("id", "explode(ids) AS candidate", "1L AS mutual", "closeness")
    )


def _mutual_counts(edges: DataFrame, k: int, hub_degree: int) -> DataFrame:
    """Score every pair with a non-hub mutual neighbour, and at least the hub-only pairs that can reach a top ``k``."""
    neighbours = to_bidirectional_edges(edges).selectExpr("src AS id", "dst AS via")
    degrees = save(
        neighbours.groupBy("id").agg(F.expr("count(1) AS degree")),
        hubs=F.expr(f"any(degree > {hub_degree})"),
    )
    neighbours = lookup(neighbours, degrees.frame.toDF("via", "degree"), "via")

    two_hop_pairs = generate_two_hop_pairs(neighbours, hub_degree)
    if not degrees.metrics["hubs"]:
        return _aggregate_non_neighbours(two_hop_pairs, edges)

    hubs_by_degree = F.expr(
        "sort_array(collect_list(struct(degree, via)), false) AS hubs"
    )
    hub_sets = materialize(
        neighbours.filter(f"degree > {hub_degree}").groupBy("id").agg(hubs_by_degree)
    )
    shortlisted = _shortlist_hub_candidates(
        hub_sets.selectExpr("id", "hubs.via AS hubs"), degrees.frame, k
    )
    shortlisted = shortlisted.selectExpr("id", "candidate", "0L", "0D")
    scores = lookup(
        _aggregate_non_neighbours(two_hop_pairs.union(shortlisted), edges),
        hub_sets,
        "id",
        "left",
    )
    with_hubs = lookup(
        scores, hub_sets.toDF("candidate", "theirs"), "candidate", "left"
    )
    return with_hubs.withColumn(
        "shared", F.expr("coalesce(array_intersect(hubs, theirs), array())")
    ).selectExpr(
        "id",
        "candidate",
        "mutual + size(shared) AS mutual",
        "aggregate(shared.degree, closeness, (sum, degree) -> sum + 1 / degree) AS closeness",
    )


def _aggregate_non_neighbours(
    candidate_pairs: DataFrame, edges: DataFrame
) -> DataFrame:
    """Sum the scores of each candidate pair, filtering out existing neighbours in the same shuffle."""
    existing = to_bidirectional_edges(edges).selectExpr(
        "src AS id", "dst AS candidate", "true AS known"
    )
    return (
        candidate_pairs.filter("id <> candidate")
        .unionByName(existing, allowMissingColumns=True)
        .groupBy("id", "candidate")
        .agg(
            F.expr("sum(mutual) AS mutual"),
            F.expr("sum(closeness) AS closeness"),
            F.expr("max(known) AS known"),
        )
        .filter("known IS NULL")
        .drop("known")
    )


def _shortlist_hub_candidates(
    hub_sets: DataFrame, degrees: DataFrame, k: int
) -> DataFrame:
    """Return the top ``(id, candidate)`` by common hubs alone, enough to leave ``k`` besides the id and its neighbours.

    Vertices with the same hubs form a hub group (``circle``). A group uses one shortlist per prefix of its hubs,
    which ranks only the neighbours of that prefix's last hub: a good candidate is on the shortlist of the
    lowest-degree common hub. The higher a hub's degree, the fewer prefixes end in it, and the largest hub has a
    single shortlist. Lengths are rounded up to a power of two, so that vertices of similar degree share shortlists.
    """
    hub_groups = materialize(hub_sets.groupBy("hubs").agg(F.expr("min(id) AS circle")))
    members = lookup(hub_sets, hub_groups, "hubs").join(degrees, "id")
    members = members.selectExpr(
        "id", "circle", f"shiftleft(1L, int(ceil(log2(degree + {k + 1})))) AS length"
    )
    members = number_within(members, ["circle"], ["id"], "seat")

    prefixes = hub_groups.selectExpr(
        "*", f"explode(sequence(1, least(size(hubs), {LEADING_HUBS + 1}))) AS last"
    ).selectExpr(
        "circle",
        "slice(hubs, 1, last - 1) AS larger",
        f"slice(hubs, last, if(last > {LEADING_HUBS}, size(hubs), 1)) AS probed",
    )
    shortlists = materialize(
        prefixes.drop("circle")
        .distinct()
        .withColumn("list", F.monotonically_increasing_id())
    )
    assignments = lookup(
        members, lookup(prefixes, shortlists, ["larger", "probed"]), "circle"
    ).select("id", "list", "length")
    assignments = materialize(assignments)

    overlaps = lookup(
        _count_common_hubs(shortlists, hub_groups),
        assignments.drop("id").distinct(),
        "list",
    )
    return lookup(
        assignments, _ranked(materialize(overlaps), members), ["list", "length"]
    ).select("id", "candidate")


def _count_common_hubs(shortlists: DataFrame, hub_groups: DataFrame) -> DataFrame:
    """Return ``(list, circle, common)``: how many hubs a shortlist shares with each group adjacent to a probed hub."""
    probes = shortlists.selectExpr("list", "larger", "explode(probed) AS hub")
    matches = block_join(
        probes, hub_groups.selectExpr("circle", "explode(hubs) AS hub"), "hub"
    )
    return lookup(
        matches.groupBy("list", "larger", "circle").count(), hub_groups, "circle"
    ).selectExpr(
        "list", "circle", "count + size(array_intersect(larger, hubs)) AS common"
    )


def _ranked(overlaps: DataFrame, members: DataFrame) -> DataFrame:
    """Rank ``(list, length, candidate)`` rows. A hub group's members tie, so only its ``length`` smallest ids qualify."""
    ranked_members = members.selectExpr("circle", "id AS candidate", "seat")
    top_members = lookup(
        ranked_members, overlaps.select("circle", "length").distinct(), "circle"
    ).filter("seat <= length")
    candidates = lookup(overlaps, top_members, ["circle", "length"]).select(
        "list", "length", "common", "candidate"
    )
    return number_within(
        candidates, ["list", "length"], [F.desc("common"), "candidate"]
    ).filter("position <= length")
