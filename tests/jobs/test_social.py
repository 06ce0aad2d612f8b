import math
from collections import Counter

import pytest

from hopweave.jobs import social, social_sql
from tests.support import brute
from tests.support.checks import (
    assert_close,
    assert_matches_sql,
    assert_rows,
    read_notes,
    rows,
    read_versioned_table,
)


@pytest.mark.parametrize(
    "job, query",
    [
        pytest.param(
            social.graph_vertices, social_sql.GRAPH_VERTICES, id="graph_vertices"
        ),
        pytest.param(social.graph_edges, social_sql.GRAPH_EDGES, id="graph_edges"),
        pytest.param(social.triplets, social_sql.TRIPLETS, id="triplets"),
        pytest.param(
            social.age_band_graph, social_sql.AGE_BAND_GRAPH, id="age_band_graph"
        ),
        pytest.param(
            social.friend_suggestions,
            social_sql.FRIEND_SUGGESTIONS,
            id="friend_suggestions",
        ),
    ],
)
@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_job_matches_reference_sql(spark, data, job, query):
    assert_matches_sql(job(spark, data.folder), data, query)


@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_property_graph(spark, data, tmp_path, capsys):
    assert_matches_sql(
        social.property_graph(spark, data.folder, str(tmp_path)),
        data,
        social_sql.PROPERTY_GRAPH,
    )
    assert read_notes(tmp_path) == [
        "vertices: struct<id:string,name:string,age:int>, edges: struct<src:string,dst:string,relationship:string>"
    ]
    preview_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(preview_lines) == 2 + min(20, len(data.rows("social_edges"))) + min(
        20, len(data.ages)
    )


def test_friend_subgraph(spark, data, tmp_path):
    edges_df = social.friend_subgraph(spark, data.folder, output_dir=str(tmp_path))
    assert_matches_sql(edges_df, data, social_sql.FRIEND_SUBGRAPH)
    assert_rows(
        read_versioned_table(spark, tmp_path / "edges").drop("relationship"),
        rows(edges_df),
    )
    expected_vertices = [
        (person, age) for person, age in data.ages.items() if age in range(30, 61)
    ]
    assert_rows(
        read_versioned_table(spark, tmp_path / "vertices").select("id", "age"),
        expected_vertices,
    )


@pytest.mark.also_on("sf0.001")
def test_triangle_counts(spark, data):
    adjacency = brute.neighbours(data.social)
    expected = []
    for account, neighbours in adjacency.items():
        triangles = (
            sum(len(neighbours & adjacency[neighbour]) for neighbour in neighbours) // 2
        )
        expected.append(
            (
                account,
                len(neighbours),
                triangles,
                triangles / max(math.comb(len(neighbours), 2), 1),
            )
        )
    assert_close(social.triangle_counts(spark, data.folder), expected)


def test_core_numbers(spark, data):
    friends = brute.neighbours(data.friendships)
    expected = [
        (person, len(friends[person]), core)
        for person, core in brute.core_numbers(friends).items()
    ]
    assert_rows(social.core_numbers(spark, data.folder), expected)


def propagated_labels(adjacency):
    labels = {person: person for person in adjacency}
    for _ in range(5):
        votes = {
            person: Counter(labels[voter] for voter in {person, *friends})
            for person, friends in adjacency.items()
        }
        labels = {
            person: brute.top_k(label_counts, 1)[0][1]
            for person, label_counts in votes.items()
        }
    return labels


def test_label_communities(spark, data):
    labels = propagated_labels(brute.neighbours(data.friendships))
    sizes = Counter(labels.values())
    expected = [(person, label, sizes[label]) for person, label in labels.items()]
    assert_rows(social.label_communities(spark, data.folder), expected)


def test_modularity_communities_score_at_least_as_high_as_label_propagation(
    spark, data, tmp_path
):
    friends = brute.neighbours(data.friendships)
    actual = rows(social.modularity_communities(spark, data.folder, str(tmp_path)))
    community = {person: label for person, label, _ in actual}
    sizes = Counter(community.values())
    assert sorted(row[0] for row in actual) == sorted(friends)
    assert all(
        size == sizes[label] and community[label] == label <= person
        for person, label, size in actual
    )

    modularity = brute.modularity(friends, community)
    assert float(read_notes(tmp_path)[0].split(": ")[1]) == pytest.approx(
        modularity, abs=1e-6
    )
    assert modularity >= brute.modularity(friends, propagated_labels(friends))


@pytest.mark.also_on("sf0.01", "empty")
def test_match_pattern(spark, data):
    assert_matches_sql(
        social.match_pattern(spark, data.folder),
        data,
        social_sql.SHARED_UNRETURNED_FOLLOWS,
    )
