"""Tests for the graph learning operators on synthetic graphs with known ground truth."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from hopweave.operators.communities import modularity_communities
from hopweave.operators.link_prediction import predict_ties
from hopweave.operators.suggestions import rank_by_mutual_neighbours
from hopweave.plans.scratch import small_table
from tests.support import brute
from tests.support.checks import assert_close, rows
from tests.support.graphs import edge_table, planted_partition_edges

GROUP_SIZE = 60
VERTICES = range(4 * GROUP_SIZE)
EDGES = planted_partition_edges(seed=9, groups=4, size=GROUP_SIZE)
HUB_EDGES = [(vertex, 0) for vertex in VERTICES]


def test_community_modularity_is_close_to_planted_partition(spark):
    neighbours = brute.neighbours(EDGES)
    members_df, modularity = modularity_communities(edge_table(spark, EDGES))
    assert modularity == pytest.approx(
        brute.modularity(neighbours, dict(rows(members_df.select("id", "community"))))
    )
    assert modularity >= 0.95 * brute.modularity(
        neighbours, {vertex: vertex // GROUP_SIZE for vertex in VERTICES}
    )


def test_link_prediction_learns_that_follows_become_friendships(spark):
    rng = random.Random(10)
    neighbours = brute.neighbours(EDGES)
    pairs = itertools.combinations(VERTICES, 2)
    candidate_pairs = [
        (a, b)
        for a, b in pairs
        if b not in neighbours[a] and neighbours[a] & neighbours[b]
    ]
    follow_pairs = rng.sample(candidate_pairs, 340)
    new_friend_pairs = follow_pairs[:240]
    holdout_pairs = follow_pairs[240:]
    history = [(*pair, "friend", 1) for pair in EDGES] + [
        (*pair, "follow", 1) for pair in follow_pairs
    ]
    history += [(*pair, "friend", 2) for pair in new_friend_pairs]
    edges_df = small_table(
        spark, history, "src bigint, dst bigint, relationship string, day int"
    )

    result_df = predict_ties(
        edges_df.selectExpr("*", "timestamp_seconds(86400 * day) AS created_at"),
        "friend",
    ).ties
    assert len(
        set(rows(result_df.select("id", "candidate"))) & set(holdout_pairs)
    ) >= 0.95 * len(holdout_pairs)


def friendships(spark, pairs):
    created_at_expr = (
        "timestamp_seconds(86400 * pmod(hash(src, dst), 50)) AS created_at"
    )
    return edge_table(spark, pairs).selectExpr(
        "*", "'friend' AS relationship", created_at_expr
    )


def test_link_prediction_is_independent_of_hub_threshold(spark):
    edges_df = friendships(spark, EDGES + [(1000, leaf) for leaf in range(200, 900)])
    baseline_df, *result_dfs = (
        predict_ties(edges_df, "friend", 8, hub_degree=degree).ties
        for degree in (2, 500, 10_000)
    )
    expected = rows(baseline_df)
    for result_df in result_dfs:
        assert_close(result_df, expected, rel=1e-5)


def test_link_prediction_trains_on_all_pairs_of_large_star(spark):
    star_df = spark.range(1, 50_001).selectExpr(
        "0L AS src", "id AS dst", "'friend' AS relationship"
    )
    prediction = predict_ties(
        star_df.selectExpr("*", "timestamp_seconds(0) AS created_at"), "friend", 3
    )
    assert (prediction.examples, prediction.ties.count()) == (50_000 * 49_999, 150_000)


def test_link_prediction_trains_on_short_history(spark):
    prediction = predict_ties(
        friendships(spark, planted_partition_edges(seed=2, groups=2, size=8)), "friend"
    )
    assert 0 < prediction.formed < 20 and prediction.formed < prediction.examples
    assert len({score for (score,) in rows(prediction.ties.select("score"))}) > 5


def test_large_star_is_ranked_without_enumerating_pairs(spark):
    star_df = spark.range(1, 50_001).selectExpr("0L AS src", "id AS dst")
    assert_close(
        rank_by_mutual_neighbours(star_df, 3).groupBy("mutual", "closeness").count(),
        [(1, 1 / 50_000, 150_000)],
    )
