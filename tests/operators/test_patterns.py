import itertools
import random

import pytest

from hopweave.graph import Graph
from hopweave.operators.patterns import Pattern, PatternEdge, match_pattern
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows, executed_plan

TYPED_EDGE_SCHEMA = "src bigint, relationship string, dst bigint"


def parse_pattern_edges(text):
    """Parse edge shorthand: ``"axb b*c"`` is an edge of type x from a to b and an edge of any type from b to c."""
    return [
        PatternEdge(src, None if edge_type == "*" else edge_type, dst)
        for src, edge_type, dst in text.split()
    ]


@pytest.mark.parametrize(
    "required, absent",
    [
        ("axb", "b*a"),
        ("axc bxc", "ayb"),
        ("axb bxc cyd d*a", "axc"),
        ("axa ayb", "bxb"),
        ("axb bya", ""),
    ],
)
def test_patterns_match_brute_force(spark, required, absent):
    rng = random.Random(4)
    ages = {vertex: rng.choice([None, *range(20, 30)]) for vertex in range(12)}
    ids = [*ages, 99, None]
    edges = [
        (rng.choice(ids), rng.choice(["x", "x", "y", None]), rng.choice(ids))
        for _ in range(200)
    ]
    edge_set = {*edges, *((src, None, dst) for src, _, dst in edges)}
    pattern = Pattern(
        parse_pattern_edges(required), parse_pattern_edges(absent), "a.age >= b.age"
    )

    expected = []
    for candidate in itertools.permutations(ages, len(pattern.variables)):
        bindings = dict(zip(pattern.variables, candidate))
        edge_exists = [
            (bindings[src], edge_type, bindings[dst]) in edge_set
            for src, edge_type, dst in (*pattern.required, *pattern.absent)
        ]
        age_a = ages[bindings["a"]]
        age_b = ages[bindings["b"]]
        if edge_exists == [True] * len(pattern.required) + [False] * len(
            pattern.absent
        ):
            expected += (
                [candidate] if None not in (age_a, age_b) and age_a >= age_b else []
            )

    graph = Graph(
        small_table(spark, [*ages.items()], "id bigint, age int"),
        small_table(spark, edges, TYPED_EDGE_SCHEMA),
    )
    assert expected
    ids = [f"{name}.id AS {name}" for name in pattern.variables]
    assert_rows(match_pattern(graph, pattern).selectExpr(*ids), expected)


def test_pattern_match_avoids_cross_join_of_hub_followers(spark):
    people = spark.range(100_000)
    follows = people.selectExpr("id AS src", "'x' AS relationship", "0L AS dst")
    graph = Graph(
        people,
        follows.union(
            small_table(spark, [(1, "y", 2), (7, "y", 5)], TYPED_EDGE_SCHEMA)
        ),
    )
    matches = match_pattern(
        graph, Pattern(parse_pattern_edges("axc bxc ayb"))
    ).selectExpr("a.id AS a", "b.id AS b", "c.id AS c")
    plan = executed_plan(matches)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert_rows(matches, [(1, 2, 0), (7, 5, 0)])


@pytest.mark.parametrize(
    "required, absent, message",
    [
        ("", "", "at least one"),
        ("axb cxd", "", "connect"),
        ("axb", "axc", "connect"),
        ("axB", "", "lower-case"),
    ],
)
def test_invalid_pattern_is_rejected(required, absent, message):
    with pytest.raises(ValueError, match=message):
        Pattern(parse_pattern_edges(required), parse_pattern_edges(absent))
