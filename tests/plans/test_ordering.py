import re

import pytest
from pyspark.sql import functions as F

from hopweave.plans.ordering import (
    distinct_pages,
    number_rows,
    number_within,
    top_per_group,
    top_rows,
)
from hopweave.plans.partitioning import session_settings
from tests.support.checks import assert_rows, executed_plan

MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@pytest.fixture
def numbers(spark):
    """Return the integers 0 to 999 in unsorted order, with most of them in group 0."""
    return (
        spark.range(1000)
        .selectExpr("id * 37 % 1000 AS n")
        .selectExpr("greatest(n - 996, 0) AS grp", "n")
    )


def test_rows_are_numbered_across_partitions(spark, numbers):
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        numbered = number_rows(numbers.select("n"), [F.desc("n")], start=0)
    assert len(numbered.inputFiles()) == 7
    assert_rows(numbered, [(n, 999 - n) for n in range(1000)])


def test_rows_within_group_are_numbered_across_partitions(spark, numbers):
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        numbered = number_within(numbers, ["grp"], ["n"])
    assert_rows(
        numbered,
        [(0, n, n + 1) for n in range(997)] + [(1, 997, 1), (2, 998, 1), (3, 999, 1)],
    )


def test_top_rows_avoids_full_sort(numbers):
    top_n = top_rows(numbers.select("n"), [F.desc("n")], 2)
    assert_rows(top_n, [(1, 999), (2, 998)])
    assert "TakeOrderedAndProject" in executed_plan(top_n)


def test_top_per_group_applies_limit_before_shuffle(numbers):
    top_n = top_per_group(numbers, ["grp"], ["n"], 2)
    assert_rows(top_n, [(0, 0, 1), (0, 1, 2), (1, 997, 1), (2, 998, 1), (3, 999, 1)])
    assert re.search(r"WindowGroupLimit .* Partial", executed_plan(top_n))


def test_top_per_group_avoids_window_for_large_limit(numbers):
    top_n = top_per_group(numbers, ["grp"], ["n"], 5000)
    assert top_n.count() == 1000
    assert "Window" not in executed_plan(top_n)


@pytest.mark.parametrize(
    "size, pages", [(2, [[0, 1], [2, 3]]), (3, [[0, 1, 2], [3]]), (9, [[0, 1, 2, 3]])]
)
def test_pages_cover_every_value_once(numbers, size, pages):
    assert list(distinct_pages(numbers, "grp", size)) == pages
