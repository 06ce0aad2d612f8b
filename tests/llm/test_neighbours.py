import math

import numpy as np
import pytest

from hopweave.llm import jobs, neighbours
from hopweave.llm.multiprobe import MultiprobeIndex, perturbation_sets
from hopweave.llm.neighbours import exact_neighbours, nearest_neighbours
from hopweave.plans.scratch import small_table
from tests.llm.support import with_conflicting_columns
from tests.support.checks import assert_close, assert_rows, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(points, query_ids, k):
    for query_id in query_ids:
        scores = (points.astype(float) * points[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        )


def assert_high_recall(actual, points, query_ids, k):
    actual, expected = sorted(rows(actual)), list(brute_force_knn(points, query_ids, k))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert vec_id != query_id and score == pytest.approx(
            points[query_id].astype(float) @ points[vec_id], abs=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_job_meets_recall_target(spark, data_root):
    embeddings_df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy(
        "vec_id"
    )
    points = np.array(
        [vector for (vector,) in rows(embeddings_df.select("embedding"))], np.float32
    )
    result_df = jobs.similar_vectors(spark, f"{data_root}/sf0.1")
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_high_recall(result_df, points, range(0, len(points), 20), 20)


def test_handles_varying_norms_and_duplicate_vectors_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_TILE", 200)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 30)
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.7, (1500, 1))).astype(
        np.float32
    )
    points[::3] = 4 * points[0] / np.linalg.norm(points[0]) * 4
    vectors_df = small_table(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert_high_recall(
        nearest_neighbours(vectors_df, queries_df, 5), points, range(0, 1500, 20), 5
    )
    assert_close(
        exact_neighbours(vectors_df, queries_df, 5),
        list(brute_force_knn(points, range(0, 1500, 20), 5)),
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (4, [-9.0, 0.0]),
        (4, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    input_df = small_table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        VECTOR_SCHEMA,
    )
    vectors_df = with_conflicting_columns(input_df, "cell", "score", "query_id")
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("table", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, table):
    vectors_df = small_table(spark, table, VECTOR_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).count() == 0


def test_perturbations_are_unique_and_never_cross_both_slot_boundaries():
    perturbations = perturbation_sets(4, 1000)
    assert (
        len({tuple(boundaries) for boundaries in perturbations.T})
        == perturbations.shape[1]
        == 3**4
    )
    assert not (perturbations & perturbations[::-1]).any()
    assert (np.diff(np.arange(1, 9) ** 2 @ perturbations) >= 0).all()


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(4000, 16))
    nearby_points = queries + 0.4 * rng.normal(size=queries.shape)
    index = MultiprobeIndex(16, radius=1.0, tables=2, hashes=8, width=1.5, probes=64)
    buckets = index.buckets(
        nearby_points / np.linalg.norm(nearby_points, axis=1, keepdims=True)
    )
    hit_rates = (index.probe_sequence(queries)[:, None] == buckets[..., None]).mean(
        axis=(0, 1)
    )
    assert (np.diff(hit_rates.reshape(4, 16).mean(axis=1)) < 0).all()
