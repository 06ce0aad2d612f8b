from hopweave import trace_paths
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows


def test_path_string_concatenates_non_null_vertex_labels(spark):
    labels = ["", "a, b", None, "é", "", "c", "d"]
    chain = [
        (vertex, vertex - 1 if vertex else None, label)
        for vertex, label in enumerate(labels)
    ]
    paths_df = trace_paths(
        small_table(spark, chain, "id bigint, pred bigint, label string"), "label", "'→"
    )
    expected_paths = [
        "'→".join(label for label in labels[: vertex + 1] if label is not None)
        for vertex in range(7)
    ]
    assert_rows(paths_df.select("id", "path"), enumerate(expected_paths))
