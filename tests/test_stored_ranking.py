from hopweave.jobs import ranking
from hopweave.operators import pagerank
from tests.support.checks import assert_rows, read_versioned_table


def test_link_weights_are_computed_on_encoded_ids_and_stored_with_original_ids(
    spark, monkeypatch, tmp_path
):
    (tmp_path / "articles.txt").write_text("a\tMoss\nb\tOak\nc\tFern\n")
    (tmp_path / "links.txt").write_text("a\tb\na\ta\nb\ta\na\tb\tc\n\t\nplain\n")
    input_paths = {name: f"{tmp_path}/{name}.txt" for name in ("articles", "links")}
    captured_dtypes = []
    original_link_shares = pagerank.link_shares

    def link_shares_spy(edges):
        captured_dtypes.append(edges.dtypes)
        return original_link_shares(edges)

    monkeypatch.setattr(pagerank, "link_shares", link_shares_spy)
    ranking.rank_stored_graph(
        spark, "no tables here", output_dir=f"{tmp_path}/out", **input_paths
    )
    assert captured_dtypes == [[("src", "bigint"), ("dst", "bigint")]]
    assert_rows(
        read_versioned_table(spark, tmp_path / "out/weighted_links"),
        [("a", "a", 0.5), ("a", "b", 0.5), ("b", "a", 1.0)],
    )
    rejected = [
        ("a\tb\tc", "unknown_dst"),
        ("\t", "unknown_src"),
        ("plain", "malformed"),
    ]
    assert_rows(
        read_versioned_table(spark, tmp_path / "out/loaded/quarantine").select(
            "line", "outcome"
        ),
        rejected,
    )
