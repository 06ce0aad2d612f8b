import inspect
from pathlib import Path

import pytest

from hopweave import cli
from hopweave.jobs.catalog import JOBS
from tests.support.checks import assert_rows, read_notes, read_versioned_table
from tests.support.dataset import Dataset


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return cli.main


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["no_such_job", "somewhere"])
    assert exc_info.value.code == 2
    assert "invalid choice: 'no_such_job'" in capsys.readouterr().err


def test_every_job_has_subcommand_with_matching_defaults():
    parser = cli.build_parser()
    for name, job in JOBS.items():
        args = vars(parser.parse_args([name, "somewhere", "--output-dir=out"])) | {
            "output_dir": None
        }
        params = list(inspect.signature(job).parameters.values())[2:]
        assert all(args[param.name] == param.default for param in params)


def test_every_job_is_documented_in_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_stable_ranking_from_text_files_end_to_end(spark, main, tmp_path, capsys):
    articles_path = tmp_path / "articles.txt"
    links_path = tmp_path / "links.txt"
    output_dir = tmp_path / "out"
    articles_path.write_text("1\tMoss\n2\tFern\n3\tOak\n")
    links_path.write_text("1\t3\n2\t3\n3\t3\n")
    path_args = [
        f"--articles={articles_path}",
        f"--links={links_path}",
        f"--output-dir={output_dir}",
    ]
    main(["stable_ranking", str(tmp_path), "--k=2", *path_args])
    assert_rows(
        read_versioned_table(spark, output_dir / "result").drop("pagerank"),
        [(1, "3", "Oak", 1), (2, "1", "Moss", 1)],
    )
    assert read_notes(output_dir)[-1] == "Iterations needed for a stable top 2: 1"
    assert "Oak" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    ["resume_pagerank", "apply_edge_changes", "refresh_pagerank", "stream_edge_state"],
)
def test_stateful_job_requires_output_dir(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "somewhere"])
    assert "required: --output-dir" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job, leading",
    [("pagerank", "pagerank > 1"), ("stable_iterations", "position = 1")],
)
def test_ranking_jobs_read_text_files(spark, main, tmp_path, job, leading):
    (tmp_path / "articles.txt").write_text("1\tMoss\n2\tOak\n")
    (tmp_path / "links.txt").write_text("1\t2\n2\t2\n")
    path_args = [f"--articles={tmp_path}/articles.txt", f"--links={tmp_path}/links.txt"]
    main([job, "no tables here", *path_args, f"--output-dir={tmp_path}/out"])
    assert_rows(
        read_versioned_table(spark, tmp_path / "out/result")
        .filter(leading)
        .select("id")
        .distinct(),
        [("2",)],
    )


def test_trace_routes_reads_stored_routing_table(spark, main, tmp_path):
    Dataset.write(
        tmp_path, {"weighted_edges": [(1, 2, 4), (2, 3, 1), (1, 3, 9), (4, 1, 1)]}
    )
    main(["shortest_path_tree", str(tmp_path), f"--output-dir={tmp_path}/tree"])
    main(
        [
            "trace_routes",
            "no tables here",
            f"--routing-table={tmp_path}/tree/result",
            f"--output-dir={tmp_path}/out",
        ]
    )
    assert_rows(
        read_versioned_table(spark, tmp_path / "out/result"),
        [(1, 1, 0, "1"), (2, 1, 1, "1>2"), (3, 1, 2, "1>2>3")],
    )


@pytest.mark.parametrize("job", ["shortest_path_tree", "depot_routing_tables"])
def test_route_itineraries_uses_routing_table_without_edges(
    spark, main, tmp_path, tmp_path_factory, job
):
    Dataset.write(
        tmp_path,
        {
            "weighted_edges": [(1, 2, 4), (2, 3, 1), (1, 3, 9), (4, 1, 1)],
            "depots": [(1, 0)],
        },
    )
    main([job, str(tmp_path), f"--output-dir={tmp_path}/tree"])
    requests = [
        (7, 1, 3, None),
        (7, 1, 3, None),
        (8, 1, 1, None),
        (9, 1, 4, None),
        (10, 2, 3, None),
    ]
    request_data = Dataset.write(
        tmp_path_factory.mktemp("later"),
        {"route_requests": requests, "vertex_labels": [(2, "Oak")]},
    )
    main(
        [
            "route_itineraries",
            request_data.folder,
            f"--routing-table={tmp_path}/tree/result",
            f"--output-dir={tmp_path}/out",
        ]
    )
    expected = [
        (7, 1, 1, "1", 0),
        (7, 2, 2, "Oak", 4),
        (7, 3, 3, "3", 5),
        (8, 1, 1, "1", 0),
    ]
    assert_rows(read_versioned_table(spark, tmp_path / "out/result"), expected)


def test_match_pattern_accepts_pattern_as_cli_options(spark, main, tmp_path):
    edges = [
        ("1", "2", "block", None),
        ("2", "3", "block", None),
        ("3", "2", "follow", None),
    ]
    Dataset.write(
        tmp_path,
        {
            "people": [("1", "Moss", 30), ("2", "Fern", 40), ("3", "Oak", 50)],
            "social_edges": edges,
        },
    )
    pattern_args = [
        "--required=x block y",
        "--absent=y * x",
        "--condition=",
        "--columns=x.name, y.age",
    ]
    main(
        ["match_pattern", str(tmp_path), *pattern_args, f"--output-dir={tmp_path}/out"]
    )
    assert read_versioned_table(
        spark, tmp_path / "out/result"
    ).toArrow().to_pylist() == [{"x_name": "Moss", "y_age": 40}]
