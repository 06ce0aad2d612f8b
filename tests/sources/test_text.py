import gzip

import pytest
from pyspark.errors import AnalysisException, PySparkException

from hopweave.sources.text import read_edges, read_vertices
from tests.support.checks import assert_rows

# Synthetic vertex file that includes malformed lines.
EDGE_CASE_LINES = '1\tA\tB\n3\t\n007\tZ\nbad\n\n\t"no id\n 7 \t É \r\n1\tA\tB'
EDGE_CASE_ROWS = [
    ("1", "A\tB"),
    ("3", ""),
    ("007", "Z"),
    ("", '"no id'),
    (" 7 ", " É "),
    ("1", "A\tB"),
]


@pytest.fixture
def odd_file(tmp_path):
    path = tmp_path / "odd.txt"
    path.write_bytes(EDGE_CASE_LINES.encode("utf-8"))
    return str(path)


def test_lines_are_split_on_first_tab_without_normalization(spark, odd_file):
    assert_rows(read_vertices(spark, odd_file), EDGE_CASE_ROWS)
    assert_rows(
        read_edges(spark, odd_file), [(*row, "References") for row in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize("read", [read_vertices, read_edges])
def test_strict_mode_reports_line_with_missing_delimiter(spark, odd_file, read):
    with pytest.raises(PySparkException, match="line without a tab: bad"):
        read(spark, odd_file, strict=True).count()


def test_strict_mode_reads_directory_of_valid_plain_and_gzip_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\tOne\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"2\tTwo\n"))
    assert_rows(
        read_vertices(spark, str(tmp_path), strict=True), [("1", "One"), ("2", "Two")]
    )


@pytest.mark.parametrize("read", [read_vertices, read_edges])
def test_missing_path_fails_fast(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "absent.txt"))
