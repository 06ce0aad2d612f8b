"""Readers for vertex and edge files: UTF-8 text with one ``id<TAB>title`` or ``src<TAB>dst`` record per line.

There is no header, quoting or trimming, and ids remain strings. Each line is split on its first tab only,
so the CSV reader is not suitable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.operators.edges import tag_edges

# The relationship type assigned to every link in an edge file.
LINK_RELATIONSHIP = "References"

HAS_TAB = r"contains(line, '\t')"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of text files, into a ``line`` column. Fails if the path is missing."""
    return spark.read.text(path).toDF("line")


def split_lines(lines: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Split each line on its first tab into ``left_col`` and ``right_col``. Both are null if there is no tab."""
    return lines.selectExpr(
        "line",
        rf"if({HAS_TAB}, substring_index(line, '\t', 1), NULL) AS {left_col}",
        rf"if({HAS_TAB}, substring(line, instr(line, '\t') + 1), NULL) AS {right_col}",
    )


def parse_vertices(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines into ``(id, title)``. Lines without a tab are skipped, or fail the job if ``strict``."""
    return split_lines(_filter_lines_with_tab(lines, strict), "id", "title").drop(
        "line"
    )


def parse_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines into ``(src, dst)``. Lines without a tab are skipped, or fail the job if ``strict``."""
    return split_lines(_filter_lines_with_tab(lines, strict), "src", "dst").drop("line")


def read_vertices(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read vertex files as ``(id, title)``."""
    return parse_vertices(read_lines(spark, path), strict)


def read_edges(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read edge files as ``(src, dst, relationship)``."""
    return tag_edges(parse_edges(read_lines(spark, path), strict), LINK_RELATIONSHIP)


def _filter_lines_with_tab(lines: DataFrame, strict: bool) -> DataFrame:
    if strict:
        return lines.filter(
            F.assert_true(
                F.expr(HAS_TAB), F.expr("'line without a tab: ' || line")
            ).isNull()
        )
    return lines.filter(HAS_TAB)
