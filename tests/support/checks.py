"""Helpers for comparing DataFrames with expected rows."""

import contextlib
import io
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hopweave.sources.store import VersionedTable


def _to_hashable(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table):
    return [tuple(map(_to_hashable, row.values())) for row in table.to_pylist()]


def rows(df):
    return _to_tuples(df.toArrow())


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert Counter(rows(df)) == Counter(expected)


def assert_close(df, expected, rel=1e-9):
    """Like ``assert_rows``, with a relative tolerance for floats. Non-float columns must uniquely identify each row."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(rows(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(value, rel=rel) if isinstance(value, float) else value
            for value in expected_row
        )


def assert_matches_sql(df, dataset, query):
    expected = dataset.sql(query)
    assert df.columns == expected.column_names
    assert_rows(df, _to_tuples(expected))


def read_versioned_table(spark, path):
    return VersionedTable(spark, str(path)).read()


def read_report_lines(spark, path):
    """Return the lines of a text report, reading its part files in name order."""
    latest_dir = Path(urlparse(VersionedTable(spark, str(path), "text").folder()).path)
    return "".join(
        part.read_text("utf-8") for part in sorted(latest_dir.glob("part-*"))
    ).split("\n")[:-1]


def read_notes(output_dir):
    return [
        note.read_text("utf-8").rstrip("\n")
        for note in sorted(Path(output_dir, "notes").glob("[0-9]*.txt"))
    ]


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]
