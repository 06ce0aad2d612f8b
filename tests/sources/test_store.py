import pytest

from hopweave.sources.store import AppendTable, VersionedTable
from tests.support.checks import assert_rows


def failing_table(spark):
    return spark.range(100, numPartitions=4).filter(
        "assert_true(id < 99, 'stopped midway') IS NULL"
    )


def test_table_can_be_rewritten_from_its_own_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    table.write(table.read().selectExpr("id + 10 AS id"))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(table.read(0), [(0,), (1,)])
    with pytest.raises(ValueError, match="already at version 1"):
        table.write(spark.range(2), version=1)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1))
    with pytest.raises(Exception, match="stopped midway"):
        table.write(failing_table(spark))
    assert_rows(table.read(), [(0,)])
    assert_rows(table.write(spark.range(5, 6)), [(5,)])
    assert table.latest_version() == 1


def test_cleanup_deletes_only_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    (tmp_path / "keep.txt").write_text("not part of the table")
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        table.write(spark.range(1))
    names = sorted(path.name.split("-")[0] for path in tmp_path.iterdir())
    assert names == ["keep.txt", "v0000000000", "v0000000003", "v0000000004"]


def test_each_batch_is_appended_exactly_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(1), 0)
    table.append(spark.range(1), 0)
    with pytest.raises(Exception, match="stopped midway"):
        table.append(failing_table(spark), 1)
    table.append(spark.range(5, 6), 1)
    assert_rows(table.read(), [(0,), (5,)])
