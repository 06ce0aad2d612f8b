import pytest
from pyspark.sql import functions as F

from hopweave.plans.scratch import small_table
from hopweave.sources.partitioned import PartitionedTable
from hopweave.streaming.job import sum_by_keys
from tests.support.checks import assert_rows


def totals(spark, table_dir):
    return PartitionedTable(spark, str(table_dir), F.col("key"), sum_by_keys("key"))


def unit_count_table(spark, *keys):
    return small_table(spark, [(key, 1) for key in keys], "key bigint, count bigint")


def test_compaction_limits_file_count(spark, tmp_path):
    table = totals(spark, tmp_path)
    table.append(unit_count_table(spark, -1, 5), 0)
    original_files = table.read([-1]).inputFiles()
    for batch_id in range(1, 12):
        table.append(unit_count_table(spark, 5), batch_id)
    assert_rows(table.read(), [(-1, 1), (5, 12)])
    assert table.read([-1]).inputFiles() == original_files
    assert len(table.read([5]).inputFiles()) == 2
    assert len(list(tmp_path.iterdir())) <= 5


def test_replayed_empty_and_uncommitted_batches_do_not_affect_totals(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        totals(spark, tmp_path).read()
    totals(spark, tmp_path).append(unit_count_table(spark), 0)
    assert_rows(totals(spark, tmp_path).read(), [])
    for batch_id in (1, 1, 2):
        totals(spark, tmp_path).append(unit_count_table(spark, 7), batch_id)
    next(tmp_path.glob("v0000000002-*/_SUCCESS")).unlink()
    assert_rows(totals(spark, tmp_path).read(), [(7, 1)])
