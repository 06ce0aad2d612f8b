import pytest
from pyspark.errors import AnalysisException

from hopweave.errors import MissingColumnError
from hopweave.jobs import inputs
from hopweave.sources.tables import read_table
from tests.support.checks import executed_plan


def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path):
    spark.range(1).selectExpr("'Ann' AS name", "30 AS age").write.parquet(
        str(tmp_path / "people.parquet")
    )
    with pytest.raises(
        MissingColumnError, match=r"people must have the columns \['id'\]"
    ):
        read_table(spark, str(tmp_path), "people")


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "people")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    edges = read_table(spark, str(data_root / "sf0.001"), "social_edges")
    plan = executed_plan(inputs.friendships(edges).select("src", "dst"))
    assert "EqualTo(relationship,friend)" in plan
    assert "created_at" not in plan
