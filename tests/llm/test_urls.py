import pytest
from pyspark.sql import functions as F

from hopweave.llm import bloom, jobs, jobs_sql
from hopweave.llm.bloom import BloomCascade
from hopweave.llm.urls import apply_url_rules
from hopweave.plans.scratch import small_table
from tests.llm.support import with_conflicting_columns
from tests.support.checks import assert_matches_sql, assert_rows, executed_plan

RULE_SCHEMA = "host string, path string, verdict string"


def url_table(spark, *urls):
    return small_table(spark, [(url,) for url in urls], "url string")


def test_job_matches_sql_without_joins_shuffles_or_python_udfs(spark, corpus):
    verdicts_df = jobs.url_verdicts(spark, corpus.folder)
    assert_matches_sql(verdicts_df, corpus, jobs_sql.URL_VERDICTS)
    assert not any(
        node in executed_plan(verdicts_df) for node in ("Join", "Exchange", "Python")
    )


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(
        universe_df.filter("id % 9 = 0").select("key"),
        universe_df.select("key"),
        20_000,
    )
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(cascade.levels[0].might_contain(F.col("key")))
        .filter("id % 9 > 0")
        .count()
        > 0
    )
    assert (
        universe_df.filter(
            cascade.contains(F.col("key")) != F.expr("id % 9 = 0")
        ).count()
        == 0
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        *jobs.URL_RULES,
        ("Both.org", None, "allow"),
        ("both.org", "", "block"),
        (None, "/", "block"),
    ]
    rules += [("a.io", "/", "allow"), ("io", "/xy", "block"), ("a.io", "/", None)]
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://net/", "net", "/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        (
            "HTTP://Ü.Example.NET/en/a#b://c",
            "Ü.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://both.org", "both.org", "", "both.org", "block"),
        ("http://a.io/xy", "a.io", "/xy", "a.io/", "allow"),
        (
            "x://" + "a." * 50_000 + "org/fr/\n",
            "a." * 50_000 + "org",
            "/fr/\n",
            "org/fr/",
            "allow",
        ),
    ]
    input_df = with_conflicting_columns(
        url_table(spark, *(row[0] for row in expected)), "host", "rule", "key"
    )
    verdicts_df = apply_url_rules(input_df, small_table(spark, rules, RULE_SCHEMA))
    assert_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "key"),
        [(*row, "mine") for row in expected],
    )


def test_handles_empty_url_and_rule_tables(spark):
    assert (
        apply_url_rules(
            url_table(spark), small_table(spark, jobs.URL_RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
    verdicts_df = apply_url_rules(
        url_table(spark, "x://net/"),
        small_table(spark, [], RULE_SCHEMA),
        default="block",
    )
    assert_rows(verdicts_df, [("x://net/", "net", "/", None, "block")])


def test_rejects_malformed_rule_and_oversized_rule_list(spark, monkeypatch):
    with pytest.raises(ValueError, match="plain host"):
        apply_url_rules(
            url_table(spark), small_table(spark, [("net", "en", "block")], RULE_SCHEMA)
        )
    monkeypatch.setattr(bloom, "MAX_LEVEL_BITS", 8)
    with pytest.raises(ValueError, match="split the list"):
        apply_url_rules(
            url_table(spark), small_table(spark, jobs.URL_RULES, RULE_SCHEMA)
        )
