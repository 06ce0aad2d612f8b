"""URL allowlist and blocklist rules on host and path. Pages are matched using Bloom filter cascades to avoid a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.bloom import BloomCascade
from hopweave.llm.columns import nested_literal, let

ALLOW, BLOCK = "allow", "block"

# These limits bound the number of distinct (host label count, path length) rule shapes, the only rule data collected.
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match ``pages(url)`` against ``rules(host, path, verdict)``, adding ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows the host up to ``?`` or ``#``. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence,
    with ties broken by the longer host. If the same rule has both verdicts, ``block`` overrides ``allow``. Unmatched
    pages get the ``default`` verdict.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Rules without a host or
    verdict are ignored, and a null path matches every path. Duplicate pages are preserved, and the new columns replace
    any of the same name. ``pages`` is read twice and must return the same URLs both times.
    """
    rules = _validate_rules(rules)
    rule_shapes = [
        row.asDict()
        for row in rules.select("labels", "characters").distinct().collect()
    ]
    url_parts = [
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed_pages = pages.withColumns(
        {"host": _ascii_lower(url_parts[0]), "path": url_parts[1]}
    )

    # Truncating a URL to each rule shape generates every key that a matching rule could have.
    def build_candidate_keys(url: Column) -> Column:
        def truncate_url(shape: Column) -> Column:
            host = F.call_function(
                "substring_index", url["host"], F.lit("."), -shape["labels"]
            )
            return F.concat(host, F.left(url["path"], shape["characters"]))

        return F.array_distinct(
            F.transform(
                nested_literal(
                    rule_shapes, "array<struct<labels int, characters int>>"
                ),
                truncate_url,
            )
        )

    candidate_keys = let(F.struct("host", "path"), build_candidate_keys)
    candidates_df = parsed_pages.select(F.explode(candidate_keys).alias("key"))
    rule_filter = BloomCascade.build(
        rules.select("key"), candidates_df, pages.count() * len(rule_shapes)
    )
    block_filter = BloomCascade.build(
        rules.filter("blocks").select("key"), rules.select("key"), rules.count()
    )

    def get_precedence(key: Column) -> Column:
        return F.struct(
            F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
        )

    rule = F.array_max(
        F.transform(F.filter(candidate_keys, rule_filter.contains), get_precedence)
    )["key"]
    verdict = (
        F.when(F.col("rule").isNull(), default)
        .when(block_filter.contains(F.col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed_pages.withColumn("rule", rule).withColumn("verdict", verdict)


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate rules and derive ``key``, ``blocks``, ``labels`` (host label count) and ``characters`` (path length)."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("key"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("characters"),
        (
            F.col("verdict").isin(ALLOW, BLOCK)
            & ~host.contains("/")
            & path.rlike("^(/|$)")
        ).alias("well_formed"),
    )
    invalid_rule = rules.filter(
        f"NOT well_formed OR labels > {MAX_HOST_LABELS} OR characters > {MAX_PATH_LENGTH}"
    ).first()
    if invalid_rule:
        raise ValueError(
            f"the rule {invalid_rule.key[:200]!r} needs a plain host, a short path from /, and allow or block"
        )
    return rules


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
