"""Per-file licence detection using TF-IDF similarity to templates and inheritance from parent directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.columns import broadcast_if_small, literal_table, let
from hopweave.llm.license_templates import PROPRIETARY, TEMPLATES
from hopweave.plans.joins import lookup
from hopweave.plans.scratch import materialize, save

# SPDX value for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"
MIN_COSINE = 0.5

# Minimum cosine similarity for a prefix of a licence file to determine the licence of the whole file.
VERBATIM_COSINE = 0.9

LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-.][a-z0-9.-]*)?$"
_SOURCE_FILE_PATTERN = r"(?i)\.(py|js|ts|java|scala|go|rs|rb|php|cs?|cpp|h|json|ya?ml)$"

# A sentence or line containing one of these keywords may be part of a licence header, anywhere in the file.
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permi[st]|warrant|distribut|public domain|creative commons|free software"
_SENTENCE_END_PATTERN = r"\n|(?<=[a-z0-9)][.!?]) (?=\p{Lu})"
_LICENSE_REFERENCE_PATTERN = r"(?i)licen[cs]e(\.\w+)?\W+file|(see|file)\W+licen[cs]e"

# Line wrapping can leave header lines without a keyword, so passages may also span gaps of up to this many sentences.
_MAX_GAP_SENTENCES = 4


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return ``(doc_id, path, license, cosine, origin, declared_in)`` for every row of ``files(doc_id, path, text)``.

    A file's notice is its full text if it is named like a licence file, and otherwise its sentences containing licence
    keywords. The file gets the licence of the most similar ``(licence, text)`` pair in ``templates`` if the cosine
    similarity is at least ``min_cosine``, with ``origin`` set to ``license_file`` or ``header``. Other files inherit
    from the licence file in the nearest enclosing directory, with origin ``inherited`` and that file's path in
    ``declared_in``. If there is no such file, the origin is ``none`` and the licence is null.

    Keyword sentences are matched individually, in consecutive runs and all together. The best match is used, so
    unrelated sentences cannot lower a header's score. A licence grant takes precedence over "all rights reserved".

    Prefixes of a licence file are also matched, and the shortest near-verbatim match takes precedence. This detects a
    licence from its title, or when the licences of bundled dependencies are appended to it.

    An unrecognised licence file, such as an empty one, yields ``NOASSERTION`` and still overrides those in parent
    directories. Ties are broken by highest cosine, then by licence and path in ascending order. A null text has no
    notice, and a null path inherits nothing. Duplicate rows are preserved. Other columns are ignored.
    """
    is_license = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN)
        & ~F.col("path").rlike(_SOURCE_FILE_PATTERN),
        F.lit(False),
    )
    notice = F.when(is_license, F.col("text")).when(
        F.col("text").rlike(_LICENSE_KEYWORD_PATTERN),
        _extract_license_lines(F.col("text")),
    )
    file_notices = files.select(
        "doc_id", "path", is_license.alias("is_license"), notice.alias("notice")
    )
    file_notices = materialize(
        file_notices.withColumn(
            "key", F.expr("unhex(sha2(string(is_license) || notice, 256))")
        )
    )

    unique_notices = (
        file_notices.filter("key IS NOT NULL")
        .select("key", "is_license", "notice")
        .dropDuplicates(["key"])
    )
    matches = save(_find_best_matches(unique_notices, templates, min_cosine))
    declaration_sql = f"struct(coalesce(license, '{UNRECOGNISED}') AS license, cosine, path AS declared_in)"
    declarations = lookup(
        file_notices.drop("notice"), broadcast_if_small(matches), "key", "left"
    ).select(
        "doc_id",
        "path",
        "is_license",
        F.regexp_extract("path", "(?s)^.*/", 0).alias("directory"),
        F.expr(
            f"if(is_license OR license IS NOT NULL, {declaration_sql}, NULL) AS own"
        ),
    )
    origin = F.expr(
        """CASE WHEN is_license THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin"""
    )
    resolved = lookup(
        declarations, _resolve_inherited_licenses(declarations), "directory", "left"
    )
    resolved = resolved.withColumn("found", F.coalesce("own", "inherited"))
    return resolved.select(
        "doc_id", "path", "found.license", "found.cosine", origin, "found.declared_in"
    )


def _find_best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best full or partial match ``(key, license, cosine)`` for ``notices(key, is_license, notice)``."""
    notice = F.col("notice")
    is_license = F.col("is_license")
    passages = F.when(is_license, F.array(notice)).otherwise(
        _candidate_passages(notice)
    )
    excerpts = F.when(is_license, _sentence_prefixes(notice)).otherwise(
        F.split(notice, r"\n+")
    )
    segments = notices.withColumns(
        {
            "passages": passages,
            "defers": ~is_license & notice.rlike(_LICENSE_REFERENCE_PATTERN),
        }
    )
    segments = segments.withColumn("n_passages", F.size("passages"))
    segments = segments.select(
        "key",
        "is_license",
        "defers",
        "n_passages",
        F.posexplode(F.array_union("passages", excerpts)),
    )
    segment_key_sql = "struct(key, pos, defers, pos >= n_passages AS excerpt, is_license AND pos > 0 AS opening)"
    segments = segments.selectExpr(f"{segment_key_sql} AS key", "col AS notice")
    matches = match_templates(segments, templates).filter(F.col("cosine") >= min_cosine)
    # Open licences also say "All rights reserved", so ignore it in excerpts and in notices that cite a licence file.
    is_proprietary = F.col("license") == PROPRIETARY
    matches = matches.filter(~(is_proprietary & F.expr("key.excerpt OR key.defers")))
    matches = matches.filter(f"NOT key.opening OR cosine >= {VERBATIM_COSINE}")
    matches = matches.groupBy(F.col("key.key").alias("key"), "license").agg(
        F.expr(
            "min(struct(NOT key.opening, if(key.opening, key.pos, 0))) AS shortest_opening"
        ),
        F.expr("max(cosine) AS cosine"),
    )
    best_match = F.min(
        F.struct(
            "shortest_opening", is_proprietary, -F.col("cosine"), "license", "cosine"
        )
    ).alias("best")
    return (
        matches.groupBy("key")
        .agg(best_match)
        .select("key", "best.license", "best.cosine")
    )


def _split_sentences(text: Column) -> Column:
    """Split ``text`` into sentences and lines, dropping those with no letters or digits."""
    return F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(r"[\p{L}\d]"),
    )


def _extract_license_lines(text: Column) -> Column:
    """Extract the sentences containing licence keywords, one per line. Sentences between them become empty lines."""
    lines = F.transform(
        _split_sentences(text),
        lambda sentence: F.when(
            sentence.rlike(_LICENSE_KEYWORD_PATTERN), sentence
        ).otherwise(""),
    )
    # Normalise wide gaps to one length so that files with the same sentences deduplicate to one notice.
    wide_gap = "\n" * (_MAX_GAP_SENTENCES + 2)
    return F.btrim(
        F.regexp_replace(F.array_join(lines, "\n"), f"{wide_gap}+", wide_gap),
        F.lit("\n"),
    )


def _candidate_passages(lines: Column) -> Column:
    """Return the full ``_extract_license_lines`` output, each consecutive run, and each run spanning small gaps."""
    runs = (
        F.split(lines, "\n" * min_newlines + "+")
        for min_newlines in (2, _MAX_GAP_SENTENCES + 2)
    )
    return F.array_distinct(F.concat(F.array(lines), *runs))


def _sentence_prefixes(text: Column) -> Column:
    """Return the first 1, 2, 3, 4, 6, 8, 11, ... sentences of ``text``, doubling the length every two steps."""

    def build_prefixes(sentences: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.floor(2 * F.log2(F.greatest(F.size(sentences), F.lit(1))))
        )
        lengths = F.transform(
            steps, lambda step: F.round(F.pow(2, step / 2)).cast("int")
        )
        return F.transform(
            lengths, lambda length: F.array_join(F.slice(sentences, 1, length), " ")
        )

    return let(_split_sentences(text), build_prefixes)


def match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the most similar template for each row of ``notices(key, notice)`` as ``(key, license, cosine)``.

    Terms are word unigrams and bigrams, weighted by ``1 + ln(count)`` times ``ln(1 + licences / licences containing
    the term)``. Out-of-vocabulary terms, such as author names, get the same IDF as a term found in every licence.
    Notices that share no term with any template are omitted.
    """
    template_rows = [
        (template_id, name, text) for template_id, (name, text) in enumerate(templates)
    ]
    templates_df = literal_table(
        notices.sparkSession,
        template_rows,
        "template int, license string, notice string",
    )
    templates_df = _term_weights(templates_df, "template", "license")
    num_licenses = len({name for name, _ in templates})
    term_idf = templates_df.groupBy("term").agg(
        F.log1p(num_licenses / F.count_distinct("license")).alias("idf")
    )
    tfidf = templates_df.join(term_idf, "term").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )
    norms = tfidf.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    posting = F.struct(
        "template", "license", (F.col("weight") / F.col("norm")).alias("unit")
    )
    postings = save(
        tfidf.join(norms, "template")
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("entries"))
    )

    terms = lookup(
        _term_weights(notices, "key"), broadcast_if_small(postings), "term", "left"
    )
    terms = terms.select(
        "key",
        F.expr("tf * coalesce(idf, ln(2)) AS weight"),
        F.posexplode_outer("entries"),
    )
    dot_products = terms.groupBy("key", "col.template", "col.license").agg(
        F.expr("sum(weight * col.unit) AS product"),
        F.expr("sum(weight * weight) FILTER (WHERE coalesce(pos, 0) = 0) AS square"),
    )
    best_matches = dot_products.groupBy("key").agg(
        F.expr(
            "min(struct(round(-product, 9), license, product)) FILTER (WHERE product > 0) AS best"
        ),
        F.expr("sqrt(sum(square)) AS norm"),
    )
    return best_matches.filter("best IS NOT NULL").selectExpr(
        "key", "best.license", "round(best.product / norm, 9) AS cosine"
    )


def _term_weights(notices: DataFrame, *keys: str) -> DataFrame:
    """Return one row per notice and distinct ``term``, with its log-scaled frequency ``tf`` computed within the row."""

    def build_sorted_terms(words: Column) -> Column:
        bigrams = F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )
        return F.array_sort(F.concat(words, F.array_compact(bigrams)))

    def compute_term_frequencies(sorted_terms: Column) -> Column:
        def encode_runs(end_indices: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                count = end - F.coalesce(F.get(end_indices, index - 1), F.lit(-1))
                return F.struct(
                    sorted_terms[end].alias("term"), (1 + F.ln(count)).alias("tf")
                )

            return F.transform(end_indices, encode_run)

        run_ends = F.transform(
            sorted_terms,
            lambda term, index: F.when(
                ~term.eqNullSafe(F.get(sorted_terms, index + 1)), index
            ),
        )
        return let(F.array_compact(run_ends), encode_runs)

    normalized_text = F.replace(F.lower("notice"), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized_text, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    return notices.select(
        *keys, F.inline(let(let(words, build_sorted_terms), compute_term_frequencies))
    )


def _resolve_inherited_licenses(declarations: DataFrame) -> DataFrame:
    """Return ``(directory, inherited)`` with the declaration of the nearest licence file in or above each directory."""
    directory_licenses = declarations.filter("is_license").groupBy(
        F.col("directory").alias("ancestor")
    )
    directory_licenses = directory_licenses.agg(
        F.expr("min(struct(-coalesce(own.cosine, 0), own)).own AS declaration")
    )
    depths_sql = "sequence(0, regexp_count(directory, '/'))"
    ancestors = F.expr(
        f"explode(transform({depths_sql}, n -> if(n = 0, '', substring_index(directory, '/', n) || '/')))"
    )
    directory_ancestors = (
        declarations.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", ancestors)
    )
    nearest_declaration = F.max_by("declaration", F.length("ancestor")).alias(
        "inherited"
    )
    return (
        lookup(directory_ancestors, directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(nearest_declaration)
    )
