"""Secret detection in text: a high-recall regex extracts candidates, and a random forest filters out false positives.

The scan is a single column expression evaluated per document, so it needs neither a shuffle nor a Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.columns import let, prefix_sums, with_struct_fields
from hopweave.llm.forest import Forest
from hopweave.llm.secret_features import secret_features
from hopweave.plans.scratch import save

MAX_LABELLED_ROWS = 100_000
CONTEXT_CHARACTERS = 40
THRESHOLD = 0.5
PLACEHOLDER = "[SECRET]"

_SECRET_PATTERNS = [
    # A private key block, a JWT, the password in a URL, and the value in an assignment.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
    r"(?<=:)(?=[^\s/:@]{4,}+@)(?<=://[^\s/:@]{1,64}:)[^@]++",
    r"""(?<=[=:] {0,2}["']?)(?!//|Bearer )[^\s"'`=,;<>()]{6,}+=*+\(?""",
    # A long run of key characters that is not simply a word.
    r"(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]{16,}+=*+",
]
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{'|'.join(_SECRET_PATTERNS)})"

_SCAN_SCHEMA = "struct<findings array<struct<start long, length int, score double, is_secret boolean>>, redacted string>"


def train_secret_model(
    findings: DataFrame,
    trees: int = 24,
    depth: int = 8,
    max_rows: int = MAX_LABELLED_ROWS,
) -> Forest:
    """Train a classifier on ``findings(path, before, value, after, is_secret)``, hash-sampled down to ``max_rows``.

    Null strings are treated as empty, unlabelled rows are dropped, and the rest are deduplicated. Raises
    ``ValueError`` if there are no labelled rows.
    """
    text_columns = [
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("path", "before", "value", "after")
    ]
    labelled = (
        findings.filter("is_secret IS NOT NULL")
        .select(*text_columns, "is_secret")
        .distinct()
    )
    sampled = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_rows)
    before = F.right("before", F.lit(CONTEXT_CHARACTERS))
    after = F.left("after", F.lit(CONTEXT_CHARACTERS))
    features = _build_feature_vector(F.col("path"), before, F.col("value"), after)
    training_set = save(
        sampled.select(features.alias("features"), F.col("is_secret").alias("label"))
    )
    if not training_set.rows:
        raise ValueError("there is no labelled finding to learn from")
    forest = Forest.train(training_set.frame, trees, depth)
    training_set.discard()
    return forest


def scan_secrets(
    documents: DataFrame,
    model: Forest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``findings`` and ``redacted`` to every row of ``documents(text)``. ``path`` names a column of file paths.

    ``findings`` holds each candidate's zero-based ``start`` and ``length`` in characters, ``score`` and ``is_secret``.
    ``redacted`` is the full text with each secret replaced by ``[SECRET]``. A null text has no findings and stays
    null, and a null path is treated as empty. Duplicate rows are preserved. Existing columns with the same names are
    overwritten.
    """
    return with_struct_fields(documents, _scan(model, path, threshold))


def redact_secrets(
    documents: DataFrame,
    model: Forest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Redact the secrets in ``text`` as in ``scan_secrets``, leaving all other columns unchanged."""
    return documents.withColumn("text", _scan(model, path, threshold)["redacted"])


def _build_feature_vector(
    path: Column, before: Column, value: Column, after: Column
) -> Column:
    return F.array(
        *(
            feature.cast("double")
            for feature in secret_features(path, before, value, after).values()
        )
    )


def _scan(model: Forest, path: str | None, threshold: float) -> Column:
    """Build the scan expression. The text is split into ``gaps[0]``, ``candidates[0]``, ``gaps[1]`` and so on."""
    file_path = F.coalesce(path, F.lit("")) if path else F.lit("")
    context_size = F.lit(CONTEXT_CHARACTERS)

    def classify_candidates(candidates: Column, gaps: Column) -> Column:
        def extract_features(value: Column, index: Column) -> Column:
            before = F.concat_ws(
                "", F.get(gaps, index - 1), F.get(candidates, index - 1), gaps[index]
            )
            return _build_feature_vector(
                file_path,
                F.right(before, context_size),
                value,
                F.left(gaps[index + 1], context_size),
            )

        def build_result(scores: Column, ends: Column) -> Column:
            def build_finding(value: Column, index: Column) -> Column:
                length, score = F.length(value), scores[index]
                return F.struct(
                    ends[index + 1] - length, length, score, score >= threshold
                )

            def redact_segment(gap: Column, index: Column) -> Column:
                replacement = F.when(
                    F.get(scores, index) >= threshold, PLACEHOLDER
                ).otherwise(F.get(candidates, index))
                return F.concat_ws("", gap, replacement)

            return F.struct(
                F.transform(candidates, build_finding),
                F.array_join(F.transform(gaps, redact_segment), ""),
            ).cast(_SCAN_SCHEMA)

        segment_lengths = F.transform(
            candidates, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        probabilities = model.probabilities(F.transform(candidates, extract_features))
        return let(
            probabilities,
            lambda scores: let(
                prefix_sums(segment_lengths), lambda ends: build_result(scores, ends)
            ),
        )

    def scan_text(candidates: Column) -> Column:
        result = let(
            F.split("text", _CANDIDATE_PATTERN),
            lambda gaps: classify_candidates(candidates, gaps),
        )
        return F.when(F.size(candidates) > 0, result).otherwise(
            F.struct(F.array(), "text").cast(_SCAN_SCHEMA)
        )

    return let(F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0), scan_text)
