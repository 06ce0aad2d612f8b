"""Feature extraction for classifying candidate secrets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
access account admin api app application array auth base buffer build cache change check class client cloud code config
connection content context count create data database default delete demo dev directory dummy element enter env environ
error event example factory fake field file filter folder form function get handler header here host image index input
insert instance item key length level library list load local login main manager message method model module name new
none null number object option output page param parse pass password path placeholder port private process project
property provider public query read redacted replace request resource response result sample secret server service
session set setting source start state status store stream string system table template test text the this time todo
token type undefined update user util value variable version view with write your
""".split()

# Credential prefixes of widely used services.
KNOWN_PREFIX_PATTERN = r"^(A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_|eyJ|-----BEGIN)"

_SECRET_KEYWORD_PATTERN = r"(?i)(token|passw(or)?d|passphrase|pwd|secret|key|auth|bearer|credentials?)\W*( is |: )?$|://[^/:\s]+:$"
_NON_SECRET_KEYWORD_PATTERN = r"(?i)(sha\d*|md5|checksum|hash|digest|commit|revision|etag|integrity|uuid|[\W_]id)\W*$"
_PLACEHOLDER_KEYWORD_PATTERN = r"(?i:example|sample|dummy|fake|placeholder)"
_EXAMPLE_PATH_PATTERN = (
    r"(?i)(^|/)(tests?|docs?|examples?|samples?|fixtures?)/|\.(md|rst)$"
)
_CONFIG_PATH_PATTERN = (
    r"(?i)\.(env|ya?ml|ini|toml|properties|conf|pem)$|config|credentials"
)


def secret_features(
    path: Column, before: Column, value: Column, after: Column
) -> dict[str, Column]:
    """Build feature columns from a candidate ``value``, its file ``path`` and the text ``before`` and ``after`` it."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return {
        "length": length,
        "class_changes": match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[^A-Za-z\d](?=[A-Za-z\d])"
        ),
        "digit_changes": match_ratio(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio(r"\d"),
        "capitals": match_ratio("[A-Z]"),
        "punctuation": match_ratio(r"[^A-Za-z\d]"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        "known_prefix": value.rlike(KNOWN_PREFIX_PATTERN)
        & ~value.rlike(rf"{_PLACEHOLDER_KEYWORD_PATTERN}|([^-])\1{{9}}"),
        "function_call": value.endswith("("),
        "illustrative_path": path.rlike(_EXAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "after_secret_word": before.rlike(_SECRET_KEYWORD_PATTERN),
        "after_harmless_word": before.rlike(_NON_SECRET_KEYWORD_PATTERN),
        "pretence_nearby": F.concat_ws(" ", before, after).rlike(
            rf"{_PLACEHOLDER_KEYWORD_PATTERN}(?!\.[a-z])"
        ),
    }
