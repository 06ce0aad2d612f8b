"""Labelled findings to bootstrap the secret classifier, for teams that have not triaged their own yet.

All values are synthetic: either random characters in credential formats, or benign look-alikes.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from hopweave.llm.columns import literal_table
from hopweave.llm.secret_features import DICTIONARY

# In a template, <name 4 9> expands to between four and nine random symbols from the named alphabet.
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "upper": string.ascii_uppercase + string.digits,
    "base32": string.ascii_uppercase + "234567",
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits + "!#%&*_-",
    "word": DICTIONARY,
    "camel": [word.capitalize() for word in DICTIONARY],
    "snake": [f"{word}_" for word in DICTIONARY],
    "constant": [f"{word.upper()}_" for word in DICTIONARY],
    "dashed": [f"{word}-" for word in DICTIONARY],
    "folder": [f"{word}/" for word in DICTIONARY],
    "cross": "x",
    "star": "*",
    "zero": "0",
}

_KNOWN_FORMATS = [
    "AKIA<upper 16 16>",
    "AKIA<base32 16 16>",
    "ghp_<mixed 36 36>",
    "glpat-<mixed 20 20>",
    "xoxb-<digit 11 13>-<mixed 24 24>",
    "sk_live_<mixed 24 32>",
    "sk-<mixed 32 48>",
    "AIza<mixed 35 35>",
    "eyJ<mixed 17 33>.eyJ<mixed 30 80>.<mixed 43 43>",
    "-----BEGIN PRIVATE KEY-----\n<base64 0 300>\n-----END PRIVATE KEY-----",
]
_RANDOM_FORMATS = [
    "<hex 16 24>",
    "<hex 32 64>",
    "<hex 40 40>",
    "<mixed 16 48>",
    "<base64 24 64>",
    "<upper 16 32>",
]
_PASSWORDS = ["<typed 8 20>", "<hex 8 20>", "<mixed 8 16>", "<lower 5 9><digit 1 4>"]
_PLACEHOLDERS = [
    "your_<snake 1 2>here",
    "${<constant 1 2>KEY}",
    "<cross 8 40>",
    "<star 6 16>",
    "<zero 8 40>",
    "[SECRET]",
]
_IDENTIFIER_FORMATS = [
    "get<camel 2 5>",
    "<snake 1 4><word 1 1>",
    "<constant 2 4>ID",
    "<dashed 2 5><word 1 1>",
    "<word 1 1>.<word 1 2>",
    "<lower 6 14><digit 0 2>(",
]
_BENIGN_FORMATS = [
    "<folder 2 5><word 1 1><digit 0 3>",
    "<digit 4 4>-<digit 4 4>-<digit 4 4>-<digit 4 4>",
    "+<digit 1 2>-<digit 3 3>-<digit 3 4>-<digit 4 4>",
    "<digit 6 24>",
    "DE<digit 20 20>",
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
    "<lower 6 28>",
    "<lower 4 12>@<lower 4 9>.org",
    "<digit 1 3>.<digit 1 3>.<digit 1 3>.<digit 1 3>",
]

_SECRET_NAMES = [
    "token",
    "password",
    "passwd",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "AUTH_TOKEN",
    "DB_PWD",
]
_NON_SECRET_NAMES = [
    "sha256",
    "md5",
    "checksum",
    "commit",
    "etag",
    "request_id",
    "uuid",
    "revision",
    "digest",
    "integrity",
]
_ASSIGNMENTS = ['{} = "', "{}=", "{}: ", '"{}": "', "{}='", "{} = "]
_SECRET_CONTEXTS = [
    template.format(name) for template in _ASSIGNMENTS for name in _SECRET_NAMES
]
_NON_SECRET_CONTEXTS = [
    template.format(name)
    for template in [*_ASSIGNMENTS, "{} "]
    for name in _NON_SECRET_NAMES
]
_CONFIG_CONTEXTS = [template.format("<lower 3 9>") for template in _ASSIGNMENTS]
_GENERIC_PATHS = [
    "",
    "",
    "notes/day.txt",
    "src/client.py",
    "deploy/app.yaml",
    ".env",
    "docs/setup.md",
    "tests/test_api.py",
]

# Each spec is (is_secret, row count, preceding context templates, value templates, paths).
_EXAMPLE_SPECS = [
    (
        True,
        350,
        [
            "",
            "",
            "",
            "",
            *_SECRET_CONTEXTS[:2],
            *_CONFIG_CONTEXTS[:3],
            *_NON_SECRET_CONTEXTS[:1],
        ],
        _KNOWN_FORMATS,
        _GENERIC_PATHS,
    ),
    (True, 650, _SECRET_CONTEXTS, _RANDOM_FORMATS + _PASSWORDS, _GENERIC_PATHS),
    (
        True,
        150,
        ["Authorization: Bearer ", "the key is ", "use token ", "password "],
        _RANDOM_FORMATS,
        _GENERIC_PATHS,
    ),
    (
        True,
        80,
        ["postgres://<lower 3 8>:", "https://<lower 3 8>:"],
        _PASSWORDS,
        _GENERIC_PATHS,
    ),
    (False, 350, _SECRET_CONTEXTS, _PLACEHOLDERS + _IDENTIFIER_FORMATS, _GENERIC_PATHS),
    (False, 250, _NON_SECRET_CONTEXTS, _RANDOM_FORMATS, _GENERIC_PATHS),
    (False, 120, ["", "", *_CONFIG_CONTEXTS[:1]], _RANDOM_FORMATS, _GENERIC_PATHS),
    (
        False,
        350,
        ["", "", *_CONFIG_CONTEXTS[:3]],
        _BENIGN_FORMATS + _IDENTIFIER_FORMATS,
        _GENERIC_PATHS,
    ),
    (
        False,
        150,
        [""],
        ["<capital 16 30>", "<capital 20 20>", "<upper 20 20>"],
        _GENERIC_PATHS,
    ),
    (
        False,
        80,
        ["", *_SECRET_CONTEXTS[:2]],
        ["AKIA<upper 9 9>EXAMPLE", "ghp_<cross 36 36>", "sk-<zero 32 48>"],
        _GENERIC_PATHS,
    ),
    (
        False,
        80,
        [
            f"{word} {context}"
            for word in ("dummy", "fake")
            for context in _SECRET_CONTEXTS
        ],
        _RANDOM_FORMATS,
        _GENERIC_PATHS[-2:],
    ),
]


def generate_synthetic_findings(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate a few thousand ``(path, before, value, after, is_secret)`` rows, deterministic for a given ``seed``."""
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    def render(*templates: str) -> str:
        return re.sub(r"<(\w+) (\d+) (\d+)>", expand_placeholder, rng.choice(templates))

    filler = ["", "<lower 2 9> <lower 2 9> <lower 2 9> "]
    rows = [
        (
            render(*paths),
            render(*filler) + render(*contexts),
            render(*formats),
            " " + render(*filler),
            is_secret,
        )
        for is_secret, count, contexts, formats, paths in _EXAMPLE_SPECS
        for _ in range(count)
    ]
    return literal_table(
        spark,
        rows,
        "path string, before string, value string, after string, is_secret boolean",
    )
