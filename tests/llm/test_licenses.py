"""Tests for license detection, using synthetic file trees and fictional authors."""

import math
import re
from collections import Counter
from itertools import pairwise

from hopweave.llm.license_templates import FULL_TEXTS, PASSAGES, TEMPLATES
from hopweave.llm.licenses import match_templates, scan_licenses
from hopweave.plans.scratch import small_table
from tests.llm.support import random_text, with_conflicting_columns
from tests.support.checks import assert_close, assert_rows, executed_plan

FILE_SCHEMA = "doc_id bigint, path string, text string"


def term_counts(text):
    words = re.findall(
        r"[^\W\d_]+|\d+(?:\.\d+)?", text.lower().replace("licenc", "licens")
    )
    return Counter([*words, *map(" ".join, pairwise(words))])


def test_cosine_similarity_matches_brute_force(spark):
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in term_counts(text)
        }
    )
    n_licenses = len(dict(TEMPLATES))

    def compute_tfidf(text):
        counts = term_counts(text).items()
        weights = {
            term: (1 + math.log(n))
            * math.log1p(n_licenses / doc_freq.get(term, n_licenses))
            for term, n in counts
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(query):
        scores = [
            (name, sum(weight * vector[term] for term, weight in query.items()))
            for name, vector in templates
        ]
        return max(sorted(scores), key=lambda match: round(match[1], 9))

    templates = [(name, compute_tfidf(text)) for name, text in TEMPLATES]
    texts = [
        f"Copyright 2031 Vila Noruto. {text[: len(text) * 3 // 4]}"
        for text in PASSAGES.values()
    ]
    texts.append("MIT Licence")
    notices_df = small_table(
        spark, [*enumerate(texts), (-1, "kalo"), (-2, "")], "key int, notice string"
    )
    expected = [
        (key, *find_best_match(compute_tfidf(text))) for key, text in enumerate(texts)
    ]
    assert_close(match_templates(notices_df, TEMPLATES), expected, rel=1e-7)


def test_detects_every_standard_header_inside_file(spark):
    comments = {
        name: "# " + text.replace("\n", "\n# ") for name, text in PASSAGES.items()
    }
    files = [
        (0, f"{name}.py", f"{random_text(1, 300)}\n{comment}\nx = 1")
        for name, comment in comments.items()
    ]
    result_df = scan_licenses(small_table(spark, files, FILE_SCHEMA))
    assert_rows(
        result_df.select("path", "license", "origin"),
        [(f"{name}.py", name, "header") for name in PASSAGES],
    )
    assert "Python" not in executed_plan(result_df)


def test_files_inherit_from_nearest_license_file(spark):
    cases = [
        ("a/LICENSE", PASSAGES["MIT"], "MIT", "license_file", "a/LICENSE"),
        ("a/b/c/deep.py", "x = 1", "MIT", "inherited", "a/LICENSE"),
        ("a/b/c/deep.py", "x = 1", "MIT", "inherited", "a/LICENSE"),
        ("a/license.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/talk.txt",
            "The pilot lost the licence to fly.",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        (
            "a/own.c",
            random_text(2, 200_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "a/own.c",
        ),
        (
            "a/v/COPYING.txt",
            PASSAGES["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "a/v/COPYING.txt",
        ),
        ("a/v/LICENSE-ISC", PASSAGES["ISC"], "ISC", "license_file", "a/v/LICENSE-ISC"),
        ("a/v/w/tied.c", "", "GPL-2.0", "inherited", "a/v/COPYING.txt"),
        ("a/u/licence", None, "NOASSERTION", "license_file", "a/u/licence"),
        ("a/u/hidden.c", "", "NOASSERTION", "inherited", "a/u/licence"),
        ("ab/beside.c", "", None, "none", None),
        ("top.c", "", None, "none", None),
        (None, "Released under the MIT License.", "MIT", "header", None),
        (None, None, None, "none", None),
    ]
    files_df = with_conflicting_columns(
        small_table(spark, [(None, *case[:2]) for case in cases], FILE_SCHEMA),
        "license",
        "key",
        "notice",
    )
    result_df = scan_licenses(files_df).select(
        "path", "license", "origin", "declared_in"
    )
    assert_rows(result_df, [(case[0], *case[2:]) for case in cases])


def test_handles_root_license_and_empty_input(spark):
    files_df = small_table(
        spark, [(1, "LICENSE", PASSAGES["ISC"]), (2, "x/y.c", "")], FILE_SCHEMA
    )
    assert_rows(
        scan_licenses(files_df).select("doc_id", "license"), [(1, "ISC"), (2, "ISC")]
    )
    assert scan_licenses(files_df.limit(0)).count() == 0


def test_long_license_files_are_detected_and_inherited(spark):
    bodies = {name: text.strip().split("\n", 2)[2] for name, text in FULL_TEXTS.items()}
    assert bodies.keys() >= {
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
        "CC0-1.0",
    }
    cases = [
        *FULL_TEXTS.items(),
        # Synthetic cases: bodies without titles, titles with mismatched bodies, and concatenated licenses.
        *(
            (name, f"Copyright 2031 Vila Noruto\n{text}")
            for name, text in bodies.items()
        ),
        (
            "AGPL-3.0",
            f"GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n{bodies['GPL-3.0']}",
        ),
        ("EPL-2.0", f"Eclipse Public License - v 2.0\n\n{random_text(3, 2000)}"),
        (
            "CC-BY-NC-4.0",
            f"Attribution-NonCommercial 4.0 International\n\n{random_text(4, 2000)}",
        ),
        (
            "MIT",
            f"{PASSAGES['MIT']}\n\nBundled:\n{FULL_TEXTS['GPL-2.0']}\n{FULL_TEXTS['Apache-2.0']}",
        ),
        ("NOASSERTION", f"Eclipse Public License - v 1.0\n\n{random_text(3, 2000)}"),
        ("NOASSERTION", f"Copyright.\nAll rights reserved.\n\n{random_text(5, 2000)}"),
    ]
    files = [
        (doc_id, f"{doc_id}/COPYING", text) for doc_id, (_, text) in enumerate(cases)
    ]
    files += [(doc_id, f"{doc_id}/src/main.c", "") for doc_id in range(len(cases))]
    result_df = scan_licenses(small_table(spark, files, FILE_SCHEMA)).select(
        "doc_id", "license"
    )
    assert_rows(
        result_df, 2 * [(doc_id, name) for doc_id, (name, _) in enumerate(cases)]
    )


def test_incidental_legal_keywords_do_not_affect_header_detection(spark):
    sentences = [
        "The distribution of {} has a long tail.",
        "Large samples permit an estimate of {}.",
    ]
    body = "\n".join(
        sentences[line % 2].format(" ".join(random_text(line, 6).split()))
        for line in range(200)
    )
    headers = [
        *PASSAGES.items(),
        ("MIT", "# SPDX-License-Identifier: MIT"),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        (
            "MIT",
            "Copyright. All rights reserved.\nx = 1\nReleased under the MIT License.",
        ),
        (
            None,
            "Copyright. All rights reserved.\nUse of this source code is governed by the terms in the LICENSE file.",
        ),
    ]
    code = "\nx = 1" * 6 + "\n"
    cases = [
        (name, text)
        for name, header in headers
        for text in (header + code + body, body + code + header)
    ]
    cases += [("MIT", f"# SPDX-License-Identifier: MIT\n{body}"), (None, body)]
    files_df = small_table(
        spark,
        [(doc_id, f"{doc_id}.py", text) for doc_id, (_, text) in enumerate(cases)],
        FILE_SCHEMA,
    )
    assert_rows(
        scan_licenses(files_df).select("doc_id", "license"),
        enumerate(name for name, _ in cases),
    )
