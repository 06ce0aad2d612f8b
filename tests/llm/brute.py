"""Brute-force reference implementations of the corpus operators, for small inputs."""

import itertools
from collections import Counter, defaultdict

from tests.support.brute import components


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def duplicate_groups(docs, shingle_size):
    """Group documents by exact pairwise Jaccard similarity and return ``(doc_id, n_shingles, component_id, kept)``."""
    sets = [shingles(text, shingle_size) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in itertools.combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), shared in overlaps.items()
        if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared)
    ]
    groups = components(range(len(docs)), edges)
    doc_ids_by_group = defaultdict(list)
    for row, (doc_id, _) in enumerate(docs):
        doc_ids_by_group[groups[row]] += [] if doc_id is None else [doc_id]
    group_ids = [
        min(doc_ids_by_group[groups[row]], default=None) for row in range(len(docs))
    ]
    return [
        (doc_id, len(shingle_set), group_id, doc_id == group_id)
        for (doc_id, _), shingle_set, group_id in zip(docs, sets, group_ids)
    ]
