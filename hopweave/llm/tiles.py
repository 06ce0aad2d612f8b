"""Compare the rows of an LSH band bucket in bounded-size tiles, without materializing all pairs.

A tile compares its ``left_block`` with its ``right_block``, which may be the same. Each row has a ``block``, ``node``,
``component``, ``n_shingles``, ``bands`` and ``sketch``. ``passive`` rows belong to the bucket's largest component.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from hopweave.llm.batches import (
    distinct,
    list_array_to_matrix,
    sizes_to_offsets,
    concat_ranges,
)
from hopweave.llm.sketches import Sketcher


def filter_candidate_rows(tile: pa.Table, sketcher: Sketcher) -> pa.Table:
    """Return the rows whose sketch is within the Hamming distance cutoff of a row in another component."""
    return tile.take(distinct(np.concatenate(_find_candidate_pairs(tile, sketcher))))


def find_spanning_links(tile: pa.Table, sketcher: Sketcher) -> pa.Table:
    """Return ``(src, dst)`` spanning forest edges between similar components, verified on the full ``shingles``."""
    left, right = _find_candidate_pairs(tile, sketcher)
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    offsets = sizes_to_offsets(sizes)
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    shingle_mask = np.zeros(len(encoded.dictionary), bool)

    edges = []
    for start, end in pairwise([*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]):
        row, candidates = left[start], right[start:end]
        candidates = candidates[components[candidates] != components[row]]
        if not len(candidates):
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        shingle_mask[row_codes] = True
        is_shared = shingle_mask[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[row_codes] = False
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for match in candidates[
            100 * overlap
            >= sketcher.percent * (sizes[row] + sizes[candidates] - overlap)
        ]:
            if components[match] != components[row]:
                components[components == components[match]] = components[row]
                edges.append((nodes[row], nodes[match]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["src", "dst"]
    )


def _find_candidate_pairs(
    tile: pa.Table, sketcher: Sketcher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs assigned to this tile that pass the size and sketch filters."""
    block, node, component, size, passive = (
        tile[name].to_numpy()
        for name in ("block", "node", "component", "n_shingles", "passive")
    )
    left = np.flatnonzero((block == tile["left_block"][0].as_py()) & ~passive)
    right = np.flatnonzero(block == tile["right_block"][0].as_py())
    hamming_distance = np.zeros((len(left), len(right)), np.uint16)
    for word in list_array_to_matrix(tile["sketch"]).view(np.uint64).T:
        hamming_distance += np.bitwise_count(word[left, None] ^ word[right])
    close_pairs = np.nonzero(hamming_distance <= sketcher.most_differing_bits)
    left = left[close_pairs[0]]
    right = right[close_pairs[1]]

    is_reverse_pair = (
        (block[left] == block[right]) & ~passive[right] & (node[left] > node[right])
    )
    is_candidate = (component[left] != component[right]) & ~is_reverse_pair
    is_candidate &= 100 * np.minimum(
        size[left], size[right]
    ) >= sketcher.percent * np.maximum(size[left], size[right])
    left = left[is_candidate]
    right = right[is_candidate]
    # Deduplicate across bands: a pair that shares several bands is compared only in the first.
    for band_keys in list_array_to_matrix(tile["bands"]).T[
        : tile["band"][0].as_py() if len(left) else 0
    ]:
        band_differs = band_keys[left] != band_keys[right]
        left = left[band_differs]
        right = right[band_differs]
    return left, right
