"""MinHash LSH banding (Broder, 1997) and exact Jaccard similarity for word n-gram sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    counts_to_offsets,
    row_sums,
    to_struct_array,
)
from spendloom.llm.words import Words, find_duplicates_per_text

SKETCH_TYPE = "node binary, n_grams bigint, bands array<bigint>"
_PRODUCT_COLUMNS = 2048


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are candidates if all ``rows`` MinHash values match in at least one band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves ``recall`` at ``threshold`` within ``max_hashes`` hashes."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                bands = (
                    1
                    if threshold == 1
                    else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                )
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one hash per band for each set, given the sets' start offsets in ``grams``."""
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(self.bands, self.rows)
        values = grams.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        keys = np.tile(seeds[:, :1], len(starts))
        for multipliers in (seeds.astype(np.uint32) | 1).T:
            min_hashes = [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
            keys = mix64(keys + np.array(min_hashes))
        return keys.T.astype(np.int64)


def hash_ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every distinct n-gram in each text."""
    text_indices, _, grams = Words.of(texts).ngrams(width)
    is_duplicate, _ = find_duplicates_per_text(text_indices, grams)
    return text_indices[~is_duplicate], grams[~is_duplicate]


def gram_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's distinct n-gram hashes as a list of signed integers."""
    text_indices, grams = hash_ngram_sets(texts, width)
    return to_list_array(
        grams.astype(np.int64),
        counts_to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )


def sketch(texts: pa.Array, width: int, banding: Banding) -> pa.Array:
    """Sketch each text's n-gram set as ``SKETCH_TYPE``: a 128-bit digest, its size and band hashes (none if empty)."""
    text_indices, grams = hash_ngram_sets(texts, width)
    sizes = np.bincount(text_indices, minlength=len(texts))
    offsets = counts_to_offsets(sizes)
    digests = np.stack(
        [row_sums(grams, offsets), row_sums(mix64(grams), offsets)], axis=1
    )
    band_hashes = banding.keys(grams, offsets[:-1][sizes > 0])
    return to_struct_array(
        node=pa.array([digest.tobytes() for digest in digests], pa.binary()),
        n_grams=sizes,
        bands=to_list_array(
            band_hashes.ravel(), counts_to_offsets((sizes > 0) * banding.bands)
        ),
    )


def compute_jaccard_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities for a bounded number of texts, each with at least one word.

    Intersection sizes come from multiplying the text-by-n-gram incidence matrix by its transpose, omitting n-grams
    that occur in only one text.
    """
    text_indices, grams = hash_ngram_sets(texts, width)
    sizes = np.bincount(text_indices, minlength=len(texts))
    _, is_shared = find_duplicates_per_text(np.zeros_like(text_indices), grams)
    distinct_grams, columns = np.unique(grams[is_shared], return_inverse=True)
    order = np.argsort(columns)
    text_indices = text_indices[is_shared][order]
    columns = columns[order]
    intersections = np.zeros((len(texts), len(texts)), np.int32)
    for start in range(0, len(distinct_grams), _PRODUCT_COLUMNS):
        chunk = slice(*columns.searchsorted([start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros(
            (len(texts), min(_PRODUCT_COLUMNS, len(distinct_grams) - start)), np.float32
        )
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, sizes)
    return intersections / (np.add.outer(sizes, sizes, dtype=np.int32) - intersections)


def compute_similarity_lower_bounds(
    texts: pa.Array, is_pivot: np.ndarray, width: int
) -> np.ndarray:
    """Compute a bound per text such that any pair's similarity is at least the smaller of their two bounds.

    Each text must have at least one word. The centroid is the set of ``c`` n-grams found in a majority of pivots.
    Two texts that lack ``m1`` and ``m2`` of them and have ``a1`` and ``a2`` extra n-grams have a similarity of at
    least ``(c - m1 - m2) / (c + a1 + a2)``, which lies between their values of ``(c - 2 m) / (c + 2 a)``. The bound
    also holds across calls that use the same pivots.
    """
    text_indices, grams = hash_ngram_sets(texts, width)
    pivot_grams, votes = np.unique(grams[is_pivot[text_indices]], return_counts=True)
    centroid = pivot_grams[2 * votes > is_pivot.sum()]
    in_centroid = np.isin(grams, centroid)
    n_shared, n_extra = (
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (in_centroid, ~in_centroid)
    )
    return (2 * n_shared - len(centroid)) / (len(centroid) + 2 * n_extra)
