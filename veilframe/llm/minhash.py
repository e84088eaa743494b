"""MinHash sketches of word shingles, with sequential Bayesian pruning (Satuluri and Parthasarathy 2012)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from veilframe.arrow import from_matrix
from veilframe.llm.arrays import (
    GOLDEN_GAMMA,
    hash_windows,
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
)
from veilframe.llm.texts import binary_column, list_column, spaced_words, struct_column

SKETCH_TYPE = "struct<n_shingles: long, bands: array<long>, signature: binary>"
# A signature stores one byte per min-hash, so different min-hashes collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set holds its distinct sequences of ``shingle_words`` consecutive words; a shorter text yields one
    short shingle. Two texts are near duplicates if their sets have a Jaccard similarity of at least ``threshold_percent``.

    A pair is a candidate if all ``band_rows`` min-hashes match in any of ``bands`` bands. With the defaults, the false
    negative rate is 3e-6 for a pair exactly at the threshold and 7e-9 for a pair at 85% similarity.
    Candidates are then compared on ``signature_hashes`` additional min-hashes, ``batch_hashes`` at a time, and pruned
    as soon as the posterior probability of reaching the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    signature_hashes: int = 256
    batch_hashes: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold_percent <= 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "the threshold must be 1 to 100 percent, and the miss probability between 0 and 1"
            )
        if self.signature_hashes % self.batch_hashes:
            raise ValueError("the signature must be a whole number of batches")

    def shingle_set(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set, splitting on ASCII whitespace and lowercasing only ASCII letters."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def are_near(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of 64-bit hashes."""
        words = spaced_words(texts)
        width = self.shingle_words
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that one shorter than the window still yields a shingle.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width), 0)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        shingles = hash_windows(padded, width)[
            ranges(lengths_to_offsets(n_words + width)[:-1], counts)
        ].view(np.int64)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        distinct_offsets = run_offsets(shingles, segment_ids(counts))
        return list_column(
            shingles[distinct_offsets[:-1]],
            np.searchsorted(distinct_offsets, lengths_to_offsets(counts)),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, band keys and signature as ``SKETCH_TYPE``.

        The band keys and signature are undefined for a text with no shingles.
        """
        shingle_sets = self.shingle_hashes(texts)
        shingles = np.append(shingle_sets.values, 0)
        starts = np.asarray(shingle_sets.offsets)[:-1].astype(np.intp)
        # The sentinel gives trailing empty sets a valid start index. It repeats the last hash, so no minimum changes.
        shingles[-1] = shingles[max(len(shingles) - 2, 0)]
        n_band_hashes = self.bands * self.band_rows
        seeds = mix64(
            np.arange(1, n_band_hashes + self.signature_hashes + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        scratch = np.empty(len(shingles), np.uint32)
        factors = seeds.astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(np.multiply(odd_hashes, factor, out=scratch), starts)
            for factor in factors
        ]
        hashes = mix64(np.array(min_hashes).T + seeds)
        signatures = hashes[:, n_band_hashes:].astype(np.uint8).ravel()
        return struct_column(
            n_shingles=shingle_sets.value_lengths(),
            bands=from_matrix(
                hashes[:, :n_band_hashes]
                .reshape(-1, self.bands, self.band_rows)
                .sum(axis=2)
                .view(np.int64)
            ),
            signature=binary_column(
                signatures, np.arange(len(texts) + 1) * self.signature_hashes
            ),
        )

    def least_matches(self) -> np.ndarray:
        """Return the minimum cumulative hash matches needed to avoid pruning after each batch, under a uniform prior."""
        bin_edges = np.linspace(0, 1, 1001)
        match_probs = (
            _COLLISION_PROBABILITY
            + (1 - _COLLISION_PROBABILITY) * (bin_edges[:-1] + bin_edges[1:]) / 2
        )
        threshold_bin = min(10 * self.threshold_percent, len(match_probs) - 1)
        min_matches = []
        for n_compared in range(
            self.batch_hashes, self.signature_hashes + 1, self.batch_hashes
        ):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_probs) + (
                n_compared - matches
            ) * np.log1p(-match_probs)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            duplicate_probs = density[:, threshold_bin:].sum(axis=1) / density.sum(
                axis=1
            )
            min_matches.append(
                np.count_nonzero(duplicate_probs[:-1] < self.miss_probability)
            )
        return np.array(min_matches)


def screen_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: np.ndarray
) -> np.ndarray:
    """Return the indices of the pairs that pass the sequential test. ``signatures`` has shape (rows, batches, hashes)."""
    candidates = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for batch, cutoff in enumerate(min_matches):
        matches += np.count_nonzero(
            signatures[left[candidates], batch] == signatures[right[candidates], batch],
            axis=1,
        )
        candidates = candidates[matches >= cutoff]
        matches = matches[matches >= cutoff]
    return candidates
