"""Interpolated Kneser-Ney character models (Chen and Goodman 1998), stored in per-language sorted hash arrays."""

import codecs
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from veilframe.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashes,
    mix64,
    segment_ids,
    run_offsets,
)
from veilframe.llm.texts import flat_bytes, translate

# Process texts in slices of this size so that working memory does not depend on text length.
SLICE_BYTES = 2**18
_PADDING, _SPACE = 0, ord(" ")
_UNSEEN_PROBABILITY = 1 / (sys.maxunicode + 1)


def _encode_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return ord(character.lower()[0])
    return _PADDING if ord(character) == _PADDING else _SPACE


def hash_grams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram, given as a row of symbols."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return mix64(hashes)


class GramSlice:
    """The distinct n-grams (rows of ``grams``) in a slice and their ``counts``, excluding those ending in padding."""

    def __init__(self, symbols: np.ndarray, order: int, pad_offset: int):
        ngrams = sliding_window_view(np.maximum(symbols, _SPACE), order)
        pad_idx = np.flatnonzero(symbols[order - 1 :] == _PADDING)
        # Pack the row index into the low bits of each hash so a plain sort groups equal n-grams. Padding sorts last.
        index_bits = len(ngrams).bit_length()
        keys = hash_grams(ngrams) << index_bits | np.arange(
            len(ngrams), dtype=np.uint64
        )
        keys[pad_idx] = 2**64 - 1
        keys = np.sort(keys)[: len(keys) - len(pad_idx)]
        row_idx = (keys & 2**index_bits - 1).view(np.int64)
        offsets = run_offsets(keys >> index_bits)
        self.grams = ngrams[row_idx[offsets[:-1]]]
        self.counts = np.diff(offsets)
        self.pads = len(pad_idx)
        self._gram_of = np.full(len(ngrams), len(self.grams))
        self._gram_of[row_idx] = segment_ids(self.counts)
        self._starts = np.append(0, pad_idx)
        self._texts = (pad_offset + np.arange(-1, len(pad_idx))) // (order - 1)

    def add_by_text(self, totals: np.ndarray, values: np.ndarray) -> None:
        """Add each distinct n-gram's value to the per-text ``totals`` in place, once per occurrence."""
        np.add.at(
            totals,
            self._texts,
            np.add.reduceat(np.append(values, 0.0)[self._gram_of], self._starts),
        )


def gram_slices(texts: pa.Array, order: int) -> Iterator[GramSlice]:
    """Yield all n-grams of length ``order`` in the texts, one slice at a time.

    Symbols are lowercased letters and marks; anything between words collapses to a single space. Each text is padded
    with spaces, so every letter and every word ending is the last symbol of one n-gram.
    """
    texts = pc.replace_substring(texts.cast(pa.string()), chr(_PADDING), " ")
    data = flat_bytes(
        pc.binary_join_element_wise(chr(_PADDING) * (order - 1), texts, " ", "")
    )[0]
    decoder = codecs.getincrementaldecoder("utf-8")()
    symbols = np.zeros(order - 1, np.uint32)
    pad_offset = 0
    for start in range(0, len(data), SLICE_BYTES):
        code_points = decoder.decode(
            data[start : start + SLICE_BYTES].tobytes()
        ).encode("utf-32-le")
        symbols = np.append(
            symbols[1 - order :],
            translate(np.frombuffer(code_points, np.uint32), _encode_char),
        )
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] > _SPACE
        keep_mask[: order - 1] = True
        if len(symbols := symbols[keep_mask]) >= order:
            yield (ngram_slice := GramSlice(symbols, order, pad_offset))
            pad_offset += ngram_slice.pads


class _Level(NamedTuple):
    """One language's n-grams and contexts for one order. Value arrays end with a 0 sentinel for missing hashes."""

    grams: SortedHashes
    log_probabilities: np.ndarray
    contexts: SortedHashes
    log_backoffs: np.ndarray


def _distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the n-gram for each hash, and each input n-gram's index into them."""
    hashes, first_idx, inverse = np.unique(
        hash_grams(ngrams), return_index=True, return_inverse=True
    )
    return hashes, ngrams[first_idx], inverse


def _padded_logs(values: np.ndarray) -> np.ndarray:
    return np.append(np.log(values), 0).astype(np.float32)


def _estimate_levels(
    input_ngrams: np.ndarray, weights: np.ndarray | None
) -> tuple[list[_Level], np.ndarray]:
    """Estimate one language's levels, highest order first, and the interpolated probability of each input n-gram."""
    hashes, ngrams, inverse = _distinct(input_ngrams)
    counts = np.bincount(inverse, weights)
    # Lower orders use continuation counts (distinct preceding symbols) rather than occurrence counts.
    lower_levels, lower_probs = (
        _estimate_levels(ngrams[:, 1:], None)
        if ngrams.shape[1] > 1
        else ([], _UNSEEN_PROBABILITY)
    )
    n1, n2 = (1 + np.count_nonzero(counts == count) for count in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    context_hashes, _, context_idx = _distinct(ngrams[:, :-1])
    totals = np.bincount(context_idx, counts)
    backoffs = discount * np.bincount(context_idx) / totals
    probs = (counts - discount) / totals[context_idx] + backoffs[
        context_idx
    ] * lower_probs
    level = _Level(
        SortedHashes(hashes),
        _padded_logs(probs),
        SortedHashes(context_hashes),
        _padded_logs(backoffs),
    )
    return [level, *lower_levels], probs[inverse]


class CharacterModels:
    """Per-language character n-gram models. Each stores exactly the n-grams observed in its language."""

    def __init__(self, languages: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        """Fit the models from per-language counts of the highest-order n-grams. Language ids start at 0."""
        self.order = ngrams.shape[1]
        observed_idx = np.flatnonzero(counts)
        observed_idx = observed_idx[np.argsort(languages[observed_idx], kind="stable")]
        indices_by_language = np.split(
            observed_idx, run_offsets(languages[observed_idx])[1:-1]
        )
        self._models = [
            _estimate_levels(ngrams[indices], counts[indices])[0]
            for indices in indices_by_language
        ]

    def _by_language(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        suffixes = [
            (hash_grams(ngrams[:, start:]), hash_grams(ngrams[:, start:-1]))
            for start in range(self.order)
        ]
        for levels in self._models:
            log_probs = np.zeros(len(ngrams))
            unseen = np.arange(len(ngrams))
            for level, (suffix, context) in zip(levels, suffixes):
                positions = level.grams.find(suffix[unseen])
                log_probs[unseen] += level.log_probabilities[positions]
                unseen = unseen[positions == level.grams.missing]
                log_probs[unseen] += level.log_backoffs[
                    level.contexts.find(context[unseen])
                ]
            log_probs[unseen] += np.log(_UNSEEN_PROBABILITY)
            yield log_probs

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram's last symbol given its context, shaped (languages, n-grams)."""
        return np.array(list(self._by_language(ngrams)))

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return cross-entropies in nats per symbol, shaped (texts, languages), and each text's symbol count."""
        totals = np.zeros((len(self._models), len(texts)))
        lengths = np.zeros(len(texts))
        for ngram_slice in gram_slices(texts, self.order):
            ngram_slice.add_by_text(lengths, np.ones(len(ngram_slice.grams)))
            for language_totals, log_probs in zip(
                totals, self._by_language(ngram_slice.grams)
            ):
                ngram_slice.add_by_text(language_totals, log_probs)
        return (-totals / np.maximum(lengths, 1)).T, lengths
