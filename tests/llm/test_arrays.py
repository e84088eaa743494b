"""Tests that compare the vectorized helpers with plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from veilframe.llm import arrays, texts

INTERVALS = st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9)), max_size=12)


@given(INTERVALS, st.integers(1, 4))
def test_covered_intervals_are_maximal_and_exact(intervals, min_coverage):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    low, high = arrays.covered(starts, starts + lengths, min_coverage)
    coverage = np.bincount(arrays.ranges(starts, lengths))
    assert (
        arrays.ranges(low, high - low).tolist()
        == np.flatnonzero(coverage >= min_coverage).tolist()
    )
    assert (low[1:] > high[:-1]).all()


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    expected = [
        min(range(start, start + width), key=values.__getitem__)
        for start in range(len(values) - width + 1)
    ]
    assert (
        arrays.sliding_argmin(np.array(values, np.uint64) << 32, width).tolist()
        == expected
    )


@given(st.lists(st.text("aAbÉé\0 \t\v\n\x1c\xa0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(column):
    result = texts.spaced_words(pa.array(["skipped", *column])[1:])
    expected = [text.encode().lower().split() for text in column]
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(result.offsets).tolist() == [
        len(doc_words) for doc_words in expected
    ]
    assert (
        len(set(all_words))
        == len(set(result.hashes))
        == len(set(zip(all_words, result.hashes)))
    )


def test_rebatch_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    result = texts.rebatch_by_group(batches, ["key"])
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in result
        for start, end in zip(bounds, bounds[1:])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3], [4]]
