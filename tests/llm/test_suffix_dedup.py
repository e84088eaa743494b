"""Tests for substring deduplication against brute-force counts of every byte window."""

import hashlib
import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, random_text
from tests.support import assert_rows
from veilframe.llm import burrows_wheeler, jobs
from veilframe.llm.suffix_dedup import remove_duplicate_substrings


def reference_suffix_dedup(texts, length):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + length]
        for data in encoded.values()
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


@given(
    st.binary(min_size=1, max_size=40)
    | st.text("ab", min_size=1, max_size=80).map(str.encode),
    st.integers(1, 25),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = burrows_wheeler.suffix_array(data, limit)
    rotations = [(text * (limit + 1))[pos : pos + limit] for pos in suffix_array]
    assert rotations == sorted(rotations)
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(rotations))]
    assert burrows_wheeler.lcp_array(data, suffix_array, limit).tolist() == expected


def test_job_matches_brute_force(spark, small, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_suffix_dedup(
            sample_texts, 200
        )
    ]
    assert_rows(jobs.repeated_bytes(spark, small), expected)


def test_handles_boundaries_overlaps_and_oversized_groups(corpus):
    line, exact, short = (
        random_text(80, seed).replace("é", "e")[:size]
        for seed, size in ((1, 260), (2, 200), (3, 199))
    )
    texts = [
        f"{random_text(30, seed)} {line} {random_text(30, -seed - 0.5)}"
        for seed in range(10, 90)
    ]
    texts += [
        replace_random_words(random_text(300, "base"), 3, seed) for seed in range(20)
    ]
    texts += [
        f"1{exact}é",
        f"2{exact}è",
        f"3{short}4",
        f"5{short}6",
        short[:100],
        short[100:] + "4",
    ]
    texts += ["y" * 200, "z" * 201, "abc" * 300, random_text(60, "twice") * 2]
    result_df = remove_duplicate_substrings(corpus(texts), shard_bytes=2000)
    assert_rows(result_df, reference_suffix_dedup(dict(enumerate(texts)), 200))


def test_edge_case_rows(odd_docs):
    assert_rows(
        remove_duplicate_substrings(odd_docs, min_bytes=30),
        reference_suffix_dedup(EDGE_CASE_TEXTS, 30),
    )


def test_empty_table(corpus):
    assert remove_duplicate_substrings(corpus([])).collect() == []
