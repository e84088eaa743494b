"""Tests for benchmark decontamination."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    SHARED_TEXT,
    replace_random_words,
    random_text,
    words,
)
from tests.support import assert_rows, collect_by_key, read_rows
from veilframe.llm import jobs, simhash
from veilframe.llm.decontamination import OverlapScheme, find_overlaps
from veilframe.runtime import create_local_table


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


def test_fingerprints_match_bitwise_majority():
    features = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    counts = simhash.running_bit_counts(features)
    for width in (1, 14, simhash.MAX_FEATURES):
        window = features[2000 : 2000 + width].tolist()
        expected = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window) > width
        )
        assert simhash.window_fingerprints(counts, width)[2000] == expected


def test_weighted_features_match_repeated_features():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**64, 3000, np.uint64)
    weights = rng.integers(1, 5, 3000)
    repeated = np.repeat(features[2000:2063], weights[2000:2063])
    (expected,) = simhash.window_fingerprints(
        simhash.running_bit_counts(repeated), len(repeated)
    )
    assert (
        simhash.window_fingerprints(
            simhash.running_bit_counts(features, weights), 63, weights
        )[2000]
        == expected
    )


def test_hamming_radius_meets_target_false_negative_rate():
    features = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    fingerprints = simhash.window_fingerprints(
        simhash.running_bit_counts(features), 101
    )
    distances = np.bitwise_count(fingerprints[4:] ^ fingerprints[:-4])
    radius = simhash.radius_for(97 / 101, 0.1)
    assert (
        np.mean(distances > radius) <= 0.1 < np.mean(distances > radius - 2)
        and radius == OverlapScheme().radius
    )


@pytest.mark.parametrize("table_entries", [0, simhash.TABLE_ENTRIES])
@pytest.mark.parametrize("radius", [0, 3, 6, 9, 11])
def test_hamming_index_matches_brute_force_radius_search(
    monkeypatch, radius, table_entries
):
    monkeypatch.setattr(simhash, "TABLE_ENTRIES", table_entries)
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)) / 4).view(
        np.uint64
    )
    queries = np.tile(fingerprints, 20) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(
        zip(*simhash.HammingIndex(fingerprints, radius).within_radius(queries))
    ) == set(zip(*expected))


def test_job_flags_documents_containing_benchmark_items(spark, small, sample_texts):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(row["text"]) for row in read_rows(small, "benchmark")]
    counts = {
        doc_id: sum(map(normalize(text).__contains__, items))
        for doc_id, text in sample_texts.items()
    }
    assert any(counts.values())
    result_df = jobs.benchmark_leaks(spark, small).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(
        result_df, [(doc_id, count > 0, count) for doc_id, count in counts.items()]
    )


def test_edited_items_match_by_exact_similarity_across_blocks(spark, corpus):
    items = {seed: random_text(20 + 3 * seed, seed) for seed in range(100)}
    edited = {
        seed: replace_random_words(item, (20 + 3 * seed) * (seed % 5) // 60, seed)
        for seed, item in items.items()
    }
    docs = corpus(
        {
            seed: f"{random_text(30, 'before')} {text} {random_text(30, 'after')}"
            for seed, text in edited.items()
        }
    )
    matches = collect_by_key(
        find_overlaps(docs, benchmark(spark, items.items()), block_shingles=7000),
        "doc_id",
    )
    similarities = {}
    for seed, item in items.items():
        shingles_a, shingles_b = (
            set(zip(*(text.split()[i:] for i in range(5))))
            for text in (item, edited[seed])
        )
        similarities[seed] = len(shingles_a & shingles_b) / math.sqrt(
            len(shingles_a) * len(shingles_b)
        )
    expected = {seed for seed, similarity in similarities.items() if similarity >= 0.8}
    assert set(matches) == expected and 50 < len(expected) < 100
    for seed, row in matches.items():
        assert (row.item_id, row.similarity) == (
            seed,
            pytest.approx(similarities[seed]),
        )


def test_finds_all_items_at_similarity_threshold(spark, corpus):
    items = {count: words(count, count) for count in range(15, 60)}
    texts = {}
    for count, item in items.items():
        num_replaced = (count - 5) // 5
        num_removed = 35 * (count - 4) // 100
        texts[count] = " ".join(
            words(10, "before") + item[:-num_replaced] + words(20, "after")
        )
        texts[100 + count], texts[200 + count] = " ".join(
            item[:-num_removed]
        ), " ".join(item[: count // 2])
    result_df = find_overlaps(
        corpus(texts),
        benchmark(spark, [(n, " ".join(item)) for n, item in items.items()]),
    )
    assert_rows(
        result_df.select("doc_id", "item_id"),
        [(doc_id, doc_id % 100) for doc_id in texts if doc_id < 200],
    )


def max_cosine_similarity(item, text, doc_freqs):
    """Return the maximum weighted cosine similarity between the shingles of the item and of any text window."""

    def get_shingles(tokens):
        return set(zip(*(tokens[i:] for i in range(5))))

    sq_weights = {
        shingle: (1 + math.log(doc_freqs[shingle])) ** -2
        for shingle in get_shingles(item)
    }
    best = 0
    for start in range(-len(item), len(text)):
        window = get_shingles(text[max(start, 0) : start + len(item)])
        if overlap := sum(sq_weights.get(shingle, 0) for shingle in window):
            best = max(
                best,
                overlap
                / math.sqrt(
                    sum(sq_weights.values())
                    * (overlap + len(window - sq_weights.keys()))
                ),
            )
    return best


def make_contaminated_text(item, kind, rng):
    """Build a text containing the item, either truncated or with a few words substituted, inserted or deleted."""
    if kind == "shortened":
        length = rng.randint(len(item) // 2, len(item) - 1)
        return rng.choice(
            [
                words(9, rng.random()) + item[:length],
                item[-length:] + words(9, rng.random()),
            ]
        )
    edited = list(item)
    for _ in range(rng.randint(1, 1 + len(item) // 25)):
        position = rng.randrange(len(edited))
        edited[position : position + (kind != "added")] = words(
            kind != "lost", rng.random()
        )
    return words(9, rng.random()) + edited + words(9, rng.random())


@pytest.mark.parametrize("kind", ["changed", "added", "lost", "shortened"])
def test_overlaps_match_brute_force_window_search(spark, corpus, kind):
    """A third of the items start with one of a few shared instruction prefixes."""
    rng = random.Random(kind)
    items = [
        words(20 * (n % 3 == 0), f"task {n % 12}") + words(rng.randint(8, 80), n)
        for n in range(400)
    ]
    doc_freqs = Counter(
        shingle for item in items for shingle in set(zip(*(item[i:] for i in range(5))))
    )
    texts = [make_contaminated_text(item, kind, rng) for item in items]
    expected = {
        n: best
        for n, pair in enumerate(zip(items, texts))
        if (best := max_cosine_similarity(*pair, doc_freqs)) >= 0.8
    }
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    matches = collect_by_key(
        find_overlaps(corpus(list(map(" ".join, texts))), benchmark_df), "doc_id"
    )
    # A window clipped at the text boundary can exclude an edited instruction and outscore the reported window.
    assert all(
        row.item_id == n and 0.8 <= row.similarity < expected[n] + 1e-9
        for n, row in matches.items()
    )
    assert all(
        row.similarity == pytest.approx(expected[n])
        for n, row in matches.items()
        if n % 3
    )
    assert len(matches) >= 0.99 * len(expected) and 200 < len(expected) < 380


def test_candidates_come_only_from_fingerprint_index(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        simhash.HammingIndex, "within_radius", lambda *_: np.empty((2, 0), int)
    )
    assert (
        find_overlaps(
            corpus([SHARED_TEXT]), benchmark(spark, [(1, SHARED_TEXT)])
        ).collect()
        == []
    )


def test_repeated_instructions_and_items_finish_within_time_limit(spark, corpus):
    instruction = random_text(30, "instruction")
    items = benchmark(
        spark, [(n, f"{instruction} {random_text(3 + n % 20, n)}") for n in range(1000)]
    )
    quoting_texts = [
        f"{random_text(20, -n)} {instruction} {random_text(20, f'after {n}')}"
        for n in range(1000, 1300)
    ]
    docs = corpus(
        [
            f"{instruction} " * 600,
            f"{instruction} {random_text(10, 7)} " * 600,
            *quoting_texts,
        ]
    )
    start_time = time.monotonic()
    assert_rows(
        find_overlaps(docs, items).select("doc_id", "item_id", "start"), [(1, 7, 0)]
    )
    assert time.monotonic() - start_time < 40


def test_item_shorter_than_shingle_requires_full_match(spark, corpus):
    docs = corpus(["So, what is TIME?", "what is", "time is what"])
    items = benchmark(spark, [(1, "What is time")])
    assert_rows(find_overlaps(docs, items), [(0, 1, 4, 16, 1.0)])
    assert find_overlaps(docs, items, OverlapScheme(min_words=4)).collect() == []


def test_matching_ignores_formatting_and_template_only_overlap(spark, corpus):
    template = random_text(50, "template")
    question = words(12, "question")
    cjk_text = "天地玄黄宇宙洪荒日月盈昃"
    items = [(n, f"{template} {random_text(8, n)}") for n in range(30)] + [
        (30, " ".join(question)),
        (31, cjk_text),
    ]
    reformatted = ",\n".join(question).upper()
    docs = corpus(
        [
            f"{template} {random_text(8, 'other')}",
            f"ça “{reformatted}”!",
            f"其{cjk_text}也",
        ]
    )
    expected = [(1, 30, 4, 4 + len(reformatted), 1.0), (2, 31, 1, 13, 1.0)]
    assert_rows(find_overlaps(docs, benchmark(spark, items)), expected)


def test_edge_case_rows(spark, odd_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "b"),
        (4, SHARED_TEXT),
        (4, SHARED_TEXT),
        (None, " ".join(LONG_TEXT.split()[-20:])),
    ]
    result_df = find_overlaps(odd_docs, benchmark(spark, items)).select(
        "doc_id", "item_id", "end"
    )
    assert_rows(
        result_df,
        [
            (4, None, len(LONG_TEXT)),
            (6, 3, 1),
            (7, 4, len(SHARED_TEXT)),
            (2**40, 4, len(SHARED_TEXT)),
        ],
    )


def test_empty_tables(spark, corpus):
    assert (
        find_overlaps(corpus([]), benchmark(spark, [(1, SHARED_TEXT)])).collect() == []
    )
    assert find_overlaps(corpus([SHARED_TEXT]), benchmark(spark, [])).collect() == []
