"""Tests for passage deduplication against brute-force passage comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, random_text, words
from tests.support import assert_rows, collect_by_key
from veilframe.llm import jobs, passage_dedup
from veilframe.llm.arrays import mix64
from veilframe.llm.compact_windows import PassageScheme, compact_windows
from veilframe.llm.passage_dedup import remove_repeated_passages
from veilframe.llm.passage_tiles import PassageTiles


def iter_passages(texts):
    for doc_id, text in sorted(texts.items()):
        tokens = text.encode().lower().split()
        yield from (
            (doc_id, pos, tuple(tokens[pos : pos + 50]))
            for pos in range(len(tokens) - 49)
        )


def exact_duplicate_words(texts):
    """Return the (doc_id, word index) pairs covered by exact duplicates of earlier passages."""
    seen, duplicates = set(), set()
    for doc_id, pos, passage in iter_passages(texts):
        if hash(passage) in seen:
            duplicates.update((doc_id, word_idx) for word_idx in range(pos, pos + 50))
        seen.add(hash(passage))
    return duplicates


def near_duplicate_words(texts):
    """Return the word positions of passages with shingle Jaccard similarity >= 0.8 to one in an earlier document."""
    postings, duplicates = defaultdict(list), set()
    for doc_id, pos, passage in iter_passages(texts):
        shingles = {passage[start : start + 5] for start in range(46)}
        overlaps = Counter(
            other
            for shingle in shingles
            for other in postings[shingle]
            if other[0] != doc_id
        )
        if any(
            100 * count >= 80 * (len(shingles) + size - count)
            for (_, _, size), count in overlaps.items()
        ):
            duplicates.update((doc_id, word_idx) for word_idx in range(pos, pos + 50))
        for shingle in shingles:
            postings[shingle].append((doc_id, pos, len(shingles)))
    return duplicates


def intra_doc_duplicate_words(texts):
    """Return the word positions of near-duplicate passages within a document, matching only earlier shingles."""
    duplicates = set()
    for doc_id, text in texts.items():
        shingles = list(zip(*(text.split()[offset:] for offset in range(5))))
        for pos in range(len(shingles) - 45):
            current, earlier = set(shingles[pos : pos + 46]), (
                shingles[:pos][start : start + 46] for start in range(pos)
            )
            sources = (
                set(source)
                for source in earlier
                if len(source) == 46 or shingles[pos] in source
            )
            if any(
                100 * len(current & source) >= 80 * len(current | source)
                for source in sources
            ):
                duplicates.update(
                    (doc_id, word_idx) for word_idx in range(pos, pos + 50)
                )
    return duplicates


def removed_words(rows):
    return {
        (row.doc_id, word_idx)
        for row in rows
        for span in row.spans
        for word_idx in range(*span)
    }


def subtrees(values, left, right, width):
    if right - left >= width:
        root = min(range(left, right), key=values.__getitem__)
        return [
            *subtrees(values, left, root, width),
            (left, root, right),
            *subtrees(values, root + 1, right, width),
        ]
    return []


@given(
    st.lists(st.integers(0, 12), min_size=30, max_size=60),
    st.integers(0, 25),
    st.integers(1, 8),
)
def test_compact_windows_match_cartesian_subtrees(values, split_idx, width):
    bounds = np.array([0, split_idx + 2]), np.array([split_idx, len(values)])
    _, *actual = compact_windows(np.array(values, np.uint64) << 32, *bounds, width)
    assert list(zip(*actual)) == subtrees(values, 0, split_idx, width) + subtrees(
        values, split_idx + 2, len(values), width
    )


@given(st.lists(st.integers(0, 9), min_size=8, max_size=24), st.integers(1, 100))
def test_passage_similarity_matches_token_set_jaccard(values, percent):
    scheme = PassageScheme(passage_words=8, shingle_words=1, threshold_percent=percent)
    token_sets = [set(values[pos : pos + 8]) for pos in range(len(values) - 7)]
    targets, sources = np.indices((len(token_sets), len(token_sets))).reshape(2, -1)
    expected = [
        100 * len(left & right) >= percent * len(left | right)
        for left in token_sets
        for right in token_sets
    ]
    assert (
        scheme.are_near(mix64(np.array(values, np.uint64)), targets, sources).tolist()
        == expected
    )


@given(
    st.lists(st.text("abcd", min_size=8, max_size=14), min_size=2, max_size=12),
    st.integers(1, 100),
)
def test_tile_returns_exactly_the_passages_with_an_earlier_source(texts, percent):
    scheme = PassageScheme(passage_words=8, shingle_words=2, threshold_percent=percent)
    ids = np.arange(len(texts))
    excerpts = pa.record_batch(
        {"doc_id": ids, "origin": 0 * ids, "excerpt": list(map(" ".join, texts))}
    )
    batches = PassageTiles(excerpts, np.array([0, len(ids)]), scheme).repeats(ids >= 0)
    actual = {
        (doc_id, pos, source_id)
        for batch in batches
        for doc_id, source_id, pos in zip(*batch)
    }
    bigrams = [list(zip(text, text[1:])) for text in texts]
    shingle_sets = {
        (n, pos): set(grams[pos : pos + 7])
        for n, grams in enumerate(bigrams)
        for pos in range(len(grams) - 6)
    }
    expected = {
        (doc_id, pos, source_id)
        for (doc_id, pos), target in shingle_sets.items()
        for (source_id, _), source in shingle_sets.items()
        if source_id < doc_id
        and 100 * len(target & source) >= percent * len(target | source)
    }
    assert actual <= expected and {match[:2] for match in actual} == {
        match[:2] for match in expected
    }


def test_job_removes_all_exact_duplicates_and_preserves_other_words(
    spark, small, sample_texts
):
    rows = jobs.repeated_passages(spark, small).collect()
    removed = removed_words(rows)
    exact_duplicates = exact_duplicate_words(sample_texts)
    assert exact_duplicates and exact_duplicates <= removed
    for row in rows:
        tokens = sample_texts[row.doc_id].split()
        assert row.text.split() == [
            word for pos, word in enumerate(tokens) if (row.doc_id, pos) not in removed
        ]
        assert row.has_repeat or row.text == sample_texts[row.doc_id]


def test_near_duplicate_detection_has_high_recall_and_no_false_positives(corpus):
    texts = []
    for seed in range(60):
        passage = words(70, seed)
        variants = [
            passage[:35] + ["changed"] + passage[36:],
            replace_random_words(" ".join(passage), 2 + seed % 5, seed).split(),
        ]
        texts += [
            " ".join(words(20, f"{seed}{n}") + tokens)
            for n, tokens in enumerate([passage, variants[seed % 2]])
        ]
    actual = removed_words(remove_repeated_passages(corpus(texts)).collect())
    expected = near_duplicate_words(dict(enumerate(texts)))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 2000


def test_finds_near_duplicates_when_all_source_shingles_are_frequent(corpus):
    sources = [words(70, f"source {seed}") for seed in range(12)]
    shingles = [source[start : start + 5] for source in sources for start in range(66)]
    texts = [
        " ".join(shingle + [f"f{i}x{n}"] * 45)
        for n in range(6)
        for i, shingle in enumerate(shingles)
    ]
    first_source_id = len(texts)
    texts += [" ".join(source) for source in sources] + [
        " ".join([*source[:35], "changed", *source[36:]]) for source in sources
    ]
    actual = removed_words(remove_repeated_passages(corpus(texts)).collect())
    expected = near_duplicate_words(
        dict(enumerate(texts[first_source_id:], first_source_id))
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 700


@pytest.mark.parametrize(
    "scheme", [PassageScheme(), PassageScheme(hashes=1, agreeing_hashes=1)]
)
def test_finds_source_whose_shingles_occur_in_earlier_documents(corpus, scheme):
    """Each shingle of the passage first occurs in a separate document, where it is the MinHash of a window."""
    passage = words(50, "hidden")
    texts = [
        " ".join(passage[start : start + 5] + ["filler"] * 45) for start in range(46)
    ]
    texts += [
        " ".join(passage[start : start + 5] + [f"f{start}x{n}"] * 45)
        for n in range(30)
        for start in range(46)
    ]
    rows_by_id = collect_by_key(
        remove_repeated_passages(corpus([*texts, *[" ".join(passage)] * 3]), scheme),
        "doc_id",
    )
    first, second, third = (rows_by_id[len(texts) + n] for n in range(3))
    assert (first.n_removed, first.n_copiers) == (0, 2)
    assert (
        (second.text, second.source_ids)
        == (third.text, third.source_ids)
        == ("", [first.doc_id])
    )


@pytest.mark.parametrize("tile_windows", [1, 2, 4096])
def test_finds_chained_near_duplicates(corpus, monkeypatch, tile_windows):
    """Each text in a chain is a near duplicate of its predecessor, but not of any earlier text."""
    monkeypatch.setattr(passage_dedup, "TILE_WINDOWS", tile_windows)
    texts = []
    for seed in range(30):
        passage = words(50, f"chain {seed}")
        for pos in (0, 10, 25, 40):
            passage[pos] = "changed"
            texts.append(" ".join(passage))
    rows = remove_repeated_passages(corpus(texts)).collect()
    actual = removed_words(rows)
    expected = near_duplicate_words(dict(enumerate(texts)))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 4000
    assert all(row.source_ids == [row.doc_id - 1] for row in rows if row.n_removed)


def make_texts_with_shared_line(count, line):
    """Build unrelated texts that share a line. Every tenth text copies its predecessor with one word changed."""
    texts = [
        words(25, f"before {n}") + line + words(25, f"after {n}") for n in range(count)
    ]
    for n in range(9, count, 10):
        texts[n] = [*texts[n - 1][:20], "changed", *texts[n - 1][21:]]
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("line_words", [30, 43])
def test_tile_rows_scale_linearly_when_documents_share_a_line(
    corpus, monkeypatch, line_words
):
    original_tiles = passage_dedup._tiles
    tile_row_counts = []

    def spy_on_tiles(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(passage_dedup, "_tiles", spy_on_tiles)
    monkeypatch.setattr(passage_dedup, "TILE_WINDOWS", 16)
    for count in (200, 800):
        rows = remove_repeated_passages(
            corpus(make_texts_with_shared_line(count, words(line_words, "line")))
        ).collect()
        sources = {row.doc_id: row.source_ids for row in rows if row.n_removed}
        assert sources == {n: [n - 1] for n in range(9, count, 10)}
    assert 0 < tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_rare_shingle_filter_preserves_recall_in_large_groups_with_repetitive_sources(
    corpus, monkeypatch
):
    rng, line = random.Random(3), words(42, "line")
    lines = [words(rng.randint(8, 30), f"line {n}") for n in range(5)]
    pages = (
        [tokens + words(rng.random() < 0.3, n) for tokens in rng.sample(lines, 4)]
        for n in range(40)
    )
    texts = [" ".join(sum(page, [])) for page in pages]
    texts += [
        " ".join(line + line[-1:] * 8),
        *(" ".join(line + line[-1:] * 2 + words(6, n)) for n in range(5)),
    ]
    monkeypatch.setattr(passage_dedup, "TILE_WINDOWS", 3)
    actual = removed_words(remove_repeated_passages(corpus(texts)).collect())
    assert actual == near_duplicate_words(dict(enumerate(texts))) and (44, 0) in actual


def test_edge_case_rows(odd_docs):
    result_df = remove_repeated_passages(odd_docs).select(
        "doc_id", "n_removed", "source_ids", "text"
    )
    unchanged_rows = [
        (doc_id, 0, [], text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id != 2**40
    ]
    assert_rows(result_df, [*unchanged_rows, (2**40, 80, [7], "")])


def test_intra_doc_dedup_keeps_first_occurrence(corpus):
    (row,) = remove_repeated_passages(
        corpus([f"{random_text(60, 1)} {random_text(40, 2)}\n{random_text(60, 1)}"])
    ).collect()
    assert (
        row.text.startswith(f"{random_text(60, 1)} {' '.join(words(40, 2)[:35])}")
        and 60 <= row.n_removed <= 65
    )
    assert (row.source_ids, row.n_copiers) == ([0], 0)


def test_removes_intra_doc_near_duplicates_but_ignores_self_overlap(corpus):
    passage = words(70, 1)
    line = words(30, 2)
    phrase = words(5, 3)
    disjoint = [*passage, *words(40, 4), *passage[:35], "changed", *passage[36:]]
    overlapping = [*line, *line, *line[:15], "changed", *line[16:]]
    # The first two passages have the same shingles in a different order.
    rotated = [*phrase, *words(41, 5), *phrase, *words(20, 6)]
    texts = dict(enumerate(map(" ".join, [disjoint, overlapping, rotated])))
    rows = remove_repeated_passages(corpus(texts)).orderBy("doc_id").collect()
    assert not exact_duplicate_words(texts) and removed_words(
        rows
    ) == intra_doc_duplicate_words(texts)
    assert [(row.source_ids, row.n_copiers) for row in rows] == [
        ([0], 0),
        ([1], 0),
        ([], 0),
    ]


def test_removes_all_later_occurrences_of_a_passage(corpus):
    line = random_text(7, "line") + "\n"
    passage = random_text(60, 1)
    unique_words = words(40, 2)
    texts = [
        line * 20,
        line * 3000,
        f"{passage} {passage}",
        f"{passage} {' '.join(unique_words)}\n{passage}",
    ]
    actual = [
        row.text
        for row in remove_repeated_passages(corpus(texts)).orderBy("doc_id").collect()
    ]
    removed = intra_doc_duplicate_words({2: texts[2]})
    deduplicated = "".join(
        f"{word} "
        for pos, word in enumerate(passage.split())
        if (2, pos) not in removed
    )
    assert (
        actual[:3] == [line, "", deduplicated]
        and " ".join(unique_words[5:-5]) in actual[3] in " ".join(unique_words) + "\n"
    )


def test_empty_table(corpus):
    assert remove_repeated_passages(corpus([])).collect() == []
