"""Tests for near deduplication and connected components against an all-pairs reference implementation."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, random_text, words
from tests.support import assert_rows
from veilframe.arrow import to_matrix
from veilframe.llm import jobs, near_dedup
from veilframe.llm.components import connected_components
from veilframe.llm.minhash import MinHashScheme, screen_pairs
from veilframe.llm.near_dedup import find_near_duplicates
from veilframe.llm.texts import flat_bytes
from veilframe.runtime import create_local_table


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def reference_near_dedup(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    labels = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b, n in overlaps
            if n and 100 * n >= 80 * len(shingles[a] | shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def test_job_matches_all_pairs_reference(spark, small, sample_texts):
    assert_rows(jobs.near_copies(spark, small), reference_near_dedup(sample_texts, 4))


def test_large_buckets_preserve_connectivity(corpus):
    """Most pairs are just below the threshold, so comparing only adjacent blocks would not connect the group."""
    texts = dict(
        enumerate(
            replace_random_words(random_text(150, "base"), 2 + i % 2, i)
            for i in range(160)
        )
    )
    expected = reference_near_dedup(texts, 5)
    assert 10 < len({row[2] for row in expected}) < 150
    assert_rows(find_near_duplicates(corpus(texts), block_places=4), expected)


def test_documents_sharing_a_template_are_pruned_before_pairing(corpus, monkeypatch):
    texts = {
        i: f"{random_text(150, 'template')} {random_text(50, i)}" for i in range(300)
    }
    texts |= {1000 + i: texts[i].rsplit(" ", 18)[0] for i in range(10)}
    original_links = near_dedup._links
    tile_counts = []

    def links_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    monkeypatch.setattr(near_dedup, "_CROWDED_BLOCKS", 2)
    assert_rows(
        find_near_duplicates(corpus(texts), block_places=4),
        reference_near_dedup(texts, 5),
    )
    assert tile_counts[1] < tile_counts[0] / 2


def test_threshold_boundary_case_folding_and_short_texts(corpus):
    tokens = words(104, "edge")
    texts = [
        " ".join(tokens),
        "\n".join(tokens[:84]),
        " ".join(tokens[21:]),
        "Two  words",
        "two WORDS",
        "two",
        "É",
        "é",
    ]
    rows = find_near_duplicates(corpus(texts)).orderBy("doc_id").collect()
    assert [row.n_shingles for row in rows] == [100, 80, 79, 1, 1, 1, 1, 1]
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5, 6, 7]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    scheme, texts = MinHashScheme(), []
    for seed in range(1000):
        texts += [" ".join(words(104, seed)[:length]) for length in (104, 84, 54)]
    sketches = scheme.sketch(pa.array(texts))
    base_indices = np.arange(0, len(texts), 3)
    bands = to_matrix(sketches.field("bands"))
    assert (bands[base_indices] == bands[base_indices + 1]).mean() == pytest.approx(
        0.8**5, abs=0.01
    )
    signatures = flat_bytes(sketches.field("signature"))[0].reshape(
        len(texts), -1, scheme.batch_hashes
    )
    assert (
        len(
            screen_pairs(
                signatures, base_indices, base_indices + 1, scheme.least_matches()
            )
        )
        == 1000
    )
    assert (
        len(
            screen_pairs(
                signatures, base_indices, base_indices + 2, scheme.least_matches()
            )
        )
        == 0
    )


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:398]),
        tuple(nodes[398:]),
    ]
    result_df = connected_components(
        create_local_table(spark, edges, "a long, b long"), task_links=60
    )
    assert_rows(result_df, reference_connected_components(nodes, edges).items())


def test_edge_case_rows(odd_docs):
    assert_rows(
        find_near_duplicates(odd_docs), reference_near_dedup(EDGE_CASE_TEXTS, 5)
    )


def test_empty_table(corpus):
    assert find_near_duplicates(corpus([])).collect() == []
