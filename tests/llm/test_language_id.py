"""Tests for language identification."""

import math
import random
import re
import string
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, random_text
from tests.support import assert_rows, collect_by_key, read_rows
from veilframe.llm import jobs, kneser_ney
from veilframe.llm.kneser_ney import CharacterModels, gram_slices
from veilframe.llm.language_id import identify_languages, train_language_model
from veilframe.runtime import create_local_table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, small):
    return train_language_model(spark.read.parquet(f"{small}/documents.parquet"))


def encode_ngrams(*ngrams):
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def test_kneser_ney_matches_hand_computed_probabilities():
    """Both orders have one singleton and one doubleton, so the discount with an add-one prior is 1/3."""
    models = CharacterModels(
        np.zeros(3, int), encode_ngrams("ab", "ac", "cb"), np.array([3, 1, 2])
    )
    p_unseen = (1 / 3) * (2 / 3) / (sys.maxunicode + 1)
    p_b = (2 - 1 / 3) / 3 + p_unseen
    p_c = (1 - 1 / 3) / 3 + p_unseen
    expected = [(3 - 1 / 3) / 4 + p_b / 6, p_c / 6, p_unseen / 6, p_b]
    assert np.exp(
        models.log_probabilities(encode_ngrams("ab", "cc", "az", "zb"))[0]
    ) == pytest.approx(expected, rel=1e-5)


def plain_grams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_kneser_ney(counts):
    """Build a Kneser-Ney probability function from a dict of counts for n-grams of equal length."""
    if "" in counts:
        return lambda ngram: 1 / (sys.maxunicode + 1)
    backoff = reference_kneser_ney(Counter(ngram[1:] for ngram in counts))
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
    )

    def probability(ngram):
        if freqs := [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]:
            return (
                max(counts[ngram] - discount, 0)
                + discount * len(freqs) * backoff(ngram[1:])
            ) / sum(freqs)
        return backoff(ngram[1:])

    return probability


def reference_cross_entropy(probability, text):
    return -sum(math.log(probability(ngram)) for ngram in plain_grams(text)) / max(
        len(plain_grams(text)), 1
    )


@given(
    st.lists(st.text("abAé語 .7\0", max_size=30), min_size=1, max_size=5),
    st.sampled_from([1, 7, 2**18]),
)
def test_cross_entropies_match_reference_for_any_slice_size(texts, slice_bytes):
    counts = Counter(plain_grams(f"abba {texts[0]}"))
    models = CharacterModels(
        np.zeros(len(counts), int),
        encode_ngrams(*counts),
        np.array(list(counts.values())),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kneser_ney, "SLICE_BYTES", slice_bytes)
        entropies, lengths = models.cross_entropies(pa.array(texts))
        assert sum(
            chunk.counts.sum() for chunk in gram_slices(pa.array(texts), 4)
        ) == sum(lengths)
    assert lengths.tolist() == [len(plain_grams(text)) for text in texts]
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(reference_kneser_ney(counts), text) for text in texts]
    )


def make_synthetic_language_texts(lang_id, count, seed):
    """Generate texts in a synthetic language whose words are built from 60 language-specific syllables."""
    lang_rng = random.Random(lang_id)
    rng = random.Random(f"{lang_id} {seed}")
    syllables = [
        "".join(lang_rng.choices(string.ascii_lowercase, k=lang_rng.randint(2, 3)))
        for _ in range(60)
    ]
    return [
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(30)
        )
        for _ in range(count)
    ]


def test_trained_model_matches_reference_fit_on_all_texts(spark, corpus):
    training = {lang: make_synthetic_language_texts(lang, 5, "train") for lang in "xyz"}
    train_df = create_local_table(
        spark,
        [(text, lang) for lang, docs in training.items() for text in docs],
        LABELLED_SCHEMA,
    )
    references = {
        lang: reference_kneser_ney(Counter(sum(map(plain_grams, docs), [])))
        for lang, docs in training.items()
    }
    texts = [
        text
        for lang in "wxyz"
        for text in make_synthetic_language_texts(lang, 2, "test")
    ]
    result_df = identify_languages(corpus(texts), train_language_model(train_df))[
        "doc_id", "cross_entropy", "lang_pred"
    ]
    expected = (
        min(
            (reference_cross_entropy(ref, text), lang)
            for lang, ref in references.items()
        )
        for text in texts
    )
    assert_rows(
        result_df, [(doc_id, *pair) for doc_id, pair in enumerate(expected)], 1e-6
    )


def test_identifies_low_resource_languages_despite_class_imbalance(spark, corpus):
    rows = [
        (text, str(n))
        for n in range(40)
        for text in make_synthetic_language_texts(n, 15 if n < 10 else 300, "train")
    ]
    texts = {
        100 * n + i: text
        for n in range(10)
        for i, text in enumerate(make_synthetic_language_texts(n, 20, "test"))
    }
    model = train_language_model(
        create_local_table(spark, rows, LABELLED_SCHEMA), sample_bytes=40 * 30_000
    )
    result_df = identify_languages(corpus(texts), model).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert_rows(result_df, [(doc_id, str(doc_id // 100), False) for doc_id in texts])


def test_rejects_unseen_script_with_small_training_set(spark, corpus):
    rows = [
        (text, lang)
        for lang in "xy"
        for text in make_synthetic_language_texts(lang, 6, "train")
    ]
    docs = corpus(
        [*make_synthetic_language_texts("x", 1, "test"), "Это совсем другой язык"]
    )
    result_df = identify_languages(
        docs, train_language_model(create_local_table(spark, rows, LABELLED_SCHEMA))
    )
    assert_rows(result_df.select("doc_id", "rejected"), [(0, False), (1, True)])


def test_long_text_is_scored_in_bounded_memory(model):
    text = pa.array([random_text(2000, 1) * 800])
    tracemalloc.start()
    _, (length,) = model.models.cross_entropies(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert length > 10**7 and peak_bytes < 40 * 2**20


@pytest.mark.parametrize("context", [" th", "eau", "qqq"])
def test_probabilities_sum_to_one_over_all_characters(model, context):
    ngrams = np.repeat(encode_ngrams(context + " "), sys.maxunicode + 1, axis=0)
    ngrams[:, -1] = np.arange(len(ngrams))
    assert np.exp(model.models.log_probabilities(ngrams).astype(float)).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_held_out_accuracy_and_calibration(spark, small):
    predictions = collect_by_key(jobs.languages(spark, small), "doc_id")
    rows = read_rows(small, "documents")
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in rows
    }
    held_out = [
        (predictions[row["doc_id"]], row["lang"])
        for row in rows
        if predictions[row["doc_id"]].held_out
    ]
    accuracy = np.mean([row.lang_pred == lang for row, lang in held_out])
    assert accuracy >= 0.98 and np.mean([row.rejected for row, _ in held_out]) <= 0.01
    assert np.mean([row.score for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_unknown_languages_are_rejected(corpus, model):
    predictions = identify_languages(
        corpus(["Это совсем другой язык", "これは日本語です", random_text(50, 1)]),
        model,
    ).collect()
    assert all(
        row.rejected and row.score < 0.5 and row.lang_pred in model.languages
        for row in predictions
    )


def test_prediction_uses_full_text(corpus, model, small):
    rows_by_length = sorted(
        read_rows(small, "documents"), key=lambda row: row["n_chars"]
    )
    longest_by_lang = {row["lang"]: row["text"] for row in rows_by_length}
    (row,) = identify_languages(
        corpus([longest_by_lang["en"] + longest_by_lang["de"] * 30]), model
    ).collect()
    assert row.lang_pred == "de"


def test_edge_case_rows(odd_docs, model):
    result_df = identify_languages(odd_docs, model)
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert_rows(
        result_df.filter("lang_pred = 'und'"),
        [(doc_id, "und", 0.0, None, True) for doc_id in (1, 2, 3)],
    )


def test_stage_trains_on_labelled_edge_case_rows(spark, odd_docs):
    labelled_df = odd_docs.withColumn(
        "lang", F.expr("CASE WHEN doc_id < 0 THEN 'x' WHEN doc_id != 7 THEN 'y' END")
    )
    filtered_df = jobs.drop_unknown_languages(spark, labelled_df, "no tables")
    assert filtered_df.columns == odd_docs.columns
    assert_rows(
        filtered_df.filter("NOT doc_id <=> 6").select("doc_id"),
        zip([-9, 4, 5, 5, 7, 2**40, None]),
    )


def test_handles_ties_and_minimal_training_data(spark, corpus, odd_docs):
    rows = [
        ("same", "y"),
        ("same", "x"),
        ("same", "x"),
        (None, "z"),
        ("123", "z"),
        ("other", None),
    ]
    tied_model = train_language_model(
        create_local_table(spark, rows, "text string, lang string")
    )
    assert_rows(
        identify_languages(corpus(["same"]), tied_model).drop("cross_entropy"),
        [(0, "x", 0.5, False)],
    )
    assert_rows(
        identify_languages(corpus(["word"]), train_language_model(odd_docs)),
        [(0, "und", 0.0, None, False)],
    )
    assert (
        identify_languages(
            corpus([]), train_language_model(odd_docs.limit(0))
        ).collect()
        == []
    )
