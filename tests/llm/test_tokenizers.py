"""Tests for token counting and SentencePiece encoding and decoding against the reference libraries."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows
from veilframe.llm import jobs, sentence_pieces
from veilframe.llm.token_counts import BpeTokenCounter, count_tokens
from veilframe.runtime import create_local_table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\u2028\x1c\x85▁'<é1.\0",
    "  ",
    "\n\n",
    "'s",
    "the",
    "aaaa",
    "<|endoftext|>",
    "<s>",
    "😀",
    "日本",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
    ).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    return (
        path,
        BpeTokenCounter(path),
        lambda text: len(tokenizer.encode(text or "", add_special_tokens=False)),
    )


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return sentence_pieces.PieceModel(str(tokenizer_dir / "piece_bpe_32k.model"))


@settings(max_examples=400)
@given(TEXTS)
def test_chunked_bpe_counts_match_reference(bpe, texts):
    _, counter, reference_count = bpe
    chunked_texts = counter.split(pa.array(texts)).to_pylist()
    assert [sum(map(counter.count, chunks)) for chunks in chunked_texts] == [
        reference_count(text) for text in texts
    ]


def test_token_count_job(spark, small, sample_texts, bpe):
    counts = [
        (doc_id, len(text.encode()), bpe[2](text))
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(
        jobs.token_counts(spark, small), [(*row, row[2] > 1024) for row in counts]
    )


def test_count_tokens_handles_edge_case_rows_and_empty_table(odd_docs, corpus, bpe):
    path, _, reference_count = bpe
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(count_tokens(odd_docs, path, table_bytes=1000), expected)
    assert_rows(count_tokens(corpus([None]), path), [(0, 0, 0)])
    assert count_tokens(corpus([]), path).collect() == []


def test_rejects_non_byte_level_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenCounter(str(tokenizer_dir / "word_bpe_49k.json"))


@settings(max_examples=400)
@given(TEXTS)
def test_per_word_segmentation_matches_reference_ids(pieces, texts):
    word_lists = pieces.split(pa.array(texts))
    assert [
        pieces.segment(words.values).values.to_pylist() for words in word_lists
    ] == pieces.processor.encode(texts)


# UNK, BOS, EOS, byte-fallback pieces for a space and the two bytes of é, and runs of whitespace markers.
SPECIAL_IDS = st.sampled_from([0, 1, 2, 3 + 0x20, 3 + 0xC3, 3 + 0xA9, 259, 28705])


@settings(max_examples=600)
@given(
    st.lists(
        st.lists(SPECIAL_IDS | st.integers(0, 31_999), max_size=6),
        min_size=1,
        max_size=3,
    )
)
def test_decoding_arbitrary_ids_matches_reference(pieces, rows):
    expected = [pieces.processor.decode(ids) if ids else "" for ids in rows]
    assert pieces.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == expected


def test_round_trip_job(spark, small, sample_texts, pieces):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = pieces.processor.encode(text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), pieces.processor.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(jobs.piece_round_trip(spark, small), expected)


def test_encode_and_decode_handle_edge_case_rows_and_empty_table(
    spark, odd_docs, corpus, pieces
):
    decoded_col = sentence_pieces.decode(F.col("ids"), pieces)
    result_df = sentence_pieces.encode(
        odd_docs, pieces, add_begin_and_end=False, table_bytes=1000
    ).select("*", decoded_col)
    assert_rows(
        result_df,
        [
            (doc_id, pieces.processor.encode(text or ""), text or "")
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert_rows(sentence_pieces.encode(corpus([None]), pieces), [(0, [1, 2])])
    assert sentence_pieces.encode(corpus([]), pieces).collect() == []
    rows_with_nulls = [(None,), ([None, *pieces.processor.encode("a b")],)]
    assert_rows(
        create_local_table(spark, rows_with_nulls, "ids array<int>").select(
            decoded_col
        ),
        [("",), ("a b",)],
    )
