"""Tests for the corpus pipeline, from documents to token IDs."""

import os

import pytest

import corpus_pipeline
from tests.llm.corpora import replace_random_words
from tests.support import assert_rows, read_rows
from veilframe import runtime
from veilframe.llm.sentence_pieces import PieceModel
from veilframe.runtime import create_local_table

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_its_injected_document(
    spark, tiny, tmp_path, tokenizer_dir, monkeypatch
):
    """Broadcasting is disabled, so this also covers the shuffle joins used for large corpora."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_rows(tiny, "documents")
    ]
    english_words = " ".join(text for _, text, lang in rows if lang == "en").split()
    original_text, clean_prefix = (
        " ".join(english_words[offset::37][:300]) for offset in (0, 1)
    )
    injected_docs = {
        "language_id": (9001, "Это совсем другой язык"),
        "exact_dedup": (9002, original_text),
        "near_dedup": (9003, replace_random_words(original_text, 2, 0)),
        "decontamination": (
            9004,
            f"{clean_prefix} {read_rows(tiny, 'benchmark')[0]['text']}",
        ),
    }
    rows += [
        (9000, original_text, None),
        *((*row, None) for row in injected_docs.values()),
    ]
    create_local_table(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{tiny}/benchmark.parquet", tmp_path / "benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/out")
    remaining_ids = set(range(9000, 9005))
    for stage, (doc_id, _) in injected_docs.items():
        remaining_ids.remove(doc_id)
        stage_rows = spark.read.parquet(f"{tmp_path}/out/{stage}").collect()
        assert {row.doc_id for row in stage_rows if row.doc_id >= 9000} == remaining_ids
        assert set(map(tuple, stage_rows)) <= set(rows) and len(stage_rows) > 0.7 * len(
            rows
        )
    processor = PieceModel(str(tokenizer_dir / "piece_bpe_32k.model")).processor
    assert_rows(
        result_df.select("doc_id", "ids"),
        [(row.doc_id, [1, *processor.encode(row.text), 2]) for row in stage_rows],
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [-9, 4, 5, 5, 6, 6, 7, 2**40, None]),
        ("exact_dedup", [-9, 1, 3, 4, 5, 6, 7, None]),
        ("near_dedup", [-9, 1, 2, 3, 4, 5, 6, 7, None]),
        ("decontamination", [-9, 1, 2, 3, 4, 5, 6, 7, 2**40, None]),
        ("sentence_pieces", [-9, 1, 2, 3, 4, 5, 5, 6, 6, 7, 2**40, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_table(
    spark, odd_docs, tiny, stage, kept
):
    result_df = STAGES[stage](spark, odd_docs, tiny)
    assert stage == "sentence_pieces" or result_df.columns == odd_docs.columns
    assert_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert STAGES[stage](spark, odd_docs.limit(0), tiny).collect() == []
