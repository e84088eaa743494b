"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.llm.corpus import (
    select_texts_with_unique_ids,
    checkpoint_and_cleanup,
    join_texts,
)
from veilframe.operators.joins import salted_join
from veilframe.runtime import checkpoint
from veilframe.validation import require_choice


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    hash_bytes: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Byte-identical documents form a duplicate group, and the one with the smallest or largest id is kept.
    Documents are grouped by the first ``hash_bytes`` of their SHA-256, so only hashes are shuffled for most of the
    corpus. Texts that share a hash are then compared with the one to keep, and mismatches are regrouped by their bytes,
    so a hash collision costs time but never drops a document. All joins are salted to handle groups of any size.

    Null and empty texts are treated as equal. Rows are deduplicated by id, keeping the maximum text.
    Rows with a null id and all other columns are ignored. Empty input returns no rows.
    """
    require_choice("keep", keep, ("smallest", "largest"))
    texts = select_texts_with_unique_ids(docs, id_col, text_col)
    digests = checkpoint(
        texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("sha256"))
    )
    hashed = digests.select(
        "doc_id", F.substring("sha256", 1, hash_bytes).alias("content_hash")
    )

    keep_id = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    group_aggs = keep_id.alias("keep_id"), F.count("*").alias("n")
    duplicate_hashes = checkpoint(
        hashed.groupBy("content_hash").agg(*group_aggs).filter("n > 1")
    )
    candidates = salted_join(
        hashed, duplicate_hashes, ["content_hash"], spread_by=["doc_id"]
    )
    candidates = checkpoint_and_cleanup(
        join_texts(candidates, texts).withColumn("text", F.col("text").cast("binary"))
    )

    canonical_texts = candidates.filter("doc_id = keep_id").selectExpr(
        "content_hash", "text AS original", "n"
    )
    compared = salted_join(
        candidates.drop("n"), canonical_texts, ["content_hash"], spread_by=["doc_id"]
    )
    compared = checkpoint_and_cleanup(
        compared.selectExpr(
            "doc_id", "content_hash", "if(text = original, NULL, text) AS collision"
        )
    )
    group_keys = ["content_hash", "collision"]
    duplicates = salted_join(
        compared,
        compared.groupBy(*group_keys).agg(*group_aggs),
        group_keys,
        spread_by=["doc_id"],
    )

    return digests.join(
        duplicates.select("doc_id", "keep_id", "n"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(n, 1) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )
