"""Exact substring deduplication: remove every byte covered by a long substring that is repeated in the corpus.

The corpus is too large for one task to index, so it is sharded such that identical *windows* (substrings of the minimum
length) always land in the same shard. :mod:`veilframe.llm.burrows_wheeler` then finds the duplicates in each shard.

1. Each window is assigned an *anchor*, a substring determined only by the window's content (mod-sampling, Groot
   Koerkamp and Pibiri 2024). Adjacent windows usually share an anchor and form a *segment*. A segment whose anchor is
   unique in the corpus cannot contain a duplicate, so only hashes are shuffled for it.
2. The remaining segments are grouped by the location of their anchor's first occurrence. This keeps the segments of a
   copied passage together, so they are shuffled as one *piece*. Identical pieces are indexed once, weighted by count.
3. A group that exceeds the shard size, such as a common line in many different contexts, is split recursively with
   longer anchors. The anchor eventually covers the whole window, which guarantees termination.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import to_ddl
from veilframe.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    hash_spans,
    lengths_to_offsets,
    intersect_intervals,
    slice_by_size,
    ranges,
    run_offsets,
    sliding_argmin,
)
from veilframe.llm.burrows_wheeler import MAX_BYTES, mark_repeated_starts
from veilframe.llm.corpus import (
    select_texts_with_unique_ids,
    merge_intervals,
    checkpoint_and_cleanup,
    join_texts,
    remove_spans,
)
from veilframe.llm.texts import blocks, flat_bytes, rebatch_by_group
from veilframe.operators.joins import salted_join
from veilframe.runtime import hint_by_size, estimate_size_bytes, spread

# Anchors are selected by the minimum hash over seeds of this size, which fits in one machine word.
_SEED_BYTES = 8
_ANCHOR_BLOCK_BYTES = 2**16
_INDEX_BLOCK_BYTES = 2**19
# Long texts are split into pages of this many windows. Anchors that first occur on the same page form a group.
_PAGE_WINDOWS = 2**14
# An anchor with more occurrences than this gets its own group.
_COMMON_ANCHOR_THRESHOLD = 64


def _find_block_segments(
    texts: pa.Array, length: int, num_candidates: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each segment's row index, along with its anchor, range of window starts and anchor occurrence count.

    Each window contains ``num_candidates`` anchor-length substrings. The anchor is the one at the offset of the seed
    with the minimum hash, modulo ``num_candidates``.
    """
    data, offsets = flat_bytes(texts)
    window_starts = np.arange(len(data) - length + 1)
    num_seeds = (length - _SEED_BYTES + 1) // num_candidates * num_candidates
    min_seed_starts = sliding_argmin(sliding_uint64(data) * GOLDEN_GAMMA, num_seeds)[
        : len(window_starts)
    ]
    anchor_starts = (
        min_seed_starts
        - (min_seed_starts - window_starts) // num_candidates * num_candidates
    )
    runs = run_offsets(anchor_starts)
    rows, starts, ends = intersect_intervals(
        (offsets[:-1], offsets[1:] - length + 1), (runs[:-1], runs[1:])
    )
    anchors = hash_spans(
        data, anchor_starts[starts], anchor_starts[starts] + length - num_candidates + 1
    ).view(np.int64)
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]
    # Periodic text yields the same anchor at successive positions. Merge those segments, one window length at a time.
    merged_offsets = run_offsets(rows, anchors, starts // length)
    first = merged_offsets[:-1]
    last = merged_offsets[1:] - 1
    return rows[first], {
        "anchor": anchors[first],
        "start": starts[first],
        "end": ends[last],
        "n": np.diff(merged_offsets),
    }


def _find_segments(texts: DataFrame, length: int, num_candidates: int) -> DataFrame:
    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _ANCHOR_BLOCK_BYTES):
                pages = batch[block]
                rows, segments = _find_block_segments(
                    pages["text"], length, num_candidates
                )
                origins = np.asarray(pages["origin"])[rows]
                weights = np.asarray(pages["weight"])[rows]
                segments |= {
                    "start": segments["start"] + origins,
                    "end": segments["end"] + origins,
                    "n": segments["n"] * weights,
                }
                yield pa.record_batch(
                    {"doc_id": pages["doc_id"].take(rows), **segments}
                )

    return (
        texts.filter(F.length("text") >= length)
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) - {length}, {_PAGE_WINDOWS})) AS origin",
        )
        .withColumn(
            "text", F.expr(f"substring(text, origin + 1, {_PAGE_WINDOWS + length - 1})")
        )
        .mapInArrow(
            extract_segments,
            f"{to_ddl(texts, ['doc_id'])}, anchor long, start long, end long, n long",
        )
    )


def _find_candidate_substrings(
    texts: DataFrame, length: int, num_candidates: int, anchor_threshold: int
) -> DataFrame:
    """Return the substrings of ``texts`` that may contain duplicates. Identical windows get the same ``group``."""
    segments = _find_segments(texts, length, num_candidates)
    first_page_key = F.xxhash64(
        F.min("doc_id"), F.min_by(F.expr(f"start DIV {_PAGE_WINDOWS}"), "doc_id")
    )
    group_key = F.when(F.sum("n") > anchor_threshold, F.col("anchor")).otherwise(
        first_page_key
    )
    repeated_anchors = checkpoint_and_cleanup(
        segments.groupBy("anchor")
        .agg(group_key.alias("group"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    candidate_segments = salted_join(
        segments.drop("n"), repeated_anchors, ["anchor"]
    ).select("doc_id", "group", "start", "end")
    substring_expr = f"substring(text, start + 1, end - start + {length - 1}) AS text"
    pieces = join_texts(merge_intervals(candidate_segments, "group"), texts)
    pieces = pieces.selectExpr(
        "doc_id", "group", "weight", "start AS origin", substring_expr
    )
    return checkpoint_and_cleanup(
        pieces.withColumn("piece", F.unhex(F.sha2("text", 256)))
    )


def _search_shards(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index complete groups of pieces, several per shard, and yield the ranges where duplicate windows start."""
    for batch, group_offsets in rebatch_by_group(batches, ["group"]):
        group_bytes = np.diff(
            lengths_to_offsets(np.asarray(pc.binary_length(batch["text"])))[
                group_offsets
            ]
        )
        for group_slice in slice_by_size(group_bytes, _INDEX_BLOCK_BYTES):
            shard = batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            data, offsets = flat_bytes(shard["text"])
            weights = np.repeat(
                np.minimum(shard["weight"], 2).astype(np.uint8), np.diff(offsets)
            )
            weights[
                ranges(offsets[1:] - length + 1, np.full(shard.num_rows, length - 1))
            ] = 0
            boundaries = np.flatnonzero(
                np.diff(mark_repeated_starts(data, weights, length), prepend=False)
            )
            starts, ends = boundaries[::2], boundaries[1::2]
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "piece": shard["piece"].take(rows),
                    "start": starts - offsets[rows],
                    "end": ends - offsets[rows],
                }
            )


def _find_duplicate_windows(
    texts: DataFrame,
    length: int,
    num_candidates: int,
    anchor_threshold: int,
    shard_bytes: int,
) -> DataFrame:
    """Return ranges (``doc_id``, ``start``, ``end``) of duplicate window starts, counting a text ``weight`` times."""
    pieces = _find_candidate_substrings(texts, length, num_candidates, anchor_threshold)
    piece_counts = checkpoint_and_cleanup(
        pieces.groupBy("group", "piece", F.length("text").alias("size")).agg(
            F.count("*").alias("n")
        )
    )
    distinct_pieces = pieces.groupBy("group", "piece", "text").agg(
        F.sum("weight").alias("weight")
    )
    oversized_groups = checkpoint_and_cleanup(
        piece_counts.groupBy("group")
        .sum("size")
        .filter(F.col("sum(size)") > shard_bytes)
        .select("group")
    )

    def find_duplicates(shards: DataFrame) -> DataFrame:
        sorted_shards = spread(shards, "group").sortWithinPartitions("group")
        return sorted_shards.mapInArrow(
            partial(_search_shards, length), "piece binary, start long, end long"
        )

    if num_candidates > 1 and (size_bytes := estimate_size_bytes(oversized_groups)):
        oversized_groups = hint_by_size(oversized_groups, size_bytes)
        pieces_to_split = distinct_pieces.join(
            oversized_groups, "group", "left_semi"
        ).selectExpr("piece AS doc_id", "text", "weight")
        split_duplicates = _find_duplicate_windows(
            checkpoint_and_cleanup(pieces_to_split),
            length,
            max(num_candidates // 8, 1),
            0,
            shard_bytes,
        )
        duplicates = find_duplicates(
            distinct_pieces.join(oversized_groups, "group", "left_anti")
        ).union(split_duplicates)
    else:
        duplicates = find_duplicates(distinct_pieces)

    ranges_by_piece = duplicates.groupBy("piece").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    ranges_by_piece = checkpoint_and_cleanup(
        ranges_by_piece.join(piece_counts.select("piece", "n"), "piece")
    )
    return (
        salted_join(
            pieces.select("piece", "doc_id", "origin"), ranges_by_piece, ["piece"]
        )
        .selectExpr("doc_id", "origin", "inline(ranges)")
        .selectExpr("doc_id", "origin + start AS start", "origin + end AS end")
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    shard_bytes: int = MAX_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it is covered by a substring of length ``min_bytes`` that also starts at any other position, in
    the same or another document, including overlapping matches. All occurrences are removed, including the first.
    ``spans`` holds the maximal removed byte ranges. These may split a multi-byte character, so ``kept`` is binary.
    ``shard_bytes`` limits how much data a task indexes at once and does not affect the result.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and matches never span documents.
    Rows are deduplicated by id, keeping the maximum text value. Rows with a null id and extra columns are ignored.
    Empty input returns no rows.
    """
    if not _SEED_BYTES <= min_bytes <= 1000 or shard_bytes > MAX_BYTES:
        raise ValueError(
            f"min_bytes must be {_SEED_BYTES} to 1000, and shard_bytes at most {MAX_BYTES}"
        )
    texts = select_texts_with_unique_ids(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    num_candidates = max((min_bytes - _SEED_BYTES + 1) // 2, 1)
    anchor_threshold = _COMMON_ANCHOR_THRESHOLD if num_candidates > 1 else 0
    duplicate_windows = _find_duplicate_windows(
        texts.withColumn("weight", F.lit(1)),
        min_bytes,
        num_candidates,
        anchor_threshold,
        shard_bytes,
    )
    merged_ranges = merge_intervals(
        duplicate_windows.withColumn("end", F.col("end") + min_bytes - 1)
    )
    spans = merged_ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return join_texts(spans, texts, all_texts=True).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )
