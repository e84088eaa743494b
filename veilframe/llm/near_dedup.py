"""Near deduplication: MinHash LSH candidates, sequential Bayesian pruning, exact verification, connected components.

Candidate pairs are never materialized as rows. Documents that share a band key are partitioned into *tiles* of bounded
size. A task processes each tile in memory, comparing signatures first and texts only for the pairs that pass. A pair is
compared only in its first matching band, and only if its documents are not already connected.

A bucket too large for one tile is split into blocks and processed in two passes. The first compares adjacent blocks,
which takes linear time and connects most of a large near-duplicate cluster. The second compares documents outside the
bucket's largest component with all other blocks, so no candidate is missed. If there are many such documents, as when
unrelated pages share a template, a linear pass first filters out those with too many unique shingles to match.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.arrow import to_matrix
from veilframe.llm.arrays import lengths_to_offsets, segment_ids, slice_by_size, ranges
from veilframe.llm.components import connected_components
from veilframe.llm.corpus import select_texts_with_unique_ids, map_texts, join_texts
from veilframe.llm.minhash import SKETCH_TYPE, MinHashScheme, screen_pairs
from veilframe.llm.texts import flat_bytes, list_column, rebatch_by_group
from veilframe.operators.joins import salted_join
from veilframe.runtime import checkpoint, hint_by_size, estimate_size_bytes, spread

# A document uses one slot in a block, plus one per this many shingles, which also bounds a tile's size in bytes.
_SHINGLES_PER_SLOT = 8192
_PAIRS_PER_BATCH = 2**13
_SHINGLE_BLOCK_BYTES = 2**22
_CROWDED_BLOCKS = 16
_TILE = ("bucket", "tile")


def _screen_tiles(
    scheme: MinHashScheme, least_matches: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in pairs that pass screening. ``partners`` lists each one's candidates later in the tile."""
    for batch, offsets in rebatch_by_group(batches, _TILE):
        rows = np.arange(batch.num_rows)
        buckets = np.asarray(batch["bucket"])
        labels = np.asarray(batch["label"])
        bands = to_matrix(batch["bands"])
        signatures = flat_bytes(batch["signature"])[0].reshape(
            len(rows), -1, scheme.batch_hashes
        )
        pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
        screened_pairs = []
        for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
            pairs = np.stack(
                [
                    segment_ids(pair_counts[chunk]) + chunk.start,
                    ranges(rows[chunk] + 1, pair_counts[chunk]),
                ]
            )
            pairs = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
            first_shared_band = (bands[pairs[0]] == bands[pairs[1]]).argmax(axis=1)
            pairs = pairs[:, bands[pairs[0], first_shared_band] == buckets[pairs[0]]]
            screened_pairs.append(
                pairs[:, screen_pairs(signatures, *pairs, least_matches)]
            )
        left, right = np.hstack(screened_pairs)
        candidate_ids = list_column(
            batch["doc_id"].take(right),
            lengths_to_offsets(np.bincount(left, minlength=len(rows))),
        )
        members = batch.select([*_TILE, "doc_id", "label"]).append_column(
            "partners", candidate_ids
        )
        yield members.take(np.union1d(left, right))


def _spanning_links(
    scheme: MinHashScheme, tile: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield a tile's candidate pairs that pass the exact Jaccard check, skipping pairs that are already connected."""
    ids, labels, texts = (
        tile["doc_id"].to_pylist(),
        tile["label"].to_pylist(),
        tile["text"],
    )
    row_by_id = {doc_id: row for row, doc_id in enumerate(ids)}

    @lru_cache(
        2 + int(_SHINGLE_BLOCK_BYTES // pc.mean(pc.binary_length(texts)).as_py())
    )
    def get_shingles(row: int) -> set[bytes]:
        return scheme.shingle_set(texts[row].as_py())

    for row, candidate_ids in enumerate(tile["partners"]):
        for other_row in map(row_by_id.get, np.asarray(candidate_ids.values).tolist()):
            if labels[row] != labels[other_row] and scheme.are_near(
                get_shingles(row), get_shingles(other_row)
            ):
                labels = [
                    labels[row] if label == labels[other_row] else label
                    for label in labels
                ]
                yield ids[row], ids[other_row]


def _verify_tiles(
    scheme: MinHashScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, _TILE):
        edges = [
            edge
            for start, end in pairwise(offsets)
            for edge in _spanning_links(scheme, batch[start:end])
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _links(
    tiles: DataFrame, sketches: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return verified edges that connect all near duplicates with different labels within each tile."""
    members = tiles.join(sketches.select("doc_id", "bands", "signature"), "doc_id")
    candidates = (
        spread(members, *_TILE)
        .sortWithinPartitions(*_TILE, "doc_id")
        .mapInArrow(
            partial(_screen_tiles, scheme, scheme.least_matches()),
            "bucket long, tile long, doc_id long, label long, partners array<long>",
        )
    )
    candidate_texts = spread(
        join_texts(candidates, texts), *_TILE
    ).sortWithinPartitions(*_TILE, "doc_id")
    return candidate_texts.mapInArrow(partial(_verify_tiles, scheme), "a long, b long")


def _bucket_members(sketches: DataFrame, block_places: int) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``places`` (slots used) and ``blocks`` (per bucket) for multi-document buckets."""
    slots_expr = f"1 + n_shingles DIV {_SHINGLES_PER_SLOT} AS places"
    members = sketches.selectExpr("explode(bands) AS bucket", "doc_id", slots_expr)
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.ceil(F.sum("places") / block_places).alias("blocks")
    )
    return checkpoint(
        salted_join(members, checkpoint(sizes.filter("n > 1")), ["bucket"]).drop("n")
    )


def _neighbouring_tiles(members: DataFrame) -> DataFrame:
    """Assign blocks i and i + 1 to tile i. A bucket with one or two blocks fits in a single tile."""
    return members.selectExpr(
        "*", "pmod(xxhash64(bucket, doc_id), blocks) AS block"
    ).selectExpr(
        "bucket",
        "explode(sequence(greatest(block - 1, 0), greatest(least(block, blocks - 2), 0))) AS tile",
        "doc_id",
        "doc_id AS label",
    )


def _find_unresolved_buckets(members: DataFrame, block_places: int) -> DataFrame:
    """Return multi-component buckets, with the largest component (``main_label``) and block counts in and outside it."""
    return checkpoint(
        members.groupBy("bucket", "label")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            F.sum("places").alias("n"),
            F.max_by("label", "places").alias("main_label"),
            F.ceil(F.max("places") / block_places).alias("main_blocks"),
            F.ceil((F.sum("places") - F.max("places")) / block_places).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )


def _find_isolated_docs(
    ids: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the documents in ``ids`` with too many unique shingles to be a near duplicate of any of the others."""
    hashes = map_texts(F.col("text"), scheme.shingle_hashes, "array<long>")
    return (
        join_texts(ids, texts)
        .select("doc_id", hashes.alias("hashes"))
        .selectExpr("doc_id", "size(hashes) AS size", "explode(hashes) AS shingle")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter("n = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(f"100 * (size - count) < {scheme.threshold_percent}L * size")
        .select("doc_id")
    )


def _remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    block_places: int,
) -> DataFrame:
    """Build tiles that pair each block outside a bucket's largest component with every other block in the bucket."""
    members = members.join(components.toDF("doc_id", "label"), "doc_id", "left")
    members = checkpoint(
        members.select(
            "bucket", "doc_id", "places", F.coalesce("label", "doc_id").alias("label")
        )
    )
    buckets = _find_unresolved_buckets(members, block_places)
    if not (
        skewed_buckets := buckets.filter(F.col("outer_blocks") > _CROWDED_BLOCKS)
    ).isEmpty():
        skewed_members = checkpoint(
            salted_join(members, skewed_buckets, ["bucket"]).select("bucket", "doc_id")
        )
        isolated = skewed_members.join(
            _find_isolated_docs(
                skewed_members.select("doc_id").distinct(), texts, scheme
            ),
            "doc_id",
        )
        members = checkpoint(members.join(isolated, ["bucket", "doc_id"], "left_anti"))
        buckets = _find_unresolved_buckets(members, block_places)
    # The largest component's blocks are numbered last. They are already connected, so they aren't paired with each other.
    in_main = F.col("label") == F.col("main_label")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        in_main, F.col("outer_blocks") + F.pmod(doc_hash, "main_blocks")
    ).otherwise(F.pmod(doc_hash, "outer_blocks"))
    return (
        salted_join(members, buckets, ["bucket"])
        .withColumn("block", block)
        .selectExpr(
            "*",
            "explode(sequence(0, outer_blocks + if(label = main_label, 0, main_blocks) - 1)) AS other",
        )
        .filter("block != other")
        .selectExpr(
            "bucket",
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
            "doc_id",
            "label",
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    *,
    block_places: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Every edge between near duplicates is verified on their full shingle sets. ``component_id`` is the smallest id in a
    connected component, and that document is marked ``kept``. Exact duplicates are collapsed to one representative
    before comparison. ``block_places`` (slots per block) bounds per-task memory and does not affect the result.

    A text that is null or has no words has no shingles and matches nothing. The similarity threshold is inclusive.
    Rows are deduplicated by id, keeping the maximum text value. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_texts_with_unique_ids(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    sketch = map_texts(F.col("text"), scheme.sketch, SKETCH_TYPE)
    sketches = texts.select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), sketch.alias("sketch")
    )
    sketches = checkpoint(sketches.select("doc_id", "digest", "sketch.*"))

    non_empty = sketches.filter("n_shingles > 0")
    dup_digests = (
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    exact_dups = salted_join(
        non_empty.select("doc_id", "digest"), checkpoint(dup_digests), ["digest"]
    )
    exact_dups = checkpoint(
        exact_dups.filter("doc_id != original").select("doc_id", "original")
    )

    members = _bucket_members(
        non_empty.join(
            hint_by_size(exact_dups, estimate_size_bytes(exact_dups)),
            "doc_id",
            "left_anti",
        ),
        block_places,
    )
    components = connected_components(
        _links(_neighbouring_tiles(members), sketches, texts, scheme).union(exact_dups)
    )
    large_bucket_members = members.filter("blocks > 2")
    if not large_bucket_members.isEmpty():
        tiles = _remaining_tiles(
            large_bucket_members, components, texts, scheme, block_places
        )
        components = connected_components(
            _links(tiles, sketches, texts, scheme).union(components)
        )

    return (
        sketches.join(components.toDF("doc_id", "component"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
