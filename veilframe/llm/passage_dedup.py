"""Remove near-duplicate passages, using the windows from :mod:`veilframe.llm.compact_windows`.

1. Match each window only to the earliest window in the corpus with the same min-hash. This avoids an all-pairs join:
   a passage shared by a million documents produces a million matches.
2. Use an interval join to keep the passages for which enough hash functions agree on the source document.
3. Verify those candidates by comparing their shingles with those of their sources.
4. When three or more windows share a min-hash, the earliest may mask the true source. Re-key those passages with
   :mod:`veilframe.llm.rare_shingles`. Passages that are already matched are included as candidate sources, unless they
   are exact copies of their own source.
5. Deduplicate identical windows within each new key: keep the first and record the others as its duplicates.
6. Compare the unresolved passages with all remaining earlier windows that share their key, in tiles of bounded size.

A passage that occurs many times in one document, such as a repeated line, is searched for only once. All its later
occurrences are removed. Until the final removal step, ``start`` and ``end`` describe a range of passages by the
positions of their first words.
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
    POSITION_BITS,
    POSITION_MASK,
    Intervals,
    covered,
    covered_points,
    hash_runs,
    hash_windows,
    mix64,
    lengths_to_offsets,
    intersect_intervals,
    segment_ids,
    slice_by_size,
    ranges,
    run_offsets,
)
from veilframe.llm.compact_windows import PassageScheme, compact_windows
from veilframe.llm.corpus import (
    Materializer,
    select_texts_with_unique_ids,
    merge_intervals,
    scratch,
    checkpoint_and_cleanup,
    join_texts,
)
from veilframe.llm.key_totals import count_keys, load_rows_with_counts
from veilframe.llm.passage_tiles import PassageTiles
from veilframe.llm.rare_shingles import build_rare_shingle_windows
from veilframe.llm.texts import (
    BLOCK_BYTES,
    Words,
    blocks,
    cut_out,
    flat_bytes,
    flat_structs,
    list_column,
    spaced_words,
    struct_column,
    rebatch_by_group,
    with_words,
)
from veilframe.operators.joins import ROWS_PER_SALT, salted_join
from veilframe.runtime import spread

_WINDOW_SCHEMA = "key long, doc_id long, centre int, start int, end int"
_REPEAT_SCHEMA = "doc_id long, source_id long, start long, end long"
# Approximate number of query windows per tile, and also of candidate source windows.
TILE_WINDOWS = 2**12


def _intervals_to_row_ranges(
    batch: pa.RecordBatch, intervals: Intervals
) -> pa.RecordBatch:
    """Decode intervals of packed (row index, position) values into rows of ``batch`` with ``start`` and ``end``."""
    selected = batch.take(intervals[0] >> POSITION_BITS)
    bounds = [bound & POSITION_MASK for bound in intervals]
    return pa.record_batch(
        [*selected.columns, *bounds], [*batch.schema.names, "start", "end"]
    )


def _first_occurrences(words: Words, scheme: PassageScheme) -> np.ndarray:
    """For the passage starting at each word, return the position of its first exact occurrence in the same document."""
    counts = np.maximum(np.diff(words.offsets) - scheme.passage_words + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    first_positions = np.arange(len(words.hashes))
    keys = (
        hash_runs(words.hashes, starts, starts + scheme.passage_words)
        + segment_ids(counts).view(np.uint64) * GOLDEN_GAMMA
    )
    # Prefilter with the much faster unstable sort, so the stable sort only handles the few possible duplicates.
    sorted_keys = np.sort(keys)
    maybe_duplicate = np.zeros(2**16, bool)
    maybe_duplicate[
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]].astype(np.uint16)
    ] = True
    candidates = np.flatnonzero(maybe_duplicate[keys.astype(np.uint16)])
    _, first_indices, inverse = np.unique(
        keys[candidates], return_index=True, return_inverse=True
    )
    first_positions[starts[candidates]] = starts[candidates][first_indices][inverse]
    return first_positions


def _token_hashes(words: Words, scheme: PassageScheme) -> np.ndarray:
    """Hash the shingle starting at each word, returning one row per hash function."""
    factors = mix64(np.arange(1, scheme.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    return np.multiply.outer(factors, hash_windows(words.hashes, scheme.shingle_words))


def _scan_windows(
    scheme: PassageScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window's min-hash ``key``, ``centre`` and passage range."""
    width = scheme.passage_tokens
    for docs, words in with_words(batches):
        doc_starts = words.offsets[:-1]
        doc_ends = words.offsets[1:] - scheme.shingle_words + 1
        cumulative_unique = lengths_to_offsets(
            _first_occurrences(words, scheme) == np.arange(len(words.hashes))
        )
        for hashes in _token_hashes(words, scheme):
            rows, lefts, centres, rights = compact_windows(
                hashes, doc_starts, doc_ends, width
            )
            low = np.maximum(lefts, centres - width + 1)
            high = np.minimum(centres, rights - width) + 1
            positions = ([centres, low, high] - doc_starts[rows]).astype(np.int32)
            columns = [
                hashes[centres].view(np.int64),
                docs["doc_id"].take(rows),
                *positions,
            ]
            windows = pa.record_batch(
                columns, ["key", "doc_id", "centre", "start", "end"]
            )
            yield windows.filter(cumulative_unique[high] > cumulative_unique[low])


def _filter_shared_windows(stored: pa.Table, totals: pa.Table) -> pa.Table:
    windows, _, counts = load_rows_with_counts(stored, totals)
    return pa.table(windows.filter(counts > 1))


def _matches(windows: DataFrame, keep: Materializer) -> DataFrame:
    """Match each later window to the earliest with its key, adding its ``source_id`` and the word ``shift`` to it."""
    earliest = F.expr(
        "min(struct(doc_id AS source_id, centre AS source_centre)) AS earliest"
    )
    key_stats = windows.groupBy("key").agg(earliest, F.count("*").alias("n"))
    return (
        salted_join(windows, keep(key_stats.select("key", "earliest.*", "n")), ["key"])
        .filter("doc_id != source_id OR centre != source_centre")
        .selectExpr(
            "doc_id",
            "source_id",
            "bigint(source_centre - centre) AS shift",
            "start",
            "end",
            "n > 2 crowded",
        )
    )


def _join_intervals(
    agreeing: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate passage ranges from matches sorted by document, source and shift.

    A source must match on at least ``agreeing`` keys. Ranges with a null source mark passages whose true source may be
    masked, because one of their keys is shared by three or more windows.
    """
    group_cols = ["doc_id", "source_id", "shift"]
    for batch, _ in rebatch_by_group(batches, ["doc_id"]):
        starts, ends, is_ambiguous = (
            np.asarray(batch[name]) for name in ("start", "end", "crowded")
        )
        # Pack each group's first row index into the high bits so intervals from different groups cannot overlap.
        groups = (
            run_offsets(*(np.asarray(batch[name]) for name in group_cols[:depth]))
            for depth in (1, 2, 3)
        )
        doc_base, pair_base, shift_base = (
            np.repeat(group[:-1], np.diff(group)) << POSITION_BITS for group in groups
        )

        agreed_intervals = covered(pair_base + starts, pair_base + ends, agreeing)
        rows, *bounds = intersect_intervals(
            (pair_base + starts, pair_base + ends), agreed_intervals
        )
        yield _intervals_to_row_ranges(
            batch.select(group_cols),
            covered(*(bounds + (shift_base - pair_base)[rows])),
        )

        ambiguous_intervals = covered(
            (doc_base + starts)[is_ambiguous], (doc_base + ends)[is_ambiguous]
        )
        nulls = pa.nulls(batch.num_rows, pa.int64())
        yield _intervals_to_row_ranges(
            pa.record_batch([batch["doc_id"], nulls, nulls], group_cols),
            ambiguous_intervals,
        )


def _with_excerpts(
    requests: DataFrame, texts: DataFrame, passage_words: int
) -> DataFrame:
    """Add an ``excerpt`` to each request, covering passages ``start`` to ``end`` of its document.

    Ranges are clamped to the document bounds; ``origin`` is the word position where the excerpt actually starts.
    """
    fields = [column for column in requests.columns if column != "doc_id"]

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, words in with_words(batches):
            requested = docs["requests"].flatten()
            rows = segment_ids(np.asarray(pc.list_value_length(docs["requests"])))
            base = words.offsets[rows]
            max_start = np.diff(words.offsets)[rows] - passage_words
            first = np.clip(np.asarray(requested.field("start")), 0, max_start)
            last = (
                np.clip(np.asarray(requested.field("end")) - 1, 0, max_start)
                + passage_words
                - 1
            )
            data, bounds = flat_bytes(docs["text"])[0], zip(
                words.starts[base + first], words.ends[base + last]
            )
            excerpts = pa.array(
                [data[start:end].tobytes() for start, end in bounds], pa.binary()
            )
            columns = [docs["doc_id"].take(rows), *requested.flatten(), first, excerpts]
            yield pa.record_batch(columns, ["doc_id", *fields, "origin", "excerpt"])

    requests_by_doc = requests.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("requests")
    )
    schema = f"{to_ddl(requests, ['doc_id', *fields])}, origin long, excerpt binary"
    return join_texts(requests_by_doc, texts).mapInArrow(extract_excerpts, schema)


def _verify(
    scheme: PassageScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["excerpt"]):
            pairs = batch[block]
            words = spaced_words(
                pa.concat_arrays([pairs["excerpt"], pairs["source_excerpt"]])
            )
            bases = words.offsets[:-1].reshape(2, -1)
            counts = np.diff(words.offsets).reshape(2, -1) - scheme.passage_words + 1
            rows = segment_ids(counts[0])
            offsets = ranges(0, counts[0])
            source_offsets = np.clip(
                offsets + np.asarray(pairs["lead"])[rows], 0, counts[1][rows] - 1
            )
            tokens = hash_windows(words.hashes, scheme.shingle_words)
            starts = np.asarray(pairs["origin"])[rows] + offsets
            source_starts = (
                np.asarray(pc.subtract(pairs["source_start"], pairs["lead"]))[rows]
                + source_offsets
            )
            same_doc = (np.asarray(pairs["doc_id"]) == np.asarray(pairs["source_id"]))[
                rows
            ]
            gaps = np.where(same_doc, starts - source_starts, scheme.passage_tokens)
            compare_args = (
                tokens,
                bases[0][rows] + offsets,
                bases[1][rows] + source_offsets,
                gaps,
            )
            is_similar = scheme.are_near(*compare_args) & (gaps > 0)
            is_equal = scheme.are_equal(*compare_args)
            for verbatim in (False, True):
                packed_starts = ((rows << POSITION_BITS) + starts)[
                    is_similar & (is_equal == verbatim)
                ]
                verified = _intervals_to_row_ranges(
                    pairs.select(["doc_id", "source_id"]),
                    covered(packed_starts, packed_starts + 1),
                )
                yield verified.append_column(
                    "verbatim", pa.repeat(verbatim, verified.num_rows)
                )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, scheme: PassageScheme, keep: Materializer
) -> DataFrame:
    """Return candidate passages that are similar enough to their sources, extracting each source excerpt only once."""
    source_range = [
        "source_id",
        "start + shift AS source_start",
        "end + shift AS source_end",
    ]
    sources = candidates.selectExpr(*source_range).toDF("doc_id", "start", "end")
    sources = sources.groupBy(*sources.columns).agg(F.count("*").alias("n"))
    requests = candidates.unionByName(sources, allowMissingColumns=True)
    excerpts = keep(_with_excerpts(requests, texts, scheme.passage_words))

    join_keys = ["source_id", "source_start", "source_end"]
    queries = excerpts.filter("n IS NULL").selectExpr(
        "doc_id", "origin", "excerpt", *source_range
    )
    sources = excerpts.filter("n IS NOT NULL").selectExpr(
        "doc_id", "start", "end", "start - origin", "excerpt", "n"
    )
    pairs = salted_join(
        queries,
        sources.toDF(*join_keys, "lead", "source_excerpt", "n"),
        join_keys,
        spread_by=["doc_id"],
    )
    return pairs.mapInArrow(
        partial(_verify, scheme), f"{_REPEAT_SCHEMA}, verbatim boolean"
    )


def _run_first_pass(
    texts: DataFrame, scheme: PassageScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicates verified against the earliest windows, and the documents where a source may be masked.

    Those documents include their ``text`` and their ``hidden``, ``found`` and ``copied`` passage ranges.
    """
    with scratch(texts.sparkSession) as keep:
        windows = keep(
            count_keys(texts, partial(_scan_windows, scheme)).map(
                _filter_shared_windows, _WINDOW_SCHEMA
            )
        )
        matches = spread(_matches(windows, keep), "doc_id").sortWithinPartitions(
            "doc_id", "source_id", "shift"
        )
        schema = "doc_id long, source_id long, shift long, start long, end long"
        candidates = checkpoint_and_cleanup(
            matches.mapInArrow(partial(_join_intervals, scheme.agreeing_hashes), schema)
        )
    with scratch(texts.sparkSession) as keep:
        verified = checkpoint_and_cleanup(
            _verify_candidates(
                candidates.filter("source_id IS NOT NULL"), texts, scheme, keep
            )
        )
    ambiguous_docs = (
        verified.unionByName(
            candidates.filter("source_id IS NULL").drop("shift"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(struct(start, end)) FILTER (WHERE source_id IS NULL) AS hidden"
            ),
            F.expr(
                "collect_list(struct(start, end)) FILTER (WHERE source_id IS NOT NULL) AS found"
            ),
            F.expr(
                "collect_list(struct(start, end)) FILTER (WHERE verbatim) AS copied"
            ),
        )
        .filter("size(hidden) > 0")
    )
    return verified.drop("verbatim"), join_texts(ambiguous_docs, texts)


def _passage_mask(spans: pa.Array, words: Words) -> np.ndarray:
    """Return a per-word mask that is true where the passage starting there is in one of its document's ``spans``."""
    (counts, span), mask = flat_structs(spans), np.zeros(len(words.starts), bool)
    mask[
        ranges(
            np.repeat(words.offsets[:-1], counts) + span["start"],
            span["end"] - span["start"],
        )
    ] = True
    return mask


def _scan_shingles(
    scheme: PassageScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shingles of ``hidden`` passages for :func:`build_rare_shingle_windows`, skipping exact duplicates."""
    for docs, words in with_words(batches):
        is_ambiguous, is_matched, is_copy = (
            _passage_mask(docs[name], words) for name in ("hidden", "found", "copied")
        )
        is_start = (
            is_ambiguous
            & ~is_copy
            & (_first_occurrences(words, scheme) == np.arange(len(words.starts)))
        )
        positions = covered_points(
            starts := np.flatnonzero(is_start), starts + scheme.passage_tokens
        )
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        yield pa.record_batch(
            {
                "key": hash_windows(words.hashes, scheme.shingle_words)[positions].view(
                    np.int64
                ),
                "doc_id": docs["doc_id"].take(rows),
                "at": (positions - words.offsets[rows]).astype(np.int32),
                "is_start": is_start[positions],
                "is_open": is_start[positions] & ~is_matched[positions],
            }
        )


def _deduplicate_windows(
    windows: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the first window per key and content, and the other unresolved windows as its duplicates."""
    keys = ["key", "content"]
    first = F.expr("min(struct(doc_id, start, end, asks, offers)) AS first")
    distinct = keep(
        windows.groupBy(*keys)
        .agg(first, F.count("*").alias("n"))
        .select(*keys, "first.*", "n")
    )
    sources = distinct.filter("n > 1").select(
        *keys, F.col("doc_id").alias("source_id"), "n"
    )
    duplicates = salted_join(windows.filter("asks"), sources, keys).filter(
        "doc_id != source_id"
    )
    return distinct.drop("content", "n"), checkpoint_and_cleanup(
        duplicates.select("doc_id", "source_id", "start", "end")
    )


def _select_candidate_windows(windows: DataFrame, keep: Materializer) -> DataFrame:
    """Keep each key's windows up to its last query (``asks``) if a source (``offers``) precedes it; count both kinds."""
    key_stats = windows.groupBy("key").agg(
        F.expr("min(struct(doc_id, start)) FILTER (WHERE offers) AS earliest"),
        F.expr("max(struct(doc_id, start)) FILTER (WHERE asks) AS last_open"),
        F.expr("count_if(asks) AS n_asking"),
        F.expr("count_if(offers) AS n_offering"),
        F.count("*").alias("n"),
    )
    # Keep hot keys even if they have no candidate pairs, since the join can only salt keys present on its right side.
    joined = salted_join(
        windows,
        keep(key_stats.filter(f"earliest < last_open OR n > {ROWS_PER_SALT}")),
        ["key"],
    )
    candidates = joined.filter(
        "earliest < last_open AND struct(doc_id, start) <= last_open"
    )
    return keep(candidates.drop("earliest", "last_open", "n"))


def _search_tiles(
    scheme: PassageScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, ["key", "tile"]):
        sizes = np.diff(
            lengths_to_offsets(np.asarray(pc.binary_length(batch["excerpt"])))[offsets]
        )
        for chunk in slice_by_size(sizes, BLOCK_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            excerpts = batch[bounds[0] : bounds[-1]]
            tiles = PassageTiles(excerpts, bounds - bounds[0], scheme)
            for doc_ids, source_ids, starts in tiles.repeats(
                np.asarray(excerpts["asks"])
            ):
                runs = run_offsets(doc_ids, source_ids, starts - np.arange(len(starts)))
                columns = [
                    column[runs[:-1]] for column in (doc_ids, source_ids, starts)
                ]
                yield pa.record_batch(
                    [*columns, starts[runs[1:] - 1] + 1],
                    ["doc_id", "source_id", "start", "end"],
                )


def _tiles(windows: DataFrame, texts: DataFrame, scheme: PassageScheme) -> DataFrame:
    """Return the excerpts of the windows from :func:`_select_candidate_windows`, one row per assigned ``tile``.

    The tiles of a key form a grid. Source windows are replicated down one column, and query windows across one row.
    """
    with_grid = _with_excerpts(windows, texts, scheme.passage_words).selectExpr(
        "*",
        f"ceil(n_asking / {TILE_WINDOWS}) AS height",
        f"ceil(n_offering / {TILE_WINDOWS}) AS width",
        "if(asks, pmod(xxhash64(doc_id, start), height), NULL) AS y",
        "pmod(xxhash64(doc_id, start), width) AS x",
    )
    column_tiles = (
        "if(offers, transform(sequence(0, height - 1), i -> i * width + x), array())"
    )
    row_tiles = "if(asks, sequence(y * width, (y + 1) * width - 1), array())"
    tiled = with_grid.withColumn(
        "tile", F.expr(f"explode(array_union({column_tiles}, {row_tiles}))")
    )
    return tiled.selectExpr(
        "key", "tile", "doc_id", "origin", "excerpt", "tile DIV width <=> y AS asks"
    )


def _find_duplicate_ranges(texts: DataFrame, scheme: PassageScheme) -> DataFrame:
    """Return duplicate passage ranges with their ``source_id``. The second pass covers only ambiguous passages."""
    first_pass, ambiguous_docs = _run_first_pass(texts, scheme)
    with scratch(texts.sparkSession) as keep:
        windows = keep(
            build_rare_shingle_windows(
                count_keys(ambiguous_docs, partial(_scan_shingles, scheme)), scheme
            )
        )
        if windows.isEmpty():
            return first_pass
        distinct, duplicates = _deduplicate_windows(windows, keep)
        tiles = spread(
            _tiles(_select_candidate_windows(distinct, keep), texts, scheme),
            "key",
            "tile",
        )
        sorted_tiles = tiles.sortWithinPartitions("key", "tile", "doc_id", "origin")
        return first_pass.union(duplicates).union(
            checkpoint_and_cleanup(
                sorted_tiles.mapInArrow(partial(_search_tiles, scheme), _REPEAT_SCHEMA)
            )
        )


def _remove_passages(
    scheme: PassageScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove ``repeated`` passages and within-document duplicates, including the whitespace after each word."""
    for docs, words in with_words(batches):
        is_duplicate, offsets = (
            _first_occurrences(words, scheme) != np.arange(len(words.starts)),
            flat_bytes(docs["text"])[1],
        )
        repeats_itself = np.diff(lengths_to_offsets(is_duplicate)[words.offsets]) > 0
        starts = np.flatnonzero(is_duplicate | _passage_mask(docs["repeated"], words))
        starts += np.searchsorted(words.offsets, starts, "right") - 1 << POSITION_BITS
        runs = np.array(covered(starts, starts + scheme.passage_words))
        rows, runs = runs[0] >> POSITION_BITS, runs & POSITION_MASK
        byte_ranges = (
            np.minimum(np.append(words.starts, offsets[-1])[runs], offsets[rows + 1])
            - offsets[rows]
        )
        word_spans, byte_spans = (
            list_column(
                struct_column(start=low, end=high),
                np.searchsorted(rows, np.arange(len(offsets))),
            )
            for low, high in (runs - words.offsets[rows], byte_ranges)
        )
        new_cols = {
            "n_words": np.diff(words.offsets),
            "spans": word_spans,
            "text": cut_out(docs["text"], byte_spans),
        }
        passthrough_cols = {
            name: docs[name] for name in ("doc_id", "source_ids", "n_copiers")
        }
        yield pa.record_batch(
            passthrough_cols | new_cols | {"repeats_itself": repeats_itself}
        )


def remove_repeated_passages(
    docs: DataFrame,
    scheme: PassageScheme = PassageScheme(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document, with near-duplicates of earlier passages removed from its ``text``.

    Passages are ordered by document id and then by position, and only the first occurrence is kept. The other columns
    are ``doc_id``, the word counts ``n_words`` and ``n_removed``, ``spans`` (the removed word ranges), ``source_ids``
    (the documents those spans duplicate, possibly including this one) and ``n_copiers`` (the number of other documents
    that duplicate passages from this one).

    Null text is treated as empty, and text shorter than a passage is unchanged. Rows are deduplicated by id, keeping
    the maximum text value. Rows with a null id and extra columns are ignored. Empty input produces no rows.
    """
    texts = select_texts_with_unique_ids(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    duplicates = _find_duplicate_ranges(texts, scheme)

    spans = (
        merge_intervals(duplicates)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("repeated"))
    )
    sources = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("source_id")).alias("source_ids")
    )
    cross_doc_duplicates = duplicates.filter("doc_id != source_id")
    copier_counts = (
        cross_doc_duplicates.groupBy("source_id")
        .agg(F.count_distinct("doc_id"))
        .toDF("doc_id", "n_copiers")
    )
    annotated = join_texts(
        spans.join(sources, "doc_id").join(copier_counts, "doc_id", "full"),
        texts,
        all_texts=True,
    )
    new_fields = "n_words long, spans array<struct<start: long, end: long>>, text binary, repeats_itself boolean"
    schema = f"doc_id long, source_ids array<long>, n_copiers long, {new_fields}"
    return annotated.mapInArrow(partial(_remove_passages, scheme), schema).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "spans",
        "array_union(coalesce(source_ids, array()), if(repeats_itself, array(doc_id), array())) AS source_ids",
        "coalesce(n_copiers, 0) AS n_copiers",
        "CAST(text AS STRING) AS text",
    )
