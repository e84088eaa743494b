"""Find benchmark items inside documents: SimHash over item-sized windows, then exact weighted-shingle similarity.

Item lengths vary and each window size costs a pass over the words, so window sizes grow geometrically. An item is
indexed at every size from its full length down to that of its shortest fragment that could still match. At the smallest
size, the stride is short enough that each such fragment contains a full window, so truncated items are found too.

Fingerprints are computed over words, which are far less sensitive to edits than the shingles used for verification.
Words from a template shared by many items are down-weighted, and windows that are mostly template are not indexed. A
document that only quotes the template therefore produces no candidates.
"""

import math
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import quoted
from veilframe.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashes,
    covered,
    distinct_rows,
    hash_runs,
    hash_spans,
    hash_windows,
    mix64,
    lengths_to_offsets,
    segment_ids,
    slice_by_size,
    ranges,
    run_offsets,
)
from veilframe.llm.corpus import select_texts_with_unique_ids, map_texts, sanitize_text
from veilframe.llm.simhash import (
    MAX_FEATURES,
    HammingIndex,
    radius_for,
    running_bit_counts,
    window_fingerprints,
)
from veilframe.llm.texts import blocks, code_points, find_words, list_column, translate
from veilframe.runtime import broadcast_if_small, checkpoint, create_local_table

_SCAN_BYTES = 2**17
_WORDS_PER_BATCH = 2**18
_WINDOW_GROWTH_FACTOR = 1.5
# An item's smallest windows cover at most this fraction of its shortest matching fragment, allowing a larger stride.
_MIN_SHARE = 0.8
# Maximum integer weight of a word in a fingerprint.
_FULL_WEIGHT = 4
_MAX_WINDOW = MAX_FEATURES // _FULL_WEIGHT
# Kana and CJK unified ideographs are written without spaces, so each character is treated as a word.
_UNSPACED_CODE_POINTS = range(0x3040, 0xA000)
_MATCH_SCHEMA = "doc_id long, item string, start long, end long, similarity double"


@dataclass(frozen=True)
class OverlapScheme:
    """Parameters for matching a document span against a benchmark item.

    Words are lowercased runs of letters, marks and digits, so matching ignores case, punctuation and layout. A span has
    the item's length, clipped to the document. It matches if the weighted cosine similarity of the two sets of
    ``shingle_words``-word shingles reaches ``threshold``. A shorter item is a single shingle, and is skipped only if it
    has fewer than ``min_words`` words. A shingle shared by n items has weight 1 / (1 + ln n); all others have weight 1.

    A span is a candidate if one of its window fingerprints is within Hamming distance :attr:`radius` of one of the
    item's. A window with the most edits the threshold allows falls outside that radius with ``miss_probability``. An
    item is missed only if all its windows do, so an unedited item is never missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 0.1
    min_words: int = 1

    def __post_init__(self):
        if not 1 <= self.shingle_words <= _MAX_WINDOW or self.min_words < 1:
            raise ValueError(
                f"a shingle must have 1 to {_MAX_WINDOW} words, and an item at least one"
            )
        if not 0 < self.threshold <= 1 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def radius(self) -> int:
        """The Hamming search radius. An edit changes one fingerprint word, but every shingle containing that word."""
        return radius_for(
            1 - (1 - self.threshold) / self.shingle_words, self.miss_probability
        )

    @property
    def least_share(self) -> float:
        """The minimum fraction of an item's mass (sum of squared weights) in a match, with a rounding tolerance."""
        return self.threshold**2 * (1 - 1e-6)

    @property
    def ladder(self) -> np.ndarray:
        """The window sizes, in ascending order."""
        sizes = list(range(1, self.shingle_words + 1))
        while (
            size := max(int(sizes[-1] * _WINDOW_GROWTH_FACTOR), sizes[-1] + 1)
        ) <= _MAX_WINDOW:
            sizes.append(size)
        return np.array(sizes)


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class _NormalizedTexts:
    """A block of texts, normalized and tokenized into words with character offsets."""

    def __init__(self, texts: pa.Array):
        chars, self.offsets = code_points(texts)
        self._symbols = translate(chars, _normalize_char)
        unspaced = np.flatnonzero(
            chars - np.uint32(_UNSPACED_CODE_POINTS.start) < len(_UNSPACED_CODE_POINTS)
        )
        # These word hashes are only used for fingerprints, so one byte per character is enough.
        char_bytes = (self._symbols ^ self._symbols >> 8).astype(np.uint8)
        self.words = find_words(
            char_bytes,
            self.offsets,
            self._symbols > 0,
            np.append(unspaced, unspaced + 1),
        )

    def exact_hashes(
        self, word_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash the full code points of each selected word."""
        return hash_spans(
            self._symbols,
            self.words.starts[word_indices],
            self.words.ends[word_indices],
        )


def _shingles(
    words: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and counts for consecutive segments of ``words``, each with its own shingle width."""
    counts = np.maximum(lengths - widths + 1, 0)
    starts = ranges(lengths_to_offsets(lengths)[:-1], counts)
    return mix64(hash_runs(words, starts, starts + np.repeat(widths, counts))), counts


def _item_shingles(
    texts: _NormalizedTexts, scheme: OverlapScheme
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(texts.words.offsets)
    return _shingles(
        texts.exact_hashes(), lengths, np.clip(lengths, 1, scheme.shingle_words)
    )


def _composite_keys(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Combine each (hash, id) pair into a single key."""
    return hashes + ids.astype(np.uint64) * GOLDEN_GAMMA


class _Templates:
    """Integer weights of the shingles shared between items, keyed by the hashes used for fingerprinting."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, width: int):
        distinct, first_indices = np.unique(hashes, return_index=True)
        self._hashes = SortedHashes(distinct)
        self._width = width
        self._weights = np.maximum(
            np.rint(_FULL_WEIGHT * weights[first_indices]), 1
        ).astype(np.int64)

    def word_weights(self, words: np.ndarray) -> np.ndarray | None:
        """Return the minimum weight of the shingles containing each word, or None if no template shingle occurs."""
        indices = self._hashes.find(hash_windows(words, self._width))
        if not len(starts := np.flatnonzero(indices < self._hashes.missing)):
            return None
        weights = np.full(len(words), _FULL_WEIGHT)
        for shift in range(self._width):
            weights[starts + shift] = np.minimum(
                weights[starts + shift], self._weights[indices[starts]]
            )
        return weights


class _Windows:
    """Fingerprint index for windows of one size, storing each window's item and its word offset within that item."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        items: np.ndarray,
        word_offsets: np.ndarray,
        radius: int,
    ):
        order = np.argsort(fingerprints)
        self._items = items[order]
        self._leads = word_offsets[order]
        self._radius = radius
        self._offsets = run_offsets(fingerprints[order])
        self._distinct = fingerprints[order[self._offsets[:-1]]]

    @cached_property
    def _index(self) -> HammingIndex:
        """The Hamming index, built lazily on the executor because it is much larger than its fingerprints."""
        return HammingIndex(self._distinct, self._radius)

    def near(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query position, item and word offset for every window within the radius of each fingerprint."""
        positions, entries = distinct_rows(*self._index.within_radius(fingerprints))
        sizes = self._offsets[entries + 1] - self._offsets[entries]
        windows = ranges(self._offsets[entries], sizes)
        return np.repeat(positions, sizes), self._items[windows], self._leads[windows]


class _ItemIndex:
    """Search index for one block of benchmark items. ``shared`` has the item count ``n`` of each shared ``shingle``."""

    def __init__(self, items: pa.Table, shared: pa.Table, scheme: OverlapScheme):
        self._scheme = scheme
        self._names = items["item"].combine_chunks()
        texts = _NormalizedTexts(items["text"].combine_chunks())
        self._lengths, (shingles, counts) = np.diff(
            texts.words.offsets
        ), _item_shingles(texts, scheme)
        common, indices = np.unique(
            np.asarray(shared["shingle"]).view(np.uint64), return_index=True
        )
        weights = 1 / (
            1
            + np.log(
                np.append(np.asarray(shared["n"])[indices], 1)[
                    SortedHashes(common).find(shingles)
                ]
            )
        )

        keys, indices = np.unique(
            _composite_keys(shingles, segment_ids(counts)), return_index=True
        )
        self._shingles = SortedHashes(keys)
        self._masses = np.append(weights[indices] ** 2, 0)
        self._item_masses = np.bincount(segment_ids(counts)[indices], self._masses[:-1])

        hashes = texts.words.hashes
        item_starts = texts.words.offsets[:-1]
        is_template = (weights < 1) & np.repeat(
            self._lengths >= scheme.shingle_words, counts
        )
        template_hashes = hash_windows(hashes, scheme.shingle_words)[
            ranges(item_starts, counts)[is_template]
        ]
        self._templates = _Templates(
            template_hashes, weights[is_template], scheme.shingle_words
        )
        word_weights = self._templates.word_weights(hashes)
        self._windows = {}
        bit_counts = running_bit_counts(hashes, word_weights)
        for size, item, start in self._place_windows(weights**2, counts):
            fingerprints = window_fingerprints(bit_counts, size, word_weights)[
                item_starts[item] + start
            ]
            self._windows[size] = _Windows(fingerprints, item, start, scheme.radius)

    def _place_windows(
        self, masses: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each size with the items and word offsets of the windows to index, given the squared shingle weights.

        A window must have at least half the maximum mass among the item's windows of that size.
        """
        sizes = self._scheme.ladder
        offsets = lengths_to_offsets(counts)
        overlap = self._lengths - counts
        cum_mass = np.append(
            0,
            np.cumsum(
                masses / np.repeat(np.add.reduceat(masses, offsets[:-1]), counts)
            ),
        )
        ends = np.searchsorted(cum_mass, cum_mass[:-1] + self._scheme.least_share)
        span_lengths = np.where(
            ends <= np.repeat(offsets[1:], counts),
            ends - np.arange(len(masses)),
            len(masses),
        )
        min_lengths = np.minimum.reduceat(span_lengths, offsets[:-1]) + overlap
        min_sizes = sizes[
            np.searchsorted(
                sizes, np.maximum(_MIN_SHARE * min_lengths, overlap + 1), "right"
            )
            - 1
        ]
        for size in sizes.tolist():
            if len(
                eligible_items := np.flatnonzero(
                    (min_sizes <= size) & (size <= self._lengths)
                )
            ):
                n_windows = self._lengths[eligible_items] - size + 1
                item = np.repeat(eligible_items, n_windows)
                start = ranges(0, n_windows)
                mass = (
                    cum_mass[offsets[item] + start + size - overlap[item]]
                    - cum_mass[offsets[item] + start]
                )
                keep = 2 * mass >= np.repeat(
                    np.maximum.reduceat(mass, lengths_to_offsets(n_windows)[:-1]),
                    n_windows,
                )
                item, start, runs = item[keep], start[keep], run_offsets(item[keep])
                strides = np.where(
                    min_sizes == size, np.minimum(min_lengths - size + 1, size), size
                )
                selected = ranges(0, np.diff(runs)) % strides[item] == 0
                selected[runs[1:] - 1] = True
                yield size, item[selected], start[selected]

    def _candidates(self, texts: _NormalizedTexts) -> list[np.ndarray]:
        """Return the sorted, distinct candidate spans found by fingerprint, as (row, item, start word, end) columns."""
        hashes = texts.words.hashes
        offsets = texts.words.offsets
        hits = []
        weights = self._templates.word_weights(hashes)
        bit_counts = running_bit_counts(hashes, weights)
        for size, windows in self._windows.items():
            positions, items, word_offsets = windows.near(
                window_fingerprints(bit_counts, size, weights)
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            hits.append(
                np.stack([rows, items, positions - word_offsets])[
                    :, positions + size <= offsets[rows + 1]
                ]
            )
        rows, items, starts = (
            column[:, None] for column in distinct_rows(*np.hstack(hits))
        )
        # A fingerprint locates an edited item only approximately, so also try nearby start positions.
        starts = starts + np.arange(
            1 - self._scheme.shingle_words, self._scheme.shingle_words
        )
        low = np.maximum(starts, offsets[rows])
        high = np.minimum(starts + self._lengths[items], offsets[rows + 1])
        return distinct_rows(
            *(
                column[low < high]
                for column in np.broadcast_arrays(rows, items, low, high)
            )
        )

    def _cosines(
        self, words: np.ndarray, lengths: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of consecutive spans of ``words`` to their ``items``; 0 if overlap is too low."""
        shingles, counts = _shingles(
            words, lengths, np.minimum(self._lengths[items], self._scheme.shingle_words)
        )
        span_ids = segment_ids(counts)
        min_masses = self._scheme.least_share * self._item_masses[items]
        masses = self._masses[
            self._shingles.find(_composite_keys(shingles, items[span_ids]))
        ]
        eligible = np.flatnonzero(
            (np.bincount(span_ids, masses, len(items)) >= min_masses)[span_ids]
        )
        unique = eligible[
            np.unique(_composite_keys(shingles, span_ids)[eligible], return_index=True)[
                1
            ]
        ]
        shared, extra = (
            np.bincount(span_ids[unique], values[unique], len(items))
            for values in (masses, masses == 0)
        )
        # Round so that floating-point summation order does not decide ties.
        return np.round(
            shared
            / np.sqrt(
                self._item_masses[items] * np.where(shared > 0, shared + extra, 1)
            ),
            12,
        )

    def _similarities(
        self,
        texts: _NormalizedTexts,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the similarity of each span to its item. Spans with identical words are scored once per item."""
        (low, high), words = covered(starts, ends), np.zeros(
            len(texts.words.starts), np.uint64
        )
        words[ranges(low, high - low)] = texts.exact_hashes(ranges(low, high - low))
        pair_keys = _composite_keys(mix64(hash_runs(words, starts, ends)), items)
        _, unique_indices, inverse = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        batch_slices = slice_by_size((ends - starts)[unique_indices], _WORDS_PER_BATCH)
        lengths = ends - starts
        batches = (unique_indices[batch_slice] for batch_slice in batch_slices)
        cosines = [
            self._cosines(
                words[ranges(starts[idx], lengths[idx])], lengths[idx], items[idx]
            )
            for idx in batches
        ]
        return np.concatenate([[], *cosines])[inverse]

    def _matches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match for each (document, item) pair, breaking ties by earliest position."""
        texts = _NormalizedTexts(docs["text"])
        rows, items, starts, ends = self._candidates(texts)
        similarities = self._similarities(texts, items, starts, ends)
        order = np.lexsort((-similarities, items, rows))
        best = order[run_offsets(rows[order], items[order])[:-1]]
        best = best[similarities[best] >= self._scheme.threshold]
        bounds = [
            texts.words.starts[starts[best]],
            texts.words.ends[ends[best] - 1],
        ] - texts.offsets[rows[best]]
        columns = [
            docs["doc_id"].take(rows[best]),
            self._names.take(items[best]),
            *bounds,
            similarities[best],
        ]
        return pa.record_batch(
            columns, ["doc_id", "item", "start", "end", "similarity"]
        )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search batches of documents for the indexed items and yield the matches."""
        matches = (
            self._matches(batch[block])
            for batch in batches
            for block in blocks(batch["text"], _SCAN_BYTES)
        )
        yield from filter(len, matches)


def _with_shingles(items: DataFrame, scheme: OverlapScheme) -> DataFrame:
    """Add a ``shingles`` column of shingle hashes and drop items shorter than ``scheme.min_words``."""

    def compute_shingles(raw_texts: pa.Array) -> pa.Array:
        texts = _NormalizedTexts(raw_texts)
        (shingles, counts), eligible = (
            _item_shingles(texts, scheme),
            np.diff(texts.words.offsets) >= scheme.min_words,
        )
        return list_column(
            shingles.view(np.int64)[np.repeat(eligible, counts)],
            lengths_to_offsets(counts * eligible),
        )

    shingles = map_texts(F.col("text"), compute_shingles, "array<long>")
    return checkpoint(
        items.withColumn("shingles", shingles).filter("size(shingles) > 0")
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: OverlapScheme = OverlapScheme(),
    *,
    block_shingles: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id``, ``start``, ``end`` and ``similarity``.

    Positions are the character offsets of the best candidate. Documents are not shuffled: the index is shipped to the
    executors in blocks of about ``block_shingles`` shingles (roughly 40 bytes per shingle), with one scan per block.

    Texts that are null or have no words never match. Duplicate items count once, and null item ids are passed through.
    Documents are deduplicated by id, keeping the maximum text. Documents with a null id and all other columns are
    ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_texts_with_unique_ids(docs, id_col, text_col).withColumn(
        "text", sanitize_text("text")
    )
    all_items = benchmark.select(
        F.col(quoted(item_id_col)).alias("item_id"),
        sanitize_text(item_text_col).alias("text"),
    )
    all_items = all_items.withColumn("item", F.sha2("text", 256))
    items = _with_shingles(all_items.select("item", "text").distinct(), scheme)
    num_blocks = math.ceil(
        (items.agg(F.sum(F.size("shingles"))).first()[0] or 1) / block_shingles
    )
    items = items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(num_blocks)))
    shared_shingles = checkpoint(
        items.selectExpr("block", "explode(array_distinct(shingles)) AS shingle")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
        .filter("n > 1")
    )
    matches = [create_local_table(spark, [], _MATCH_SCHEMA)]
    for block_id in range(num_blocks):
        if (
            block := items.filter(F.col("block") == block_id)
            .select("item", "text")
            .toArrow()
        ):
            block_shared = (
                shared_shingles.filter(F.array_contains("blocks", block_id))
                .drop("blocks")
                .toArrow()
            )
            matches.append(
                checkpoint(
                    texts.mapInArrow(
                        _ItemIndex(block, block_shared, scheme).search, _MATCH_SCHEMA
                    )
                )
            )
    ids = broadcast_if_small(all_items.select("item", "item_id").distinct())
    return (
        reduce(DataFrame.union, matches)
        .join(ids, "item")
        .select("doc_id", "item_id", "start", "end", "similarity")
    )
