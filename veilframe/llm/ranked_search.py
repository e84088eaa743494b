"""Batched top-k BM25 search, using one :mod:`veilframe.llm.k2_treap` index per corpus shard.

A single scan computes each document's length and its postings for the query terms, from which Spark aggregates the
corpus statistics. Each task then builds term-document matrices of impact scores and runs all queries against them.
Neither texts nor postings are shuffled, so frequent terms do not cause skew. Only each shard's top-k documents per
query are shuffled for the final ranking.

Once term weights are computed, all arithmetic uses integers, so rankings do not depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.functions.literals import to_ddl, quoted
from veilframe.llm.arrays import (
    POSITION_BITS,
    POSITION_MASK,
    lengths_to_offsets,
    segment_ids,
    slice_by_size,
)
from veilframe.llm.corpus import select_texts_with_unique_ids
from veilframe.llm.k2_treap import K2Treap
from veilframe.llm.texts import (
    binary_column,
    blocks,
    find_words,
    flat_bytes,
    list_column,
)
from veilframe.runtime import checkpoint, create_local_table
from veilframe.validation import require_positive

# Approximate number of postings per shard, and of (query term, document) pairs searched per batch.
SHARD_POSTINGS = 2**21
_SEARCH_CELLS = 2**22
_SCAN_BYTES = 2**20
_POSTINGS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent.

    A term that occurs in df of N documents has IDF weight floor(1000 * ln((2N + 2) / (2df + 1))). Its impact score for
    a document is that weight times tf / (tf + k1 * norm), with the ratio truncated to millionths. The length norm is
    1 - b + b * (document length / mean length), truncated to a whole percent.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must be 0 to 100 percent")

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return the IDF weight of a term that occurs in ``doc_freq`` of ``num_docs`` documents."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def norm_sql(self, num_docs: int, total_length: int) -> str:
        """Return SQL for the norm of a document's ``length``. Uses a decimal product to avoid 64-bit overflow."""
        scaled = f"CAST(length AS decimal(12, 0)) * {self.b_percent * num_docs}BD"
        return f"{100 - self.b_percent} + {scaled} div {total_length}"

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        return weights * (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened terms of all texts and the number of terms in each text."""
    data, offsets = flat_bytes(texts)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    in_term = is_letter | (data - np.uint8(ord("0")) < 10) | (data >= 128)
    words = find_words(data | is_letter.view(np.uint8) * np.uint8(32), offsets, in_term)
    return binary_column(
        words.symbols[in_term], lengths_to_offsets(words.ends - words.starts)
    ), np.diff(words.offsets)


def _build_postings(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each text's length in terms, its distinct term ids (vocabulary indices) and their frequencies."""
    terms, lengths = _tokenize(texts)
    term_ids = np.asarray(pc.index_in(terms, vocabulary).fill_null(-1))
    pairs, counts = np.unique(
        (segment_ids(lengths) << POSITION_BITS | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = np.searchsorted(pairs >> POSITION_BITS, np.arange(len(texts) + 1))
    return lengths, *(
        list_column(values.astype(np.int32), offsets)
        for values in (pairs & POSITION_MASK, counts)
    )


def _scan_postings(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], _SCAN_BYTES + vocabulary.nbytes):
            columns = [
                batch["doc_id"][block],
                *_build_postings(batch["text"][block], vocabulary),
            ]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in filter(len, batches):
        docs = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = slice_by_size(
            np.asarray(docs["terms"].value_lengths()), SHARD_POSTINGS
        )
        yield from (docs[part] for part in full_slices)
        remainder = [docs[last_slice]]
    yield from remainder


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, with their ``ids``, their ``terms`` lists and the IDF ``weights`` of those terms."""

    ids: pa.Array
    terms: pa.Array
    weights: np.ndarray
    scoring: Bm25
    k: int

    def _index(self, docs: pa.RecordBatch) -> tuple[K2Treap | None, np.ndarray]:
        """Index a shard's impact matrix. Return the index and each term's row in it, or -1 if it has none.

        A cell's maximum is the upper bound for all of its rows, so terms with similar impacts get adjacent rows.
        """
        columns = segment_ids(np.asarray(docs["terms"].value_lengths()))
        terms = np.asarray(docs["terms"].flatten())
        term_freqs = np.asarray(docs["counts"].flatten(), np.int64)
        impacts = self.scoring.impacts(
            self.weights[terms], term_freqs, np.asarray(docs["norm"])[columns]
        )
        max_impacts = np.zeros(len(self.weights), np.int64)
        rows = np.full(len(self.weights), -1)
        positive = impacts > 0
        np.maximum.at(max_impacts, terms, impacts)
        term_order = np.argsort(-max_impacts, kind="stable")[
            : np.count_nonzero(max_impacts)
        ]
        rows[term_order] = np.arange(len(term_order))
        return (
            K2Treap(rows[terms[positive]], columns[positive], impacts[positive])
            if len(term_order)
            else None
        ), rows

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top-k documents per shard. A shard's k-th score is the threshold for later shards."""
        thresholds = np.ones(len(self.ids), np.int64)
        term_queries = segment_ids(np.asarray(self.terms.value_lengths()))
        for docs in (shard.sort_by("doc_id") for shard in _iter_shards(batches)):
            treap, rows = self._index(docs)
            rows = rows[np.asarray(self.terms.flatten())]
            sizes = np.bincount(term_queries[rows >= 0], minlength=len(self.ids))
            rows = rows[rows >= 0]
            offsets = lengths_to_offsets(sizes)
            for part in (
                slice_by_size(sizes * docs.num_rows, _SEARCH_CELLS) if treap else ()
            ):
                query_rows = rows[offsets[part.start] : offsets[part.stop]]
                queries, columns, scores = treap.best_columns(
                    query_rows, sizes[part], self.k, thresholds[part]
                )
                is_kth = (
                    np.arange(len(queries)) - np.searchsorted(queries, queries)
                    == self.k - 1
                )
                thresholds[part][queries[is_kth]] = scores[is_kth]
                hits = [
                    self.ids[part].take(queries),
                    docs["doc_id"].take(columns),
                    scores,
                ]
                yield pa.record_batch(hits, ["item_id", "doc_id", "score"])


def _search_block(
    texts: DataFrame, queries: pa.Table, scoring: Bm25, k: int, schema: str
) -> DataFrame:
    query_ids, query_texts = (
        queries[name].combine_chunks() for name in ("item_id", "text")
    )
    vocabulary = _tokenize(query_texts)[0].unique()
    postings = checkpoint(
        texts.mapInArrow(partial(_scan_postings, vocabulary), _POSTINGS_SCHEMA).filter(
            "length > 0"
        )
    )
    # Add the sentinel term -1 to every document so the same aggregation also computes the corpus size.
    term_stats = (
        postings.selectExpr("length", "explode(array_prepend(terms, -1)) AS term")
        .groupBy("term")
        .agg(F.count("*").alias("holders"), F.sum("length").alias("length"))
        .toArrow()
        .sort_by("term")
    )
    if term_stats.num_rows < 2:
        return create_local_table(texts.sparkSession, [], schema)
    (num_docs, *doc_freqs), total_length = (
        term_stats["holders"].to_pylist(),
        term_stats["length"][0].as_py(),
    )
    weights = np.zeros(len(vocabulary), np.int64)
    weights[np.asarray(term_stats["term"][1:])] = [
        scoring.weight(doc_freq, num_docs) for doc_freq in doc_freqs
    ]
    query_block = _QueryBlock(
        query_ids, _build_postings(query_texts, vocabulary)[1], weights, scoring, k
    )
    docs = postings.selectExpr(
        "doc_id",
        "terms",
        "counts",
        f"{scoring.norm_sql(num_docs, total_length)} AS norm",
    )
    return docs.filter("size(terms) > 0").mapInArrow(query_block.run, schema)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    *,
    block_bytes: int = 2**23,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the exact top ``k`` documents for each query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and count once per query.
    Only positive scores are returned, and ties are broken by ascending document id. Queries are sent to the executors
    in blocks of about ``block_bytes``, with one corpus scan per block.

    Null or empty texts have no terms: such queries return no results, and such documents are excluded from the corpus
    statistics. Documents and queries are both deduplicated by id, keeping the lexicographically greatest text. Query
    ids may be null, but documents with a null id are dropped. Other columns are ignored. Empty input returns no rows.
    """
    require_positive(k=k, block_bytes=block_bytes)
    texts = select_texts_with_unique_ids(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    query_text = (
        F.max(F.col(quoted(item_text_col)).cast("string")).cast("binary").alias("text")
    )
    queries = queries.groupBy(F.col(quoted(item_id_col)).alias("item_id")).agg(
        query_text
    )
    queries = checkpoint(queries.filter("text IS NOT NULL"))
    num_blocks = math.ceil(
        (queries.agg(F.sum(F.length("text") + 16)).first()[0] or 0) / block_bytes
    )
    schema = f"{to_ddl(queries, ['item_id'])}, doc_id long, score long"
    results = [create_local_table(docs.sparkSession, [], schema)]
    for block_id in range(num_blocks):
        if block := queries.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
        ).toArrow():
            results.append(_search_block(texts, block, scoring, k, schema))
    rank = (
        F.row_number()
        .over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        .alias("rank")
    )
    return (
        reduce(DataFrame.union, results)
        .select("item_id", rank, "doc_id", "score")
        .filter(F.col("rank") <= k)
    )
