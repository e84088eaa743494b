"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

Each tree node is a context, and its parent is the same context without its earliest word. A context is retained as a
*state* if its next-word distribution diverges from its parent's. Each word is predicted from the longest state that is
a suffix of the preceding words.

The counts grow with the corpus, so they stay distributed. Texts are split into chunks of tokens, and each chunk uses
:mod:`veilframe.llm.key_totals` to get statistics for the nodes that its own tokens visit:

1. For each depth, how often each word follows its context. Only frequent contexts are extended.
2. For all those contexts at once, whether each is a state and, if so, its number of distinct next words. Few contexts
   are states, so the list is broadcast when it is small enough. Otherwise each chunk looks up all of its contexts.

:func:`score_texts` fits and scores in one call. :func:`fit_tree` returns the tree as a table that can be saved and
applied to other texts later. Chunks of those texts run the same lookups against that table.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe import runtime
from veilframe.functions.literals import quoted
from veilframe.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashes,
    mix64,
    lengths_to_offsets,
    ranges,
)
from veilframe.llm.corpus import checkpoint_and_cleanup
from veilframe.llm.key_totals import Chunks, Tally
from veilframe.llm.texts import blocks, list_column, spaced_words
from veilframe.sources.store import publish, read_published

CHUNK_BYTES = 2**23
_END_TOKEN = GOLDEN_GAMMA
# Fixed-point units for summing nats and probabilities, so the tree does not depend on summation order.
_NAT, _CHANCE = 2.0**-12, 2.0**-50
_STATE_BYTES = 32
# Sentinel depth that marks the state rows in a tree's table.
_STATES = -1
_SETTINGS_SCHEMA = "depth int, settings struct<train_tokens long, max_depth int, min_count long, penalty double>"
_SCORES_SCHEMA = "learns boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, mean_depth double"


@dataclass(frozen=True)
class TreeScheme:
    """Hyperparameters that control which contexts become states and are used for prediction.

    A context has up to ``max_depth`` tokens, the earliest of which may be the start of the text. It is tested if it
    occurs at least ``min_count`` times, and retained if its count times its Kullback-Leibler divergence from its parent
    exceeds ``penalty`` * T * ln N, where T is its number of distinct next words and N is the number of training tokens.
    A penalty of 0.5 corresponds to the Bayesian information criterion. Words that follow the context only once are
    uninformative individually, so they are pooled into a single outcome when computing the divergence.

    A state that occurs n times, c of them before a given word, assigns that word the probability (c + T * p) / (n + T),
    where p is its probability under the next shorter state (Witten and Bell 1991). The root applies add-one smoothing
    over the vocabulary and the unknown word.
    """

    max_depth: int = 3
    min_count: int = 16
    penalty: float = 0.5

    def __post_init__(self):
        if self.max_depth < 0 or self.min_count < 1 or self.penalty < 0:
            raise ValueError(
                "the depth and the penalty must not be negative, and the least count must be positive"
            )


def _pack(codes: np.ndarray) -> bytes:
    """Compress small integers with byte stream splitting, which gives a much better ratio than the plain layout."""
    return pa.compress(
        codes.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack(packed: pa.Buffer, count: int) -> np.ndarray:
    byte_streams = np.frombuffer(
        pa.decompress(packed, 4 * count, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.column_stack(list(byte_streams)).view(np.uint32).ravel()


def _encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk with its vocabulary of token hashes (most frequent first) and its encoded tokens."""
    for docs in (
        batch[block]
        for batch in batches
        for block in blocks(batch["text"], CHUNK_BYTES)
    ):
        token_blocks = (
            spaced_words(docs["text"][block]) for block in blocks(docs["text"])
        )
        token_blocks = [
            (
                np.insert(words.hashes, words.offsets[1:], _END_TOKEN),
                np.diff(words.offsets) + 1,
            )
            for words in token_blocks
        ]
        tokens, lengths = map(np.concatenate, zip(*token_blocks))
        vocabulary, codes, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts)
        list_offsets = np.array([0, docs.num_rows])
        yield pa.record_batch(
            {
                "doc_id": list_column(docs["doc_id"], list_offsets),
                "learns": list_column(docs["learns"], list_offsets),
                "lengths": list_column(lengths, list_offsets),
                "vocabulary": [vocabulary[frequency_order].tobytes()],
                "codes": [_pack(np.argsort(frequency_order)[codes])],
                "entries": [len(tokens)],
                "train_tokens": [lengths[np.asarray(docs["learns"])].sum()],
            }
        )


@dataclass
class _Level:
    """Token positions (``at``) with a frequent context at one depth. An n-gram is a context plus the next token."""

    depth: int
    at: np.ndarray
    contexts: Tally
    context_counts: np.ndarray
    is_context_witness: np.ndarray
    grams: Tally
    counts: np.ndarray | None = None
    is_witness: np.ndarray | None = None


class _States(NamedTuple):
    """State ``contexts`` and their distinct next-word counts (``followers``), with a trailing 0 for non-states."""

    contexts: SortedHashes
    followers: np.ndarray


class _Chunk:
    """A stored chunk and the aggregated ``totals`` it has received so far.

    N-gram tallies are identified by their depth, and context tallies by its bitwise complement.
    """

    def __init__(
        self,
        scheme: TreeScheme,
        train_tokens: int,
        chunk: pa.Table,
        totals: pa.Table | None,
    ):
        self._totals = totals
        self._scheme = scheme
        self._train_tokens = train_tokens
        self._lengths = np.asarray(chunk["lengths"][0].values)
        self._docs = {name: chunk[name][0].values for name in ("doc_id", "learns")}
        self._learns, self._places = np.asarray(self._docs["learns"]).repeat(
            self._lengths
        ), ranges(0, self._lengths)
        self._vocabulary = np.frombuffer(chunk["vocabulary"][0].as_buffer(), np.uint64)
        self._codes = _unpack(chunk["codes"][0].as_buffer(), len(self._places)).astype(
            np.intp
        )

    def _descend(self) -> Iterator[_Level]:
        """Yield the tree levels from the root down. Advancing past a level requires its n-gram totals."""
        positions = np.arange(len(self._codes))
        root = Tally(np.zeros(1, np.uint64), np.zeros_like(self._codes))
        unigrams = Tally.of(mix64(self._vocabulary)).select(self._codes)
        level = _Level(
            0,
            positions,
            root,
            np.full(len(positions), self._train_tokens),
            positions < 0,
            unigrams,
        )
        while True:
            yield level
            level.counts, level.is_witness = level.grams.look_up(
                self._totals, level.depth
            )
            if level.depth == self._scheme.max_depth:
                return
            # A text's first token follows the previous text's end token, and no context extends back beyond it.
            positions = np.where(level.at + 1 < len(self._codes), level.at + 1, 0)
            frequent = np.flatnonzero(
                (level.counts >= self._scheme.min_count)
                & (self._places[positions] >= level.depth)
            )
            positions = positions[frequent]
            contexts = level.grams.select(frequent)
            ngrams = Tally.of(
                mix64(
                    contexts.keys[contexts.key_of] * GOLDEN_GAMMA
                    + self._vocabulary[self._codes[positions]]
                )
            )
            level = _Level(
                level.depth + 1,
                positions,
                contexts,
                level.counts[frequent],
                level.is_witness[frequent],
                ngrams,
            )

    def gram_shares(self, depth: int, num_buckets: int) -> pa.Table:
        """Return partial n-gram counts for the chunk's training tokens with a frequent context at this depth."""
        level = next(level for level in self._descend() if level.depth == depth)
        return level.grams.shares(depth, num_buckets, self._learns[level.at])

    def evidence(self, num_buckets: int, all_contexts: bool) -> pa.Table:
        """Return the chunk's partial aggregates for :func:`_followers_if_state`.

        Only contexts that the chunk contributes to are included, unless ``all_contexts`` is set. A context's count
        comes from its witness (its representative occurrence), and the statistics of a recurring next word come from
        the n-gram's witness. The root has no witness, so the chunk's first token always emits its key.
        """
        parent_probs = np.ones(len(self._codes))
        partial_aggs = []
        for level in list(self._descend()):
            is_recurring = level.is_witness & (level.counts > 1)
            selected = np.flatnonzero(
                is_recurring | level.is_context_witness | (level.at == 0) | all_contexts
            )
            probs = np.maximum(level.counts, 1) / np.maximum(level.context_counts, 1)
            counts = level.counts[selected]
            expected_probs = parent_probs[level.at[selected]]
            divergence_terms = np.rint(
                counts * np.log(probs[selected] / expected_probs) / _NAT
            )
            stats = is_recurring[selected] * np.array(
                [
                    np.ones(len(selected)),
                    counts,
                    np.rint(expected_probs / _CHANCE),
                    divergence_terms,
                ]
            )
            stats[2:] *= level.depth > 0
            total = (level.context_counts * level.is_context_witness)[selected]
            partial_aggs.append(
                level.contexts.select(selected).shares(
                    ~level.depth, num_buckets, total, *stats
                )
            )
            parent_probs[level.at] = probs
        return pa.concat_tables(partial_aggs)

    def context_questions(self, num_buckets: int) -> pa.Table:
        """Return zero-valued partial aggregates that act as lookup requests for all of the chunk's contexts."""
        return pa.concat_tables(
            level.contexts.shares(~level.depth, num_buckets, np.zeros(len(level.at)))
            for level in self._descend()
        )

    def _followers(self, collected_states: _States | None, level: _Level) -> np.ndarray:
        """Return the distinct next-word count of each token's context in the level, or 0 if it is not a state."""
        if collected_states:
            return collected_states.followers[
                collected_states.contexts.find(level.contexts.keys)
            ][level.contexts.key_of]
        return level.contexts.look_up(self._totals, ~level.depth)[0]

    def kept_grams(self, collected_states: _States | None) -> pa.Table:
        """Return this chunk's witness n-grams that scoring needs: those of a state or extended to the next depth."""
        tables = []
        for level in list(self._descend()):
            is_extended = (level.counts >= self._scheme.min_count) & (
                level.depth < self._scheme.max_depth
            )
            keep_mask = (
                level.is_witness
                & (level.counts > 0)
                & (is_extended | (self._followers(collected_states, level) > 0))
            )
            keys = level.grams.keys[level.grams.key_of[keep_mask]].view(np.int64)
            depths = np.full(len(keys), level.depth, np.int32)
            tables.append(
                pa.table(
                    {"depth": depths, "key": keys, "result": level.counts[keep_mask]}
                )
            )
        return pa.concat_tables(tables)

    def scores(self, collected_states: _States | None) -> pa.Table:
        """Score the chunk's documents using ``collected_states``, falling back to the states in its totals."""
        get_follower_counts = partial(self._followers, collected_states)
        root, *deeper_levels = self._descend()
        base_probs = (root.counts + 1) / (
            self._train_tokens + get_follower_counts(root) + 1
        )
        probs = base_probs.copy()
        depths = np.zeros(len(base_probs))
        for level in deeper_levels:
            follower_counts = get_follower_counts(level)
            state_indices = np.flatnonzero(follower_counts)
            positions = level.at[state_indices]
            num_distinct = follower_counts[state_indices]
            probs[positions] = (
                level.counts[state_indices] + num_distinct * probs[positions]
            ) / (level.context_counts[state_indices] + num_distinct)
            depths[positions] = level.depth
        sum_by_doc = partial(
            np.add.reduceat, indices=lengths_to_offsets(self._lengths)[:-1]
        )
        metrics = {
            "n_tokens": self._lengths,
            "n_known": sum_by_doc((root.counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(self._lengths), self._train_tokens),
            "base_score": sum_by_doc(np.log10(base_probs)),
            "score": sum_by_doc(np.log10(probs)),
            "mean_depth": sum_by_doc(depths) / self._lengths,
        }
        return pa.table(self._docs | metrics)


def _followers_if_state(
    scheme: TreeScheme, train_tokens: int, total: np.ndarray, *recurring: np.ndarray
) -> np.ndarray:
    """Return each context's number of distinct next words if it is a state, or 0 otherwise.

    ``total`` is the context's count, or 0 for the root. ``recurring`` holds four aggregates over the next words seen
    more than once: distinct count, total occurrences, probability under the parent, and contribution to the divergence.
    """
    num_recurring, occurrences, parent_prob, recurring_divergence = recurring
    num_singletons = np.where(total > 0, total, train_tokens) - occurrences
    expected_singletons = np.maximum(total, 1) * np.maximum(
        1 - parent_prob * _CHANCE, _CHANCE
    )
    divergence = recurring_divergence * _NAT + num_singletons * np.log(
        np.maximum(num_singletons, 1) / expected_singletons
    )
    penalty_per_word = scheme.penalty * math.log(max(train_tokens, 1))
    return (num_recurring + num_singletons) * (
        (divergence > penalty_per_word * (num_recurring + num_singletons))
        | (total == 0)
    )


def _collect_states_if_small(states: DataFrame) -> _States | None:
    """Collect the states to the driver if they fit within the broadcast threshold."""
    if states.count() * _STATE_BYTES > runtime.BROADCAST_BYTES:
        return None
    keys, follower_counts = map(
        np.asarray, states.select("key", "result").toArrow().columns
    )
    contexts, order = np.unique(keys.view(np.uint64), return_index=True)
    return _States(SortedHashes(contexts), np.append(follower_counts[order], 0))


def _store_chunks(
    docs: DataFrame, learns: Column, id_col: str, text_col: str
) -> tuple[Chunks, str]:
    """Encode the texts into chunks and return them with the output schema for their scores."""
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(quoted(id_col), text, F.coalesce(learns, F.lit(False))).toDF(
        "doc_id", "text", "learns"
    )
    id_type = dict(texts.dtypes)["doc_id"]
    array_fields = (
        f"doc_id array<{id_type}>, learns array<boolean>, lengths array<long>"
    )
    schema = f"{array_fields}, vocabulary binary, codes binary, entries long, train_tokens long"
    # Sort so that chunk boundaries are deterministic across task retries.
    sorted_texts = runtime.repartition_if_underpartitioned(
        texts, "doc_id"
    ).sortWithinPartitions(*texts.columns)
    return (
        Chunks(sorted_texts.mapInArrow(_encode_chunks, schema)),
        f"doc_id {id_type}, {_SCORES_SCHEMA}",
    )


def _fit_states(
    chunks: Chunks, scheme: TreeScheme
) -> tuple[int, DataFrame, _States | None]:
    """Distribute n-gram counts to the chunks. Return the training token count, the states and their collected copy.

    If the states are too large to collect, the copy is None and each chunk receives its own states instead.
    """
    train_tokens = chunks.stored.agg(F.sum("train_tokens")).first()[0] or 0
    load_chunk = partial(_Chunk, scheme, train_tokens)
    finalize = partial(_followers_if_state, scheme, train_tokens)
    for depth in range(scheme.max_depth + 1):
        chunks.add_up(
            lambda chunk, totals, num_buckets, depth=depth: load_chunk(
                chunk, totals
            ).gram_shares(depth, num_buckets)
        )
    states = chunks.tabulate(
        lambda chunk, totals, num_buckets: load_chunk(chunk, totals).evidence(
            num_buckets, False
        ),
        finalize,
    )
    if not (collected_states := _collect_states_if_small(states)):
        chunks.add_up(
            lambda chunk, totals, num_buckets: load_chunk(chunk, totals).evidence(
                num_buckets, True
            ),
            finalize,
        )
    return train_tokens, states, collected_states


def score_texts(
    docs: DataFrame,
    learns: Column,
    scheme: TreeScheme = TreeScheme(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fit a tree on the rows that match the ``learns`` predicate, then score every row with it.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Tokens are identified by
    64-bit hashes. The result has ``doc_id``, ``learns``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability), ``base_score`` (the same using only the root) and
    ``mean_depth`` (the average depth of the states used). To score new texts later, see :func:`fit_tree`.

    A null or empty text has only the end token. Rows where the predicate is null are excluded from training. With no
    training data, every token is unknown and the score is 0. Duplicate rows and rows with a null or duplicate id are
    each counted and scored separately. Extra columns are ignored, and empty input returns no rows.
    """
    chunks, schema = _store_chunks(docs, learns, id_col, text_col)
    train_tokens, _, collected_states = _fit_states(chunks, scheme)
    return chunks.map(
        lambda chunk, totals: _Chunk(scheme, train_tokens, chunk, totals).scores(
            collected_states
        ),
        schema,
    )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. Its ``nodes`` are kept in a DataFrame, which grows with the training corpus.

    Each node has a ``depth``, an n-gram hash as its ``key``, and the n-gram count as its ``result``. States are stored
    as separate rows whose ``result`` is their number of distinct next words.
    """

    scheme: TreeScheme
    train_tokens: int
    nodes: DataFrame

    def save(self, folder: str) -> None:
        """Atomically overwrite the tree in ``folder`` as Parquet partitioned by depth, with one settings row."""
        settings = [(_STATES, (self.train_tokens, *astuple(self.scheme)))]
        settings_df = runtime.create_local_table(
            self.nodes.sparkSession, settings, _SETTINGS_SCHEMA
        )
        publish(
            self.nodes.unionByName(settings_df, allowMissingColumns=True),
            folder,
            partition_by=["depth"],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest tree saved in ``folder``. Only its settings are collected to the driver."""
        tree_df = read_published(spark, folder)
        train_tokens, *scheme = (
            tree_df.filter(f"depth = {_STATES} AND key IS NULL").first().settings
        )
        return cls(
            TreeScheme(*scheme),
            train_tokens,
            tree_df.filter("key IS NOT NULL").drop("settings"),
        )

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score ``docs`` like non-training rows in :func:`score_texts`, including edge cases, but omit ``learns``.

        The training texts are not read again. Each depth of the tree is read and shuffled once.
        """
        chunks, schema = _store_chunks(docs, F.lit(False), id_col, text_col)
        load_chunk = partial(_Chunk, self.scheme, self.train_tokens)
        depth_col = F.col("depth")
        for depth in range(self.scheme.max_depth + 1):
            chunks.quote(
                lambda chunk, totals, num_buckets, depth=depth: load_chunk(
                    chunk, totals
                ).gram_shares(depth, num_buckets),
                self.nodes.filter(depth_col == depth),
            )
        if not (
            collected_states := _collect_states_if_small(
                states := self.nodes.filter(depth_col == _STATES)
            )
        ):
            chunks.quote(
                lambda chunk, totals, num_buckets: load_chunk(
                    chunk, totals
                ).context_questions(num_buckets),
                states,
            )
        return chunks.map(
            lambda chunk, totals: load_chunk(chunk, totals).scores(collected_states),
            schema,
        ).drop("learns")


def fit_tree(
    docs: DataFrame, scheme: TreeScheme = TreeScheme(), *, text_col: str = "text"
) -> SuffixTree:
    """Fit a tree on all rows, keeping only the counts needed for scoring.

    A null or empty text has only the end token, and duplicate rows are each counted. Extra columns are ignored. Empty
    input produces a tree with no nodes, which scores every text as 0.
    """
    texts = docs.select(F.col(quoted(text_col)).alias("text")).withColumn(
        "doc_id", F.xxhash64("text")
    )
    chunks, _ = _store_chunks(texts, F.lit(True), "doc_id", "text")
    train_tokens, states, collected_states = _fit_states(chunks, scheme)
    ngrams = chunks.map(
        lambda chunk, totals: _Chunk(scheme, train_tokens, chunk, totals).kept_grams(
            collected_states
        ),
        "depth int, key long, result long",
    )
    return SuffixTree(
        scheme,
        train_tokens,
        checkpoint_and_cleanup(
            ngrams.unionByName(states.withColumn("depth", F.lit(_STATES)))
        ),
    )
