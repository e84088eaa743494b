"""Evaluate an expensive function once per distinct chunk of a corpus, such as a word, instead of once per occurrence.

Chunk frequencies follow Zipf's law, so shuffling every occurrence by chunk would move several times the corpus size and
cause heavy skew on the most common words. Only distinct chunks are shuffled here. Recurring chunks are evaluated once
into a lookup table that is shipped to the executors. Chunks missing from the table are evaluated locally.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.llm.corpus import sanitize_text
from veilframe.llm.texts import binary_column, blocks, list_column
from veilframe.runtime import checkpoint, spread

CHUNK_BLOCK_BYTES = 2 * 2**20
TABLE_BYTES = 8 * 2**20

Splitter = Callable[[pa.Array], pa.ListArray]
Evaluator = Callable[[pa.Array], pa.Array]


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.ListArray:
    """Split each text into chunks, starting one at its first byte and at every byte flagged in ``is_boundary``."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return list_column(
        binary_column(data, starts).view(pa.string()), np.searchsorted(starts, offsets)
    )


@dataclass(frozen=True)
class ChunkTable:
    """Lookup table of precomputed values for recurring chunks, with a fallback function for all other chunks."""

    chunks: pa.Array
    values: pa.Array
    evaluate: Evaluator

    def join(self, chunks: pa.Array) -> pa.Array:
        """Return the value of each chunk in input order, evaluating those missing from the table."""
        encoded = chunks.dictionary_encode()
        dict_indices = np.asarray(
            pc.index_in(self.chunks, encoded.dictionary).fill_null(-1)
        )
        hits = np.flatnonzero(dict_indices >= 0)
        misses = np.delete(np.arange(len(encoded.dictionary)), dict_indices[hits])
        evaluated = self.evaluate(encoded.dictionary.take(misses)).cast(
            self.values.type
        )
        order = np.argsort(np.concatenate([dict_indices[hits], misses]))
        return (
            pa.concat_arrays([self.values.take(hits), evaluated])
            .take(order)
            .take(encoded.indices)
        )


def _lowest_tier_within(chunks: DataFrame, table_bytes: int) -> float:
    """Return the lowest ``tier`` cutoff whose chunks fit in ``table_bytes``, including a 4-byte offset per row."""
    tier_sizes = chunks.groupBy("tier").agg(F.sum(F.octet_length("chunk") + 4))
    min_tier = math.inf
    for tier, size in sorted(tier_sizes.collect(), reverse=True):
        table_bytes -= size
        if table_bytes >= 0:
            min_tier = tier
    return min_tier


def build_chunk_table(
    texts: DataFrame,
    split: Splitter,
    evaluate: Evaluator,
    value_type: str,
    table_bytes: int = TABLE_BYTES,
) -> ChunkTable:
    """Count the chunks in ``texts`` and evaluate the most frequent recurring ones that fit in ``table_bytes``.

    The size limit only affects where a chunk is evaluated, never its value.
    """

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], CHUNK_BLOCK_BYTES):
                yield pa.record_batch(
                    split(batch["text"][block]).values.value_counts().flatten(),
                    ["chunk", "n"],
                )

    def evaluate_chunks(chunks: pa.Array) -> pa.Array:
        return evaluate(chunks)

    counts = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        count_chunks, "chunk string, n long"
    )
    recurring = counts.groupBy("chunk").agg(F.sum("n").alias("n")).filter("n > 1")
    # Eight tiers per doubling of the count gives at most about 500 tiers, regardless of corpus size.
    recurring = checkpoint(
        recurring.select("chunk", F.floor(8 * F.log2("n")).alias("tier"))
    )
    frequent = spread(
        recurring.filter(F.col("tier") >= _lowest_tier_within(recurring, table_bytes)),
        "chunk",
    )
    table = frequent.select(
        "chunk", F.arrow_udf(evaluate_chunks, value_type)("chunk").alias("value")
    ).toArrow()
    return ChunkTable(
        table["chunk"].combine_chunks(), table["value"].combine_chunks(), evaluate
    )
