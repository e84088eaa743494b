"""Table schemas, block partitioning, serialization and sampling helpers shared by training and scoring.

An *example table* has ``dataset``, a unique ``example_id``, numeric ``features`` and a ``label``. A *model table* has
``dataset``, additional key columns and :data:`MODEL_COLUMNS`, which include each model's feature scaling parameters.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.arrow import from_matrix, pack_rows, unpack_rows
from veilframe.functions.noise import make_rng

# Maximum number of examples and of feature values that a task holds in memory at once.
BLOCK_EXAMPLES = 2**19
MAX_BLOCK_VALUES = 2**25

MODEL_SCHEMA = (
    "layers array<int>, centre array<double>, gain array<double>, weights array<double>"
)
MODEL_COLUMNS = ("layers", "centre", "gain", "weights")


def as_examples(images_df: DataFrame) -> DataFrame:
    """Rename an image table's columns to match the example table schema."""
    return images_df.withColumnsRenamed(
        {"image_id": "example_id", "pixels": "features"}
    )


def hash_to_block(row_id: Column, num_blocks: str | Column) -> Column:
    """Hash ``row_id`` to one of ``num_blocks`` blocks, so that block assignment is independent of row order."""
    return F.pmod(F.xxhash64(F.lit("block"), row_id), num_blocks)


def block_capacity() -> Column:
    """Return the maximum number of examples per block, given the feature count in the ``width`` column."""
    return F.expr(
        f"least({BLOCK_EXAMPLES}, greatest({MAX_BLOCK_VALUES} div greatest(width, 1), 1))"
    )


def block_capacity_for_width(width: int) -> int:
    """Compute :func:`block_capacity` in Python for a single ``width``."""
    return min(BLOCK_EXAMPLES, max(MAX_BLOCK_VALUES // max(width, 1), 1))


def pack_examples(slots: pa.Array, labels: pa.Array, features: pa.Array) -> pa.Array:
    """Serialize each example to binary: a header of two 32-bit integers (slot, label) followed by the features."""
    headers = np.stack([slots.to_numpy(), labels.to_numpy()], axis=1).astype(np.int32)
    return pc.binary_join_element_wise(
        pack_rows(from_matrix(headers)), pack_rows(features), b""
    )


def unpack_slots(packed: pa.Array) -> np.ndarray:
    """Extract the slots from a non-empty :func:`pack_examples` column."""
    return unpack_rows(pc.binary_slice(packed, 0, 4), np.int32).ravel()


def unpack_examples(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Extract the features and labels from a non-empty :func:`pack_examples` column of equal-width examples."""
    row_bytes = unpack_rows(packed, np.uint8)
    return row_bytes[:, 8:].view(dtype), row_bytes[:, 4:8].view(np.int32).ravel()


def derive_salt(*parts: object) -> int:
    """Derive a deterministic 64-bit salt from ``parts`` to distinguish sampling rounds."""
    return int(make_rng(*parts).integers(-(2**63), 2**63))


def draw_sql(salt: str) -> str:
    """Return SQL for a uniform 64-bit hash of ``example_id``, salted with the SQL bigint expression ``salt``.

    Distinct IDs never collide.
    """
    return f"xxhash64(xxhash64(bigint(example_id)) ^ {salt})"
