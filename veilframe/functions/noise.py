"""Deterministic random sampling keyed on a secret seed and each row's ID.

``rand()`` depends on partitioning, so a task retry or a second action can release the same statistic with new noise
and silently spend the privacy budget twice. Instead, each row's key concatenates a digest of the seed and the release
label with the row's ID columns. Each sample uses up to 60 bits from the SHA-256 of a counter and that key.

Samples are returned as SQL strings so that dozens of them per row reach the JVM as one compiled expression.

Anyone who knows the seed can subtract the noise. Keep it secret, and never reuse it after the data changes.
"""

import hashlib
import math
import os
import secrets

import numpy as np

from veilframe.functions.literals import number_sql, quoted

SEED_VARIABLE = "VEILFRAME_SEED"

_DRAW_BITS, _DRAWS_PER_DIGEST = 60, 4
_BERNOULLI_DIGITS = 8


def resolve_seed(seed: str | None) -> str:
    """Return ``seed``, falling back to the ``VEILFRAME_SEED`` environment variable and then a new random secret."""
    if seed is not None:
        return str(seed)
    return os.environ.get(SEED_VARIABLE) or secrets.token_hex(32)


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr([str(part) for part in parts]).encode()).hexdigest()


def make_rng(*parts: object) -> np.random.Generator:
    """Create a NumPy generator seeded only by ``parts``, so that task retries produce the same samples."""
    return np.random.Generator(np.random.Philox(int(_digest(*parts), 16)))


def key_sql(seed: str | None, label: object, *id_columns: str) -> str:
    """Return SQL for a row's sampling key. Rows that differ in ``label`` or ``id_columns`` get independent samples."""
    parts = [f"'{_digest(resolve_seed(seed), label)[:32]}'"]
    for column in id_columns:
        value_sql = f"string({quoted(column)})"
        # The length prefix distinguishes ("a:b", "c") from ("a", "b:c"), and null from any string.
        parts += [f"string(coalesce(octet_length({value_sql}), -1))", value_sql]
    return f"concat_ws(':', {', '.join(parts)})"


def _random_bits_sql(key: str, stream: str, slot: int) -> str:
    """Return SQL for a uniform ``_DRAW_BITS``-bit integer. Adjacent slots share a digest, which Spark computes once."""
    counter, offset = divmod(slot, _DRAWS_PER_DIGEST)
    digest = f"sha2(concat('{stream}{counter}:', {key}), 256)"
    num_digits = _DRAW_BITS // 4
    return f"bigint(conv(substring({digest}, {1 + offset * num_digits}, {num_digits}), 16, 10))"


def uniform_sql(key: str, slot: int, stream: str = "u") -> str:
    """Return SQL for a uniform sample in the open interval (0, 1).

    ``slot`` and ``stream`` distinguish multiple samples for the same row.
    """
    return f"((shiftright({_random_bits_sql(key, stream, slot)}, {_DRAW_BITS - 52}) + 0.5D) * {number_sql(2.0**-52)})"


def integer_sql(key: str, bound: int, slot: int) -> str:
    """Return SQL for a uniform integer in ``[0, bound)``. For a 32-bit bound, the modulo bias is below 2^-28."""
    return f"({_random_bits_sql(key, 'i', slot)} % {bound:d}L)"


def bernoulli_digits_sql(key: str, count: int) -> str:
    """Return SQL for a binary value with enough random hex digits for ``count`` :func:`bernoulli_sql` samples."""
    digests = (
        f"sha2(concat('c{counter}:', {key}), 256)"
        for counter in range(math.ceil(count * _BERNOULLI_DIGITS / 64))
    )
    return f"coalesce(binary(concat({', '.join(digests)})), X'')"


def bernoulli_sql(hex_digits: str, probability: float, slot: int) -> str:
    """Return SQL that is true with the given probability, rounded up to 32-bit precision.

    Fixed-width hex strings sort in numeric order, so they are compared without parsing.
    """
    threshold = math.ceil(probability * 16**_BERNOULLI_DIGITS)
    if threshold >= 16**_BERNOULLI_DIGITS:
        return "true"
    sample = (
        f"substring({hex_digits}, {1 + slot * _BERNOULLI_DIGITS}, {_BERNOULLI_DIGITS})"
    )
    return f"({sample} < binary('{threshold:0{_BERNOULLI_DIGITS}x}'))"


def laplace_sql(key: str, slot: int = 0) -> str:
    """Return SQL for a Laplace sample with scale 1, computed as the difference of two exponential samples."""
    return (
        f"ln({uniform_sql(key, 2 * slot, 'l')} / {uniform_sql(key, 2 * slot + 1, 'l')})"
    )


def gaussian_sql(key: str, slot: int = 0) -> str:
    """Return SQL for a standard normal sample, using the Box-Muller transform."""
    u1, u2 = (uniform_sql(key, 2 * slot + offset, "g") for offset in (0, 1))
    return f"(sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2}))"
