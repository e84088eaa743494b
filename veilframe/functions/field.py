"""Arithmetic modulo a prime on ``bigint`` columns.

The prime is at most 2^31 - 1 and operands are already reduced, so no product overflows 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.functions.literals import as_column

MAX_PRIME = 2**31 - 1


def to_field_element(value: str | Column, prime: int) -> Column:
    """Reduce an integer, which may be negative, to the range ``[0, prime)``."""
    return F.pmod(as_column(value).cast("bigint"), F.lit(prime))


def _operand(value: str | Column | int, prime: int) -> Column:
    return F.lit(value % prime) if isinstance(value, int) else as_column(value)


def add(left: str | Column, right: str | Column | int, prime: int) -> Column:
    """Add two secret shares, or a share and a public constant. The result is a share of the sum."""
    return (as_column(left) + _operand(right, prime)) % prime


def multiply(left: str | Column, right: str | Column | int, prime: int) -> Column:
    """Multiply a secret share by a public constant or another share. The latter doubles the polynomial degree."""
    return (as_column(left) * _operand(right, prime)) % prime


def total(value: str | Column, prime: int) -> Column:
    """Aggregate function: sum the field elements in a group modulo ``prime``.

    The high and low 16 bits are summed separately, which supports 2^47 rows without overflow or decimal arithmetic.
    """
    value = as_column(value)
    high_sum = F.sum(F.shiftright(value, 16))
    low_sum = F.sum(value.bitwiseAND(0xFFFF))
    return (F.shiftleft(high_sum % prime, 16) + low_sum % prime) % prime
