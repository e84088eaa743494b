"""Strict parsing of numbers from strings.

A plain cast also accepts padding, ``NaN``, ``1d`` and hexadecimal floats, which indicate malformed input data.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse ``text`` as an ``int``, ``bigint`` or finite ``double``. Return null if it is malformed or out of range."""
    if data_type != "double":
        return F.when(matches(text, INTEGER_PATTERN), text.try_cast(data_type))
    value = text.try_cast("double")
    return F.when(matches(text, NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def to_single_line(text: Column) -> Column:
    """Replace each tab, carriage return and line feed with a space."""
    return F.translate(text, "\t\r\n", "   ")
