"""Lenient parsing of feed strings into numbers and timestamps. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.times import EPOCH, timestamp_ntz_literal

# Spark's casts also accept "1d", "0x1p3" or a bare year and month, so validate the format first.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d++)?)?"
_ISO_OFFSET = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_TIMESTAMP = rf"\A *+({_ISO_DATE})(?:({_ISO_TIME})(?:{_ISO_OFFSET})?)? *+\z"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def is_number(text: Column) -> Column:
    """Return true for a decimal number with an optional sign, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_NUMBER)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double. Thousands separators and currency signs yield null."""
    return F.when(is_number(text), text.try_cast("double"))


def from_epoch_milliseconds(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``; return null outside years 1 to 9999."""
    return F.when(
        milliseconds.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        F.timestamp_add(
            "MILLISECOND",
            F.rint(milliseconds).cast("long"),
            timestamp_ntz_literal(EPOCH),
        ),
    )


def to_time(text: Column) -> Column:
    """Parse epoch milliseconds, an ISO date or an ISO datetime as ``timestamp_ntz``.

    Any number is treated as epoch milliseconds, so "20240310" falls on 1970-01-01. An ISO datetime
    keeps its wall-clock time: the UTC offset is dropped, not applied.
    """
    without_offset = F.regexp_replace(text, _ISO_TIMESTAMP, "$1$2")
    return F.when(
        is_number(text), from_epoch_milliseconds(text.try_cast("double"))
    ).when(text.rlike(_ISO_TIMESTAMP), without_offset.try_cast("timestamp_ntz"))
