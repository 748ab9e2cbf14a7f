"""Blank checks and string normalisation.

Throughout the library, *blank* means null, empty or only spaces. Only U+0020 counts as a space;
tabs and no-break spaces are treated as ordinary characters.
"""

from __future__ import annotations

import operator
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column


def is_not_blank(*columns: ColumnOrName) -> Column:
    """Return true if all columns are non-blank. Never null."""
    conditions = [
        as_column(column).isNotNull() & (F.trim(column) != "") for column in columns
    ]
    return reduce(operator.and_, conditions)


def is_blank(column: ColumnOrName) -> Column:
    """Return true if the value is null, empty or only spaces. Never null."""
    return ~is_not_blank(column)


def trimmed_or_null(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces; return null if the result is empty."""
    return F.nullif(F.trim(column), F.lit(""))


def upper_trimmed(column: ColumnOrName) -> Column:
    """Trim and uppercase a string. Used to normalise city names for comparison."""
    return F.upper(F.trim(column))


def tidied(column: ColumnOrName) -> Column:
    """Collapse repeated spaces, then apply :func:`upper_trimmed`. Used to normalise addresses."""
    text = as_column(column)
    # Repeated spaces are rare, and checking for them is much cheaper than a regex replacement.
    collapsed = F.when(
        text.contains("  "), F.regexp_replace(text, " {2,}", " ")
    ).otherwise(text)
    return upper_trimmed(collapsed)


def normalize_whitespace(column: ColumnOrName) -> Column:
    """Collapse consecutive whitespace of any kind to a single space, and trim the result."""
    return F.trim(F.regexp_replace(column, r"[\s\p{Z}]+", " "))


def strip_accents(column: ColumnOrName) -> Column:
    """Replace accented Latin letters with their base letters."""
    letters = map(chr, range(ord("À"), ord("ž") + 1))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return F.translate(column, "".join(base_letters), "".join(base_letters.values()))
