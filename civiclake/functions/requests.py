"""Business rules for service requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName

# Substring that identifies a request category as a property violation.
VIOLATION_PHRASE = "PROPERTY VIOLATION"


def is_violation(request_type: ColumnOrName = "request_type") -> Column:
    """Return true for a property violation category (case-insensitive); null for null input."""
    return F.upper(request_type).contains(VIOLATION_PHRASE)
