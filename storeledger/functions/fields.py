"""Positional fields of a tab-separated extract line.

The extract has no CSV quoting rules: every tab separates fields, even one
inside double quotes, and empty fields are kept (a blank line is one empty
field). Spark's CSV reader protects quoted tabs and skips blank lines, so the
line is split with ``split`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0-based positions of the fields the import reads.
CUSTOMER_FIELD = 1
STORE_FIELD = 2
AMOUNT_FIELD = 13
# A line needs at least this many fields to carry an amount.
MIN_FIELDS = AMOUNT_FIELD + 1


# Splitting into at most this many parts yields fields 0 to 13 and leaves the
# rest of the line (long trailing notes) unsplit in the last part.
IMPORT_SPLIT_LIMIT = MIN_FIELDS + 1


def split_tabs(line: Column | str, limit: int = -1) -> Column:
    """Split on every tab, keeping empty fields (limit -1 keeps trailing ones).

    With a positive ``limit`` the last part holds the unsplit remainder.
    """
    return F.split(line, "\t", limit)


def field(parts: Column, index: int) -> Column:
    """0-based field ``index`` of a split line, NULL when the line is shorter."""
    return F.get(parts, index)


def field_count(parts: Column) -> Column:
    """Number of fields of a split line, as INT."""
    return F.size(parts)
