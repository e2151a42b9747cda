"""Key and text cleaning expressions.

Store and customer numbers arrive quoted and zero padded (``"0043"``). The
matching key is the field with every double quote removed and then all
leading zeros removed. Nothing else changes: case, inner and outer spaces
and other characters are kept, so ``0A1`` becomes ``A1`` while ``-007`` and
`` 007`` stay as they are, and an all-zero field becomes the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(value: Column | str) -> Column:
    """Remove every double-quote character, wherever it stands."""
    return F.replace(F.col(value) if isinstance(value, str) else value, F.lit('"'), F.lit(""))


def strip_leading_zeros(value: Column | str) -> Column:
    """Remove all leading ``0`` characters; an all-zero value gives ``''``."""
    return F.regexp_replace(value, r"^0+", "")


def clean_key(value: Column | str) -> Column:
    """The matching key: quotes removed, then leading zeros removed."""
    return strip_leading_zeros(strip_quotes(value))


def trim_outer_space(value: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, form feeds, CRs)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")
