"""Column expressions: field splitting, key cleaning and amount parsing.

Every function here returns a ``Column`` built from Spark built-ins, so the
work stays inside whole-stage code generation.
"""

from storeledger.functions.amounts import (
    AMOUNT_MODES,
    amount_expr,
    amount_text,
    exact_amount,
    float32_amount,
)
from storeledger.functions.cleaning import clean_key, strip_leading_zeros, strip_quotes, trim_outer_space
from storeledger.functions.fields import field, field_count, split_tabs

__all__ = [
    "AMOUNT_MODES",
    "amount_expr",
    "amount_text",
    "clean_key",
    "exact_amount",
    "field",
    "field_count",
    "float32_amount",
    "split_tabs",
    "strip_leading_zeros",
    "strip_quotes",
    "trim_outer_space",
]
