"""Amount parsing in two modes.

``exact`` (the default) reads the amount text as a decimal: an optional sign,
digits with an optional decimal point and an optional exponent, rounded
half-up to the target scale. Anything else (``12,50``, ``7.25-``, ``N/A``,
``NaN``, ``12.5f``) or a value too large for the type gives NULL.

``float32`` reproduces single-precision arithmetic, for reconciling with
figures computed that way: the text is parsed as a 32-bit float, and the
float, widened to a double, becomes a decimal through the double's shortest
round-trip digits. So ``19.99`` counts as ``19.989999771118164`` and
``1234567.89`` as ``1234567.875``. Java's float
parser accepts a type suffix such as ``12.5f``; NaN and values that overflow
the float give NULL.

Both modes first remove every double quote and trim outer white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.cleaning import strip_quotes, trim_outer_space

AMOUNT_MODES = ("exact", "float32")

# Plain decimal or exponent notation, ASCII digits only.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Amounts that are zero at any scale in use: no digit but 0 in the mantissa, or
# an exponent so small that a line's worth of digits cannot make up for it.
ZERO_TEXT = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?$|[eE]-0*[1-9][0-9]{7,}$"

# Type of a float32-routed amount: 18 places keep every digit of a widened
# float below 2**-60; 38 digits hold magnitudes below 1e20.
FLOAT32_AMOUNT_TYPE = "decimal(38,18)"


def amount_text(raw_field: Column | str) -> Column:
    """The amount text the parsers read: quotes removed, outer space trimmed."""
    return trim_outer_space(strip_quotes(raw_field))


def exact_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal reading of cleaned amount text, NULL when invalid.

    The cast rounds half-up; ``try_cast`` turns overflow (magnitude reaching
    ``10**(precision - scale)``) into NULL. Zeros are recognised by their text,
    since the cast gives up on exponents it cannot represent.
    """
    kind = f"decimal({precision},{scale})"
    value = F.coalesce(text.try_cast(kind), F.when(text.rlike(ZERO_TEXT), F.lit(0).cast(kind)))
    return F.when(text.rlike(DECIMAL_TEXT), value)


def float32_amount(text: Column) -> Column:
    """Float32-routed reading of cleaned amount text, NULL when invalid.

    The string-to-float cast rounds straight to the nearest float; the
    double-to-decimal cast goes through the double's shortest digits. NaN,
    infinities (including text that overflows the float, such as ``1e39``)
    and values too large for the decimal type give NULL in that last cast.
    """
    return text.try_cast("float").cast("double").try_cast(FLOAT32_AMOUNT_TYPE)


def amount_expr(text: Column, mode: str = "exact") -> Column:
    """Parse cleaned amount text in the given mode."""
    if mode == "exact":
        return exact_amount(text)
    if mode == "float32":
        return float32_amount(text)
    raise ValueError(f"unknown amount mode {mode!r}; expected one of {AMOUNT_MODES}")
