"""Parsing and validation of extract lines.

A non-header line is split on every tab. It is malformed when it has fewer
than 14 fields (``short``; a blank line has one field) or when its amount
field does not parse in the chosen mode (``bad_amount``). One malformed line
rejects its whole file: a rejected file contributes no sales at all, and its
malformed lines go to quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.amounts import amount_expr, amount_text
from storeledger.functions.cleaning import clean_key
from storeledger.functions.fields import (
    AMOUNT_FIELD,
    CUSTOMER_FIELD,
    IMPORT_SPLIT_LIMIT,
    MIN_FIELDS,
    STORE_FIELD,
    field,
    field_count,
    split_tabs,
)

REASON_SHORT = "short"
REASON_BAD_AMOUNT = "bad_amount"


def positional_fields(lines: DataFrame, limit: int = -1) -> DataFrame:
    """Add the raw fields the import reads: count, customer, store and amount.

    Fields are unchanged (quotes and spaces kept) and NULL when the line is
    too short for their position. With the default ``limit`` the count is
    the line's true field count; with ``IMPORT_SPLIT_LIMIT`` it is capped at
    15, which still tells whether the line has the 14 fields it needs.
    """
    parts = split_tabs(F.col("line"), limit)
    return lines.withColumns(
        {
            "field_count": field_count(parts),
            "customer_field": field(parts, CUSTOMER_FIELD),
            "store_field": field(parts, STORE_FIELD),
            "amount_field": field(parts, AMOUNT_FIELD),
        }
    )


def malformed_reason(count: Column, amount: Column) -> Column:
    """``short``, ``bad_amount`` or NULL for a well-formed line."""
    return F.when(count < MIN_FIELDS, F.lit(REASON_SHORT)).when(amount.isNull(), F.lit(REASON_BAD_AMOUNT))


def parse_lines(lines: DataFrame, mode: str = "exact") -> DataFrame:
    """Add cleaned keys, the parsed amount and the malformed reason.

    Adds ``field_count, store_number, customer_number, amount_text, amount,
    reason`` to the input columns. Each step reads the previous step's
    column, so no expression is evaluated twice for a row.
    """
    with_fields = positional_fields(lines, IMPORT_SPLIT_LIMIT)
    cleaned = with_fields.withColumns(
        {
            "store_number": clean_key(F.col("store_field")),
            "customer_number": clean_key(F.col("customer_field")),
            "amount_text": amount_text(F.col("amount_field")),
        }
    ).drop("customer_field", "store_field", "amount_field")
    parsed = cleaned.withColumn("amount", amount_expr(F.col("amount_text"), mode))
    return parsed.withColumn("reason", malformed_reason(F.col("field_count"), F.col("amount")))


def file_status(flagged_lines: DataFrame, mode: str = "exact") -> DataFrame:
    """Per-file counts from lines carrying ``is_header``.

    Returns ``extract_file, line_count, header_lines, malformed_lines,
    first_malformed_line_no`` for every file with lines. The grouping is
    partially aggregated on the map side, so one very large file costs one
    row per task before the shuffle.
    """
    parsed = parse_lines(flagged_lines, mode)
    bad = ~F.col("is_header") & F.col("reason").isNotNull()
    return parsed.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("is_header")).alias("header_lines"),
        F.count_if(bad).alias("malformed_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_malformed_line_no"),
    )


def status_label(line_count: Column, malformed: Column) -> Column:
    """``empty``, ``failed`` or ``passed``."""
    return (
        F.when(F.coalesce(line_count, F.lit(0)) == 0, F.lit("empty"))
        .when(malformed > 0, F.lit("failed"))
        .otherwise(F.lit("passed"))
    )


def file_facts(lines: DataFrame, mode: str = "exact") -> DataFrame:
    """Per file, the distinct texts of its line 1 and of its malformed lines.

    Returns ``extract_file, line, first_line_no, malformed`` with one row per
    distinct (file, text) among lines that are malformed or are line 1.
    The row whose ``first_line_no`` is 1 holds the file's line 1; every
    other row's text differs from it, so the file fails exactly when such a
    row has ``malformed > 0`` (copies of line 1 are exempt from validation).

    Only malformed lines and first lines reach the shuffle, and the grouping
    keeps fixed-width buffers, so it stays a hash aggregation with map-side
    partial results.
    """
    parsed = parse_lines(lines, mode)
    bad = F.col("reason").isNotNull()
    marked = parsed.where(bad | (F.col("line_no") == 1)).select("extract_file", "line", "line_no", bad.alias("_bad"))
    return marked.groupBy("extract_file", "line").agg(
        F.min("line_no").alias("first_line_no"), F.count_if(F.col("_bad")).alias("malformed")
    )
