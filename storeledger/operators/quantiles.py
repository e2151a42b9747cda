"""Exact quantiles by counting, without sorting or storing the values.

All values are counted in equal ranges between the least and the greatest. The
range that holds a wanted position is cut up again in the next pass, until ranges
are one value wide. Every pass sends back a bounded number of counts, whatever
the number of values, and several quantiles share each pass.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranges that one range is cut into; three passes find any of 10 ** 12 values.
RANGES = 1 << 14


def _counted(values: DataFrame, spans: list[tuple[int, int]]) -> dict[tuple[int, int], dict[int, int]]:
    """For each span (first and last value), the number of values in each of its ranges."""
    places = [
        F.when(F.col("value").between(low, high), F.struct(F.lit(number).alias("span"), F.expr(f"(value - {low}L) div {_width(low, high)}L").alias("range")))
        for number, (low, high) in enumerate(spans)
    ]
    counts: dict[tuple[int, int], dict[int, int]] = {span: {} for span in spans}
    # A generator keeps the places from being worked out again for the filter.
    placed = values.select(F.inline(F.array(F.coalesce(*places)))).where("span is not null")
    for row in placed.groupBy("span", "range").agg(F.count(F.lit(1)).alias("values")).collect():
        counts[spans[row["span"]]][row["range"]] = row["values"]
    return counts


def _width(low: int, high: int) -> int:
    return -(-(high - low + 1) // RANGES)


def exact_quantiles(values: DataFrame, column: str, quantiles: Sequence[float]) -> list[tuple[float, int, int, int]]:
    """``(quantile, position, value, n)`` for each of ``quantiles`` of a whole-number column.

    The position is the 0-based place ``floor(quantile * n)`` among the ``n``
    values in ascending order, ties included, or the last place for 1; so 0.5
    gives the upper median. Nulls do not count. No values give no rows. The
    values have to lie less than 2 ** 63 apart.
    """
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError("quantiles must lie between 0 and 1")
    values = values.select(F.col(column).cast("bigint").alias("value")).where("value is not null")
    n, low, high = values.agg(F.count("value"), F.min("value"), F.max("value")).first()
    if not n:
        return []
    if high - low >= 1 << 63:
        raise ValueError(f"values from {low} to {high} lie too far apart")
    # For each position the span that holds it and the number of values below that span.
    positions = {q: min(int(Decimal(str(q)) * n), n - 1) for q in quantiles}
    found = {position: (low, high, 0) for position in positions.values()}
    while spans := sorted({(low, high) for low, high, _ in found.values() if low < high}):
        counts = _counted(values, spans)
        for position, (low, high, below) in found.items():
            if low < high:
                ranges = sorted(counts[low, high])
                ends = list(accumulate((counts[low, high][r] for r in ranges), initial=below))
                at = bisect_right(ends, position) - 1
                start = low + ranges[at] * _width(low, high)
                found[position] = (start, min(start + _width(low, high) - 1, high), ends[at])
    return [(q, positions[q], found[positions[q]][0], n) for q in quantiles]
