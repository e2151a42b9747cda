"""The header rule of the extract import.

Each file's line 1 is taken as its header, whether it is a header or data.
That line and every later line exactly equal to it (case, spaces and quotes
count) are dropped; lines of other files are never compared. A file without
a header so loses its first data line and all copies of it, and a header
variant in another case stays.

Input DataFrames have the shape of the ``extract_lines`` table:
``extract_file STRING, line_no BIGINT, line STRING``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.sizing import DEFAULT_MAX_KEYS, collect_if_small, local_broadcast
from storeledger.operators.validation import file_facts


def first_lines(lines: DataFrame) -> DataFrame:
    """One row per file with lines: ``extract_file, first_line`` (its line 1)."""
    return lines.where(F.col("line_no") == 1).select(
        "extract_file", F.col("line").alias("first_line")
    )


# One first line per file: a million files with 200-character headers is
# about 200 MB, within what executors hold as a broadcast.
MAX_HEADER_FILES = 1_000_000
MAX_HEADER_BYTES = 256 * 1024 * 1024


def header_table(lines: DataFrame, max_broadcast_bytes: int = MAX_HEADER_BYTES) -> DataFrame:
    """The per-file first lines, ready to join.

    Collected once and broadcast when they are few enough, so the large
    lines table is never shuffled for the header rule; with more files than
    that, the plain table, which Spark joins by shuffling on the file name
    (adaptive execution splits a file that holds much of the data).
    """
    heads = first_lines(lines)
    small = local_broadcast(heads, max_rows=MAX_HEADER_FILES, max_bytes=max_broadcast_bytes)
    return small if small is not None else heads


def flag_header_lines(
    lines: DataFrame,
    max_broadcast_bytes: int = MAX_HEADER_BYTES,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_header``: true for every line equal to its file's line 1.

    ``heads`` may carry a ``header_table`` already built for these lines. A
    file without a line 1 has no header lines.
    """
    if heads is None:
        heads = header_table(lines, max_broadcast_bytes)
    return (
        lines.join(heads, "extract_file", "left")
        .withColumn("is_header", F.coalesce(F.col("line") == F.col("first_line"), F.lit(False)))
        .drop("first_line")
    )


def drop_header_lines(
    lines: DataFrame,
    max_broadcast_bytes: int = MAX_HEADER_BYTES,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Lines that are not equal to their file's line 1, columns unchanged."""
    return flag_header_lines(lines, max_broadcast_bytes, heads).where(~F.col("is_header")).drop("is_header")


@dataclass(frozen=True)
class ImportPlan:
    """What the import needs to know about each file before reading its rows.

    ``heads`` is the first-line table to join (broadcast when collected).
    ``failed`` holds the rejected files; ``failed_names`` their names when
    they were collected (else None), and ``failed_is_local`` tells whether
    ``failed`` is a collected, size-checked table that may be broadcast.
    """

    heads: DataFrame
    failed: DataFrame
    failed_names: list | None
    failed_is_local: bool

    def _filter(self, lines: DataFrame, keep_failed: bool) -> DataFrame:
        names = self.failed_names
        if names is not None and len(names) <= DEFAULT_MAX_KEYS:
            # A short list becomes an in-set filter that reaches the scan.
            if not names:
                return lines.limit(0) if keep_failed else lines
            listed = F.col("extract_file").isin(names)
            return lines.where(listed if keep_failed else ~listed)
        failed = F.broadcast(self.failed) if self.failed_is_local else self.failed
        return lines.join(failed, "extract_file", "left_semi" if keep_failed else "left_anti")

    def passing(self, lines: DataFrame) -> DataFrame:
        """Lines of files that pass validation."""
        return self._filter(lines, keep_failed=False)

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Lines of rejected files."""
        return self._filter(lines, keep_failed=True)


def plan_import(
    lines: DataFrame,
    mode: str = "exact",
    max_rows: int = MAX_HEADER_FILES,
    max_bytes: int = MAX_HEADER_BYTES,
) -> ImportPlan:
    """Find each file's line 1 and validity in one pass over the lines.

    The per-file facts (``file_facts``: line 1 and the distinct malformed
    texts) come to the driver once, as Arrow batches, when they fit
    ``max_rows`` and ``max_bytes``: line 1 becomes a broadcast table and
    the rejected files a name list. Otherwise they stay distributed and are
    joined instead.
    """
    is_first = F.col("first_line_no") == 1
    rejects = (F.col("malformed") > 0) & ~is_first
    # Only line 1's text is needed on the driver; malformed texts stay behind.
    facts = file_facts(lines, mode).select(
        "extract_file", F.when(is_first, F.col("line")).alias("line"), "first_line_no", "malformed"
    )
    local = collect_if_small(facts, max_rows, max_bytes)
    if local is None:
        return ImportPlan(
            facts.where(is_first).select("extract_file", F.col("line").alias("first_line")),
            facts.where(rejects).select("extract_file").distinct(),
            None,
            False,
        )
    spark = lines.sparkSession
    first = local[local["first_line_no"] == 1]
    heads = spark.createDataFrame(
        first[["extract_file", "line"]].rename(columns={"line": "first_line"}), "extract_file string, first_line string"
    )
    bad = local[(local["malformed"] > 0) & (local["first_line_no"] != 1)]
    names = sorted({str(n) for n in bad["extract_file"]})
    failed = spark.createDataFrame([(n,) for n in names], "extract_file string")
    return ImportPlan(F.broadcast(heads), failed, names, True)
