"""The printed report line of a median result.

Layout: the total as plain decimal text at its column's scale, a space,
30 hyphens, a space, the store number, 16 plus signs and the branch (the
text ``null`` for a null branch), for example::

    150.00 ------------------------------ 1++++++++++++++++NORTH
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.outputs import write_new

SEPARATOR = " " + "-" * 30 + " "
STORE_BRANCH_JOIN = "+" * 16


def report_lines(medians: DataFrame) -> DataFrame:
    """``extract_file, report_line`` for each median row."""
    line = F.concat(
        F.col("total_amount").cast("string"),
        F.lit(SEPARATOR),
        F.coalesce(F.col("store_number"), F.lit("null")),
        F.lit(STORE_BRANCH_JOIN),
        F.coalesce(F.col("branch"), F.lit("null")),
    )
    return medians.select("extract_file", line.alias("report_line"))


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as text: one line per file, ``<extract_file> TAB <report line>``.

    Lines are sorted by file name across the output files; a single dataset
    keeps the output to a few files however many extract files there are.
    """
    text = F.concat_ws("\t", F.col("extract_file"), F.col("report_line")).alias("value")
    write_new(lines.orderBy("extract_file").select(text), path, "text")


def read_report(spark, path: str) -> DataFrame:
    """Read a written report back as ``extract_file, report_line``."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(F.get(parts, 0).alias("extract_file"), F.get(parts, 1).alias("report_line"))
