"""Sales import, the sale-to-branch join, totals and per-file medians.

Each extract file is one month-to-date snapshot, so every total and median is
computed per file. Row-level results take two passes over the lines:

    per-file facts (line 1, distinct malformed texts; one small aggregate)
    -> passing files' lines -> drop header copies -> parse
    -> sales (file, line, store, customer, amount)

Totals take one parsing pass after the first lines are read:

    lines -> drop header copies -> parse -> sums and malformed counts per
    (file, store, customer) -> drop files with malformed lines (an anti-join
    with one row per failed file) -> x branch mapping (many-to-many, exact key
    strings) -> totals per (file, store, branch) -> rank within file -> row
    at floor(n / 2)

Keys are cleaned on the extract side only, so a portfolio key with leading
zeros or a trailing space never matches. A null branch is a group of its own.
Totals are exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.operators.headers import ImportPlan, drop_header_lines, header_table, plan_import
from storeledger.operators.ranking import rank_within, upper_median_within
from storeledger.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from storeledger.operators.validation import parse_lines

# Result types of a total: the exact sum of DECIMAL(18,2) amounts, and of
# DECIMAL(38,18) float32-routed amounts.
TOTAL_TYPE = {"exact": "decimal(28,2)", "float32": "decimal(38,18)"}

SALES_COLUMNS = ["extract_file", "line_no", "store_number", "customer_number", "amount"]
KEY = ["store_number", "customer_number"]
GROUP = ["extract_file", "store_number", "branch"]


def total_order() -> list[Column]:
    """Order of totals within a file: total, then store, then branch, nulls first."""
    return [
        F.col("total_amount").asc_nulls_first(),
        F.col("store_number").asc_nulls_first(),
        F.col("branch").asc_nulls_first(),
    ]


def parsed_body(lines: DataFrame, mode: str = "exact", heads: DataFrame | None = None) -> DataFrame:
    """Non-header lines with their parsed keys, amount and malformed reason.

    ``heads`` may carry a ``header_table`` already built for these lines.
    """
    return parse_lines(drop_header_lines(lines, heads=heads), mode)


def passing_body(lines: DataFrame, mode: str = "exact", plan: ImportPlan | None = None) -> DataFrame:
    """Parsed non-header lines of passing files, in two passes over the lines.

    The first pass (``plan_import``) finds every file's line 1 and whether
    it fails; the second reads only passing files' lines (the file filter
    reaches the scan), drops header copies and parses them.
    """
    plan = plan or plan_import(lines, mode)
    return parse_lines(drop_header_lines(plan.passing(lines), heads=plan.heads), mode)


def import_sales(lines: DataFrame, mode: str = "exact") -> DataFrame:
    """The typed sales table: one row per non-header line of each passing file.

    ``extract_file, line_no, store_number, customer_number, amount``; the
    amount is DECIMAL(18,2) in ``exact`` mode and DECIMAL(38,18) in
    ``float32`` mode. A file with any malformed line gives no rows.
    """
    return passing_body(lines, mode).select(*SALES_COLUMNS)


def branch_mapping(portfolio: DataFrame) -> DataFrame:
    """The portfolio narrowed to its key and branch, uncleaned, duplicates kept."""
    return portfolio.select("store_number", "customer_number", F.col("metro_branch").alias("branch"))


def join_sales_to_branches(
    sales: DataFrame, mapping: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Each sale once per portfolio row with equal store and customer strings.

    Unmatched sales and portfolio rows vanish; nulls never match. The mapping
    is broadcast when measured small; otherwise Spark shuffles both sides and
    adaptive execution splits a skewed customer's partition.
    """
    joined = sales.join(broadcast_if_small(mapping, max_broadcast_bytes), KEY, "inner")
    return joined.select("extract_file", "line_no", "store_number", "customer_number", "branch", "amount")


def sales_by_store_branch(joined: DataFrame) -> DataFrame:
    """Joined sales re-keyed to (store, branch); duplicates kept."""
    return joined.select("extract_file", "store_number", "branch", "amount")


def totals_from_customer_sums(
    per_customer: DataFrame,
    mapping: DataFrame,
    mode: str = "exact",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Totals per (file, store, branch) from per-customer sums.

    A customer's sum counts once per portfolio row of that customer, exactly
    as the row-level many-to-many join would count each sale.
    """
    sums = per_customer.select("extract_file", *KEY, "amount")
    joined = sums.join(broadcast_if_small(mapping, max_broadcast_bytes), KEY, "inner")
    return joined.groupBy(*GROUP).agg(F.sum("amount").cast(TOTAL_TYPE[mode]).alias("total_amount"))


def customer_sums(sales: DataFrame) -> DataFrame:
    """Per (file, store, customer) amount sum and line count of a sales table."""
    return sales.groupBy("extract_file", *KEY).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("sale_lines")
    )


def store_branch_totals(
    sales: DataFrame,
    mapping: DataFrame,
    mode: str = "exact",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Exact total per (file, store, branch) of an imported sales table.

    Sums per customer first: the pre-aggregation (partial on the map side)
    turns a hot customer's millions of lines into one row per file before
    any shuffle or join.
    """
    return totals_from_customer_sums(customer_sums(sales), mapping, mode, max_broadcast_bytes)


def of_passing_files(per_group: DataFrame) -> DataFrame:
    """Rows of files in which no row counts a malformed line in ``_bad``.

    Failed files are found by one more aggregate, whose partial results are a
    row per file and task, so a file's rows never meet in one task.
    """
    failed = per_group.where(F.col("_bad") > 0).groupBy("extract_file").agg(F.max("_bad").alias("_bad")).select("extract_file")
    return per_group.join(failed, "extract_file", "left_anti").drop("_bad")


def passing_customer_sums(body: DataFrame) -> DataFrame:
    """Per (file, store, customer) amount sums and line counts of passing files.

    The same aggregation that sums amounts counts malformed lines per group,
    and every group of a file with any malformed line is then dropped. No line
    is shuffled, only partial sums.
    """
    per_group = body.groupBy("extract_file", *KEY).agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("sale_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
    )
    return of_passing_files(per_group)


def store_branch_totals_from_lines(
    lines: DataFrame,
    mapping: DataFrame,
    mode: str = "exact",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Totals straight from extract lines: header rule, validation and sums in one scan."""
    per_customer = passing_customer_sums(parsed_body(lines, mode))
    return totals_from_customer_sums(per_customer, mapping, mode, max_broadcast_bytes)


def group_count_from_lines(
    lines: DataFrame, mapping: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Number of totals per passing file, 0 for files without a matched sale, in one scan of the lines.

    Lines are reduced to per-customer malformed counts, joined to the mapping
    with a marker for matched rows, and reduced per file to "any malformed
    line" and the number of distinct matched (store, branch) pairs. Files
    whose lines are all header copies have no parsed lines; they come from
    the first-line table with a count of 0.
    """
    heads = header_table(lines)
    body = parsed_body(lines, "exact", heads=heads)
    per_customer = body.groupBy("extract_file", *KEY).agg(F.count_if(F.col("reason").isNotNull()).alias("_bad"))
    marked = broadcast_if_small(mapping.withColumn("_matched", F.lit(True)), max_broadcast_bytes)
    joined = per_customer.join(marked, KEY, "left")
    pair = F.when(F.col("_matched"), F.struct("store_number", "branch"))
    per_file = joined.groupBy("extract_file").agg(
        F.max("_bad").alias("_bad"), F.count_distinct(pair).alias("group_count")
    )
    files = heads.select("extract_file")
    return (
        files.join(per_file, "extract_file", "left")
        .where(F.coalesce(F.col("_bad"), F.lit(0)) == 0)
        .select("extract_file", F.coalesce("group_count", F.lit(0)).cast("long").alias("group_count"))
    )


def sort_by_total(totals: DataFrame) -> DataFrame:
    """Totals ordered by file, then total, store and branch (binary, nulls first)."""
    return totals.orderBy(F.col("extract_file").asc_nulls_first(), *total_order()).select(
        "extract_file", "total_amount", "store_number", "branch"
    )


def ranked_store_branch_totals(totals: DataFrame) -> DataFrame:
    """Totals with their 0-based rank in the file, the file's count and the median flag.

    A file's totals number at most its distinct (store, branch) pairs, so the
    per-file window fits one task whatever the file's line count.
    """
    ranked = rank_within(totals, ["extract_file"], total_order())
    return ranked.select(
        "extract_file",
        "store_number",
        "branch",
        "total_amount",
        "idx",
        "n",
        (F.col("idx") == F.floor(F.col("n") / 2)).alias("is_median"),
    )


def median_store_branch_sales(totals: DataFrame) -> DataFrame:
    """Per file, the (store, branch) whose total sits at position floor(n / 2)."""
    return upper_median_within(totals, ["extract_file"], total_order()).select(
        "extract_file", "total_amount", "store_number", "branch"
    )


def upper_median_per_store(totals: DataFrame) -> DataFrame:
    """Per file and store, the branch at position floor(k / 2) of its k totals."""
    order = [F.col("total_amount").asc_nulls_first(), F.col("branch").asc_nulls_first()]
    ranked = rank_within(totals, ["extract_file", "store_number"], order, "_idx", "branch_count")
    return ranked.where(F.col("_idx") == F.floor(F.col("branch_count") / 2)).select(
        "extract_file", "store_number", "branch", "total_amount", "branch_count"
    )


def latest_period_medians(
    medians: DataFrame, files: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Per period start, the median row of its most complete snapshot.

    Month-to-date files of one period are snapshots, not additions: among
    the files with a median row, the one with the latest period end (then
    the latest creation time, then the greatest name) stands for the period.
    """
    periods = broadcast_if_small(
        files.select("extract_file", "period_start", "period_end", "created_at"), max_broadcast_bytes
    )
    dated = medians.join(periods, "extract_file")
    order = F.struct("period_end", "created_at", "extract_file")
    row = F.struct("period_end", "extract_file", "total_amount", "store_number", "branch")
    latest = dated.groupBy("period_start").agg(F.max_by(row, order).alias("row"))
    return latest.select("period_start", "row.*")
