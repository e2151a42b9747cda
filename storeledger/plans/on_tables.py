"""Every job as a function of ``(spark, folder)`` over the Parquet tables.

``folder`` holds ``extract_lines.parquet``, ``extract_files.parquet`` and
``portfolio.parquet`` (see ``storeledger.sources.tables``). Each function
returns a lazy DataFrame; nothing is collected except bounded control values
(failed-file lists, bucket counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import headers, quantiles, ranking
from storeledger.plans import booking_days, key_repairs
from storeledger.plans import diagnostics as diag
from storeledger.plans import report
from storeledger.plans import snapshots as snap
from storeledger.plans import sales as sp
from storeledger.sources import tables

# Quantiles of the sale amounts: the tails, the quartiles and the median.
AMOUNT_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Order of the global sale ranking: amount, then file and line position.
SALE_ORDER = ["amount", "extract_file", "line_no"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.extract_lines(spark, folder)


def _sales(spark: SparkSession, folder: str, mode: str = "exact") -> DataFrame:
    return sp.import_sales(_lines(spark, folder), mode)


def _mapping(spark: SparkSession, folder: str) -> DataFrame:
    return sp.branch_mapping(tables.portfolio(spark, folder))


def _totals(spark: SparkSession, folder: str, mode: str = "exact") -> DataFrame:
    return sp.store_branch_totals_from_lines(_lines(spark, folder), _mapping(spark, folder), mode)


# -- import -----------------------------------------------------------------


def first_line(spark: SparkSession, folder: str) -> DataFrame:
    return headers.first_lines(_lines(spark, folder))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return headers.drop_header_lines(_lines(spark, folder))


def positional_fields(spark: SparkSession, folder: str) -> DataFrame:
    return diag.positional_field_rows(_lines(spark, folder))


def strip_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return diag.stripped_fields(_lines(spark, folder))


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diag.normalized_keys(_lines(spark, folder))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return diag.parsed_amounts(_lines(spark, folder), "exact")


def parse_amounts_float32(spark: SparkSession, folder: str) -> DataFrame:
    return diag.parsed_amounts(_lines(spark, folder), "float32")


def sales_extract_import(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder, "exact")


def sales_extract_import_float32(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder, "float32")


def extract_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return diag.extract_file_validation(_lines(spark, folder), tables.extract_files(spark, folder))


def malformed_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return diag.malformed_extract_lines(_lines(spark, folder))


# -- join and totals ----------------------------------------------------------


def branch_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return _mapping(spark, folder)


def join_sales_to_branches(spark: SparkSession, folder: str) -> DataFrame:
    return sp.join_sales_to_branches(_sales(spark, folder), _mapping(spark, folder))


def sales_by_store_branch(spark: SparkSession, folder: str) -> DataFrame:
    return sp.sales_by_store_branch(join_sales_to_branches(spark, folder))


def store_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder, "exact")


def store_branch_totals_float32(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder, "float32")


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    return sp.group_count_from_lines(_lines(spark, folder), _mapping(spark, folder))


def sort_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return sp.sort_by_total(_totals(spark, folder))


def ranked_store_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sp.ranked_store_branch_totals(_totals(spark, folder))


def median_store_branch_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sp.median_store_branch_sales(_totals(spark, folder, "exact"))


def median_store_branch_sales_float32(spark: SparkSession, folder: str) -> DataFrame:
    return sp.median_store_branch_sales(_totals(spark, folder, "float32"))


def upper_median_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return sp.upper_median_per_store(_totals(spark, folder))


def median_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return report.report_lines(median_store_branch_sales(spark, folder))


# -- global ranking of sales ------------------------------------------------


def _sale_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).select("extract_file", "line_no", "amount")


def global_row_index(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.with_global_index(_sale_amounts(spark, folder), SALE_ORDER)


def row_at_index(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """The sale at position ``k``; by default the lower quartile, ``n // 4``."""
    return ranking.row_at_index(_sale_amounts(spark, folder), SALE_ORDER, k if k is not None else lambda n: n // 4)


def upper_median_row(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.upper_median_row(_sale_amounts(spark, folder), SALE_ORDER)


def approx_median_sale_amount(spark: SparkSession, folder: str) -> DataFrame:
    return diag.approx_median_sale_amount(_sales(spark, folder))


def exact_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``quantile, position, amount, sales``: exact quantiles of all sale amounts, each with its 0-based position."""
    sales = _sales(spark, folder)
    found = quantiles.exact_quantiles(sales.select((F.col("amount") * 100).alias("cents")), "cents", AMOUNT_QUANTILES)
    rows = spark.createDataFrame(found, "quantile double, position bigint, cents bigint, sales bigint")
    amount = (F.col("cents").cast("decimal(18,0)") / 100).cast("decimal(18,2)")
    return rows.select("quantile", "position", amount.alias("amount"), "sales")


# -- data quality -------------------------------------------------------------


def float32_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return diag.float32_amount_mismatches(_lines(spark, folder))


def float32_amount_drift(spark: SparkSession, folder: str) -> DataFrame:
    return diag.float32_drift_from_lines(_lines(spark, folder), _mapping(spark, folder))


def duplicate_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return diag.duplicate_extract_lines(_lines(spark, folder))


def key_normalization_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return diag.key_normalization_collisions(_lines(spark, folder))


def quoted_tab_lines(spark: SparkSession, folder: str) -> DataFrame:
    return diag.quoted_tab_lines(_lines(spark, folder))


def _customer_sums(spark: SparkSession, folder: str) -> DataFrame:
    return sp.passing_customer_sums(sp.parsed_body(_lines(spark, folder)))


def unmatched_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diag.unmatched_sales_keys(_customer_sums(spark, folder), _mapping(spark, folder))


def idle_portfolio_customers(spark: SparkSession, folder: str) -> DataFrame:
    return diag.idle_portfolio_customers(_customer_sums(spark, folder), tables.portfolio(spark, folder))


def portfolio_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diag.portfolio_duplicate_keys(tables.portfolio(spark, folder))


def branch_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return diag.branch_label_variants(tables.portfolio(spark, folder))



def late_booking_lines(spark: SparkSession, folder: str) -> DataFrame:
    return diag.late_booking_lines(_lines(spark, folder), tables.extract_files(spark, folder))


def latest_period_medians(spark: SparkSession, folder: str) -> DataFrame:
    return sp.latest_period_medians(median_store_branch_sales(spark, folder), tables.extract_files(spark, folder))


def suggested_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return key_repairs.suggested_key_repairs(_customer_sums(spark, folder), tables.portfolio(spark, folder))


# -- booking days ------------------------------------------------------------


def booking_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return booking_days.booking_period_coverage(_lines(spark, folder), tables.extract_files(spark, folder))


def customer_activity_spells(spark: SparkSession, folder: str) -> DataFrame:
    return booking_days.customer_activity_spells(_lines(spark, folder))


# -- snapshots ---------------------------------------------------------------


def extract_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return snap.extract_arrival_lag(tables.extract_files(spark, folder))


def daily_department_sales(spark: SparkSession, folder: str) -> DataFrame:
    return snap.daily_department_sales(_lines(spark, folder))


def snapshot_movements(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.extract_files(spark, folder)
    status = diag.extract_file_validation(_lines(spark, folder), files)
    return snap.snapshot_movements(status, files, _totals(spark, folder))


def snapshot_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    return snap.snapshot_line_changes(_lines(spark, folder), tables.extract_files(spark, folder))


def sales_match_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return snap.sales_match_reconciliation(_lines(spark, folder), _mapping(spark, folder))
