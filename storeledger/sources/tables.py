"""Parquet tables kept one per name under a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_LINES = "extract_lines"
EXTRACT_FILES = "extract_files"
PORTFOLIO = "portfolio"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``extract_file, line_no, line``: one row per physical line of each file."""
    return read_table(spark, folder, EXTRACT_LINES).select("extract_file", "line_no", "line")


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file that landed: name, period and arrival times."""
    return read_table(spark, folder, EXTRACT_FILES)


def portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """``store_number, customer_number, metro_branch`` as held in the database."""
    return read_table(spark, folder, PORTFOLIO).select("store_number", "customer_number", "metro_branch")
