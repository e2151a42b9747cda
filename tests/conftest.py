from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from storeledger.session import build_session

TABLES = ["extract_lines", "extract_files", "portfolio"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="storeledger-tests", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    # Use the configured checkpoint folder; only a session without one gets
    # a fresh scratch folder.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def make_lines(spark, files: dict[str, list[str]]):
    """An extract_lines table from file name -> lines (numbered from 1)."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "extract_file string, line_no bigint, line string")


def make_portfolio(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "store_number string, customer_number string, metro_branch string")


def tab(*fields: str) -> str:
    return "\t".join(fields)


def sale_line(customer: str, store: str, amount: str, rec: str = "x") -> str:
    """A 14-field extract line with the given raw customer, store and amount."""
    return tab(rec, customer, store, *([""] * 10), amount)


HEADER = tab(
    "REC_ID", "CUSTOMER_NO", "STORE_NO", "MTD_DATE", "DESCRIPTION", "DEPT", "INV_TYPE",
    "CURRENCY", "REP", "CHANNEL", "QTY", "UNIT_PRICE", "UNITS", "MTD_AMOUNT",
)


def normalize(value):
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_matches_sql(df, sql: str, folder: str) -> None:
    rel = duck_for(folder).sql(sql)
    assert df.columns == list(rel.columns)
    got, want = bag(df.collect()), bag(rel.fetchall())
    assert got == want, f"only spark: {list((got - want).items())[:3]} only duckdb: {list((want - got).items())[:3]}"
