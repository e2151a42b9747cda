"""storeledger: month-to-date sales analytics on Spark.

Imports tab-separated sales extracts and a customer-to-branch portfolio,
cleans keys and amounts, joins each sale to its customer's branch, totals
sales per file, store and branch in exact decimal arithmetic, and finds the
store and branch holding the upper-median total with exact, distributed
ranking.

Layout:

- ``functions``: column expressions (field splitting, key cleaning, amounts).
- ``sources``: readers for extract text folders, JDBC tables and Parquet tables.
- ``operators``: reusable DataFrame steps (headers, validation, joins, ranking).
- ``plans``: the analytical jobs built from those steps, each runnable over a
  folder of tables, plus DuckDB reference SQL used by the tests.
- ``streaming``: Structured Streaming ingest of extract files as they land.
"""

from storeledger.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
