"""Readers: Parquet tables, folders of extract text files and JDBC tables."""
from storeledger.sources.tables import read_table

__all__ = [ "read_table"]
