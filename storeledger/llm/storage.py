"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storeledger.session import checkpoint_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that nothing uses yet."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The result no longer depends on the executors that computed it, so a lost
    executor costs one task and not the whole chain of steps.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
