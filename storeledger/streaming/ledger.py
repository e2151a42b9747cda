"""One current sales table, kept up to date as month-to-date files land.

The files of a period are snapshots that replace each other. The ledger holds,
for every period, the sales of its most complete valid snapshot, so periods can
be added up.

Files are taken in by the extract stream, which writes every batch's sales once.
The ledger itself is a list of one snapshot per period. Each batch compares its
passing files with the list before and writes a new version of it, whole. Readers
take the newest version that is complete, so a period's sales change all at once
or not at all, and nothing is ever replaced or deleted. A batch that is run again
after a failure finds its version written, or writes the same one.

Run it with ``spark-submit`` or ``python -m storeledger.streaming.ledger --help``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeledger.plans.sales import SALES_COLUMNS
from storeledger.sources.outputs import committed_path, latest_batch, write_once
from storeledger.streaming.ingest import StreamOutputs, process_batch, start_extract_stream

SNAPSHOTS = "snapshots"
SNAPSHOT_SCHEMA = "period_start date, period_end date, created_at timestamp, extract_file string, batch_id bigint"
LEDGER_COLUMNS = ["period_start", *SALES_COLUMNS]
LEDGER_SCHEMA = "period_start date, extract_file string, line_no bigint, store_number string, customer_number string, amount decimal(18,2)"


def newer_snapshots(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """Of two lists of snapshots, the most complete one of each period.

    That is the one with the latest period end, then the latest creation time,
    then the greatest name; a null comes before every date. Snapshots without a
    period start take no part.
    """
    both = current.unionByName(arrived).where("period_start is not null")
    rank = F.struct("period_end", "created_at", "extract_file")
    best = both.groupBy("period_start").agg(F.max_by(F.struct("period_end", "created_at", "extract_file", "batch_id"), rank).alias("best"))
    return best.select("period_start", "best.*")


def current_snapshots(spark: SparkSession, output_root: str, before: int | None = None) -> DataFrame:
    """The newest complete list of current snapshots, or the newest of the batches ``before`` one."""
    path = StreamOutputs(output_root).part(SNAPSHOTS)
    batch_id = latest_batch(spark, path, before)
    if batch_id is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(committed_path(spark, StreamOutputs(output_root).batch(SNAPSHOTS, batch_id)))


def publish_snapshots(spark: SparkSession, batch_id: int, outputs: StreamOutputs, files: DataFrame) -> None:
    """Write the list of current snapshots as it is after a batch whose files have been taken in."""
    status = spark.read.parquet(committed_path(spark, outputs.batch("status", batch_id)))
    passed = status.where(F.col("status") == "passed").select("extract_file")
    arrived = files.join(passed, "extract_file", "left_semi").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    arrived = arrived.select("period_start", "period_end", "created_at", "extract_file", "batch_id")
    snapshots = newer_snapshots(current_snapshots(spark, outputs.root, before=batch_id), arrived)
    # One row per period.
    write_once(snapshots.coalesce(1), outputs.batch(SNAPSHOTS, batch_id))


def start_ledger_stream(
    spark: SparkSession,
    watch_folder: str,
    output_root: str,
    checkpoint_location: str,
    read_files: Callable[[SparkSession], DataFrame],
    **trigger: object,
) -> StreamingQuery:
    """Watch ``watch_folder`` and keep the ledger under ``output_root`` current.

    ``read_files`` gives the table of files with their ``period_start``,
    ``period_end`` and ``created_at``; it is read anew for every batch and has to
    list a file by the time it lands. Failed files go to the quarantine with
    their reasons. ``trigger`` takes the trigger options of
    ``start_extract_stream``.
    """

    def process(batch: DataFrame, batch_id: int, outputs: StreamOutputs) -> None:
        process_batch(batch, batch_id, outputs)
        publish_snapshots(batch.sparkSession, batch_id, outputs, read_files(batch.sparkSession))

    return start_extract_stream(spark, watch_folder, output_root, checkpoint_location, process=process, **trigger)


def current_sales(spark: SparkSession, output_root: str) -> DataFrame:
    """The sales of each period's current snapshot: ``period_start`` and the columns of imported sales.

    Only batches that hold a current snapshot are read. A snapshot without data
    lines leaves its period without rows.
    """
    # The calendar bounds the number of periods.
    snapshots = current_snapshots(spark, output_root).select("period_start", "extract_file", "batch_id").collect()
    if not snapshots:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    outputs = StreamOutputs(output_root)
    paths = [committed_path(spark, outputs.batch("sales", batch_id)) for batch_id in sorted({s.batch_id for s in snapshots})]
    periods = spark.createDataFrame([(s.period_start, s.extract_file) for s in snapshots], "period_start date, extract_file string")
    sales = spark.read.parquet(*paths).where(F.col("extract_file").isin([s.extract_file for s in snapshots]))
    return sales.join(F.broadcast(periods), "extract_file").select(*LEDGER_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Keep one current sales table as month-to-date extract files land.")
    parser.add_argument("--watch", required=True, help="folder in which extract files land")
    parser.add_argument("--files", required=True, help="Parquet table of files with their periods and creation times")
    parser.add_argument("--output", required=True, help="folder of the ledger (shared storage)")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the stream's progress")
    parser.add_argument("--every", default=None, help="time between batches, such as '5 minutes'; by default what has landed is taken in and the job ends")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("storeledger-ledger").getOrCreate()
    query = start_ledger_stream(
        spark, args.watch, args.output, args.checkpoint, lambda s: s.read.parquet(args.files),
        available_now=args.every is None, processing_time=args.every,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
