"""Session settings and the shared checkpoint folder.

Jobs that cut lineage write to the folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage that every executor can
reach, so the library only reads the setting; it never invents one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time, and ANSI mode turns silent overflow
# into errors (the cleaning steps use try_cast where a NULL is wanted).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "storeledger",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults; pass ``spark.checkpoint.dir`` there
    when the cluster does not already set it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Raises when none is configured: writing lineage cuts to a machine-local
    folder would lose them together with the executor that wrote them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all "
        "executors before running jobs that checkpoint"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
