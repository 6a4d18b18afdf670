"""Session construction and the shared scratch folder.

Jobs that write intermediate tables (CSV exports, stream checkpoints, stream result tables)
place them under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage (HDFS, object store) so that a lost executor or a restarted
driver finds the files again. Only a local-mode session without the setting gets a private
temporary folder, as in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tessera", **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and any extra settings.

    Keys in ``conf`` use underscores for dots, e.g. ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = dict(DEFAULT_CONF)
    merged.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for checkpoints "
            "and intermediate tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed now and read from the checkpoint folder from now on, so that later steps
    neither repeat its work nor lose it with an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


MB = 1024 * 1024


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings that keep scan splits and shuffle partitions near ``target_partition_bytes``
    for an input of ``input_bytes``.

    Scan splits are capped at the target size. The shuffle starts with enough partitions for
    the whole input to pass through at the target size (the worst case of a shuffle that does
    not shrink the data); adaptive execution then coalesces small partitions and splits
    skewed ones around the same advisory size. At 100 TB and 256 MB this starts about 400,000
    shuffle partitions, which adaptive execution merges for aggregates that shrink the data.

    Stateful streams are not re-planned adaptively: they fix their state partition count from
    ``spark.sql.shuffle.partitions`` when first started, so start them with a count sized to
    their state rather than to a batch input.
    """
    partitions = max(200, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
