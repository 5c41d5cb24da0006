"""Where jobs write their tables.

Jobs write results, checkpoints and streaming state under one shared root:
the folder the session names in ``spark.checkpoint.dir``.  On a cluster this
is a shared file system (HDFS, object store), so tables survive the loss of
executors and of the driver host.  Each run takes a fresh sub-folder, so a
job never overwrites or removes data it did not create in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured for checkpoints and job output.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Only a local-mode session without one gets a
    fresh folder on the local disk, which all its threads share; on a
    cluster a missing setting is an error, never a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir to a "
                "location every executor and the driver can reach."
            )
        root = tempfile.mkdtemp(prefix="ratescope-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/ratescope/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a folder that must not exist yet.

    ``errorifexists`` keeps the write from ever replacing someone else's
    data; callers obtain fresh folders from :func:`run_folder`.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads it back.

    Used to cut long lineages at stage boundaries that are also useful
    tables (prepared ratings, neighbour tables): a lost executor then
    recomputes from the written files, not from the raw logs.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy stage at least one partition per core.

    Large inputs already arrive in many file splits, and then this is a
    no-op; a small input stored as a single Parquet row group would
    otherwise run the whole stage in one task.  Meant for filtered scans:
    counting the partitions of a joined or de-duplicated ``df`` would run it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
