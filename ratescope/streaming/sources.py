"""Streaming sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratescope.sources.schemas import TABLES


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name``.

    ``data_dir/name.parquet`` may be a single file (then the folder is
    watched for that file name) or a folder of part files, picked up oldest
    first, ``max_files_per_trigger`` per micro-batch.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
