"""Readers for the input tables and for the raw file formats they come from.

``read_table`` reads the Parquet tables of a data folder with their declared
schemas.  The ``scan_*`` functions read the raw delivery formats (JSON lines
for reviews and venues, quoted CSV for hospital reports and the dictionary)
into the same shapes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One record per JSON line, keeping the fields named in ``schema``.

    A malformed line fails the job instead of turning into a row of nulls.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# No field equals this, so only an unquoted empty field reads as null.
_NO_NULL_MARKER = "\u0000"


def _csv_reader(spark: SparkSession, header: bool):
    return (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", _NO_NULL_MARKER)
        .option("mode", "FAILFAST")
    )


def scan_csv_records(
    spark: SparkSession, path: str, columns: Mapping[int, str], header: bool = True
) -> DataFrame:
    """Quoted CSV read as text, keeping the fields at the given positions.

    ``columns`` maps a 0-based field position to its output name.  A doubled
    quote inside a quoted field is an escaped quote.  A quoted empty field
    (``""``) stays an empty string and an unquoted empty field is null; the
    sentinel rules treat both as missing.
    """
    raw = _csv_reader(spark, header).csv(path)
    names = raw.columns
    return raw.select(*[F.col(f"`{names[i]}`").alias(name) for i, name in columns.items()])


def scan_csv_named(spark: SparkSession, path: str) -> DataFrame:
    """Quoted CSV whose columns are named after the header cells.

    Repeated header lines further down the file are kept as data rows; pass
    the result through ``drop_header_rows`` to remove them.
    """
    return _csv_reader(spark, True).csv(path)


def scan_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The first field of every CSV row as ``term``; no line is a header."""
    raw = spark.read.option("header", False).option("escape", '"').csv(path)
    return raw.select(F.col("_c0").alias("term")).where(F.col("term").isNotNull())


def project_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select source fields and rename them: ``{source: target}``."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
