"""The tables that a job writes.

A job that sorts its rows into kinds (good and bad lines, orders paid and timed out,
counts and warnings) tags each row with its output's name and writes all of them
at once; each output is then a table of its own. Tables are read back with the schema
they were written with, so one without rows is an empty table and a label such as 007
stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a Parquet table and return it as stored."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_labelled(rows: DataFrame, label: str, path: str) -> DataFrame:
    """Write ``rows`` below ``path``, one Parquet table per value of the text column ``label``.

    Returns all of them together, as stored.
    """
    rows.write.partitionBy(label).parquet(path)
    return read_labelled(rows.sparkSession, path, rows.schema)


def read_labelled(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All outputs that ``write_labelled`` wrote with ``schema``, label included."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def output(stored: DataFrame, label: str, value: str) -> DataFrame:
    """The rows under one label, without the label column: only their files are read."""
    return stored.where(F.col(label) == value).drop(label)
