"""Shared pieces of the named jobs: reading the shop tables and SQL fragments.

Every job takes a ``SparkSession`` and the folder holding the shop's Parquet
tables and returns a lazy DataFrame. Jobs pin the session time zone to UTC:
window ends, days and printed times are all defined in UTC.

The ``*_SQL`` constants in the job modules state what a job returns as a
DuckDB query over the same tables (registered as views under their table
names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shoplens.session import new_run_dir
from shoplens.sources import tables
from shoplens.sources.outputs import write_labelled


def prepare(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.load(prepare(spark), tables_dir, name)


def store_outputs(rows: DataFrame, label: Column, name: str, path: str | None = None) -> DataFrame:
    """``rows`` as stored, each in the output that ``label`` names; that is column ``output``.

    Jobs with several outputs take the folder to write these to. Without one it is a new folder, named
    after the job, below the cluster's shared folder.
    """
    return write_labelled(rows.withColumn("output", label), "output", path or new_run_dir(rows.sparkSession, name))


# DuckDB fragments. A timestamp from epoch seconds or milliseconds:
def sql_ts(seconds_expr: str) -> str:
    return f"make_timestamp(({seconds_expr})::BIGINT * 1000000)"


def sql_ts_ms(ms_expr: str) -> str:
    return f"make_timestamp(({ms_expr})::BIGINT * 1000)"


# A strict decimal integer field: optional '-', digits, in range for the type.
def sql_strict(field: str, sql_type: str = "BIGINT") -> str:
    return (f"CASE WHEN regexp_full_match({field}, '-?[0-9]+') "
            f"THEN TRY_CAST({field} AS {sql_type}) END")
