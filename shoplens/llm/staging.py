"""Intermediate tables in the cluster's shared folder.

Multi-step operators write what a later step reads more than once, instead of
computing it again or holding it in executor memory. The files survive the loss
of any executor, and reading them back cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside give back their shuffle files as soon as they have ended."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


class Staging:
    """The intermediate tables of one run of one operator."""

    def __init__(self, spark: SparkSession, operator: str):
        self.spark = spark
        self.root = new_run_dir(spark, operator)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str, by: str | None = None, **options: str | int) -> DataFrame:
        """Compute ``df`` once, write it, and return it as read from the files.

        With ``by``, each value of that column gets a folder of its own. ``options`` go to the writer.
        """
        writer = df.write.options(compression="zstd", **options)
        with shuffles_freed(self.spark):
            (writer.partitionBy(by) if by else writer).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later step reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(conf).delete(path, True)
