"""Micro-batch processing with exact arrival-order event time.

Spark's own watermark advances once per micro-batch, so whether a late row is
counted depends on how the input happened to be batched. The jobs here define
lateness per row instead: a row is judged against ``M``, the largest event
time among all rows that arrived before it. Inside ``foreachBatch`` that is the
running maximum of the batch in arrival order (``operators.ordered.prior_max``)
combined with the maximum carried from earlier batches.

State that must outlive a batch is kept in Parquet below a shared folder. What stays
small because event time closes it (the carried maximum, open window counts, open
orders) is one snapshot per batch id: batch ``n`` reads snapshot ``n - 1`` and writes
snapshot ``n``. What grows with the input (per-key counters, last logins, rankings,
finished orders) is ``KeyedState``: a batch writes what it changed and reads the parts
that hold its own keys.
Results are written per batch id too. Spark re-runs a batch with the same id
and the same input after a failure or restart, and the rewrite replaces the
earlier attempt, so the source offsets in the query's checkpoint and these
tables stay consistent: nothing is lost or counted twice. Reading the previous
snapshot from files also cuts the lineage at every batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shoplens.operators.ordered import prior_max

# The last snapshot is the next batch's input, the one before it that of a repeated batch.
KEPT_SNAPSHOTS = 3
# Keyed state is in so many parts by a hash of its key, and every so many batches what they wrote is merged.
BUCKETS, MERGED_EVERY = 16, 12

CLOCK_SCHEMA = StructType([StructField("m", LongType())])


class StateTables:
    """Per-batch state snapshots and outputs of one streaming job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: set[tuple[str, int]] = set()

    def _state_path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, "state", name, f"batch_id={batch_id}")

    def _out_path(self, name: str) -> str:
        return os.path.join(self.root, "out", name)

    def previous(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """Snapshot written by the batch before ``batch_id`` (empty for the first).

        A missing snapshot raises: going on with empty state would lose counts unseen.
        """
        if batch_id > 0:
            return self.spark.read.schema(schema).parquet(self._state_path(name, batch_id - 1))
        return self.spark.createDataFrame([], schema)

    def save(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the snapshot of ``batch_id`` and return it as read back from storage."""
        path = self._state_path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        self._written.add((name, batch_id))
        self._forget(name, batch_id - KEPT_SNAPSHOTS)
        return self.spark.read.schema(df.schema).parquet(path)

    def _forget(self, name: str, batch_id: int) -> None:
        """Remove a snapshot that this object wrote and no batch reads any more."""
        if (name, batch_id) in self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._state_path(name, batch_id))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove((name, batch_id))

    def emit(self, name: str, batch_id: int, df: DataFrame, parts: str | None = None) -> None:
        """Write this batch's rows of output ``name`` (replacing an earlier attempt).

        With ``parts``, a column of few values, each value's rows get a folder of their own, so that later
        batches read only those that they need.
        """
        writer = df.write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(parts)
        writer.parquet(os.path.join(self._out_path(name), f"batch_id={batch_id}"))

    def output(self, name: str, schema: StructType) -> DataFrame:
        """All rows emitted to ``name`` so far, with their ``batch_id``."""
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        try:
            return self.spark.read.schema(full).parquet(self._out_path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def earlier(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """Rows that batches before ``batch_id`` emitted to ``name``, with their ``batch_id``.

        State kept this way is only ever added to: a batch writes what it changed. A
        repeated batch doesn't see what its first attempt wrote.
        """
        return self.output(name, schema).where(F.col("batch_id") < batch_id)

    @staticmethod
    def newest(rows: DataFrame, part: str) -> DataFrame:
        """Of rows with their ``batch_id``, those that the last batch to write a value of ``part`` wrote.

        A table kept this way is corrected by writing the parts that a batch touches; all others stay
        as they are. Which batch is the last is read from folder names.
        """
        last = rows.groupBy(part).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, [part, "batch_id"], "left_semi").drop("batch_id")

    def last_batch(self, name: str) -> int | None:
        """Largest batch id with a snapshot of ``name`` (empty snapshots included)."""
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "state", name))
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return None
        ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(base)
               if st.isDirectory() and st.getPath().getName().startswith("batch_id=")]
        return max(ids, default=None)

    def latest(self, name: str, schema: StructType) -> DataFrame:
        """The most recent snapshot of ``name`` (empty if none)."""
        last = self.last_batch(name)
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._state_path(name, last))


class KeyedState:
    """Rows per key that outlive event time: of every key, those that the last batch to change it wrote.

    A batch writes its changes, split by a hash of the key. Now and then all changes since the last
    merge become one table with that one, so a batch reads a bounded number of folders, and in them only the
    parts of its keys, however long the stream has run. Which folders these are follows from
    the batch id; a repeated batch reads the same ones and writes its own anew.
    """

    def __init__(self, tables: StateTables, name: str, keys: list[str], schema: StructType,
                 buckets: int = BUCKETS, merged_every: int = MERGED_EVERY):
        self.tables, self.name, self.keys = tables, name, keys
        self.schema, self.buckets, self.merged_every = schema, buckets, merged_every
        self.stored = StructType([*schema.fields, StructField("_bucket", IntegerType())])

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _changes(self, batch_id: int) -> DataFrame | None:
        """What is needed of the batches before ``batch_id``: the last merged table and the changes since."""
        merged = (batch_id - 1) // self.merged_every * self.merged_every
        found = None
        for name, ids in ((f"{self.name}_merged", [merged] if merged > 0 else []),
                          (self.name, range(merged + 1 if merged > 0 else 0, batch_id))):
            if ids:
                root = self.tables._out_path(name)
                schema = StructType([*self.stored.fields, StructField("batch_id", LongType())])
                rows = self.tables.spark.read.schema(schema).option("basePath", root).parquet(
                    *[os.path.join(root, f"batch_id={i}") for i in ids])
                found = rows if found is None else found.unionByName(rows)
        return found

    def _newest(self, changes: DataFrame) -> DataFrame:
        last = F.max("batch_id").over(Window.partitionBy(*self.keys))
        return changes.withColumn("_last", last).where("batch_id = _last").select(*self.schema.names)

    def before(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """The state of the keys in ``rows`` as the batches before ``batch_id`` left it."""
        changes = self._changes(batch_id)
        if changes is None:
            return self.tables.spark.createDataFrame([], self.schema)
        wanted = rows.select(*self.keys).distinct()
        parts = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
        return self._newest(changes.where(F.col("_bucket").isin(parts)).join(wanted, self.keys, "left_semi"))

    def put(self, batch_id: int, rows: DataFrame) -> None:
        """Store the new state of the keys that batch ``batch_id`` changed."""
        self.tables.emit(self.name, batch_id, self._split(rows), parts="_bucket")
        if batch_id and batch_id % self.merged_every == 0:
            self.tables.emit(f"{self.name}_merged", batch_id, self._split(self.after(batch_id)), parts="_bucket")

    def _split(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).withColumn("_bucket", self._bucket()).repartition("_bucket")

    def after(self, batch_id: int) -> DataFrame:
        """The state of all keys after batch ``batch_id``."""
        changes = self.tables.output(self.name, self.stored).where(F.col("batch_id") == batch_id)
        earlier = self._changes(batch_id)
        return self._newest(changes if earlier is None else earlier.unionByName(changes))


def carried_clock(tables: StateTables, name: str, batch_id: int) -> int | None:
    """Largest event time seen before this batch (one number)."""
    row = tables.previous(name, batch_id, CLOCK_SCHEMA).agg(F.max("m")).first()
    return None if row is None else row[0]


def with_arrival_watermark(batch: DataFrame, order_cols: str | list[str], t_col: str,
                           carried: int | None, out: str = "m") -> DataFrame:
    """Add ``out``: the largest ``t_col`` among rows that arrived before, across batches."""
    seen = prior_max(batch, order_cols, t_col, out="_in_batch")
    before = F.lit(carried).cast("long") if carried is not None else F.lit(None).cast("long")
    return seen.withColumn(out, F.greatest(F.col("_in_batch"), before)).drop("_in_batch")


def save_clock(tables: StateTables, name: str, batch_id: int, batch: DataFrame, t_col: str,
               carried: int | None) -> int | None:
    """Store and return the largest event time seen up to and including this batch."""
    row = batch.agg(F.max(t_col)).first()
    now = max([v for v in (carried, None if row is None else row[0]) if v is not None], default=None)
    tables.save(name, batch_id, tables.spark.createDataFrame([(now,)], CLOCK_SCHEMA))
    return now


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything the source has now, in micro-batches, and wait for it to finish.

    ``checkpoint`` holds the source offsets; starting again with the same
    folder resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
