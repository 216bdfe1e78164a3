"""Running a streaming job over a stored log, part by part in arrival order.

A log's rows are cut into parts at approximate quantiles of their order column. Each part
is written below the stream's input folder by as many tasks as it takes and then
processed as one micro-batch; the job puts a batch's rows in order itself. The query is
started anew for every part, so each replay also goes through restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shoplens.session import new_run_dir
from shoplens.streaming.microbatch import StateTables, run_available

PARTS = 6
#: How far a part's size may be from even, as a share of all rows.
UNEVENNESS = 0.01


def portions(log: DataFrame, order: str, parts: int) -> list[Column]:
    """Conditions that cut ``log`` into parts, in the order of column ``order``."""
    place = F.unix_micros(order) if isinstance(log.schema[order].dataType, TimestampType) else F.col(order)
    wanted = [i / parts for i in range(1, parts)]
    edges = log.agg(F.percentile_approx(place, wanted, int(1 / UNEVENNESS))).first()[0] or []
    edges = sorted(set(edges))
    lower = [F.lit(True), *[place > e for e in edges]]
    upper = [*[place <= e for e in edges], F.lit(True)]
    return [a & b for a, b in zip(lower, upper)]


def feed(log: DataFrame, order: str, root: str, consume: Callable[[DataFrame], None], parts: int = PARTS) -> None:
    """Hand the log to ``consume`` as a stream that has one more part each time."""
    folder = os.path.join(root, "input")
    for i, part in enumerate(portions(log, order, parts)):
        log.where(part).write.parquet(os.path.join(folder, f"part={i:03d}"))
        consume(log.sparkSession.readStream.schema(log.schema).parquet(os.path.join(folder, "part=*")))


def replay(log: DataFrame, order: str, make_job: Callable[[StateTables], object], name: str, parts: int = PARTS):
    """Run a job of ``streaming.jobs`` over the whole log and return it."""
    root = new_run_dir(log.sparkSession, name)
    job = make_job(StateTables(log.sparkSession, os.path.join(root, "tables")))
    feed(log, order, root, lambda stream: run_available(stream, job.process, os.path.join(root, "checkpoint")), parts)
    return job
