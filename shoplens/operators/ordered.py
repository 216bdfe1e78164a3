"""Order-dependent scans that stay parallel when one key holds much of the data.

Arrival-order logic (the previous login of a user, the watermark seen by a
row, the n-th new visitor of an hour) is naturally a window function over one
key or over the whole table. A plain ``Window.partitionBy(key).orderBy(seq)``
puts a hot key, and an unkeyed scan all rows, into a single task. Here the
order column is cut into contiguous blocks first; each ``(key, block)`` is
scanned on its own, and the little state that crosses a block edge (the last
rows of the previous block, a running maximum, a row count) is computed from
a per-block summary whose size is the number of blocks, not the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import col_
from shoplens.operators.windows import floor_div

DEFAULT_ROWS_PER_BLOCK = 1_000_000
# Share of the rows at either end whose values don't stretch the blocks.
TAIL = 0.001
# Blocks lie between these values, so that their widths fit 64 bits.
FARTHEST = 2**61


@dataclass(frozen=True)
class Blocks:
    """Contiguous ranges of an integer order column: ``block = (v - origin) div width``,
    the first and the last block also holding everything beyond them."""

    origin: int
    width: int
    count: int

    def of(self, value: str | Column) -> Column:
        last = min(self.origin + self.count * self.width, 2**63) - 1
        inside = F.greatest(F.least(col_(value), F.lit(last)), F.lit(self.origin))
        return floor_div(inside - F.lit(self.origin), self.width)


def plan_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Blocks:
    """Choose block edges from the column's range and the row count (one small job).

    The range leaves out a few rows at either end, so that one stray value far from
    all others doesn't put all these into one block.

    Any block edges give exact results; they only set how the work is split.
    A job that scans rows derived from a table (parsed, filtered, aggregated)
    can therefore plan its blocks on the table's own order column, which reads
    that one column instead of computing the derived rows twice.
    """
    ends, n = df.agg(F.percentile_approx(order_col, [TAIL, 1 - TAIL], int(10 / TAIL)), F.count(F.lit(1))).first()
    if not ends:
        return Blocks(0, 1, 1)
    lo, hi = (max(-FARTHEST, min(FARTHEST, end)) for end in ends)
    blocks = max(1, math.ceil(n / max(1, rows_per_block)))
    width = max(1, math.ceil((hi - lo + 1) / blocks))
    return Blocks(int(lo), int(width), math.ceil((hi - lo + 1) / width))


def prior_max(df: DataFrame, order_cols: str | Sequence[str], value_col: str, out: str = "prior_max",
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocks: Blocks | None = None,
              keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows earlier in ``order_cols`` order.

    With ``keys``, only rows of the same key count (a NULL key matches nothing earlier).
    NULL for the first row. This is the event-time watermark a row meets when
    the table is replayed in arrival order. The first order column must be an
    integer; blocks are cut on it.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    blocks = blocks or plan_blocks(df, order_cols[0], rows_per_block)
    tagged = df.withColumn("_blk", blocks.of(order_cols[0]))
    per_block = tagged.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = per_block.select(
        *keys, "_blk",
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    within = F.max(value_col).over(
        Window.partitionBy(*keys, "_blk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1))
    scanned = tagged.withColumn("_within", within)
    return (scanned.join(earlier, [*keys, "_blk"], "left")
            .withColumn(out, F.greatest(F.col("_within"), F.col("_before")))
            .drop("_blk", "_within", "_before"))


def prior_sum(df: DataFrame, order_col: str, value_col: str, out: str = "prior_sum",
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocks: Blocks | None = None,
              keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value_col``, whole numbers, over rows of the same key earlier in order (first: 0)."""
    blocks = blocks or plan_blocks(df, order_col, rows_per_block)
    tagged = df.withColumn("_blk", blocks.of(order_col))
    earlier = Window.unboundedPreceding, -1
    per_block = tagged.groupBy(*keys, "_blk").agg(F.sum(value_col).alias("_sum"))
    offsets = per_block.select(
        *keys, "_blk", F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_blk").rowsBetween(*earlier)).alias("_before"))
    within = F.sum(value_col).over(Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(*earlier))
    return (tagged.withColumn("_within", within).join(offsets, [*keys, "_blk"])
            .withColumn(out, F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0)))
            .drop("_blk", "_within", "_before"))


def with_previous(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                  carry_cols: Sequence[str], depth: int = 1, block_col: str | None = None,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, prefix: str = "prev") -> DataFrame:
    """Add the ``carry_cols`` of the previous ``depth`` rows of the same key.

    Rows of a key are ordered by ``order_cols``; ``block_col`` (default: the
    first order column, an integer) must be non-decreasing in that order. New
    columns are ``{prefix}{j}_{c}`` for j = 1..depth, NULL where no such row.

    Each block receives, as extra "carry" rows, the last ``depth`` rows of each
    of the key's ``depth`` previous non-empty blocks; those always contain the
    ``depth`` rows right before the block, so a lag inside the block is exact.
    """
    keys, order_cols, carry_cols = list(keys), list(order_cols), list(carry_cols)
    block_col = block_col or order_cols[0]
    blocks = plan_blocks(df, block_col, rows_per_block)
    fields = list(dict.fromkeys(order_cols + carry_cols))
    rows = df.withColumn("_blk", blocks.of(block_col)).withColumn("_carry", F.lit(False))

    last_rows = (rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(*[F.desc(c) for c in order_cols])))
        .where(F.col("_rn") <= depth)
        .groupBy(*keys, "_blk")
        .agg(F.collect_list(F.struct(*fields)).alias("_last")))
    by_block = Window.partitionBy(*keys).orderBy("_blk")
    targets = F.array(*[F.lead("_blk", j).over(by_block) for j in range(1, depth + 1)])
    carries = (last_rows.select(*keys, "_last", targets.alias("_next"))
               .select(*keys, "_last", F.explode("_next").alias("_blk"))
               .where(F.col("_blk").isNotNull())
               .select(*keys, "_blk", F.explode("_last").alias("_r"))
               .select(*keys, "_blk", *[F.col(f"_r.{c}").alias(c) for c in fields])
               .withColumn("_carry", F.lit(True)))
    others = [c for c in rows.columns if c not in set(keys) | set(fields) | {"_blk", "_carry"}]
    for c in others:
        carries = carries.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    both = rows.unionByName(carries.select(*rows.columns))
    w = Window.partitionBy(*keys, "_blk").orderBy(*order_cols)
    out = both
    for j in range(1, depth + 1):
        for c in carry_cols:
            out = out.withColumn(f"{prefix}{j}_{c}", F.lag(c, j).over(w))
    return out.where(~F.col("_carry")).drop("_blk", "_carry")


def running_index(df: DataFrame, keys: Sequence[str], order_col: str, out: str = "idx",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, blocks: Blocks | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per key in ``order_col`` order (unique within a key).

    Equivalent to ``row_number()`` over the key, but each ``(key, block)`` is
    numbered separately and offset by the rows of the key's earlier blocks.
    ``blocks`` may be planned on a cheaper source of the same order column
    (see ``plan_blocks``).
    """
    keys = list(keys)
    blocks = blocks or plan_blocks(df, order_col, rows_per_block)
    rows = df.withColumn("_blk", blocks.of(order_col))
    sizes = rows.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        *keys, "_blk",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_blk")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    numbered = rows.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col)))
    return (numbered.join(before, [*keys, "_blk"], "inner")
            .withColumn(out, (F.col("_rn") + F.col("_before")).cast("bigint"))
            .drop("_blk", "_rn", "_before"))
