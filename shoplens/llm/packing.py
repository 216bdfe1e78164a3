"""Packing token sequences into training sequences of one fixed length.

Documents are encoded and only those longer than a sequence are cut. Where the
pieces go is decided by sum-of-squares packing: with N(g) open sequences that
have g free places, a piece goes where the sum of all N(g) squared becomes
smallest. That keeps the free places of open sequences varied, so that pieces
of any length soon find a sequence that they fill.

Only lengths matter for this, and pieces are packed in large independent groups
of rows, one Spark task each; a group leaves a few sequences part-filled, which is
little against the thousands that it fills.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.staging import Staging
from shoplens.llm.tokens import encoder
from shoplens.llm.words import slices

#: Pieces packed together.
GROUP_PIECES = 65_536

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit). A null or empty text is the end id
    alone. Columns other than doc_id and text are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = encode(text) + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at:at + 4 * capacity]
                        rows.append((doc, k, at // 4, len(piece) // 4, piece))
                columns = list(zip(*rows))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECE_SCHEMA)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece, longest pieces first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by free places; full ones don't count
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # A piece moves a sequence from free places g to g - size: the sum of squares
        # changes by 2 * (N(g - size) - N(g) + 1), or by 1 - 2 * N(g) if that fills it.
        change = 2 * (count[:capacity + 1 - size] - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if count[best + size]:
            free = best + size
            seq = open_at[free].pop()
            count[free] -= 1
        else:
            free, seq = capacity, used
            used += 1
        sequence[i], offset[i] = seq, capacity - free
        if free > size:
            open_at[free - size].append(seq)
            count[free - size] += 1
    return sequence, offset


def groups_for(pieces: int) -> int:
    """Into how many groups so many pieces go."""
    return max(1, -(-pieces // GROUP_PIECES))


def pack(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Each sequence holds its pieces without gaps from offset 0. Sequence ids are
    unique but not consecutive. Other columns are carried along; rows are spread
    over ``groups`` by a hash of all columns, so a retried task packs the same rows.
    """
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        table = table.take(pc.sort_indices(table, [(c, "ascending") for c in table.column_names]))
        sequence, offset = place(table["length"].to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    return pieces.repartition(groups, *pieces.columns).mapInArrow(fill, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Training sequences of ``docs``: the columns of ``cut_pieces``, sequence_id and offset.

    Pieces are placed by their lengths alone and then joined with their ids, so a
    packing task holds no ids.
    """
    staging = Staging(docs.sparkSession, "packing")
    pieces = staging.keep(cut_pieces(docs, tokenizer_file, capacity, end_id).withColumn(
        "row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("row", "length"), capacity, groups_for(pieces.count()))
    return pieces.join(places.drop("length"), "row").drop("row")
