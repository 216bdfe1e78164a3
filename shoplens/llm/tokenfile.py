"""Token ids in binary files that readers open at any document.

A file is a run of independent zstandard frames, each of the same number of ids
(little-endian unsigned 32-bit; the last frame may hold fewer), followed by

* a skippable frame with the document index, an Arrow stream of doc_id and n_tokens;
* the seek table of the public seekable zstandard format: compressed size, plain
  size and checksum (low 32 bits of XXH64) of every frame, and a footer.

``zstd -d`` still decompresses such a file as a whole. A reader fetches the end
of the file and then only the frames that hold the documents it wants; a
document may span several frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import Staging
from shoplens.llm.tokens import encoder
from shoplens.llm.words import slices

#: Ids in a frame: 256 KiB before compression.
FRAME_IDS = 65_536

_INDEX_MAGIC, _TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = struct.Struct("<II"), struct.Struct("<III"), struct.Struct("<IBI")
_WITH_CHECKSUMS = 0x80


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes the ids of documents, in the order in which they come."""

    def __init__(self, sink, frame_ids: int = FRAME_IDS):
        self._sink, self._frame_bytes = sink, 4 * frame_ids
        self._zstd = zstandard.ZstdCompressor(level=3)
        self._waiting, self._entries = bytearray(), []
        self._docs: list = []
        self._counts: list[int] = []

    def add(self, doc_id, ids: bytes) -> None:
        self._docs.append(doc_id)
        self._counts.append(len(ids) // 4)
        self._waiting += ids
        while len(self._waiting) >= self._frame_bytes:
            self._frame(bytes(self._waiting[:self._frame_bytes]))
            del self._waiting[:self._frame_bytes]

    def _frame(self, data: bytes) -> None:
        packed = self._zstd.compress(data)
        self._sink.write(packed)
        self._entries.append((len(packed), len(data), _checksum(data)))

    def finish(self) -> None:
        if self._waiting:
            self._frame(bytes(self._waiting))
        index = pa.table({"doc_id": pa.array(self._docs, pa.int64()), "n_tokens": pa.array(self._counts, pa.int64())})
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(index)
        packed = stream.getvalue().to_pybytes()
        self._sink.write(_HEADER.pack(_INDEX_MAGIC, len(packed)) + packed)
        table = b"".join(_ENTRY.pack(*entry) for entry in self._entries)
        table += _FOOTER.pack(len(self._entries), _WITH_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(_HEADER.pack(_TABLE_MAGIC, len(table)) + table)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        frames, _, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != _FOOTER_MAGIC:
            raise ValueError("not a seekable token file, or a truncated one")
        table = self._read(size - _FOOTER.size - frames * _ENTRY.size, frames * _ENTRY.size)
        entries = np.frombuffer(table, dtype="<u4").reshape(frames, 3).astype(np.int64)
        self._at = np.concatenate([[0], np.cumsum(entries[:, 0])])
        self._ids_at = np.concatenate([[0], np.cumsum(entries[:, 1])]) // 4
        self._sums = entries[:, 2]
        begin = int(self._at[-1])
        _, length = _HEADER.unpack(self._read(begin, _HEADER.size))
        index = pa.ipc.open_stream(self._read(begin + _HEADER.size, length)).read_all()
        self.doc_ids = index["doc_id"].to_pylist()
        self.starts = np.concatenate([[0], np.cumsum(index["n_tokens"].to_numpy())]).astype(np.int64)
        self.frames_read = 0
        self._last: tuple[int, bytes] = (-1, b"")

    def _read(self, at: int, length: int) -> bytes:
        self._source.seek(at)
        return self._source.read(length)

    def _frame(self, k: int) -> bytes:
        if self._last[0] != k:
            packed = self._read(int(self._at[k]), int(self._at[k + 1] - self._at[k]))
            data = zstandard.ZstdDecompressor().decompress(packed)
            if _checksum(data) != self._sums[k]:
                raise ValueError(f"frame {k} does not match its checksum")
            self._last = (k, data)
            self.frames_read += 1
        return self._last[1]

    def ids(self, i: int) -> bytes:
        """The ids of the file's i-th document; only its frames are decompressed."""
        begin, end = int(self.starts[i]), int(self.starts[i + 1])
        if begin == end:
            return b""
        first = int(np.searchsorted(self._ids_at, begin, side="right")) - 1
        last = int(np.searchsorted(self._ids_at, end, side="left"))
        data = b"".join(self._frame(k) for k in range(first, last))
        shift = int(self._ids_at[first])
        return data[4 * (begin - shift):4 * (end - shift)]


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, frame_ids: int = FRAME_IDS) -> DataFrame:
    """Encode every text, append ``end_id`` and write token files in ascending doc_id order.

    Returns the written files, one row each: part (ascending with doc_id), path,
    n_docs, n_tokens. They lie in a new folder of the cluster's shared folder. A
    null text counts as empty, a null doc_id comes first, rows with the same doc_id
    follow each other, and an empty table gives no file. A task writes under a
    temporary name and renames at its end, so a repeated task does no harm.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "token-files")
    root, end = staging.path("files"), end_id.to_bytes(4, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, folder = fs.FileSystem.from_uri(root)
        part = TaskContext.get().partitionId()
        path, scratch = f"{folder}/part-{part:06d}.zst", f"{folder}/.part-{part:06d}-{uuid4().hex}"
        encode, writer, sink, n_docs, n_tokens = encoder(tokenizer_file).encode, None, None, 0, 0
        for batch in batches:
            for rows in slices(batch, "text"):
                if writer is None:
                    store.create_dir(folder, recursive=True)
                    sink = store.open_output_stream(scratch)
                    writer = TokenFileWriter(sink, frame_ids)
                for doc, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                    ids = encode(text) + end
                    writer.add(doc, ids)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids) // 4
        if writer is not None:
            writer.finish()
            sink.close()
            store.move(scratch, path)
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{root}/part-{part:06d}.zst"], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return staging.keep(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "manifest")


def read_tokens(files: DataFrame) -> DataFrame:
    """All documents of the files that ``write_tokens`` returned.

    One row per document: doc_id, start (ids of all documents before it), n_tokens,
    ids. Files are read in parallel, frame by frame; their order and totals come
    from the table of files, which has one small row per file.
    """
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_file(path) as source:
                    found = TokenFile(source)
                    step = 256
                    for at in range(0, len(found.doc_ids), step):
                        some = range(at, min(at + step, len(found.doc_ids)))
                        ids = [found.ids(i) for i in some]
                        yield pa.RecordBatch.from_arrays([
                            pa.array([found.doc_ids[i] for i in some], pa.int64()),
                            pa.array(first + found.starts[some.start:some.stop]),
                            pa.array([len(x) // 4 for x in ids], pa.int64()),
                            pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    placed = files.select("part", "path", before.alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
