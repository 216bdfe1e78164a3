"""Applying a function to whole texts in Arrow batches, and cutting words out of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.words import Words, slices


def map_texts(docs: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """The rows of ``docs`` with the columns that ``compute`` returns.

    ``fields`` declares those columns as in a schema string. ``compute`` gets some rows
    at a time and returns an Arrow array or a list for each. An input column whose
    name is among them, in any case, is replaced; the others are carried along.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new.fields}
    kept = [i for i, f in enumerate(docs.schema.fields) if f.name.lower() not in taken]
    schema = StructType([docs.schema.fields[i] for i in kept] + new.fields)
    types = {f.name: f.type for f in to_arrow_schema(new)}
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = compute(part)
                arrays = [part.column(i) for i in kept]
                for name, kind in types.items():
                    value = found[name]
                    arrays.append(value.cast(kind) if isinstance(value, pa.Array) else pa.array(value, kind))
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.mapInArrow(run, schema)


def covered(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def without_words(texts: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts less the words marked as removed, each with what stands between it
    and the next word. Texts without such a word stay as they are, nulls included."""
    if not removed.any():
        return texts
    at = np.flatnonzero(removed)
    text_end = np.repeat(words.offsets[1:], words.counts)[at]
    following = np.append(words.begins, len(words.data))[at + 1]
    gone = covered(len(words.data), words.begins[at], np.minimum(following, text_end))
    left = np.concatenate([[0], np.cumsum(~gone)])
    cut = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(left[words.offsets].astype(np.int64)), pa.py_buffer(words.data[~gone]))
    return pc.if_else(pc.is_null(texts), pa.scalar(None, texts.type), cut.cast(texts.type))


def count_by_text(words: Words, marked: np.ndarray) -> np.ndarray:
    """How many words of each text are marked."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[words.first[1:]] - total[words.first[:-1]]
