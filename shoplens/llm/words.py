"""Word sequences of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A text's UTF-8 bytes are lower-cased (A-Z) or taken unchanged, cut into words by
a table of word bytes, and every word becomes one 64-bit hash. Sequences of
words (shingles, windows) are hashed from these, so comparing texts costs a few
array passes instead of one Python object per word. Null texts have no words.

Hashes use fixed constants: they agree between tasks, attempts and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a single longer text is still taken whole.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_U = np.uint64


def byte_table(keep: bytes | range | list[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(keep)] = True
    return table


#: Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])
#: Digits, lower-case a-z and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Words and runs of punctuation apart from each other.
WORDS_AND_SYMBOLS = np.where(ALPHANUMERIC, 1, 2 * NON_SPACE).astype(np.uint8)

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[0x41:0x5B] += 0x20
_BYTE_CODE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U(27))
    h = h * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


@lru_cache(maxsize=8)
def _powers_of(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64, for i below n."""
    size = 1 << max(16, int(n - 1).bit_length() if n > 1 else 0)
    inverse = pow(int(base), -1, 2**64)
    return _powers_of(int(base), size)[:n], _powers_of(inverse, size)[:n]


@dataclass
class Words:
    """The words of some texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    codes: np.ndarray    # one hash per word
    first: np.ndarray    # len(texts) + 1 word positions
    begins: np.ndarray   # byte position of each word in ``data``
    ends: np.ndarray
    data: np.ndarray     # the texts' bytes, one after another
    offsets: np.ndarray  # len(texts) + 1 byte positions

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and each text's offsets; a null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def cut_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """Words are runs of bytes of one kind; ``word_bytes`` has the kind of each byte, 0
    (or False) for what separates words."""
    data, offsets = text_bytes(texts)
    chars = (_LOWER if lower else _SAME)[data]
    n = len(chars)
    kind = np.zeros(n + 2, dtype=np.uint8)  # of the byte before each position
    kind[1:-1] = word_bytes[chars]
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    begins, ends = np.flatnonzero(change & (kind[1:] > 0)), np.flatnonzero(change & (kind[:-1] > 0))
    up, down = _powers(_BASE, n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[chars] * up[:n], out=total[1:])
    codes = mix((total[ends] - total[begins]) * down[begins])
    return Words(codes, np.searchsorted(begins, offsets), begins, ends, data, offsets)


def window_codes(words: Words, size: int) -> np.ndarray:
    """One hash per word position, of the ``size`` words from there; only positions
    for which ``window_fits`` holds stand for a window of one text."""
    n = len(words.codes)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(_WORD_BASE, n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.codes * up[:n], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:n - size + 1] + _U(size))


def text_of_word(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), words.counts)


def window_fits(words: Words, size: int) -> np.ndarray:
    """Whether the ``size`` words from each position lie in one text."""
    n = len(words.codes) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(words.first[1:], words.counts)
    return np.arange(n) + size <= last[:n]


def slices(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``limit`` text bytes, so that memory stays
    bounded whatever the number of rows Spark puts into a batch."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
