"""Token ids of whole texts from a tokenizer file, fast enough for a whole corpus.

A byte-level tokenizer cuts a text into pieces before it looks for merges, and no
piece crosses a single space between two other characters. So the ids of a text
are the ids of its space-separated parts, one after another, and a part has the
same ids wherever it stands. Each Python worker asks the tokenizers library once
per part and remembers the answer. Texts with runs of white space, where pieces
are less simple, and parts with rare characters are left to the library whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

#: Parts and pieces remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED = 1_000_000
#: Longer parts are looked up each time instead of remembered.
LONGEST_PART = 64

#: Characters that the library's normalisers and this module treat alike.
_PLAIN = re.compile("[\t\n\r\x20-\x7e\xa1-ɏ]+")
#: How byte-level tokenizers cut a text unless their file says otherwise.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Uneven(Exception):
    """White space that isn't one space between two parts."""


class _Pieces(dict):
    """Ids of the pieces between which no merge happens."""

    def __init__(self, model):
        super().__init__()
        self._model, self._characters = model, byte_characters()

    def __missing__(self, piece: str) -> bytes:
        seen = piece.encode().decode("latin-1").translate(self._characters)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(seen)])
        if len(self) < REMEMBERED and len(piece) <= LONGEST_PART:
            self[piece] = ids
        return ids


class _Parts(dict):
    """Ids of the parts of a text that follow a space, the space included."""

    def __init__(self, tokenizer, spec: dict):
        super().__init__()
        self._whole = lambda text: _ids(tokenizer, text)
        self._pieces = _Pieces(tokenizer.model)
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), _BYTE_LEVEL_PATTERN)
        self._cut = regex.compile(pattern).findall
        normalizer = spec["normalizer"] or {}
        kinds = {n["type"] for n in normalizer.get("normalizers", [normalizer] if normalizer else [])}
        self._lower = "Lowercase" in kinds
        self._simple = (steps[-1]["type"] == "ByteLevel" and not steps[-1]["add_prefix_space"]
                        and kinds <= {"NFC", "Lowercase", "Replace"})
        self._special = [t["content"] for t in spec["added_tokens"]]

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _Uneven
        if self._simple and _PLAIN.fullmatch(part) and not any(s in part for s in self._special):
            text = " " + (part.lower() if self._lower else part)
            ids = b"".join(map(self._pieces.__getitem__, self._cut(text)))
        else:
            ids = self._whole(" " + part)
        if len(part) <= LONGEST_PART:
            if len(self) >= REMEMBERED:
                self.clear()
                self._pieces.clear()
            self[part] = ids
        return ids


def _ids(tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


class Encoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens around them."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            self._parts = _Parts(self._tokenizer, json.load(f))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; a null has none."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return _ids(self._tokenizer, text)
        try:
            return _ids(self._tokenizer, first) + b"".join(map(self._parts.__getitem__, rest))
        except _Uneven:
            return _ids(self._tokenizer, text)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per file and Python worker, so that it remembers parts between tasks."""
    return Encoder(tokenizer_file)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_of(texts: pa.Array, tokenizer_file: str) -> list[bytes]:
    encode = encoder(tokenizer_file).encode
    return [encode(text) for text in texts.to_pylist()]
