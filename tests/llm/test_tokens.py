"""Encoding, token files, packing and token counts, each against a plain version."""

from __future__ import annotations

import io
import json
import random

import numpy as np
import pytest
from plain_words import words_of
from tokenizers import Tokenizer

from shoplens.llm import packing, tokenfile
from shoplens.llm.tokencount import LongestMatchCounter, count_tokens
from shoplens.llm.tokens import Encoder, byte_characters, tokenizer_path

TEXTS = [None, "", " ", "  ", "a  b", "a   b", " a", "a ", "it's we're 's x", "a\n b", "a \nb", "é ñ ß", "ΑΣ ΟΔΟΣ ε",
         "x<|endoftext|>y z", "é x", "\x1c a b\x1d c", "1234 56.7 $$ ## '", "İ I", "a\tb c\t d", "</w> b",
         "a　 b", "word " * 300, "unbroken" * 2000, "The cat, the DOG.\nAnd more"]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def ids(tokenizer, text, end=()):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, *end], "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_library(name):
    encoder, tokenizer = Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    for text in [*TEXTS, *[f"a {t} b" for t in TEXTS if t]]:
        assert encoder.encode(text) == ids(tokenizer, text), repr(text)


def test_token_files_round_trip(documents):
    rows = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(None, "no id")]
    random.Random(1).shuffle(rows)
    path = tokenizer_path(FILES[0])
    files = tokenfile.write_tokens(documents(rows), path, end_id=2, frame_ids=64)
    found = sorted(tokenfile.read_tokens(files).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        expected = ids(tokenizer, text, [2])
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc, start, len(expected) // 4, expected)
        start += row.n_tokens
    assert tokenfile.read_tokens(tokenfile.write_tokens(documents([]), path, end_id=2)).count() == 0


class Source(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_readers_decompress_only_the_frames_they_need_and_notice_damage():
    sink = io.BytesIO()
    writer = tokenfile.TokenFileWriter(sink, frame_ids=10)
    docs = {d: np.arange(d, d + n, dtype="<u4").tobytes() for d, n in [(5, 3), (6, 0), (7, 35), (9, 12)]}
    for doc, data in docs.items():
        writer.add(doc, data)
    writer.finish()
    opened = tokenfile.TokenFile(Source(sink.getvalue()))
    assert opened.ids(0) == docs[5] and opened.frames_read == 1
    assert [opened.ids(i) for i in range(4)] == list(docs.values())
    assert tokenfile.TokenFile(Source(sink.getvalue())).doc_ids == [5, 6, 7, 9]
    damaged = bytearray(sink.getvalue())
    damaged[12] ^= 255
    with pytest.raises(Exception):
        tokenfile.TokenFile(Source(bytes(damaged))).ids(0)
    with pytest.raises(ValueError):
        tokenfile.TokenFile(Source(sink.getvalue()[:-4]))


def test_packing_fills_sequences_without_gaps(documents):
    rng = random.Random(2)
    rows = [(i, " ".join("word" for _ in range(rng.choice([0, 1, 5, 30, 63, 64, 200])))) for i in range(300)]
    path, capacity = tokenizer_path(FILES[1]), 64
    packed = packing.pack_documents(documents([*rows, (None, None)]), path, capacity, end_id=0).collect()
    tokenizer, parts, sequences = Tokenizer.from_file(path), {}, {}
    for row in sorted(packed, key=lambda r: r.piece):
        assert row.start == row.piece * capacity and row.length == len(row.ids) // 4 <= capacity
        parts[row.doc_id] = parts.get(row.doc_id, b"") + bytes(row.ids)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert parts == {doc: ids(tokenizer, text, [0]) for doc, text in [*rows, (None, None)]}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(len(p) // 4 for p in parts.values())
    assert len(sequences) <= total / capacity * 1.02 + 1
    assert packing.pack_documents(documents([]), path, capacity, end_id=0).count() == 0


def test_token_counts_equal_greedy_matching(documents):
    path = tokenizer_path(FILES[0])
    with open(path, encoding="utf-8") as f:
        to_byte = {c: b for b, c in byte_characters().items()}
        vocabulary = {bytes(to_byte[c] for c in t) for t in json.load(f)["model"]["vocab"] if t != "<|endoftext|>"}

    def greedy(word):
        count = 0
        while word:
            size = min(len(word), 130)
            while word[:size] not in vocabulary:
                size -= 1
            word, count = word[size:], count + 1
        return count

    rows = list(enumerate(TEXTS))
    for row in count_tokens(documents(rows), path).collect():
        words = words_of(rows[row.doc_id][1], lower=False)
        assert (row.n_words, row.n_tokens) == (len(words), sum(greedy(b" " + w) for w in words))
    with pytest.raises(ValueError):
        LongestMatchCounter({b"a"})
