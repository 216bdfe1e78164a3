"""Near-duplicate documents by SimHash fingerprints, found in a grid of segment popcounts.

A bit of a document's 64-bit fingerprint is 1 if it is set in over half of the hashes of its word
shingles, so similar texts have fingerprints that differ in few bits. To find those, a fingerprint
is embedded as the number of ones in each of its 32 segments of two bits. One different bit
changes one count by one, so the Manhattan distance of two embeddings is never more than the number
of different bits.

At most ``BITS`` = 3 different bits leave at most one in either the lower or the upper 16
segments. Each half is therefore a grid, joined by range: fingerprints whose counts are at distance
0 or 1 meet in a cell. The sum of counts tells which side has to move: a fingerprint with an even
sum stays in the cell of its counts, one with an odd sum also visits all cells next to it. Those
that meet are compared exactly.

Equal fingerprints are one from the start. In a crowd of similar ones only links between parts that
aren't joined yet are written, and a cell with very many is dealt out in pairs of portions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.staging import Staging
from shoplens.llm.texts import map_texts

#: Fingerprints with at most so many different bits are linked.
BITS = 3
SEED = 42
SEGMENTS = 16
#: Fingerprints of a cell that are compared in one task; fuller cells are split.
PORTION = 20_000

_LOW_BITS = np.uint64(0x5555555555555555)


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words of a lower-cased (A-Z) text; of all words if there are fewer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and words end at ASCII white space
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    begins = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], SEED) for a, b in zip(begins, ends[min(size, len(words)) - 1:])]


def fingerprints(texts: Iterable[str | None], size: int) -> np.ndarray:
    """One 64-bit fingerprint per text; 0 for a text without words."""
    out = []
    for text in texts:
        hashes = np.array(shingle_hashes(text, size), "<u8")
        ones = np.zeros(64, np.int64)
        for begin in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[begin:begin + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        out.append(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])
    return np.array(out, np.uint64)


def segment_counts(marks: np.ndarray) -> np.ndarray:
    """The ones in each two-bit segment, as two-bit numbers in its place."""
    return marks - ((marks >> np.uint64(1)) & _LOW_BITS)


def grid_cells(marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(cell, which fingerprints, whether they only visit it) for all cells that the fingerprints go to."""
    counts = segment_counts(marks)
    everyone = np.arange(len(marks))
    for half in range(2):
        own = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        name = np.uint64(half << 32)
        yield own | name, everyone, False
        odd = np.flatnonzero(np.bitwise_count((marks >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)) & 1)
        for segment in range(SEGMENTS):
            one = np.uint64(1 << 2 * segment)
            ones = (own[odd] >> np.uint64(2 * segment)) & np.uint64(3)
            up, down = odd[ones < 2], odd[ones > 0]
            yield (own[up] + one) | name, up, True
            yield (own[down] - one) | name, down, True


def _placed(classes: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, at, visits in grid_cells(batch["mark"].to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.view(np.int64)), pa.array(np.full(len(at), visits)),
                     *(batch[c].take(pa.array(at)) for c in ("mark", "node"))], ["cell", "visits", "mark", "node"])

    return classes.mapInArrow(run, "cell long, visits boolean, mark long, node long")


def spanning_links(group: np.ndarray, visits: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints of one group, enough to join all that belong together.

    Rows of a group are neighbours. All rows at one distance are compared at a time, and
    those that are joined already are passed over.
    """
    root = np.arange(len(group))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    at, step = root[:-1], 1
    while len(at := at[at < len(group) - step]):
        at = at[group[at] == group[at + step]]
        new = at[(root[at] != root[at + step]) & ~(visits[at] & visits[at + step])]
        new = new[np.bitwise_count(marks[new] ^ marks[new + step]) <= BITS]
        if len(new):
            found.append((new, new + step))
            np.minimum.at(root, root[new + step], root[new])
            np.minimum.at(root, root[new], root[new + step])
            while (root[root] != root).any():
                root = root[root]
        step += 1
    if not found:
        return root[:0], root[:0]
    return tuple(np.concatenate(x) for x in zip(*found))


def _links(dealt: DataFrame) -> DataFrame:
    """(a, b) of linked fingerprints that meet in a group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                now = [batch[c].to_numpy(zero_copy_only=False) for c in ("cell", "part", "visits", "mark", "node")]
                held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
                cell, part = held[:2]
                last = np.flatnonzero((cell != cell[-1]) | (part != part[-1]))
                whole = last[-1] + 1 if len(last) else 0
                yield link([x[:whole] for x in held])
                held = [x[whole:] for x in held]
        if held is not None:
            yield link(held)

    def link(rows: list[np.ndarray]) -> pa.RecordBatch:
        cell, part, visits, mark, node = rows
        group = np.cumsum(np.append(0, (cell[1:] != cell[:-1]) | (part[1:] != part[:-1]))) if len(cell) else cell
        a, b = spanning_links(group, visits, mark.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    ordered = dealt.repartition("cell", "part").sortWithinPartitions("cell", "part")
    return ordered.mapInArrow(run, "a long, b long")


def _dealt(placed: DataFrame, portion: int) -> DataFrame:
    """The members of all cells where some may link. Each two portions of a crowded cell are a group of their own."""
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("visits").alias("n_visits"))
    busy = cells.where("n > 1 and n > n_visits").select("cell", F.ceil(F.col("n") / portion).cast("int").alias("portions"))
    own = F.pmod(F.xxhash64("mark"), F.col("portions")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("portions") - 1))
    return placed.join(busy, "cell").withColumn("own", own).withColumn("other", other).select(
        "cell", (F.least("own", "other") * F.col("portions") + F.greatest("own", "other")).alias("part"),
        "visits", "mark", "node")


def link_fingerprints(docs: DataFrame, shingle: int = 3, portion: int = PORTION) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over links. Repeated shingles count each
    time. Null texts and those without words have fingerprint 0, which links like any other. doc_id
    is a whole number; rows without one have a fingerprint and no component.
    """
    staging = Staging(docs.sparkSession, "simhash")

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        return {"mark": pa.array(fingerprints(rows["text"].to_pylist(), shingle).view(np.int64))}

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marked = staging.keep(map_texts(docs, "mark long", compute).drop("text"), "marked")
    classes = staging.keep(marked.where("doc_id is not null").groupBy("mark").agg(F.min("doc_id").alias("node")), "classes")
    placed = staging.keep(_placed(classes), "placed")
    links = staging.keep(_links(_dealt(placed, portion)), "links")
    staging.drop("placed")
    joined = components(links, staging, "joined")
    owners = staging.keep(classes.join(joined, "node", "left").select(
        "mark", F.coalesce("component", "node").alias("component_id")), "owners")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return marked.join(owners, "mark", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), component.alias("component_id"))
