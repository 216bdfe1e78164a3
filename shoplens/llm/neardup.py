"""Near-duplicate documents by MinHash and an LSH forest.

A document is its set of word shingles, and two are linked if intersection and union of
their sets compare as ``percent``. Each set gets one signature, from which several
sorted orders ("trees") are made: order t sorts by its own part of the signature.
Documents that share the first few values form a region of an order, and candidates
are neighbours with the longest common prefix: in a small region all documents meet, in
a large one each meets the ``reach`` before it, which share a longer prefix - so the
depth adapts to how crowded a region is. Candidates are confirmed on their full sets.

Equal sets are one representative from the start, so thousands of copies cost no more
than one. Among similar but different texts a first round confirms a few candidates of
each document, which joins most groups. A second looks at every remaining pair of
neighbours that aren't joined yet: a short code of every shingle, carried along with the
signature, bounds from above what two sets have in common, and only pairs that could pass
are listed and confirmed. So neither a group's own pairs nor the many texts that are almost
similar enough to a large group are ever written out.

In a region of more than ``reach`` documents two that belong together may still not have
met. Those that aren't joined by then are compared by their rarest shingles: sorted from
rare to frequent, two sets that are similar enough have a common shingle near the start of
both. What thousands of texts share, such as a template, comes last and pairs none of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.staging import Staging
from shoplens.llm.texts import map_texts
from shoplens.llm.words import NON_SPACE, Words, cut_words, mix, slices, window_codes

#: Signature: so many smallest hashes, one byte each.
VALUES = 256
#: Orders, the values each owns, and how many of them a region shares. Two documents of
#: similarity 0.8 share no region with a probability of (1 - 0.8**4)**24, 3 in a million.
TREES, TREE_VALUES, REGION_VALUES = 24, 10, 4
#: Candidates are less similar by signature than asked for by at most so many deviations.
DEVIATIONS = 4.5
#: Documents with one rare shingle that are compared in one task; larger groups are split.
PORTION = 5000

_rng = np.random.Generator(np.random.PCG64(1))
_FACTORS = _rng.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 2**32, VALUES, dtype=np.uint32)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; fewer words than ``size`` are one."""
    codes = window_codes(words, size)
    sets = [np.unique(codes[a:b - size + 1]) if b - a >= size else codes[:0]
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
    for few in range(1, size):
        at = np.flatnonzero(words.counts == few)
        if len(at):
            whole = window_codes(words, few)[words.first[at]]
            for i, code in zip(at.tolist(), whole):
                sets[i] = np.array([code])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bytes per set that isn't empty."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), VALUES), np.uint8)
    for k in range(VALUES):
        least = np.minimum.reduceat(shingles * _FACTORS[k] + _TERMS[k], first)
        out[:, k] = mix(least.astype(np.uint64)) >> np.uint64(56)
    return out


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two codes that name the set, its signature, and 16 bits per shingle."""

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        sets = shingle_sets(cut_words(rows["text"], NON_SPACE), size)
        full = [i for i, s in enumerate(sets) if len(s)]
        signed: list[bytes | None] = [None] * len(sets)
        if full:
            for i, row in zip(full, signatures([sets[i] for i in full])):
                signed[i] = row.tobytes()
        spread = [mix(s) for s in sets]
        return {"n_shingles": [len(s) for s in sets], "signature": signed,
                "marks": [(s >> np.uint64(48)).astype(np.uint16).tobytes() for s in spread],
                "set_sum": pa.array(np.array([s.sum(dtype=np.uint64) for s in spread], np.uint64).view(np.int64)),
                "set_xor": pa.array(np.array([np.bitwise_xor.reduce(s) for s in spread], np.uint64).view(np.int64))}

    fields = "n_shingles long, set_sum long, set_xor long, signature binary, marks binary"
    return map_texts(docs, fields, compute).drop("text")


def _regions(signed: DataFrame) -> DataFrame:
    """(region, tree, doc_id): the region of each document in every order."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, VALUES)
                for tree in range(TREES):
                    begin = tree * TREE_VALUES
                    prefix = np.ascontiguousarray(values[:, begin:begin + REGION_VALUES]).view(np.uint32)[:, 0]
                    region = mix(prefix.astype(np.uint64) | np.uint64((tree + 1) << 32)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(region), pa.array(np.full(len(region), tree, np.int32)), batch["doc_id"]],
                        ["region", "tree", "doc_id"])

    return signed.select("doc_id", "signature").mapInArrow(compute, "region long, tree int, doc_id long")


def _possible(own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets could be similar enough, judged by marks: each common shingle has a common mark."""
    seen = np.zeros(1 << 16, np.int64)
    seen[own] = 1
    common = np.add.reduceat(seen[np.concatenate(others)], np.cumsum(sizes) - sizes)
    common = np.minimum(common, np.minimum(sizes, own_size))
    return 100 * common >= percent * (own_size + sizes - common)


def _candidates(members: DataFrame, percent: int, reach: int, remaining: bool) -> DataFrame:
    """(a, b, alike) of documents that meet in a sorted order and look similar enough.

    In the first round a document is paired with its neighbour and its most similar one;
    if ``remaining``, with all that belong to another component and whose ``marks`` leave
    it possible that the sets are similar enough.
    """
    share = percent / 100
    least = VALUES * (share - DEVIATIONS * np.sqrt(share * (1 - share) / VALUES))

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, ...] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = tuple(batch[c].to_numpy() for c in ("region", "doc_id", "n_shingles", "component")) + (
                np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, VALUES),)
            marks = np.empty(batch.num_rows, object)
            if remaining:
                marks[:] = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch["marks"]]
            now = (*now, marks)
            fresh = 0
            if held is not None:
                fresh = len(held[0])
                now = tuple(np.concatenate(x) for x in zip(held, now))
            region, doc, size, component, values, marks = now
            begins = np.maximum.accumulate(np.where(np.append(True, region[1:] != region[:-1]), np.arange(len(region)), 0))
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for i in (np.flatnonzero(begins[fresh:] < np.arange(fresh, len(region))) + fresh).tolist():
                low = max(int(begins[i]), i - reach)
                if remaining and (component[low:i] == component[i]).all():
                    continue
                alike = (values[low:i] == values[i]).sum(axis=1)
                smaller, larger = np.minimum(size[low:i], size[i]), np.maximum(size[low:i], size[i])
                alike[100 * smaller < percent * larger] = 0
                if remaining:
                    alike[component[low:i] == component[i]] = 0
                    at = np.flatnonzero(alike >= least)
                    if len(at):
                        at = at[_possible(marks[i], size[i], marks[low:i][at], size[low:i][at], percent)]
                else:
                    at = np.unique([alike.argmax(), len(alike) - 1])
                    at = at[alike[at] >= least]
                if len(at):
                    found.append((np.full(len(at), doc[i]), doc[low:i][at], alike[at]))
            if found:
                a, b, alike = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)),
                                                  pa.array(alike.astype(np.int32))], ["a", "b", "alike"])
            held = tuple(x[max(int(begins[-1]), len(region) - reach):] for x in now)

    key = F.expr(f"substring(signature, tree * {TREE_VALUES} + {REGION_VALUES + 1}, {TREE_VALUES - REGION_VALUES})")
    ordered = members.withColumn("key", key).repartitionByRange("region", F.when(F.col("large"), F.col("key"))).sortWithinPartitions(
        "region", "key", "doc_id")
    columns = ["region", "doc_id", "n_shingles", "component", "signature", *["marks"] * remaining]
    return ordered.select(*columns).mapInArrow(
        pair, "a long, b long, alike int").groupBy("a", "b").agg(F.max("alike").alias("alike"))


def _mark_counts(marked: DataFrame) -> np.ndarray:
    """How many shingles of all sets have each mark."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["marks"].to_pylist()), np.uint16), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["mark", "n"])

    tasks = max(8, marked.sparkSession.sparkContext.defaultParallelism)  # each hands on a count per mark
    counted = marked.select("marks").coalesce(tasks).mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n"))
    counts = np.zeros(1 << 16, np.int64)
    for mark, n in counted.collect():
        counts[mark] = n
    return counts


def _rare_pairs(marked: DataFrame, docs: DataFrame, size: int, percent: int, staging: Staging) -> DataFrame:
    """(a, b) of all documents of different components that could be similar enough.

    ``marked`` has doc_id, component and marks. The common shingles of two sets all come
    after the first of them, so its places in both sets bound how many there are.
    """
    counts = _mark_counts(marked)

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(cut_words(rows["text"], NON_SPACE), size)
                sizes = np.array([len(s) for s in sets], np.int64)
                heads = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                first = [s[np.lexsort((s, counts[mix(s) >> np.uint64(48)]))[:n]] for s, n in zip(sets, heads.tolist())]
                if heads.sum():
                    owner = np.repeat(np.arange(len(sets)), heads)
                    place = np.arange(len(owner)) - np.repeat(np.cumsum(heads) - heads, heads)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(first).view(np.int64)), pa.array(place), pa.array(sizes[owner]),
                         rows["doc_id"].take(pa.array(owner)), rows["component"].take(pa.array(owner))],
                        ["shingle", "place", "n_shingles", "doc_id", "component"])

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shingle, part = batch["shingle"].to_numpy(), batch["part"].to_numpy()
            ends = np.flatnonzero((shingle[1:] != shingle[:-1]) | (part[1:] != part[:-1])) + 1
            begins = [0, *ends.tolist()]
            for begin, end in zip(begins, [*begins[1:], len(shingle)]):
                if held and end > begin and (held[-1]["shingle"][0].as_py(), held[-1]["part"][0].as_py()) != (
                        shingle[begin], part[begin]):
                    yield from compare(held)
                    held = []
                if end > begin:
                    held.append(batch.slice(begin, end - begin))
        if held:
            yield from compare(held)

    def compare(group: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, size, doc, component = (np.concatenate([part[c].to_numpy() for part in group])
                                       for c in ("place", "n_shingles", "doc_id", "component"))
        marks = np.empty(len(doc), object)
        marks[:] = [np.frombuffer(x.as_buffer(), np.uint16) for part in group for x in part["marks"]]
        left = size - place
        for i in range(1, len(doc)):
            low = int(np.searchsorted(size[:i], -(-percent * size[i] // 100)))
            most = np.minimum(left[low:i], left[i])
            at = low + np.flatnonzero((component[low:i] != component[i])
                                      & ((100 + percent) * most >= percent * (size[low:i] + size[i])))
            if len(at):
                at = at[_possible(marks[i], size[i], marks[at], size[at], percent)]
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(doc[at], doc[i])),
                                                  pa.array(np.minimum(doc[at], doc[i]))], ["a", "b"])

    texts = docs.join(marked.select("doc_id", "component"), "doc_id")
    heads = staging.keep(texts.select("doc_id", "component", "text").mapInArrow(
        rarest, "shingle long, place long, n_shingles long, doc_id long, component long"), "heads")
    kinds = heads.groupBy("shingle", "place", "n_shingles").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).alias("k")
    partner = F.expr(f"""h.shingle = k.shingle and (h.component != k.low or h.component != k.high)
        and {100 + percent} * least(h.n_shingles - h.place, k.n_shingles - k.place)
            >= {percent} * (h.n_shingles + k.n_shingles)""")
    partners = staging.keep(heads.alias("h").join(kinds, partner, "left_semi"), "partners")
    staging.drop("heads")
    busy = partners.groupBy("shingle").agg(F.ceil(F.count("*") / PORTION).cast("int").alias("portions")).where("portions > 1")
    part = F.lit(0)
    if not busy.isEmpty():  # each two portions of a large group are compared on their own
        own, other = F.pmod(F.xxhash64("doc_id"), F.col("portions")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("portions") - 1))
        partners = partners.join(busy, "shingle", "left").withColumn("portions", F.coalesce("portions", F.lit(1))).withColumn(
            "own", own).withColumn("other", other)
        part = F.least("own", "other") * F.col("portions") + F.greatest("own", "other")
    paired = partners.withColumn("part", part).join(marked.select("doc_id", "marks"), "doc_id")
    return paired.select("shingle", "part", "place", "n_shingles", "doc_id", "component", "marks").repartition(
        "shingle", "part").sortWithinPartitions("shingle", "part", "n_shingles").mapInArrow(pair, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, staging: Staging, name: str) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def compute(rows: pa.RecordBatch) -> dict[str, object]:
        return {"shingles": [s.tobytes() for s in shingle_sets(cut_words(rows["text"], NON_SPACE), size)]}

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                place = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = int((x[place] == y).sum())
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staging.keep(map_texts(docs.join(needed.hint("shuffle_hash"), "doc_id"), "shingles binary", compute)
                        .drop("text"), f"{name}-sets")
    both = pairs.select("a", "b").join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    links = staging.keep(both.mapInArrow(compare, "a long, b long"), f"{name}-links")
    staging.drop(f"{name}-sets")
    return links


def link_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, reach: int = 500) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; the set of a text
    with fewer than ``shingle`` words is the whole sequence. component_id is the smallest
    doc_id that can be reached over links, and kept marks the document that has it. Texts
    without words have an empty set and no link. doc_id is a whole number that identifies
    a document; rows without one are kept and have no component.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = staging.keep(_signed(docs, shingle), "signed")
    name = ["n_shingles", "set_sum", "set_xor"]
    usable = signed.where("doc_id is not null and n_shingles > 0")
    classes = staging.keep(usable.groupBy(*name).agg(F.min("doc_id").alias("doc_id")), "classes")
    representatives = staging.keep(usable.select("doc_id", "n_shingles", "signature").join(
        classes.select("doc_id"), "doc_id").dropDuplicates(["doc_id"]), "representatives")

    regions = _regions(representatives)
    crowded = staging.keep(regions.groupBy("region").count().where("count > 1").select(
        "region", (F.col("count") > reach).alias("large")), "crowded")
    members = staging.keep(regions.join(crowded, "region"), "members")
    placed = members.join(representatives, "doc_id")

    met = _candidates(placed.withColumn("component", F.col("doc_id")), percent, reach, remaining=False)
    sides = staging.keep(met, "met")
    each = sides.select("a", "b", "alike", F.col("a").alias("doc")).union(
        sides.select("a", "b", "alike", F.col("b").alias("doc")))
    best = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("alike"), F.xxhash64("a", "b")))
    some = F.row_number().over(Window.partitionBy("doc").orderBy(F.xxhash64("a", "b")))
    few = staging.keep(each.withColumn("best", best).withColumn("some", some).where("best = 1 or some <= 2")
                       .select("a", "b").distinct(), "few")
    links = _confirmed(few, docs, shingle, percent, staging, "first")
    staging.drop("met", "few")
    joined = components(links, staging, "joined")

    labelled = placed.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    split = labelled.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("region")
    marks = usable.select("doc_id", "marks").dropDuplicates(["doc_id"])
    labelled = labelled.join(split, "region").join(marks, "doc_id")
    rest = staging.keep(_candidates(labelled, percent, reach, remaining=True).select("a", "b"), "rest")
    staging.drop("representatives")

    def apart(joined: DataFrame) -> DataFrame:
        """(doc_id, component) of the documents in crowded regions that aren't one component."""
        inside = members.where("large").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "region", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        split = inside.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
            "low < high").select("region")
        return inside.join(split, "region").select("doc_id", "component").distinct()

    texts, is_crowded = docs, not crowded.where("large").isEmpty()
    if is_crowded:  # one pass over all texts gets those that are still compared
        needed = rest.select(F.explode(F.array("a", "b")).alias("doc_id")).union(apart(joined).select("doc_id")).distinct()
        texts = staging.keep(docs.join(needed.hint("shuffle_hash"), "doc_id"), "texts")
    if not rest.isEmpty():
        links = links.union(_confirmed(rest, texts, shingle, percent, staging, "second"))
        joined = components(links, staging, "all")
    if is_crowded:
        marked = staging.keep(apart(joined).join(marks, "doc_id"), "apart")
        staging.drop("members", "crowded", "rest")
        unmet = staging.keep(_rare_pairs(marked, texts, shingle, percent, staging), "unmet")
        if not unmet.isEmpty():
            more = _confirmed(unmet, texts, shingle, percent, staging, "third")
            if not more.isEmpty():
                joined = components(links.union(more), staging, "whole")
        staging.drop("texts", "apart", "partners")

    owner = classes.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *name, F.coalesce("component", "doc_id").alias("component_id"))
    found = signed.select("doc_id", *name).join(staging.keep(owner, "owners"), name, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
