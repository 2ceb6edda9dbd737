"""Links documents whose word shingles overlap enough, without comparing all pairs: PartEnum signatures.

Two sets of about the same size that are similar enough differ in at most ``k`` elements.  Deal the elements over
``k // 2 + 1`` groups by hash, and some group holds at most one of those differences; deal that group over a few
parts, and all its parts but one agree.  So a set's signatures are, for each group, the hashes of all parts but one,
for every choice of the one: sets that are similar enough share a signature.

Sharing a signature makes documents candidates.  Signatures of few elements also agree by chance, so the candidates'
sets are looked at once more: of two similar enough sets, the rarest elements that outnumber the allowed differences have
one in common.  Any order of the elements will do for that, but passages that many texts quote must come late in it, or
they would chain unrelated texts together.  Documents that share such an element with few others are compared pair by pair, first by small profiles
of their sets, which differ no more than the sets do.  Those that share one with many, as a family of near copies does,
form clusters, inside which all sets are compared at once.  Equal sets are one candidate, however often they occur.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.llm.components import components
from ingot.llm.scratch import Scratch, binary_array, remember_alone, slices

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        if len(self) < 500_000:
            self[word] = value
        return value


_HASHES = _WordHashes()
_BUCKET_BITS = 22
_CELLS = 128
_ID_BITS = 26


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted and back to back, and how many each text has.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer words than ``width`` has its
    whole sequence as the one shingle; a text without words has none.
    """
    remember_alone(_HASHES.clear)
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text and (found := text.encode("utf-8", "surrogatepass").lower().split()):
            counts[i] = len(found)
            words += found
            words += [b""] * (width - 1)  # no word is empty: it marks the text's end
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    rolled = np.zeros(len(words), np.uint64)
    for i in range(width):
        rolled[:len(words) - i] = mix(rolled[:len(words) - i] + hashes[i:])
    n_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    padded = np.where(counts > 0, counts + width - 1, 0)
    row = np.repeat(np.arange(len(texts)), n_shingles)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + np.repeat(np.cumsum(padded) - padded, n_shingles)
    shingles = rolled[at]
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    first = np.ones(len(row), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[first], np.bincount(row[first], minlength=len(texts))


def _sums(values: np.ndarray, slot: np.ndarray, n_slots: int) -> np.ndarray:
    """Sums of 64-bit values by slot, modulo 2**64; both halves are exact as floats."""
    low = np.bincount(slot, weights=(values & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=n_slots)
    high = np.bincount(slot, weights=(values >> np.uint64(32)).astype(np.float64), minlength=n_slots)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


class PartEnum:
    """Signatures for sets with ``100 * intersection >= percent * union``."""

    def __init__(self, percent: int, n_parts: int = 3):
        self.percent, self.n_parts = percent, n_parts
        self.ratio = (100 / percent) ** 3

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(sizes, 1)) / math.log(self.ratio) + 1e-9).astype(np.int64)

    def _first_size(self, band: np.ndarray) -> np.ndarray:
        """The least size of a band, by the same arithmetic that assigns sizes."""
        size = np.maximum(np.floor(self.ratio ** band.astype(float)).astype(np.int64) - 1, 1)
        for _ in range(3):
            size = np.where(self.bands(size) < band, size + 1, size)
        return size

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of the sets, and the row of the set that each belongs to."""
        own = self.bands(sizes)
        rows = np.flatnonzero(sizes)
        # A set near the top of its band can resemble one at the bottom of the next, and signs for both bands.
        next_up = rows[100 * sizes[rows] >= self.percent * self._first_size(own[rows] + 1)]
        found = [self._sign(shingles, sizes, rows, own[rows]), self._sign(shingles, sizes, next_up, own[next_up] + 1)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _sign(self, shingles: np.ndarray, sizes: np.ndarray, rows: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        largest = self._first_size(band + 1) - 1
        differences = (100 - self.percent) * 2 * largest // (100 + self.percent)
        rows, band, differences = (x[differences > 0] for x in (rows, band, differences))  # else only equal sets are linked
        if not len(rows):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        n_groups = differences // 2 + 1
        n_slots = n_groups * self.n_parts
        starts = np.cumsum(sizes) - sizes
        count = sizes[rows]
        at = np.repeat(starts[rows] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        elements = mix(shingles[at])
        slot = np.repeat(np.cumsum(n_slots) - n_slots, count) + ((elements >> np.uint64(20)) % np.repeat(n_slots, count).astype(np.uint64)).astype(np.int64)
        parts = _sums(mix(elements + np.uint64(1)), slot, int(n_slots.sum())).reshape(-1, self.n_parts)
        group = np.arange(len(parts)) - np.repeat(np.cumsum(n_groups) - n_groups, n_groups)
        place = mix((np.repeat(band, n_groups).astype(np.uint64) << np.uint64(40)) + group.astype(np.uint64))
        signed = [mix(mix(parts[:, c] * np.uint64(2 * i + 3)).sum(axis=1, dtype=np.uint64) + place + np.uint64(i))
                  for i, c in enumerate(map(list, combinations(range(self.n_parts), self.n_parts - 1)))]
        return np.concatenate(signed), np.tile(np.repeat(rows, n_groups), len(signed))


def _classes(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, c1, c2``: equal sets have equal ``c1, c2``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, sizes = shingle_sets(batch.column("text").to_pylist(), width)
            row = np.repeat(np.arange(len(sizes)), sizes)
            sums = [_sums(mix(shingles + np.uint64(i)), row, len(sizes)).view(np.int64) for i in (11, 12)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *map(pa.array, sums)], names=["doc_id", "n_shingles", "c1", "c2"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, c1 bigint, c2 bigint")


def _candidates(docs: DataFrame, sign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Edges ``(a, b)`` from documents to one with which they share a signature.

    ``sign`` returns the signatures in a batch and the row of each.
    A task first joins its own documents that share one, so only one row for each of its signatures is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in slices(batches, "text"):
            found, row = sign(batch)
            signatures.append(found)
            ids.append(batch.column("doc_id").to_numpy()[row])
        signature, doc_id = np.concatenate(signatures), np.concatenate(ids)
        order = np.lexsort((doc_id, signature))
        signature, doc_id = signature[order], doc_id[order]
        first = np.ones(len(order), bool)
        first[1:] = signature[1:] != signature[:-1]
        hub = doc_id[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))] if len(order) else doc_id
        joined = np.unique(np.stack([doc_id[~first], hub[~first]]), axis=1)
        for key, own, other in ((signature[first], doc_id[first], None), (mix(joined[0].astype(np.uint64)), joined[0], joined[1])):
            for i in range(0, len(key), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[part].view(np.int64)), pa.array(own[part]), pa.nulls(len(key[part]), pa.int64()) if other is None else pa.array(other[part])],
                    names=["signature", "a", "b"])

    rows = docs.mapInArrow(run, "signature bigint, a bigint, b bigint")
    of_signature = Window.partitionBy("signature").orderBy("a")
    return rows.select("a", F.coalesce("b", F.first("a").over(of_signature)).alias("b")).where("a != b").distinct()


def _likely_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts(doc_id, text)`` whose ``doc_id`` is in ``ids(doc_id)``, and perhaps a few others.

    Most texts have no candidate, and a join that shuffled them all would take as much disk as the input.  What is left
    out before it is told by a table of fixed size, with one bit for each hash of an id.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS)) + 1
    of_bitmap = ids.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bitmap"))
    rows = of_bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toArrow()
    bits = np.zeros((1 << _ID_BITS - 15, 1 << 12), np.uint8)
    for number, found in zip(rows["bitmap"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        bits[number - 1] = np.frombuffer(found, np.uint8)
    bits = bits.reshape(-1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy() - 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(bits[at >> 3] >> (at & 7) & 1 == 1))

    return texts.withColumn("at", place).mapInArrow(run, "doc_id bigint, text string")


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    # Always a merge join: a plan that broadcasts small inputs would behave otherwise on large ones.
    return _likely_among(texts, ids).hint("merge").join(ids, "doc_id")


def _with_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, sizes = shingle_sets(batch.column("text").to_pylist(), width)
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), binary_array(shingles, sizes)], names=[*others, "shingles"])

    return run


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each of a fixed number of buckets are: 0, unless some text is quoted by many.

    Counted in every fourth document, as it only serves to put the rare ones first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch.column("text").to_pylist(), width)[0].view(np.int64))], names=["element"])

    elements = docs.where("pmod(xxhash64(doc_id), 4) = 0").select("text").mapInArrow(run, "element bigint")
    common = elements.groupBy("element").agg(F.count("*").alias("n")).where("n > 2")
    rows = common.groupBy(F.shiftrightunsigned("element", 64 - _BUCKET_BITS).alias("bucket")).agg(F.least(F.max("n"), F.lit(65_535)).alias("n")).toArrow()
    counts = np.zeros(1 << _BUCKET_BITS, np.uint16)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _outlines(docs: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """``doc_id, size, profile, rare``: what is needed of the sets to find pairs that may be similar.

    The profile has how many elements fall into each of a few cells, 255 standing for more.  ``rare`` has the set's first
    elements in one order for all, the rarest first, one more than a partner may lack.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, sizes = shingle_sets(batch.column("text").to_pylist(), width)
            row = np.repeat(np.arange(len(sizes)), sizes)
            cell = row * _CELLS + (mix(shingles + np.uint64(7)) % np.uint64(_CELLS)).astype(np.int64)
            counts = np.minimum(np.bincount(cell, minlength=len(sizes) * _CELLS), 255).astype(np.uint8)
            order = np.lexsort((frequencies[shingles >> np.uint64(64 - _BUCKET_BITS)], row))
            n_rare = np.minimum(sizes + (-percent * sizes // 100) + 1, sizes)
            first = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < n_rare[row]
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n_rare))), pa.int32()), pa.array(shingles[order][first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), binary_array(counts, np.full(len(sizes), _CELLS)), rare], names=["doc_id", "size", "profile", "rare"])

    return docs.mapInArrow(run, "doc_id bigint, size bigint, profile binary, rare array<bigint>")


def _may_be_similar(percent: int):
    """Keeps pairs whose profiles differ no more than similar enough sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _CELLS).astype(np.int16) for c in ("profile_a", "profile_b"))
                both = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
                near = (100 + percent) * np.abs(a - b).sum(axis=1, dtype=np.int64) <= (100 - percent) * both
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _are_similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _compare(percent: int):
    """Compares the sets of a block with each other, or those of two blocks across.

    Returns for each document how many it is linked with here, copies counted, and the least one it hangs together with.
    """

    def run(block: pa.Table) -> pa.Table:
        remember_alone()  # this worker may have read texts before, and needs the memory now
        doc_id, own, low, high, copies = (block.column(c).to_numpy() for c in ("doc_id", "own_block", "low", "high", "copies"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        _, code = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        holders, frequency = row[np.argsort(code, kind="stable")], np.bincount(code)
        starts, ends = np.cumsum(frequency) - frequency, np.cumsum(sizes)
        # What no other set has differs from all of them; a set with too much of it has no partner here.
        alone = np.bincount(row, weights=frequency[code] == 1, minlength=len(sets)).astype(np.int64)
        least_partner = np.maximum(sizes.min(), -(-percent * sizes // 100))
        links, group = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for i in np.flatnonzero((100 + percent) * (sizes - alone) >= percent * (sizes + least_partner)).tolist():
            shingles = code[ends[i] - sizes[i]:ends[i]]
            shingles = shingles[frequency[shingles] > 1]
            count = frequency[shingles]
            at = np.repeat(starts[shingles] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            shared = np.bincount(holders[at], minlength=len(sets))
            linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
            linked[i] = False
            if low[0] != high[0]:
                linked &= own != own[i]
            links[i] = copies[linked].sum()
            joined = np.unique(np.append(group[linked], group[i]))
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        least = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(least, group, doc_id)
        return pa.table({"doc_id": doc_id, "n_links": links, "root": least[group]})

    return run


def link_documents(docs: DataFrame, width: int = 3, percent: int = 90, n_parts: int = 3, block_shingles: int = 500_000, few: int = 30) -> DataFrame:
    """Links the rows of ``docs(doc_id, text)`` whose sets of ``width``-word shingles have ``percent`` of their union in common.

    Returns for each row ``doc_id, n_shingles, n_links`` and ``component_id``, the least document that can be reached
    over links.  Texts that are null or without words are linked with nothing, and rows without ``doc_id`` have no
    component.  Rows that repeat a ``doc_id`` are taken for copies.  ``n_parts`` is the number of parts of a group of
    elements (see the module's text); 2 takes less room, 3 finds fewer candidates in vain.  An element is compared
    pair by pair where at most ``few`` sets have it among their rarest.
    """
    scratch = Scratch(docs.sparkSession, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.where("doc_id is not null")

    classes = scratch.keep(_classes(docs, width), "classes")
    same = classes.where("n_shingles > 0 and doc_id is not null").groupBy("c1", "c2", "n_shingles").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    classes = scratch.keep(classes.join(same, ["c1", "c2", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep"), F.coalesce("copies", F.lit(1)).alias("copies")), "representatives")

    method = PartEnum(percent, n_parts)
    found = scratch.keep(_candidates(named, lambda batch: method.signatures(*shingle_sets(batch.column("text").to_pylist(), width))), "candidates")
    rep_of = classes.where("doc_id is not null").select("doc_id", "rep").distinct()
    # A representative with a candidate of another set.
    found = found.join(rep_of.toDF("a", "rep_a"), "a").join(rep_of.toDF("b", "rep_b"), "b").where("rep_a != rep_b")
    found = found.select(F.explode(F.array("rep_a", "rep_b")).alias("doc_id")).distinct()
    members = scratch.keep(found.join(classes.where("doc_id = rep").dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "n_shingles", "copies"), "members")
    scratch.drop("candidates")
    outlines = scratch.keep(_outlines(_texts_of(named, members.select("doc_id")), _frequencies(named, width), width, percent), "outlines")

    rare = outlines.select(F.explode("rare").alias("element"), "doc_id")
    holders = scratch.keep(rare.groupBy("element").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1"), "holders")
    shared = scratch.keep(rare.join(holders, "element"), "shared-elements")
    common = shared.where(F.col("n") > few).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    clusters = scratch.keep(components(common, scratch, "clusters").toDF("doc_id", "component"), "clusters")

    # At most ``few`` documents meet at an element here, and a pair of one cluster is compared there.
    meeting = shared.where(F.col("n") <= few).groupBy("element").agg(F.collect_list("doc_id").alias("docs"))
    pairs = meeting.select("docs", F.explode("docs").alias("a")).select("a", F.explode("docs").alias("b")).where("a < b").distinct()
    profiles = outlines.select("doc_id", "size", "profile").join(clusters, "doc_id", "left")
    for side in ("a", "b"):
        pairs = pairs.join(profiles.toDF(side, f"size_{side}", f"profile_{side}", f"cluster_{side}"), side)
    pairs = pairs.where("coalesce(cluster_a != cluster_b, true)").where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    pairs = scratch.keep(pairs.drop("cluster_a", "cluster_b").mapInArrow(_may_be_similar(percent), "a bigint, b bigint"), "pairs")
    for name in ("outlines", "holders", "shared-elements"):
        scratch.drop(name)

    # Whole sets take more room than the texts, so only those still to be compared are written.
    wanted = scratch.keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(clusters.select("doc_id")).distinct(), "wanted")
    sets = scratch.keep(_texts_of(named, wanted).mapInArrow(_with_sets(width), "doc_id bigint, shingles binary"), "sets")
    for side in ("a", "b"):
        pairs = pairs.join(sets.toDF(side, f"shingles_{side}"), side)
    links = scratch.keep(pairs.mapInArrow(_are_similar(percent), "a bigint, b bigint"), "pair-links")

    members = scratch.keep(clusters.join(members, "doc_id"), "clustered")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("n_blocks"))
    members = members.join(sizes, "component").select("doc_id", "component", "copies", "n_blocks", F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("own_block"))
    sets = sets.hint("merge").join(members, "doc_id")
    blocks = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    blocks = blocks.select("component", F.least("own_block", "other").alias("low"), F.greatest("own_block", "other").alias("high"), "own_block", "doc_id", "copies", "shingles")
    compared = scratch.keep(blocks.groupBy("component", "low", "high").applyInArrow(_compare(percent), "doc_id bigint, n_links bigint, root bigint"), "compared")
    scratch.drop("sets")

    linked = components(links.unionByName(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))), scratch, "links").toDF("rep", "component_id")
    copies = classes.where("doc_id = rep").select(F.col("doc_id").alias("b"), F.col("copies").alias("n_links")).dropDuplicates(["b"])
    across = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).join(copies, "b").select(F.col("a").alias("doc_id"), "n_links")
    partners = compared.select("doc_id", "n_links").unionByName(across).groupBy(F.col("doc_id").alias("rep")).agg(F.sum("n_links").alias("n_links"))
    return (classes.join(linked, "rep", "left").join(partners, "rep", "left")
            .select("doc_id", "n_shingles", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id")))
