"""Removes long passages that already occurred, byte for byte, with suffix arrays that grow in levels.

The index points at suffixes of the corpus, in order of their content.  Not every suffix is needed: a match of
``LENGTH`` bytes is a *window*, neighbouring windows that share their least ``SEED``-byte hash form a *run*, and one
entry stands for a run.  Where a run starts and ends follows from the text around it alone, so a repeated passage
repeats its runs.  A new batch gets such an array of its own; scanning it together with the levels of earlier batches
finds, for every run,

* an earlier run with the same text: all its windows are repeats;
* other runs with the same seed: some windows may be shared, and those runs are compared window by window.  So are
  runs in which the seed itself comes back, as a window may repeat inside them.

Levels of about the same size are merged, so there are few of them however many batches arrive.  Texts whose 64-bit
hashes are equal are taken for equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.jaccard_join import mix
from ingot.llm.scratch import Scratch, slices

LENGTH = 100
SEED = 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ENTRY = "seed bigint, content bigint, doc_id bigint, start bigint, run bigint, loops boolean, known boolean"


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Rolling:
    """Hashes of any stretch of a byte string, from sums over its prefixes."""

    _symbols = mix(np.arange(1, 257, dtype=np.uint64))

    def __init__(self, data: np.ndarray):
        room = 1 << max(20, int(len(data)).bit_length())
        self.inverse = _powers(_BASE_INVERSE, room)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self._symbols[data] * _powers(_BASE, room)[:len(data)], dtype=np.uint64)))

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.inverse[start])


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    span, n = 1, len(values) - width + 1
    while 2 * span <= width:
        values, span = choose(values[:-span], values[span:]), 2 * span
    return choose(values[:n], values[width - span:width - span + n])


def _runs(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(seed, content, text number, start in its text, windows, whether the seed comes back)`` of every run in ``data``."""
    hashes = Rolling(data)
    ends = np.cumsum(sizes)
    n_windows = len(data) - LENGTH + 1
    if n_windows < 1:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, bool))
    seeds, width = hashes(np.arange(len(data) - SEED + 1), SEED), LENGTH - SEED + 1
    least = _sliding(seeds, width, np.minimum)
    # A seed is chosen if it is the least of some window; equal neighbours among the chosen are a seed that comes back.
    around = _sliding(np.pad(least, width - 1), width, np.maximum)
    chosen = np.flatnonzero(seeds == around)
    twice = np.zeros(len(seeds) + 1, np.int64)
    twice[chosen[:-1][seeds[chosen[1:]] == seeds[chosen[:-1]]] + 1] = 1
    twice = np.cumsum(twice)
    inside = np.zeros(len(data) + 1, np.int8)
    long = sizes >= LENGTH
    np.add.at(inside, (ends - sizes)[long], 1)
    np.add.at(inside, (ends - LENGTH + 1)[long], -1)
    inside = np.cumsum(inside[:n_windows]).astype(bool)
    text = np.repeat(np.arange(len(sizes)), sizes)[:n_windows]
    opens = inside.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    start = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    run = np.flatnonzero(closes) - start + 1
    loops = twice[start + run + width - 1] > twice[start]
    return least[start], hashes(start, run + LENGTH - 1), text[start], start - (ends - sizes)[text[start]], run, loops


def _bytes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All texts of the batch as bytes back to back (null is empty), and their sizes."""
    texts = [t.as_py().encode("utf-8") if t.is_valid else b"" for t in batch.column("text")]
    return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)


def _own_hash(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(doc_id.astype(np.uint64)) + start.astype(np.uint64))


def _joined(doc_id: np.ndarray, start: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs that follow each other in a document as one."""
    order = np.lexsort((start, doc_id))
    doc_id, start, run = doc_id[order], start[order], run[order]
    opens = np.ones(len(order), bool)
    opens[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1] + run[:-1])
    first = np.flatnonzero(opens)
    return doc_id[first], start[first], np.add.reduceat(run, first) if len(first) else run


def _firsts(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Entries for the index: of equal texts only the first; the others are known to be repeats already."""
    seed, content, doc_id, start, run, loops = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((start, doc_id, content, seed))
    opens = np.ones(len(order), bool)
    opens[1:] = (seed[order][1:] != seed[order][:-1]) | (content[order][1:] != content[order][:-1])
    first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))] if len(order) else order
    later = np.zeros(len(order), bool)
    later[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])  # a repeated row isn't earlier than itself
    again = _joined(doc_id[later], start[later], run[later])
    joined = (_own_hash(*again[:2]), np.zeros(len(again[0]), np.uint64), *again, np.zeros(len(again[0]), bool))
    for columns, is_known in (((seed[~later], content[~later], doc_id[~later], start[~later], run[~later], loops[~later]), False), (joined, True)):
        for i in range(0, len(columns[0]), 100_000):
            a, b, *rest = (c[i:i + 100_000] for c in columns)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (a.view(np.int64), b.view(np.int64), *rest)), pa.array(np.full(len(a), is_known))],
                                             names=["seed", "content", "doc_id", "start", "run", "loops", "known"])


def suffix_array(docs: DataFrame) -> DataFrame:
    """Entries of all runs of ``docs(doc_id, text)``, equal runs of a task already joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in slices(batches, "text", 1_000_000):
            seed, content, text, *rest = _runs(*_bytes(batch))
            parts.append((seed, content, batch.column("doc_id").to_numpy()[text], *rest))
        if parts:
            yield from _firsts(parts)

    return docs.mapInArrow(run, _ENTRY)


def _windows(texts: DataFrame, share: int, n_shares: int) -> DataFrame:
    """``hash, doc_id, start, run`` for every single window of the runs that ``texts(doc_id, text, starts, runs)`` lists.

    Only windows whose hash belongs to this ``share``; equal windows are always in the same one.

    ``run`` is 0 for windows still to be compared.  Of equal ones in a task only the first is; the others are repeats
    already, and come as runs of their length under a hash of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int32))]
        for batch in slices(batches, "text", 1_000_000):
            data, sizes = _bytes(batch)
            starts, runs = (batch.column(c) for c in ("starts", "runs"))
            start, size = starts.flatten().to_numpy(), runs.flatten().to_numpy()
            text = np.repeat(np.repeat(np.arange(len(sizes)), np.diff(starts.offsets.to_numpy())), size)
            at = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
            at, text = (x[at <= sizes[text] - LENGTH] for x in (at, text))
            found = Rolling(data)(at + (np.cumsum(sizes) - sizes)[text], LENGTH)
            own = (found >> np.uint64(7)) % np.uint64(n_shares) == share
            parts.append((found[own], batch.column("doc_id").to_numpy()[text[own]], at[own].astype(np.int32)))
        hashes, doc_id, start = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        order = np.lexsort((start, doc_id, hashes))
        opens = np.ones(len(order), bool)
        opens[1:] = hashes[order[1:]] != hashes[order[:-1]]
        first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))] if len(order) else order
        later = np.zeros(len(order), bool)
        later[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
        again = _joined(doc_id[later], start[later].astype(np.int64), np.ones(int(later.sum()), np.int64))
        for columns in ((hashes[~later], doc_id[~later], start[~later], np.zeros(int((~later).sum()), np.int64)), (_own_hash(*again[:2]), *again)):
            for i in range(0, len(columns[0]), 100_000):
                h, *rest = (c[i:i + 100_000] for c in columns)
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), *(pa.array(r, pa.int64()) for r in rest)], names=["hash", "doc_id", "start", "run"])

    return texts.mapInArrow(run, "hash bigint, doc_id bigint, start bigint, run bigint")


class SuffixLevels:
    """Suffix arrays of earlier batches, in levels of doubling size."""

    def __init__(self, spark: SparkSession):
        self.scratch = Scratch(spark, "suffix-levels")
        self.levels: list[tuple[int, DataFrame]] = []
        self.n_batches = 0

    def entries(self) -> list[DataFrame]:
        return [level for _, level in self.levels]

    def add(self, entries: DataFrame) -> None:
        """Adds a batch of one unit; while the last two levels are of equal size, they become one."""
        self.n_batches += 1
        size, merged = 1, entries
        while self.levels and self.levels[-1][0] == size:
            size, merged = 2 * size, merged.unionByName(self.levels.pop()[1])
        first = merged.where("not known").groupBy("seed", "content").agg(F.min(F.struct("doc_id", "start", "run", "loops")).alias("f"))
        first = first.select("seed", "content", "f.*", F.lit(False).alias("known")).repartition("seed").sortWithinPartitions("seed", "content")
        self.levels.append((size, self.scratch.keep(first, f"batch-{self.n_batches}")))


def _with_repeat(entries: DataFrame) -> DataFrame:
    """Adds whether an entry with the same text begins at an earlier place."""
    same = Window.partitionBy("seed", "content").orderBy("doc_id", "start")
    place = F.struct("doc_id", "start")
    return entries.withColumn("repeat", F.col("known") | (F.first(place).over(same) != place))


def _scan(entries: DataFrame) -> DataFrame:
    """Marks each entry as a repeat of an earlier one with the same text, or as sharing its seed with other texts."""
    of_seed = Window.partitionBy("seed")
    marked = _with_repeat(entries).withColumns({
        "unsure": F.col("loops") | (F.min("content").over(of_seed) != F.max("content").over(of_seed)),
    })
    return marked.where("repeat or unsure").select("doc_id", "start", "run", "repeat")


def _per_document(marks: DataFrame) -> DataFrame:
    lists = marks.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "run"))).alias("m"))
    return lists.select("doc_id", F.col("m.start").alias("starts"), F.col("m.run").alias("runs"))


def _repeated_windows(texts: DataFrame, share: int, n_shares: int) -> DataFrame:
    place = F.struct("doc_id", "start")
    earliest = F.first(place).over(Window.partitionBy("hash").orderBy("doc_id", "start"))
    found = _windows(texts, share, n_shares).withColumn("repeat", (F.col("run") > 0) | (earliest != place)).where("repeat")
    return found.select("doc_id", "start", F.greatest("run", F.lit(1)).alias("run"))


def find_repeats(batch: DataFrame, corpus: DataFrame, levels: SuffixLevels, keep_index: bool = True, n_shares: int = 4) -> DataFrame:
    """``doc_id, starts, runs``: where in ``batch(doc_id, text)`` windows start that occurred before.

    Documents of ``batch`` come after all that ``levels`` knows, and ``corpus`` has the texts of both.  Each run covers
    ``run + LENGTH - 1`` bytes from its start.  Windows are compared in ``n_shares`` steps, so that disks hold the
    hashes of one share at a time.
    """
    scratch = Scratch(batch.sparkSession, "repeats")
    entries = [suffix_array(batch)]
    if keep_index or levels.levels:
        entries = [scratch.keep(entries[0], "entries"), *levels.entries()]
    marks = scratch.keep(_scan(reduce(DataFrame.unionByName, entries)), "marks")
    if keep_index:
        levels.add(entries[0])
    # Always a merge join: a plan that broadcasts small inputs would behave otherwise on large ones.
    unsure = scratch.keep(corpus.hint("merge").join(_per_document(marks.where("not repeat")), "doc_id"), "unsure")
    found = [marks.where("repeat").select("doc_id", "start", "run")]
    for share in range(n_shares):
        found.append(scratch.keep(_repeated_windows(unsure, share, n_shares), f"windows-{share}"))
    return scratch.keep(_per_document(reduce(DataFrame.unionByName, found)), "found")


def _cut(texts: DataFrame) -> DataFrame:
    """Cuts the found passages out of ``texts(doc_id, text, starts, runs)``; what remains are bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, starts, runs in zip(*(batch.column(c) for c in ("text", "starts", "runs")), strict=True):
                data = text.as_py().encode("utf-8") if text.is_valid else b""
                if not starts.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                start, size = starts.values.to_numpy(), runs.values.to_numpy()
                start, end = (np.minimum(x, len(data)) for x in (start, start + size + LENGTH - 1))
                edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.select("doc_id", "text", "starts", "runs").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every byte of ``docs(doc_id, text)`` in a ``LENGTH``-byte string that also starts earlier.

    Earlier is a smaller ``doc_id``, or the same document nearer its start.  Returns ``doc_id, n_bytes, n_removed,
    n_spans`` and the remaining bytes as ``kept``, which need not be valid UTF-8 where a cut splits a character.  Null
    texts are empty.  Rows without ``doc_id`` keep their text, and a row that is there twice is cut like one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = docs.where("doc_id is not null")
    levels = SuffixLevels(docs.sparkSession)
    found = find_repeats(named, named, levels, keep_index=False)
    levels.scratch.free()
    return _cut(docs.hint("merge").join(found, "doc_id", "left"))
