"""Token ids in compact files: canonical Huffman codes of limited length, in blocks that decode on their own.

Code lengths come from the counts of all ids, so frequent ids take few bits.  A block holds whole documents and the
bit length of every run of ``RUN`` ids; with these checkpoints a block's runs are decoded side by side, one table
lookup for each id.  Blocks are rows of a Parquet table, in order of document, which any Spark storage can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch, binary_array, remember_alone, slices
from ingot.llm.token_ids import encoder

RUN = 128
MAX_BITS = 20
BLOCK_SCHEMA = "part int, ids_before bigint, doc_ids array<bigint>, sizes array<int>, n_ids bigint, run_bits array<int>, bits binary"
PLAIN_SCHEMA = "part int, ids_before bigint, doc_ids array<bigint>, sizes array<int>, ids binary"
IDS_SCHEMA = "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol that give the shortest total under the limit; 0 for symbols that never occur.

    Package-merge: ``max_bits`` times, the symbols are merged by weight with pairs of the level before.
    """
    lengths = np.zeros(len(counts), np.int64)
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << max_bits:
        raise ValueError(f"{len(symbols)} symbols need more than {max_bits} bits")
    weights = counts[symbols].astype(np.int64)
    level, is_symbol = weights, [np.ones(len(weights), bool)]
    for _ in range(max_bits - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        is_symbol.append(order < len(weights))
    taken = 2 * len(symbols) - 2
    for kinds in reversed(is_symbol):
        n_symbols = int(kinds[:taken].sum())
        lengths[symbols[:n_symbols]] += 1
        taken = 2 * (taken - n_symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from the lengths alone: shorter first, equal lengths by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        longest = int(lengths[order[-1]])
        step = np.uint64(1) << (longest - lengths[order]).astype(np.uint64)
        codes[order] = (np.cumsum(step) - step) >> (longest - lengths[order]).astype(np.uint64)
    return codes


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes back to back, and the bits that each run of ``RUN`` ids takes."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids]
    start = np.cumsum(size) - size
    word = start >> 5
    shifted = codes[ids] << (64 - (start & 31) - size).astype(np.uint64)
    # A code is shorter than a word, so codes start in every word but perhaps the last.
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words = np.zeros(int(word[-1]) + 2, np.uint64)
    words[:-1] = np.add.reduceat(shifted >> np.uint64(32), first)
    words[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    n_bytes = -(-int(start[-1] + size[-1]) // 8)
    return words.astype(">u4").tobytes()[:n_bytes], np.add.reduceat(size, np.arange(0, len(ids), RUN))


class Decoder:
    """Looks up the next ``max_bits`` bits in a table of symbol and length."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.max_bits = max_bits
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.symbols = np.repeat(order, 1 << (max_bits - lengths[order])).astype(np.uint32)
        self.symbols.resize(1 << max_bits, refcheck=False)
        self.sizes = lengths[self.symbols].astype(np.int64)

    def decode(self, bits: bytes, run_bits: np.ndarray, n_ids: int) -> np.ndarray:
        raw = np.frombuffer(bits + bytes(RUN * self.max_bits // 8 + 8), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = np.cumsum(run_bits) - run_bits
        ids = np.empty((RUN, len(run_bits)), np.uint32)
        mask = (1 << self.max_bits) - 1
        for i in range(RUN):
            entry = (window[at >> 3] >> (32 - self.max_bits - (at & 7)).astype(np.uint32)) & mask
            ids[i] = self.symbols[entry]
            at += self.sizes[entry]
        return ids.T.reshape(-1)[:n_ids]


def _plain_blocks(docs: DataFrame, tokenizer: str, end_id: int, block_ids: int) -> DataFrame:
    """Blocks of ``docs(doc_id, text)`` in order of ``doc_id``, with ids that are not compressed yet (``<u4``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        waiting: list[tuple[list, np.ndarray, np.ndarray]] = []
        n_waiting = n_written = 0

        def block() -> pa.RecordBatch:
            ids, sizes = (np.concatenate([w[i] for w in waiting]) for i in (1, 2))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([n_written], pa.int64()), pa.array([[d for w in waiting for d in w[0]]], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int32())), pa.array([ids.astype("<u4").tobytes()], pa.binary())],
                names=["part", "ids_before", "doc_ids", "sizes", "ids"])

        for batch in slices(batches, "text", 2_000_000):
            ids, sizes = encode(batch.column("text").to_pylist())
            waiting.append((batch.column("doc_id").to_pylist(), np.insert(ids, np.cumsum(sizes), end_id), sizes + 1))
            n_waiting += len(waiting[-1][1])
            if n_waiting >= block_ids:
                yield block()
                waiting, n_waiting, n_written = [], 0, n_written + n_waiting
        if waiting:
            yield block()

    return docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, PLAIN_SCHEMA)


def count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all of ``blocks(ids)``.  The vocabulary bounds what reaches the driver.

    The workers may have tokenised before, and forget their words here: the steps from now on need the memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember_alone()
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(totals))
                found[:len(totals)] += totals
                totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used], pa.int64())], names=["id", "n"])

    rows = blocks.select("ids").mapInArrow(run, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = 250_000) -> None:
    """Writes the token ids of ``docs(doc_id, text)`` under ``path``, in ascending order of ``doc_id`` (null first).

    Each document ends with ``end_id``; empty and null texts are that alone.  ``path/blocks`` has the ids and
    ``path/code`` each id's code length, from which the codes follow.  Texts are tokenised once: the blocks are kept
    as they are until all ids are counted.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    scratch = Scratch(spark, "plain-tokens")
    plain = scratch.keep(_plain_blocks(docs, tokenizer, end_id, block_ids), "blocks")
    scratch.free()
    lengths = code_lengths(count_ids(plain))
    spark.createDataFrame([(lengths.astype("<u1").tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember_alone()
        codes = canonical_codes(lengths)
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                ids = np.frombuffer(one.column("ids")[0].as_buffer(), "<u4")
                bits, run_bits = encode_block(ids, lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [*one.columns[:4], pa.array([len(ids)], pa.int64()), pa.array([run_bits], pa.list_(pa.int32())), pa.array([bits], pa.binary())],
                    names=["part", "ids_before", "doc_ids", "sizes", "n_ids", "run_bits", "bits"])

    plain.mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents as :func:`write_token_files` wrote them: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned 32-bit little-endian.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], "<u1").astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in range(len(batch)):
                part, before, doc_ids, sizes, n_ids, run_bits, bits = (batch.column(i)[row] for i in range(7))
                sizes = sizes.values.to_numpy().astype(np.int64)
                ids = decoder.decode(bits.as_py(), run_bits.values.to_numpy().astype(np.int64), n_ids.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, len(sizes)), doc_ids.values, pa.array(before.as_py() + np.cumsum(sizes) - sizes), pa.array(sizes), binary_array(ids, sizes)],
                    names=["part", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One row for each part: a part is a task's share, so the number of tasks bounds this table.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("in_parts_before"))
    docs = blocks.mapInArrow(run, IDS_SCHEMA).join(F.broadcast(parts), "part")
    return docs.select("doc_id", (F.col("start") + F.col("in_parts_before")).alias("start"), "n_tokens", "ids")
