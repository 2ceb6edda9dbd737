"""Packs documents into training sequences of a fixed number of tokens, wasting as little room as possible.

Hierarchical residual packing: the pieces are dealt over tasks, and each task packs its share best-fit, the longest
first.  Nearly full sequences are done.  The rest, few from each task, become items of the next round, which has
fewer tasks, until one round in a single task has joined what could be joined, or a round joins next to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.scratch import Scratch, binary_array, slices
from ingot.llm.token_ids import encoder

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenises ``docs(doc_id, text)`` and cuts what is longer than ``capacity``.

    Each document ends with ``end_id``.  Returns for each piece its number within the document, the ids before it
    there, its length and its ids (unsigned 32-bit little-endian).  Empty and null texts are the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in slices(batches, "text"):
            ids, sizes = encode(batch.column("text").to_pylist())
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            n_pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), n_pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                 pa.array(length, pa.int64()), binary_array(ids, length)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES_SCHEMA)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Puts each item, the largest first, where it leaves the least room.  Returns each item's bin and its offset there.

    The rooms that open bins have are the set bits of one integer, so the best fit is found without a search.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            target = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, target, n_bins = capacity, n_bins, n_bins + 1
        bins[item], offsets[item] = target, capacity - room
        if left := room - size:
            waiting[left].append(target)
            rooms |= 1 << left
    return bins, offsets


def _pack_share(capacity: int, round_no: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        length, offset = (rows.column(c).to_numpy() for c in ("length", "offset"))
        _, item = np.unique(rows.column("sequence_id").to_numpy(), return_inverse=True)
        bins, base = best_fit(np.bincount(item, weights=length).astype(np.int64), capacity)
        first_id = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        sequence = bins[item]
        fill = np.bincount(sequence, weights=length).astype(np.int64)
        for name, values in (("sequence_id", first_id + sequence), ("offset", offset + base[item]), ("fill", fill[sequence])):
            rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield from rows.to_batches(max_chunksize=50_000)

    return run


def pack(pieces: DataFrame, scratch: Scratch, capacity: int = 4096, per_task: int = 250_000, fan_in: int = 16,
         nearly_full: float = 0.98) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``capacity``.

    No two pieces of a sequence overlap and none leaves a gap.  ``pieces`` should be narrow and already written, as
    all its columns travel along; columns named ``sequence_id``, ``offset`` or ``fill`` are replaced.
    """
    work = pieces.drop("sequence_id", "offset", "fill")
    schema = T.StructType([*work.schema.fields, *(T.StructField(c, T.LongType()) for c in ("sequence_id", "offset", "fill"))])
    work = work.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "fill": F.lit(0).cast("long")})
    n_items = pieces.count()
    n_tasks = max(1, math.ceil(n_items / per_task))
    done, round_no = [], 1
    while True:
        packed = scratch.keep(work.repartition(n_tasks, "sequence_id").mapInArrow(_pack_share(capacity, round_no), schema), f"packed-{round_no}")
        underfull = F.col("fill") < nearly_full * capacity
        # Each sequence has one piece at its start.
        n_sequences, n_left, n_pieces = packed.agg(F.count_if(F.col("offset") == 0), F.count_if(underfull & (F.col("offset") == 0)), F.count_if(underfull)).first()
        if n_tasks == 1 or n_sequences > 0.999 * n_items:  # what is left doesn't fit together
            done.append(packed)
            break
        done.append(packed.where(~underfull))
        work = packed.where(underfull)
        n_tasks = max(math.ceil(n_tasks / fan_in), math.ceil(n_pieces / per_task) if n_tasks > fan_in else 1)
        n_items, round_no = n_left, round_no + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("fill")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Packs all of ``docs(doc_id, text)``: one row for each piece with its place and a checksum of its ids.

    The ids themselves stay out of the rounds, which move rows about.  With ``with_ids`` they are kept and joined to the
    places in the end: ``ids`` are what a trainer reads, unsigned 32-bit little-endian.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn("ids_crc32", F.crc32("ids"))
    if not with_ids:
        return pack(scratch.keep(pieces.drop("ids"), "pieces"), scratch, capacity)
    pieces = scratch.keep(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), scratch, capacity).join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")
