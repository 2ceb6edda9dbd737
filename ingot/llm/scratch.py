"""Tables that one run writes between its steps, and slices of Arrow batches small enough to work on."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ingot.session import new_run_folder


class Scratch:
    """A folder of its own for one run, in the storage that all executors share.

    A step's result is written once and read back, so what follows doesn't depend on executors that may be lost
    and nothing is computed twice.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_folder(spark, label)

    def free(self) -> None:
        """Lets Spark delete the shuffle files of finished steps.

        It does so when the driver's JVM collects its garbage; left to itself that may be after the whole run, and the
        executors' disks would have to hold the shuffles of all steps at once.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        self.free()
        frame.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Deletes a table that this run has written and no longer reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


_forget_last: Callable[[], None] | None = None


def remember_alone(forget: Callable[[], None] | None = None) -> None:
    """Makes room for a step of this Python worker: what another one has remembered is forgotten.

    Workers live on from task to task, and with them the words that a step looks up again and again.  Those of several
    steps would add up.  ``forget`` empties the memory of the step that calls this; without it, it has none.
    """
    global _forget_last
    if _forget_last is not None and _forget_last != forget:
        _forget_last()
        pa.default_memory_pool().release_unused()
    _forget_last = forget


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each slice's ``column`` holds about ``max_bytes``; a longer row is a slice of its own."""
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
        for start, end in zip([0, *at], [*at, len(texts)], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value for each size, cut from ``values`` in order."""
    ends = np.concatenate(([0], np.cumsum(sizes * values.itemsize))).astype(np.int64)
    array = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])
    return array.cast(pa.binary())
