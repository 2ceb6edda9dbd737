"""Table storage on plain Parquet: versioned tables and partitioned logs.

A warehouse is a folder (local, HDFS, S3 ... anything Hadoop can open).
Each table lives in its own subfolder:

* **Versioned tables** (cleansed, dimensions, facts, marts) are written into
  ``<table>/v=<n>/``.  Spark writes ``_SUCCESS`` when the job commits, and only
  committed versions count, so a reader never sees a half-written table and a
  failed write is simply ignored.  Replacing a table that is being read is safe
  because the new version goes to a new folder.
* **Tables in buckets** (cleansed tables, quarantine and facts) are versioned tables whose
  rows are dealt over buckets by a hash of their key.  An update writes a
  partial version with the touched buckets alone; all others stay where they
  are, and each bucket is read from the newest version that holds it.
* **Logs** (ledgers, Bronze) are partitioned folders written with dynamic
  partition overwrite (replace exactly the partitions written) or append.

File system access goes through Hadoop's ``FileSystem`` so the same code works
on a laptop and on a cluster's shared storage.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"v=(\d+)(-partial)?")
_BUCKET = re.compile(r"bucket=\d+-of-(\d+)")
# Rows that a bucket holds when a table is first dealt out; it is dealt anew at four times as many.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def bucket_of(keys: Sequence[str], n_buckets: int) -> Column:
    """The bucket of a row by its key, with the number of buckets: ``00003-of-00064``.

    Spark shuffles by the same hash, so a join or window on the key leaves each task with few buckets to write.
    """
    number = F.pmod(F.hash(*keys), F.lit(n_buckets)).cast("string")
    return F.concat(F.lpad(number, 5, "0"), F.lit(f"-of-{n_buckets:05d}"))  # a third of the time that format_string takes


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file system helpers -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    # -- versioned tables ----------------------------------------------------
    def _versions(self, name: str) -> list[tuple[int, bool, str]]:
        """Number, completeness and folder of every version, committed or not, the oldest first."""
        found = [(m, child) for child in self._children(self.path(name)) if (m := _VERSION.fullmatch(child))]
        return sorted((int(m[1]), not m[2], f"{self.path(name)}/{child}") for m, child in found)

    def _committed(self, name: str) -> list[tuple[int, bool, str]]:
        return [v for v in self._versions(name) if self._exists(f"{v[2]}/_SUCCESS")]

    def current_version(self, name: str) -> int | None:
        committed = self._committed(name)
        return committed[-1][0] if committed else None

    def parts(self, name: str, at: int | None = None) -> dict[str, str]:
        """The folders that hold the table as of version ``at`` (now, if None), by bucket; ``""`` for one without buckets."""
        found: dict[str, str] = {}
        for number, complete, folder in reversed(self._committed(name)):
            if at is None or number <= at:
                own = {c: f"{folder}/{c}" for c in self._children(folder) if _BUCKET.fullmatch(c)}
                found = (own or ({"": folder} if complete else {})) | found
                if complete:
                    break
        return found

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, schema: T.StructType | None = None, at: int | None = None,
             buckets: Collection[str] | None = None) -> DataFrame:
        """The committed contents of a table (only ``buckets``, if given); an empty frame of ``schema`` if there are none."""
        folders = [folder for bucket, folder in self.parts(name, at).items() if buckets is None or bucket in buckets]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"table {name} has never been written under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def _new_version(self, name: str, partial: bool = False) -> tuple[int, str]:
        existing = self._versions(name)
        version = (existing[-1][0] + 1) if existing else 1
        return version, f"{self.path(name)}/v={version:06d}{'-partial' if partial else ''}"

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of ``name`` and return its number.

        The new version is written next to the old ones and becomes visible only
        when Spark commits the job, so the replacement is atomic for readers.
        """
        version, folder = self._new_version(name)
        df.write.mode("error").parquet(folder)
        return version

    def update(self, name: str, schema: T.StructType, keys: Sequence[str], changes: DataFrame, n_changes: int,
               merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
        """Merge ``changes`` into a table in buckets and return the buckets written; all others keep their files.

        ``merge(rows, changes)`` gets the stored rows of the touched buckets and returns their new contents.
        ``n_changes`` is at least the number of changes; it and the stored rows decide how many buckets there are.
        """
        stored = self.parts(name)
        n_buckets = next((int(m[1]) for b in stored if (m := _BUCKET.fullmatch(b))), 0)
        n_rows = n_changes + (self.read(name, schema).count() if stored else 0)
        partial = 0 < n_buckets and (n_rows <= 4 * n_buckets * ROWS_PER_BUCKET or n_buckets == MAX_BUCKETS)
        if partial:
            # At most MAX_BUCKETS names reach the driver.
            touched = [f"bucket={r[0]}" for r in changes.select(bucket_of(keys, n_buckets)).distinct().collect()]
            if not touched:
                return []
        else:
            n_buckets = min(MAX_BUCKETS, 2 ** math.ceil(math.log2(max(1, n_rows / ROWS_PER_BUCKET))))
            touched = list(stored)
        merged = merge(self.read(name, schema, buckets=touched), changes)
        _, folder = self._new_version(name, partial)
        merged.withColumn("bucket", bucket_of(keys, n_buckets)).write.mode("error").partitionBy("bucket").parquet(folder)
        return touched if partial else list(self.parts(name))

    # -- partitioned logs ----------------------------------------------------
    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace exactly the partitions present in ``df``; all others are kept."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        """A partitioned log with its declared schema (partition columns keep their declared types)."""
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(self.path(name))
