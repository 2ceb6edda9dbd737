"""Reading the landing-zone extracts: Bronze tables and the file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..specs import ENTITIES


# Most parts a small scan is spread into.
SPREAD_PARTITIONS = 256


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one split per core.

    A large table arrives in many files and row groups and is read in parallel
    as it is; a small extract written as one row group would otherwise put all
    of its (regex-heavy) cleansing into a single task.  Only then is it
    redistributed, round robin, before any work is done on it, into at most
    ``SPREAD_PARTITIONS`` parts so a small file on a very large cluster does not
    turn into thousands of near-empty tasks.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight Bronze tables, keyed by entity name."""
    return {name: spread(read_table(spark, folder, e.bronze_table)) for name, e in ENTITIES.items()}


def file_state(spark: SparkSession, folder: str) -> str:
    """A checksum of the names, sizes and times of the files behind the Bronze tables.

    Spark lists them, in parallel if there are many, and opens none.
    """
    paths = [f"{folder.rstrip('/')}/{e.bronze_table}.parquet" for e in ENTITIES.values()]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    count, checksum = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{count}:{checksum}"
