"""Mixes sources to target weights, none of them repeated more often than allowed.

Capped water-filling: every source gets its share of the corpus by weight, a source that would need more than
``max_epochs`` of its words is clamped there, and what it leaves is dealt over the others by weight until none is above.

A source's documents are then all taken as often as its target allows, and some once more.  Which ones is decided by a
seeded hash, size class by size class from the longest documents down: each class takes the documents of the lowest
hashes until its share of the words is reached, and passes on what the last document missed or exceeded.  So long and
short documents are repeated alike, and a source comes within about one short document of its target.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch
from ingot.operators.joins import lookup

WORD = r"[^\x20\x09-\x0D]+"
_LIMITS_SCHEMA = "source_key string, size_class int, last_pick bigint"


def _source_key(source: str) -> Column:
    """A source as a value that is never null, so that rows without a source can be joined too."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _measured(docs: DataFrame, seed: int, *kept: str | Column) -> DataFrame:
    """The columns ``kept`` of ``docs(doc_id, text, source)`` with each row's size, size class and place in the draw."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # Documents without an id are told apart by their text.
    pick = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), F.when(F.col("doc_id").isNull(), F.col("text")))
    measured = docs.select(*kept, _source_key("source").alias("source_key"), size.alias("size"), F.shiftrightunsigned(pick, 1).alias("pick"))
    return measured.withColumn("size_class", F.length(F.bin("size")))


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``sources(weight, source_size)``: shares by weight of all sizes, up to ``max_epochs`` sizes each.

    With the sources in order of size by weight, those before any one of them clamped, the rest divides what they leave
    at a level; the highest such level is where no further source needs clamping.  There is one row for each source.
    """
    limit = F.lit(float(max_epochs)) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "source_key")
    taken = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) - taken
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return sources.withColumn("_level", level).withColumn(
        "target", F.least(limit, F.col("weight") * F.max("_level").over(Window.partitionBy()))).drop("_level")


def _draw(classes: pd.DataFrame) -> pd.DataFrame:
    """The last place in the draw that is taken in each size class of one source.

    ``classes`` has the documents of each class around the place where its share ends, and the words still ``wanted`` there.
    """
    carried, rows = 0.0, []
    for (size_class, wanted, start), docs in classes.sort_values("pick").groupby(["size_class", "wanted", "cell_start"], sort=False):
        rows.append((size_class, wanted, start, docs["pick"].to_numpy(), docs["size"].to_numpy()))
    found = []
    for size_class, wanted, start, pick, size in sorted(rows, key=lambda r: -r[0]):
        # Equal places in the draw are taken together.
        ends = np.append(0, np.flatnonzero(np.diff(pick, append=-1)) + 1)
        words = np.append(0, np.cumsum(size))[ends]
        best = int(np.argmin(np.abs(words - (wanted + carried))))
        carried += wanted - words[best]
        found.append((size_class, pick[ends[best] - 1] if best else start - 1))
    return pd.DataFrame(found, columns=["size_class", "last_pick"]).assign(source_key=classes["source_key"].iloc[0])[["source_key", "size_class", "last_pick"]]


def _plan(measured: DataFrame, weights: DataFrame, max_epochs: float, scratch: Scratch, docs_per_cell: int) -> tuple[DataFrame, DataFrame]:
    """Targets of the sources, and where each size class of a source stops taking documents once more."""
    weights = weights.select(_source_key("source").alias("source_key"), F.col("weight").cast("double").alias("weight")).where("weight > 0")
    sizes = measured.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    given = sizes.join(weights.groupBy("source_key").agg(F.sum("weight").alias("weight")), "source_key", "left")
    total = F.sum("source_size").over(Window.partitionBy())
    # Sources without weight count towards the corpus, but not among those that share it.
    weighted = fill_targets(given.withColumn("weight", F.coalesce("weight", F.lit(1e-300))), max_epochs)
    targets = scratch.keep(weighted.withColumn("target", F.when(F.col("weight") > 1e-300, F.col("target")).otherwise(0.0)).withColumn("_total", total).select(
        "source_key", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("epochs")), "targets")

    # A class is looked at in cells of its draw, few enough documents in each, and only the cell where its share ends in detail.
    bits = max(0, math.ceil(math.log2(max(1, measured.count()) / docs_per_cell)))
    in_cells = measured.where("size > 0").withColumn("cell", F.shiftright("pick", 63 - bits) if bits else F.lit(0).cast("bigint"))
    cells = in_cells.groupBy("source_key", "size_class", "cell").agg(F.sum("size").alias("words"))
    draw = Window.partitionBy("source_key", "size_class").orderBy("cell")
    before = F.sum("words").over(draw) - F.col("words")
    wanted = F.sum("words").over(Window.partitionBy("source_key", "size_class")) * (F.col("epochs") - F.floor("epochs"))
    last = cells.join(targets, "source_key").select("source_key", "size_class", "cell", "words", before.alias("before"), wanted.alias("share"))
    last = last.where("before <= share and share < before + words").select(
        "source_key", "size_class", "cell", (F.col("share") - F.col("before")).alias("wanted"), F.shiftleft("cell", 63 - bits).alias("cell_start") if bits else F.lit(0).cast("bigint").alias("cell_start"))
    around = in_cells.join(last, ["source_key", "size_class", "cell"]).select("source_key", "size_class", "wanted", "cell_start", "pick", "size")
    return targets, scratch.keep(around.groupBy("source_key").applyInPandas(_draw, _LIMITS_SCHEMA), "limits")


def _with_repetitions(measured: DataFrame, targets: DataFrame, limits: DataFrame) -> DataFrame:
    with_targets = lookup(measured, targets, ["source_key"])
    found = lookup(with_targets, limits, ["source_key", "size_class"])
    once_more = F.coalesce(F.col("pick") <= F.col("last_pick"), F.lit(False)).cast("bigint")
    return found.withColumn("repetitions", F.floor("epochs") + once_more)


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0, docs_per_cell: int = 1_000) -> DataFrame:
    """How often to take each of ``docs(doc_id, text, source)`` so that the sources meet their ``weights(source, weight)``.

    Sizes are words, and the mix has as many as the corpus.  Returns for each row ``doc_id, source, size, source_size,
    target`` (both of its source), ``repetitions`` and ``taken``, the words it contributes.  No document is taken more
    than ``max_epochs`` times, rounded up.  Null text has size 0; rows without a source are a source of their own; one
    without a weight isn't taken.  Rows that repeat a ``doc_id`` are taken alike, and a rerun takes the same.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    measured = scratch.keep(_measured(docs, seed, "doc_id", "source"), "sizes")
    found = _with_repetitions(measured, *_plan(measured, weights, max_epochs, scratch, docs_per_cell))
    return found.select("doc_id", "source", "size", "source_size", "target", "repetitions", (F.col("size") * F.col("repetitions")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0, docs_per_cell: int = 1_000) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix` takes it, numbered in ``repetition`` from 1."""
    scratch = Scratch(docs.sparkSession, "mixed-documents")
    docs = docs.drop("repetition")
    whole = _measured(docs, seed, F.struct("*").alias("document"))
    measured = scratch.keep(whole.drop("document"), "sizes")
    taken = _with_repetitions(whole, *_plan(measured, weights, max_epochs, scratch, docs_per_cell)).where("repetitions > 0")
    return taken.select("document.*", F.explode(F.sequence(F.lit(1).cast("bigint"), "repetitions")).alias("repetition"))
