"""Finds benchmark items inside training text, so that models aren't tested on what they have read.

The items are indexed by term with their BM25 weights, scaled so that an item scores 1 against itself.  Every passage
of every document is a query.  As in block-max WAND, items lie in blocks, and a term's greatest weight in a block bounds
what any of its items can score; only blocks whose bound reaches the threshold are scored item by item.  What is
retrieved counts once the words of both question and answer are found there in order.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import slices

_SHINGLE = 5
_NO_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words(text: str | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_NO_PUNCTUATION).split()


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """The share of a part's five-word shingles that the passage has; a shorter part is one shingle, none is all found."""
    width = min(_SHINGLE, len(part))
    if not width:
        return 1.0
    wanted = {tuple(part[i:i + width]) for i in range(len(part) - width + 1)}
    return len(wanted & {tuple(passage[i:i + width]) for i in range(len(passage) - width + 1)}) / len(wanted)


class ItemIndex:
    """BM25 weights of ``(item_id, question, answer)`` by term and block of items."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], block: int = 16, k1: float = 1.2, b: float = 0.75):
        parts = [(item_id, words(question), words(answer)) for item_id, question, answer in items]
        # Items of a kind share a block, which keeps the block's bounds low.
        self.items = sorted((p for p in parts if p[1] or p[2]), key=lambda p: (len(p[1]) + len(p[2]), p[1]))
        self.terms: dict[bytes, int] = {}
        bags = [Counter(question + answer) for _, question, answer in self.items]
        for bag in bags:
            for term in bag:
                self.terms.setdefault(term, len(self.terms) + 1)
        sizes = [sum(bag.values()) for bag in bags]
        self.longest = max(sizes, default=1)
        mean = sum(sizes) / max(len(sizes), 1)
        frequency = Counter(term for bag in bags for term in bag)
        self.n_blocks = -(-len(bags) // block)
        self.block = block
        self.weights = np.zeros((len(self.terms) + 1, self.n_blocks * block), np.float32)
        for i, bag in enumerate(bags):
            score = {t: math.log(1 + (len(bags) - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * sizes[i] / mean)) for t, n in bag.items()}
            for term, value in score.items():
                self.weights[self.terms[term], i] = value / sum(score.values())
        self.bounds = self.weights.reshape(len(self.weights), self.n_blocks, block).max(axis=2)

    def search(self, texts: list[str | None], threshold: float) -> Iterator[tuple[int, list[bytes], int, float]]:
        """``(text number, passage, item number, score)`` for every passage and item that reach ``threshold``.

        Texts are cut into cells of the longest item's length, and two neighbouring cells are a passage; so every item
        lies within one.
        """
        if not self.items:
            return
        cut = [words(text) for text in texts]
        n_cells = np.array([-(-len(w) // self.longest) for w in cut], np.int64)
        base = np.cumsum(n_cells) - n_cells
        terms = np.fromiter((self.terms.get(w, 0) for text in cut for w in text), np.int64)
        n_words = np.array([len(w) for w in cut], np.int64)
        place = np.arange(len(terms)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
        cell = np.repeat(base, n_words) + place // self.longest
        known = terms > 0
        cell, terms = np.divmod(np.unique(cell[known] * len(self.weights) + terms[known]), len(self.weights))
        if not len(cell):
            return
        used, first = np.unique(cell, return_index=True)
        bounds = np.zeros((int(n_cells.sum()) + 1, self.n_blocks), np.float32)
        bounds[used] = np.add.reduceat(self.bounds[terms], first)
        ends = np.searchsorted(cell, np.arange(len(bounds) + 1))
        text_of = np.repeat(np.arange(len(cut)), n_cells)
        paired = np.append(text_of[1:] == text_of[:-1], False)
        bounds[:-1][paired] += bounds[1:][paired]
        for at in np.flatnonzero((bounds[:-1] >= threshold).any(axis=1)).tolist():
            own = np.unique(terms[ends[at]:ends[at + 1 + int(paired[at])]])
            for b in np.flatnonzero(bounds[at] >= threshold).tolist():
                scores = self.weights[own, b * self.block:(b + 1) * self.block].sum(axis=0)
                for i in np.flatnonzero(scores >= threshold).tolist():
                    text, start = int(text_of[at]), int(at - base[text_of[at]]) * self.longest
                    yield text, cut[text][start:start + 2 * self.longest], b * self.block + i, float(scores[i])


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, found: float = 0.8, items_at_once: int = 20_000) -> DataFrame:
    """Items of ``items(item_id, question, answer)`` that stand in ``docs(doc_id, text)``: one row for each such pair.

    ``threshold`` is the share of an item's own BM25 score that a passage must reach to be looked at, ``found`` the share
    of five-word shingles that question and answer each need there.  Null and empty texts contain nothing, and items
    without words are nowhere.  Items are searched for in groups of ``items_at_once``, so the index always fits a task.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("bigint"), F.col("question").cast("string"), F.col("answer").cast("string"))
    n_groups = max(1, -(-items.count() // items_at_once))

    def search(index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                rows = []
                for text, passage, item, score in index.search(batch.column("text").to_pylist(), threshold):
                    item_id, question, answer = index.items[item]
                    shares = overlap(question, passage), overlap(answer, passage)
                    if min(shares) >= found:
                        rows.append((text, item_id, score, *shares))
                at, ids, *values = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(ids, pa.int64()), *(pa.array(v, pa.float64()) for v in values)],
                                                 names=["doc_id", "item_id", "score", "question_share", "answer_share"])

        return docs.mapInArrow(run, "doc_id bigint, item_id bigint, score double, question_share double, answer_share double")

    result = None
    for group in range(n_groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(n_groups)) == group).collect()
        part = search(ItemIndex([tuple(row) for row in rows]))
        result = part if result is None else result.unionByName(part)
    return result.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("score", "question_share", "answer_share")))
