"""Judges documents by how well a language model of trusted text predicts them.

The model is an interpolated n-gram model of five characters with modified Kneser-Ney smoothing.  Tasks count their own
share of the trusted text, and the shares are joined by n-gram.  Up to three characters, the probabilities fill a table
of fixed size.  The longer n-grams grow with the text, so they stay a table of Spark's, turned into weights that add up:

    log P(c | h) = log P(c | shorter h) + rest(h) + gain(h, c)

``rest`` is what the context ``h`` leaves to shorter ones, and ``gain`` what having seen ``c`` after it adds; both are 0
for what never occurred.  As a text's score is a plain sum, the weights can be dealt over shards of bounded size, and the
documents pass one after the other, however large the model is.

What is usual differs between languages: the limits are set from quantiles of the trusted documents in each.  A few
insults vanish in the average of a long text, so its most surprising word has a limit of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch, remember_alone, slices

SYMBOLS = 128
ORDER = 5
#: Sequences of four symbols are numbered after those of five.
_FOURS = SYMBOLS**ORDER
#: A document's first characters are judged as if it went on in the usual way for this many.
_USUAL = 40
#: A word's surprise is shared out over its characters and this many more, so that short ones need more of it to stand out.
_WORD_EXTRA = 5


def _symbol_table() -> np.ndarray:
    """Symbols of the characters up to U+FFFF: printable ASCII has its own, white space one, the rest share 32."""
    table = 96 + np.arange(1 << 16) % 32
    table[:0x21] = 0
    table[0x21:0x7F] = np.arange(1, 0x5F)
    return table.astype(np.int32)


_TABLE = _symbol_table()
#: Symbols that words consist of: letters, and all beyond ASCII.  Numbers and keys are no words.
_IN_WORD = np.array([chr(symbol + 0x20).isalpha() or symbol >= 96 for symbol in range(SYMBOLS)])


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each after ``ORDER - 1`` blanks, and where the texts' own characters are."""
    joined = "".join("\n" * (ORDER - 1) + text for text in texts)
    symbols = _TABLE[np.minimum(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF)].astype(np.int64)
    sizes = np.array([len(text) for text in texts], np.int64)
    return symbols, np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * (ORDER - 1), sizes)


def _ngrams(symbols: np.ndarray, order: int) -> np.ndarray:
    """For every place, the number of the ``order`` symbols that end there."""
    grams = symbols.copy()
    for i in range(1, order):
        grams[i:] += symbols[:-i] << 7 * i
    return grams


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``gram, n``: how often each sequence of ``ORDER`` symbols occurs in all of ``docs(text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember_alone()
        for batch in slices(batches, "text"):
            symbols, own = _symbols([text or "" for text in batch.column("text").to_pylist()])
            grams, counts = np.unique(_ngrams(symbols, ORDER)[own], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts, pa.int64())], names=["gram", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by how many sequences occur one to four times."""
    n1, n2, n3, n4 = (max(n, 1) for n in (n1, n2, n3, n4))
    share = n1 / (n1 + 2 * n2)
    return np.clip([0.0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0, [0, 0.95, 1.95, 2.95])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of each symbol after the two before it, for every sequence of three."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    # Lower orders count in how many contexts a sequence occurs, not how often.
    pairs = (counts > 0).sum(axis=0)
    orders = [(pairs > 0).sum(axis=0), pairs, counts]
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for table in orders:
        taken = discounts(*(int((table == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(table, 3)]
        total = table.sum(axis=-1, keepdims=True)
        known = np.maximum(total, 1)
        chance = np.where(total > 0, (table - taken) / known + taken.sum(axis=-1, keepdims=True) / known * chance, chance)
    return np.log(np.maximum(chance, 1e-12)).astype(np.float32).reshape(-1)


def _without_first(grams: DataFrame, order: int) -> DataFrame:
    """The last ``order`` symbols of all ``grams``, and after how many different symbols they occur."""
    return grams.groupBy(F.pmod("gram", F.lit(SYMBOLS**order)).alias("gram")).agg(F.count("*").alias("n"))


def _dense(rows: DataFrame, column: str) -> np.ndarray:
    """``column`` by ``gram``, of three symbols: never more than ``SYMBOLS**3`` rows."""
    found = rows.select("gram", column).toArrow()
    own = found[column].to_numpy()
    values = np.zeros(SYMBOLS**3, own.dtype)
    values[found["gram"].to_numpy()] = own
    return values


class Model:
    """``short`` and ``rest`` by sequences of three symbols, and the table ``weights(gram, gain, rest)`` of longer ones."""

    def __init__(self, counts: DataFrame, scratch: Scratch):
        fives = scratch.keep(counts, "fives")
        fours = scratch.keep(_without_first(fives, 4), "fours")
        self.short = short = kneser_ney(_dense(_without_first(fours, 3), "n").astype(np.int64))

        def with_chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("low", pa.array(np.exp(short[batch.column("gram").to_numpy() % SYMBOLS**3].astype(float))))

        fours = scratch.keep(self._weigh(fours.mapInArrow(with_chance, "gram bigint, n bigint, low double")), "weighed-fours")
        low = fours.select(F.col("gram").alias("suffix"), F.col("chance").alias("low"))
        fives = scratch.keep(self._weigh(fives.withColumn("suffix", F.pmod("gram", F.lit(SYMBOLS**4))).join(low, "suffix").drop("suffix")), "weighed-fives")
        context = F.expr(f"gram div {SYMBOLS}").alias("gram")
        self.rest = _dense(fours.groupBy(context).agg(F.first("rest").alias("rest")), "rest")
        none = F.lit(0.0)
        rows = fives.select("gram", "gain", none.alias("rest")).unionAll(fours.select(F.col("gram") + _FOURS, "gain", none))
        rows = rows.unionAll(fives.groupBy(context).agg(F.first("rest").alias("rest")).select(F.col("gram") + _FOURS, none, "rest"))
        self.weights = scratch.keep(rows.groupBy("gram").agg(F.sum("gain").cast("float").alias("gain"), F.sum("rest").cast("float").alias("rest")), "weights")

    @staticmethod
    def _weigh(grams: DataFrame) -> DataFrame:
        """Adds ``chance``, ``rest`` and ``gain`` to ``grams(gram, n, low)``; ``low`` is the chance after a shorter context."""
        often = dict(grams.where("n <= 4").groupBy("n").count().collect())
        taken = F.element_at(F.array(*map(F.lit, discounts(*(often.get(k, 0) for k in (1, 2, 3, 4))).tolist())), (F.least("n", F.lit(3)) + 1).cast("int"))
        grams = grams.withColumns({"context": F.expr(f"gram div {SYMBOLS}"), "taken": taken})
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left"))
        chance = (F.col("n") - F.col("taken")) / F.col("total") + F.col("left") * F.col("low")
        rest = F.log(F.greatest("left", F.lit(1e-9)))
        return grams.join(contexts, "context").select("gram", chance.alias("chance"), rest.alias("rest"), (F.log(chance) - rest - F.log("low")).alias("gain"))


def _word_surprise(symbols: np.ndarray, found: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The surprise of all words, and where each text's begin among them, from the log probabilities ``found``."""
    places = np.flatnonzero(_IN_WORD[symbols])
    first = np.diff(places, prepend=-2) > 1
    word = np.cumsum(first) - 1
    each = -np.bincount(word, weights=found[places]) / (np.bincount(word) + _WORD_EXTRA)
    ends = np.cumsum(sizes + ORDER - 1)
    return each.astype(np.float32), np.append(0, np.searchsorted(places[first], ends)).astype(np.int32)


def _add_up(grams: np.ndarray, gain: np.ndarray, rest: np.ndarray, short: np.ndarray | None, short_rest: np.ndarray | None):
    """Adds to ``surprise`` and ``words`` what one shard of the weights says; the first one brings the short sequences along."""
    order = np.argsort(grams)
    grams, gain, rest = (np.append(x[order], x.dtype.type(0)) for x in (grams, gain, rest))
    grams[-1] = np.iinfo(np.int64).max

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember_alone()
        # The arrays below take some eighty bytes for each character.
        for batch in slices(batches, "text", 1_000_000):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            symbols, own = _symbols(texts)
            fives, fours = _ngrams(symbols, 5), _ngrams(symbols, 4) + _FOURS
            at_five, at_four = np.searchsorted(grams, fives), np.searchsorted(grams, fours)
            at_five[grams[at_five] != fives] = len(grams) - 1
            at_four[grams[at_four] != fours] = len(grams) - 1
            found = gain[at_five] + gain[at_four]
            found[1:] += rest[at_four[:-1]]
            if short is not None:
                threes = _ngrams(symbols, 3)
                found += short[threes]
                found[1:] += short_rest[threes[:-1]]
            sizes = np.array([len(text) for text in texts], np.int64)
            total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=found[own], minlength=len(sizes))
            each, starts = _word_surprise(symbols, found, sizes)
            if short is None:
                each += batch.column("words").flatten().to_numpy()
            words = pa.ListArray.from_arrays(pa.array(starts), pa.array(each)).cast(batch.schema.field("words").type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(batch.column("surprise").to_numpy() - total), words], names=batch.schema.names)

    return run


def surprise(docs: DataFrame, model: Model, shard_rows: int = 4_000_000) -> DataFrame:
    """``doc_id, lang, n_chars, surprise, worst``: how little the model expected all characters, and the worst word.

    ``surprise`` is a sum over the characters, ``worst`` nearly an average over those of the word; 0 without words.
    """
    n_shards = max(1, math.ceil(model.weights.count() / shard_rows))
    docs = docs.select("doc_id", "lang", "text", F.lit(0.0).alias("surprise"), F.array().cast("array<float>").alias("words"))
    for shard in range(n_shards):
        rows = model.weights.where(F.pmod(F.xxhash64("gram"), F.lit(n_shards)) == shard).toArrow()
        first = (model.short, model.rest.astype(np.float32)) if shard == 0 else (None, None)
        docs = docs.mapInArrow(_add_up(*(rows[c].to_numpy() for c in ("gram", "gain", "rest")), *first), docs.schema)
    return docs.select("doc_id", "lang", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "surprise", F.coalesce(F.array_max("words"), F.lit(0.0)).alias("worst"))


def judge(docs: DataFrame, trusted: DataFrame, reach: float = 4.0, word_reach: float = 3.0, least_known: int = 10) -> DataFrame:
    """Scores all of ``docs(doc_id, lang, text)`` by a model of those that ``trusted(doc_id)`` names.

    Returns ``doc_id, lang, n_chars, perplexity`` (for each character) and ``kept``.  The model counts three quarters of
    the trusted documents; the others show what is usual for text that it hasn't seen.  A document is kept unless its
    perplexity lies further from their median in its language than ``reach`` times their 5 % or 95 % quantile does: far
    above is text of another kind, far below is text that repeats itself.  Counted documents may lie below.  Nor may the
    most surprising word lie further above the median of such words than ``word_reach`` times their 95 % quantile does.

    Languages with fewer than ``least_known`` such documents are held to the limits of all, and so is null.  Null and
    empty texts are not kept; with fewer than that in all languages together, all others are.
    """
    scratch = Scratch(docs.sparkSession, "perplexity")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    trusted = trusted.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct().withColumn("counted", F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0)
    # Always a merge join: a plan that broadcasts small inputs would behave otherwise on large ones.
    model = Model(count_ngrams(docs.hint("merge").join(trusted.where("counted"), "doc_id", "left_semi")), scratch)
    scores = scratch.keep(surprise(docs, model), "scores").join(trusted, "doc_id", "left").withColumn("each", F.col("surprise") / F.greatest("n_chars", F.lit(1)))

    unseen = scores.where("not counted and n_chars > 0")
    quantiles = F.concat(F.percentile_approx("each", [0.05, 0.5, 0.95], 10_000), F.percentile_approx("worst", [0.5, 0.95], 10_000))
    limits = F.when(F.count("*") >= least_known, quantiles).alias("q")
    by_lang = unseen.where("lang is not null").groupBy("lang").agg(limits)
    overall = unseen.agg(limits).first()[0] or [-math.inf, 0.0, math.inf, 0.0, math.inf]
    judged = scores.join(F.broadcast(by_lang), "lang", "left").withColumn("q", F.coalesce("q", F.array(*map(F.lit, overall))))
    settled = (F.col("surprise") + _USUAL * F.col("q")[1]) / (F.col("n_chars") + _USUAL)
    low, usual, high, usual_word, high_word = (F.col("q")[i] for i in range(5))
    inside = (settled <= usual + reach * (high - usual)) & (F.coalesce("counted", F.lit(False)) | (settled >= usual - reach * (usual - low)))
    inside &= F.col("worst") <= usual_word + word_reach * (high_word - usual_word)
    return judged.select("doc_id", "lang", "n_chars", F.exp("each").alias("perplexity"), ((F.col("n_chars") > 0) & inside).alias("kept"))
