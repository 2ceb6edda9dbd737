"""Groups the spelling variants of words: each word finds those one edit away and follows the more common ones to a root.

Reduced-alphabet generation: letters are dealt over a few symbols, which makes words that differ by one edit differ by at
most one edit still, but leaves few neighbours to generate.  The whole one-edit neighbourhood of every reduced word is
joined with the reduced vocabulary, and the words behind each match are compared as they are spelt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The letters of Latin languages, A-Z in lower case only.
LETTERS = _LOWER + "".join(map(chr, range(0xC0, 0x100)))
RUN = r"[A-Za-zÀ-ÿ]+"
#: A symbol for each remainder of a letter's code point.
_SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyz"
#: Words of more letters aren't reduced: their neighbourhoods would take up the square of their length.
_LONG = 80


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z, and nothing else, in lower case."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: all maximal runs of Latin letters in ``docs(doc_id, text)``."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    return runs.select("doc_id", lower_ascii(F.col("run")).alias("word"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` for the words of ``words(word)`` that are long and common enough."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _neighbourhood(word: str, symbols: str) -> Column:
    """The column ``word`` itself and what one edit makes of it.

    Each pair of neighbours needs to meet once only: the longer word finds the shorter by a deletion, which stands for the
    insertion the other way, and of two equally long ones that with the lower symbol finds the other.
    """
    choices = "array(" + ", ".join(f"'{s}'" for s in symbols) + ")"
    before, after = f"left({word}, i - 1)", f"substr({word}, i + 1)"
    higher = f"filter({choices}, s -> s > substr({word}, i, 1))"
    return F.expr(f"""array_distinct(concat(array({word}), flatten(transform(sequence(1, length({word})),
        i -> concat(array({before} || {after}), transform({higher}, s -> {before} || s || {after}))))))""")


def _near_short(vocabulary: DataFrame, n_symbols: int) -> DataFrame:
    symbols = _SYMBOLS[:n_symbols]
    reduced = vocabulary.select("word", F.translate("word", LETTERS, "".join(symbols[ord(c) % n_symbols] for c in LETTERS)).alias("reduced"))
    # Words that reduce alike share one neighbourhood.
    centres = reduced.select(F.col("reduced").alias("centre")).distinct()
    around = centres.select("centre", F.explode(_neighbourhood("centre", symbols)).alias("reduced"))
    matches = around.join(centres.withColumnRenamed("centre", "reduced"), "reduced")
    near = matches.join(reduced.withColumnRenamed("reduced", "centre"), "centre").join(reduced.withColumnRenamed("word", "near"), "reduced")
    return near.where("centre != reduced or word < near").where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def _near_long(vocabulary: DataFrame) -> DataFrame:
    """Pairs with a word beyond ``_LONG`` letters: one edit leaves the first or the last ``_LONG / 2`` of them as they are."""
    ends = vocabulary.where(F.length("word") >= _LONG).select("word", F.length("word").alias("length"), F.explode(F.array(
        F.concat(F.lit("<"), F.left("word", F.lit(_LONG // 2))), F.concat(F.lit(">"), F.right("word", F.lit(_LONG // 2))))).alias("end"))
    others = ends.withColumnRenamed("word", "near").withColumn("length", F.explode(F.array("length", F.col("length") + 1)))
    pairs = ends.where(F.col("length") > _LONG).join(others, ["end", "length"]).where("length(near) < length or word < near")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()


def near_pairs(vocabulary: DataFrame, n_symbols: int = 8) -> DataFrame:
    """``word, near``: all ordered pairs of words in ``vocabulary(word)`` that differ by one inserted, deleted or replaced letter."""
    pairs = _near_short(vocabulary.where(F.length("word") <= _LONG), n_symbols).unionByName(_near_long(vocabulary))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_variants(vocabulary: DataFrame, scratch: Scratch, n_symbols: int = 8, ratio: int = 2) -> DataFrame:
    """Finds the form and the root of every word in ``vocabulary(word, n)``; ``vocabulary`` should be a stored table.

    A word's form is the most common word one edit away (of equally common ones the first by code points), if that is at
    least ``ratio`` times as common; the root is where following the forms ends.  Returns ``word, root, form, n, n_near,
    form_n``, with null for the form of words that have none.
    """
    pairs = near_pairs(vocabulary, n_symbols).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    words = vocabulary.select("word", "n").join(best, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    has_form = F.col("form_n") >= ratio * F.col("n")
    words = scratch.keep(words.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")), "words")

    # Forms grow more common at every step, so there are no circles, and each round doubles the steps taken.
    roots, round_no = words.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{round_no}")
        roots, round_no = moved.select("word", "root"), round_no + 1
        if moved.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", F.coalesce("root", "word").alias("root"), "form", "n", "n_near", "form_n")
