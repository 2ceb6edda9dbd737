"""Quality rules as weak supervision: rules vote, and how far each is to be trusted is learnt from their agreement.

A rule says good (1), bad (-1) or nothing (0) about a document.  Expectation-maximisation over the counts of vote
patterns estimates how often each rule says so of good and of bad documents; a document is kept if it is then more
likely good than bad.  One odd number no longer rejects a document, as it would if all rules had to pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch

#: White space that separates words.
SPACE = "\\x20\\x09-\\x0D"

#: Rules by name: when each says good and when bad.  They read the columns of :func:`measure`.  Most only know a fault.
RULES = {
    "symbols": ("false", "10 * n_symbols > n_words"),
    "marks": ("false", "5 * n_marks > 2 * n_words"),
    "capitals": ("false", "3 * n_capitals > word_chars"),
    "repeated_lines": ("false", "10 * n_dup_lines > 3 * n_lines"),
    "repeated_words": ("20 * n_repeat_words <= n_words", "10 * n_repeat_words > 3 * n_words"),
    "word_length": ("false", "word_chars < 3 * n_words or word_chars > 12 * n_words"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more."""
    def windows(w: Column) -> Column:
        places = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(places, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("p"))))

    def places(s: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, again), lambda x: x["p"]))

    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(_let(_let(words, windows), places), start,
                       lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])


def measure(docs: DataFrame) -> DataFrame:
    """What the rules look at, for each row of ``docs(doc_id, text)``; null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACE}]")))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "!?*|#", ""))).cast("long").alias("n_marks"),
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("lines"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated"))).alias("words"),
    ).select("doc_id", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", (F.col("lines.all") - F.col("lines.distinct")).alias("n_dup_lines"),
             F.col("words.repeated").alias("n_repeat_words"), F.col("lines.all").alias("n_lines"), "n_marks", "n_capitals")


def _log_odds(chances: dict[str, tuple[list[float], list[float]]], prior: float) -> Column:
    """Log odds of good against bad, given the votes; saying nothing is evidence too, if only slight."""
    total = F.lit(math.log(prior / (1 - prior)))
    for rule, (good, bad) in chances.items():
        against, silent, in_favour = (F.lit(math.log(g / b)) for g, b in zip(good, bad, strict=True))
        total = total + F.when(F.col(rule) == 1, in_favour).when(F.col(rule) == -1, against).otherwise(silent)
    return total


#: What is believed of a rule at first, and keeps the weight of that many documents: votes -1, 0, 1 on good and on bad ones.
_BELIEF = ([1.0, 49.0, 50.0], [30.0, 60.0, 10.0])


def fit(votes: DataFrame, rules: list[str], scratch: Scratch, rounds: int = 12) -> Column:
    """Learns from ``votes`` how the rules vote on good and on bad documents; returns the log odds as an expression.

    Documents count by their pattern of votes, of which there are at most 3 to the number of rules.
    """
    patterns = scratch.keep(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "patterns")
    chances, prior = {rule: tuple([x / sum(b) for x in b] for b in _BELIEF) for rule in rules}, 0.85
    for _ in range(rounds):
        good = F.col("n") / (1 + F.exp(-_log_odds(chances, prior)))
        sums = [F.sum(F.when(F.col(rule) == vote, weight).otherwise(0.0)) for rule in rules for weight in (good, F.col("n") - good) for vote in (-1, 0, 1)]
        n, n_good, *counts = patterns.agg(F.sum("n"), F.sum(good), *sums).first()
        if not n:
            break
        prior = min(max(n_good / n, 0.05), 0.95)
        for i, rule in enumerate(rules):
            both = []
            for k, belief in enumerate(_BELIEF):
                seen = [c + p for c, p in zip(counts[6 * i + 3 * k:6 * i + 3 * k + 3], belief, strict=True)]
                both.append([x / sum(seen) for x in seen])
            chances[rule] = tuple(both)
    return _log_odds(chances, prior)


def judge(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """Measures all of ``docs(doc_id, text)`` and decides which to keep.

    ``base_failed`` are texts with fewer than 50 words or with more than half of them repeated; they are never kept.
    The others are ``kept`` if ``quality``, the probability that the votes give, is at least one half.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    votes = measure(docs).withColumns({rule: F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for rule, (good, bad) in rules.items()})
    votes = scratch.keep(votes.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "votes")
    quality = 1 / (1 + F.exp(-fit(votes.where("not base_failed"), list(rules), scratch)))
    return (votes.withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
