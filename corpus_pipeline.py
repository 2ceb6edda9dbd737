"""Prepares a corpus for training: filter, remove copies, repeats and benchmark items, and pack what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm import decontamination, jaccard_join, packing, perplexity, queries, repeats
from ingot.llm.scratch import Scratch


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents unlike the trusted ones of their language.  Those without a ``doc_id`` get a negative one from their text."""
    own_id = -1 - F.shiftrightunsigned(F.xxhash64("text"), 1)
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), own_id))
    verdicts = perplexity.judge(docs, queries.trusted_documents(spark, sf_dir))
    return docs.hint("merge").join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of the documents that share 80 % of their five-word shingles, directly or over others.

    Of rows that repeat a ``doc_id`` one stays.
    """
    linked = jaccard_join.link_documents(docs, width=5, percent=80, n_parts=2)
    firsts = docs.hint("merge").join(linked.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return firsts.dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occurred before; a character that a cut splits goes too, and so do documents left empty."""
    kept = F.col("kept").cast("string")
    whole = F.coalesce(F.try_validate_utf8(kept), F.regexp_replace(F.make_valid_utf8(kept), "\ufffd", ""))
    cut = repeats.remove_repeats(docs).where("n_removed > 0").select("doc_id", whole.alias("rest")).alias("cut")
    text = F.coalesce("cut.rest", "docs.text")
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    both = docs.alias("docs").hint("merge").join(cut, F.col("docs.doc_id") == F.col("cut.doc_id"), "left").where(F.trim(text) != "")
    return both.select([changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, queries.benchmark_items(spark, sf_dir))
    return docs.hint("merge").join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 4096: every piece with its ids, sequence and offset."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_items),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one reads it and deleted after that."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
