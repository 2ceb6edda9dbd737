"""Each operator over whole tables of a folder, as a query ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm import decontamination, html_text, huffman, jaccard_join, licenses, mixing, packing, perplexity, quality_rules, repeats, spelling, whitening
from ingot.llm.scratch import Scratch
from ingot.session import new_run_folder


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens: one row for each piece, with its place."""
    return packing.pack_documents(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as compressed token ids and read back: place, count and checksum of each one's ids."""
    path = new_run_folder(spark, "token-files")
    huffman.write_token_files(read(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return huffman.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the component of those that share 90 % of their three-word shingles."""
    return jaccard_join.link_documents(read(spark, source_dir, "documents"), width=3, percent=90)


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages of 100 bytes or more that occurred before: what was cut and what is left."""
    found = repeats.remove_repeats(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the measures of the quality rules and whether to keep them."""
    found = quality_rules.judge(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that are or contain a known licence text or notice, with the licence."""
    return licenses.find_licenses(read(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return html_text.extract_text(read(spark, source_dir, "pages"))


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read(spark, source_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def perplexity_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their perplexity under a model of trusted text, and whether to keep them."""
    return perplexity.judge(read(spark, source_dir, "documents"), trusted_documents(spark, source_dir))


def benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark texts as questions with their last sentence as the answer; a single sentence is all question."""
    text, last = F.col("text"), r"(?s)^(.*[.!?])\s+(\S[^.!?]*[.!?]?)\s*$"
    split = F.rlike(text, F.lit(last))
    return read(spark, source_dir, "benchmark").select(
        "item_id", F.when(split, F.regexp_extract(text, last, 1)).otherwise(text).alias("question"), F.when(split, F.regexp_extract(text, last, 2)).alias("answer"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return decontamination.find_leaks(read(spark, source_dir, "documents"), benchmark_items(spark, source_dir))


def with_typing_errors(words: DataFrame, one_in: int = 97) -> DataFrame:
    """``words(doc_id, word)`` with a letter missing from about one word in ``one_in``, always the same ones.

    They are chosen by a checksum of document and word, which also chooses the letter; variants of rare words thus have
    something to be grouped with.
    """
    check = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")))
    at = (F.col("check") % F.length("word")).cast("int")
    shorter = F.concat(F.left("word", at), F.substr("word", at + 2))
    return words.withColumn("check", check).select("doc_id", F.when(F.col("check") % one_in == 0, shorter).otherwise(F.col("word")).alias("word"))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """All common words of the documents with the more common words that they are variants of."""
    scratch = Scratch(spark, "spelling")
    words = with_typing_errors(spelling.letter_runs(read(spark, source_dir, "documents")))
    return spelling.group_variants(scratch.keep(spelling.count_words(words), "vocabulary"), scratch)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their sixteen main axes, at equal variance."""
    return whitening.whiten_embeddings(read(spark, source_dir, "embeddings"))


def source_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """A weight for each source of ``docs``, by its place in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with how much of each goes into a mix of sources by weight."""
    docs = read(spark, source_dir, "documents")
    return mixing.mix(docs, source_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "repetitions")
