"""Token ids, packing and token files against plain tokenising of whole texts."""

import re
import tracemalloc
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ingot.llm import huffman, jaccard_join, packing
from ingot.llm.scratch import Scratch
from ingot.llm.token_ids import CUTS, TextEncoder, encoder
from ingot.session import new_run_folder


def test_a_worker_remembers_the_words_of_one_step_at_a_time(tokenizer):
    first = encoder(tokenizer("word_bpe_49k.json"))
    assert encoder(tokenizer("word_bpe_49k.json")) is first
    jaccard_join.shingle_sets(["some words to link"], 3)
    assert jaccard_join._HASHES
    assert encoder(tokenizer("word_bpe_49k.json")) is not first
    assert not jaccard_join._HASHES


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_looked_up_equal_whole_texts(tokenizer, odd_texts, name):
    encoder, plain = TextEncoder(tokenizer(name), max_words=50), Tokenizer.from_file(tokenizer(name))

    def check(texts):
        ids, sizes = encoder.encode(texts)
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want

    check([t for _, t in odd_texts] + ["a <|endoftext|>, b", "<|startoftext|><|endoftext|>", "x <|endoftext|"])
    made_up = st.text(st.sampled_from(" \n\t\x1c\xa0ab'sté2²!,.İ́"), max_size=30)
    settings(max_examples=150, deadline=None)(given(st.lists(made_up, min_size=1, max_size=4))(check))()


def test_words_take_little_memory(tokenizer):
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"))
    text = " ".join(map("".join, product("aeiou", "bcdfghklmnprst", "aeiou", "bcdfghklmnprst", "aeiou", ["t", "n,"])))  # made up
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    encoder.encode([text])
    used = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert used < 200 * len(text.split())


def _ids(tokenizer, text, end_id):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


def test_packing_places_every_piece_once_without_gaps(spark, odd_docs, odd_texts, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.token_pieces(odd_docs, path, capacity=64)
    scratch = Scratch(spark, "test-packing")
    # Three items a task force several rounds.
    rows = packing.pack(scratch.keep(pieces, "pieces"), scratch, capacity=64, per_task=200, fan_in=2).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((str(i), k, 64 * k, np.array(ids[64 * k:64 * k + 64], "<u4").tobytes())
                  for i, t in odd_texts for ids in [_ids(tokenizer, t, 1)] for k in range(-(-len(ids) // 64)))
    assert sorted((str(r.doc_id), r.piece, r.start, bytes(r.ids)) for r in rows) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.01 + 1


def test_pieces_that_never_fit_together_end(spark):
    scratch = Scratch(spark, "test-no-fit")
    pieces = scratch.keep(spark.range(500).selectExpr("id doc_id", "cast(33 + id % 31 as bigint) length"), "pieces")
    packed = packing.pack(pieces, scratch, capacity=64, per_task=5, fan_in=2)
    assert packed.count() == packed.select("sequence_id").distinct().count() == 500


def test_best_fit_leaves_the_least_room():
    bins, offsets = packing.best_fit(np.array([3, 7, 5, 5, 2, 8]), 10)
    assert bins.tolist() == [1, 1, 2, 2, 0, 0] and offsets.tolist() == [7, 0, 0, 5, 8, 0]


def test_token_files_round_trip(spark, odd_docs, odd_texts, tokenizer):
    path, name = new_run_folder(spark, "test-tokens"), tokenizer("byte_bpe_50k.json")
    huffman.write_token_files(odd_docs, path, name, block_ids=500)
    rows = huffman.read_token_files(spark, path).collect()
    tokenizer = Tokenizer.from_file(name)
    want = {i: _ids(tokenizer, t, 2) for i, t in odd_texts if i is not None}
    position = sum(len(_ids(tokenizer, t, 2)) for i, t in odd_texts if i is None)
    found = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert len(rows) == len(odd_texts)
    for doc_id, ids in sorted(want.items()):
        assert (found[doc_id].start, found[doc_id].n_tokens, bytes(found[doc_id].ids)) == (position, len(ids), np.array(ids, "<u4").tobytes())
        position += len(ids)


def test_empty_tables(spark, odd_docs, tokenizer):
    assert packing.pack_documents(odd_docs.limit(0), tokenizer("word_bpe_49k.json")).count() == 0
    path = new_run_folder(spark, "test-no-tokens")
    huffman.write_token_files(odd_docs.limit(0), path, tokenizer("byte_bpe_50k.json"))
    assert huffman.read_token_files(spark, path).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1, max_size=600), st.integers(10, 20))
def test_codes_are_short_enough_and_decode(ids, max_bits):
    ids = np.array(ids, np.uint32) ** 2 % 1000  # some ids are more common than others
    lengths = huffman.code_lengths(np.bincount(ids), max_bits)
    assert lengths.max() <= max_bits and sum(2.0 ** -n for n in lengths[lengths > 0]) <= 1
    bits, run_bits = huffman.encode_block(ids, lengths, huffman.canonical_codes(lengths))
    assert huffman.Decoder(lengths).decode(bits, run_bits, len(ids)).tolist() == ids.tolist()


def test_words_carry_the_white_space_before_them():
    parts = ["a", "b.", "é", " ", "\n", "\t", "\u00a0", "\0"]  # made up: every sequence of five
    for text in map("".join, product(parts, repeat=5)):
        assert CUTS[True](text) == re.findall(r"\s*\S+|\s+", text)
