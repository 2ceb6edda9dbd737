"""Every stage of the corpus pipeline on odd rows, and the whole of it."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, rest string, doc int, kept string, docs string"
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def _rows():
    """Made-up documents: near copies, a repeated row, a benchmark item, one without an id, null and empty texts."""
    prose = [" ".join(f"word{(i * 31 + j * j * (i + 3)) % 997}" for j in range(120)) for i in range(8)]
    texts = list(enumerate(prose)) + [(10, prose[1].replace("word", "word", 1) + " end"), (11, prose[2]), (11, prose[2])]
    texts += [(20, prose[3][::-1] + " " + PASSAGE), (21, PASSAGE + " " + prose[4][::-1]), (None, prose[5][::-1]), (30, None), (31, ""), (32, "  ")]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "r", 1, "k", "d") for i, t in _rows()], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    item = _rows()[6][1][:400]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_classifier_keeps_rows_without_an_id(spark, docs, folder):
    kept = pipeline.keep_good_text(spark, docs, folder)
    assert kept.columns == docs.columns
    found = {r.doc_id for r in kept.collect()}
    assert {0, 1, 11} < found and sum(i < 0 for i in found) == 1 and not found & {30, 31}


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = pipeline.keep_one_of_each(spark, docs.where("doc_id is not null"), folder)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and sorted(ids) == [0, 1, 2, 3, 4, 5, 6, 7, 20, 21, 30, 31, 32]


def test_passages_go_where_they_repeat(spark, docs, folder):
    kept = pipeline.cut_repeats(spark, docs.where("doc_id in (0, 20, 21, 30, 31, 32)"), folder)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {0, 20, 21} and PASSAGE in texts[20] and "shared30" not in texts[21]


def test_documents_with_benchmark_items_go(spark, docs, folder):
    kept = pipeline.drop_benchmark_items(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in _rows()} - {6}


def test_sequences_hold_the_token_ids(spark, docs, folder, tokenizer):
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = pipeline.pack_sequences(spark, docs.where("doc_id < 9"), folder).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: plain.encode(t).ids + [1] for i, t in _rows()[:8]}


def test_all_stages_in_a_row_and_an_empty_table(spark, docs, folder, tokenizer):
    docs.write.parquet(f"{folder}/documents.parquet")
    ids = [r.doc_id for r in pipeline.run(spark, folder).collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 20, 21} <= set(ids) and not set(ids) & {6, 10, 11, 30, 31, 32}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
