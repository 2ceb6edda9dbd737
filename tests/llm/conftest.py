import os

import pytest

#: Documents made up for these tests.  The extra columns have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, length int, start int, n int, rep string, component string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak near the quiet river and nobody in the village says a word about it until the morning bell rings twice"


@pytest.fixture(scope="session")
def odd_texts():
    return [
        (1, PROSE), (2, PROSE), (3, PROSE.replace("seven", "eight")), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "one"), (9, "two words"),
        (10, "ab" * 400), (11, "été à l'œuvre — 東京 \U0001f600 " * 30), (12, PROSE.upper() + "\n" + PROSE), (13, "<|endoftext|> x\x1cy  z\n\n\n q "),
        (14, " ".join(f"word{i}" for i in range(30_000))), (15, "a\nb\na\na\n\n" * 20), (16, "x" + PROSE[5:]), (None, PROSE), (None, None),
    ]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en" if (i or 1) % 2 else None, None if t is None else len(t), 1, 2, 3, "r", None) for i, t in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs, odd_texts):
    return make_docs(odd_texts)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)
