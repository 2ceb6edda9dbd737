"""Spelling variants against comparing all pairs of words."""

import random
import re
import zlib
from collections import Counter

from ingot.llm import queries, spelling
from ingot.llm.scratch import Scratch


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts):
    form, n_near = {}, Counter()
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _near(word, o))
        n_near[word] = len(near)
        form[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (root, form[word], n, n_near[word], counts[form[word]] if form[word] else None)
    return found


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé÷") for _ in range(rng.randrange(5, 8))): rng.choice([3, 4, 6, 8, 20, 50, 300]) for _ in range(500)}
    counts |= {"a" * k: 3 * 2 ** (k - 78) for k in range(78, 84)} | {"a" * 40 + "b" + "a" * 40: 9, "ab" * 5000: 5, "ab" * 5000 + "c": 11, "alone": 4}
    scratch = Scratch(spark, "test-spelling")
    vocabulary = scratch.keep(spark.createDataFrame(list(counts.items()), "word string, n bigint"), "vocabulary")
    for n_symbols in (2, 8):
        rows = spelling.group_variants(vocabulary, Scratch(spark, "test-variants"), n_symbols).collect()
        assert {r.word: (r.root, r.form, r.n, r.n_near, r.form_n) for r in rows} == _variants(counts)
    assert spelling.group_variants(vocabulary.limit(0), Scratch(spark, "test-variants")).count() == 0


def test_words_are_counted_over_all_documents(spark, odd_docs, odd_texts):
    texts = [t for t in odd_texts if t[0]] + [(500 + i, "Straße ÉTÉS étés ΑΒΓabcde") for i in range(300)]
    want = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{doc_id}:{word}".encode())
            at = check % len(word)
            want[word if check % 97 else word[:at] + word[at + 1:]] += 1
    docs = odd_docs.where("doc_id is not null").select("doc_id", "text").unionByName(spark.createDataFrame(texts[-300:], "doc_id bigint, text string"))
    found = spelling.count_words(queries.with_typing_errors(spelling.letter_runs(docs)))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
