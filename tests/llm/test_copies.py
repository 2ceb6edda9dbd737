"""Similar documents and repeated passages against brute force."""

import random
from collections import Counter

import pytest

from ingot.llm import jaccard_join, repeats
from ingot.llm.components import components
from ingot.llm.scratch import Scratch


def _near_copies():
    """Made-up families of texts with more or fewer words changed, and their exact copies."""
    rng, rows = random.Random(5), []
    for family in range(4):
        base = [f"f{family}w{rng.randrange(400)}" for _ in range(150)]
        for _ in range(15):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5, 8])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return [(100 + i, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("width", "percent", "n_parts", "block", "few"), [(3, 90, 3, 500_000, 30), (5, 80, 2, 1_000, 6), (3, 80, 2, 1_000, 1)])
def test_links_and_components_equal_brute_force(make_docs, odd_texts, width, percent, n_parts, block, few):
    texts = odd_texts + _near_copies()
    got = {r.doc_id: r for r in jaccard_join.link_documents(make_docs(texts), width, percent, n_parts, block, few).collect() if r.doc_id}
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        if i:
            sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    links = {i: [j for j in sets if j != i and s and 100 * len(s & sets[j]) >= percent * len(s | sets[j])] for i, s in sets.items()}
    for i in sets:
        seen, queue = {i}, [i]
        while queue:
            queue += [j for j in links[queue.pop()] if j not in seen and not seen.add(j)]
        assert (got[i].n_shingles, got[i].n_links, got[i].component_id) == (len(sets[i]), len(links[i]), min(seen)), i


def test_a_quoted_passage_chains_no_documents_together(make_docs, monkeypatch):
    """Few buckets, in which a common shingle doesn't stand out, stand for very many documents."""
    monkeypatch.setattr(jaccard_join, "_BUCKET_BITS", 6)
    kept, keep = {}, Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, frame, name: kept.setdefault(name, keep(self, frame, name)))
    rng, quote = random.Random(3), " ".join(f"quoted{i}" for i in range(16))
    # Made-up texts: each has a near copy and the same quotation, and nothing else in common with the others.
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(1000)) + f" {quote}" for _ in range(60)]
    docs = make_docs([(i, t) for i, t in enumerate(texts + [f"other {t}" for t in texts], 1)])
    assert {r.doc_id: r.component_id for r in jaccard_join.link_documents(docs, 3, 80, 2).collect()} == {i: (i - 1) % 60 + 1 for i in range(1, 121)}
    assert kept["clusters"].count() == 0


def test_only_texts_with_candidates_are_shuffled(make_docs, spark):
    docs = make_docs([(i, f"text {i}") for i in range(-500, 500)]).select("doc_id", "text")
    ids = spark.createDataFrame([(i,) for i in (-500, -1, 0, 7, 499, 10**12)], "doc_id bigint")
    assert {tuple(r) for r in jaccard_join._likely_among(docs, ids).collect()} == {(i, f"text {i}") for i in (-500, -1, 0, 7, 499)}
    assert jaccard_join._likely_among(docs, ids.limit(0)).count() == 0


def test_components_of_a_long_chain_and_no_edges(spark):
    scratch = Scratch(spark, "test-components")
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (7, 7)], "a bigint, b bigint")
    assert {tuple(r) for r in components(chain, scratch, "chain").collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (60, 50)}
    assert components(chain.limit(0), scratch, "none").count() == 0


def _brute(texts, known=()):
    seen, out = {t[p:p + 100] for t in known for p in range(len(t) - 99)}, {}
    for i, t in sorted(texts):
        data, gone = (t or "").encode(), set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        out[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), bytes(b for p, b in enumerate(data) if p not in gone))
    return out


def _passages():
    """Made-up texts that share passages of about the length that counts."""
    rng = random.Random(9)
    shared = ["".join(rng.choices("abcd ", k=k)) for k in (99, 100, 101, 140, 300)]
    return [(200 + i, "".join(rng.choice(shared) + "".join(rng.choices("xyz", k=rng.randrange(9))) for _ in range(4))) for i in range(40)]


def test_repeats_equal_brute_force(make_docs, odd_texts):
    texts = odd_texts + _passages()
    rows = repeats.remove_repeats(make_docs(texts)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows if r.doc_id}
    assert got == _brute([t for t in texts if t[0]])
    assert len(rows) == len(texts) and all(r.n_removed == 0 for r in rows if r.doc_id is None)


def test_batches_in_levels_equal_one_run(spark, make_docs):
    texts = _passages()
    want, levels, found = _brute(texts), repeats.SuffixLevels(spark), {}
    corpus = make_docs(texts).select("doc_id", "text")
    for i in range(0, 40, 8):
        batch = corpus.where(f"doc_id between {200 + i} and {207 + i}")
        spans = repeats.find_repeats(batch, corpus.where(f"doc_id <= {207 + i}"), levels)
        found |= {r.doc_id: r.n_removed for r in repeats._cut(batch.join(spans, "doc_id", "left")).collect()}
    assert found == {i: w[1] for i, w in want.items()}
    assert [size for size, _ in levels.levels] == [4, 1]


def test_empty_tables_and_repeated_rows(make_docs, odd_docs):
    assert jaccard_join.link_documents(odd_docs.limit(0)).count() == 0
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0
    twice = make_docs([(1, "made up text " * 20 + "end")] * 2 + [(2, None)])
    assert len(set(map(tuple, repeats.remove_repeats(twice).where("doc_id = 1").collect()))) == 1
    assert Counter(r.component_id for r in jaccard_join.link_documents(twice).collect()) == {1: 2, 2: 1}
