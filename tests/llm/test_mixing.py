"""Mixes of sources against clamping one source after the other."""

import re
from collections import Counter, defaultdict

import pytest

from ingot.llm import mixing, queries

SCHEMA = "doc_id bigint, text string, source string, size string, target int, repetition int, pick string"


def _docs(spark):
    """Made-up documents of very different sizes; one source has most of them, one has a single document."""
    rows = [(i, "w " * (1 + i * i % 300), "big") for i in range(600)] + [(1000 + i, f"a\tb{i}\n c", "small") for i in range(40)]
    rows += [(2000, "x " * 5000, "one"), (2001, None, "empty"), (2002, "", "empty"), (2003, "no source", None), (None, "no id " * 9, "small"), (None, "no id either", "small")]
    rows += [(3000, "the same row twice", "small")] * 2
    return rows, spark.createDataFrame([(i, t, s, "a", 1, 2, "b") for i, t, s in rows], SCHEMA).repartition(3)


def _targets(sizes, weights, most):
    """Clamps sources at ``most`` times their size and deals what they leave over the others, until none is above."""
    clamped = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in clamped}
        left = sum(sizes.values()) - sum(clamped.values())
        found = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: most * sizes[s] for s, t in found.items() if t > most * sizes[s]}
        if not above:
            return found | clamped
        clamped |= above


@pytest.mark.parametrize(("weights", "cell"), [({"big": 1, "small": 5, "one": 2, "empty": 5, None: 1}, 10_000), ({"big": 2, "small": 0.5, "one": 9, "empty": 1, None: 3}, 20)])
def test_sources_meet_their_targets(spark, weights, cell):
    rows, docs = _docs(spark)
    table = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    found = mixing.mix(docs, table, docs_per_cell=cell)
    got = found.collect()
    sizes, taken, target, largest = Counter(), Counter(), {}, defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.taken == r.size * r.repetitions <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert target == pytest.approx(_targets(sizes, weights, 3))
    assert all(abs(taken[s] - target[s]) <= (largest[s] if s == "one" else 6) for s in sizes)
    assert sorted(map(str, found.collect())) == sorted(map(str, mixing.mix(docs.repartition(5), table, docs_per_cell=cell).collect()))


def test_documents_come_out_as_often_as_they_are_taken(spark):
    _, docs = _docs(spark)
    weights = spark.createDataFrame([("small", 1.0), ("big", 3.0)], "source string, weight double")
    want = Counter({r.doc_id: r.repetitions for r in mixing.mix(docs, weights).collect() if r.doc_id and r.doc_id != 3000 and r.repetitions})
    mixed = mixing.mixed_documents(docs, weights)
    assert mixed.columns == ["doc_id", "text", "source", "size", "target", "pick", "repetition"]
    assert Counter(r.doc_id for r in mixed.collect() if r.doc_id and r.doc_id != 3000) == want
    assert not {r.source for r in mixed.collect()} - {"small", "big"}


def test_weights_repeat_in_order_of_source_and_empty_tables_mix(spark):
    _, docs = _docs(spark)
    assert {r.source: r.weight for r in queries.source_weights(docs).collect()} == {"big": 5, "empty": 2, "one": 1, "small": 5, None: 2}
    assert mixing.mix(docs.limit(0), queries.source_weights(docs)).count() == 0
