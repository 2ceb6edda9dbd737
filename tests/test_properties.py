"""Property tests: casts against a plain-Python statement of the rules, type-2 history against a simple
load-by-load replay, upserts independent of how the source is split."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingot.functions.casts import to_date, to_integer
from ingot.operators.merge import scd2_merge

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _int_rule(s):
    if s is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)(\.0*)?[ \t\n\r\f\v]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def _date_rule(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
                     r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]*)?)?)?[ \t\n\r\f\v]*", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


cells = st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789.eE", max_size=8),
                           st.integers(-3_000_000_000, 3_000_000_000).map(str)), min_size=1, max_size=40)
date_cells = st.lists(st.one_of(
    st.none(), st.text(alphabet="0123456789-: T", max_size=20),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.isoformat() + " 00:00:00")),
    min_size=1, max_size=40)


@SETTINGS
@given(values=cells)
def test_integer_cast_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(to_integer(F.col("s"))).collect()]
    assert got == [_int_rule(v) for v in values]


@SETTINGS
@given(values=date_cells)
def test_date_cast_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(to_date(F.col("s"))).collect()]
    assert got == [_date_rule(v) for v in values]


states = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 5), st.sampled_from(["a", "b", None])),
                  min_size=1, max_size=25)

DIM = "sk bigint, k int, attr string, valid_from timestamp, valid_to timestamp, is_current boolean"
STATES = "k int, attr string, load_at timestamp, load_no bigint"
T0 = dt.datetime(2024, 1, 1)


def _replay(rows):
    """Expected versions: walk the loads in order, a new version whenever the attribute changes."""
    state, versions = {}, []
    for load in sorted({r[1] for r in rows}):
        for k, _, attr in sorted({(r[0], r[1], r[2]) for r in rows if r[1] == load}, key=lambda t: t[0]):
            if k not in state or state[k] != attr:
                versions.append([k, attr, T0 + dt.timedelta(days=load), None])
                state[k] = attr
    for v in versions:
        later = [w for w in versions if w[0] == v[0] and w[2] > v[2]]
        v[3] = min((w[2] for w in later), default=None)
    return sorted(((v[0], v[1], v[2], v[3], v[3] is None) for v in versions), key=lambda t: (t[0], t[2]))


def _states(rows):
    # One state per key and load: the last row of that key in that load wins.
    last = {}
    for k, load, attr in rows:
        last[(k, load)] = attr
    return [(k, attr, T0 + dt.timedelta(days=load), load) for (k, load), attr in last.items()]


@SETTINGS
@given(rows=states)
def test_history_matches_replay_however_loads_are_grouped(spark, rows):
    st_rows = _states(rows)
    rows = [(k, load, attr) for k, attr, _, load in st_rows]
    empty = spark.createDataFrame([], DIM)

    def apply(dim, part):
        return scd2_merge(dim, spark.createDataFrame(part, STATES), "k", ["attr"], ["attr"], "sk").drop("_action")

    at_once = apply(empty, st_rows)
    split = empty
    loads = sorted({r[3] for r in st_rows})
    for chunk in (loads[: len(loads) // 2], loads[len(loads) // 2:]):
        part = [r for r in st_rows if r[3] in chunk]
        if part:
            split = apply(split, part)
    expected = _replay(rows)
    for got in (at_once, split):
        out = sorted(((r["k"], r["attr"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got.collect()),
                     key=lambda t: (t[0], t[2]))
        assert out == expected
        sks = [r["sk"] for r in got.collect()]
        assert len(sks) == len(set(sks))


kv = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["x", "y", None])), min_size=0, max_size=12)


@SETTINGS
@given(target=kv, first=kv, second=kv)
def test_upsert_in_two_steps_equals_one_step_with_the_later_rows(spark, target, first, second):
    from ingot.operators.merge import upsert

    def frame(rows):
        last = dict(rows)  # one row per key: the last one wins within a list
        return spark.createDataFrame(sorted(last.items()), "k int, v string")

    t, a, b = frame(target), frame(first), frame(second)
    two = upsert(upsert(t, a, ["k"]).drop("_action"), b, ["k"]).drop("_action")
    combined = frame(list(dict(first).items()) + list(dict(second).items()))
    one = upsert(t, combined, ["k"]).drop("_action")
    def key(r):
        return r["k"], str(r["v"])
    assert sorted(two.collect(), key=key) == sorted(one.collect(), key=key)
    expected = {**dict(target), **dict(first), **dict(second)}
    assert {r["k"]: r["v"] for r in two.collect()} == expected
