"""Periodic runs against a search of every period at every place."""

import random

import numpy as np
import pytest

from meterline.llm.packed import word_hashes
from meterline.llm.periodic_runs import Grammar, find_runs, periodic_runs, run_digests


def runs_of(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(shortest, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def random_text(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.choice([0, 1, 11, 12, 30, 80, 150]))]
    if words and draw.random() < 0.5:
        at = draw.randrange(len(words))
        period = draw.randint(1, max(1, (len(words) - at) // 2))
        words[at:] = [words[at + i % period] for i in range(len(words) - at)]
    return words


@pytest.mark.parametrize("step_pairs", [1 << 20, 7])
def test_same_as_plain_search(step_pairs):
    draw = random.Random(step_pairs)
    for _ in range(150):
        texts = [random_text(draw) for _ in range(draw.randint(0, 5))]
        ends = np.cumsum([0, *map(len, texts)])
        want = [(s + a, s + n + a, p) for t, a in zip(texts, ends.tolist()) for s, n, p in runs_of(t)]
        got = find_runs(np.array([w for t in texts for w in t], np.int64), ends, 12, step_pairs)
        assert sorted(map(tuple, got.tolist())) == sorted(want)


def test_common_extensions():
    draw = random.Random(5)
    for most in (1, 2, 5):
        words = [-1, *(draw.randrange(most) for _ in range(300)), most]
        x, y = (np.array([draw.randrange(1, 301) for _ in range(500)]) for _ in range(2))
        x, y = x[x != y], y[x != y]
        grammar = Grammar(np.array(words) + 1)
        right, left = grammar.common(x, y), grammar.common(x, y, mirrored=True)
        for a, b, r, l in zip(*(v.tolist() for v in (x, y, right, left))):
            assert words[a : a + r] == words[b : b + r] and words[a + r] != words[b + r]
            assert words[a - l + 1 : a + 1] == words[b - l + 1 : b + 1] and words[a - l] != words[b - l]


def test_texts_and_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "once " + "a b c " * 4 + "end"), (None, "x " * 12), (4, "x " * 11), (4, "x " * 11), (5, "x " * 300_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    out = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert out == {
        (1, 0): ([], ""),
        (2, 0): ([], ""),
        (3, 14): ([(1, 12, 3)], "once a b c end"),
        (None, 12): ([(0, 12, 1)], "x"),
        (4, 11): ([], " ".join("x" * 11)),
        (5, 300_000): ([(0, 300_000, 1)], "x"),
    }
    assert periodic_runs(docs).count() == len(rows) and periodic_runs(docs.limit(0)).collect() == []


def test_longest_run_and_ties(spark):
    text = "a " * 12 + "- " + "b c " * 6 + "- " + "d e f g h i " * 2 + "d"
    r = run_digests(periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (3, 26, 13, 6, 2166)
    r = run_digests(periodic_runs(spark.createDataFrame([(1, text[:-2])], "doc_id long, text string"))).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (3, 0, 12, 1, 12_000)
    r = run_digests(periodic_runs(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (0, None, None, None, None)


def test_long_regular_words_differ():
    # Two complementary strings whose polynomials agree modulo 2**64.
    bits = [bin(i).count("1") % 2 for i in range(1 << 12)]
    data = np.array([97 + b for b in bits] + [98 - b for b in bits], np.uint8)
    one, other = word_hashes(data, np.array([0, 1 << 12]), np.array([1 << 12, 1 << 13]))
    assert one != other
