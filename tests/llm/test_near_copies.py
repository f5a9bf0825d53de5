"""Near copies against a comparison of all pairs."""

import random
import re

import numpy as np

from meterline.llm.components import components
from meterline.llm.near_copies import link_sets, near_copies


def shingles(text, n):
    w = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def least_reachable(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def made_up_documents(seed):
    """Families of edited copies, each with its own edit rate; odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeÉ", k=4))
    docs = []
    for _ in range(25):
        base = [word() for _ in range(rnd.choice([2, 5, 60, 200]))]
        for _ in range(rnd.randrange(1, 14)):
            rate = rnd.choice([0, 0.01, 0.03, 0.06])
            copy = [word() if rnd.random() < rate else w for w in base]
            docs.append(" ".join(copy) if rnd.random() < 0.8 else "\n".join(copy).upper().replace("É", "É"))
    docs += [None, "", " \t", "a", "A", "a b", "x " * 5_000]
    rnd.shuffle(docs)
    return list(enumerate(docs))


def check(spark, length, percent, **more):
    docs = made_up_documents(length)
    sets = {i: shingles(t, length) for i, t in docs}
    alike = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    expected = least_reachable(sets, [(i, j) for i in sets for j in sets if i < j and alike(sets[i], sets[j])])
    df = spark.createDataFrame([(i, t, "k") for i, t in docs] + [(None, docs[0][1], "k")], "doc_id long, text string, keys string").repartition(4)
    got = {r.doc_id: r for r in near_copies(df, length, percent, **more).collect()}
    assert len(got) == len(docs) + 1 and got.pop(None).component_id is None
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_three_words(spark):
    check(spark, 3, 85, chunks=6)


def test_large_buckets_in_blocks(spark):
    check(spark, 5, 80, block_shingles=150)


def test_link_sets_without_a_common_centre():
    rnd = np.random.default_rng(1)
    for _ in range(60):
        bases = [rnd.choice(400, 40, replace=False) for _ in range(3)]
        sets = []
        for _ in range(20):
            s = set(bases[rnd.integers(3)].tolist())
            for _ in range(rnd.integers(0, 6)):
                s.discard(int(rnd.choice(list(s))))
                s.add(int(rnd.integers(400)))
            sets.append(np.array(sorted(s), np.uint64))
        links = [(i, j) for i in range(20) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
        group = link_sets(sets, 85)
        want = least_reachable(range(20), links)
        assert [[a == b for b in group] for a in group] == [[want[i] == want[j] for j in range(20)] for i in range(20)]


def test_long_chain(spark):
    edges = spark.createDataFrame([(i, i - 1) for i in range(1, 60)] + [(101, 100)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_link_is_found_on_request(spark):
    check(spark, 3, 60, every_link=True)
