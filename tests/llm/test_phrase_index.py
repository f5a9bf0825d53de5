"""Phrases and near matches against a direct scan of every document."""

import random
import re

from meterline.llm.phrase_index import build_index, find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_matches_direct_scan(spark):
    rnd = random.Random(4)
    few = ["the", "of", "Und", "é9", "x", "tion", "an", "er"]
    text = lambda n: rnd.choice([" ", ", ", "-"]).join(rnd.choices(few, k=n))
    items = [(i, text(rnd.choice([3, 5, 9, 14]))) for i in range(25)] + [(90, None), (91, ""), (92, "x"), (5, "the of")]
    docs = [(i, rnd.choice([text(60), text(5) + " " + (rnd.choice(items)[1] or "") + ". " + text(4), None, "", " - "])) for i in range(150)]
    docs += [(None, items[3][1]), (7, docs[7][1])]
    expected = []
    for i, t in docs:
        own, hit, named, near = words(t), set(), set(), set()
        for item, it in items:
            w = words(it)
            n = min(5, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[k : k + n]:
                        hit.update(range(at, at + n))
                        named.add(str(item))
                if any(set(w[k : k + n]) <= set(own[at : at + 7]) for at in range(len(own))):
                    near.add(str(item))
        expected.append((i, len(own), sorted(hit), sorted(named), sorted(near)))
    df = spark.createDataFrame([(i, t, "n") for i, t in docs], "doc_id long, text string, shard string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    index = build_index(df)
    order = lambda rows: sorted(rows, key=repr)
    for passage_bytes in (200, 1 << 20):
        got = find_passages(index, bench, length=5, reach=7, passage_bytes=passage_bytes).collect()
        assert order(tuple(r) for r in got) == order(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert find_passages(build_index(none), items).collect() == []
    assert [tuple(r) for r in find_passages(build_index(some), items.limit(0)).collect()] == [(1, 3, [], [], [])]
    assert [tuple(r) for r in find_passages(build_index(some), items).collect()] == [(1, 3, [1, 2], ["1"], [])]


def test_items_without_an_id_share_words_with_others(spark):
    docs = spark.createDataFrame([(1, "x a b c d e y"), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "a b c d e"), (7, "A b c d e"), (None, "x a b")], "item_id long, text string")
    got = {r.doc_id: (r.hits, r.items) for r in find_passages(build_index(docs), bench, length=5).collect()}
    assert got == {1: ([0, 1, 2, 3, 4, 5], ["7"]), 2: ([], [])}
