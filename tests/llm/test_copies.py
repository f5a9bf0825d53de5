"""Exact copies against a grouping in plain Python; the directory's splits."""

import hashlib
import random
import string
from collections import defaultdict

from meterline.llm.copies import Directory, exact_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_groups_match_plain_grouping(spark):
    rnd = random.Random(3)
    texts = ["Same", "SAME", "same", "ÄÖ", "äö", None, "", " ", "long " * 20_000]
    docs = [(i, rnd.choice(texts)) for i in range(200)] + [(1000 + i, f"Only {i}") for i in range(300)]
    docs += [(None, "null id"), (None, "SAME"), (7000, "twice"), (7000, "twice")]
    groups = defaultdict(list)
    for i, t in docs:
        groups[(t or "").translate(LOWER)].append(i)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    got = exact_copies(df.selectExpr("*", "1 AS key", "2 AS digest"), bucket_bytes=3_000).collect()
    assert len(got) == len(docs)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r.text_sha256]
        largest = max((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (largest, len(ids), r.doc_id == largest)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_directory_splits_only_overfull_buckets():
    sizes = {0: 10, 1: 10, 2: 1, 12: 5}  # by prefixes of four bits
    d = Directory.split(sizes, capacity=12, finest=4)
    load = defaultdict(int)
    for prefix, size in sizes.items():
        load[d.slots[prefix >> (4 - d.depth)]] += size
    assert sorted(load.values()) == [5, 10, 10, 1] or sorted(load.values()) == [1, 5, 10, 10]
    assert Directory.split(sizes, capacity=100, finest=4).slots == [0]
    assert len(set(Directory.split({3: 50}, capacity=1, finest=4).slots)) == 5
