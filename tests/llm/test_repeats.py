"""Removal of repeated byte strings and word windows, against a direct search of every window."""

import random
import re

import numpy as np
import pytest

from meterline.llm.byte_repeats import _tokens, remove_repeated_bytes
from meterline.llm.packed import BYTE_VALUES
from meterline.llm.repeats import Levels, Windows, in_blocks, phrases
from meterline.llm.word_repeats import remove_repeated_words


def made_up_documents(seed=1, n=60):
    """Random texts for the test: shared passages, edited copies, runs of one byte, odd rows."""
    rnd = random.Random(seed)
    words = ["ab", "é", "tion", "er", "x", "über", "the", "of", "a b"]
    passages = [" ".join(rnd.choices(words, k=60)) for _ in range(4)]
    docs = []
    for i in range(n):
        parts = [rnd.choice(passages) if rnd.random() < 0.4 else " ".join(rnd.choices(words, k=rnd.randrange(40))) for _ in range(4)]
        text = rnd.choice([" ", "\n", "\t "]).join(parts)
        if docs and rnd.random() < 0.3:
            text = docs[-1][1] or ""
            at = rnd.randrange(len(text) + 1)
            text = text[:at] + rnd.choice(["", "Q", " "]) + text[at:]
        docs.append((i * 3, text))
    docs += [(500, None), (501, ""), (502, "z" * 700), (503, "z" * 350), (504, docs[3][1]), (None, docs[5][1]), (505, " \n ")]
    rnd.shuffle(docs)
    return docs


def covered_by_earlier(sequences, length):
    """For each sequence in order: which items lie in a window that occurred before."""
    seen, out = set(), []
    for items in sequences:
        gone = [False] * len(items)
        for i in range(len(items) - length + 1):
            window = tuple(items[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out.append(gone)
    return out


def in_order(docs):
    return sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or ""))


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 24])
def test_bytes_match_direct_search(spark, block_bytes):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in docs], "doc_id long, text string, block int, bucket string")
    got = {r.doc_id: r for r in remove_repeated_bytes(df, block_bytes=block_bytes).collect()}
    ordered = in_order(docs)
    texts = [(t or "").encode() for _, t in ordered]
    assert len(got) == len(docs)
    for (i, _), text, gone in zip(ordered, texts, covered_by_earlier(texts, 100)):
        assert bytes(got[i].kept) == bytes(b for b, g in zip(text, gone) if not g), i
        assert got[i].n_bytes == len(text)
        spans = [m.span() for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        assert [(s.start, s.end) for s in got[i].removed] == spans


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 24])
def test_words_match_direct_search(spark, block_bytes):
    docs = made_up_documents(2)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_words(df, block_bytes=block_bytes).collect()}
    ordered = in_order(docs)
    texts = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in ordered]
    assert len(got) == len(docs)
    for (i, _), words, gone in zip(ordered, texts, covered_by_earlier(texts, 20)):
        assert got[i].kept == " ".join(w for w, g in zip(words, gone) if not g), i
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))


def test_repeated_rows_and_empty_table(spark):
    text = "abcdefghij" * 30  # every string from the second period on stands earlier too
    same = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeated_bytes(same).collect()) == [0, 10]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(none).collect() == remove_repeated_words(none).collect() == []


def test_blocks_are_bounded_by_bytes_and_in_order(spark):
    # Made-up texts: long ones side by side, many without an id, many that share one.
    docs = [(i, "s" * 10) for i in range(400)] + [(i, f"{i} " * 500) for i in range(400, 430)]
    docs += [(None, f"{i:03} " * 100) for i in range(60)] + [(1 << 60, f"{i:03} " * 100) for i in range(60)] + [((1 << 60) + 1, None), (None, None)]
    placed, count = in_blocks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), 6_000)
    rows = sorted((r.block, r.doc_id is not None, r.doc_id or 0, r.text or "") for r in placed.collect())
    held = [sum(len(r[3]) + 64 for r in rows if r[0] == b) for b in range(count)]
    assert len(rows) == len(docs) and sum(held) == sum(len(r[3]) + 64 for r in rows) and max(held) <= 6_000
    assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_anchors_spread_over_the_owners():
    tokens = np.random.default_rng(1).choice(BYTE_VALUES, 200_000)
    anchors = phrases(tokens, np.array([0, len(tokens)]), Windows(_tokens, 100, 32)).anchors
    assert np.bincount((anchors >> np.uint64(59)).astype(np.int64), minlength=32).max() < 2 * len(anchors) / 32


def test_levels_merge_geometrically():
    levels = Levels()
    for i in range(16):
        batch = BYTE_VALUES[i * 16 : i * 16 + 16].copy()
        batch.sort()
        assert not levels.holds(batch).any()
        levels.add(batch)
        assert levels.holds(batch).all()
        assert all(len(a) >= 2 * len(b) for a, b in zip(levels.levels, levels.levels[1:]))
    assert len(levels.levels) <= 5
