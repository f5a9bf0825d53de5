"""A positional inverted index of a corpus, and the search for benchmark passages in it.

The corpus is cut into shards of whole documents. Each shard stores, for every word, the
positions at which it stands. A phrase is looked up from its rarest words on: their lists,
each shifted by the word's place in the phrase, are intersected until nothing or the whole
phrase is left. Near matches have all the words of a phrase within a short reach, in any
order. The index is written once and serves any number of searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.packed import LOWER, distinct, ragged, release_memory, slices, word_hashes, word_spans
from meterline.runtime import new_work_dir

SHARD_BYTES = 4 << 20
# Passages are sent to the shards in blocks of at most so many bytes of text.
PASSAGE_BYTES = 4 << 20
# Positions left free between documents, so that no phrase or near match spans two.
_GAP = 256

#: Letters a-z, digits and everything beyond ASCII, after lower-casing.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_SHARD = "doc_ids array<long>, word_counts array<int>, terms binary, counts binary, positions binary"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and where each text's words begin."""
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets, IN_WORD)
    return word_hashes(data, starts, ends), words


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        for row, data, offsets in slices(batch["text"], SHARD_BYTES):
            words, begin = _words(data, offsets)
            counts = np.diff(begin)
            order = np.argsort(words, kind="stable")
            terms, listed = np.unique(words[order], return_counts=True)
            positions = (np.arange(len(words)) + np.repeat(np.arange(len(counts)) * _GAP, counts))[order]
            ids = batch["doc_id"].slice(row, len(counts))
            one = lambda x: pa.array([x.tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.cast(pa.int64())),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(counts, pa.int32())),
                    one(terms.astype("<u8")),
                    one(listed.astype("<u4")),
                    one(positions.astype("<u4")),
                ],
                ["doc_ids", "word_counts", "terms", "counts", "positions"],
            )


def build_index(docs: DataFrame) -> DataFrame:
    """Write the index of all texts to the shared folder and return it, one row per shard.

    Null and empty texts have no words but keep their row. Words are runs of letters, digits
    and characters beyond ASCII, with A-Z in lower case.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrase-index")
    docs.select("doc_id", "text").mapInArrow(_shards, _SHARD).write.parquet(path)
    return spark.read.schema(_SHARD).parquet(path).withColumn("shard", F.monotonically_increasing_id())


@dataclass(frozen=True)
class Passages:
    """Distinct windows of benchmark items: `terms[windows[i, k]]` is word k of window i."""

    terms: np.ndarray
    windows: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], length: int) -> Passages:
        """Each run of `length` words of an item is a window; an item of fewer words is one."""
        words, begins, sizes, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        base = 0
        for row, data, offsets in slices(pa.array([t for _, t in items], pa.string())):
            found, begin = _words(data, offsets)
            words.append(found)
            for i, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
                n = max(min(1, b - a), b - a - length + 1)
                begins.append(np.arange(a, a + n) + base)
                sizes.append(np.full(n, min(length, b - a)))
                names += [items[row + i][0]] * n
            base += len(found)
        terms, numbers = np.unique(np.concatenate(words), return_inverse=True)
        begins, sizes = np.concatenate(begins), np.concatenate(sizes)
        windows = np.full((len(begins), length), -1, np.int64)
        for k in range(length):
            windows[sizes > k, k] = numbers[begins[sizes > k] + k]
        if not len(windows):
            return cls(terms, windows, sizes, [])
        firsts, number = distinct(*windows.T)
        items_of: list[set[str]] = [set() for _ in firsts]
        for n, name in zip(number.tolist(), names):
            if name is not None:
                items_of[n].add(name)
        return cls(terms, windows[firsts], sizes[firsts], [sorted(s) for s in items_of])


class _Shard:
    def __init__(self, terms: bytes, counts: bytes, positions: bytes):
        self.terms, counts = np.frombuffer(terms, "<u8"), np.frombuffer(counts, "<u4")
        self.ends = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        self.positions = np.frombuffer(positions, "<u4")

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each term's positions; a term that isn't there has none."""
        if not len(self.terms):
            return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return self.ends[at], np.where(self.terms[at] == terms, self.ends[at + 1] - self.ends[at], 0)


def _within(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether one of the sorted `places` lies in each low <= place < high."""
    return np.searchsorted(places, low) < np.searchsorted(places, high)


def _search(shard: _Shard, p: Passages, reach: int) -> tuple[list[tuple[int, np.ndarray]], list[tuple[int, np.ndarray]]]:
    """(window, starts) of phrases and (window, positions) of near matches in a shard."""
    starts, sizes = shard.lists(p.terms)
    padded = np.append(sizes, np.iinfo(np.int64).max)  # for places beyond a short window
    lengths = padded[p.windows]
    exact, near = [], []
    for w in np.flatnonzero(lengths.min(1) > 0) if len(p.windows) else []:
        order = np.argsort(lengths[w], kind="stable")[: p.sizes[w]]
        listed = [shard.positions[starts[t] : starts[t] + sizes[t]].astype(np.int64) for t in p.windows[w, order]]
        found = listed[0] - order[0]
        for k, places in zip(order[1:], listed[1:]):
            if not len(found):
                break
            found = found[_within(places, found + k, found + k + 1)]
        if len(found):
            exact.append((w, found))
        if reach:
            about = listed[0]
            for places in listed[1:]:
                if not len(about):
                    break
                about = about[_within(places, about - reach + 1, about + reach)]
            for before in range(reach) if len(about) else ():
                low = about - before
                every = np.ones(len(about), bool)
                for places in listed:
                    every &= _within(places, low, low + reach)
                if every.any():
                    near.append((w, about[every]))
    return exact, near


def find_passages(index: DataFrame, benchmark: DataFrame, length: int = 10, reach: int = 0, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Look up every window of `length` words of every benchmark item in every document.

    An item of fewer words, but not none, is one window. With `reach` above 0, items with a
    window whose words all lie within `reach` (at most 256) consecutive words, in any order,
    are listed as near. The items go to the shards in blocks of bounded size.

    Returns one row per indexed document: doc_id, n_words, hits (indexes of the words inside
    any occurrence), items and near_items (ids as strings; items without an id have hits only).
    """
    spark = index.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // passage_bytes) or 1
    schema = "shard long, row int, doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"

    def search(block: int) -> tuple[DataFrame, Broadcast]:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(Passages.of([tuple(r) for r in own.collect()], length))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_memory()
            p = shared.value
            for batch in batches:
                # One shard at a time: together they are as large as the texts.
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                    counts = np.array(row["word_counts"], np.int64)
                    first = np.cumsum(counts) - counts + np.arange(len(counts)) * _GAP
                    hits = [set() for _ in counts]
                    named = [set() for _ in counts]
                    close = [set() for _ in counts]
                    exact, near = _search(_Shard(row["terms"], row["counts"], row["positions"]), p, reach)
                    for found, names in ((exact, named), (near, close)):
                        for w, places in found:
                            for doc, at in zip((np.searchsorted(first, places, "right") - 1).tolist(), places.tolist()):
                                names[doc].update(p.items[w])
                                if names is named:
                                    at -= int(first[doc])
                                    hits[doc].update(range(at, at + int(p.sizes[w])))
                    n = len(counts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["shard"]] * n, pa.int64()),
                            pa.array(range(n), pa.int32()),
                            pa.array(row["doc_ids"], pa.int64()),
                            pa.array(counts),
                            pa.array([sorted(h) for h in hits], pa.list_(pa.int32())),
                            pa.array([sorted(s) for s in named], pa.list_(pa.string())),
                            pa.array([sorted(s) for s in close], pa.list_(pa.string())),
                        ],
                        ["shard", "row", "doc_id", "n_words", "hits", "items", "near_items"],
                    )

        return index.mapInArrow(run, schema), shared

    if blocks == 1:
        found, _ = search(0)
    else:
        path = new_work_dir(spark, "passages")
        for block in range(blocks):
            # One block after the other, so that only one is in memory.
            part, shared = search(block)
            part.write.parquet(f"{path}/{block}")
            shared.destroy()
        found = spark.read.schema(schema).parquet(f"{path}/*")
        every = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        found = found.groupBy("shard", "row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), every("hits"), every("items"), every("near_items"))
    return found.select("doc_id", "n_words", "hits", "items", "near_items")
