"""Near-duplicate documents by a Hamming join of minhash signatures.

A signature has one 16-bit symbol per hash function, and two texts differ in about as many
symbols as their shingle sets are dissimilar. Signatures are split into chunks of four
symbols. If two of them differ in fewer than twice as many symbols as there are chunks, then
some chunk differs in one symbol at most; so every chunk is filed four times, each time with
another symbol left out, and all such pairs meet in a bucket.

In a bucket the whole shingle sets are compared, so links are exact. Documents with equal
sets are joined before all this, and buckets with the same members count once. A bucket
yields a link from each document to one of its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.packed import LOWER, NOT_SPACE, SpanHashes, mix, release_memory, slices, word_hashes, word_spans
from meterline.runtime import new_work_dir

_CHUNK = 4
# Buckets with more shingles than this are compared in blocks, each pair of blocks in a task.
BLOCK_SHINGLES = 3_000_000

_FEATURES = "doc_id long, n_shingles long, set_low long, set_high long, keys array<long>, packed binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct runs of `length` words; of all words if fewer."""
    starts, ends, words = word_spans(data, offsets, NOT_SPACE)
    hashes = SpanHashes(word_hashes(data, starts, ends))
    runs = mix(hashes.every(length))
    for a, b in zip(words[:-1].tolist(), words[1:].tolist()):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        elif b > a:
            yield mix(hashes.spans(np.array([a]), np.array([b])) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _chunk_keys(sets: list[np.ndarray], chunks: int) -> np.ndarray:
    """For each non-empty set: a key of every chunk with each of its symbols left out."""
    factors = mix(np.arange(1, chunks * _CHUNK + 1, dtype=np.uint64)) | np.uint64(1)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    every = np.concatenate(sets)
    symbols = np.stack([mix(np.minimum.reduceat(every * f, begins)) >> np.uint64(48) for f in factors], 1)
    keys = []
    for chunk in range(chunks):
        for out in range(_CHUNK):
            key = np.full(len(sets), chunk * _CHUNK + out + 1, np.uint64)
            for k in range(_CHUNK):
                if k != out:
                    key = mix(key * np.uint64(65_537) + symbols[:, chunk * _CHUNK + k])
            keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def _least_members(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each set so many of its least hashes that alike sets have one of them in common."""
    return [mix(s[: len(s) - (percent * len(s) + 99) // 100 + 1]).view(np.int64) for s in sets]


def _features(length: int, chunks: int, percent: int, every_link: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        pack = zstandard.ZstdCompressor(level=5).compress
        for batch in batches:
            for row, data, offsets in slices(batch["text"]):
                data = LOWER[data]
                sets = list(shingle_sets(data, offsets, length))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                names = np.zeros((len(sets), 2), np.int64)
                keys: list[np.ndarray] = []
                if len(full):
                    some = [sets[i] for i in full]
                    keys = _least_members(some, percent) if every_link else list(_chunk_keys(some, chunks))
                    names[full] = [((s * np.uint64(0x9FB21C651E98DF25)).sum().view(np.int64), mix(s).sum().view(np.int64)) for s in (sets[i] for i in full)]
                filed = np.zeros(len(sets), np.int64)
                filed[full] = [len(k) for k in keys]
                ends = np.concatenate(([0], np.cumsum(filed)))
                whole = memoryview(data)
                packed = [pack(whole[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(sets)),
                        pa.array(sizes, pa.int64()),
                        pa.array(names[:, 0]),
                        pa.array(names[:, 1]),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))),
                        pa.array(packed, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_low", "set_high", "keys", "packed"],
                )

    return run


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each set: sets are grouped if links of at least `percent` join them.

    First all are compared with the set most like the majority, which settles large groups
    of copies at once. Two sets alike enough must share one of their rarest members, so the
    rest are compared only where they do.
    """
    group = np.arange(len(sets))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, items, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)

    def alike(i: int, others: np.ndarray | None = None) -> np.ndarray:
        mark = np.zeros(len(times), bool)
        mark[items[begins[i] : begins[i] + sizes[i]]] = True
        if others is None:
            both, size = np.add.reduceat(mark[items], begins, dtype=np.int64), sizes
        else:
            both = np.array([np.count_nonzero(mark[items[begins[j] : begins[j] + sizes[j]]]) for j in others])
            size = sizes[others]
        return 100 * both >= percent * (size + sizes[i] - both)

    common = times * 2 > len(sets)
    centre = int(np.argmax(np.add.reduceat(np.where(common[items], 1, -1), begins)))
    group[alike(centre)] = centre
    group[centre] = centre
    rest = np.flatnonzero(group != centre)
    if not len(rest):
        return group
    # The rarest members of each set: so many that alike sets have one of them in common.
    order = np.lexsort((items, times[items], owner))
    place = np.arange(len(items)) - begins[owner]
    rare = place < (sizes - (percent * sizes + 99) // 100 + 1)[owner]
    listed, who = items[order][rare], owner[rare]
    by_item = np.argsort(listed, kind="stable")
    listed, who, first = listed[by_item], who[by_item], np.concatenate(([0], np.cumsum(np.bincount(listed, minlength=len(times)))))
    mine = np.argsort(who, kind="stable")
    at = np.searchsorted(who[mine], np.arange(len(sets) + 1))
    for i in rest.tolist():
        own = listed[mine[at[i] : at[i + 1]]]
        own = own[first[own + 1] - first[own] > 1]
        if len(own):
            others = np.unique(np.concatenate([who[first[t] : first[t + 1]] for t in own]))
            others = np.array([j for j in others.tolist() if root(j) != root(i)], np.int64)
            if len(others):
                for j in others[alike(i, others)].tolist():
                    group[root(j)] = root(i)
    return np.array([root(i) for i in range(len(sets))])


def _links(length: int, percent: int):
    """Links within buckets whose rows arrive together: (larger id, smaller id)."""

    def links(rows: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = sorted(dict(rows).items())
        texts = pa.array([unpack(p) for _, p in rows], pa.binary()).view(pa.string())
        sets = [s for _, data, offsets in slices(texts) for s in shingle_sets(data, offsets, length)]
        least: dict[int, int] = {}
        out = []
        for (doc_id, _), g in zip(rows, link_sets(sets, percent).tolist()):
            if least.setdefault(g, doc_id) != doc_id:
                out.append((doc_id, least[g]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        bucket, rows, found = None, [], []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), ()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

        for batch in batches:
            for own, block, doc_id, packed in zip(*(batch[c].to_pylist() for c in ("bucket", "block", "doc_id", "packed"))):
                if (own, block) != bucket:
                    found += links(rows) if len(rows) > 1 else []
                    bucket, rows = (own, block), []
                rows.append((doc_id, packed))
            yield flush()
        found += links(rows) if len(rows) > 1 else []
        yield flush()

    return run


def near_copies(docs: DataFrame, length: int = 5, percent: int = 80, chunks: int = 8, block_shingles: int = BLOCK_SHINGLES, every_link: bool = False) -> DataFrame:
    """Group documents that links of near-equal shingle sets join, directly or in steps.

    A text's set holds its distinct runs of `length` words (A-Z in lower case, split at ASCII
    white space), or all its words as one run if there are fewer. Two texts are linked when
    their sets have at least `percent` % of their union in common. Every pair whose signatures
    of 4 * `chunks` symbols differ in fewer than 2 * `chunks` is found: at 85 % similarity six
    chunks miss 1 pair in 20,000, at 80 % eight chunks miss 1 in 6,000. With `every_link`, texts
    are filed by part of their shingles instead, and no pair is missed; common phrases make
    this much slower, so it is for small corpora and for checks. Null and empty texts
    are linked with nothing, nor are rows without an id. Other columns are ignored.

    Returns, for each row: doc_id, n_shingles, component_id (least doc_id of the group) and
    kept (whether that is the row's own).
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "signatures")
    docs.select("doc_id", "text").mapInArrow(_features(length, chunks, percent, every_link), _FEATURES).write.parquet(path)
    features = spark.read.schema(_FEATURES).parquet(path)

    # One document stands for all with the same set.
    sets = features.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_low", "set_high")
    first = sets.agg(F.min("doc_id").alias("first_id"))
    alone = features.where("n_shingles > 0").select("doc_id", "n_shingles", "set_low", "set_high", "keys").join(first, ["set_low", "set_high"])
    filed = alone.where("doc_id = first_id").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", F.explode("keys").alias("key"))

    members = filed.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    buckets = members.where("n > 1").groupBy("n", "size", "who").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("size") / F.lit(block_shingles)).cast("int")
    chosen = filed.select("doc_id", "key").join(buckets.select("key", blocks.alias("blocks")), "key")
    # Block i meets every block: a row of block i goes to each pair (i, j) and (j, i).
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(j, own) * F.col("blocks") + F.greatest(j, own))
    placed = chosen.select("doc_id", F.col("key").alias("bucket"), F.explode(pairs).alias("block"))
    packed = features.select("doc_id", "packed", "set_low", "set_high").where("doc_id IS NOT NULL")
    rows = placed.join(packed.select("doc_id", "packed"), "doc_id")
    rows = rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    edges = rows.select("bucket", "block", "doc_id", "packed").mapInArrow(_links(length, percent), "a long, b long")

    groups = components(edges)
    classes = first.join(groups, F.col("first_id") == F.col("node"), "left")
    classes = classes.select("set_low", "set_high", F.coalesce("component", "first_id").alias("group_id"))
    out = features.select("doc_id", "n_shingles", "set_low", "set_high").join(classes, ["set_low", "set_high"], "left")
    group_id = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("group_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", group_id.alias("component_id"), F.col("doc_id").eqNullSafe(group_id).alias("kept"))
