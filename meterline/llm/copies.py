"""Exact duplicates by an extendible-hash index in the shared folder.

The index files hold one entry for each distinct text of each input split, filed by the
leading bits of its hash. A directory of 2**depth slots sends each range of hashes to a
bucket; while a bucket holds more bytes than one task should read, it splits by its next
bit, and the directory doubles when the split needs a longer prefix. One owner task reads
each bucket, chains the entries whose 64-bit keys collide and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.packed import LOWER, slices
from meterline.runtime import materialize

BUCKET_BYTES = 24 << 20
# Entries are counted by this many leading bits, so the directory never grows beyond them.
FINEST_BITS = 16

_ENTRY = "slot int, key long, digest string, packed binary, copies long, largest_id long"


def _digests(column: pa.Array) -> Iterator[tuple[str, memoryview]]:
    """SHA-256 and bytes of each text with A-Z in lower case; nulls are empty."""
    for _, data, offsets in slices(column):
        lowered = memoryview(LOWER[data])
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text = lowered[start:end]
            yield hashlib.sha256(text).hexdigest(), text


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct texts of each batch with their number of copies and largest id."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        found: dict[str, list] = {}
        for (digest, text), doc_id in zip(_digests(batch["text"]), batch["doc_id"].to_pylist()):
            entry = found.get(digest)
            if entry is None:
                found[digest] = [pack(text), 1, doc_id]
            else:
                entry[1] += 1
                if entry[2] is None or doc_id is not None and doc_id > entry[2]:
                    entry[2] = doc_id
        keys = [int(d[:16], 16) for d in found]
        packed, copies, largest = zip(*found.values()) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([k >> (64 - FINEST_BITS) for k in keys], pa.int32()),
                pa.array([k - (1 << 63) for k in keys], pa.int64()),
                pa.array(list(found), pa.string()),
                pa.array(packed, pa.binary()),
                pa.array(copies, pa.int64()),
                pa.array(largest, pa.int64()),
            ],
            ["slot", "key", "digest", "packed", "copies", "largest_id"],
        )


@dataclass(frozen=True)
class Directory:
    """slots[leading `depth` bits of a hash] is the number of the bucket that holds it."""

    depth: int
    slots: list[int]

    @classmethod
    def split(cls, sizes: dict[int, int], capacity: int, finest: int = FINEST_BITS) -> Directory:
        """Start from one bucket and split overfull ones; `sizes` has the bytes under each
        `finest`-bit prefix. A prefix of full length that is still overfull keeps its bucket."""
        total = np.zeros((1 << finest) + 1, np.int64)
        total[[k + 1 for k in sizes]] = list(sizes.values())
        total = np.cumsum(total)
        depth, slots, buckets = 0, [0], 1
        bits = {0: 0}  # of each bucket's own prefix
        open_ = [(0, 0)]  # prefix and length of buckets not yet looked at
        while open_:
            prefix, length = open_.pop()
            shift = finest - length
            if length == finest or total[(prefix + 1) << shift] - total[prefix << shift] <= capacity:
                continue
            if length == depth:
                slots = [b for b in slots for _ in range(2)]
                depth += 1
            # The upper half of the bucket's slots moves to a new bucket.
            half = depth - length - 1
            first = (2 * prefix + 1) << half
            bits[slots[first]] = bits[buckets] = length + 1
            slots[first : first + (1 << half)] = [buckets] * (1 << half)
            buckets += 1
            open_ += [(2 * prefix, length + 1), (2 * prefix + 1, length + 1)]
        return cls(depth, slots)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join entries that arrive in order of key into groups of equal texts.

    Entries of one key form a chain of distinct texts. A text is unpacked once and its bytes
    compared with those of each later entry of its key.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    key, chain, done = None, [], []

    def flush(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["digest", "keep_id", "group_size"])

    for batch in batches:
        columns = [batch[c] for c in ("key", "digest", "packed", "copies", "largest_id")]
        keys, digests, _, copies, largest = (c.to_pylist() if i != 2 else c for i, c in enumerate(columns))
        for i, k in enumerate(keys):
            if k != key:
                done += [c[1:4] for c in chain]
                key, chain = k, []
            packed = columns[2][i].as_buffer()
            for link in chain:
                if link[0] == packed or unpack(link[0]) == unpack(packed):
                    link[3] += copies[i]
                    if link[2] is None or largest[i] is not None and largest[i] > link[2]:
                        link[2] = largest[i]
                    break
            else:
                # A copy, so that the whole batch needn't stay in memory.
                chain.append([packed.to_pybytes(), digests[i], largest[i], copies[i]])
        yield flush(done)
        done = []
    yield flush([c[1:4] for c in chain])


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per distinct text: digest, keep_id (largest doc_id) and group_size.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    """
    entries = materialize(docs.select("doc_id", "text").mapInArrow(_entries, _ENTRY))
    sizes = entries.groupBy("slot").agg(F.sum(F.octet_length("packed") + F.lit(100)).alias("size"))
    directory = Directory.split({r["slot"]: r["size"] for r in sizes.collect()}, bucket_bytes)
    slots = F.array([F.lit(b) for b in directory.slots])
    bucket = slots[F.shiftright("slot", FINEST_BITS - directory.depth)]
    owned = entries.withColumn("bucket", bucket).drop("slot").repartition(max(directory.slots) + 1, "bucket")
    return owned.sortWithinPartitions("key", "digest").mapInArrow(_compare, "digest string, keep_id long, group_size long")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text after lower-casing A-Z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [d for d, _ in _digests(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digests, pa.string())], ["doc_id", "digest"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, digest string")


def exact_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For each document, the group of texts equal to its own and which row of it stays.

    The row with the largest `doc_id` stays; a null id never beats another. Rows that repeat
    with the same id and text are all marked as kept: they name the same document. Other
    columns of `docs` are ignored.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the lower-cased text).
    """
    out = text_digests(docs).join(exact_groups(docs, bucket_bytes), "digest")
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
