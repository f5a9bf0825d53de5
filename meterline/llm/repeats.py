"""Find every window of text that also starts earlier in the corpus.

A window is a fixed number of consecutive tokens (bytes or words) of one document. All
windows of a large corpus are too many to send anywhere, so each window is filed under its
*anchor*: the smallest-hashed short gram inside it. Equal windows have equal anchors at the
same place, and neighbouring windows mostly share theirs, so a document becomes a few
*phrases*: runs of windows with one anchor.

Documents are split by id into blocks of bounded size, in id order. Then, in two exchanges:

1. Each block sends its distinct phrases (anchor hash, hash of the whole phrase) to the
   tasks that own the anchors. An owner answers, for each phrase: known from an earlier
   block (all its windows repeat), alone (none does), or found in differing surroundings.
2. Only for the last kind, at the edges of repeated passages, are single windows sent and
   answered.

A block sends each phrase or window once, however often it holds it, so a passage that a
third of all documents share costs an owner one row per block. No row is dropped or capped.
Hashes of 64 bits (128 for phrases) stand for the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.packed import SpanHashes, distinct, mix, ragged
from meterline.runtime import materialize

BLOCK_BYTES = 16 << 20

ALONE, KNOWN, MIXED = 0, 1, 2

_SENT = "bucket int, block int, hashes binary"
_ANSWER = "block int, step int, bucket int, codes binary"
_ANSWER_ARROW = pa.schema([("block", pa.int32()), ("step", pa.int32()), ("bucket", pa.int32()), ("codes", pa.binary())])

#: (first row, 64-bit value of each token, offsets of each document's tokens, anything for the writer)
TokenSlice = tuple[int, np.ndarray, np.ndarray, object]


@dataclass(frozen=True)
class Windows:
    """What a window is: `length` tokens as `tokens` reads them, anchored by grams of `gram` tokens."""

    tokens: Callable[[pa.ChunkedArray], Iterator[TokenSlice]]
    length: int
    gram: int


@dataclass
class Phrases:
    """Runs of windows with one anchor in a slice: starts[i] ... starts[i] + counts[i] - 1."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    whole: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    least, span = values, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def phrases(tokens: np.ndarray, offsets: np.ndarray, w: Windows) -> Phrases:
    none = np.zeros(0, np.int64)
    long = np.diff(offsets) >= w.length
    if not long.any():
        return Phrases(none, none, none.astype(np.uint64), none.astype(np.uint64))
    hashes = SpanHashes(tokens)
    grams = mix(hashes.every(w.gram))
    # The upper half orders grams, the lower half says where they stand: ties go to the first.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = _sliding_least(ranked, w.length - w.gram + 1) & np.uint64(0xFFFFFFFF)
    inside = np.zeros(len(anchor) + 1, np.int8)
    inside[offsets[:-1][long]] = 1
    inside[offsets[1:][long] - w.length + 1] -= 1
    valid = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    anchor = anchor[valid].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    counts = np.diff(np.append(first, len(anchor)))
    starts, anchor = valid[first], anchor[first]
    last = starts + counts - 1
    # The first and last window overlap, so the two hashes cover the whole phrase.
    whole = mix(hashes.spans(starts, starts + w.length)) + np.uint64(3) * mix(hashes.spans(last, last + w.length))
    whole = mix(whole + (counts * 1024 + anchor - starts).astype(np.uint64))
    # Anchors are the least hashes of their windows; mixed again they spread evenly over the owners.
    return Phrases(starts, counts, mix(grams[anchor]), whole)


def _in_order(table: pa.Table) -> pa.Table:
    """Rows by document id; those that share an id, by text."""
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    return table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))


def send_by_range(block: int, buckets: int, keys: np.ndarray, *more: np.ndarray) -> pa.Table:
    """Sorted keys cut by range into one row for each owner."""
    owner = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    rows = [np.concatenate([x[cuts[i] : cuts[i + 1]] for x in (keys, *more)]).tobytes() for i in full]
    return pa.table({"bucket": pa.array(full, pa.int32()), "block": pa.array([block] * len(full), pa.int32()), "hashes": pa.array(rows, pa.binary())})


def _answers(table: pa.Table, step: int) -> np.ndarray:
    """The owners' answers to what this block sent in `step`, in the order it was sent."""
    own = table.filter(pc.equal(table["step"], step)).sort_by("bucket")
    return np.frombuffer(b"".join(own["codes"].to_pylist()), np.uint8)


class _Block:
    """The phrases of one block of documents, and what the owners have said of them."""

    def __init__(self, table: pa.Table, w: Windows, answers: pa.Table | None = None):
        self.table, self.w = _in_order(table), w
        self.parts = [(at, offsets, extra, phrases(tokens, offsets, w)) for at, tokens, offsets, extra in w.tokens(self.table["text"])]
        join = lambda name: np.concatenate([np.zeros(0, np.uint64), *(getattr(p, name) for *_, p in self.parts)])
        self.anchors, self.whole = join("anchors"), join("whole")
        self.firsts, number = distinct(self.anchors, self.whole)
        if answers is not None:
            # A phrase that stands earlier in this very block repeats, whatever the owner says.
            self.codes = np.full(len(number), KNOWN, np.uint8)
            self.codes[self.firsts] = _answers(answers, 1)

    def single_windows(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Starts, by slice, and hashes of the windows of phrases found in differing surroundings.

        Tokens are read again, slice by slice: kept for a whole block they would take many
        times the room of its texts.
        """
        at, starts, found = 0, [], [np.zeros(0, np.uint64)]
        for (*_, p), (_, tokens, *_) in zip(self.parts, self.w.tokens(self.table["text"])):
            open_ = self.codes[at : at + len(p.starts)] == MIXED
            at += len(p.starts)
            begin = ragged(p.starts[open_], p.counts[open_])
            starts.append(begin)
            if len(begin):
                found.append(mix(SpanHashes(tokens).spans(begin, begin + self.w.length)))
        return starts, np.concatenate(found)

    def covered(self, answers: pa.Table) -> Iterator[tuple[int, np.ndarray, object, np.ndarray]]:
        """(first row, offsets, extra, is each token covered by a repeated window) by slice."""
        starts, found = self.single_windows()
        firsts, number = distinct(found)
        repeated = np.ones(len(number), bool)
        repeated[firsts] = _answers(answers, 2) == KNOWN
        at = single = 0
        for (row, offsets, extra, p), begin in zip(self.parts, starts):
            known = self.codes[at : at + len(p.starts)] == KNOWN
            at += len(p.starts)
            some = begin[repeated[single : single + len(begin)]]
            single += len(begin)
            change = np.zeros(int(offsets[-1]) + 1, np.int32)
            np.add.at(change, np.concatenate((p.starts[known], some)), 1)
            np.add.at(change, np.concatenate((p.starts[known] + p.counts[known] - 1, some)) + self.w.length, -1)
            yield row, offsets, extra, np.cumsum(change[:-1]) > 0


class Levels:
    """Sorted arrays of hashes, of which each is over twice as long as the next.

    A batch is looked up in every level and then added as a level of its own; levels of
    like size merge, so n batches leave about log2(n) levels.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for level in self.levels:
            at = np.searchsorted(level, keys)
            found |= level[np.minimum(at, len(level) - 1)] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add sorted keys, none of which a level holds yet."""
        while self.levels and len(self.levels[-1]) < 2 * len(keys):
            keys = np.sort(np.concatenate((self.levels.pop(), keys)), kind="stable")
        if len(keys):
            self.levels.append(keys)


def _batches(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    table = table.sort_by("block")
    for block, hashes in zip(table["block"].to_pylist(), table["hashes"]):
        yield block, np.frombuffer(hashes.as_buffer(), np.uint64)


def _reply(step: int, bucket: int, codes: dict[int, np.ndarray]) -> pa.Table:
    rows = [{"block": b, "step": step, "bucket": bucket, "codes": c.tobytes()} for b, c in codes.items()]
    return pa.Table.from_pylist(rows, schema=_ANSWER_ARROW)


def _judge_phrases(key: tuple, table: pa.Table) -> pa.Table:
    levels, codes, sent = Levels(), {}, []
    for block, both in _batches(table):
        anchors, whole = both.reshape(2, -1)
        pairs = mix(anchors + np.uint64(5) * whole)
        order = np.argsort(pairs)
        known = np.empty(len(pairs), bool)
        known[order] = levels.holds(pairs[order])
        levels.add(np.sort(pairs[~known]))
        codes[block] = np.where(known, KNOWN, ALONE).astype(np.uint8)
        sent.append((block, anchors, known))
    # An anchor left with more than one phrase stands in differing surroundings.
    fresh = np.sort(np.concatenate([a[~known] for _, a, known in sent]))
    several = np.unique(fresh[1:][fresh[1:] == fresh[:-1]])
    if len(several):
        for block, anchors, known in sent:
            at = np.minimum(np.searchsorted(several, anchors), len(several) - 1)
            codes[block][(several[at] == anchors) & ~known] = MIXED
    return _reply(1, key[0].as_py(), codes)


def _judge_windows(key: tuple, table: pa.Table) -> pa.Table:
    levels, codes = Levels(), {}
    for block, hashes in _batches(table):
        known = levels.holds(hashes)
        levels.add(hashes[~known])
        codes[block] = known.astype(np.uint8)
    return _reply(2, key[0].as_py(), codes)


def _ranges(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut ordered rows into ranges of up to `most` bytes, or one row, that lie in one `part`.

    Returns the part, first key and bytes of each range.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, held, last = [], [], None
            for i, (part, size) in enumerate(zip(batch["part"].to_pylist(), batch["size"].to_pylist())):
                if part != last or held[-1] + size > most:
                    last = part
                    firsts.append(i)
                    held.append(0)
                held[-1] += size
            at = pa.array(firsts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["part"].take(at), batch["key"].take(at), pa.array(held, pa.int64())], ["part", "key", "size"])

    return run


def _block_starts(ordered: list[tuple], block_bytes: int) -> list:
    """Join neighbouring ranges (first key, bytes) while they fit a block: the first key of each block."""
    starts, held = [], 0
    for key, size in ordered:
        if not starts or held + size > block_bytes:
            starts.append(key)
            held = 0
        held += size
    return starts


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """`doc_id` and `text` with the number of a `block`, and how many blocks there are.

    Blocks follow the order of ids and hold up to `block_bytes` each. Where one id, or none,
    stands for more than that, its rows are split further in the order of their texts. Only
    a single text, or rows equal in id and text, can exceed a block.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("position"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 64
    sizes = materialize(docs.groupBy(F.col("position").alias("key")).agg(F.sum(size).alias("size")))
    if (sizes.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return docs.select("doc_id", "text", F.lit(0).alias("block")), 1
    ids = sizes.select(F.lit(0.0).alias("part"), "key", "size").repartitionByRange("key").sortWithinPartitions("key")
    ranges = ids.mapInArrow(_ranges(block_bytes // 8), "part double, key double, size long")
    ordered = sorted((r["key"], r["size"]) for r in ranges.collect())
    starts = _block_starts(ordered, block_bytes)
    placed = Bucketizer(splits=[float("-inf"), *starts[1:], float("inf")], inputCol="position", outputCol="at").transform(docs)
    large = [key for key, held in ordered if held > block_bytes]
    if not large:
        return placed.select("doc_id", "text", F.col("at").cast("int").alias("block")), len(starts)

    # Ids beyond 2**53 can share a position, so rows are split by id and text.
    row = F.struct("doc_id", "text")
    rows = docs.where(F.col("position").isin(large)).select(F.col("position").alias("part"), row.alias("key"), size.alias("size"))
    rows = rows.repartitionByRange("part", "key").sortWithinPartitions("part", "key")
    found: dict[float, list] = {}
    for r in rows.mapInArrow(_ranges(block_bytes // 2), "part double, key struct<doc_id: long, text: string>, size long").collect():
        found.setdefault(r["part"], []).append((r["key"], r["size"]))
    in_order = lambda r: [(x is not None, x) for x in r[0]]
    cuts = {position: _block_starts(sorted(own, key=in_order), block_bytes)[1:] for position, own in found.items()}
    # The block of a large id is followed by the further blocks of that id.
    numbered, count = [], 0
    for at, start in enumerate(starts):
        numbered.append((float(at), count, cuts.get(start, [])))
        count += 1 + len(numbered[-1][2])
    blocks = docs.sparkSession.createDataFrame(numbered, "at double, first int, cuts array<struct<doc_id: long, text: string>>")
    further = F.size(F.filter("cuts", lambda cut: cut <= row))
    return placed.join(F.broadcast(blocks), "at").select("doc_id", "text", (F.col("first") + further).alias("block")), count


def without_repeats(
    docs: DataFrame,
    w: Windows,
    write: Callable[[pa.Table, Iterator[tuple[int, np.ndarray, object, np.ndarray]]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `write` to each block of documents and what repeated windows cover in them.

    `write` gets the block's rows in order and, by slice, (first row, token offsets, the
    slice's extra, is each token covered); it returns the result's rows.
    """
    placed, buckets = in_blocks(docs, block_bytes)

    def send_phrases(key: tuple, table: pa.Table) -> pa.Table:
        b = _Block(table, w)
        return send_by_range(key[0].as_py(), buckets, b.anchors[b.firsts], b.whole[b.firsts])

    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, found = _Block(table, w, answers).single_windows()
        return send_by_range(key[0].as_py(), buckets, found[distinct(found)[0]])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(table, w, answers)
        return write(b.table, b.covered(answers))

    blocks = placed.groupBy("block")
    judged = blocks.applyInArrow(send_phrases, _SENT).groupBy("bucket").applyInArrow(_judge_phrases, _ANSWER)
    single = blocks.cogroup(judged.groupBy("block")).applyInArrow(send_windows, _SENT)
    answers = judged.unionAll(single.groupBy("bucket").applyInArrow(_judge_windows, _ANSWER))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
