"""Remove byte strings that occurred earlier in the corpus.

Windows of a fixed number of bytes are compared by hash, exactly but for collisions. Each range
of hashes keeps a family of sorted levels into which the blocks of documents go in id order: a
new block is looked up in every level, then added, and levels of like size merge (see
`repeats`). There are no suffix arrays; they would take several times the corpus on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.packed import BYTE_VALUES, slices
from meterline.llm.repeats import BLOCK_BYTES, TokenSlice, Windows, without_repeats

_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _tokens(column: pa.ChunkedArray) -> Iterator[TokenSlice]:
    for row, data, offsets in slices(column):
        yield row, BYTE_VALUES[data], offsets, data


def _write(table: pa.Table, covered: Iterator) -> pa.Table:
    sizes, spans, counts, kept, kept_sizes = [], [], [], [], []
    for _, offsets, data, gone in covered:
        edge = np.zeros(len(gone) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([False], gone))[:-1]
        after = np.concatenate((gone, [False]))[1:]
        starts = np.flatnonzero(gone & (~before | edge[:-1]))
        ends = np.flatnonzero(gone & (~after | edge[1:])) + 1
        at = np.searchsorted(starts, offsets)
        owner = offsets[:-1].repeat(np.diff(at))
        spans.append(np.stack((starts - owner, ends - owner)))
        counts.append(np.diff(at))
        kept.append(data[~gone])
        left = np.concatenate(([0], np.cumsum(~gone)))
        kept_sizes.append(np.diff(left[offsets]))
        sizes.append(np.diff(offsets))
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    start, end = np.concatenate([np.zeros((2, 0), np.int64), *spans], axis=1)
    removed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(join(counts))), pa.int32()), pa.StructArray.from_arrays([pa.array(start), pa.array(end)], fields=list(_SPAN)))
    ends = np.append(0, np.cumsum(join(kept_sizes))).astype(np.int32)
    rest = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate([np.zeros(0, np.uint8), *kept]))])
    return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(join(sizes)), "removed": removed, "kept": rest})


def remove_repeated_bytes(docs: DataFrame, length: int = 100, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each byte covered by a `length`-byte string that also starts earlier.

    Earlier means in a document of smaller `doc_id` or further left in the same one; a null
    id comes first, and documents that share an id are ordered by text, so a repeated row
    loses everything from `length` bytes on. Null texts count as empty. Texts are judged as
    given, not as removal leaves them. Other columns of `docs` are ignored.

    Returns doc_id, n_bytes, removed (maximal runs as byte offsets) and kept (the bytes left).
    """
    return without_repeats(docs, Windows(_tokens, length, max(1, length * 32 // 100)), _write, _SCHEMA, block_bytes)
