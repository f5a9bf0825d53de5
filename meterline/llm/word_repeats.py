"""Remove word sequences that occurred earlier in the corpus.

Each block of documents is indexed by phrases cut at content-chosen places, and later documents
are taken apart into the same phrases and looked up. A phrase that is known in one surrounding
only is decided as a whole; where it is met in several, every single window across its edges is
looked up (see `repeats`). Phrases are found by hash, not extended word by word as factors are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.packed import NOT_SPACE, joined, slices, word_hashes, word_spans
from meterline.llm.repeats import BLOCK_BYTES, TokenSlice, Windows, without_repeats

_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def _tokens(column: pa.ChunkedArray) -> Iterator[TokenSlice]:
    for row, data, offsets in slices(column):
        starts, ends, words = word_spans(data, offsets, NOT_SPACE)
        yield row, word_hashes(data, starts, ends), words, (data, starts, ends)


def _write(table: pa.Table, covered: Iterator) -> pa.Table:
    words, removed, kept, sizes = [], [], [], []
    for _, offsets, (data, starts, ends), gone in covered:
        left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
        bytes_, size = joined(data, starts[~gone], ends[~gone], left)
        words.append(np.diff(offsets))
        removed.append(np.diff(offsets) - np.diff(left))
        kept.append(bytes_)
        sizes.append(size)
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    ends = np.append(0, np.cumsum(join(sizes))).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate([np.zeros(0, np.uint8), *kept]))])
    return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(join(words)), "n_removed": pa.array(join(removed)), "kept": text})


def remove_repeated_words(docs: DataFrame, length: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each word covered by a window of `length` words that also starts earlier.

    Words are runs of anything but ASCII white space, compared as they are. Earlier means in
    a document of smaller `doc_id` or further left in the same one; a null id comes first,
    and documents that share an id are ordered by text. Null texts have no words. Texts are
    judged as given, not as removal leaves them. Other columns of `docs` are ignored.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one space).
    """
    return without_repeats(docs, Windows(_tokens, length, max(1, length // 4)), _write, _SCHEMA, block_bytes)
