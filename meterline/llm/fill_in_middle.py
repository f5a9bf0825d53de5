"""Rearrange texts for training a model to fill in a missing middle part.

A text is cut at two random units, where a unit is a run of letters or a single other
character, and its parts are written as prefix, suffix, middle (`psm`) or suffix, prefix,
middle (`spm`), each behind its mark.

To find the cuts, a text is divided into fixed blocks, and a Fenwick tree over them holds how
many units and code points start in each. Descending the tree by halves gives the block where
a unit starts and the counts before it; only that block is then read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.packed import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096  # bytes

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


class BlockCounts:
    """A Fenwick tree over the blocks of one text, with a row of counts for each block."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        before = np.zeros((self.size + 1, counts.shape[1]), np.int64)
        np.cumsum(counts, axis=0, out=before[1:])
        node = np.arange(self.size + 1)
        # Node i holds the counts of the last (i & -i) blocks up to block i.
        self._tree = (before - before[node - (node & -node)]).tolist()

    def find(self, nth: int) -> tuple[int, list[int]]:
        """The block holding item `nth` (from 0) of the first count, and all counts before it."""
        block, before = 0, [0] * len(self._tree[0])
        step = 1 << self.size.bit_length() >> 1
        while step:
            if block + step <= self.size and before[0] + self._tree[block + step][0] <= nth:
                block += step
                before = [a + b for a, b in zip(before, self._tree[block])]
            step >>= 1
        return block, before


class UnitIndex:
    """Where the units of one text start, in bytes and in code points."""

    def __init__(self, text: np.ndarray):
        letter = _LETTER[text]
        self._points = (text & 0xC0) != 0x80
        self._units = self._points.copy()
        self._units[1:] &= ~(letter[1:] & letter[:-1])
        blocks = np.arange(0, len(text), BLOCK)
        marks = (self._units, self._points)
        counts = np.stack([np.add.reduceat(m, blocks, dtype=np.int64) for m in marks], 1) if len(text) else np.zeros((0, 2), np.int64)
        self.units, self.points = counts.sum(0).tolist()
        self._length = len(text)
        self._blocks = BlockCounts(counts)

    def start(self, unit: int) -> tuple[int, int]:
        """Byte and code point where unit number `unit` starts; the text's end for the one after the last."""
        if unit >= self.units:
            return self._length, self.points
        block, (units, points) = self._blocks.find(unit)
        first = block * BLOCK
        at = int(np.flatnonzero(self._units[first : first + BLOCK])[unit - units])
        return first + at, points + int(np.count_nonzero(self._points[first : first + at]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def _rearrange(seed: int, percent: int, spm_percent: int):
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def one(doc_id: int | None, packed: np.ndarray) -> tuple[int, str, int | None, int | None, bytes]:
        units, text = UnitIndex(packed), packed.tobytes()
        one_cut, other_cut, chance, order = _draws(seed, doc_id)
        if not text or chance % 100 >= percent or any(mark in text for mark in (p, s, m)):
            return units.units, "plain", None, None, text
        cuts = sorted((one_cut % (units.units + 1), other_cut % (units.units + 1)))
        (a, a_points), (b, b_points) = map(units.start, cuts)
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < spm_percent:
            form, parts = "spm", (s, suffix, p, prefix, m, middle)
        else:
            form, parts = "psm", (p, prefix, s, suffix, m, middle)
        return units.units, form, a_points, b_points - a_points, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for row, data, offsets in slices(batch["text"]):
                at = offsets.tolist()
                rows = [one(i, data[a:b]) for i, a, b in zip(ids[row:], at, at[1:])]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(rows)),
                        pa.array(n, pa.int64()),
                        pa.array(form, pa.string()),
                        pa.array(prefix, pa.int64()),
                        pa.array(middle, pa.int64()),
                        pa.array(output, pa.binary()).view(pa.string()),
                    ],
                    ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Rearrange `percent` % of the texts, and `spm_percent` % of those with the suffix first.

    What happens to a text depends on `seed`, its id and its length only, so a rerun gives the
    same output and repeated rows the same rows. Null texts count as empty. Empty texts and
    texts that hold one of the marks stay `plain`. Rows without an id are rearranged as well,
    all by the same draw. Other columns of `docs` are ignored.

    Returns doc_id, n_units, form (`plain`, `psm` or `spm`), prefix_chars and middle_chars (code
    points; null if plain) and output.
    """
    return docs.select("doc_id", "text").mapInArrow(_rearrange(seed, percent, spm_percent), _SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of `fill_in_middle` was made from.

    Every mark stands in the output once, as texts that hold one are never rearranged.
    """
    before = lambda mark: F.substring_index(output, mark, 1)
    after = lambda text, mark: F.substring_index(text, mark, -1)
    middle = after(output, MIDDLE)
    psm = F.concat(after(before(SUFFIX), PREFIX), middle, after(before(MIDDLE), SUFFIX))
    spm = F.concat(after(before(MIDDLE), PREFIX), middle, after(before(PREFIX), SUFFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
