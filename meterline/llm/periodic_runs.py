"""Find word sequences that repeat with a period, and keep each repeated part once.

If a run has period p, then words p apart are equal all along it; so some pair of words on a
grid as wide as the period is equal and lies in the run. All grid pairs of all periods are
tried (their number grows with n log n), and those with equal words are extended to both sides.

Extensions come from a grammar of the texts made by recompression. Each level first replaces
blocks of one symbol by a symbol for the block, then pairs of a `left` and a `right` symbol
by one for the pair. Equal sequences get equal symbols but for their ends, so a comparison
climbs while the symbols agree, steps over at most one symbol at every level, and comes down
again to the first difference. Levels are made only as high as some comparison climbs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.packed import NOT_SPACE, distinct, joined, mix, ragged, slices, word_hashes, word_spans

# Grid pairs looked at together; longer texts are gone through in several steps.
STEP_PAIRS = 1 << 20
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass(frozen=True)
class Level:
    """A sequence of symbols and the groups that the next level has one symbol for."""

    symbols: np.ndarray
    first: np.ndarray  # where each group starts, and the end
    group: np.ndarray  # the group of each symbol
    blocks: bool  # whether groups are blocks of one symbol, or pairs

    def mirrored(self) -> Level:
        n, groups = len(self.symbols), len(self.first) - 1
        return Level(self.symbols[::-1], n - self.first[::-1], groups - 1 - self.group[::-1], self.blocks)


class Grammar:
    """The levels over a sequence; its first and last symbol must each occur once."""

    def __init__(self, symbols: np.ndarray):
        self._top = symbols
        self._next_symbol = int(symbols.max()) + 1
        self._levels: list[Level] = []
        self._mirrored: list[Level] = []

    def _add(self, starts: np.ndarray, blocks: bool) -> None:
        """Group the top symbols at `starts`, and name each group of several by its content."""
        top = self._top
        first = np.append(np.flatnonzero(starts), len(top))
        sizes = np.diff(first)
        level = Level(top, first, np.cumsum(starts) - 1, blocks)
        names, many = top[first[:-1]], np.flatnonzero(sizes > 1)
        if len(many):
            begin = first[many]
            chosen, number = distinct(top[begin], sizes[many] if blocks else top[begin + 1])
            names[many] = self._next_symbol + number
            self._next_symbol += len(chosen)
        self._levels.append(level)
        self._mirrored.append(level.mirrored())
        self._top = names

    def _pair_starts(self) -> np.ndarray:
        """Start a group at each symbol but at right ones that follow a left one."""
        top, salt = self._top, len(self._levels)
        while True:
            right = (mix(top.astype(np.uint64) + np.uint64(salt << 40)) & np.uint64(1)).astype(bool)
            one, other = ~right[:-1] & right[1:], right[:-1] & ~right[1:]
            pairs = one if np.count_nonzero(one) >= np.count_nonzero(other) else other
            if pairs.any():
                return np.append(True, ~pairs)
            salt += 1

    def _level(self, number: int, mirrored: bool) -> Level:
        while len(self._levels) <= number:
            blocks = len(self._levels) % 2 == 0
            self._add(np.append(True, self._top[1:] != self._top[:-1]) if blocks else self._pair_starts(), blocks)
        return (self._mirrored if mirrored else self._levels)[number]

    def common(self, x: np.ndarray, y: np.ndarray, mirrored: bool = False) -> np.ndarray:
        """How many symbols from x[k] on equal those from y[k] on; to the left if `mirrored`.

        x[k] and y[k] must differ for each k.
        """
        if mirrored:
            n = len(self._level(0, False).symbols)
            x, y = n - 1 - x, n - 1 - y
        start, rows = x, np.arange(len(x))
        differ = []  # where comparisons ended, by level
        while len(rows):
            level = self._level(len(differ), mirrored)
            equal = level.symbols[x] == level.symbols[y]
            ended = [(rows[~equal], x[~equal], y[~equal])]
            rows, x, y = rows[equal], x[equal], y[equal]
            in_x, in_y = level.group[x], level.group[y]
            # Inside a group, step over the rest of it; both rests hold the same symbol.
            inside = (level.first[in_x] != x) | (level.first[in_y] != y)
            rest_x, rest_y = (np.where(inside, level.first[g + 1] - at, 0) for g, at in ((in_x, x), (in_y, y)))
            step = np.minimum(rest_x, rest_y)
            on = rest_x == rest_y
            ended.append((rows[~on], (x + step)[~on], (y + step)[~on]))
            differ.append([np.concatenate(parts) for parts in zip(*ended)])
            rows, x, y = rows[on], (in_x + inside)[on], (in_y + inside)[on]
        rows, x, y = (np.zeros(0, np.int64) for _ in range(3))
        for number in range(len(differ) - 1, -1, -1):
            level = self._level(number, mirrored)
            from_x, from_y = level.first[x], level.first[y]
            step = np.minimum(level.first[x + 1] - from_x, level.first[y + 1] - from_y) if level.blocks else 1
            step = np.where(level.symbols[from_x] == level.symbols[from_y], step, 0)
            rows, x, y = (np.concatenate(parts) for parts in zip((rows, from_x + step, from_y + step), differ[number]))
        out = np.empty(len(start), np.int64)
        out[rows] = x - start[rows]
        return out


def find_runs(words: np.ndarray, texts: np.ndarray, shortest: int = 12, step_pairs: int = STEP_PAIRS) -> np.ndarray:
    """All runs in some texts, as rows of (start, end, smallest period) in order.

    `words` holds a number for each word; text k is words[texts[k]:texts[k + 1]].
    """
    sizes = np.diff(texts)
    # Marks that occur once stand around every text, so that no comparison leaves it.
    symbols = np.insert(words, texts, words.max(initial=-1) + 1 + np.arange(len(texts)))
    begins = texts[:-1] + np.arange(1, len(texts))
    grammar = Grammar(symbols)
    most = np.where(sizes >= shortest, sizes // 2, 0)
    text, period = np.repeat(np.arange(len(sizes)), most), ragged(np.ones(len(sizes), np.int64), most)
    # Equal pairs of a run cover `width` starts in a row, so one of them is on a grid as wide.
    width = np.maximum(period, shortest - period)
    pairs = np.cumsum((sizes[text] - period - 1) // width + 1)
    # A known run around each word: its period and where it ends.
    known_period, known_end = np.ones(len(symbols), np.int64), np.zeros(len(symbols), np.int64)
    found = [np.zeros((0, 3), np.int64)]
    at = 0
    while at < len(period):
        done = int(pairs[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(pairs, done + step_pairs, "right")))
        part, counts = slice(at, stop), np.diff(pairs[at:stop], prepend=done)
        p = np.repeat(period[part], counts)
        x = np.repeat(begins[text[part]], counts) + ragged(np.zeros(len(counts), np.int64), counts) * np.repeat(width[part], counts)
        equal = symbols[x] == symbols[x + p]
        x, p = x[equal], p[equal]
        # Within a run of a period that divides this one, the pair would give that run again.
        new = (p % known_period[x] != 0) | (x + p >= known_end[x])
        x, p = x[new], p[new]
        start = x - grammar.common(x - 1, x + p - 1, mirrored=True)
        end = x + p + grammar.common(x, x + p)
        whole = end - start >= np.maximum(shortest, 2 * p)
        start, end, p = start[whole], end[whole], p[whole]
        chosen, _ = distinct(start, end, p)
        found.append(np.stack([start, end, p], 1)[chosen])
        at = stop
        if at < len(period):
            for a, b, q in found[-1].tolist():
                if b > known_end[a]:
                    known_period[a:b], known_end[a:b] = q, b
    runs = np.concatenate(found)
    # The same stretch shows again with multiples of its period; the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, :2] -= np.searchsorted(begins, runs[:, :1], "right")
    return runs


def _find(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch["text"]):
                starts, ends, texts = word_spans(data, offsets, NOT_SPACE)
                runs = find_runs(distinct(word_hashes(data, starts, ends))[1], texts, shortest)
                again = np.zeros(len(starts) + 1, np.int64)
                np.add.at(again, runs[:, 0] + runs[:, 2], 1)
                np.add.at(again, runs[:, 1], -1)
                kept = np.cumsum(again[:-1]) == 0
                bytes_, sizes = joined(data, starts[kept], ends[kept], np.append(0, np.cumsum(kept))[texts])
                at = np.append(0, np.cumsum(sizes)).astype(np.int32)
                text = np.searchsorted(texts, runs[:, 0], "right") - 1
                fields = [runs[:, 0] - texts[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
                rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(sizes)),
                        pa.array(np.diff(texts)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts))).astype(np.int32)), rows),
                        pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(bytes_)]),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return run


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find every periodic run of words in each text.

    A run is a stretch of at least `shortest` words and two periods in which words one period
    apart are equal, and which can't be extended to either side. Its period is the smallest.
    Words are runs of anything but ASCII white space, compared as they are. Null and empty
    texts have none; every row gives one row, repeated ones too. Other columns are ignored.

    Returns doc_id, n_words, runs (start, length and period in words, by start and period) and
    collapsed: the words that stand in no run after its first period, joined by one space.
    """
    return docs.select("doc_id", "text").mapInArrow(_find(shortest), _SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """One row of figures per document: its longest run, and digests of all runs and of the text left.

    Of runs of equal length the first counts, then the one of smaller period. Without a run
    its figures are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length DIV -longest.less").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
