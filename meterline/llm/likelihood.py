"""How likely each text is under a language model learnt from the corpus.

Two models see the words of a text and the end that follows them. One counts words over all
training texts. The other is a causal self-attention model over subwords (see `attention`), fitted to all
training texts: each block of documents trains a copy of it on texts of its own, and after each
round the copies are averaged. The text's score mixes both, word by word.

Counting meets the texts again in two exchanges: blocks of documents send their distinct
words once, the tasks that own the words add up the counts, and the sums go back to the
blocks that asked. No vocabulary of words is ever gathered in one place; what is gathered from tasks
is as large as the subword vocabulary, and is added up in steps of a few at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from copy import deepcopy
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.attention import AttentionModel, columns, fit, in_blocks, neighbours, untrained
from meterline.llm.byte_pairs import WORD, byte_letters
from meterline.llm.packed import LOWER, NOT_SPACE, distinct, mix, ragged, release_memory, slices, word_hashes, word_spans
from meterline.llm.repeats import send_by_range
from meterline.runtime import materialize

BLOCK_BYTES = 24 << 20
_ROUNDS = 3

# What a block keeps for itself beside the rows for the owners of its words.
_SUBWORDS, _SIZES, _TIMES = -1, -2, -3
_LESSONS = range(-4, -4 - _ROUNDS, -1)  # the subwords of its training texts, by round

_END = mix(np.array([3], np.uint64))
_SENT = "bucket int, block int, hashes binary"
_SUMS = "block int, bucket int, sums binary, words long, total long"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
_RESULT = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Subwords:
    """A byte-level vocabulary that encodes many words in one call."""

    def __init__(self, description: str):
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in json.loads(description)["model"]["vocab"].items()}
        pattern = WORD.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
        self.encoding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.type = np.min_scalar_type(self.end)
        self.opens = np.zeros(self.end + 1, bool)
        self.opens[[i for t, i in ranks.items() if t.startswith(b" ")]] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a space before it, and where each word's begin."""
        ids = np.array(self.encoding.encode_to_numpy(" " + " ".join(words), disallowed_special=()) if words else [], np.int64)
        begins = np.flatnonzero(self.opens[ids])
        if len(begins) != len(words):  # some word holds white space of its own
            each = self.encoding.encode_ordinary_batch([" " + w for w in words], num_threads=1)
            ids, begins = np.array([i for e in each for i in e], np.int64), np.cumsum([0, *map(len, each)])[:-1]
        return ids, np.append(begins, len(ids))

    def encode_with_end(self, words: Iterator[list[str]], end: int) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`, some words at a time; number `end` is a text's end, a subword of its own that `words` leaves out."""
        parts = [(ids.astype(self.type), np.diff(begins)) for ids, begins in map(self.encode, words)]
        ids, sizes = (np.concatenate(part) for part in zip(*parts))
        begins = np.append(0, np.cumsum(sizes))
        at = int(begins[end])
        ids, begins = np.insert(ids, at, self.end), np.insert(begins, end, at)
        begins[end + 1 :] += 1
        return ids, begins


@lru_cache(maxsize=1)
def _subwords(description: str) -> Subwords:
    return Subwords(description)


class _Words:
    """The words of a block of documents, numbered by hash; `texts` needs a readable one."""

    def __init__(self, table: pa.Table, readable: bool = True):
        self.places, rows, numbers, found = [], [], [], [_END]
        for row, data, offsets in slices(table["text"], 1 << 20):
            data = LOWER[data]
            starts, ends, words = word_spans(data, offsets, NOT_SPACE)
            hashes = word_hashes(data, starts, ends)
            firsts, number = distinct(hashes)
            found.append(hashes[firsts])
            rows.append((row, words))
            numbers.append(number.astype(np.int32))
            if readable:
                starts, sizes = starts[firsts], ends[firsts] - starts[firsts]
                self.places.append((data[ragged(starts, sizes)], np.append(0, np.cumsum(sizes))))
        hashes = np.concatenate(found)
        self.firsts, number = distinct(hashes)
        self.hashes, self.end = hashes[self.firsts], int(number[0])
        here = np.split(number.astype(np.int32), np.cumsum([len(f) for f in found])[:-1])[1:]
        for part, of in enumerate(here):
            numbers[part] = of[numbers[part]]
        self.parts = [(row, words, own) for (row, words), own in zip(rows, numbers)]

    def tokens(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Some texts at a time: the first one's row, the numbers of all tokens, and where each text's begin."""
        for row, words, number in self.parts:
            yield row, np.insert(number, words[1:], self.end), words + np.arange(len(words))

    def texts(self, most: int = 1 << 16) -> Iterator[list[str]]:
        """Each distinct word but the end, in order of number, about `most` at a time."""
        before = np.cumsum([1, *(len(bounds) - 1 for _, bounds in self.places)])
        for first in range(0, len(self.firsts), most):
            some = self.firsts[first : first + most]
            out = []
            for i, p in zip(some.tolist(), (np.searchsorted(before, some, "right") - 1).tolist()):
                if i:
                    data, bounds = self.places[p]
                    at = i - int(before[p])
                    out.append(data[bounds[at] : bounds[at + 1]].tobytes().decode("utf-8", "replace"))
            yield out


def _own_rows(block: int, kept: dict[int, np.ndarray]) -> pa.Table:
    return pa.table({"bucket": pa.array(list(kept), pa.int32()), "block": pa.array([block] * len(kept), pa.int32()), "hashes": pa.array([x.data for x in kept.values()], pa.binary())})


def _as_row(vector: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([vector.astype(np.float32).tobytes()], pa.binary())], ["vector"])


def _floats(value: pa.Buffer) -> np.ndarray:
    return np.frombuffer(value, np.float32)


def _sum_of(work: Callable[[pa.Buffer], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the vectors that `work` makes of a task's values, in the process that makes them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                if value.as_buffer().size:
                    vector = work(value.as_buffer())
                    total = vector.astype(np.float64) if total is None else np.add(total, vector, out=total)
        if total is not None:
            yield _as_row(total)
        total = vector = value = batch = None
        release_memory()

    return run


def _total(values: DataFrame, rows: int, work: Callable[[pa.Buffer], np.ndarray] = _floats) -> np.ndarray:
    """The sum of the long vectors that `work` makes of about `rows` values, of which no task holds more than a few."""
    vectors = values.mapInArrow(_sum_of(work), "vector binary")
    while rows > 1:
        rows = -(-rows // 8)
        vectors = vectors.repartition(rows).mapInArrow(_sum_of(_floats), "vector binary")
    return sum(np.frombuffer(r["vector"], np.float32) for r in vectors.collect())


def _send(vocabulary: str, buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """What a block of documents tells the owners of its words, and the lessons it keeps.

    A lesson holds the subwords of training texts, each followed by the end; every training text is in one.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        w, learn = _Words(table), np.asarray(table["learn"].combine_chunks()).astype(bool)
        subwords, block = _subwords(vocabulary), key[0].as_py()
        ids, begins = subwords.encode_with_end(w.texts(), w.end)
        sizes, w.places = np.diff(begins), []
        counts, lessons = np.zeros(len(w.hashes), np.uint64), {lesson: [ids[:0]] for lesson in _LESSONS}
        for row, own, bounds in w.tokens():
            text = np.repeat(np.arange(row, row + len(bounds) - 1), np.diff(bounds))
            own, text = own[learn[text]], text[learn[text]]
            counts += np.bincount(own, minlength=len(counts)).astype(np.uint64)
            for turn, lesson in enumerate(_LESSONS):
                some = own[text % _ROUNDS == turn]
                lessons[lesson].append(ids[ragged(begins[some], sizes[some])])
        times = np.bincount(ids, np.repeat(counts, sizes), subwords.end + 1)
        taught = {lesson: np.concatenate(lessons.pop(lesson)) for lesson in _LESSONS}
        own_rows = _own_rows(block, {_SUBWORDS: ids, _SIZES: sizes.astype(np.uint32), _TIMES: times.astype(np.float32), **taught})
        release_memory()
        return pa.concat_tables([send_by_range(block, buckets, w.hashes, counts), own_rows])

    return run


def _learn(sent: DataFrame, blocks: int, times: np.ndarray) -> AttentionModel:
    """Fit the attention model to the lessons of all blocks; `times` counts each subword."""
    sc = sent.sparkSession.sparkContext
    kind = np.min_scalar_type(len(times) - 1)

    def each(lessons: list[int], work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _total(sent.where(F.col("bucket").isin(lessons)).select("hashes"), blocks, lambda ids: work(np.frombuffer(ids, kind)))

    column = columns(times)
    pairs = each(list(_LESSONS), lambda ids: neighbours(ids, column).reshape(-1))
    pairs = np.zeros(len(times), np.float32) if np.ndim(pairs) == 0 else pairs
    model = untrained(times, pairs.reshape(len(times), -1))
    for turn, lesson in enumerate(_LESSONS):
        shared = sc.broadcast(model)

        def teach(ids: np.ndarray) -> np.ndarray:
            own = deepcopy(shared.value)
            met = fit(own, ids, _ROUNDS, turn)
            table, *rest = own.parameters()
            return np.concatenate([met, (table * met[:, None]).reshape(-1), [len(ids)], *(p.reshape(-1) * float(len(ids)) for p in rest)], dtype=np.float32)

        learnt = each([lesson], teach)
        if np.ndim(learnt):
            _average(model, learnt)
        shared.unpersist()
    return model


def _average(model: AttentionModel, learnt: np.ndarray) -> None:
    """Set the model to the mean of its copies; a subword counts where it was met."""
    table, *rest = model.parameters()
    met, at = learnt[: len(table)], len(table)
    rows = learnt[at : at + table.size].reshape(table.shape)
    table[met > 0] = rows[met > 0] / met[met > 0, None]
    at += table.size
    weight, at = learnt[at], at + 1
    for p in rest:
        p[...] = learnt[at : at + p.size].reshape(p.shape) / weight
        at += p.size


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    release_memory()
    sent = [np.frombuffer(h.as_buffer(), np.uint64).reshape(2, -1) for h in table["hashes"]]
    words, number = np.unique(np.concatenate([s[0] for s in sent]), return_inverse=True)
    sums = np.zeros(len(words), np.uint64)
    np.add.at(sums, number, np.concatenate([s[1] for s in sent]))
    ends = np.cumsum([len(s[0]) for s in sent])
    rows = [sums[number[e - len(s[0]) : e]].tobytes() for s, e in zip(sent, ends)]
    rest = [0] * (len(rows) - 1)
    return pa.table(
        {
            "block": table["block"],
            "bucket": table["bucket"],
            "sums": pa.array(rows, pa.binary()),
            "words": pa.array([int((sums > 0).sum()), *rest], pa.int64()),
            "total": pa.array([int(sums.sum()), *rest], pa.int64()),
        }
    )


def _attention_scores(model: AttentionModel, ids: np.ndarray, begins: np.ndarray, words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """log10 probability of each word of the given texts; `words` are numbers into `begins`."""
    sizes = np.diff(begins)[words]
    stream = ids[ragged(begins[words], sizes)]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    inputs, targets, first = in_blocks(stream, ends[texts], len(model.share) - 1)
    logs = model.log_probabilities(inputs, targets, first)[targets >= 0]
    return np.add.reduceat(logs, ends[:-1]) / np.log(10)


def score_texts(docs: DataFrame, learn_from: str, vocabulary: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole text by models learnt from the rows that meet `learn_from`.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end; a null
    text counts as empty and has the end only. `learn_from` is an SQL condition on `docs`;
    rows where it is null are not learnt from. Both models learn from every row that meets it.
    `vocabulary` is the content of a byte-level tokenizer's JSON file. Every row gives one row.

    Returns doc_id, n_tokens, n_known (tokens met in training), train_tokens, base_score (log10
    probability by counts plus one) and score (log10 probability by the mixture).
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(learn_from), F.lit(False)).alias("learn"))
    held = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    buckets = max(1, -(-(docs.agg(F.sum(held)).first()[0] or 0) // block_bytes))
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int"))

    sent = materialize(placed.groupBy("block").applyInArrow(_send(vocabulary, buckets), _SENT))
    sums = materialize(sent.where("bucket >= 0").groupBy("bucket").applyInArrow(_add_up, _SUMS))
    totals = sums.agg(F.sum("words"), F.sum("total")).first()
    known_words, total = (int(x or 0) for x in totals)

    times = _total(sent.where(F.col("bucket") == _TIMES).select("hashes"), buckets)
    if np.ndim(times) == 0:  # no rows at all
        return spark.createDataFrame([], _RESULT)
    shared = spark.sparkContext.broadcast(_learn(sent, buckets, times))

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        model, w = shared.value, _Words(table, readable=False)
        kept = dict(zip(answers["bucket"].to_pylist(), answers["sums"]))
        read = lambda bucket, kind: np.frombuffer(kept.pop(bucket).as_buffer(), kind)
        ids = read(_SUBWORDS, np.min_scalar_type(len(model.share) - 1))
        begins = np.append(0, np.cumsum(read(_SIZES, np.uint32), dtype=np.int64))
        counts = np.concatenate([read(bucket, np.uint64) for bucket in sorted(kept)])
        share = np.log10(counts + 1.0) - np.log10(total + known_words + 1.0)
        scored = []
        for _, own, bounds in w.tokens():
            base = share[own]
            mixed = np.logaddexp(base * np.log(10), _attention_scores(model, ids, begins, own, bounds) * np.log(10)) / np.log(10) - np.log10(2)
            scored.append((np.diff(bounds), np.add.reduceat((counts[own] > 0).astype(np.int64), bounds[:-1]), np.add.reduceat(base, bounds[:-1]), np.add.reduceat(mixed, bounds[:-1])))
        joined = [np.concatenate(c) for c in zip(*scored)]
        release_memory()
        return pa.table(dict(zip(("doc_id", "n_tokens", "n_known", "base_score", "score"), [table["doc_id"], *map(pa.array, joined)])))

    own = sent.where(F.col("bucket").isin(_SUBWORDS, _SIZES)).select("block", "bucket", F.col("hashes").alias("sums"))
    answers = sums.select("block", "bucket", "sums").unionAll(own)
    out = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, _SCORES)
    return out.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
