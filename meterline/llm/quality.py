"""Document quality from learned vectors of words and character n-grams.

Every word and every run of 3 and 5 bytes of a text is hashed to a row of one table of
vectors. A document is the average of its rows; a softmax layer turns it into the
probability of the label. Both are trained by stochastic gradient descent on a bounded
sample. For scoring, the table and the layer fold into one number per row, so a whole text
costs a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.packed import BYTE_VALUES, NOT_SPACE, SpanHashes, slices, word_spans

_GRAMS = (3, 5)
_BITS = 17


def _rows(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Table rows of hashed features; each kind of feature is hashed in its own way."""
    return ((hashes * np.uint64(0xD6E8FEB86659FD93 + 2 * kind)) >> np.uint64(64 - _BITS)).astype(np.int64)


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By kind of feature: table rows, and where each text's rows start and end among them."""
    hashes = SpanHashes(BYTE_VALUES[data])
    starts, ends, words = word_spans(data, offsets, NOT_SPACE)
    yield _rows(hashes.spans(starts, ends), 0), words[:-1], words[1:]
    for n in _GRAMS:
        rows = _rows(hashes.every(n), n)
        yield rows, np.minimum(offsets[:-1], len(rows)), np.maximum(offsets[1:] - n + 1, offsets[:-1]).clip(0, len(rows))


@dataclass(frozen=True)
class Model:
    """What each table row adds to a document's log-odds, and the log-odds of no text at all."""

    rows: np.ndarray
    bias: float

    def log_odds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.zeros(len(offsets) - 1)
        count = np.zeros(len(offsets) - 1, np.int64)
        for rows, start, end in _features(data, offsets):
            sums = np.concatenate(([0.0], np.cumsum(self.rows[rows], dtype=np.float64)))
            end = np.maximum(start, end)
            total += sums[end] - sums[start]
            count += end - start
        return total / np.maximum(count, 1) + self.bias


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, shares = [], []
        for _, data, offsets in slices(batch["text"], 1):
            rows, times = np.unique(np.concatenate([r[s[0] : max(s[0], e[0])] for r, s, e in _features(data, offsets)]), return_counts=True)
            ids.append(rows.astype("<i4").tobytes())
            shares.append((times / max(1, times.sum())).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(ids, pa.binary()), pa.array(shares, pa.binary())], ["label", "ids", "shares"])


def _train(sample: list[tuple[bytes, bytes, int]], size: int, epochs: int, rate: float) -> Model:
    """Fit vectors and layer to (table rows, their shares of the text, label) of each text."""
    random = np.random.default_rng(1)
    vectors = random.uniform(-1 / size, 1 / size, (1 << _BITS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(sample), 0
    for _ in range(epochs):
        for k in random.permutation(len(sample)):
            ids, share, label = np.frombuffer(sample[k][0], "<i4"), np.frombuffer(sample[k][1], "<f4"), sample[k][2]
            now = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[ids]
            scores = layer @ mean + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = wrong @ layer
            layer -= now * np.outer(wrong, mean)
            bias -= now * 0.1 * wrong
            # A row's share of a text is tiny; steps in proportion to its root let rare rows learn.
            vectors[ids] -= now * np.sqrt(share)[:, None] * back
    return Model(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, sampled_docs: int = 6_000, size: int = 8, epochs: int = 6, rate: float = 1.0) -> Model:
    """Learn `quality` (0 or 1) of `labels` from the texts of `docs` with the same doc_id.

    At most `sampled_docs` labels are used, chosen by hash of the id: the only training data,
    and few enough for one task to learn from. Without any, every document scores 0.5.
    """
    some = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("label"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sampled_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("label", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted(row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("ids", "shares", "label"))))
        if sample:
            model = _train(sample, size, epochs, rate)
            yield pa.RecordBatch.from_arrays([pa.array([model.rows.astype("<f4").tobytes()], pa.binary()), pa.array([model.bias])], ["rows", "bias"])

    counted = rows.mapInArrow(_counted, "label int, ids binary, shares binary").repartition(1)
    learnt = counted.mapInArrow(learn, "rows binary, bias double").first()
    if learnt is None:
        return Model(np.zeros(1 << _BITS, np.float32), 0.0)
    return Model(np.frombuffer(learnt["rows"], "<f4"), learnt["bias"])


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with a column `quality_score`: the probability, 0 to 1, that a text is of label 1.

    Null and empty texts get the score of no text at all. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = [shared.value.log_odds(data, offsets) for _, data, offsets in slices(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *odds]), -500, 500))))

    return docs.drop("quality_score").withColumn("quality_score", score("text"))
