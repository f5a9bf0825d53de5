"""Count the tokens of texts of any length with a given byte-pair piece model.

The library's memory and time grow faster than a text, so huge texts are encoded in
overlapping chunks whose results are spliced. Merging depends on neighbours alone: two
encodings can be joined at a token's start whenever the first token after it or the last one
before it stands next to its new neighbour in one of them already. So the splice is made at a
token that covers the same characters in both chunks. If the overlap has none, it is widened,
at worst until the chunk reaches back to the start of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from meterline.llm.packed import slices

CHUNK = 1 << 14  # characters
OVERLAP = 128


class PieceCounter:
    """Token counts by a byte-pair model whose normaliser keeps every character."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._chunk, self._overlap = chunk, overlap
        self._lengths = np.array([self._characters(i) for i in range(self._pieces.get_piece_size())])
        # The model may put a space before every text.
        self._lead = int(self._lengths[self._pieces.encode("a")].sum()) - 1

    def _characters(self, piece: int) -> int:
        """How many characters begin in a piece; of a character in single bytes, the first counts."""
        name = self._pieces.id_to_piece(piece)
        return int(int(name[3:5], 16) & 0xC0 != 0x80) if self._pieces.is_byte(piece) else len(name)

    def _encode(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of text[begin:end] start, and how many start there (several for single bytes)."""
        ids = np.array(self._pieces.encode(text[begin:end]), np.int64)
        lengths = self._lengths[ids]
        if lengths.sum() != end - begin + self._lead:
            raise ValueError("the model's normaliser changes the number of characters")
        first = np.flatnonzero(lengths)
        starts = (np.cumsum(lengths) - lengths)[first] + begin - self._lead
        return starts, np.diff(np.append(first, len(ids)))

    def count_spliced(self, text: str) -> int:
        """The number of tokens of one text, encoded chunk by chunk."""
        starts, tokens = np.empty(len(text) + 1, np.int64), np.empty(len(text) + 1, np.int8)
        known = end = 0  # tokens known so far encode text[:end]
        while end < len(text):
            following = min(end + self._chunk, len(text))
            overlap = self._overlap
            while True:
                begin = max(0, end - overlap)
                new_starts, new_tokens = self._encode(text, begin, following)
                if not begin:
                    left = right = 0
                    break
                since = int(np.searchsorted(starts[:known], begin))
                old, new = np.append(starts[since:known], end), np.append(new_starts, following)
                _, i, j = np.intersect1d(old[:-1], new_starts, assume_unique=True, return_indices=True)
                same = np.flatnonzero(old[i + 1] == new[j + 1])
                if len(same):
                    left, right = since + int(i[same[-1]]), int(j[same[-1]])
                    break
                # An odd step, so that a repeating text is met in another phase.
                overlap += overlap + 1
            known = left + len(new_starts) - right
            starts[left:known], tokens[left:known] = new_starts[right:], new_tokens[right:]
            end = following
        return int(tokens[:known].sum(dtype=np.int64))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts = [0] * len(texts)
        short = [i for i, text in enumerate(texts) if len(text) <= self._chunk]
        for i, ids in zip(short, self._pieces.encode([texts[i] for i in short], num_threads=1)):
            counts[i] = len(ids)
        for i, text in enumerate(texts):
            if len(text) > self._chunk:
                counts[i] = self.count_spliced(text)
        return counts


@lru_cache(maxsize=1)
def _load(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Count the tokens of each text, without begin, end or other added tokens.

    `model` is the content of a sentencepiece file of the byte-pair kind. Strings of control
    tokens inside a text are ordinary text. Null and empty texts have no tokens; every row gives
    one row, repeated ones too. Other columns of `docs` are ignored.

    Returns doc_id, n_bytes (of UTF-8) and n_tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _load(shared.value)
        for batch in batches:
            for row, _, offsets in slices(batch["text"]):
                texts = batch["text"].slice(row, len(offsets) - 1).fill_null("")
                columns = [batch["doc_id"].slice(row, len(texts)), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts.to_pylist()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
