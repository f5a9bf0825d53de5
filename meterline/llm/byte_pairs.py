"""Byte-pair encoding and decoding with a given vocabulary.

Texts are made of few distinct words, and words of few distinct beginnings. The last token
of a beginning's encoding follows from shorter beginnings alone: it is the longest token at
its end that may follow the last token of what stands before it. So the distinct words of a
batch are put into a trie (here: sorted, which is the trie's depth-first order), one walk
passes the last tokens down from beginning to beginning, and every shared beginning is
worked out once. A word's encoding is then read off backwards.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meterline.llm.packed import as_one, ragged, release_memory

# The word split of byte-level vocabularies: contractions, then letters, digits or signs with
# one leading space, then white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

# Words and segments remembered from batch to batch, at most.
MOST_KEPT = 400_000
# A batch's texts are all cut into strings at once, which take about twelve times their room.
BATCH_BYTES = 2 << 20


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level vocabulary with its merges and special tokens."""

    def __init__(self, description: str):
        d = json.loads(description)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        model = d["model"]
        self.ids = {to_bytes(t): i for t, i in model["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): r for r, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, number in self.ids.items():
            self.tokens[number] = token
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.lengths = [len(t) for t in self.tokens]
        self._build_endings()
        self.split_words = regex.compile(WORD).findall
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")").split if names else lambda text: [text]
        pieces = dict(enumerate(self.tokens)) | {i: t.encode() for t, i in self.special.items()}
        pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.follows: dict[int, bool] = {}
        self.segments: dict[str, bytes] = {}

    def _build_endings(self) -> None:
        """An automaton over the tokens' bytes: after any bytes, which tokens end here.

        `longest[state]` is the longest such token and `shorter[token]` the next one within it.
        """
        self.step: dict[int, int] = {}
        strings = [b""]
        token_at: dict[int, int] = {}
        for token, number in sorted(self.ids.items(), key=lambda x: (len(x[0]), x[0])):
            state = 0
            for byte in token:
                following = self.step.get(state << 8 | byte)
                if following is None:
                    following = self.step[state << 8 | byte] = len(strings)
                    strings.append(strings[state] + bytes([byte]))
                state = following
            token_at[state] = number
        states = sorted(range(1, len(strings)), key=lambda n: len(strings[n]))
        fallback = [0] * len(strings)
        self.fallback, self.longest = fallback, [-1] * len(strings)
        self.shorter = [-1] * (max(self.ids.values()) + 1)
        number_of = {t: n for n, t in enumerate(strings)}
        for state in states:
            text = strings[state]
            fallback[state] = next(number_of[text[i:]] for i in range(1, len(text) + 1) if text[i:] in number_of)
            self.longest[state] = token_at.get(state, self.longest[fallback[state]])
            if state in token_at:
                self.shorter[token_at[state]] = self.longest[fallback[state]]

    def _next(self, state: int, byte: int) -> int:
        at = state
        while (following := self.step.get(at << 8 | byte)) is None:
            if not at:
                raise ValueError("the vocabulary lacks single bytes")
            at = self.fallback[at]
        self.step[state << 8 | byte] = following
        return following

    def merged(self, text: bytes) -> list[bytes]:
        """Merge the pair of lowest rank until none is left: the definition, for short strings."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.ranks.get(p, 1 << 60) for p in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == 1 << 60:
                break
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens (`before` is -1 at a word's start) are the encoding of their bytes."""
        pair = [self.tokens[t] for t in (before, token) if t >= 0]
        return self.merged(b"".join(pair)) == pair

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        step, longest, shorter, lengths, follows, packed = self.step, self.longest, self.shorter, self.lengths, self.follows, self.packed
        # Along the current path: the last token of each beginning, and the automaton's state.
        last, states = [-1], [0]
        path, out = b"", {}
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], states[shared + 1 :]
            state, end = states[shared], shared
            for byte in word[shared:]:
                state = step.get(state << 8 | byte) or self._next(state, byte)
                states.append(state)
                end += 1
                token = longest[state]
                while True:
                    before = last[end - lengths[token]]
                    fits = follows.get(before << 32 | token)
                    if fits is None:
                        fits = follows[before << 32 | token] = self.may_follow(before, token)
                    if fits:
                        break
                    token = shorter[token]
                last.append(token)
            encoded, end = b"", len(word)
            while end:
                token = last[end]
                encoded = packed[token] + encoded
                end -= lengths[token]
            out[word] = encoded
            path = word
        return out

    def _learn(self, segments: set[str]) -> None:
        """Encode segments: pieces of text between single spaces, each with its leading space."""
        if len(self.segments) + len(segments) > MOST_KEPT:
            self.segments.clear()
        if len(self.follows) > 2 * MOST_KEPT:
            self.follows.clear()
        plain = {s: s.encode() for s in segments if s.removeprefix(" ").isalpha()}
        split = {s: [w.encode() for w in self.split_words(s)] for s in segments - plain.keys()}
        words = self.encode_words({*plain.values(), *(w for ws in split.values() for w in ws)})
        self.segments |= {s: words[w] for s, w in plain.items()}
        self.segments |= {s: b"".join([words[w] for w in ws]) for s, ws in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        pieces = [self.split_special(t) if any(s in t for s in self.special) else [t] for t in texts]
        cut = [[_segments(p) if i % 2 == 0 else p for i, p in enumerate(ps)] for ps in pieces]
        every = {s for ps in cut for p in ps[::2] for s in p}
        new = every - self.segments.keys()
        if new:
            if len(self.segments) + len(new) > MOST_KEPT:
                new = every
            self._learn(new)
        known = self.segments.__getitem__
        special = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        return [b"".join([b"".join(map(known, p)) if i % 2 == 0 else special[p] for i, p in enumerate(ps)]) for ps in cut]

    def decode(self, ids: bytes) -> bytes:
        numbers = np.frombuffer(ids, "<u4")
        return self.bytes[ragged(self.starts[numbers], self.sizes[numbers])].tobytes()


_single_space = regex.compile(r"(?<=\P{White_Space})(?= \P{White_Space})")
_white = regex.compile(r"\p{White_Space}\p{White_Space}|^\p{White_Space}|\p{White_Space}$")


def _segments(text: str) -> list[str]:
    """Cut before every single space between two words; no word of the split crosses a cut."""
    if not text:
        return []
    if _white.search(text):
        return _single_space.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + s for s in rest]]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of text."""
    for batch in batches:
        step = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each text and decode the ids again.

    `vocabulary` is the content of a byte-level tokenizer's JSON file. Strings of special
    tokens inside a text become those tokens. Null texts count as empty and have no tokens;
    every row gives one row, repeated ones too. Other columns of `docs` are ignored.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Loaded anew by each task: the worker process lives on, and would keep it while serving other work.
        release_memory()
        pairs = BytePairs(shared.value)
        release_memory()
        try:
            for batch in _batches(batches):
                ids = pairs.encode(as_one(batch["text"]).to_pylist())
                decoded = [pairs.decode(i).decode("utf-8", "replace") for i in ids]
                counts = [len(i) // 4 for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )
        finally:
            release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
