"""Spliced token counts against encoding each text as a whole."""

import random
from collections import Counter

import pytest
import sentencepiece

from meterline.llm import queries
from meterline.llm.token_counts import CHUNK, PieceCounter, count_tokens


@pytest.fixture(scope="module")
def whole():
    pieces = sentencepiece.SentencePieceProcessor(model_proto=queries.default_piece_model())
    return lambda text: len(pieces.encode(text))


# Made-up texts that merge across long stretches, or whose characters become single bytes.
STUBBORN = ["a" * 999, "ab" * 700, " " * 777, "漢𠮷é" * 200, "-" * 1_000, "=" * 400 + " " * 90 + "x" * 300, "<s></s>▁\x00" * 99]


@pytest.mark.parametrize("chunk,overlap", [(40, 4), (64, 1), (300, 40)])
def test_splices_are_exact(whole, chunk, overlap):
    counter, draw = PieceCounter(queries.default_piece_model(), chunk, overlap), random.Random(chunk)
    mixed = ["".join(draw.choices(letters, k=900)) for letters in ("aei sth", "ab \n漢🙂=", "== --  ") for _ in range(40)]
    for text in STUBBORN + mixed:
        assert counter.count_spliced(text) == whole(text), text[:50]


def test_odd_rows(spark, whole):
    texts = [None, "", " ", "a", "a", "word " * CHUNK, "x" * (CHUNK + 1)]
    rows = [(i if i else None, t, 0) for i, t in enumerate(texts)] + [(3, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    want = Counter((i, len((t or "").encode()), whole(t or "")) for i, t, _ in rows)
    assert Counter(map(tuple, count_tokens(docs, queries.default_piece_model()).collect())) == want
    assert count_tokens(docs.limit(0), queries.default_piece_model()).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_query(spark, data_dir, folder, whole):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((i, len((t or "").encode()), whole(t or ""), whole(t or "") > 4096) for i, t in docs)
    assert Counter(map(tuple, queries.token_counts(spark, f"{data_dir}/{folder}").collect())) == want
