"""Byte-pair encoding against the tokenizers library, and the round trip."""

import gc
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterline.llm.byte_pairs import _batches, encode_and_decode
from meterline.llm.packed import release_memory


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_same_ids_and_texts_as_the_library(spark, vocabulary):
    rnd = random.Random(5)
    # Made-up texts: white space runs, contractions, several scripts, special tokens' names.
    letters = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "é", "漢", "12", "²", "🙂", "\x1c", "\x85", ".", ",-", "<|endoftext|>", " the", "THE"]
    texts = ["".join(rnd.choices(letters, k=rnd.randrange(25))) for _ in range(800)]
    texts += [None, "", "word " * 30_000, "x" * 3_000, texts[3]]
    df = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode_and_decode(df, vocabulary).collect()}
    library = Tokenizer.from_str(vocabulary)
    assert len(got) == len(texts)
    for i, e in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == e.ids, texts[i]
        assert got[i].n_tokens == len(e.ids)
        assert got[i].decoded == library.decode(e.ids, skip_special_tokens=False)


def test_empty_table(spark, vocabulary):
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []


def test_workers_keep_no_vocabulary_after_their_task(spark, vocabulary):
    encode_and_decode(spark.createDataFrame([(1, "some words")], "doc_id long, text string").coalesce(1), vocabulary).collect()

    def left_over(batches):
        for _ in batches:
            found = sum(type(x).__name__ == "BytePairs" for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([found])], ["found"])

    tasks = 2 * spark.sparkContext.defaultParallelism  # enough to meet every worker process
    assert {r.found for r in spark.range(0, tasks, 1, tasks).mapInArrow(left_over, "found long").collect()} == {0}


def test_texts_are_encoded_a_few_megabytes_at_a_time():
    texts = pa.RecordBatch.from_arrays([pa.array(["some words " * 100] * 8_000)], ["text"])
    parts = list(_batches(iter([texts])))
    assert sum(p.num_rows for p in parts) == 8_000 and max(p.nbytes for p in parts) < 2.2e6


def test_freed_memory_goes_back_to_the_system():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * 4096

    blocks = [bytes(2_000) for _ in range(50_000)]
    del blocks[:-1]  # the last one keeps what lies before it from being cut off
    before = held()
    release_memory()
    assert before - held() > 50e6
