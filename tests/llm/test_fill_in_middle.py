"""Texts rearranged for fill-in-the-middle training, against a plain version and back."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import queries
from meterline.llm.fill_in_middle import BLOCK, UnitIndex, fill_in_middle, restored

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")


def plainly(doc_id, text, seed=1, percent=90, spm_percent=20):
    units = UNIT.findall(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or chance % 100 >= percent or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text or ""
    if order % 100 < spm_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts: letters of several bytes, marks and halves of marks, one far beyond a block.
TEXTS = [None, "", "a", "é", "word", "  two words\n", "漢字 and 🙂🙂", "has <S> inside", "<P", "M><S", "x" * 3 * BLOCK, "ab, é " * 4_000]


def test_same_as_plain_version_and_back(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 8)] + [(None, "no id here", "x"), (5, "again", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = Counter((i, *plainly(i, t), t or "") for i, t, _ in rows)
    assert Counter(map(tuple, out)) == want
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_unit_is_found_in_its_block():
    text = "aé. " * 10 + "w" * 2 * BLOCK + " 漢b" * BLOCK
    index = UnitIndex(np.frombuffer(text.encode(), np.uint8))
    starts = [m.start() for m in UNIT.finditer(text)] + [len(text)]
    assert index.units == len(starts) - 1
    for unit in [*range(60), *range(len(starts) - 40, len(starts)), *range(60, len(starts), 997)]:
        byte, point = index.start(unit)
        assert point == starts[unit] and byte == len(text[:point].encode())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_query(spark, data_dir, folder):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter()
    for i, text in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect():
        *figures, output = plainly(i, text)
        want[(i, *figures, sha(output), sha(text or ""))] += 1
    assert Counter(map(tuple, queries.fill_in_middle_round_trip(spark, f"{data_dir}/{folder}").collect())) == want
