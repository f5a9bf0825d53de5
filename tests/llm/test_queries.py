"""Language and quality on held-out documents; the whole pipeline on planted cases."""

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from meterline.llm import queries
from meterline.llm.language import identify_language, learn_dictionaries
from meterline.llm.quality import score_quality, train_quality


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    out = queries.predicted_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    right = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    learnt = learn_dictionaries(spark.createDataFrame([("a", "the of and is " * 50), ("b", "der die das und " * 50), (None, "x"), ("a", None)], "lang string, text string"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?"), (4, "the and of"), (4, "the and of"), (None, "und das " * 9_000)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.nearest) for r in identify_language(odd, learnt).collect())
    assert got == [(0, "b"), (1, "und"), (2, "und"), (3, "und"), (4, "a"), (4, "a")]
    assert {r.nearest for r in identify_language(odd, {}).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    out = queries.quality_scores(spark, sf01).where("held_out").join(labels, "doc_id")
    assert out.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.9


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (2, "good text", 5.0), (None, "bad!!", 5.0)], "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(2, 1), (1, None), (None, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scored = score_quality(docs, train_quality(docs, some)).collect()
        assert len(scored) == 4 and all(0 <= r.quality_score <= 1 for r in scored)


@pytest.fixture(scope="module")
def made_up_corpus(spark, tmp_path_factory):
    # Made-up documents: plain ones, junk, copies, near copies, one benchmark passage.
    folder = str(tmp_path_factory.mktemp("corpus"))
    plain = {i: " ".join(f"w{i}x{k} of the" for k in range(40)) for i in range(20)}
    docs = dict(plain)
    docs |= {100 + i: f"BUY!! NOW{i}!! " * 30 for i in range(20)}
    docs |= {200: plain[3].upper(), 201: plain[4] + " end", 202: plain[5][:200] + " one two three four five six seven eight nine ten"}
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in docs if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "One, two, three four five six seven eight nine ten.")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents(spark, made_up_corpus):
    docs = spark.read.parquet(f"{made_up_corpus}/documents.parquet")
    for name, stage in pipeline.STAGES[1:-1]:
        out = stage(spark, docs, made_up_corpus)
        assert out.columns == docs.columns, name
    left = {r.doc_id for r in pipeline.run(spark, made_up_corpus).collect()}
    assert set(range(20)) - {3} <= left and not left & set(range(100, 120))
    assert len(left & {3, 200}) <= 1 and not left & {201, 202}


def test_stages_judge_rows_without_an_id_or_with_a_shared_one(spark, made_up_corpus):
    # Made-up texts.
    plain = [" ".join(f"v{i}x{k} of the" for k in range(40)) for i in range(5)]
    passage = " one two three four five six seven eight nine ten"
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, frame(rows), made_up_corpus).collect()), key=repr)
    clean = [(None, plain[0]), (7, plain[1]), (8, plain[2])]
    assert left(pipeline.without_benchmark_passages, [*clean, (None, plain[3] + passage), (7, plain[4] + passage)]) == sorted(clean, key=repr)
    alone = [(None, plain[0]), (3, plain[1]), (2, plain[2]), (5, plain[3])]
    copies = [(3, plain[2] + " end"), (None, plain[3] + " end")]
    assert left(pipeline.without_near_copies, [*alone, *copies]) == sorted(alone, key=repr)
    shared = [(7, plain[0]), (9, plain[0]), (None, plain[0]), (7, plain[1]), (None, plain[2]), (None, None), (3, ""), (3, "")]
    assert left(pipeline.without_exact_copies, shared) == sorted([(9, plain[0]), (7, plain[1]), (None, plain[2]), (3, "")], key=repr)


def test_stages_of_no_documents(spark, made_up_corpus):
    nothing = spark.createDataFrame([], "doc_id long, text string, name string")
    for name, stage in pipeline.STAGES:
        assert stage(spark, nothing, made_up_corpus).collect() == [], name
