"""The text operators applied to a folder of tables, one result row per document.

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text) as Parquet.
Texts and byte strings appear in the results as SHA-256 digests, so that whole corpora can
be compared cheaply; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.byte_pairs import encode_and_decode
from meterline.llm.byte_repeats import remove_repeated_bytes
from meterline.llm.copies import exact_copies
from meterline.llm.fill_in_middle import fill_in_middle, restored
from meterline.llm.language import identify_language, learn_dictionaries
from meterline.llm.likelihood import score_texts
from meterline.llm.near_copies import near_copies
from meterline.llm.phrase_index import build_index, find_passages
from meterline.llm.quality import score_quality, train_quality
from meterline.llm.token_counts import count_tokens
from meterline.llm.word_repeats import remove_repeated_words

# Documents held out from training, by a checksum of their id.
_LANGUAGE_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
_QUALITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
_LIKELIHOOD_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 7 = 2"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def default_piece_model() -> bytes:
    """The piece model file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each text, learnt from three quarters of the documents."""
    docs = _table(spark, sf_dir, "documents")
    found = identify_language(docs, learn_dictionaries(docs.where(f"NOT ({_LANGUAGE_HELD_OUT})")))
    return found.select("doc_id", F.expr(_LANGUAGE_HELD_OUT).alias("held_out"), F.col("nearest").alias("lang_pred"), "score", F.col("language").isNull().alias("rejected"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each text, learnt from two thirds of the labelled documents."""
    docs = _table(spark, sf_dir, "documents")
    model = train_quality(docs, _table(spark, sf_dir, "labels").where(f"NOT ({_QUALITY_HELD_OUT})"))
    score = F.col("quality_score")
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.expr(_QUALITY_HELD_OUT).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_passages(build_index(_table(spark, sf_dir, "documents")), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents have equal texts but for the case of A-Z, and which row of them stays."""
    return exact_copies(_table(spark, sf_dir, "documents"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of each text, learnt from six sevenths of the documents."""
    out = score_texts(_table(spark, sf_dir, "documents"), f"NOT ({_LIKELIHOOD_HELD_OUT})", default_vocabulary())
    return out.select("doc_id", F.expr(_LIKELIHOOD_HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that links of 85 % common three-word shingles join."""
    return near_copies(_table(spark, sf_dir, "documents"), length=3, percent=85, chunks=6)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each text without 100-byte strings that stand earlier in the corpus."""
    out = remove_repeated_bytes(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each text without 20-word sequences that stand earlier in the corpus."""
    out = remove_repeated_words(_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each text's token ids, and the text decoded from them."""
    out = encode_and_decode(_table(spark, sf_dir, "documents"), default_vocabulary())
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def fill_in_middle_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each text with its middle moved to the end, and the text restored from that."""
    out = fill_in_middle(_table(spark, sf_dir, "documents"))
    return out.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """The size of each text in bytes and tokens, and whether it has more than `limit` tokens."""
    out = count_tokens(_table(spark, sf_dir, "documents"), default_piece_model())
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
