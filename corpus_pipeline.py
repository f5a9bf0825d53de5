"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept. `run` writes every stage's
result as Parquet under the shared checkpoint folder, so a lost executor never costs more
than the stage it worked on.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.byte_pairs import encode_and_decode
from meterline.llm.copies import exact_groups
from meterline.llm.near_copies import near_copies
from meterline.llm.phrase_index import build_index, find_passages
from meterline.llm.quality import score_quality, train_quality
from meterline.llm.queries import default_vocabulary
from meterline.operators.joins import broadcast_if_small
from meterline.runtime import materialize, new_work_dir


# Lists of row keys up to this size are sent to all tasks; longer ones are joined by a shuffle.
_SENT_IDS_BYTES = 64 << 20


def _row_key() -> Column:
    """Names a row by its id and text, as an id can be missing or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key isn't among `keys`, which are few beside all texts."""
    keys = broadcast_if_small(materialize(keys.toDF("own_key")), _SENT_IDS_BYTES)
    return docs.join(keys, _row_key() == keys["own_key"], "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, doesn't reject."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where("quality_score >= 0.5").drop("quality_score")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the one with the largest id; of wholly repeated rows one."""
    plain = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    # Ids can be missing or stand for several texts, so a row is named by both.
    rows = docs.select(F.struct("*").alias("row"), F.concat_ws(":", F.sha2(plain, 256), "doc_id").alias("name"))
    kept = exact_groups(docs).select(F.concat_ws(":", "digest", "keep_id").alias("name"))
    return rows.join(kept, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies (80 % common five-word shingles) the one with the smallest id; one without an id comes last."""
    groups = near_copies(docs.select(_row_key().alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    members = materialize(groups.join(docs.select("doc_id", _row_key().alias("row_key")), "row_key"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = members.groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    return _without(docs, members.join(kept, "row_key", "left_anti").select("row_key"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_passages(build_index(docs.select(_row_key().alias("doc_id"), "text")), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where(F.size("hits") > 0).select("doc_id"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of each text."""
    return encode_and_decode(docs, default_vocabulary()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("byte-pair encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
