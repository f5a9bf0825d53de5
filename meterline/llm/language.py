"""Language identification by compression.

Text compresses best after text of its own language. For each language a dictionary of raw
training text is kept; a text is compressed once with each, and the smallest output names
the language. Long texts are compressed in pieces, so that the dictionary keeps mattering
more than the text's own repetitions. When the runner-up comes too close, the answer is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.packed import as_one

UNDETERMINED = "und"
_PASSAGE = 400
_PIECE = 2_000
# Output that saves too little is stored raw; a tail that always shrinks keeps short texts comparable.
_TAIL = b"\n" * 96
# Compressed bytes by which a language must lead for even odds to become about 3 to 1.
_BYTES_PER_ODDS = 1.5


def learn_dictionaries(docs: DataFrame, passages: int = 300, sampled_docs: int = 2_000) -> dict[str, bytes]:
    """A raw-content dictionary for each `lang` of `docs`.

    It holds at most `passages` different passages of 400 characters, chosen by hash from about
    `sampled_docs` documents of the language: the only training data that is used.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    # Each document draws a number by its hash; a language keeps about `sampled_docs` of them.
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(1e6 * min(1.0, sampled_docs / n)) + 1)])
    some = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")])
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("text")), F.lit(_PASSAGE)))
    cut = some.select("lang", "text", at.alias("at")).select("lang", F.expr(f"substring(text, at, {_PASSAGE})").alias("text"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    cut = cut.distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= passages)
    parts: dict[str, list[str]] = {}
    for row in cut.orderBy("lang", "n").collect():
        parts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(p).lower().encode() for lang, p in sorted(parts.items())}


def _pieces(text: str) -> Iterator[bytes]:
    for at in range(0, len(text), _PIECE):
        yield text[at : at + _PIECE].encode() + _TAIL


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_lead: float = 0.02) -> DataFrame:
    """Name the language of each whole text.

    `nearest` is the language whose dictionary compresses the text best; ties go to the first
    in alphabetical order. `language` is the same, or null if the next one comes within the
    share `least_lead` of the output's size. Texts that are null or have no letter are
    `und` with score 0. `score` grows with the lead from 1 / languages to 1. Other columns
    of `docs` are ignored; every row gives one row.

    Returns doc_id, language, nearest and score.
    """
    names = sorted(dictionaries)
    shared = docs.sparkSession.sparkContext.broadcast([dictionaries[n] for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Weak settings that still find short matches: texts may be a few words long.
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=17, chain_log=17, search_log=3, min_match=3, strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_checksum=0, write_dict_id=0
        )
        compress = []
        for content in shared.value:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
        for batch in batches:
            texts = [t.lower() for t in as_one(batch["text"]).to_pylist()]
            sizes = np.zeros((len(texts), max(1, len(names))))
            for i, text in enumerate(texts):
                for piece in _pieces(text):
                    for k, c in enumerate(compress):
                        sizes[i, k] += len(c(piece))
            known = np.array([bool(names) and (t.isalpha() or any(map(str.isalpha, t))) for t in texts], bool)
            best = sizes.argmin(1)
            ordered = np.sort(sizes, 1)
            lead = (ordered[:, 1] - ordered[:, 0]) / np.maximum(ordered[:, 0], 1) if len(names) > 1 else np.ones(len(texts))
            odds = np.exp(-np.minimum(sizes - ordered[:, :1], 700) / _BYTES_PER_ODDS)
            nearest = [names[b] if k else UNDETERMINED for b, k in zip(best, known)]
            language = [n if k and d >= least_lead else UNDETERMINED if not k else None for n, k, d in zip(nearest, known, lead)]
            score = np.where(known, 1 / odds.sum(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(language, pa.string()), pa.array(nearest, pa.string()), pa.array(score)], ["doc_id", "language", "nearest", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, language string, nearest string, score double")
