"""The queries with all their digests and counts, against plain versions of what they return."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import tokenizers

from meterline.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text)
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def texts(spark, folder, table="documents", key="doc_id"):
    return sorted((i, t or "") for i, t in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect())


def without_repeats(docs, length):
    """For each sequence, whether each item is covered by a window that also starts earlier."""
    seen = set()
    for i, items in docs:
        gone = bytearray(len(items))
        for at in range(len(items) - length + 1):
            window = items[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        yield i, items, gone


def repeated_bytes(docs, _):
    for i, data, gone in without_repeats([(i, t.encode()) for i, t in docs], 100):
        yield i, len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(b for b, g in zip(data, gone) if not g))


def repeated_words(docs, _):
    for i, words, gone in without_repeats([(i, tuple(SPACED.findall(t))) for i, t in docs], 20):
        yield i, len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g))


def benchmark_hits(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        for at in range(max(min(1, len(words)), len(words) - 9)):
            windows[tuple(words[at : at + 10])].add(str(item))
    sizes = sorted({len(w) for w in windows})
    for i, text in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for at in range(len(words)):
            for size in sizes:
                window = tuple(words[at : at + size])
                if len(window) == size and window in windows:
                    hit.update(range(at, at + size))
                    found |= windows[window]
        yield i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def exact_copy_groups(docs, _):
    groups = defaultdict(list)
    for i, text in docs:
        groups[lower(text)].append(i)
    for text, ids in groups.items():
        for i in ids:
            yield i, max(ids), len(ids), i == max(ids), sha(text)


def near_copy_groups(docs, _):
    sets, group = [], {i: i for i, _ in docs}
    for i, text in docs:
        words = SPACED.findall(lower(text))
        sets.append((i, {tuple(words[at : at + 3]) for at in range(max(min(1, len(words)), len(words) - 2))}))
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and min(len(a), len(b)) * 100 >= 85 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
                one, other = sorted((group[i], group[j]))
                group = {k: one if g == other else g for k, g in group.items()}
    for i, a in sets:
        yield i, len(a), group[i], group[i] == i


def byte_pair_round_trip(docs, _):
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.no_truncation()
    encoder.no_padding()
    for i, text in docs:
        ids = encoder.encode(text, add_special_tokens=False).ids
        yield i, len(ids), sha(b"".join(n.to_bytes(4, "little") for n in ids)), sha(encoder.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("plainly", [repeated_bytes, repeated_words, benchmark_hits, exact_copy_groups, near_copy_groups, byte_pair_round_trip], ids=lambda f: f.__name__)
def test_same_rows_as_a_plain_version(spark, data_dir, folder, plainly):
    folder = os.path.join(data_dir, folder)
    want = list(plainly(texts(spark, folder), texts(spark, folder, "benchmark", "item_id")))
    got = getattr(queries, plainly.__name__)(spark, folder).collect()
    assert Counter(tuple(r)[: len(want[0])] for r in got) == Counter(want)
