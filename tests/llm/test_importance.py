"""Weights and draws equal those of a plain computation over every single feature."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from stationflow.llm import importance

WORD = re.compile("[a-z0-9\x80-\U0010FFFF]+")
BUCKETS = 500


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    return [zlib.crc32(f.encode()) % BUCKETS
            for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def plain_draw(docs, target, percent, least):
    features = [(i, *plain_features(t)) for i, t in docs]
    source = Counter(b for _, f, _ in features for b in f)
    wanted = Counter(b for t in target for b in plain_features(t)[0])
    s, t = source.total() + BUCKETS, wanted.total() + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
            for b in range(BUCKETS)]
    rows = []
    for i, f, n in features:
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        rows.append((i, n, len(f), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in rows}


def invented():
    rnd = random.Random(4)
    words = ["The", "river", "ÉCOLE", "naïve", "漢字", "x1", "Ünder", "a" * 70, "𝄞b", "low-key", "it's"]
    texts = [None, "", " .,! ", "one", "word " * 60_000, "z" * 300 + " end"]
    texts += [" ".join(rnd.choices(words, k=rnd.randint(1, 90))) for _ in range(150)]
    return list(enumerate(texts, 3)), [" ".join(rnd.choices(words[:4], k=50)), None]


@pytest.mark.parametrize("slice_bytes", [1 << 22, 2000])
def test_draws_like_plain_computation(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(importance, "SLICE", slice_bytes)
    docs, target = invented()
    found = importance.resample(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, weight int"),
        spark.createDataFrame([(t,) for t in target], "text string"), 40, 5, BUCKETS).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_draw(docs, target, 40, 5)


def test_heads_hold_the_frequent_and_change_nothing(spark):
    docs, _ = invented()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    heads = importance.find_heads(df, 4, 4)
    assert (heads.words.values != 0).sum() in range(1, 5)
    assert zlib.crc32(b"word") in heads.words.values
    assert zlib.crc32(b"word word") in heads.pairs.values
    with_heads, without = (importance.bucket_totals(df, BUCKETS, h).orderBy("bucket").collect()
                           for h in (heads, importance.NO_HEADS))
    assert with_heads == without


def test_checksums_continue():
    data = np.frombuffer(b"abc" + b"d" * 100, np.uint8)
    starts, ends = np.array([0, 3, 3, 1]), np.array([3, 3, 103, 2])
    before = np.array([0, 5, zlib.crc32(b"x"), 0], np.uint32)
    assert importance.continue_crc(before, data, starts, ends).tolist() == [
        zlib.crc32(b"abc"), 5, zlib.crc32(b"x" + b"d" * 100), zlib.crc32(b"b")]


def test_ties_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "same words here")] * 3 + [(None, "same words here")] * 2,
                                 "doc_id long, text string")
    found = importance.resample(docs, docs, 100, 1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4, 5]
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert importance.resample(docs, docs.limit(0)).where("rank is null").count() == 5
