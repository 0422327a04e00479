import hashlib
import math
import random
import re
import zlib
from collections import Counter

from lectern.llm import target_sampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [" ".join(pair) for pair in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def brute_force(docs, target):
    counts = [Counter(bucket(f) for text in texts for f in features(text)) for texts in ([t for _, t in docs], target)]
    s_all, t_all = (sum(c.values()) for c in counts)
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (s_all + 10000) / ((counts[0][b] + 1) * (t_all + 10000))))
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * 25 // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_draws_match_a_brute_force_version(spark, monkeypatch):
    rng = random.Random(4)
    words = ["The", "of", "été", "STRASSE", "straße", "x1", "-", "漢字", "İ", "a.b", "\x00", "\x7f"] + [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 19, 20, 21, 60]))) for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (900, None), (901, ""), (7, texts[7]), (902, "one " * 4000)]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS `a.b`")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    expected = brute_force(docs, target)
    assert Counter(map(tuple, target_sampling.resample(frame, aims).collect())) == expected
    monkeypatch.setattr(target_sampling, "BLOCK_BYTES", 50)
    blocks = list(target_sampling.feature_blocks([t for _, t in docs]))
    assert len(blocks) > 100
    assert Counter(f for block, _ in blocks for f in block) == Counter(f.encode() for _, t in docs for f in features(t))
    assert target_sampling.resample(frame.limit(0), aims).count() == 0


def test_features_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(target_sampling.xxhash, "xxh64_intdigest", lambda value: 15)
    table = target_sampling.FeatureTable([b"a", b"b", b"a", b"c", b"b", b"a"])
    assert table.counts[table.slots].tolist() == [3, 2, 3, 1, 2, 3]
    assert table.buckets[table.slots].tolist() == [zlib.crc32(x) % 10000 for x in (b"a", b"b", b"a", b"c", b"b", b"a")]
