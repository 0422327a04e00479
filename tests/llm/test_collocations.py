import random
import re
from collections import Counter

import numpy as np

from lectern.llm import collocations


def brute_force(docs, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        rows = []
        for p, a in frequent.items():
            if any(inside(p, q) and 100 * f[q] >= 80 * a for q in frequent):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, n, p.decode(), -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_match_a_brute_force_version(spark, monkeypatch):
    rng = random.Random(6)
    words = ["New", "york", "CITY", "of", "the", "été", "Éa", "\x00", "\x1c", "a b", "￮", "😀", "x"]
    ends = [" ", "\t", "  ", ". ", ", ", "\n", "\r", "! ", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choices(ends, [30, 3, 3, 1, 1, 1, 1, 1, 1])[0] for _ in range(rng.choice([0, 3, 60, 400]))) for _ in range(90)]
    texts += ["in the long run it is fine " * 9, "in the long run"] * 8 + [None, "", " . ", "a a a a a a a a a a"]
    docs = [(t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 AS phrase", "2 AS `n.x`").repartition(3)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    expected = brute_force(docs, 8, 150)
    assert len(expected) > 300
    assert sorted(map(tuple, collocations.collocations(frame, min_count=8, top=150).collect())) == expected
    crowded = collocations.collocations(frame, min_count=8, top=150, filter_bits=1 << 15)
    assert sorted(map(tuple, crowded.collect())) == expected
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_cells_of_all_slices_are_counted_together(spark):
    """As many jobs for 256 slices of cells as for one, so that a larger table isn't counted slice by slice."""
    words = collocations.word_block("en", [b"one two three four " * 40])
    blocks = spark.createDataFrame(words.to_pylist(), collocations.BLOCK)
    table = collocations.frequent_table(collocations.frequent_phrases(blocks, 30), 1 << 15)
    context = spark.sparkContext

    def jobs(cell_bits):
        context.setJobGroup(f"cells-{cell_bits}", "")
        full = collocations.full_cells(blocks, table, cell_bits, 30)
        assert np.unpackbits(full).sum() == 4
        return len(context.statusTracker().getJobIdsForGroup(f"cells-{cell_bits}"))

    try:
        assert jobs(24) == jobs(16)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
