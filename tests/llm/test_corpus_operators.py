"""Operators against brute-force versions, on small rows with nulls, ties and repeated rows."""

import random
import re

import numpy as np

from lectern.llm import line_dedup, line_quality, pseudonyms, simhash_index, source_mix, transcripts, vector_graph, weighted_sampling

LONG = "This line is shared by many documents of the test"


def test_shared_lines_stay_in_the_largest_document(spark):
    rows = [(i, f"own {i}\n {LONG.upper()} \n{LONG}") for i in range(6)] + [(7, None), (8, ""), (5, f"own 5\n {LONG.upper()} \n{LONG}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS keep_runs")
    kept = sorted((r.doc_id, r.text) for r in line_dedup.drop_shared_lines(docs).collect() if r.text)
    assert kept == [(i, f"own {i}") for i in range(5)] + [(5, rows[5][1])] * 2
    assert line_dedup.line_dedup_report(docs.limit(0)).count() == 0


def test_simhash_lists_link_like_all_pairs():
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(5)]
    near = {b ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(20)}
    values = np.array(sorted(near), dtype=np.uint64).view(np.int64)

    def parts(links):
        part = {int(v): int(v) for v in values}
        for _ in part:
            for a, b in links:
                part[a] = part[b] = min(part[a], part[b])
        return part

    pairs = [(int(a), int(b)) for a in values for b in values if (int(a) ^ int(b)).bit_count() <= 3 or ((int(a) ^ int(b)) & (2**64 - 1)).bit_count() <= 3]
    assert parts(simhash_index.list_links(values)) == parts(pairs)
    masks = simhash_index.position_blocks()
    assert all(any(not m & sum(0xFF << 8 * p for p in (a, b, c)) for m in masks) for a in range(8) for b in range(8) for c in range(8))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (2, "A  b c d"), (2, "A  b c d"), (None, "a b c d"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "7 AS fingerprint")
    assert sorted(r.doc_id for r in simhash_index.one_per_group(docs).collect()) == [2, 8]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7), "ab"[i % 2] if i % 5 else None) for i in range(200)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for name in ("a", "b", None):
        own = [r for r in found if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert all(0 <= r.taken <= 3 * r["size"] for r in found)
    assert source_mix.source_targets([10, 1000], [5, 2], 3) == [30.0, 980.0]


def test_quality_on_documents_not_trained_on():
    good = ["\n".join(f"plain words of text {i} and {j}" for j in range(4)) for i in range(60)]
    bad = ["\n".join("BUY!! NOW!! BUY!! NOW!! $$$ ###" for _ in range(i % 5 + 1)) for i in range(60)]
    model = line_quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert min(line_quality.quality(model, t) for t in good[40:]) > 0.7 > max(line_quality.quality(model, t) for t in bad[40:])
    assert 0 <= line_quality.quality(model, None) == line_quality.quality(model, "") <= 1


def test_samples_agree_as_often_as_texts_overlap():
    a, b = "a a a b c d e f", "a b c d x y"
    weight = lambda n: 1 + np.log(n) if n else 0
    words = {*a.split(), *b.split()}
    low, high = (sum(f(weight(a.split().count(w)), weight(b.split().count(w))) for w in words) for f in (min, max))
    x, y, empty = weighted_sampling.signatures([a, b, None], samples=4000)
    assert abs((x == y).mean() - low / high) < 0.04 and not empty.any()


def test_fingerprints_do_not_depend_on_the_last_digit_of_a_logarithm(monkeypatch):
    rng, log = random.Random(8), np.log
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(1, 300))) for _ in range(200)]
    before = weighted_sampling.signatures(texts)
    monkeypatch.setattr(np, "log", lambda x: np.nextafter(log(x), np.inf, dtype=log(x).dtype))
    same = (weighted_sampling.signatures(texts) == before).all(axis=1)
    assert same.mean() > 0.98


def test_pseudonyms_keep_format_and_links(spark):
    """All numbers are made up for the test."""
    text = "card 4111111111111111 and 4111-1111-1111-1111, on 2024-02-29, not 4111111111111112 or 2023-02-30 or 300.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain 2")], "doc_id long, text string")
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "a key").collect()}
    words = new[1].replace(",", "").split()
    assert words[1] != "4111111111111111" and words[3].replace("-", "") == words[1]
    assert words[-6:] == text.split()[-6:] and (new[2], new[3]) == (None, "plain 2")
    days = spark.range(73049).select(pseudonyms.permuted(pseudonyms.F.col("id"), pseudonyms.F.lit(17), pseudonyms.F.lit(4297), pseudonyms.F.lit("k")).alias("d"))
    assert days.distinct().count() == 73049


def pseudonymous(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymise(docs, "a key").orderBy("doc_id").collect()]


def test_marked_phone_numbers_may_have_any_codes(spark):
    """All numbers are made up for the test."""
    texts = ["+1 (017) 555-7713", "(017) 555-7713", "1-017-555-7713", "+10175557713", "+1 (212) 055-7713", "+1 (212) 555-7713", "212-555-7713"]
    new = pseudonymous(spark, texts)
    assert [re.sub(r"\d", "0", t) for t in new] == [re.sub(r"\d", "0", t) for t in texts]
    numbers = [re.sub(r"\D", "", t)[-10:] for t in new]
    assert len(set(numbers[:4])) == 1 and numbers[5] == numbers[6] and len(set(numbers)) == 3
    assert not set(numbers) & {re.sub(r"\D", "", t)[-10:] for t in texts}
    assert pseudonymous(spark, ["017-555-7713"]) == ["017-555-7713"]
    codes = [f"+1 ({area:03}) {exchange:03}-0000" for area in range(0, 1000, 9) for exchange in range(0, 1000, 9)]
    assert len(set(pseudonymous(spark, codes))) == len(codes)


def test_card_numbers_are_found_beside_other_numbers(spark):
    """All numbers are made up for the test."""
    number = "4111111111111111"
    (new,) = pseudonymous(spark, [number])
    spaced, new_spaced = (" ".join(n[i : i + 4] for i in range(0, 16, 4)) for n in (number, new))
    around = ["{} 12/25", "{} 123", "{} 1225", "{} 12-a", "12 {}", "7 {} 123", "{} {}", "{} 3rd", "{} 555 12", "{} on 10"]
    for old_card, new_card in ((number, new), (spaced, new_spaced)):
        assert pseudonymous(spark, [t.format(old_card, old_card) for t in around]) == [t.format(new_card, new_card) for t in around]
    amex, mail, day, odd, pairs = pseudonymous(
        spark, ["3782 822463 10005 1234", f"{spaced} 77@example.com", f"{spaced} 2024-02-29", "41111111 11111111", "41 11 11 11 11 11 11 11"]
    )
    assert amex.endswith(" 1234") and "822463" not in amex and mail.startswith(new_spaced) and mail.endswith(".invalid")
    assert day.startswith(new_spaced) and "2024-02-29" not in day
    assert odd.replace(" ", "") == pairs.replace(" ", "") == new
    numbers = " ".join(["12"] * 5000)
    assert pseudonymous(spark, [numbers, "1" * 5000]) == [numbers, "1" * 5000]


def test_card_numbers_are_found_anywhere_in_a_long_row(spark):
    """All numbers are made up for the test."""
    number = "4111 1111 1111 1111"
    (new,) = pseudonymous(spark, [number])
    places = [*range(94, 102), 998, 1500, 2996]
    rows = {filler: [[filler] * at + ["{}"] + [filler] * (2996 - at) for at in places] for filler in ("12", "555")}
    texts = [" ".join(row) for found in rows.values() for row in found]
    assert pseudonymous(spark, [t.format(number) for t in texts]) == [t.format(new) for t in texts]


def test_plans_do_not_show_the_key(spark, capsys):
    docs = spark.createDataFrame([(1, "mail a@example.com")], "doc_id long, text string").selectExpr("*", "1 AS `a.b`")
    found = pseudonyms.pseudonymise(docs, "the secret of the test")
    found.explain("extended")
    assert found.first()["a.b"] == 1 and "secret" not in capsys.readouterr().out
    assert "secret" not in found._jdf.queryExecution().toString()


def test_dates_are_read_in_either_order_and_before_a_time(spark):
    iso, stamp, month_first, day_first, dotted, *rest = pseudonymous(
        spark, ["2024-12-31", "2024-12-31T10:15:00Z", "12/31/2024", "31/12/2024", "31.12.2024", "30/02/2024", "13/13/2024", "2023-02-30T10:15"]
    )
    year, month, day = iso.split("-")
    assert iso != "2024-12-31" and stamp == f"{iso}T10:15:00Z" and dotted == f"{day}.{month}.{year}"
    assert (month_first, day_first) == (f"{month}/{day}/{year}", f"{day}/{month}/{year}")
    assert rest == ["30/02/2024", "13/13/2024", "2023-02-30T10:15"]
    days = [f"{a:02}/{b:02}/2001" for a in range(1, 29) for b in range(1, 29) if min(a, b) <= 12]
    assert len(set(pseudonymous(spark, days))) == len(days)


def test_blocks_of_a_transcript_decode_like_one_pass():
    rng = np.random.default_rng(0)
    model = transcripts.TurnModel(np.log(rng.dirichlet(np.ones(6), 7)), np.log(rng.dirichlet(np.ones(transcripts.SYMBOLS), 6)))
    seen = rng.integers(0, transcripts.SYMBOLS, 90).tolist()
    blocks = [seen[i : i + 13] for i in range(0, 90, 13)]
    ends = transcripts.block_ends([transcripts.block_scores(model, b) for b in blocks])
    joined = [s for b, (before, last) in zip(blocks, ends) for s in transcripts.best_path(model, b, before, last)]
    (whole,) = transcripts.block_ends([transcripts.block_scores(model, seen)])
    assert joined == transcripts.best_path(model, seen, *whole)


def test_only_speaker_names_are_removed(spark):
    """The chat turns are made up for the test."""
    texts = ["User: hello", "Note: back up first", "https://example.com", "Ada: yes", "**Assistant**: fine", *["go on"] * 70, "https://example.org", "Ada: no"]
    model = transcripts.TurnModel(np.zeros((7, 6)), np.zeros((6, transcripts.SYMBOLS)))
    rows = [("a", i, t) for i, t in enumerate(texts)] + [("b", 0, "Ada: once")]
    found = transcripts.recover_turns(spark.createDataFrame(rows, "conv_id string, turn long, text string"), model)
    text = {(r.transcript_id, r.part): r.text.split("\n", 1)[1] for r in found.collect()}
    assert [text["a", i] for i in (0, 1, 2, 3, 4, 75, 76)] == ["hello", texts[1], texts[2], "yes", "fine", texts[75], "no"]
    assert text["b", 0] == "Ada: once"


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    vectors = [(base[i % 12] + rng.normal(scale=0.05, size=8)).tolist() for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, [0.0] * 8, 0), (202, None, 0), (203, vectors[0], None)]
    found = {r.vec_id: r for r in vector_graph.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), shard_vectors=25).collect()}
    unit = {i: vector_graph.unit(np.array([v]))[0] for i, v, l in rows if v and any(v) and l is not None}
    label = {i: l for i, _, l in rows}
    for i, *_ in rows:
        links = sum(j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98 for j in unit) if i in unit else 0
        assert found[i].n_links == links, i
    assert found[200].component_id == found[0].component_id and found[203].kept


def test_links_of_a_dense_group_are_counted_once(spark):
    rng = np.random.default_rng(9)
    group = rng.normal(size=(1, 16)) + rng.normal(scale=0.03, size=(300, 16))
    vectors = np.vstack([group, rng.normal(size=(700, 16))])[rng.permutation(1000)]
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_graph.near_vectors(rows, shard_vectors=600).collect()}
    near = vector_graph.unit(vectors) @ vector_graph.unit(vectors).T >= 0.98
    assert [found[i] for i in range(1000)] == (near.sum(axis=1) - 1).tolist()
    graph = vector_graph.SmallWorldGraph(vector_graph.unit(vectors))
    assert all(len(row[row >= 0]) == len({*row[row >= 0].tolist()}) for links in graph.neighbours for row in links)


def test_a_large_group_does_not_hide_missed_links():
    rng = np.random.default_rng(7)
    group = rng.normal(size=(1, 32)) + rng.normal(scale=0.01, size=(300, 32))
    pairs = np.repeat(rng.normal(size=(150, 32)), 2, axis=0) + rng.normal(scale=0.01, size=(300, 32))

    class MissesPairs(vector_graph.SmallWorldGraph):
        def close_to(self, queries, least, beam):
            """All hits, but from outside the group only those on the query itself while the beam is narrow."""
            row, found = np.nonzero(queries @ self.vectors.T >= least)
            kept = (beam >= 64) | (found < 300) | (queries[row] == self.vectors[found]).all(axis=1)
            yield row[kept], found[kept]

    assert MissesPairs(vector_graph.unit(np.vstack([group, pairs]))).audited_beam(0.98) == 64
